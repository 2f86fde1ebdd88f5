"""Load the municipality register."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessmart.operators.constraints import split_rejects, with_reject_reasons
from accessmart.operators.frames import TableReader, union_all
from accessmart.operators.joins import new_keys
from accessmart.operators.ranking import first_per_key
from accessmart.rules import CAPITAL_CODES
from accessmart.sources.register import raw_elements, register_entries
from accessmart.storage.scratch import Scratch
from accessmart.warehouse.audit import (
    append_audit,
    with_single_source_id,
    load_summary,
    logging_failure,
    single_source,
    source_name,
)
from accessmart.warehouse.catalog import Warehouse
from accessmart.warehouse.loader import insert_if_absent
from accessmart.warehouse.schema import MUNICIPALITIES

REGISTER = "municipios_json"


def load_register(
    warehouse: Warehouse,
    documents: DataFrame,
    capital_codes: Sequence[int] = CAPITAL_CODES,
) -> None:
    """Insert municipalities with new codes; existing names and states are not updated."""
    with logging_failure(warehouse, MUNICIPALITIES, REGISTER):
        incoming = register_entries(documents, capital_codes).withColumns(
            {"source_id": F.col("id_documento"), "member_position": F.lit(0)}
        )
        source_path = (
            F.col("origem") if "origem" in documents.columns else F.lit(REGISTER)
        )
        is_malformed = raw_elements(F.col("documento")).isNull()
        sources = documents.select(
            F.col("id_documento").alias("source_id"),
            source_name(source_path, F.col("id_documento")).alias("arquivo_origem"),
            F.when(is_malformed, "the document is missing or no JSON array").alias(
                "mensagem_erro"
            ),
        )
        insert_if_absent(warehouse, MUNICIPALITIES, incoming, sources)


def parse_register(documents: DataFrame, reader: TableReader) -> DataFrame:
    """Return the first valid register entry for each municipality code."""
    valid, _ = split_rejects(
        with_reject_reasons(register_entries(documents), MUNICIPALITIES.rules, reader)
    )
    return first_per_key(valid, MUNICIPALITIES.key, ["id_documento", "posicao"])


def update_municipalities(warehouse: Warehouse, documents: DataFrame) -> None:
    """Update the name and state of existing municipalities from the register (SCD Type 1).

    No rows are inserted or deleted. A state change reassigns the municipality's entire history to
    the new state in every report. The audit row counts updated municipalities as inserted.
    """
    table, spark = MUNICIPALITIES, warehouse.spark
    with logging_failure(warehouse, table, REGISTER), Scratch(
        spark, "register"
    ) as scratch:
        existing = warehouse.read(table)
        incoming = scratch.stage(
            with_single_source_id(parse_register(documents, warehouse.read))
        )
        unmatched = new_keys(
            incoming, existing, ["cod_ibge", "nome_municipio", "sigla_uf"]
        )
        changes = unmatched.drop("capital").join(
            existing.select("cod_ibge", "capital"), "cod_ibge"
        )
        changes = scratch.stage(changes)
        if not changes.isEmpty():
            warehouse.replace(
                table, union_all([new_keys(existing, changes, table.key), changes])
            )
        validated = incoming.withColumn("reasons", F.lit(""))
        summary = load_summary(single_source(spark, REGISTER), validated, changes)
        append_audit(warehouse, table, summary)
