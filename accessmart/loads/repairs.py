"""Repair jobs for existing warehouse data. Each minimizes rewrites and is safe to rerun."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessmart.loads.offers import MOBILE_GRAIN, sum_mobile, with_lineage
from accessmart.operators.conform import conform_mobile
from accessmart.operators.constraints import split_rejects, with_reject_reasons
from accessmart.operators.dimensions import with_carrier_id
from accessmart.operators.frames import in_months, collect_distinct_months, union_all
from accessmart.operators.joins import new_keys, skew_join
from accessmart.operators.ranking import first_per_key
from accessmart.operators.sizing import limit_scan_partition_size
from accessmart.rules import DEFAULT_WINDOW, MOBILE_COUNTS, MONTH, YearWindow
from accessmart.storage.scratch import Scratch, stage
from accessmart.warehouse.audit import (
    append_audit,
    with_single_source_id,
    load_summary,
    logging_failure,
    single_source,
)
from accessmart.warehouse.catalog import Warehouse
from accessmart.warehouse.loader import (
    validate_batch,
    quarantine,
    stage_batch,
    read_conflict_candidates,
    select_rows_to_insert,
)
from accessmart.warehouse.schema import (
    MOBILE_FACTS,
    Table,
    quarantine_of,
    withdrawn_facts_table,
)


def deduplicate_facts(warehouse: Warehouse, table: Table) -> None:
    """Deduplicate a fact table by key (null-safe), keeping the first inserted row."""
    # Within a struct, nulls compare as equal.
    key = F.struct(*table.key).alias("key")
    facts = warehouse.read(table)
    keys = facts.groupBy(*table.key).agg(
        F.count("*").alias("count"), F.min("id").alias("first_id")
    )
    with Scratch(warehouse.spark, "dedupe") as scratch:
        duplicates = scratch.stage(keys.filter(F.col("count") > 1))
        if months := collect_distinct_months(duplicates):
            affected = facts.filter(in_months(months)).select("*", key)
            first_ids = duplicates.select(key, "first_id")
            counts = duplicates.select(key, "count")
            joined = skew_join(affected, first_ids, ["key"], "left", counts)
            deduplicated = joined.filter(F.col("id") == F.coalesce("first_id", "id"))
            warehouse.replace(table, deduplicated.select(*table.columns))


def withdraw_since(warehouse: Warehouse, table: Table, cutoff: datetime) -> None:
    """Roll back facts loaded at or after `cutoff`. A naive `cutoff` is treated as UTC.

    Rows are archived before deletion, so an interruption loses no data. Their keys can be reloaded,
    but their ids are never reused. The audit row records them as a negative insert count.
    """
    cutoff = cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=UTC)
    spark = warehouse.spark
    name = f"undo since {cutoff.isoformat()}"
    is_recent = F.col("inserido_em") >= F.lit(cutoff)
    with logging_failure(warehouse, table, name), Scratch(spark, "undo") as scratch:
        facts = warehouse.read(table)
        withdrawn, metrics = scratch.stage_noting(
            facts.filter(is_recent), months=F.collect_set(MONTH), rows=F.count("*")
        )
        if months := metrics["months"]:
            warehouse.append_missing(withdrawn_facts_table(table), withdrawn)
            warehouse.replace(
                table, facts.filter(in_months(months) & ~is_recent), months
            )
        counts = (
            f"{-metrics['rows']} linhas_inseridas",
            "0 linhas_ignoradas",
            "0 linhas_erro",
        )
        summary = single_source(spark, name).selectExpr(
            "*", "'sucesso' AS status", *counts
        )
        append_audit(warehouse, table, summary)


def reprocess_quarantine(warehouse: Warehouse, table: Table) -> DataFrame:
    """Revalidate a table's quarantined rows and load those that are now valid.

    Returns the rows released from quarantine. They are removed from it last, so an interruption
    loses no data.
    """
    spark = warehouse.spark
    rejects = quarantine_of(table)
    with logging_failure(warehouse, table, rejects.name), Scratch(
        spark, "replay"
    ) as scratch:
        validated = with_reject_reasons(
            warehouse.read(rejects).drop("reasons"), table.rules, warehouse.read
        )
        released, still_invalid = split_rejects(validated)
        batch = stage_batch(scratch, table, validated.drop("inserido_em"))
        inserts = scratch.stage(select_rows_to_insert(warehouse, batch))
        warehouse.append(table, inserts)
        source = single_source(spark, rejects.name)
        summary = load_summary(
            source, with_single_source_id(batch.checked), with_single_source_id(inserts)
        )
        append_audit(warehouse, table, summary)
        if batch.valid_rows:
            warehouse.replace(rejects, still_invalid)
    return released


def upsert_mobile(
    warehouse: Warehouse,
    lines: DataFrame,
    name: str,
    window: YearWindow = DEFAULT_WINDOW,
    written_as: Table = MOBILE_FACTS,
) -> DataFrame:
    """Upsert mobile facts from the latest record for each company, generation and billing type.

    Existing facts whose counts differ get the new counts and source but keep their id. Only months
    with changes are rewritten. The audit row counts both updates and inserts as inserted.
    Returns the changed keys with an `action` of `inserted` or `updated`.

    For a fresh trial warehouse, pass `written_as=FLAGGED_MOBILE_FACTS` to flag changed facts so
    they can be identified without a join.
    """
    table = MOBILE_FACTS
    with logging_failure(warehouse, table, name), Scratch(
        warehouse.spark, "restate"
    ) as scratch:
        dedup_key = (
            *MOBILE_GRAIN,
            "empresa",
            "tecnologia_geracao",
            "modalidade_de_cobranca",
        )
        latest = first_per_key(
            conform_mobile(lines, window), dedup_key, [F.desc("posicao")]
        )
        totals = sum_mobile(with_lineage(latest), origin_of_last=True)
        incoming = with_carrier_id(totals, warehouse.read)
        with limit_scan_partition_size(lines.sparkSession):
            batch = stage_batch(
                scratch, table, validate_batch(warehouse, table, incoming)
            )
        quarantine(warehouse, batch)

        changes = stage(
            _detect_changes(batch.valid, read_conflict_candidates(warehouse, batch)),
            "restated",
        )
        if months := collect_distinct_months(changes):
            affected = warehouse.read(table).filter(in_months(months))
            unchanged = new_keys(affected, changes, table.key)
            restated = changes.select(*table.columns, F.lit(True).alias("restated"))
            facts = union_all([unchanged, restated]).select(*written_as.columns)
            warehouse.replace(written_as, facts)
        summary = load_summary(
            single_source(warehouse.spark, name), batch.checked, changes
        )
        append_audit(warehouse, table, summary)
    action = F.when(F.col("id").isNull(), "inserted").otherwise("updated")
    return changes.select(*table.key, action.alias("action"))


def _detect_changes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming facts that are changed (with the existing `id`) or new (with a null `id`)."""
    counts = F.array(*(F.col(name).cast("bigint") for name in MOBILE_COUNTS))
    current = existing.select(
        *MOBILE_FACTS.key, "id", "inserido_em", counts.alias("stored_counts")
    )
    return (
        incoming.join(current, list(MOBILE_FACTS.key), "left")
        .filter(~counts.eqNullSafe(F.col("stored_counts")))
        .withColumn("inserido_em", F.coalesce("inserido_em", F.current_timestamp()))
        .drop("stored_counts")
    )
