"""Dry runs of loads and repairs on a copy of the stored tables, each returning the resulting data.

They preview the effect of a delivery before it is applied to the real warehouse. The load logic
lives in `accessmart.loads`, which accepts any warehouse.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessmart.concurrency import run_concurrently
from accessmart.functions.numbers import sum_or_zero
from accessmart.loads.facts import (
    DEFAULT_OPTIONS,
    FACT_TABLE_BY_FEED,
    LoadOptions,
    load_archives,
    load_lines,
)
from accessmart.loads.municipalities import (
    REGISTER,
    load_register,
    update_municipalities,
)
from accessmart.loads.repairs import (
    deduplicate_facts,
    reprocess_quarantine,
    upsert_mobile,
    withdraw_since,
)
from accessmart.loads.run import run_loads
from accessmart.operators.frames import TableReader, union_all
from accessmart.rules import (
    BROADBAND,
    BROADBAND_COUNTS,
    DEFAULT_WINDOW,
    MOBILE,
    MOBILE_COUNTS,
    MONTH,
    Feed,
    YearWindow,
)
from accessmart.sources.tables import Source, read_repartitioned_lines, open_tables
from accessmart.storage.scratch import Scratch
from accessmart.warehouse.audit import extract_source_id
from accessmart.warehouse.catalog import Warehouse, scratch_location
from accessmart.warehouse.loader import InsertPolicy, StagedBatchCache
from accessmart.warehouse.schema import (
    BROADBAND_FACTS,
    FACTS,
    FLAGGED_MOBILE_FACTS,
    MOBILE_FACTS,
    MUNICIPALITIES,
    TABLES,
    Table,
    withdrawn_facts_table,
)
from accessmart.warehouse.trial import TrialWarehouse
from accessmart.warehouse.views import MARKET_SHARE, VIEWS

_FACT = (MONTH, "ano", "mes", "id_operadora", "cod_ibge")
_LABELS = ("tecnologia", "velocidade_contratada")
MOBILE_FACT = (*_FACT, *MOBILE_COUNTS, "fonte_arquivo")
BROADBAND_FACT = (*_FACT, *_LABELS, *BROADBAND_COUNTS, "fonte_arquivo")


def _open_trial_warehouse(
    spark: SparkSession, source: Source
) -> tuple[TrialWarehouse, TableReader]:
    read = open_tables(spark, source)
    return TrialWarehouse(spark, read), read


def _read_with_inserted_flag(warehouse: TrialWarehouse, table: Table) -> DataFrame:
    """Read the full table with an `inserted` flag that distinguishes new rows from existing ones."""
    existing = warehouse.inherited(table).withColumn("inserted", F.lit(False))
    return existing.unionByName(
        warehouse.written(table).withColumn("inserted", F.lit(True))
    )


def monthly_totals(
    warehouse: TrialWarehouse, table: Table, *extra_aggs: Column
) -> DataFrame:
    """Compute a fact table's control totals per month and carrier; `added` counts inserted facts."""
    return (
        _read_with_inserted_flag(warehouse, table)
        .groupBy(MONTH, "id_operadora")
        .agg(
            F.count("*").alias("facts"),
            F.count_if("inserted").alias("added"),
            sum_or_zero("acessos_total").alias("acessos"),
            *extra_aggs,
        )
    )


def create_warehouse(spark: SparkSession, source: Source) -> DataFrame:
    """Create a warehouse seeded with the source's base dimensions, and list its tables and views."""
    warehouse = Warehouse(spark, *scratch_location(spark))
    warehouse.create(open_tables(spark, source))
    objects = [(name, "table", warehouse.read(name)) for name in TABLES]
    objects += [(view.name, "view", warehouse.view(view)) for view in VIEWS]
    return union_all(
        df.agg(
            F.lit(name).alias("object_name"),
            F.lit(kind).alias("kind"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
        )
        for name, kind, df in objects
    )


def load_municipalities(spark: SparkSession, source: Source) -> DataFrame:
    """Load the JSON register into the municipality dimension, inserting only new codes."""
    warehouse, read = _open_trial_warehouse(spark, source)
    load_register(warehouse, read(REGISTER))
    return _read_with_inserted_flag(warehouse, MUNICIPALITIES)


def load_mobile(spark: SparkSession, source: Source) -> DataFrame:
    """Load the zipped wide and long mobile extracts, and return the resulting fact table."""
    warehouse, read = _open_trial_warehouse(spark, source)
    load_archives(warehouse, MOBILE, read("arquivos_zip"))
    return _read_with_inserted_flag(warehouse, MOBILE_FACTS).select(
        "id", *MOBILE_FACT, "inserted"
    )


def load_broadband(spark: SparkSession, source: Source) -> DataFrame:
    """Load the zipped broadband extracts, and return the resulting fact table."""
    warehouse, read = _open_trial_warehouse(spark, source)
    load_archives(warehouse, BROADBAND, read("arquivos_zip"))
    return _read_with_inserted_flag(warehouse, BROADBAND_FACTS).select(
        "id", *BROADBAND_FACT, "inserted"
    )


def _select_audit_columns(audit: DataFrame) -> DataFrame:
    return audit.select(
        "tabela_destino",
        extract_source_id(F.col("arquivo_origem")).alias("source_id"),
        "status",
        "linhas_inseridas",
        "linhas_ignoradas",
        "linhas_erro",
    )


def load_all(
    spark: SparkSession,
    source: Source,
    step: str = "all",
    first_year: int = DEFAULT_WINDOW.first,
    last_year: int = DEFAULT_WINDOW.last,
) -> DataFrame:
    """Run the selected loads, dimension first, and return the audit trail of the run."""
    options = LoadOptions(YearWindow(first_year, last_year))
    return _select_audit_columns(
        run_loads(*_open_trial_warehouse(spark, source), step, options)
    )


def load_unpacked_files(spark: SparkSession, source: Source) -> DataFrame:
    """Load the register and the CSV files that landed uncompressed, and return the audit trail."""
    return _select_audit_columns(
        run_loads(*_open_trial_warehouse(spark, source), unpacked=True)
    )


def archives_to_market_share(spark: SparkSession, source: Source) -> DataFrame:
    """Load the landed files into an empty warehouse, then read its market share view."""
    read = open_tables(spark, source)
    warehouse = Warehouse(spark, *scratch_location(spark))
    warehouse.create(read)
    load_register(warehouse, read(REGISTER))
    load_archives(warehouse, MOBILE, read("arquivos_zip"))
    return warehouse.view(MARKET_SHARE)


def _run_trial_merge(
    spark: SparkSession,
    source: Source,
    feed: Feed,
    name: str,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    warehouse, read = _open_trial_warehouse(spark, source)
    load_lines(warehouse, feed, read_repartitioned_lines(read, name), name, options)
    return warehouse.written(FACT_TABLE_BY_FEED[feed.name])


def merge_mobile_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Insert the first long-format mobile line for each new key, and return the inserted facts."""
    return _run_trial_merge(spark, source, MOBILE, "movel_linhas").select(*MOBILE_FACT)


def merge_mobile_wide_summed(spark: SparkSession, source: Source) -> DataFrame:
    """Insert wide-format mobile lines, summed per key, and return the inserted facts."""
    inserted = _run_trial_merge(
        spark, source, MOBILE, "movel_colunas", LoadOptions(sum_mobile=True)
    )
    return inserted.select(*MOBILE_FACT)


def backfill_year_window(
    spark: SparkSession, source: Source, first_year: int = 2019, last_year: int = 2019
) -> DataFrame:
    """Backfill mobile lines for years outside the default window, and return the inserted facts."""
    options = LoadOptions(YearWindow(first_year, last_year))
    return _run_trial_merge(spark, source, MOBILE, "movel_linhas", options).select(
        *MOBILE_FACT
    )


def merge_broadband_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Insert broadband lines, summed per archive member, and return the inserted facts."""
    return _run_trial_merge(spark, source, BROADBAND, "banda_larga_linhas").select(
        *BROADBAND_FACT
    )


def merge_broadband_nulls_distinct(spark: SparkSession, source: Source) -> DataFrame:
    """Return the facts that a load and its rerun insert when null labels never conflict, as in SQL."""
    warehouse, read = _open_trial_warehouse(spark, source)
    name = "banda_larga_linhas"
    options = LoadOptions(insert=InsertPolicy(nulls_distinct=True))
    with Scratch(spark, "offers") as scratch:
        batch_cache = StagedBatchCache(scratch)
        load_lines(
            warehouse,
            BROADBAND,
            read_repartitioned_lines(read, name),
            name,
            options,
            batch_cache,
        )
        first_load_max_id = warehouse.last_id(BROADBAND_FACTS)
        load_lines(
            warehouse,
            BROADBAND,
            read_repartitioned_lines(read, name),
            name,
            options,
            batch_cache,
        )
    return warehouse.written(BROADBAND_FACTS).select(
        F.when(F.col("id") <= first_load_max_id, 1).otherwise(2).alias("load_number"),
        *BROADBAND_FACTS.key,
        "fonte_arquivo",
        "acessos_total",
    )


def replay_quarantine(spark: SparkSession, source: Source) -> DataFrame:
    """Load mobile lines, refresh the municipalities, then replay quarantined rows that are now valid.

    Returns the facts inserted by the replay, with the number of rows `released` for each key.
    """
    warehouse, read = _open_trial_warehouse(spark, source)
    load_lines(
        warehouse,
        MOBILE,
        read_repartitioned_lines(read, "movel_linhas"),
        "movel_linhas",
    )
    load_register(warehouse, read(REGISTER))
    max_id_before_replay = warehouse.last_id(MOBILE_FACTS)
    key_cols = list(MOBILE_FACTS.key)
    released = (
        reprocess_quarantine(warehouse, MOBILE_FACTS)
        .groupBy(*key_cols)
        .agg(F.min("posicao").alias("posicao"), F.count("*").alias("released"))
    )
    inserted = warehouse.written(MOBILE_FACTS).filter(
        F.col("id") > max_id_before_replay
    )
    return inserted.join(released, key_cols).select(
        *key_cols, "posicao", "acessos_total", "released"
    )


def restate_revised_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the mobile counts from the latest delivery, and return all facts.

    `action` indicates whether a fact was inserted, updated or unchanged. Only the changed facts
    are shuffled for that lookup.
    """
    warehouse, read = _open_trial_warehouse(spark, source)
    table = FLAGGED_MOBILE_FACTS
    is_restated = F.col("restated").isNotNull()
    changes = upsert_mobile(
        warehouse,
        read_repartitioned_lines(read, "movel_linhas"),
        "movel_linhas",
        written_as=table,
    )
    facts = union_all([warehouse.inherited(MOBILE_FACTS), warehouse.written(table)])
    changed_facts = facts.filter(is_restated).join(changes, list(table.key), "left")
    return (
        union_all([facts.filter(~is_restated), changed_facts])
        .select(*table.key, *MOBILE_COUNTS, "fonte_arquivo", "action")
        .fillna({"action": "unchanged"})
    )


def apply_municipality_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Apply the register's name and state changes, and return the updated dimension."""
    warehouse, read = _open_trial_warehouse(spark, source)
    update_municipalities(warehouse, read(REGISTER))
    return warehouse.read(MUNICIPALITIES)


def dedupe_broadband_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate broadband facts by key, keeping the first inserted row, and return the table."""
    warehouse, _ = _open_trial_warehouse(spark, source)
    deduplicate_facts(warehouse, BROADBAND_FACTS)
    return warehouse.read(BROADBAND_FACTS).select("id", *BROADBAND_FACT)


def undo_loads(
    spark: SparkSession, source: Source, cutoff: str = "2025-07-01T00:00Z"
) -> DataFrame:
    """Roll back all fact loads since an ISO timestamp, and total the retained and withdrawn facts."""
    warehouse, _ = _open_trial_warehouse(spark, source)
    cutoff_ts = datetime.fromisoformat(cutoff)
    run_concurrently(
        spark, [partial(withdraw_since, warehouse, table, cutoff_ts) for table in FACTS]
    )
    facts = union_all(
        warehouse.read(source_table).withColumns(
            {"tabela_destino": F.lit(table.name), "stays": F.lit(source_table == table)}
        )
        for table in FACTS
        for source_table in (table, withdrawn_facts_table(table))
    )
    is_retained = F.col("stays")
    total = F.col("acessos_total")
    return facts.groupBy("tabela_destino", MONTH, "id_operadora").agg(
        F.count_if(is_retained).alias("kept"),
        F.count_if(~is_retained).alias("withdrawn"),
        sum_or_zero(F.when(is_retained, total)).alias("kept_acessos"),
        sum_or_zero(F.when(~is_retained, total)).alias("withdrawn_acessos"),
    )
