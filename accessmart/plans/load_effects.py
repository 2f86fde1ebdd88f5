"""Dry-run reports of the rows that loads reject, skip or lose. The warehouse is not modified."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accessmart.functions.numbers import fits_int, number
from accessmart.operators.conform import (
    conform_broadband,
    conform_mobile,
    cast_mobile_lines,
)
from accessmart.operators.constraints import with_reject_reasons
from accessmart.operators.dimensions import with_carrier_id
from accessmart.operators.frames import alias_columns, union_all
from accessmart.operators.ranking import first_per_key, number_rows
from accessmart.plans.conformed import (
    broadband_grain_sum,
    conform_mobile_long,
    conform_mobile_wide,
)
from accessmart.rules import DEFAULT_WINDOW, MOBILE_COUNTS, MONTH, YearWindow
from accessmart.sources.tables import Source, read_repartitioned_lines, open_tables
from accessmart.storage.scratch import output_folder, save, stage
from accessmart.warehouse.audit import load_status
from accessmart.warehouse.schema import BROADBAND_FACTS, MOBILE_FACTS

NEXT_WINDOW = YearWindow(DEFAULT_WINDOW.first + 1, DEFAULT_WINDOW.last + 1)

_RAW_CELLS = ("ano", "mes", "cod_ibge", "empresa", "acessos")
_OUTCOMES = ("outside_years", "missing_key", "rejected", "already_stored")


def _write_quarantine(checked_df: DataFrame, target: str | None) -> DataFrame:
    """Write rejected and valid rows to separate partitions in one pass, and return the rejects."""
    verdict = F.when(F.col("reasons") == "", "valid").otherwise("quarantine")
    folder = output_folder(checked_df.sparkSession, target, "checked")
    saved_df = save(checked_df.withColumn("verdict", verdict), folder, "verdict")
    return saved_df.filter(F.col("verdict") == "quarantine")


def mobile_quarantine(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    window: YearWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Quarantine mobile lines that fail validation, with their raw values and all reject reasons.

    Rejects are written to `target/verdict=quarantine` and valid rows to `target/verdict=valid`.
    """
    read = open_tables(spark, source)
    lines = read_repartitioned_lines(read, "movel_linhas").withColumn(
        "raw", F.struct(*_RAW_CELLS)
    )
    checked_df = with_reject_reasons(
        conform_mobile(lines, window), MOBILE_FACTS.rules, read
    ).select(
        *(
            "posicao",
            "membro",
            "ano",
            "mes",
            MONTH,
            "cod_ibge",
            "nome_operadora",
            *MOBILE_COUNTS,
        ),
        F.when(F.col("reasons") != "", F.col("raw")).alias("raw"),
        "reasons",
    )
    return _write_quarantine(checked_df, target).select(
        "posicao", "membro", "raw.*", "reasons"
    )


def broadband_quarantine(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    window: YearWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Quarantine aggregated broadband rows that fail validation, with all reject reasons.

    Rejects are written to `target/verdict=quarantine` and valid rows to `target/verdict=valid`.
    """
    read = open_tables(spark, source)
    checked_df = with_reject_reasons(
        broadband_grain_sum(spark, read, window), BROADBAND_FACTS.rules, read
    )
    return _write_quarantine(checked_df, target).select(
        "first_posicao",
        "membro",
        "ano",
        "mes",
        "cod_ibge",
        "nome_operadora",
        "tecnologia",
        "velocidade_contratada",
        "acessos_total",
        "lines",
        "reasons",
    )


def batch_rollback_losses(
    spark: SparkSession,
    source: Source,
    batch_size: int = 500,
    window: YearWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Count the valid mobile rows that would be lost if an invalid row rolled back its batch."""
    read = open_tables(spark, source)
    checked_df = with_reject_reasons(
        conform_mobile_long(spark, read, window), MOBILE_FACTS.rules, read
    )
    flagged_df = stage(
        checked_df.select("membro", "posicao", (F.col("reasons") != "").alias("bad")),
        "rows",
    )
    batch_number = F.expr(f"row_index DIV {batch_size:d} + 1").alias("batch_number")
    is_committed = F.col("bad_rows") == 0
    valid_rows_lost = F.when(is_committed, 0).otherwise(
        F.col("batch_rows") - F.col("bad_rows")
    )
    return (
        number_rows(flagged_df, "membro", "posicao", "row_index")
        .groupBy("membro", batch_number)
        .agg(
            F.min("posicao").alias("first_posicao"),
            F.count("*").alias("batch_rows"),
            F.count_if("bad").alias("bad_rows"),
        )
        .withColumns({"committed": is_committed, "valid_rows_lost": valid_rows_lost})
    )


def load_funnel(
    spark: SparkSession, source: Source, window: YearWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Dry-run a mobile load, counting every line as dropped, rejected, skipped or inserted."""
    read = open_tables(spark, source)
    typed_df = cast_mobile_lines(read_repartitioned_lines(read, "movel_linhas"), window)
    enriched_df = with_carrier_id(typed_df, read, "left")
    key = ["ano", "mes", "id_operadora", "cod_ibge"]
    exclusion_reason = (
        F.when(~F.col("ano").between(window.first, window.last), "outside_years")
        .when(F.expr(" OR ".join(f"{name} IS NULL" for name in key)), "missing_key")
        .when(F.col("reasons") != "", "rejected")
    )
    is_valid = F.col("outcome").isNull()
    # Pre-aggregate by member to limit skew: even a hot key has at most one row per member.
    aggregated_df = (
        with_reject_reasons(enriched_df, MOBILE_FACTS.rules, read)
        .withColumn("outcome", exclusion_reason)
        .groupBy(
            "membro",
            "outcome",
            *(F.when(is_valid, F.col(name)).alias(name) for name in key),
        )
        .agg(F.count("*").alias("size"), F.min("posicao").alias("first"))
    )
    existing_keys = read("fato_movel").select(
        *key, F.lit("already_stored").alias("stored")
    )
    is_first = F.col("first") == F.min("first").over(Window.partitionBy(*key))
    classified_df = (
        aggregated_df.join(existing_keys, key, "left")
        .withColumn("outcome", F.coalesce("outcome", "stored", F.lit("new")))
        .withColumn("wins", (F.col("outcome") == "new") & is_first)
    )

    def count_lines(outcome: str) -> Column:
        return F.sum(F.when(F.col("outcome") == outcome, F.col("size")).otherwise(0))

    return classified_df.groupBy("membro").agg(
        F.sum("size").alias("lines"),
        *(count_lines(outcome).alias(outcome) for outcome in _OUTCOMES),
        (count_lines("new") - F.count_if("wins")).alias("repeated"),
        F.count_if("wins").alias("inserted"),
        load_status(count_lines("rejected")).alias("status"),
    )


def first_wins_loss(
    spark: SparkSession, source: Source, window: YearWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Measure the mobile accesses lost by deduplicating to the first row per key."""
    conformed_df = conform_mobile_wide(spark, source, window).filter(
        fits_int(F.col("acessos_total"))
    )
    key_stats = conformed_df.groupBy(MONTH, "nome_operadora", "cod_ibge").agg(
        F.count("*").alias("rows"),
        F.sum("acessos_total").alias("offered"),
        F.min_by("acessos_total", "posicao").alias("kept"),
    )
    return key_stats.groupBy(MONTH, "nome_operadora").agg(
        F.sum("rows").alias("offered_rows"),
        F.count("*").alias("kept_rows"),
        F.sum("offered").alias("offered_acessos"),
        F.sum("kept").alias("kept_acessos"),
        (F.sum("offered") - F.sum("kept")).alias("lost_acessos"),
    )


def ignored_revisions(
    spark: SparkSession, source: Source, window: YearWindow = DEFAULT_WINDOW
) -> DataFrame:
    """List stored mobile facts whose total differs from the one in the latest member.

    A regular load silently skips these; `restate_revised_facts` applies revisions.
    """
    read = open_tables(spark, source)
    key = list(MOBILE_FACTS.key)
    conformed_df = conform_mobile_long(spark, read, window).filter(
        fits_int(F.col("acessos_total"))
    )
    per_member_df = (
        with_carrier_id(conformed_df, read)
        .groupBy(*key, "membro")
        .agg(
            F.min("posicao").alias("posicao"),
            F.max("posicao").alias("last"),
            F.min_by("acessos_total", "posicao").alias("offered_total"),
        )
    )
    stored_total = F.col("acessos_total").cast("bigint").alias("stored_total")
    return (
        first_per_key(per_member_df, key, [F.desc("last")])
        .join(read("fato_movel").select(*key, stored_total), key)
        .filter(~F.equal_null("offered_total", "stored_total"))
        .select(*key, "membro", "posicao", "stored_total", "offered_total")
        .withColumn("difference", F.col("offered_total") - F.col("stored_total"))
    )


def year_window_impact(
    spark: SparkSession,
    source: Source,
    window: YearWindow = DEFAULT_WINDOW,
    proposed: YearWindow = NEXT_WINDOW,
) -> DataFrame:
    """Report the records that a proposed year window would add, drop or move to another year.

    A long-format mobile line with no parseable year defaults to the window's first year, so it is
    `redated`. Each layout is cast once over the combined year range and aggregated before the two
    windows are compared.
    """
    read = open_tables(spark, source)
    full_range = YearWindow(
        min(window.first, proposed.first), max(window.last, proposed.last)
    )

    def read_with_source_year(table: str) -> DataFrame:
        return read_repartitioned_lines(read, table).withColumn(
            "stated", number(F.col("ano"))
        )

    # Only broadband is filtered by the window before its year is truncated.
    layouts = {
        "movel_linhas": conform_mobile(
            read_with_source_year("movel_linhas"), full_range
        ).withColumn("stated", F.floor("stated")),
        "movel_colunas": conform_mobile_wide(spark, read, full_range).withColumn(
            "stated", F.col("ano")
        ),
        "banda_larga_linhas": conform_broadband(
            read_with_source_year("banda_larga_linhas"), full_range
        ),
    }
    totals = union_all(
        df.groupBy(F.lit(table).alias("source_table"), "stated", "nome_operadora").agg(
            F.count("*").alias("figures"), F.sum("acessos_total").alias("acessos")
        )
        for table, df in layouts.items()
    )

    def resolve_year(year_window: YearWindow) -> Column:
        year = F.coalesce("stated", F.lit(year_window.first))
        return F.when(
            year.between(year_window.first, year_window.last), year.cast("int")
        )

    old_year = resolve_year(window)
    new_year = resolve_year(proposed)
    effect = (
        F.when(old_year.isNull(), "enters")
        .when(new_year.isNull(), "leaves")
        .when(old_year != new_year, "redated")
        .otherwise("stays")
    )
    impact_columns = alias_columns(
        {"effect": effect, "ano": F.coalesce(new_year, old_year)}
    )
    return (
        totals.groupBy("source_table", *impact_columns, "nome_operadora")
        .agg(F.sum("figures").alias("figures"), F.sum("acessos").alias("acessos"))
        .dropna(subset=["ano"])
    )
