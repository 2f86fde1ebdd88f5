"""Reports that update incrementally as files are added to a table's folder, in any order.

Each job stores its checkpoint, state and output in `state_dir`. Reusing a `state_dir` processes only
new files; omitting it starts from scratch. A run processes all available input in micro-batches of
about `batch_bytes`, or smaller ones if the state partitions cannot handle that much at once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessmart.functions.dates import utc_day
from accessmart.functions.numbers import number, percentage, whole
from accessmart.operators.conform import cast_lines_in_window
from accessmart.operators.dimensions import with_carrier_name, with_state
from accessmart.operators.frames import partition_total, union_all
from accessmart.operators.joins import lookup
from accessmart.operators.ranking import first_per_key, hash_prefixed_key
from accessmart.rules import DEFAULT_WINDOW, MONTH, YearWindow
from accessmart.sources.tables import open_tables, read_table, stream_table, table_bytes
from accessmart.storage.scratch import output_folder
from accessmart.streaming.runs import (
    log_updates,
    maintain_report,
    estimate_state_sizing,
)

BATCH_BYTES = 2**36

FIGURE = ("ano", "mes", "cod_ibge", "empresa", "tecnologia", "velocidade")


def stream_market_share(
    spark: SparkSession,
    folder: str,
    state_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain a market share table. A late fact updates all shares for its month and state."""
    read = open_tables(spark, folder)
    facts_df = with_state(stream_table(spark, folder, "fato_movel", batch_bytes), read)
    totals_df = (
        with_carrier_name(facts_df, read)
        .groupBy(MONTH, "sigla_uf", "nome_operadora")
        .agg(F.sum("acessos_total").alias("acessos"))
    )

    def with_shares(df: DataFrame) -> DataFrame:
        df = df.withColumn("total_uf", partition_total("acessos", MONTH, "sigla_uf"))
        return df.withColumn("market_share_pct", percentage("acessos", "total_uf"))

    return maintain_report(
        totals_df, output_folder(spark, state_dir, "market-share"), with_shares
    )


def stream_delivery_quality(
    spark: SparkSession,
    folder: str,
    state_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Track row counts and data quality errors for each day's broadband delivery."""
    lines_df = stream_table(spark, folder, "banda_larga_linhas", batch_bytes)
    typed_df = lines_df.withColumn("cod_ibge", whole(F.col("cod_ibge")))
    known_codes_df = read_table(spark, folder, "dim_municipios").select(
        "cod_ibge", F.lit(1).alias("known")
    )
    code = F.col("cod_ibge")
    daily_metrics_df = (
        lookup(typed_df, known_codes_df, ["cod_ibge"], "left")
        .groupBy(utc_day("recebido_em").alias("delivery_day"))
        .agg(
            F.count("*").alias("lines"),
            (F.count("*") - F.count_if(whole(F.col("mes")).between(1, 12))).alias(
                "bad_month"
            ),
            F.count_if(code.isNull()).alias("no_code"),
            F.count_if(code.isNotNull() & F.col("known").isNull()).alias(
                "unknown_code"
            ),
            F.count_if(number(F.col("acessos")).isNull()).alias("no_count"),
        )
    )
    return maintain_report(
        daily_metrics_df, output_folder(spark, state_dir, "delivery-quality")
    )


def stream_revision_tracker(
    spark: SparkSession,
    folder: str,
    state_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Track broadband counts revised by later deliveries, with their first and latest values."""
    state_folder = output_folder(spark, state_dir, "revisions")
    input_bytes = table_bytes(spark, folder, "banda_larga_linhas")
    num_partitions, batch_bytes = estimate_state_sizing(
        state_folder, input_bytes, batch_bytes
    )
    lines_df = stream_table(spark, folder, "banda_larga_linhas", batch_bytes)
    agg_df = lines_df.groupBy(*hash_prefixed_key(FIGURE)).agg(
        F.min_by("acessos", "posicao").alias("first_acessos"),
        F.max_by("acessos", "posicao").alias("latest_acessos"),
        F.max_by("membro", "posicao").alias("latest_membro"),
        F.count("*").alias("lines"),
    )
    redelivered_df = log_updates(
        agg_df,
        state_folder,
        num_partitions,
        lambda updates_df: updates_df.filter(F.col("lines") > 1),
        lambda changelog_df: first_per_key(changelog_df, FIGURE, [F.desc("lines")]),
    )
    revised_df = redelivered_df.filter(~F.equal_null("first_acessos", "latest_acessos"))
    return revised_df.select(
        *FIGURE, "first_acessos", "latest_acessos", "latest_membro", "lines"
    )


def stream_feed_readiness(
    spark: SparkSession,
    folder: str,
    state_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    window: YearWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Report when both the mobile and broadband feeds have data for a municipality and month.

    The feeds are unioned and aggregated, so the state holds only two dates per month and
    municipality. A stream-stream join would keep every line in state and emit all matching pairs.
    """
    group_keys = (MONTH, "cod_ibge")
    feeds = {"mobile_on": "movel_linhas", "broadband_on": "banda_larga_linhas"}
    state_folder = output_folder(spark, state_dir, "readiness")
    input_bytes = sum(table_bytes(spark, folder, table) for table in feeds.values())
    num_partitions, batch_bytes = estimate_state_sizing(
        state_folder, input_bytes, batch_bytes
    )
    arrivals_df = union_all(
        cast_lines_in_window(stream_table(spark, folder, table, batch_bytes), window)
        .filter(F.col("mes").between(1, 12))
        .select(*group_keys, utc_day("recebido_em").alias(date_col))
        for date_col, table in feeds.items()
    )

    def get_first_arrivals(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            *(F.min(date_col).alias(date_col) for date_col in feeds)
        )

    matched_df = log_updates(
        get_first_arrivals(arrivals_df),
        state_folder,
        num_partitions,
        lambda df: df.dropna(),
        get_first_arrivals,
    )
    return matched_df.withColumns(
        {"ready_on": F.greatest(*feeds), "wait_days": F.abs(F.datediff(*feeds))}
    )
