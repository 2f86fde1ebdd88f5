"""Time series of mobile access totals per carrier and municipality.

A series has at most one fact row per month, so the number of months bounds each window partition.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from accessmart.functions.dates import month_index
from accessmart.operators.fixed_effects import period_effects
from accessmart.operators.frames import latest_period
from accessmart.rules import MONTH
from accessmart.sources.tables import Source, read_table

SERIES = ("id_operadora", "cod_ibge")

HISTORY_MONTHS = 6
MIN_HISTORY = 3
ANOMALY_FACTOR = 3
MIN_TREND_POINTS = 6
FORECAST_MONTHS = 3


def _get_observations(facts: DataFrame) -> DataFrame:
    return facts.select(*SERIES, MONTH, "acessos_total").dropna(
        subset=["acessos_total"]
    )


def _series_window() -> WindowSpec:
    # Sort comparisons are fastest on the first column, so put the high-cardinality key first.
    return Window.partitionBy("cod_ibge", "id_operadora").orderBy(MONTH)


def series_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """List the ranges of missing months between consecutive observations in each series."""
    next_observed_month = F.lead(MONTH).over(_series_window())
    gaps = _get_observations(read_table(spark, source, "fato_movel")).select(
        *SERIES,
        F.add_months(MONTH, 1).alias("gap_start"),
        F.add_months(next_observed_month, -1).alias("gap_end"),
        (month_index(next_observed_month) - month_index(MONTH) - 1).alias("months"),
        F.col("acessos_total").alias("acessos_before"),
        F.lead("acessos_total").over(_series_window()).alias("acessos_after"),
    )
    return gaps.filter(F.col("months") > 0)


def carry_forward_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """Forward-fill each series through the latest month with its last known total."""
    facts = read_table(spark, source, "fato_movel")
    valid_until = F.coalesce(
        F.add_months(F.lead(MONTH).over(_series_window()), -1), latest_period(facts)
    )
    month_offsets = F.sequence(
        F.lit(0), month_index("valid_until") - month_index(MONTH)
    )
    return (
        _get_observations(facts)
        .withColumn("valid_until", valid_until)
        .withColumn("age_months", F.explode(month_offsets))
        .select(
            *SERIES,
            F.add_months(MONTH, "age_months").alias(MONTH),
            F.col("acessos_total").alias("acessos"),
            F.col(MONTH).alias("reported_on"),
            "age_months",
        )
    )


def access_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Flag spikes and drops relative to the rolling median of the previous six months.

    This catches errors such as a misparsed thousands separator.
    """
    lookback_window = (
        _series_window().orderBy(month_index(MONTH)).rangeBetween(-HISTORY_MONTHS, -1)
    )
    history = F.sort_array(F.collect_list("acessos_total").over(lookback_window))
    history_size = F.col("history_months")
    total = F.col("acessos_total").cast("bigint")
    middle_values = (
        F.get("history", F.shiftright(history_size - offset, 1)).cast("double")
        for offset in (1, 0)
    )
    baseline = F.col("baseline")
    direction = F.when(total > baseline * ANOMALY_FACTOR, "spike").when(
        total * ANOMALY_FACTOR < baseline, "drop"
    )
    return (
        _get_observations(read_table(spark, source, "fato_movel"))
        .withColumn("history", history)
        .withColumn("history_months", F.size("history"))
        .withColumn("baseline", sum(middle_values) / 2)
        .withColumn("direction", direction)
        .filter(
            (history_size >= MIN_HISTORY)
            & (baseline > 0)
            & F.col("direction").isNotNull()
        )
        .select(
            MONTH, *SERIES, "acessos_total", "history_months", "baseline", "direction"
        )
    )


def mobile_trend_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a linear trend to each series present in the latest month; forecast three months ahead.

    The moments are summed as integers, so the fit does not depend on row order.
    """
    facts = read_table(spark, source, "fato_movel")
    points = (
        _get_observations(facts)
        .withColumn("latest", latest_period(facts))
        .select(
            *SERIES,
            (month_index(MONTH) - month_index("latest")).cast("bigint").alias("x"),
            F.col("acessos_total").cast("bigint").alias("y"),
        )
    )
    x, y, n = F.col("x"), F.col("y"), F.count("*")
    scaled_covariance = n * F.sum(x * y) - F.sum(x) * F.sum(y)
    slope = F.try_divide(scaled_covariance, n * F.sum(x * x) - F.sum(x) * F.sum(x))
    trends = points.groupBy(*SERIES).agg(
        n.cast("int").alias("points"),
        slope.alias("slope"),
        ((F.sum(y) - slope * F.sum(x)) / n).alias("level"),
        F.bool_or(x == 0).alias("current"),
    )
    forecast = F.greatest(F.col("level") + FORECAST_MONTHS * F.col("slope"), F.lit(0.0))
    return (
        trends.filter(F.col("current") & (F.col("points") >= MIN_TREND_POINTS))
        .withColumn("forecast", forecast)
        .drop("current")
    )


def like_for_like_growth_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a like-for-like growth index per carrier, with its first month set to 100.

    Log totals are fitted with municipality and month fixed effects, so municipalities that enter,
    exit or have missing months do not bias the index.
    """
    facts = read_table(spark, source, "fato_movel").filter(F.col("acessos_total") > 0)
    log_totals = facts.withColumn("log_total", F.ln("acessos_total"))
    return period_effects(
        log_totals, "id_operadora", "cod_ibge", MONTH, "log_total"
    ).select(
        "id_operadora",
        MONTH,
        F.col("units").alias("municipalities"),
        (100 * F.exp("effect")).alias("growth_index"),
    )
