"""Reports on the mobile market."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accessmart.functions.dates import month_index
from accessmart.functions.numbers import fits_int, or_zero, percentage, sum_or_zero
from accessmart.operators.conform import cast_period_columns
from accessmart.operators.dimensions import (
    with_carrier_id,
    with_carrier_name,
    with_region,
    with_state,
)
from accessmart.operators.frames import (
    TableReader,
    latest_snapshot,
    partition_total,
    sums,
    sums_or_zero,
)
from accessmart.operators.ranking import top_per_group
from accessmart.plans.conformed import conform_mobile_wide
from accessmart.rules import (
    BILLING,
    DEFAULT_WINDOW,
    GENERATIONS,
    MONTH,
    YearWindow,
    count_columns,
)
from accessmart.sources.tables import Source, open_tables, read_table
from accessmart.warehouse.views import MARKET_SHARE, penetration_view

# Accuracy for `percentile_approx`; the maximum relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 2000


def _total_accesses() -> Column:
    return sum_or_zero("acessos_total").alias("acessos")


def _read_facts_with_state(read: TableReader, *attributes: str) -> DataFrame:
    return with_state(read("fato_movel"), read, *attributes)


def mobile_market_share(spark: SparkSession, source: Source) -> DataFrame:
    """Report each carrier's share of a state's mobile accesses per month."""
    return MARKET_SHARE.over(open_tables(spark, source))


def penetration_4g5g(
    spark: SparkSession, source: Source, missing_as_zero: bool = False
) -> DataFrame:
    """Report 4G plus 5G as a share of each municipality's accesses in the latest month.

    The share is null if the 4G or 5G count is missing, unless `missing_as_zero` is set.
    """
    return penetration_view(missing_as_zero).over(open_tables(spark, source))


def market_share_from_extract(
    spark: SparkSession, source: Source, window: YearWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute market shares directly from a wide extract, summing rows without deduplication."""
    read = open_tables(spark, source)
    conformed = conform_mobile_wide(spark, read, window).filter(
        fits_int(F.col("acessos_total"))
    )
    return MARKET_SHARE.over(
        read, cast_period_columns(with_carrier_id(conformed, read))
    )


def market_share_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly market shares by state, by region and for the country in one table."""
    read = open_tables(spark, source)
    by_state = (
        _read_facts_with_state(read)
        .groupBy(MONTH, "sigla_uf", "id_operadora")
        .agg(
            _total_accesses(),
            F.count_if(F.col("acessos_total") > 0).alias("municipalities"),
        )
    )
    country_keys = [MONTH, "nome_operadora"]
    region_keys = [*country_keys, "nome_regiao"]
    state_keys = [*region_keys, "sigla_uf"]
    level = (
        F.when(F.grouping("nome_regiao") == 1, "country")
        .when(F.grouping("sigla_uf") == 1, "region")
        .otherwise("state")
    )
    area_keys = (MONTH, "level", "nome_regiao", "sigla_uf")
    return (
        with_carrier_name(with_region(by_state, read), read)
        .groupingSets([state_keys, region_keys, country_keys], *state_keys)
        .agg(level.alias("level"), *sums(["acessos", "municipalities"]))
        .withColumn("area_total", partition_total("acessos", *area_keys))
        .select(*area_keys, "nome_operadora", "acessos", "area_total", "municipalities")
        .withColumn("market_share_pct", percentage("acessos", "area_total"))
    )


def market_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Herfindahl-Hirschman index (HHI) per municipality and month."""
    accesses = F.col("acessos_total")
    market_total = F.sum(accesses).cast("double")
    facts = read_table(spark, source, "fato_movel").filter(accesses > 0)
    return facts.groupBy(MONTH, "cod_ibge").agg(
        F.count("*").cast("int").alias("carriers"),
        F.sum(accesses).alias("acessos"),
        (F.max(accesses) * 100.0 / market_total).alias("top_share"),
        (
            F.sum(accesses.cast("double") * accesses)
            / (market_total * market_total)
            * 10_000
        ).alias("hhi"),
    )


def market_leader_changes(spark: SparkSession, source: Source) -> DataFrame:
    """List the months in which a municipality's leading carrier changed, and by what margin."""
    total = F.col("acessos_total")
    facts = read_table(spark, source, "fato_movel").filter(total > 0)
    # Both steps reuse this window to share one shuffle and one sort. Each partition holds at most
    # one fact row per month and carrier.
    window = Window.partitionBy("cod_ibge").orderBy(MONTH, total.desc(), "id_operadora")
    runner_up = F.when(
        F.lead(MONTH).over(window) == F.col(MONTH), F.lead(total).over(window)
    )
    is_leader = ~F.lag(MONTH).over(window).eqNullSafe(F.col(MONTH))
    flagged_facts = facts.withColumns(
        {"leads": is_leader, "margin": total - or_zero(runner_up)}
    )
    return (
        flagged_facts.filter("leads")
        .select(
            "cod_ibge",
            MONTH,
            F.lag(MONTH).over(window).alias("previous_month"),
            F.lag("id_operadora").over(window).alias("previous_leader"),
            F.col("id_operadora").alias("leader"),
            "margin",
        )
        .filter(F.col("leader") != F.col("previous_leader"))
    )


def mobile_net_additions(spark: SparkSession, source: Source) -> DataFrame:
    """Report month-over-month and year-over-year net additions per carrier and state."""
    read = open_tables(spark, source)
    facts = _read_facts_with_state(read)
    totals = facts.groupBy(MONTH, "sigla_uf", "id_operadora").agg(_total_accesses())
    month_window = Window.partitionBy("sigla_uf", "id_operadora").orderBy(
        month_index(MONTH)
    )

    def net_change(months: int) -> Column:
        return F.col("acessos") - F.max("acessos").over(
            month_window.rangeBetween(-months, -months)
        )

    prior_year_expr = "acessos - net_year"
    yoy_growth = F.when(
        F.expr(prior_year_expr) > 0, percentage("net_year", prior_year_expr)
    )
    return (
        totals.withColumns({"net_month": net_change(1), "net_year": net_change(12)})
        .withColumn("growth_year_pct", yoy_growth)
        .withColumn(
            "mean_12m", F.avg("acessos").over(month_window.rangeBetween(-11, 0))
        )
    )


def prepaid_postpaid_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Report the prepaid and postpaid shares of each carrier per state and month."""
    read = open_tables(spark, source)
    billing_cols = count_columns(BILLING)
    facts = _read_facts_with_state(read)
    totals = facts.groupBy(MONTH, "sigla_uf", "id_operadora").agg(
        _total_accesses(), *sums_or_zero(billing_cols)
    )
    return with_carrier_name(totals, read).select(
        MONTH,
        "sigla_uf",
        "nome_operadora",
        "acessos",
        *billing_cols,
        percentage("acessos_prepago", "acessos").alias("prepaid_pct"),
        percentage("acessos_pospago", "acessos").alias("postpaid_pct"),
    )


def capital_interior_generation_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Report each region's monthly 2G-5G access mix for capitals versus other municipalities."""
    read = open_tables(spark, source)
    facts = with_region(_read_facts_with_state(read, "capital"), read)
    mix = facts.groupBy(MONTH, "nome_regiao", "capital").agg(
        F.count_distinct("cod_ibge").alias("municipalities"),
        _total_accesses(),
        *sums_or_zero(count_columns(GENERATIONS)),
    )
    return mix.withColumn("pct_4g5g", percentage("acessos_4g + acessos_5g", "acessos"))


def five_g_rollout(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly 5G launches and cumulative municipality coverage per carrier and state."""
    read = open_tables(spark, source)
    facts_5g = read("fato_movel").filter(F.col("acessos_5g") > 0)
    launches = facts_5g.groupBy("id_operadora", "cod_ibge").agg(
        F.min(MONTH).alias(MONTH)
    )
    states = (
        read("dim_municipios")
        .groupBy("sigla_uf")
        .agg(F.count("*").alias("municipalities"))
    )
    cumulative_window = Window.partitionBy("id_operadora", "sigla_uf").orderBy(MONTH)
    return (
        with_state(launches, read)
        .groupBy("id_operadora", "sigla_uf", MONTH)
        .agg(F.count("*").alias("launched"))
        .withColumn("reached", F.sum("launched").over(cumulative_window))
        .join(states, "sigla_uf")
        .select(
            "id_operadora", "sigla_uf", MONTH, "launched", "reached", "municipalities"
        )
        .withColumn("reached_pct", percentage("reached", "municipalities"))
    )


def lowest_penetration_ranking(
    spark: SparkSession, source: Source, places: int = 5
) -> DataFrame:
    """Return each state's municipalities with the lowest 4G/5G share in the latest month."""
    read = open_tables(spark, source)
    totals = (
        latest_snapshot(read("fato_movel"))
        .groupBy("cod_ibge")
        .agg(
            sum_or_zero("acessos_total").alias("acessos_total"),
            (sum_or_zero("acessos_4g") + sum_or_zero("acessos_5g")).alias(
                "acessos_4g5g"
            ),
        )
    )
    shares = totals.filter(F.col("acessos_total") > 0).withColumn(
        "pct_4g5g", percentage("acessos_4g5g", "acessos_total")
    )
    output_cols = (
        "cod_ibge",
        "nome_municipio",
        "acessos_total",
        "acessos_4g5g",
        "pct_4g5g",
    )
    sort_order = ["pct_4g5g", F.desc("acessos_total"), "cod_ibge"]
    shares_with_state = with_state(shares, read, "nome_municipio")
    ranked = top_per_group(shares_with_state, ["sigla_uf"], sort_order, places)
    return ranked.select("sigla_uf", "place", *output_cols)


def approx_access_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of a carrier's municipal totals per month."""
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    facts = read_table(spark, source, "fato_movel").dropna(subset=["acessos_total"])
    estimates = facts.groupBy(MONTH, "id_operadora").agg(
        F.count("*").alias("facts"),
        F.percentile_approx(
            "acessos_total", list(levels.values()), QUANTILE_ACCURACY
        ).alias("all"),
    )
    quantiles = {name: F.col("all")[index] for index, name in enumerate(levels)}
    return estimates.withColumns(quantiles).drop("all")
