"""Reports on the fixed broadband market."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accessmart.functions.dates import month_index
from accessmart.functions.numbers import or_zero, percentage, sum_or_zero
from accessmart.loads.offers import BROADBAND_GRAIN, sum_broadband
from accessmart.operators.conform import cast_period_columns
from accessmart.operators.constraints import split_rejects, with_reject_reasons
from accessmart.operators.dimensions import with_carrier_name, with_state
from accessmart.operators.frames import (
    latest_period,
    partition_total,
    sums_or_zero,
    union_all,
)
from accessmart.operators.ranking import first_per_key
from accessmart.plans.conformed import conform_broadband
from accessmart.rules import DEFAULT_WINDOW, MEDIA, MONTH, YearWindow, count_columns
from accessmart.sources.tables import Source, open_tables, read_table
from accessmart.warehouse.schema import BROADBAND_FACTS
from accessmart.warehouse.views import TECHNOLOGY_MIX


def broadband_technology_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Report broadband accesses per month, state and technology, split by medium."""
    return TECHNOLOGY_MIX.over(open_tables(spark, source))


def technology_mix_from_extract(
    spark: SparkSession, source: Source, window: YearWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the technology mix directly from extract lines, deduplicating redelivered records."""
    read = open_tables(spark, source)
    aggregated = sum_broadband(conform_broadband(spark, read, window), ["membro"])
    valid, _ = split_rejects(
        with_reject_reasons(aggregated, BROADBAND_FACTS.rules, read)
    )
    facts = first_per_key(valid, BROADBAND_GRAIN, ["posicao"])
    return TECHNOLOGY_MIX.over(read, cast_period_columns(facts))


def broadband_market_share(spark: SparkSession, source: Source) -> DataFrame:
    """Report each carrier's share of total and fibre broadband accesses per state and month."""
    read = open_tables(spark, source)
    facts = with_state(read("fato_banda_larga"), read).withColumnRenamed(
        "acessos_total", "acessos"
    )
    measures = ("acessos", "acessos_fibra")
    totals = facts.groupBy(MONTH, "sigla_uf", "id_operadora").agg(
        *sums_or_zero(measures)
    )
    return (
        with_carrier_name(totals, read)
        .select(MONTH, "sigla_uf", "nome_operadora", *measures)
        .withColumn("total_uf", partition_total("acessos", MONTH, "sigla_uf"))
        .withColumn("fibra_uf", partition_total("acessos_fibra", MONTH, "sigla_uf"))
        .withColumn("market_share_pct", percentage("acessos", "total_uf"))
        .withColumn("fibre_share_pct", percentage("acessos_fibra", "fibra_uf"))
    )


def speed_tier_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Report each speed tier's share of accesses per state and month, and its prior-year share."""
    read = open_tables(spark, source)
    tier_cols = ("sigla_uf", "velocidade_contratada")
    year_ago_window = (
        Window.partitionBy(*tier_cols)
        .orderBy(month_index(MONTH))
        .rangeBetween(-12, -12)
    )
    return (
        with_state(read("fato_banda_larga"), read)
        .groupBy(MONTH, *tier_cols)
        .agg(sum_or_zero("acessos_total").alias("acessos"))
        .withColumn("total_uf", partition_total("acessos", MONTH, "sigla_uf"))
        .withColumn("share_pct", percentage("acessos", "total_uf"))
        .withColumn("share_pct_year_ago", F.max("share_pct").over(year_ago_window))
        .drop("total_uf")
    )


def fibre_overtake(spark: SparkSession, source: Source) -> DataFrame:
    """Find when fibre first exceeded all other media combined in each municipality.

    `leading_since` is the first month of its current uninterrupted lead.
    """
    non_fibre_counts = [
        or_zero(name) for name in count_columns(MEDIA) if name != "acessos_fibra"
    ]
    monthly = (
        read_table(spark, source, "fato_banda_larga")
        .groupBy("cod_ibge", MONTH)
        .agg(
            (F.sum(or_zero("acessos_fibra") - sum(non_fibre_counts)) > 0).alias("leads")
        )
    )
    is_leading, month = F.col("leads"), F.col(MONTH)
    last_non_leading_month = F.max(F.when(~is_leading, month)).over(
        Window.partitionBy("cod_ibge")
    )
    in_current_streak = F.coalesce(month > last_non_leading_month, F.lit(True))
    return (
        monthly.withColumn("for_good", in_current_streak)
        .groupBy("cod_ibge")
        .agg(
            F.count("*").cast("int").alias("months"),
            F.count_if(is_leading).cast("int").alias("leading_months"),
            F.min(F.when(is_leading, month)).alias("first_lead"),
            F.min(F.when(F.col("for_good"), month)).alias("leading_since"),
        )
    )


def fixed_mobile_convergence(spark: SparkSession, source: Source) -> DataFrame:
    """Report where each carrier sells mobile, broadband or both, per state and month."""
    read = open_tables(spark, source)
    key_cols = (MONTH, "id_operadora", "cod_ibge")
    facts = union_all(
        read(table).select(*key_cols, F.col("acessos_total").alias(service))
        for table, service in (("fato_movel", "mobile"), ("fato_banda_larga", "fixed"))
    )
    has_mobile = F.col("mobile") > 0
    has_fixed = F.col("fixed") > 0
    totals = (
        facts.groupBy(*key_cols)
        .agg(*sums_or_zero(["mobile", "fixed"]))
        .filter(has_mobile | has_fixed)
    )

    def sum_accesses_if(service: str, condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col(service)))

    return (
        with_state(totals, read)
        .groupBy(MONTH, "sigla_uf", "id_operadora")
        .agg(
            F.count_if(has_mobile & has_fixed).alias("both_services"),
            F.count_if(~has_fixed).alias("mobile_only"),
            F.count_if(~has_mobile).alias("fixed_only"),
            sum_accesses_if("mobile", has_mobile).alias("mobile_acessos"),
            sum_accesses_if("fixed", has_fixed).alias("fixed_acessos"),
            sum_accesses_if("mobile", has_mobile & has_fixed).alias("converged_mobile"),
            sum_accesses_if("fixed", has_mobile & has_fixed).alias("converged_fixed"),
        )
    )


def unserved_municipalities(spark: SparkSession, source: Source) -> DataFrame:
    """List municipalities with no mobile or no broadband accesses in that service's latest month.

    The other reports start from the fact tables and therefore omit them. `last_mobile` and
    `last_broadband` are the last months with accesses, which distinguish a discontinued service
    from one that was never available.
    """
    read = open_tables(spark, source)
    municipalities = read("dim_municipios").select(
        "cod_ibge", "nome_municipio", "sigla_uf"
    )
    missing_services = []
    for service, table in (("mobile", "fato_movel"), ("broadband", "fato_banda_larga")):
        facts, last_col = read(table), f"last_{service}"
        served = facts.filter(F.col("acessos_total") > 0)
        last_served = served.groupBy("cod_ibge").agg(F.max(MONTH).alias(last_col))
        municipalities = municipalities.join(last_served, "cod_ibge", "left")
        missing_services.append(
            F.when(
                F.col(last_col).isNull() | (F.col(last_col) < latest_period(facts)),
                service,
            )
        )
    return municipalities.withColumn(
        "lacks", F.concat_ws(",", *missing_services)
    ).filter("lacks <> ''")
