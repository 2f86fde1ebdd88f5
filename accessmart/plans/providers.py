"""Company-level analysis of the extracts. The warehouse maps most companies to a single carrier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessmart.functions.labels import contains_any
from accessmart.functions.numbers import fits_int, number, whole
from accessmart.functions.text import upper_name
from accessmart.operators.components import connected_components
from accessmart.operators.conform import cast_lines_in_window
from accessmart.operators.dimensions import with_state
from accessmart.operators.frames import TableReader, with_columns_no_pushdown
from accessmart.operators.joins import skew_join
from accessmart.operators.ranking import top_per_group
from accessmart.rules import CARRIER_RULES, DEFAULT_WINDOW, MONTH, YearWindow
from accessmart.sources.tables import (
    Source,
    read_repartitioned_lines,
    open_tables,
    read_table,
)
from accessmart.storage.scratch import stage

# 2^13 registers give a HyperLogLog sketch a standard error of about 1.2%.
SKETCH_BITS = 13


def _read_company_lines(read: TableReader, window: YearWindow) -> DataFrame:
    """Read broadband lines with a valid month in the window, a municipality code and a `company`."""
    lines = cast_lines_in_window(
        read_repartitioned_lines(read, "banda_larga_linhas"), window
    )
    with_company = with_columns_no_pushdown(
        lines, {"company": upper_name(F.col("empresa"))}
    )
    return with_company.dropna(subset=[MONTH, "company"])


def top_small_providers(
    spark: SparkSession,
    source: Source,
    places: int = 3,
    window: YearWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Rank the largest broadband companies that match no carrier rule, per state and month."""
    read = open_tables(spark, source)
    small_providers = _read_company_lines(read, window).filter(
        fits_int(F.col("acessos_total"))
        & ~contains_any(F.col("company"), CARRIER_RULES)
    )
    totals = (
        with_state(small_providers, read, lines=True)
        .groupBy(MONTH, "sigla_uf", "company")
        .agg(
            F.sum("acessos_total").alias("acessos"),
            F.count_distinct("cod_ibge").alias("municipalities"),
        )
    )
    ranked = top_per_group(
        totals, [MONTH, "sigla_uf"], [F.desc("acessos"), "company"], places
    )
    return ranked.select(
        MONTH, "sigla_uf", "place", "company", "acessos", "municipalities"
    )


def provider_entries_exits(
    spark: SparkSession, source: Source, window: YearWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count the broadband companies that enter and exit each municipality year over year."""
    if len(years := window.years) < 2:
        raise ValueError("entries and exits need a window of at least two years")
    active_lines = _read_company_lines(open_tables(spark, source), window).filter(
        F.col("acessos_total") >= 1
    )
    yearly_activity = active_lines.groupBy("cod_ibge", "company").agg(
        *(F.bool_or(F.col("ano") == year).alias(f"in_{year}") for year in years)
    )
    transitions = (
        F.struct(
            F.lit(year).alias("ano"),
            F.col(f"in_{year}").alias("now"),
            F.col(f"in_{year - 1}").alias("before"),
        )
        for year in years[1:]
    )
    is_active = F.col("now")
    was_active = F.col("before")
    return (
        yearly_activity.select("cod_ibge", F.inline(F.array(*transitions)))
        .filter(is_active | was_active)
        .groupBy("cod_ibge", "ano")
        .agg(
            F.count_if(is_active).alias("active"),
            F.count_if(is_active & ~was_active).alias("entries"),
            F.count_if(was_active & ~is_active).alias("exits"),
        )
    )


def approx_distinct_providers(
    spark: SparkSession, source: Source, window: YearWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Estimate distinct broadband companies per state and year, with subtotals and a grand total.

    Each line is added to one HyperLogLog sketch, and the totals are unions of those sketches.
    """
    read = open_tables(spark, source)
    lines = read_repartitioned_lines(read, "banda_larga_linhas").filter(
        F.trim("empresa") != ""
    )
    year = F.col("ano")
    typed = with_columns_no_pushdown(
        lines, {"ano": number(year), "cod_ibge": whole(F.col("cod_ibge"))}
    )
    sketch = F.hll_sketch_agg(upper_name(F.col("empresa")), SKETCH_BITS)
    return (
        with_state(
            typed.filter(year.between(window.first, window.last)), read, lines=True
        )
        .groupBy("sigla_uf", year.cast("int").alias("ano"))
        .agg(F.count("*").alias("lines"), sketch.alias("sketch"))
        .cube("sigla_uf", "ano")
        .agg(
            F.sum("lines").alias("lines"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("companies"),
        )
    )


def provider_ownership_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group broadband companies into connected components by shared past or present owners.

    Owners are economic groups. Each component (`family`) takes the company name that sorts first.
    """
    holdings = stage(
        read_table(spark, source, "banda_larga_linhas")
        .groupBy("empresa", "grupo_economico")
        .agg(F.min("posicao").alias("id"))
        .groupBy(
            upper_name(F.col("empresa")).alias("company"),
            upper_name(F.col("grupo_economico")).alias("owner"),
        )
        .agg(F.min("id").alias("id"))
        .dropna(subset=["company"]),
        "holdings",
    )
    # Use the position of each company's first line as its unique node ID.
    companies = holdings.groupBy("company").agg(
        F.min("id").alias("node"), F.count("owner").alias("owners")
    )
    ownership = holdings.dropna(subset=["owner"])
    ownership = stage(
        skew_join(ownership, companies, ["company"]).select("owner", "node"), "owned"
    )
    # Link each company to one anchor node per owner, connecting them without enumerating all pairs.
    anchors = ownership.groupBy("owner").agg(F.min("node").alias("b"))
    edges = skew_join(ownership, anchors, ["owner"]).select(
        F.col("node").alias("a"), "b"
    )

    members = stage(
        companies.join(connected_components(edges), "node", "left").select(
            "company", "owners", F.coalesce("component", "node").alias("component")
        ),
        "members",
    )
    components = members.groupBy("component").agg(
        F.min("company").alias("family"), F.count("*").alias("family_size")
    )
    return skew_join(members, components, ["component"]).select(
        "company", "family", "family_size", "owners"
    )
