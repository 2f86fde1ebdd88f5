"""Profiles of raw extract lines that surface data quality issues hidden by lenient casting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accessmart.functions.dates import month_index, utc_day
from accessmart.functions.labels import matching_classes
from accessmart.functions.numbers import number
from accessmart.operators.conform import conform_broadband
from accessmart.operators.frames import union_all
from accessmart.operators.ranking import hash_prefixed_key, top_per_group
from accessmart.rules import (
    BILLING,
    DEFAULT_WINDOW,
    GENERATIONS,
    MEDIA,
    MONTH,
    YearWindow,
)
from accessmart.sources.tables import (
    Source,
    read_repartitioned_lines,
    open_tables,
    read_table,
)

_DOTTED_THOUSANDS = r"\A *+[0-9]{1,3}(?:\.[0-9]{3})++ *+\z"

_LABEL_FAMILIES = {
    "generation": ("movel_linhas", "tecnologia_geracao", GENERATIONS),
    "billing": ("movel_linhas", "modalidade_de_cobranca", BILLING),
    "medium": ("banda_larga_linhas", "tecnologia", MEDIA),
}


def numeric_cell_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count numeric cells that casting would default, truncate or misparse, by broadband member."""
    lines = read_repartitioned_lines(open_tables(spark, source), "banda_larga_linhas")
    cells = lines.unpivot(
        "membro", ["ano", "mes", "cod_ibge", "acessos"], "column_name", "cell"
    )
    cell, value = F.col("cell"), F.col("value")
    return (
        cells.withColumn("value", number(cell))
        .groupBy("membro", "column_name")
        .agg(
            F.count_if(cell.isNull()).alias("null_cells"),
            F.count_if(cell.isNotNull() & value.isNull()).alias("not_number"),
            F.count_if(value == F.rint(value)).alias("whole"),
            F.count_if(value != F.rint(value)).alias("fractional"),
            F.count_if(value < 0).alias("negative"),
            F.count_if(cell.contains(".") & cell.rlike(_DOTTED_THOUSANDS)).alias(
                "dotted_thousands"
            ),
        )
    )


def label_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """List every label with the classes it matches, to find unmatched or ambiguous labels."""
    read = open_tables(spark, source)
    family_dfs = []
    for family, (table, column, classes) in _LABEL_FAMILIES.items():
        raw_counts = (
            read(table).groupBy(column).count().withColumn("label", F.upper(column))
        )
        label_counts = raw_counts.groupBy("label").agg(F.sum("count").alias("lines"))
        matches = matching_classes(F.col("label"), classes)
        family_dfs.append(
            label_counts.select(
                F.lit(family).alias("family"),
                "label",
                F.array_join(matches, ",").alias("classes"),
                F.size(matches).alias("class_count"),
                "lines",
            )
        )
    return union_all(family_dfs)


def late_arrival_profile(
    spark: SparkSession, source: Source, window: YearWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Report how many months late broadband records arrive, and whether they are new or resent."""
    lines = read_repartitioned_lines(open_tables(spark, source), "banda_larga_linhas")
    conformed_df = conform_broadband(lines, window)
    key = ("cod_ibge", MONTH, "nome_operadora", "tecnologia", "velocidade_contratada")
    lag = month_index(utc_day("recebido_em")) - month_index(MONTH)
    arrivals = (
        conformed_df.dropna(subset=[MONTH])
        .groupBy(*key, lag.alias("lag_months"))
        .count()
    )
    key_window = Window.partitionBy(*hash_prefixed_key(key))
    is_first = F.col("lag_months") == F.min("lag_months").over(key_window)
    return (
        arrivals.withColumn("is_first", is_first)
        .groupBy(MONTH, "lag_months")
        .agg(
            F.sum("count").alias("lines"),
            F.count_if("is_first").alias("new_keys"),
            F.sum(F.when(F.col("is_first"), 0).otherwise(F.col("count"))).alias(
                "resent_lines"
            ),
        )
    )


def heavy_hitter_keys(
    spark: SparkSession, source: Source, percent: int = 1
) -> DataFrame:
    """Find the IBGE codes and company names that occur in at least `percent` of broadband lines.

    Both columns have low cardinality relative to the row count, so partial aggregation makes exact
    counts as cheap as a sketch.
    """
    lines = read_table(spark, source, "banda_larga_linhas")
    cells = lines.unpivot([], ["cod_ibge", "empresa"], "column_name", "cell").dropna()
    counts = cells.groupBy("column_name", "cell").agg(
        F.count("*").alias("estimated_lines")
    )
    total_lines = lines.select(F.count("*")).scalar()
    return counts.filter(F.col("estimated_lines") * 100 >= total_lines * percent)


def sample_members_for_audit(
    spark: SparkSession, source: Source, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of lines from each broadband member for manual review.

    `weight` is the number of the member's lines that each sampled line represents.
    """
    lines = read_table(spark, source, "banda_larga_linhas")
    output_columns = ("posicao", "membro", "cod_ibge", "empresa", "acessos")
    random_order = [F.xxhash64("posicao", F.lit(seed)), "posicao"]
    weight = F.count("*") / F.least(F.count("*"), F.lit(size))
    weights = lines.groupBy("membro").agg(weight.alias("weight"))
    sample = top_per_group(
        lines.select(*output_columns), ["membro"], random_order, size
    )
    return sample.join(weights, "membro").select(*output_columns, "weight")
