"""Models of broadband media: market segmentation, label imputation and migration flows."""

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accessmart.functions.labels import unique_class
from accessmart.functions.numbers import whole
from accessmart.functions.text import fold_accents
from accessmart.operators.classification import ContextClassifier
from accessmart.operators.clustering import fit_centres, nearest_centre
from accessmart.operators.dimensions import with_state
from accessmart.operators.frames import alias_columns, latest_snapshot, sums
from accessmart.rules import MEDIA, MONTH
from accessmart.sources.tables import (
    Source,
    read_repartitioned_lines,
    open_tables,
    read_table,
)
from accessmart.storage.scratch import stage


def _clip_at_zero(value: Column | str) -> Column:
    return F.greatest(value, F.lit(0))


def municipality_segments(
    spark: SparkSession, source: Source, segments: int = 8
) -> DataFrame:
    """Cluster municipalities by their share of each medium in the latest month.

    The clusters are at least as compact as grouping municipalities by their dominant medium.
    """
    if segments < len(MEDIA):
        raise ValueError(
            f"at least {len(MEDIA)} segments are needed, one for each medium"
        )
    totals = (
        latest_snapshot(read_table(spark, source, "fato_banda_larga"))
        .groupBy("cod_ibge")
        .agg(
            *(
                F.sum(_clip_at_zero(f"acessos_{medium}")).alias(medium)
                for medium in MEDIA
            )
        )
    )
    market_total = sum(map(F.col, MEDIA))
    shares = {f"share_{medium}": F.col(medium) / market_total for medium in MEDIA}
    dominant_medium = F.array_position(F.array(*MEDIA), F.greatest(*MEDIA))
    shares_df = totals.filter(market_total > 0).withColumns(
        {**shares, "largest": dominant_medium}
    )
    features = stage(shares_df.drop(*MEDIA), "media-shares")
    centres = fit_centres(features, list(shares), "largest", segments)
    return features.withColumn("segment", nearest_centre(list(shares), centres)).drop(
        "largest"
    )


def impute_missing_medium(
    spark: SparkSession, source: Source, held_out_year: str = "2025"
) -> DataFrame:
    """Train a classifier on labelled lines and predict the medium where technology is null.

    The features are speed band, speed band by company, and speed band by company and municipality.
    Labelled lines from `held_out_year` are excluded from training and scored with role `test`, so
    that accuracy can be measured.
    """
    speed_hash = F.xxhash64("velocidade")
    offer_hash = F.xxhash64(speed_hash, fold_accents(F.col("empresa")))
    local_offer_hash = F.xxhash64(offer_hash, whole(F.col("cod_ibge")))
    contexts = {
        "speed": speed_hash,
        "offer": offer_hash,
        "local_offer": local_offer_hash,
    }
    is_labelled = F.col("actual").isNotNull()
    role = (
        F.when(F.col("tecnologia").isNull(), "impute")
        .when(is_labelled & (F.col("ano") == held_out_year), "test")
        .when(is_labelled, "train")
    )
    lines = (
        read_repartitioned_lines(open_tables(spark, source), "banda_larga_linhas")
        .withColumn("label", F.upper("tecnologia"))
        .withColumn("actual", unique_class(F.col("label"), MEDIA))
        .withColumns({"role": role, **contexts})
    )
    examples = stage(
        lines.select("posicao", "role", "actual", *contexts), "medium-examples"
    )
    train_df = examples.filter(F.col("role") == "train")
    model = ContextClassifier.fit(train_df, list(contexts), "actual", list(MEDIA))
    return model.predict(examples.filter(F.col("role").isin("test", "impute"))).drop(
        *contexts
    )


def technology_migration_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate how many subscribers move from one medium to another, per state and month.

    Totals show only net changes, so this is the minimum migration that explains them. Within a
    municipality and month, losses of shrinking media are allocated to growing media in proportion
    to their gains, and any remainder is market growth or decline. `municipalities` is the number
    of municipalities that contribute to a flow.
    """
    read = open_tables(spark, source)
    changes = _monthly_changes(read("fato_banda_larga"))
    gains = {medium: _clip_at_zero(medium).cast("double") for medium in MEDIA}
    losses = {medium: _clip_at_zero(-F.col(medium)).cast("double") for medium in MEDIA}
    flows = (
        F.struct(
            F.lit(from_medium).alias("from_medium"),
            F.lit(to_medium).alias("to_medium"),
            F.try_divide(losses[from_medium] * gains[to_medium], "turnover").alias(
                "moved"
            ),
        )
        for from_medium, to_medium in permutations(MEDIA, 2)
    )
    return (
        with_state(changes, read)
        .withColumn("turnover", F.greatest(sum(gains.values()), sum(losses.values())))
        .select(MONTH, "sigla_uf", F.inline(F.array(*flows)))
        .filter(F.col("moved") > 0)
        .groupBy(MONTH, "sigla_uf", "from_medium", "to_medium")
        .agg(F.sum("moved").alias("subscribers"), F.count("*").alias("municipalities"))
    )


def _monthly_changes(facts: DataFrame) -> DataFrame:
    """Compute the net change in accesses for each medium per municipality and month.

    To keep data quality issues from looking like migration, each product's counts are
    deduplicated, carried forward over unreported months, and smoothed with a rolling median to
    remove one-month spikes. A product starts from 0 and drops to 0 after its last report.
    """
    product_key = ("cod_ibge", "id_operadora", "tecnologia", "velocidade_contratada")
    first_stored_counts = {
        m: F.min_by(_clip_at_zero(f"acessos_{m}"), "id") for m in MEDIA
    }
    window = Window.partitionBy(*product_key).orderBy(MONTH)

    def rolling_median(medium: str) -> Column:
        neighbours = [
            F.coalesce(F.lag(medium, offset).over(window), medium) for offset in (1, -1)
        ]
        return F.least(
            F.greatest(medium, F.least(*neighbours)), F.greatest(*neighbours)
        )

    delta = F.struct(
        MONTH,
        *alias_columns({m: F.col(m) - F.lag(m, 1, 0).over(window) for m in MEDIA}),
    )
    exit_delta = F.struct(
        *alias_columns({MONTH: F.add_months(MONTH, 1)} | {m: -F.col(m) for m in MEDIA})
    )
    is_last = F.lead(MONTH).over(window).isNull()
    return (
        facts.filter(F.col("acessos_total") >= 0)
        .groupBy(*product_key, MONTH)
        .agg(*alias_columns(first_stored_counts))
        .withColumns({medium: rolling_median(medium) for medium in MEDIA})
        .withColumn(
            "events",
            F.when(is_last, F.array(delta, exit_delta)).otherwise(F.array(delta)),
        )
        .select("cod_ibge", F.inline("events"))
        .groupBy("cod_ibge", MONTH)
        .agg(*sums(MEDIA))
    )
