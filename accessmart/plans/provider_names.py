"""Entity resolution for company names in the extracts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessmart.functions.numbers import sum_or_zero, whole
from accessmart.functions.text import fold_accents
from accessmart.operators.components import connected_components
from accessmart.operators.frames import union_all
from accessmart.operators.joins import skew_join
from accessmart.operators.ranking import first_per_key
from accessmart.sources.tables import Source, open_tables
from accessmart.storage.scratch import Scratch, stage

LINE_TABLES = ("banda_larga_linhas", "movel_linhas", "movel_colunas")

# Company legal-form suffixes, as they appear after punctuation is removed.
LEGAL_FORMS = ("LTDA", "S A", "SA", "ME", "EPP", "EIRELI")

# Minimum frequency ratio of the correct spelling to a misspelling.
MIN_DOMINANCE = 2
# Names shorter than this need a higher frequency ratio, as one edit changes more of the name.
LONG_NAME = 8

# Sentinel for rows without a municipality code; larger than any real code.
_UNKNOWN_PLACE = 10**15


def normalize_company_name(name: Column) -> Column:
    """Normalize case and strip accents, punctuation, extra whitespace and legal-form suffixes."""
    cleaned = F.trim(F.regexp_replace(fold_accents(name), r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(cleaned, rf"(?: (?:{'|'.join(LEGAL_FORMS)})){{1,2}}\z", "")


def _blocking_keys(key: Column) -> Column:
    """Return hashes of the key and each of its single-character deletions.

    Keys that differ by one deleted, inserted, substituted or moved character share a hash, so
    candidate matches can be found without pairwise comparison.
    """

    def hash_deletion(position: Column) -> Column:
        return F.xxhash64(
            F.concat(F.left(key, position - 1), F.substr(key, position + 1))
        )

    return F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.length(key) + 1), hash_deletion)
    )


def provider_entity_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Map each spelling of a company name to an `entity`, named after its most frequent spelling.

    `match` is `canonical` for that spelling, `variant` for one with the same
    `normalize_company_name` result, and `typo` for a fuzzy match. Blank names are excluded.
    """
    read = open_tables(spark, source)
    extract_rows = union_all(
        read(table).select("empresa", "cod_ibge") for table in LINE_TABLES
    )
    with Scratch(spark, "names") as scratch:
        mentions = scratch.stage(
            extract_rows.groupBy("empresa", "cod_ibge")
            .agg(F.count("*").alias("lines"))
            .withColumns(
                {
                    "key": normalize_company_name(F.col("empresa")),
                    "cod_ibge": whole(F.col("cod_ibge")),
                }
            )
        ).filter(F.col("key") != "")
        clusters = connected_components(_find_typo_links(mentions, scratch)).toDF(
            "key", "group"
        )
        spellings = mentions.groupBy("empresa", "key").agg(
            F.sum("lines").alias("lines")
        )
        clustered = skew_join(spellings, clusters, ["key"], "left")
        clustered = stage(
            clustered.withColumn("group", F.coalesce("group", "key")), "spellings"
        )

    entities = clustered.groupBy("group").agg(
        F.min(F.struct(-F.col("lines"), "empresa", "key")).alias("usual"),
        F.sum("lines").alias("entity_lines"),
    )
    match_type = (
        F.when(F.col("empresa") == F.col("usual.empresa"), "canonical")
        .when(F.col("key") == F.col("usual.key"), "variant")
        .otherwise("typo")
    )
    return (
        skew_join(clustered, entities, ["group"])
        .withColumns({"entity": F.col("usual.empresa"), "match": match_type})
        .select("empresa", "entity", "match", "lines", "entity_lines")
    )


def _name_length_weight(length: Column) -> Column:
    """Return a similarity weight from 0 to 1 based on the length of the shorter name.

    The weight is quadratic in the number of inner characters: a three-character name needs 36 times
    the frequency ratio of a long name, and a two-character name is too short to match.
    """
    inner_length = F.greatest(F.least(length, F.lit(LONG_NAME)) - 2, F.lit(0))
    return F.pow(inner_length / (LONG_NAME - 2), 2)


def _find_typo_links(mentions: DataFrame, scratch: Scratch) -> DataFrame:
    """Link each misspelled key `a` to its intended key `b`.

    Distinct companies can also be one edit apart, so `b` must be substantially more frequent than
    `a` and be the most frequent similar name in municipalities covering most of the rows of `a`.
    If no row of `a` has a municipality code, rows without one are treated as one municipality.
    """
    filled_mentions = mentions.fillna({"cod_ibge": _UNKNOWN_PLACE})
    has_code = F.col("cod_ibge") != _UNKNOWN_PLACE
    coded_row_count = sum_or_zero(F.when(has_code, F.col("lines"))).alias("coded")
    key_counts = filled_mentions.groupBy("key").agg(
        F.sum("lines").alias("total"), coded_row_count
    )
    signatures = scratch.stage(
        key_counts.withColumn("signature", F.explode(_blocking_keys(F.col("key"))))
    )
    shared_signatures = (
        signatures.groupBy("signature")
        .count()
        .filter(F.col("count") > 1)
        .select("signature")
    )
    similar_keys = skew_join(signatures, shared_signatures, ["signature"])

    block_cols = ["signature", "cod_ibge"]
    counts_by_municipality = filled_mentions.groupBy("key", "cod_ibge").agg(
        F.sum("lines").alias("lines")
    )
    block_members = scratch.stage(
        skew_join(counts_by_municipality, scratch.stage(similar_keys), ["key"])
    )
    dominant_keys = block_members.groupBy(*block_cols).agg(
        F.max(F.struct("total", "key")).alias("leader")
    )
    min_length = F.least(F.length("key"), F.length("leader.key"))
    candidates = (
        block_members.join(dominant_keys, block_cols)
        .filter(
            F.col("leader.total") * _name_length_weight(min_length)
            >= MIN_DOMINANCE * F.col("total")
        )
        .filter(has_code | (F.col("coded") == 0))
        .selectExpr("key AS a", "leader.key AS b", "cod_ibge", "lines", "coded")
        .distinct()
        .groupBy("a", "b", "coded")
        .agg(F.sum("lines").alias("support"))
        .filter(F.col("support") * 2 > F.col("coded"))
    )
    return first_per_key(candidates, ["a"], [F.desc("support"), "b"]).select("a", "b")
