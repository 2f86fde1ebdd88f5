"""Synthetic test text and edge-case inputs that every operator must handle."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ("ka", "lo", "mi", "ra", "te", "su", "ven", "dor", "pi", "na", "bel", "os")

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "id",
    "key",
    "row",
    "score",
    "found",
    "count",
    "size",
    "words",
    "start",
    "block",
    "position",
    "state",
    "digest",
    "date",
    "copies",
    "repeats",
    "rank",
    "shard",
    "a.b c",
)


def words(rng: Random, count: int, syllables: tuple[str, ...] = SYLLABLES) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(count)]


def generate_prose(
    rng: Random, num_sentences: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    sentences = (
        " ".join(words(rng, rng.randint(5, 12), syllables))
        for _ in range(num_sentences)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with extra columns that expose column name collisions in operators."""
    return with_clashing_columns(spark.createDataFrame(list(rows), schema).coalesce(2))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")
