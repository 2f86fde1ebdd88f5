"""Five-stage pipeline that turns raw documents into a training mix.

Per-document filters run first to reduce the input to the stages that compare documents. Mixing runs
last, because its target proportions apply to the filtered corpus.
"""

from pyspark.sql import DataFrame, SparkSession

from accessmart.llm import jobs
from accessmart.llm.decontamination import drop_contaminated
from accessmart.llm.mixing import mix_documents
from accessmart.llm.near_duplicates import drop_near_duplicates
from accessmart.llm.quality import drop_low_quality
from accessmart.llm.toxicity import drop_toxic
from accessmart.sources.tables import read_table
from accessmart.storage.scratch import Scratch, stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a model trained on the corpus's toxicity labels."""
    return drop_toxic(docs, jobs.toxicity_model(spark, sf_dir), jobs.DECISION_THRESHOLD)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a model trained on the corpus's quality labels."""
    return drop_low_quality(
        docs, jobs.quality_model(spark, sf_dir), jobs.DECISION_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source has its target share of the word count."""
    return mix_documents(docs, jobs.SOURCE_WEIGHTS)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus and return the document columns plus `copy`.

    Each stage's output is materialized to shared storage and read by the next, so losing an
    executor recomputes at most part of one stage. Only the final output is retained. See each
    stage's operator for how it handles nulls, empty text and duplicate rows.
    """
    docs = jobs.read_documents(spark, sf_dir)
    *intermediate_stages, (final_name, final_transform) = STAGES
    with Scratch(spark, "corpus-pipeline") as scratch:
        for _, transform in intermediate_stages:
            docs = scratch.stage(transform(spark, docs, sf_dir))
        return stage(final_transform(spark, docs, sf_dir), final_name)
