"""Corpus-level jobs that run each operator with its production settings.

A corpus is a directory containing `documents.parquet`, `labels.parquet`, `benchmark.parquet`,
`embeddings.parquet` and `pages.parquet`. Classifiers exclude a holdout fold from training and flag
it in their output, so every run can also be used to evaluate the model.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessmart.llm import warc
from accessmart.llm.decontamination import find_leaks
from accessmart.llm.kd_search import quantize, top_k_inner_product
from accessmart.llm.language_id import identify_languages, train_languages
from accessmart.llm.mixing import plan_mix, repeating_weights
from accessmart.llm.near_duplicates import near_duplicate_classes
from accessmart.llm.quality import QualityModel, score_quality, train_quality
from accessmart.llm.token_counts import Vocabulary, count_tokens
from accessmart.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from accessmart.operators.sizing import MEBIBYTE, repartition_if_small
from accessmart.sources.tables import Source, read_table
from accessmart.storage.scratch import output_folder, stage

DECISION_THRESHOLD = 0.3
SOURCE_WEIGHTS = repeating_weights(5, 2, 1)

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

VECTOR_SCALE = 256
QUERY_EVERY = 50
NEIGHBOURS = 5

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MiB, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and larger batches are no faster.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, 4 * MEBIBYTE)


def read_documents(spark: SparkSession, corpus: Source) -> DataFrame:
    configure_arrow_batch_size(spark)
    return repartition_if_small(
        read_table(spark, corpus, "documents"), "doc_id", 4 * MEBIBYTE
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the row belongs to `fold`, based on the CRC-32 of its `doc_id` as a string."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _training_inputs(
    spark: SparkSession, corpus: Source, is_holdout: Column
) -> list[DataFrame]:
    configure_arrow_batch_size(spark)
    labels_df = read_table(spark, corpus, "labels").filter(~is_holdout)
    return [read_table(spark, corpus, "documents"), labels_df]


def _with_predictions(scored_df: DataFrame, is_holdout: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    extra_cols = scored_df.drop("doc_id", "score").columns
    return scored_df.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted, *extra_cols
    )


def _is_toxicity_holdout() -> Column:
    return in_fold(2, 4)


def _is_quality_holdout() -> Column:
    return in_fold(0, 5)


def toxicity_model(spark: SparkSession, corpus: Source) -> ToxicityModel:
    return train_toxicity(*_training_inputs(spark, corpus, _is_toxicity_holdout()))


def quality_model(spark: SparkSession, corpus: Source) -> QualityModel:
    return train_quality(*_training_inputs(spark, corpus, _is_quality_holdout()))


def toxicity_scores(spark: SparkSession, corpus: Source) -> DataFrame:
    """Return each document's toxicity score, predicted label and flagged sentences."""
    scored_df = score_toxicity(
        read_documents(spark, corpus), toxicity_model(spark, corpus)
    )
    return _with_predictions(scored_df, _is_toxicity_holdout())


def quality_scores(spark: SparkSession, corpus: Source) -> DataFrame:
    """Return each document's quality score and predicted label."""
    scored_df = score_quality(
        read_documents(spark, corpus), quality_model(spark, corpus)
    )
    return _with_predictions(scored_df, _is_quality_holdout())


def document_languages(spark: SparkSession, corpus: Source) -> DataFrame:
    """Predict each document's language, training on the `lang` of two thirds of the corpus."""
    docs_df = read_documents(spark, corpus)
    is_holdout = in_fold(1, 3)
    predictions_df = identify_languages(
        docs_df, train_languages(docs_df.filter(~is_holdout))
    )
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def duplicate_classes(spark: SparkSession, corpus: Source) -> DataFrame:
    """Assign each document to a near-duplicate class."""
    return near_duplicate_classes(read_documents(spark, corpus)).drop("repeats")


def benchmark_leaks(spark: SparkSession, corpus: Source) -> DataFrame:
    """Find the benchmark items leaked into each document."""
    return find_leaks(
        read_documents(spark, corpus), read_table(spark, corpus, "benchmark")
    )


def document_tokens(
    spark: SparkSession, corpus: Source, vocab_path: str | None = None
) -> DataFrame:
    """Count each document's tokens and report how much of it fits in the context window.

    `vocab_path` is the tokenizer vocabulary. It defaults to `TOKENIZER_FILE` in `$TOKENIZER_DIR`.
    """
    path = vocab_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts_df = count_tokens(
        read_documents(spark, corpus), Vocabulary.load(path), CONTEXT_TOKENS
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "fit_chars", "fit_tokens"
    )


def nearest_embeddings(spark: SparkSession, corpus: Source) -> DataFrame:
    """Find the top five neighbours by inner product for every fiftieth embedding."""
    vector = quantize(F.col("embedding"), VECTOR_SCALE).alias("vector")
    vectors_df = read_table(spark, corpus, "embeddings").select("vec_id", vector)
    queries_df = vectors_df.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return top_k_inner_product(vectors_df, queries_df, NEIGHBOURS)


def source_mix(spark: SparkSession, corpus: Source) -> DataFrame:
    """Return the number of words each document contributes to the data mix."""
    return plan_mix(read_documents(spark, corpus), SOURCE_WEIGHTS).drop("key")


def archived_pages(
    spark: SparkSession, corpus: Source, output_dir: str | None = None
) -> DataFrame:
    """Write pages as WARC files to the new directory `output_dir` and read back their metadata."""
    path = output_folder(spark, output_dir, "warc").path
    warc.write_archives(read_table(spark, corpus, "pages"), path)
    headers_df = stage(warc.read_archives(spark, path, payloads=False), "warc-headers")
    return warc.resolve_revisits(headers_df).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
