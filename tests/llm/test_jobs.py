"""Integration tests for the corpus-level jobs and pipeline, run on the sample tables."""

import os
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from accessmart.llm import jobs, jobs_sql
from accessmart.storage.scratch import stage
from tests.llm.made_up import table
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.support import assert_matches_sql, assert_same_rows, read_table_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def texts(sample_tables) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in read_table_rows(sample_tables, "documents")
    }


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_nearest_embeddings(spark, sample_tables):
    result_df = jobs.nearest_embeddings(spark, sample_tables)
    assert_matches_sql(result_df, sample_tables, jobs_sql.NEAREST_EMBEDDINGS)


def test_archived_pages(spark, sample_tables):
    result_df = jobs.archived_pages(spark, sample_tables)
    assert_matches_sql(result_df, sample_tables, jobs_sql.ARCHIVED_PAGES)


def test_document_tokens(spark, sample_tables, texts):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    counts = {
        n: len(tokenizer.encode(text, add_special_tokens=False))
        for n, text in texts.items()
    }
    assert_same_rows(
        jobs.document_tokens(spark, sample_tables).drop("fit_chars", "fit_tokens"),
        [
            (n, len(texts[n].encode()), count, count > 1024)
            for n, count in counts.items()
        ],
    )


def test_duplicate_classes(spark, sample_tables, texts):
    result_df = jobs.duplicate_classes(spark, sample_tables)
    assert_same_rows(
        result_df,
        [
            (n, cluster_id, n != cluster_id)
            for n, cluster_id in brute_force_clusters(texts).items()
        ],
    )


def test_document_languages(spark, sample_tables):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(sample_tables, "documents")
    }
    rows = jobs.document_languages(spark, sample_tables).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: assign_fold(n, 3) == 1 for n in true_labels
    }
    correct = [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) >= 0.97 * len(correct)


@pytest.mark.parametrize(
    ("job", "label", "fold", "folds"),
    [(jobs.toxicity_scores, "toxic", 2, 4), (jobs.quality_scores, "quality", 0, 5)],
)
def test_classifiers_are_accurate_on_holdout_without_label_leakage(
    spark, sample_tables, texts, job, label, fold, folds
):
    def read_with_flipped_holdout_labels(name: str):
        df = spark.read.parquet(f"{sample_tables}/{name}.parquet")
        held_out = jobs.in_fold(fold, folds).cast("int")
        return (
            df.withColumn(label, (df[label] + held_out) % 2) if name == "labels" else df
        )

    rows = sorted(job(spark, sample_tables).collect())
    assert rows == sorted(job(spark, read_with_flipped_holdout_labels).collect())
    assert [row[:2] for row in rows] == [
        (n, assign_fold(n, folds) == fold) for n in sorted(texts)
    ]
    true_labels = {
        row["doc_id"]: row[label] for row in read_table_rows(sample_tables, "labels")
    }
    holdout_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert sum(
        row.predicted == true_labels[row.doc_id] for row in holdout_rows
    ) >= 0.9 * len(holdout_rows)


def test_pipeline_deduplicates_decontaminates_and_retains_most_clean_documents(
    spark, sample_tables, texts
):
    copy_counts = Counter(
        row.doc_id for row in corpus_pipeline.run(spark, sample_tables).collect()
    )
    retained = {doc_id: texts[doc_id] for doc_id in copy_counts}
    assert max(copy_counts.values()) <= 3 and len(retained) > len(texts) / 2
    assert all(
        doc_id == cluster_id
        for doc_id, cluster_id in brute_force_clusters(retained).items()
    )
    items = [row["text"] for row in read_table_rows(sample_tables, "benchmark")]
    assert not any(item in text for item in items for text in retained.values())
    labels = read_table_rows(sample_tables, "labels")
    flagged_ids = {
        row["doc_id"] for row in labels if row["toxic"] or not row["quality"]
    }
    assert len(flagged_ids & set(retained)) < 0.15 * len(flagged_ids)


@pytest.mark.parametrize(("name", "function"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_tables, texts, name, function
):
    duplicate_row = (3, "One two.", "en", "b", 8)
    long_row = (4, " ".join(texts.values())[:400_000], "en", "b", None)
    docs = table(
        spark,
        [(None,) * 5, (2, "", None, "a", 0), duplicate_row, duplicate_row, long_row],
        DOCUMENTS_SCHEMA,
    )
    result_df = stage(function(spark, docs, sample_tables), name).drop("copy")
    assert result_df.columns == docs.columns
    assert set(result_df.collect()) <= set(docs.collect())
    assert function(spark, docs.limit(0), sample_tables).isEmpty()
