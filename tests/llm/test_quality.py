from random import Random

import pytest

from accessmart.llm.quality import drop_low_quality, score_quality, train_quality
from tests.llm.made_up import documents, generate_prose, table, words
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(rng: Random, num_words: int) -> str:
    """Generate low-quality text: all caps, a pipe-delimited menu, or a single repeated word."""
    tokens = words(rng, num_words)
    return rng.choice(
        ["!! ".join(tokens).upper(), " | ".join(tokens), f"{tokens[0]} " * num_words]
    )


def generate_labelled_texts(rng: Random, count: int) -> list[tuple[int, str, int]]:
    return [
        (
            (n, generate_prose(rng, 12), 1)
            if n % 3
            else (n, generate_low_quality_text(rng, 100), 0)
        )
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labelled_texts(Random(1), 450),
        (900, None, 1),
        (901, "", 0),
        (902, "x", None),
    ]
    docs = documents(spark, [row[:2] for row in [*rows, rows[0]]])
    return train_quality(docs, table(spark, [row[::2] for row in rows], LABELS_SCHEMA))


def test_classifies_unseen_documents(spark, model):
    rows = generate_labelled_texts(Random(2), 200)
    scores = dict(
        score_quality(documents(spark, [row[:2] for row in rows]), model).collect()
    )
    assert sum((scores[doc_id] >= 0.3) == label for doc_id, _, label in rows) >= 196


def test_scores_long_text_without_truncation(spark, model):
    rng = Random(3)
    high_quality = generate_prose(rng, 10_000)
    low_quality = " | ".join(words(rng, 80_000))
    docs = documents(
        spark,
        [
            (1, low_quality[:5000] + high_quality),
            (2, high_quality[:5000] + low_quality),
        ],
    )
    assert_same_rows(drop_low_quality(docs, model, 0.3), docs.filter("doc_id = 1"))


def test_null_empty_and_duplicate_texts_get_same_score(spark, model):
    docs = documents(spark, [(1, None), (2, ""), (2, ""), (None, "")])
    scores = [row.score for row in score_quality(docs, model).collect()]
    assert scores == [scores[0]] * 4 and 0 <= scores[0] <= 1
    assert score_quality(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("label", "low", "high"), [(None, 0.5, 0.5), (0, 0, 0.3), (1, 0.7, 1)]
)
def test_single_class_or_unlabelled_training_gives_baseline_score(
    spark, label, low, high
):
    docs = documents(spark, [(n, generate_prose(Random(n), 2)) for n in range(10)])
    model = train_quality(
        docs, table(spark, [(n, label) for n in range(10)], LABELS_SCHEMA)
    )
    assert all(low <= row.score <= high for row in score_quality(docs, model).collect())
