from random import Random

import pytest

from accessmart.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from accessmart.llm.training import collect_labelled_sample
from tests.llm.made_up import documents, generate_prose, table
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Synthetic insults; the last four share a stem.
INSULTS = ("zugwump", "fribble", "grokka", "grokki", "grokku", "grokken")


def generate_labelled_texts(rng: Random, count: int) -> list[tuple[int, str, int]]:
    rows = []
    for doc_id in range(count):
        is_toxic = doc_id % 4 == 0
        insult = f"{rng.choice(INSULTS)} " if is_toxic else ""
        rows.append(
            (
                doc_id,
                f"{generate_prose(rng, 4)} {insult}{generate_prose(rng, 3)}",
                int(is_toxic),
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labelled_texts(Random(1), 400),
        (900, None, 1),
        (901, "", 0),
        (902, "x", None),
    ]
    docs = documents(spark, [row[:2] for row in [*rows, rows[0], (None, "y")]])
    return train_toxicity(
        docs, table(spark, [row[::2] for row in [*rows, rows[1]]], LABELS_SCHEMA)
    )


def test_classifies_unseen_documents(spark, model):
    rows = generate_labelled_texts(Random(2), 200)
    scores_df = score_toxicity(documents(spark, [row[:2] for row in rows]), model)
    assert_same_rows(
        scores_df.selectExpr("doc_id", "int(score >= 0.3)"), [row[::2] for row in rows]
    )


def test_locates_toxic_sentence_at_end_of_long_text(spark, model):
    clean = "😀 " + generate_prose(Random(3), 8000)
    insult = "Lo GROKKORA mi 3.5 te!"
    docs = documents(spark, [(1, clean), (2, f"{clean}\n{insult} Ka lo")])
    clean_row, toxic_row = sorted(score_toxicity(docs, model).collect())
    assert clean_row.score < 0.3 <= toxic_row.score and not clean_row.sentences
    (sentence,) = toxic_row.sentences
    assert (sentence.start, sentence.end - sentence.start, sentence.text) == (
        len(clean) + 1,
        22,
        insult,
    )


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    docs = documents(spark, [(1, "Ka lo. Gro mi? Te\nsu fri")])
    ((score, sentences),) = docs.select(
        model.assess(docs.text, sentence_threshold=0)
    ).first()
    assert [sentence.text for sentence in sentences] == [
        "Ka lo.",
        "Gro mi?",
        "Te",
        "su fri",
    ]
    non_toxic_prob = 1.0
    for sentence in sentences:
        non_toxic_prob *= 1 - sentence.score
    assert score == pytest.approx(1 - non_toxic_prob)


def test_edge_case_rows_score_zero_and_pass_through_unchanged(spark, model):
    edge_case_rows = [(1, None), (2, ""), (3, " ?! "), (None, ""), (2, "")]
    scores_df = score_toxicity(documents(spark, edge_case_rows), model)
    assert_same_rows(scores_df, [(doc_id, 0.0, []) for doc_id, _ in edge_case_rows])
    docs = documents(spark, [*edge_case_rows, (None, "zugwump"), (2, "Fribble.")])
    assert_same_rows(drop_toxic(docs, model, 0.3), documents(spark, edge_case_rows))
    assert drop_toxic(documents(spark, []), model, 0.3).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(2, 1)]])
def test_scores_are_zero_without_toxic_training_text(spark, labels):
    docs = documents(spark, [(1, "Ka lo."), (2, None)])
    baseline_model = train_toxicity(docs, table(spark, labels, LABELS_SCHEMA))
    assert_same_rows(
        score_toxicity(docs, baseline_model).select("score"), [(0.0,), (0.0,)]
    )


def test_sample_respects_limits_and_does_not_depend_on_partitioning(spark):
    rows = generate_labelled_texts(Random(4), 200)
    docs = documents(spark, [row[:2] for row in rows])
    labels = table(spark, [row[::2] for row in rows], LABELS_SCHEMA)
    count_limited = collect_labelled_sample(docs, labels, "toxic", 10, 10**6)
    assert sorted(count_limited.weights) == [5] * 10 + [15] * 10
    assert (
        collect_labelled_sample(docs.repartition(7), labels, "toxic", 10, 10**6).texts
        == count_limited.texts
    )
    size_limited = collect_labelled_sample(docs, labels, "toxic", 100, 2000)
    assert 2000 < sum(map(len, size_limited.texts)) <= 4000
    assert set(size_limited.texts) <= {text for _, text, _ in rows}
