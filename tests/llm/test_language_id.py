from random import Random

import numpy as np
import pytest

from accessmart.llm.language_id import (
    identify_languages,
    letter_vectors,
    compute_profiles,
    train_languages,
)
from tests.llm.made_up import SYLLABLES, documents, generate_prose, table
from tests.support import assert_same_rows

# Synthetic languages. The first two use the same letters in a different order.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": tuple(syllable[::-1] for syllable in SYLLABLES),
    "cc": ("жи", "ра", "ко", "漢", "ел"),
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def training(spark):
    rng = Random(1)
    rows = [
        (generate_prose(rng, 5, LANGUAGES[lang]), lang)
        for lang in [*LANGUAGES, "aa", "aa"] * 10
    ]
    return table(
        spark,
        [*rows, rows[0], (None, "xx"), ("12", "yy"), ("ka", None)],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(training):
    return train_languages(training)


def test_profile_is_sum_of_bound_rotated_letter_vectors():
    def encode_letter(letter: str, rotation: int) -> np.ndarray:
        bits = letter_vectors(np.array([ord(letter)]), 128)[0].astype(int)
        return np.roll(1 - 2 * bits, rotation)

    long_text = " ".join(
        "".join(Random(n).choices("abcdefghij", k=4)) for n in range(600)
    )
    normalized = {
        "Olá,  2 MUNDOS!": " olá mundos ",
        "": " ",
        "a": " a ",
        long_text: f" {long_text} ",
    }
    for profile, text in zip(
        compute_profiles(list(normalized), 128), normalized.values(), strict=True
    ):
        trigrams = zip(text, text[1:], text[2:])
        assert (
            profile
            == sum(
                encode_letter(a, 2) * encode_letter(b, 1) * encode_letter(c, 0)
                for a, b, c in trigrams
            )
        ).all()


def test_identifies_language_of_unseen_sentences(spark, model):
    rng = Random(2)
    true_labels = dict(enumerate([*LANGUAGES] * 50))
    docs = documents(
        spark,
        [
            (n, generate_prose(rng, 2, LANGUAGES[lang]))
            for n, lang in true_labels.items()
        ],
    )
    predictions_df = identify_languages(docs, model).filter("score BETWEEN 0.1 AND 1")
    assert_same_rows(predictions_df.drop("score"), true_labels.items())


def test_classifies_long_text_without_truncation(spark, model):
    text = generate_prose(Random(3), 500) + generate_prose(
        Random(3), 10_000, LANGUAGES["bb"]
    )
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "bb"
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, None), (2, ""), (2, ""), (None, "12 + ½ 😀")]
    predictions_df = identify_languages(documents(spark, rows), model)
    assert_same_rows(predictions_df, [(doc_id, "und", 0.0) for doc_id, _ in rows])
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_prototypes_do_not_depend_on_partitioning(training, model):
    retrained = train_languages(training.repartition(5))
    assert retrained.languages == model.languages == ("aa", "bb", "cc")
    assert (retrained.prototypes == model.prototypes).all()


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([("ka", "zz"), ("ka", "b")], "b")]
)
def test_handles_empty_training_set_and_ties(spark, rows, expected):
    model = train_languages(table(spark, rows, LABELLED_SCHEMA))
    assert (
        identify_languages(documents(spark, [(1, "ka")]), model).first().lang_pred
        == expected
    )
