import os
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from accessmart.llm import token_counts
from accessmart.llm.token_counts import (
    PrefixCounter,
    Vocabulary,
    count_tokens,
    longest_prefix_within,
    tokens_in_prefix,
)
from tests.llm.made_up import documents, generate_prose
from tests.support import assert_same_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])

# Synthetic fragments that exercise the boundaries between tokenizer rules.
FRAGMENTS = (
    "a",
    "the",
    "é",
    "漢",
    "😀",
    "1",
    "00",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "\0",
    "'",
    "re",
    "ll",
    "s",
    "!",
    "====",
    "<|",
    "<|endoftext|>",
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(TOKENIZER_DIR / "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def counter(vocabulary):
    return PrefixCounter(vocabulary)


@pytest.fixture(scope="module")
def encoded_length():
    tokenizer = Tokenizer.from_file(str(TOKENIZER_DIR / "byte_bpe_50k.json"))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=14))
def test_prefix_counts_match_reference_tokenizer(counter, encoded_length, parts):
    text = "".join(parts)
    assert list(counter.table(text)) == [
        encoded_length(text[:n]) for n in range(len(text) + 1)
    ]


def test_full_cache_does_not_affect_counts(counter, encoded_length, monkeypatch):
    monkeypatch.setattr(token_counts, "CACHE_ENTRIES", 3)
    text = generate_prose(Random(1), 20)
    assert counter.table(text)[-1] == encoded_length(text)


def test_handles_edge_case_rows_and_long_texts(spark, vocabulary, encoded_length):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (3, "a<|endoftext|>"),
        (3, "a<|endoftext|>"),
    ]
    rows += [
        (4, generate_prose(Random(2), 8000)),
        (5, "ab" * 50_000),
        (6, " " * 50_000 + "x"),
    ]
    counts_df = count_tokens(documents(spark, rows), vocabulary, 8)
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens"),
        [
            (n, len((text or "").encode()), encoded_length(text or ""))
            for n, text in rows
        ],
    )
    assert count_tokens(documents(spark, []), vocabulary, 8).isEmpty()


def test_prefix_table_supports_token_budget_lookups_without_text(
    spark, vocabulary, encoded_length
):
    text = "They're  understanding internationalisation 😀"
    counts = [encoded_length(text[:n]) for n in range(len(text) + 1)]
    max_chars_by_budget = {
        b: max(n for n, count in enumerate(counts) if count <= b) for b in range(12)
    }
    counts_df = count_tokens(
        documents(spark, [(1, text)]), vocabulary, 4, keep_table=True
    )
    prefix_tokens = F.col("prefix_tokens")
    row = counts_df.select(
        "*",
        F.array(
            *(
                longest_prefix_within(prefix_tokens, F.lit(b))
                for b in max_chars_by_budget
            )
        ).alias("fits"),
        F.array(
            *(tokens_in_prefix(prefix_tokens, F.lit(n)) for n in (0, 6, 999))
        ).alias("asked"),
    ).first()
    assert row.prefix_tokens == counts
    assert (text[: row.fit_chars], row.fit_tokens) == ("They're  understanding", 4)
    assert (row.fits, row.asked) == (
        list(max_chars_by_budget.values()),
        [0, counts[6], counts[-1]],
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(TOKENIZER_DIR / "word_bpe_49k.json")
