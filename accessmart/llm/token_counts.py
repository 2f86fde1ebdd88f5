"""Exact byte-level BPE token counts for every prefix of a text.

Removing the last token from a BPE encoding gives the encoding of the remaining prefix. The count at
any position is therefore one more than the count at the start of its last token, which is the only
token ending there that is compatible with the preceding token under the merge rules. A single pass
builds a prefix table that supports any truncation or token budget query. See van Antwerpen and
Neubeck, "So many tokens, so little time" (2024).
"""

import json
import re
from array import array
from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from operator import sub
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers.pre_tokenizers import ByteLevel

from accessmart.llm.texts import decode_texts, list_array, batch_texts

CACHE_ENTRIES = 500_000

_BYTES = 256

# Character classes for Unicode's White_Space property and for letters in the Latin blocks.
_WHITE = r"\t-\r \x85\xa0  -     　"
_LATIN = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-ɏ"

# Tokens never span a word and the whitespace or ASCII symbol after it, so words can be counted
# independently. A plain word is a single piece; all others go through the pre-tokenizer.
_WORD = re.compile(
    rf"[{_WHITE}]*+(?:[{_LATIN}]++(?=[\0-\x7f])|[^{_WHITE}]+)|[{_WHITE}]+"
)
_PLAIN_WORD = re.compile(f" ?[{_LATIN}]+")
_LEADING_WHITE = re.compile(f"[{_WHITE}]{{2,}}")

# When truncated to two characters, these pre-tokenize into two single-token pieces.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")

_ANSWERS = "n_bytes bigint, n_tokens bigint, fit_chars bigint, fit_tokens bigint"


@dataclass(frozen=True)
class Vocabulary:
    """BPE merge rules. Token IDs 0 to 255 are raw bytes, and each merge takes the next ID."""

    merges: list[tuple[int, int]]
    special_tokens: tuple[str, ...]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a `tokenizers` JSON file. It only needs to exist on the submitting machine."""
        config = json.loads(Path(path).read_text("utf-8"))
        if not _is_plain_byte_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        token_ids = {symbol: byte for byte, symbol in enumerate(_byte_symbols())}
        merges = []
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if token_ids.setdefault(left + right, _BYTES + len(merges)) < _BYTES + len(
                merges
            ):
                raise ValueError(
                    f"{path} makes the token {left + right!r} by several merges"
                )
            merges.append((token_ids[left], token_ids[right]))
        return cls(merges, tuple(token["content"] for token in config["added_tokens"]))


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    splitter = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_flags = ("lstrip", "rstrip", "single_word")
    return (
        (model["type"], splitter.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(map(model.get, model_options))
        and not any(
            token[flag] for token in config["added_tokens"] for flag in token_flags
        )
    )


def _byte_symbols() -> list[str]:
    """Return the byte-level alphabet: visible bytes map to themselves, others to U+0100 onwards."""
    substitutes = map(chr, range(_BYTES, 2 * _BYTES))
    chars = map(chr, range(_BYTES))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


class _Cache(dict):
    """Memoisation cache that is cleared when it would exceed `CACHE_ENTRIES`."""

    def __init__(self, function: Callable) -> None:
        self._function = function

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        self[key] = result = self._function(key)
        return result


class PrefixCounter:
    """Builds prefix token count tables from per-character count deltas, called steps."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._parts = vocabulary.merges
        self._merged = {
            pair: _BYTES + rank for rank, pair in enumerate(vocabulary.merges)
        }
        self._tokens = self._reachable_tokens()
        self._splitter = ByteLevel(add_prefix_space=False)
        longest_first = sorted(vocabulary.special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._apart = _Cache(
            lambda pair: self._stay_apart(*pair, _BYTES + len(self._parts))
        )
        self._words = _Cache(self._word_steps)

    def table(self, text: str) -> np.ndarray:
        """Return an array where element `n` is the token count of `text[:n]`."""
        *segments, tail = self._special.split(text)
        steps = [np.zeros(1, np.int16)]
        for prefix, special in zip(segments[::2], segments[1::2]):
            # An incomplete special token is tokenized as ordinary text.
            partial_steps = self._steps(prefix + special[:-1])
            steps += [
                partial_steps,
                [self._steps(prefix).sum() + 1 - partial_steps.sum()],
            ]
        return np.cumsum(np.concatenate([*steps, self._steps(tail)]), dtype=np.int32)

    def _steps(self, text: str) -> np.ndarray:
        word_steps = map(self._words.__getitem__, _WORD.findall(text))
        return np.frombuffer(b"".join(word_steps), np.int16)

    def _word_steps(self, word: str) -> bytes:
        if _PLAIN_WORD.fullmatch(word):
            return self._piece_steps(word)
        spans = self._splitter.pre_tokenize_str(word)
        steps = b"".join(
            [self._piece_steps(word[start:end]) for _, (start, end) in spans]
        )
        if len(spans) > 1 and (whitespace := _LEADING_WHITE.match(word)):
            # Whitespace is a single piece until a word follows and splits off its last character.
            ws_steps = array("h", self._piece_steps(whitespace[0]))
            word_steps = array("h", steps)
            boundary_step = sum(word_steps[: len(ws_steps) + 1]) - sum(ws_steps)
            steps = array(
                "h", [*ws_steps, boundary_step, *word_steps[len(ws_steps) + 1 :]]
            ).tobytes()
        return steps

    def _piece_steps(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        counts, last_tokens, compatible = [0], [None], self._apart
        for end, (token, length) in self._tokens.iter(data):
            start = end + 1 - length
            if len(counts) == end + 1 and (
                start == 0 or compatible[last_tokens[start], token]
            ):
                counts.append(counts[start] + 1)
                last_tokens.append(token)
        if piece in _LONG_CONTRACTIONS:
            counts[2] = 2
        if len(data) > len(piece):
            ends = accumulate(
                (len(character.encode()) for character in piece), initial=0
            )
            counts = [counts[end] for end in ends]
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def _stay_apart(self, left: int, right: int, id_limit: int) -> bool:
        """Check that no merge with an ID below `id_limit` crosses the boundary between two tokens.

        Undoes each token's merges in reverse order to visit every pair adjacent at the boundary.
        """
        while self._merged.get((left, right), id_limit) >= id_limit:
            if max(left, right) < _BYTES:
                return True
            if left > right:
                id_limit = left
                left = self._parts[left - _BYTES][1]
            else:
                id_limit = right + 1
                right = self._parts[right - _BYTES][0]
        return False

    def _reachable_tokens(self) -> ahocorasick.Automaton:
        """Build a matcher for tokens whose text encodes back to them; others are never emitted."""
        token_texts = {byte: chr(byte) for byte in range(_BYTES)}
        for (left, right), token in self._merged.items():
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right, token)
            ):
                token_texts[token] = token_texts[left] + token_texts[right]
        matcher = ahocorasick.Automaton()
        for token, data in token_texts.items():
            matcher.add_word(data, (token, len(data)))
        matcher.make_automaton()
        return matcher


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, budget: int, keep_table: bool = False
) -> DataFrame:
    """Count the tokens in each row's full `text` and find the longest prefix within `budget`.

    Returns `doc_id`, `n_bytes` and `n_tokens`, plus `fit_chars` and `fit_tokens` for the longest
    prefix of at most `budget` tokens. If `keep_table` is set, `prefix_tokens` holds the count of
    every prefix, for use with `tokens_in_prefix` and `longest_prefix_within`.

    Null is treated as an empty string, special tokens count as one token, and duplicate rows are
    preserved. No shuffle is required. Other columns are ignored. Empty input produces empty output.
    """
    if budget < 0:
        raise ValueError("the budget cannot be negative")
    texts = docs.select("doc_id", F.col("text").cast("string"))
    stats_schema = StructType.fromDDL(
        _ANSWERS + ", prefix_tokens array<int>" * keep_table
    )
    schema = StructType([texts.schema["doc_id"], *stats_schema])

    def compute_stats(text: str, table: np.ndarray) -> tuple[int, int, int, int]:
        fit_chars = np.flatnonzero(table <= budget)[-1]
        return len(text.encode()), table[-1], fit_chars, table[fit_chars]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(vocabulary)
        for batch in batches:
            offset = 0
            for text_batch in batch_texts(decode_texts(batch["text"])):
                tables = [counter.table(text) for text in text_batch]
                stats = np.array(list(map(compute_stats, text_batch, tables)), np.int64)
                columns = [batch["doc_id"].slice(offset, len(text_batch)), *stats.T]
                if keep_table:
                    columns.append(
                        list_array(np.concatenate(tables), list(map(len, tables)))
                    )
                offset += len(text_batch)
                yield pa.record_batch(columns, schema.names)

    return texts.mapInArrow(count_partition, schema)


def tokens_in_prefix(table: Column, num_chars: Column) -> Column:
    """Return the token count of the first `num_chars` code points, capped at the text length."""
    return F.get(table, F.least(num_chars, F.size(table) - 1).cast("int"))


def longest_prefix_within(table: Column, budget: Column) -> Column:
    """Return the length, in code points, of the longest prefix within the token budget.

    Token counts are not monotonic: a longer prefix can have fewer tokens.
    """
    valid_lengths = F.transform(
        table, lambda tokens, chars: F.when(tokens <= budget, chars)
    )
    return F.array_max(valid_lengths)
