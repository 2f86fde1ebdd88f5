"""Texts as NumPy arrays, for the parts of the operators that run inside a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Arrays over this many characters stay in the processor's cache.
MAX_BATCH_CHARS = 2**18
MAX_BATCH_TEXTS = 256

# Odd, so that it has an inverse modulo 2**64.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_BASE = np.uint64(pow(int(HASH_BASE), -1, 2**64))


def iter_utf8_bytes(column: pa.Array) -> Iterator[bytes]:
    """The bytes of each text; null is empty."""
    return (cell.as_py() or b"" for cell in column.cast(pa.large_binary()))


def decode_texts(column: pa.Array) -> Iterator[str]:
    """Each text; null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return (text.decode(errors="replace") for text in iter_utf8_bytes(column))


def batch_texts(texts: Iterable[str]) -> Iterator[list[str]]:
    """The texts, whole and in order, in lists that are small enough to work on at once."""
    run, chars = [], 0
    for text in texts:
        run.append(text)
        chars += len(text)
        if chars >= MAX_BATCH_CHARS or len(run) == MAX_BATCH_TEXTS:
            yield run
            run, chars = [], 0
    if run:
        yield run


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Random-looking 64 bits for each unsigned 64-bit value: the finaliser of SplitMix64."""
    bits = values ^ (values >> np.uint64(30))
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> np.uint64(27)
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> np.uint64(31)
    return bits


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index as often as its count says, and beside it the numbers from 0 to that count."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number from 0 for each value, equal for equal ones, and one position of each number."""
    encoded = pa.array(values).dictionary_encode()
    numbers = encoded.indices.to_numpy()
    positions = np.empty(len(encoded.dictionary), np.int64)
    positions[numbers] = np.arange(len(numbers))
    return numbers, positions


def list_array(values: np.ndarray | pa.Array, lengths: Sequence[int]) -> pa.ListArray:
    """Consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *lengths]), pa.int32()), values
    )


class CodePointBatch:
    """The code points of several texts in one array, each text followed by a line feed."""

    def __init__(self, texts: Sequence[str]) -> None:
        joined = "".join(f"{text}\n" for text in texts)
        self.codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self._alphabet = np.flatnonzero(np.bincount(self.codes))

    def map(self, function: Callable[[str], int], kind: type) -> np.ndarray:
        """The function's value for every character, with one call for each different one."""
        table = np.zeros(self._alphabet.max(initial=0) + 1, kind)
        table[self._alphabet] = [function(chr(code)) for code in self._alphabet]
        return table[self.codes]

    def count_per_text(self, positions: np.ndarray) -> np.ndarray:
        """How many of the ascending positions lie in each text."""
        return np.diff(np.searchsorted(positions, self.text_starts))


def lower_code(character: str) -> int:
    return ord(character.lower()[0])


@dataclass(frozen=True)
class Words:
    """Where the words of some `Characters` start and end, and running sums that hash them."""

    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray
    scales: np.ndarray

    @classmethod
    def find(
        cls, characters: CodePointBatch, in_word: Callable[[str], bool]
    ) -> "Words":
        edges = np.flatnonzero(np.diff(characters.map(in_word, bool), prepend=False))
        size = len(characters.codes)
        terms = characters.map(lambda character: lower_code(character) + 1, np.uint64)
        terms *= np.cumprod(np.full(size, HASH_BASE))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(terms, out=sums[1:])
        scales = np.cumprod(np.full(size, _INVERSE_BASE))[edges[::2]]
        return cls(edges[::2], edges[1::2], sums, scales)

    def take(self, chosen: np.ndarray) -> "Words":
        return Words(
            self.starts[chosen], self.ends[chosen], self.sums, self.scales[chosen]
        )

    def hashes(self, length: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word in lower case, or of its first `length` characters."""
        ends = (
            self.ends if length is None else np.minimum(self.ends, self.starts + length)
        )
        return splitmix64_finalize(
            (self.sums[ends] - self.sums[self.starts]) * self.scales
        )
