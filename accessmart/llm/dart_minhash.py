"""Weighted MinHash signatures of word shingles, using DartMinHash.

Each element's hash seeds a unit-rate Poisson process of points ("darts") in the weight-rank plane.
A text containing the element with weight `w` selects the darts with weight below `w`. Each dart is
hashed to one signature coordinate, which keeps the dart of minimum rank. The probability that two
texts agree in a coordinate is then their weighted Jaccard similarity. Only darts below a rank limit
are generated, so a signature of `k` coordinates costs `k log k` plus the number of elements, not
their product. See Christiani, "DartMinHash: fast sketching for weighted sets" (2020).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import e, factorial, log

import numpy as np

from accessmart.llm.texts import (
    HASH_BASE,
    CodePointBatch,
    Words,
    expand_counts,
    splitmix64_finalize,
)

# Lookup table mapping 16 random bits to a Poisson-distributed dart count with mean 1.
_POISSON = np.searchsorted(
    np.cumsum([2**16 / e / factorial(k) for k in range(12)]), np.arange(2**16) + 0.5
).astype(np.uint8)

_TEXT_BATCH_SIZE = 16


@dataclass(frozen=True)
class WeightedSets:
    """Sets in flat arrays: set `i` has `sizes[i]` distinct `elements` with integer `weights`."""

    elements: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> "WeightedSets":
        set_idx, offsets = expand_counts(self.sizes[indices])
        positions = (np.cumsum(self.sizes) - self.sizes)[indices][set_idx] + offsets
        return WeightedSets(
            self.elements[positions], self.weights[positions], self.sizes[indices]
        )

    def total_weights(self) -> np.ndarray:
        return np.add.reduceat(self.weights, np.cumsum(self.sizes) - self.sizes)

    def units(self) -> list[np.ndarray]:
        """Expand each set to one hash per unit of weight, reducing weighted to plain Jaccard."""
        element_idx, unit_idx = expand_counts(self.weights)
        hashes = splitmix64_finalize(
            self.elements[element_idx] + unit_idx.view(np.uint64)
        )
        return np.split(hashes, np.cumsum(self.total_weights())[:-1])


def weighted_shingles(texts: Sequence[str], shingle_size: int) -> WeightedSets:
    """Return each text's hashed shingles of `shingle_size` words, weighted by occurrence count.

    Words are split on whitespace, and case is ignored. A text shorter than a shingle, including
    an empty one, produces a single shingle.
    """
    code_points = CodePointBatch(texts)
    words = Words.find(code_points, lambda character: not character.isspace())
    word_counts = code_points.count_per_text(words.starts)
    # Zero-pad after each text so that a short text still has one full shingle.
    starts = np.cumsum(word_counts + shingle_size) - word_counts - shingle_size
    padded = np.zeros(starts[-1] + word_counts[-1] + 2 * shingle_size, np.uint64)
    text_idx, word_idx = expand_counts(word_counts)
    padded[starts[text_idx] + word_idx] = words.hashes()
    rolling_hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * HASH_BASE + padded[offset : offset + len(rolling_hashes)]
        )
    shingles = splitmix64_finalize(rolling_hashes)
    ends = starts + np.maximum(1, word_counts - shingle_size + 1)
    sets = [
        np.unique(shingles[start:end], return_counts=True)
        for start, end in zip(starts, ends)
    ]
    elements, weights = zip(*sets)
    sizes = np.array([len(set_elements) for set_elements in elements])
    return WeightedSets(np.concatenate(elements), np.concatenate(weights), sizes)


def compute_signatures(sets: WeightedSets, n_hashes: int) -> np.ndarray:
    """Return one hash byte of the minimum-rank dart for each set and signature coordinate."""
    signatures = np.empty((len(sets.sizes), n_hashes), np.uint8)
    pending = np.arange(len(sets.sizes))
    # This many darts fill every coordinate 95% of the time. Otherwise, retry with twice as many.
    n_darts = n_hashes * (log(n_hashes) + 3)
    while len(pending):
        incomplete = []
        for start in range(0, len(pending), _TEXT_BATCH_SIZE):
            indices = pending[start : start + _TEXT_BATCH_SIZE]
            signatures[indices], is_complete = _earliest_darts(
                sets.take(indices), n_hashes, n_darts
            )
            incomplete.append(indices[~is_complete])
        pending = np.concatenate(incomplete)
        n_darts = 2 * n_darts
    return signatures


def _earliest_darts(
    sets: WeightedSets, n_hashes: int, n_darts: float
) -> tuple[np.ndarray, np.ndarray]:
    """Generate an expected `n_darts` darts per set and keep the minimum-rank one per coordinate.

    An element's region `level` spans the weights from `2**level - 1` to `2**(level + 1) - 1` and is
    split by rank into cells of area 1. Also returns a mask of sets with every coordinate filled.
    """
    rank_limits = n_darts / sets.total_weights()
    element_idx, level = expand_counts(np.frexp(sets.weights)[1])
    set_idx = np.repeat(np.arange(len(sets.sizes)), sets.sizes)[element_idx]
    region_width = np.exp2(level)
    covered_fraction = (sets.weights[element_idx] + 1 - region_width) / region_width
    region_keys = splitmix64_finalize(
        sets.elements[element_idx] + level.view(np.uint64)
    )

    region_idx, rank_idx = expand_counts(
        np.ceil(rank_limits[set_idx] * region_width).astype(np.int64)
    )
    cell_keys = splitmix64_finalize(region_keys[region_idx] + rank_idx.view(np.uint64))
    cell_idx, dart_idx = expand_counts(
        _POISSON[cell_keys.view(np.uint16)[::4]].astype(np.int64)
    )

    dart_hashes = splitmix64_finalize(cell_keys[cell_idx] + dart_idx.view(np.uint64))
    region_idx = region_idx[cell_idx]
    weight_bits = dart_hashes.view(np.uint16)[::4]
    coord_bits = dart_hashes.view(np.uint16)[1::4].astype(np.int64)
    ranks = (
        rank_idx[cell_idx] + dart_hashes.view(np.uint32)[1::2] * 2.0**-32
    ) / region_width[region_idx]
    ranks[weight_bits * 2.0**-16 >= covered_fraction[region_idx]] = np.inf
    # Positive floats sort like their bit patterns. Pack the dart's fingerprint into the low byte.
    packed_ranks = ranks.view(np.uint64)
    packed_ranks.view(np.uint8)[::8] = dart_hashes.view(np.uint8)[::8]
    min_ranks = np.full(len(sets.sizes) * n_hashes, np.inf).view(np.uint64)
    np.minimum.at(
        min_ranks,
        set_idx[region_idx] * n_hashes + (coord_bits * n_hashes >> 16),
        packed_ranks,
    )
    min_ranks = min_ranks.reshape(-1, n_hashes)
    return min_ranks.astype(np.uint8), min_ranks.max(1) < rank_limits.view(np.uint64)
