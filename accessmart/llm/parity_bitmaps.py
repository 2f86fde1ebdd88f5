"""Bitmap filter: a tight upper bound on Jaccard similarity using a few bits per set element.

Each element toggles one bit in its set's bitmap. Shared elements cancel out, so the Hamming
distance between two bitmaps is at most the size of the sets' symmetric difference. See Sandes,
Teodoro and Melo, "Bitmap filter: speeding up exact set similarity joins with bitwise operations"
(2020).
"""

from collections.abc import Sequence

import numpy as np

BITS_PER_ELEMENT = 4

# Both must be powers of two. Sets too large for the maximum width just get a looser bound.
MIN_BITMAP_BITS = 2**10
MAX_BITMAP_BITS = 2**17


def parity_bitmap(elements: np.ndarray) -> bytes:
    """Build the parity bitmap for a set of uniformly distributed 64-bit hashes."""
    target_width = 1 << (BITS_PER_ELEMENT * len(elements)).bit_length()
    width = min(max(target_width, MIN_BITMAP_BITS), MAX_BITMAP_BITS)
    flip_counts = np.bincount(elements.view(np.int64) & (width - 1), minlength=width)
    return np.packbits(flip_counts & 1).tobytes()


def similarity_upper_bounds(bitmaps: Sequence[bytes], sizes: np.ndarray) -> np.ndarray:
    """Return pairwise Jaccard similarity upper bounds at `[i, j]` for `j < i`, and 0 elsewhere."""
    min_diffs = np.abs(sizes[:, None] - sizes)
    widths = np.array([len(bitmap) // 8 for bitmap in bitmaps])
    for width in set(widths):
        # XOR-fold double-width bitmaps. For wider ones, the size difference is a sufficient bound.
        rows = np.flatnonzero((widths == width) | (widths == 2 * width))
        halves = (
            np.frombuffer(bitmaps[row], np.uint64).reshape(-1, width) for row in rows
        )
        folded = np.array([np.bitwise_xor.reduce(parts) for parts in halves])
        for i in range(1, len(rows)):
            pair_idx = rows[i], rows[:i]
            distances = np.bitwise_count(folded[:i] ^ folded[i]).sum(1, np.int64)
            min_diffs[pair_idx] = np.maximum(min_diffs[pair_idx], distances)
    size_sums = sizes[:, None] + sizes
    return np.tril((size_sums - min_diffs) / (size_sums + min_diffs), -1)
