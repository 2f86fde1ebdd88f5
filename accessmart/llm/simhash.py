"""Sliding-window SimHash and multi-index hashing for Hamming search, in pure Spark SQL.

Bit `i` of a window's fingerprint is the majority vote of bit `i` across its word hashes (Charikar,
2002). All 64 positions are counted in parallel using bit-sliced counters: counts are stored across
a few 64-bit planes and updated with bitwise adders, at about five operations per word.
"""

from collections.abc import Sequence
from itertools import batched, combinations, count

from pyspark.sql import DataFrame

BITS = 64

# Number of words added between generator expressions. Spark codegen emits one method per step, and
# the JVM does not JIT-compile methods that are too large.
_WORDS_PER_STEP = 16


def window_fingerprints(df: DataFrame, sizes: Sequence[int], stride: int) -> DataFrame:
    """Return one row per window over the `words` array, with `start`, `size` and `fingerprint`.

    Windows of each size in `sizes` start every `stride` words. Longer windows reuse the bit counts
    of shorter ones. Input columns are preserved.
    """
    sizes = sorted(sizes)
    last_start = f"greatest(size(words) - {sizes[0]}, 0)"
    df = df.selectExpr(
        "*", f"explode_outer(sequence(0, {last_start}, {stride})) AS start"
    )
    columns = keep_cols = df.columns
    planes, num_added = [], 0
    for size in sizes:
        while num_added < size:
            first_offset = num_added
            num_added = min(size, num_added + _WORDS_PER_STEP)
            df, planes = _add_words(
                df, keep_cols, planes, range(first_offset, num_added)
            )
        df = df.selectExpr(
            "*", f"{_bits_at_threshold(planes, size // 2 + 1)} AS of_{size}"
        )
        keep_cols = [*keep_cols, f"of_{size}"]
    windows = ", ".join(
        f"struct({size} AS size, of_{size} AS fingerprint)" for size in sizes
    )
    return df.selectExpr(*columns, f"inline(array({windows}))").filter(
        "start + size <= size(words)"
    )


def _add_words(
    df: DataFrame, keep_cols: Sequence[str], planes: Sequence[str], offsets: range
) -> tuple[DataFrame, list[str]]:
    """Add the word hashes at `offsets` to `planes` (least significant first) via a Wallace tree."""
    df = df.selectExpr(f"inline(array(struct({', '.join([*keep_cols, *planes])})))")
    aliases = (f"bits_{offsets.stop}_{index}" for index in count())
    new_cols = {
        next(aliases): f"coalesce(get(words, start + {offset}), 0L)"
        for offset in offsets
    }
    # Each level lists the columns whose bits have weight 2**level.
    levels = [
        list(planes[level : level + 1]) for level in range(offsets.stop.bit_length())
    ]
    levels[0] += new_cols
    while new_cols:
        df = df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in new_cols.items())
        )
        new_cols, reduced = {}, [[] for _ in levels]
        for level, names in enumerate(levels):
            for group in batched(names, 3):
                if len(group) == 1:
                    reduced[level] += group
                    continue
                # The carry out of the most significant plane is always zero, so it is dropped.
                for target, expr in zip(
                    reduced[level : level + 2], _full_adder(*group)
                ):
                    target.append(next(aliases))
                    new_cols[target[-1]] = expr
        levels = reduced
    return df, [names[0] for names in levels]


def _full_adder(a: str, b: str, c: str | None = None) -> tuple[str, str]:
    """Return SQL expressions for the bitwise sum and carry of two or three operands."""
    if c is None:
        return f"{a} ^ {b}", f"{a} & {b}"
    return f"{a} ^ {b} ^ {c}", f"({a} & {b}) | ({c} & ({a} | {b}))"


def _bits_at_threshold(planes: Sequence[str], threshold: int) -> str:
    """Build a SQL mask of the bits with count >= `threshold`, comparing the lowest plane first."""
    mask_expr = "-1L"
    for level, plane in enumerate(planes):
        mask_expr = f"({plane} {'&' if threshold >> level & 1 else '|'} {mask_expr})"
    return mask_expr


def with_block_keys(
    windows: DataFrame, num_blocks: int, max_flips: int = 0
) -> DataFrame:
    """Emit a row with a join `key` per fingerprint block and per variant within `max_flips` bits.

    Fingerprints within a Hamming radius differ by at most `radius // num_blocks` bits in at least
    one block. Using that as `max_flips` on one side of a join guarantees that same-size windows
    within the radius share a key. See Norouzi, Punjani and Fleet, "Fast search in Hamming space
    with multi-index hashing" (2012).
    """
    width = -(-BITS // num_blocks)
    key_exprs = (
        f"shiftleft(CAST(size * {num_blocks} + {block} AS BIGINT), {width})"
        f" | (shiftrightunsigned(fingerprint, {block * width}) & {2**width - 1}L)"
        for block in range(num_blocks)
    )
    keyed = windows.selectExpr("*", f"explode(array({', '.join(key_exprs)})) AS key")
    if not max_flips:
        return keyed
    flip_sets = (
        bits for n in range(max_flips + 1) for bits in combinations(range(width), n)
    )
    masks = ", ".join(f"{sum(1 << bit for bit in bits)}L" for bits in flip_sets)
    with_masks = keyed.selectExpr("*", f"explode(array({masks})) AS mask")
    return with_masks.selectExpr(*windows.columns, "key ^ mask AS key")
