import re
from collections import Counter
from random import Random

import pytest

from accessmart.llm import decontamination
from accessmart.llm.decontamination import drop_contaminated, find_leaks
from accessmart.llm.simhash import window_fingerprints, with_block_keys
from tests.llm.made_up import documents, table, words
from tests.support import assert_same_rows, get_physical_plan

ITEMS_SCHEMA = "item_id bigint, text string"


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def similarity(left: list[str], right: list[str]) -> float:
    a, b = (Counter(zip(*(tokens[n:] for n in range(5)))) for tokens in (left, right))
    return (a & b).total() / (a | b).total()


def test_fingerprints_match_bitwise_majority(spark):
    rng, sizes = Random(1), (1, 2, 7, 47)
    hashes = [to_signed_int64(rng.getrandbits(64)) for _ in range(60)]

    def compute_simhash(window: list[int]) -> int:
        bit_counts = (sum(value >> bit & 1 for value in window) for bit in range(64))
        return to_signed_int64(
            sum(
                1 << bit
                for bit, count in enumerate(bit_counts)
                if 2 * count > len(window)
            )
        )

    df = spark.createDataFrame([(hashes,), ([],), (None,)], "words array<bigint>")
    windows_df = window_fingerprints(df, sizes, 3)
    assert_same_rows(
        windows_df.drop("words"),
        [
            (start, n, compute_simhash(hashes[start : start + n]))
            for n in sizes
            for start in range(0, 61 - n, 3)
        ],
    )
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(windows_df))


@pytest.mark.parametrize(("blocks", "radius"), [(4, 7), (3, 5), (6, 5)])
def test_fingerprints_within_hamming_radius_share_a_block_key(spark, blocks, radius):
    rng, pairs = Random(blocks), []
    for pair_id in range(1000):
        value = rng.getrandbits(64)
        flipped = value ^ sum(1 << bit for bit in rng.sample(range(64), radius))
        pairs.append((pair_id, 15, to_signed_int64(value), to_signed_int64(flipped)))
    df = spark.createDataFrame(
        pairs, "pair int, size int, fingerprint bigint, other bigint"
    )
    index_df = with_block_keys(
        df.withColumn("fingerprint", df.other), blocks, radius // blocks
    )
    matched_df = with_block_keys(df, blocks).join(index_df, ["pair", "key"])
    assert matched_df.select("pair").distinct().count() == 1000


def test_items_of_every_length_are_found_at_every_offset(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "INDEX_PART_KEYS", 100_000)
    rng = Random(2)
    items = {length: words(rng, length) for length in range(5, 129)}
    texts, expected = [], []
    for length, item in items.items():
        for offset in range(4):
            expected.append((len(texts), length, 1.0, offset, length))
            reformatted = ",\n".join(item).upper()
            texts.append(
                " ".join([*words(rng, offset), reformatted, *words(rng, length % 3)])
            )
        texts += [" ".join(item[: length // 2] + words(rng, 80)), " ".join(item[::-1])]
    benchmark = table(
        spark, [(n, " ".join(item)) for n, item in items.items()], ITEMS_SCHEMA
    )
    assert_same_rows(
        find_leaks(documents(spark, enumerate(texts)), benchmark), expected
    )


def test_reports_exact_weighted_jaccard_for_edited_copies(spark):
    rng = Random(3)
    repeated_phrase = words(rng, 8)
    item = repeated_phrase + words(rng, 42) + repeated_phrase
    copies = [[*item[:n], "changed", *item[n + 1 :]] for n in range(58)]
    copies += [[*item[:12], "x", *item[13:30], "y", *item[31:]]]
    padding = ["so"] * 9
    docs = documents(
        spark, enumerate(" ".join(padding + copy + padding) for copy in copies)
    )
    leaks_df = find_leaks(docs, table(spark, [(1, " ".join(item))], ITEMS_SCHEMA))
    similarities = dict(leaks_df.select("doc_id", "similarity").collect())
    assert similarities == {
        n: pytest.approx(similarity(item, copies[n])) for n in similarities
    }
    assert len(similarities) >= 55 and 58 not in similarities
    assert {*range(6), *range(52, 58)} <= set(similarities)


def test_similarity_threshold_is_inclusive(spark):
    item = [f"word{number}" for number in range(24)]
    # The truncated copies retain 16, 16, 15 and 15 of the item's 20 shingles.
    truncated = [item[4:], item[:-4], item[5:], item[:-5]]
    docs = documents(spark, enumerate(map(" ".join, truncated)))
    leaks_df = find_leaks(docs, table(spark, [(1, " ".join(item))], ITEMS_SCHEMA))
    assert_same_rows(leaks_df, [(0, 1, 0.8, 0, 20), (1, 1, 0.8, 0, 20)])


def test_reports_all_items_with_duplicate_text(spark, no_broadcast):
    rng = Random(5)
    common, rare, clean = (" ".join(words(rng, 12)) for _ in range(3))
    benchmark = table(
        spark,
        [*enumerate([common] * 30), (30, common.upper()), (31, rare)],
        ITEMS_SCHEMA,
    )
    docs = documents(
        spark, [*enumerate([f"so {common}"] * 20), (20, rare), (21, clean)]
    )
    common_matches = [
        (doc_id, item_id, 1.0, 1, 12) for doc_id in range(20) for item_id in range(31)
    ]
    assert_same_rows(
        find_leaks(docs, benchmark), [*common_matches, (20, 31, 1.0, 0, 12)]
    )


def test_handles_edge_case_rows_and_long_texts(spark):
    rng = Random(4)
    item, long_item, long_text = (
        " ".join(words(rng, count)) for count in (20, 5000, 60_000)
    )
    items = [
        (None, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "ka lo"),
        (5, long_item),
    ]
    clean = [(1, None), (2, ""), (2, ""), (None, "ka lo"), (3, long_text), (4, "ka")]
    contaminated = [
        (None, item),
        (4, item),
        (4, item),
        (5, f"{long_text} {item}"),
        (6, long_item[9000:12_000]),
    ]
    result_df = drop_contaminated(
        documents(spark, clean + contaminated), table(spark, items, ITEMS_SCHEMA)
    )
    assert_same_rows(result_df, documents(spark, clean))


def test_handles_empty_input(spark):
    rows = [(1, "a b c d e f")]
    assert find_leaks(documents(spark, rows), table(spark, [], ITEMS_SCHEMA)).isEmpty()
    assert find_leaks(documents(spark, []), table(spark, rows, ITEMS_SCHEMA)).isEmpty()
