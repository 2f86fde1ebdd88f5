from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from accessmart.llm.dart_minhash import (
    WeightedSets,
    compute_signatures,
    weighted_shingles,
)
from accessmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from accessmart.llm.parity_bitmaps import parity_bitmap, similarity_upper_bounds
from tests.llm.made_up import documents, words
from tests.support import assert_same_rows


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    def count_shingles(text: str) -> Counter:
        tokens = text.lower().split()
        return Counter(tuple(tokens[n : n + 5]) for n in range(max(1, len(tokens) - 4)))

    shingles = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if cluster_ids[a] != cluster_ids[b] and not shingles[a].keys().isdisjoint(
            shingles[b]
        ):
            if (shingles[a] & shingles[b]).total() / (
                shingles[a] | shingles[b]
            ).total() >= 0.8:
                min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
                cluster_ids = {
                    n: min_id if label == max_id else label
                    for n, label in cluster_ids.items()
                }
    return cluster_ids


def replace_random_words(rng: Random, tokens: list[str], num_edits: int) -> list[str]:
    positions = rng.sample(range(len(tokens)), num_edits)
    return [
        f"x{rng.random()}" if n in positions else word for n, word in enumerate(tokens)
    ]


@pytest.mark.parametrize("size", [1, 3, 50, 3000])
def test_signature_match_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    elements = rng.integers(0, 2**63, size).astype(np.uint64)
    weights = rng.integers(1, 20, (2, size))
    sets = WeightedSets(np.tile(elements, 2), weights.ravel(), np.array([size, size]))
    first, second = compute_signatures(sets, 8000)
    jaccard = weights.min(0).sum() / weights.max(0).sum()
    assert (first == second).mean() == pytest.approx(jaccard, abs=0.025)


def test_signatures_do_not_depend_on_batching():
    texts = [" ".join(words(Random(n), n)) for n in range(60)]
    unbatched = [
        compute_signatures(weighted_shingles([text], 5), 320)[0] for text in texts
    ]
    assert (compute_signatures(weighted_shingles(texts, 5), 320) == unbatched).all()


@pytest.mark.parametrize("size", [20, 280, 1100, 9000])
def test_bitmaps_give_tight_similarity_upper_bounds(size):
    rng = np.random.default_rng(size)
    universe = rng.integers(0, 2**63, size).astype(np.uint64)
    sets = [
        universe[rng.random(size) < fraction] for fraction in np.linspace(0.2, 1, 40)
    ]
    bounds = similarity_upper_bounds(
        list(map(parity_bitmap, sets)), np.array(list(map(len, sets)))
    )
    for i, j in combinations(range(40), 2):
        a = set(sets[i].tolist())
        b = set(sets[j].tolist())
        exact = len(a & b) / len(a | b)
        bound = bounds[j, i]
        assert exact <= bound and (bound < 0.8 or exact > 0.7)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("block_size", [4, 128])
def test_clusters_match_brute_force_for_many_similar_documents(spark, block_size):
    # Derive variants from earlier variants so that similarities fall on both sides of the threshold.
    rng = Random(block_size)
    variants = [words(rng, 120)]
    for _ in range(200):
        variants.append(
            replace_random_words(rng, rng.choice(variants[:40]), rng.randint(0, 4))
        )
    non_duplicates = [variants[0][:70] + words(rng, 30) for _ in range(60)]
    texts = dict(
        zip(rng.sample(range(-500, 500), 261), map(" ".join, variants + non_duplicates))
    )
    expected = brute_force_clusters(texts)
    assert 80 < len(set(expected.values())) < 200
    config = SimilarityConfig(block_size=block_size)
    clusters_df = near_duplicate_classes(documents(spark, texts.items()), config)
    assert_same_rows(clusters_df.select("doc_id", "class_id"), expected.items())


def test_handles_threshold_boundary_shingle_weights_and_long_texts(spark):
    rng = Random(1)
    at_threshold, below_threshold, phrase, long_text = (
        words(rng, count) for count in (104, 104, 20, 60_000)
    )
    texts = [
        at_threshold,
        at_threshold[:84],
        below_threshold,
        below_threshold[:83],
        phrase * 2,
        phrase * 9,
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 50),
        long_text[:30_000] + words(rng, 30_000),
    ]
    clusters_df = near_duplicate_classes(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    assert_same_rows(
        clusters_df.select("doc_id", "class_id"), enumerate([0, 0, 2, 3, 4, 5, 6, 6, 8])
    )


def test_deduplicates_edge_case_rows(spark):
    retained = [
        (1, None),
        (4, "ka lo"),
        (6, "lo ka"),
        (7, "mi"),
        (None, "ka lo"),
        (None, "ka lo"),
    ]
    duplicates = [(2, ""), (3, " \n"), (5, "KA  Lo\n"), (5, "KA  Lo\n"), (7, "mi")]
    assert_same_rows(
        drop_near_duplicates(documents(spark, duplicates + retained)),
        documents(spark, retained),
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
