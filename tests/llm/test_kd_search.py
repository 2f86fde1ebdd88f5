from random import Random

import numpy as np
import pytest
from pyspark.errors import PythonException

from accessmart.llm.kd_search import KdTree, quantize, top_k_inner_product
from tests.llm.made_up import table
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_knn(vectors: dict, queries: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        scores = {
            n: sum(a * b for a, b in zip(query, vector))
            for n, vector in vectors.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda n: (-scores[n], n))[:k]
        rows += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    return rows


@pytest.mark.parametrize(
    ("dimensions", "largest", "shard_vectors"),
    [(3, 2, 50), (24, 200, 5000), (2, 2**30, 400)],
)
def test_top_k_matches_brute_force(spark, dimensions, largest, shard_vectors):
    rng = Random(dimensions)
    vectors = {
        n: rng.choices(range(-largest, largest + 1), k=dimensions) for n in range(900)
    }
    vectors |= {n: vectors[1] for n in range(0, 900, 3)}
    queries = {n: vectors[n] for n in range(0, 900, 5)} | {-1: [0] * dimensions}
    input_dfs = (
        table(spark, rows.items(), VECTORS_SCHEMA) for rows in (vectors, queries)
    )
    result_df = top_k_inner_product(*input_dfs, 5, shard_vectors, block_queries=150)
    assert_same_rows(result_df, brute_force_knn(vectors, queries, 5))


def test_bounding_boxes_and_known_kth_score_prune_search():
    rng = np.random.default_rng(1)
    points = rng.integers(-999, 999, (20_000, 3))
    queries = rng.integers(-99, 99, (500, 3))
    tree = KdTree(np.arange(20_000), points)
    query_ids = np.full(500, -1)
    scores = np.full((500, 5), -(2**62))
    ids = np.zeros((500, 5), np.int64)
    tree.search(query_ids, queries, scores, ids)
    assert (scores == -np.sort(-queries @ points.T)[:, :5]).all()
    assert (num_scored := tree.points_scored) < 0.2 * 500 * 20_000
    tree.search(query_ids, queries, np.full((500, 5), 10**6), ids)
    assert tree.points_scored == num_scored


def test_handles_edge_case_vectors_and_empty_input(spark):
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, [1.0]),
        (3, []),
        (None, [1.0, 1.0]),
    ]
    rows += [
        (4, None),
        (5, [None, 1.0]),
        (6, [float("nan"), 1.0]),
        (7, [float("-inf"), 1.0]),
    ]
    float_df = table(spark, rows, "vec_id bigint, vector array<float>")
    vectors_df = float_df.withColumn("vector", quantize(float_df.vector, 256))
    valid_vectors = {1: [128, -1], 2: [256], 3: []}
    assert_same_rows(
        top_k_inner_product(vectors_df, vectors_df, 5),
        brute_force_knn(valid_vectors, valid_vectors, 5),
    )
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert top_k_inner_product(vectors_df, empty_df, 5).isEmpty()
    assert top_k_inner_product(empty_df, vectors_df, 5).isEmpty()


def test_raises_on_int64_overflow(spark):
    vectors_df = table(spark, [(1, [2**40]), (2, [2**40])], VECTORS_SCHEMA)
    with pytest.raises(PythonException, match="64 bits"):
        top_k_inner_product(vectors_df, vectors_df, 1).collect()
