"""Exact top-k inner product search, using one KD-tree per shard of vectors.

Each task holds one shard and one block of queries, both bounded, so neither side is broadcast.
Shards are searched in rounds of increasing size. Each round starts from a query's current k-th best
result, which prunes nodes from the root down and keeps all but a few results out of the shuffle.
"""

import heapq
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessmart.llm.texts import expand_counts
from accessmart.operators.ranking import top_per_group
from accessmart.storage.scratch import stage

LEAF_POINTS = 128
WAVE_GROWTH = 16

# Queries that start in neighbouring leaves traverse the tree as one batch.
_QUERY_BATCH_SIZE = 128

_INT64 = np.iinfo(np.int64)
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`. Return null if any is null or non-finite."""
    components = vector.cast("array<double>")
    # Spark orders NaN above infinity.
    all_finite = F.forall(components, lambda x: F.abs(x) < float("inf"))
    return F.when(all_finite, F.transform(components, lambda x: F.floor(x * scale)))


def _outranks_kth(
    score: np.ndarray, ids: np.ndarray, kth_score: np.ndarray, kth_id: np.ndarray
) -> np.ndarray:
    return (score > kth_score) | (score == kth_score) & (ids < kth_id)


class KdTree:
    """KD-tree that splits at the median of the widest axis, with a tight bounding box per node.

    The root is node 1, and node `n` has the children `2n` and `2n + 1`.
    """

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_POINTS
    ) -> None:
        self.leaves = 1 << ((len(ids) - 1) // leaf_size).bit_length()
        self.low, self.high = np.zeros(
            (2, 2 * self.leaves, points.shape[1]), points.dtype
        )
        self.lowest_id = np.zeros(2 * self.leaves, np.int64)
        self.contents = {}
        self.points_scored = 0
        rows_by_node = {1: np.arange(len(ids))}
        for node in range(1, 2 * self.leaves):
            rows = rows_by_node.pop(node)
            node_points = points[rows]
            self.low[node], self.high[node] = node_points.min(0), node_points.max(0)
            self.lowest_id[node] = ids[rows].min()
            if node >= self.leaves:
                self.contents[node] = ids[rows], node_points
            else:
                axis = (self.high[node] - self.low[node]).argmax()
                mid = len(rows) // 2
                rows = rows[np.argpartition(node_points[:, axis], mid)]
                rows_by_node[2 * node], rows_by_node[2 * node + 1] = (
                    rows[:mid],
                    rows[mid:],
                )

    def bound(self, nodes: np.ndarray | int, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score within its node's bounding box."""
        return np.maximum(queries * self.low[nodes], queries * self.high[nodes]).sum(1)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Update each query's top-k `scores` and `ids` in place."""
        nodes = np.ones(len(queries), np.int64)
        while nodes[0] < self.leaves:
            nodes = 2 * nodes + (
                self.bound(2 * nodes + 1, queries) > self.bound(2 * nodes, queries)
            )
        query_order = np.argsort(nodes)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            rows = query_order[start : start + _QUERY_BATCH_SIZE]
            top_k = self._best_first(
                query_ids[rows], queries[rows], scores[rows], ids[rows]
            )
            scores[rows], ids[rows] = top_k

    def _best_first(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Visit nodes best-first, pruning for each query those that cannot beat its k-th result."""
        frontier = [(0, 1, np.arange(len(queries)), self.bound(1, queries))]
        while frontier:
            _, node, rows, bounds = heapq.heappop(frontier)
            bounds = bounds.astype(np.int64)
            rows = rows[
                _outranks_kth(
                    bounds, self.lowest_id[node], scores[rows, -1], ids[rows, -1]
                )
            ]
            if not len(rows):
                continue
            if node < self.leaves:
                for child in (2 * node, 2 * node + 1):
                    bounds = self.bound(child, queries[rows])
                    heapq.heappush(frontier, (-bounds.max(), child, rows, bounds))
                continue
            leaf_ids, points = self.contents[node]
            products = (queries[rows] @ points.T).astype(np.int64)
            self.points_scored += products.size
            beats_kth = _outranks_kth(
                products, leaf_ids, scores[rows, -1:], ids[rows, -1:]
            )
            beats_kth &= leaf_ids != query_ids[rows, None]
            improved = beats_kth.any(1)
            rows = rows[improved]
            products = products[improved]
            beats_kth = beats_kth[improved]
            all_scores = np.hstack(
                [scores[rows], np.where(beats_kth, products, _INT64.min)]
            )
            all_ids = np.hstack([ids[rows], np.where(beats_kth, leaf_ids, _INT64.max)])
            top_indices = np.lexsort((all_ids, ~all_scores))[:, : scores.shape[1]]
            scores[rows] = np.take_along_axis(all_scores, top_indices, 1)
            ids[rows] = np.take_along_axis(all_ids, top_indices, 1)
        return scores, ids


def top_k_inner_product(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    shard_vectors: int = 16_384,
    block_queries: int = 16_384,
) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; see `quantize`. Ties go to the smaller id,
    and self-matches are excluded. Rows with a null id, vector or component are dropped. Shorter
    vectors are zero-padded, and duplicate ids keep the greatest vector. The job fails if a score
    could overflow 64 bits. Other columns are ignored, and the result is empty if either input is.
    """
    vectors_df, queries_df = (
        stage(_clean_vectors(df), "vectors") for df in (vectors_df, queries_df)
    )
    num_shards = vectors_df.count() // shard_vectors + 1
    num_blocks = queries_df.count() // block_queries + 1
    vectors_df = vectors_df.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards))
    )
    queries_df = queries_df.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tile(shard, block, k)

    def explode_range(start: int, end: int) -> Column:
        return F.explode(F.sequence(F.lit(start).cast("long"), F.lit(end - 1)))

    top_k_df = queries_df.limit(0).selectExpr(
        "vec_id AS query_id", "0 AS rank", "vec_id", "0L AS score"
    )
    start = 0
    for round_index in count():
        end = min(num_shards, WAVE_GROWTH**round_index)
        kth_df = (
            top_k_df.filter(F.col("rank") == k)
            .drop("rank")
            .toDF("vec_id", "kth_id", "kth")
        )
        probes_df = queries_df.join(kth_df, "vec_id", "left").withColumn(
            "shard", explode_range(start, end)
        )
        shards_df = vectors_df.filter(F.col("shard").between(start, end - 1))
        tiles = shards_df.withColumn("block", explode_range(0, num_blocks)).groupBy(
            "shard", "block"
        )
        matches_df = tiles.cogroup(probes_df.groupBy("shard", "block")).applyInArrow(
            search, _RESULT_SCHEMA
        )
        candidates_df = top_k_df.drop("rank").unionByName(matches_df)
        ranked_df = top_per_group(
            candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        if end == num_shards:
            return ranked_df.select(top_k_df.columns)
        top_k_df, start = stage(ranked_df.select(top_k_df.columns), "best-so-far"), end


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    # Filter after aggregating so Spark does not inline a computed vector into the predicate.
    valid_vector = F.when(F.forall("vector", lambda x: x.isNotNull()), F.col("vector"))
    return typed_df.groupBy("vec_id").agg(F.max(valid_vector).alias("vector")).dropna()


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Zero-pad vectors to equal-width matrices, using floats for speed when products stay exact."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(row_lengths.max() for row_lengths in lengths))
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, row_lengths in zip(matrices, columns, lengths):
        matrix[expand_counts(row_lengths)] = pc.list_flatten(column).to_numpy()
    score_bound = np.dot(*(np.abs(matrix.astype(float)).max(0) for matrix in matrices))
    if score_bound >= 2**63:
        raise OverflowError("the inner products of these vectors can exceed 64 bits")
    return [
        matrix.astype(float) if score_bound < 2**52 else matrix for matrix in matrices
    ]


def _search_tile(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Return the shard's matches that outrank each query's current `kth` score and `kth_id`."""
    column_names = ["query_id", "vec_id", "score"]
    if not len(shard) or not len(block):
        return pa.table([pa.array([], pa.int64())] * len(column_names), column_names)
    points, queries = _to_matrices(shard["vector"], block["vector"])
    query_ids = block["vec_id"].to_numpy()
    kth_score = block["kth"].fill_null(_INT64.min).to_numpy()[:, None]
    kth_id = block["kth_id"].fill_null(_INT64.max).to_numpy()[:, None]
    scores = kth_score.repeat(k, 1)
    ids = kth_id.repeat(k, 1)
    KdTree(shard["vec_id"].to_numpy(), points).search(query_ids, queries, scores, ids)
    is_new = _outranks_kth(scores, ids, kth_score, kth_id)
    return pa.table(
        [query_ids[np.nonzero(is_new)[0]], ids[is_new], scores[is_new]], column_names
    )
