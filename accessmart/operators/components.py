"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). Each iteration
merges every node into its neighbour with the lowest hash. This shrinks the graph by a constant
factor regardless of topology, so even a long chain converges in a logarithmic number of iterations,
each cheaper than the last. Tasks also resolve components locally, which saves many iterations.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessmart.operators.joins import skew_join
from accessmart.storage.scratch import Scratch, stage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of edges a task holds in memory per chunk.
EDGES_PER_RUN = 1_000_000

_EDGE_COLUMNS = ("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `a`-`b` with a representative of its `component`.

    Nodes that only have self-loops are excluded.
    """
    with Scratch(edges.sparkSession, "contraction") as scratch:
        mappings = []
        edges = scratch.stage(_normalize_edges(edges))
        while edges.count() > EDGES_PER_RUN:
            candidates = _propose_targets(edges, len(mappings)).groupBy("node")
            mappings.append(
                scratch.stage(
                    candidates.agg(F.min_by("target", "rank").alias("target"))
                )
            )
            edges = scratch.stage(_contract_edges(edges, mappings[-1]))
        # The remaining edges fit in one chunk, so a single task can resolve them.
        labels = _propose_targets(edges.coalesce(1), len(mappings)).drop("rank")
        for mapping in reversed(mappings):
            labels = _compose_mappings(mapping, scratch.stage(labels))
        return stage(labels.toDF("node", "component"), "components")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(F.col("a") != F.col("b"))
    return non_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _propose_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Return the reachable `target` with the lowest `rank` for each `node` in each edge chunk."""
    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.withColumns(
        {f"rank_{name}": F.xxhash64(F.lit(iteration), name) for name in _EDGE_COLUMNS}
    )
    return ranked.mapInArrow(
        _local_targets, f"node {node_type}, target {node_type}, rank bigint"
    )


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += len(batch)
        if num_edges >= EDGES_PER_RUN:
            yield chunk
            chunk, num_edges = [], 0
    if chunk:
        yield chunk


def _local_targets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map every node to the lowest-ranked node reachable within each bounded chunk of edges."""
    for chunk in _chunk_batches(batches):
        endpoints = pa.concat_arrays(
            [batch[name] for name in _EDGE_COLUMNS for batch in chunk]
        ).dictionary_encode()
        endpoint_ranks = np.concatenate(
            [batch[f"rank_{name}"] for name in _EDGE_COLUMNS for batch in chunk]
        )
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[endpoints.indices] = endpoint_ranks
        rank_order = np.argsort(ranks)
        roots = _lowest_reachable(
            *np.argsort(rank_order)[endpoints.indices].reshape(2, -1), len(ranks)
        )
        nodes = endpoints.dictionary.take(rank_order)
        ranks = ranks[rank_order]
        yield pa.record_batch(
            {"node": nodes, "target": nodes.take(roots), "rank": ranks[roots]}
        )


def _lowest_reachable(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the lowest zero-based node index reachable from each node over the edges `a`-`b`."""
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    relabelled = edges
    for name in _EDGE_COLUMNS:
        degrees = edges.groupBy(name).count()
        relabelled = skew_join(
            relabelled, targets.toDF(name, f"new_{name}"), [name], counts=degrees
        )
    return _normalize_edges(relabelled.selectExpr("new_a AS a", "new_b AS b"))


def _compose_mappings(mapping: DataFrame, next_mapping: DataFrame) -> DataFrame:
    """Resolve the targets of `mapping` through `next_mapping`, keeping unmatched ones as is."""
    joined = skew_join(
        mapping, next_mapping.toDF("target", "final"), ["target"], "left"
    )
    return joined.select("node", F.coalesce("final", "target").alias("target"))
