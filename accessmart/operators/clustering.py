"""K-means for low-dimensional features in [0, 1], improving on a baseline grouping.

Each iteration is one Spark aggregation over all points that computes each cluster's size, mean and
scatter matrix. While there are fewer than `k` clusters, the one with the largest scatter along its
principal axis is split. Moments are summed as integers, so results do not depend on partitioning.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Convergence tolerance: a run stops when an iteration's relative cost reduction is below this.
MIN_GAIN = 0.005

# Offset of a split cluster's two new centres, in standard deviations along its principal axis.
_CUT_WIDTH = 0.01
_FRACTION_BITS = 28


@dataclass(frozen=True)
class _ClusterStats:
    """Per-cluster size, mean and scatter matrix (sum of outer products of mean-centred points)."""

    sizes: np.ndarray
    means: np.ndarray
    scatters: np.ndarray

    @property
    def cost(self) -> float:
        return np.trace(self.scatters, axis1=1, axis2=2).sum()

    def with_one_more(self) -> np.ndarray:
        """Return the centres after splitting the cluster with the largest scatter eigenvalue."""
        eigvals, eigvecs = np.linalg.eigh(self.scatters)
        split_index = eigvals[:, -1].argmax()
        stddev = np.sqrt(max(eigvals[split_index, -1], 0) / self.sizes[split_index])
        mean = self.means[split_index]
        offset = _CUT_WIDTH * stddev * eigvecs[split_index, :, -1]
        return np.vstack(
            [np.delete(self.means, split_index, 0), mean - offset, mean + offset]
        )


def _centres_literal(centres: np.ndarray) -> str:
    """Format the centres as a flat SQL array literal.

    Spark passes array constants to generated code as data, so every iteration reuses the same code.
    """
    return f"array({', '.join(f'{float(value)!r}D' for value in centres.ravel())})"


def _nearest_centre_sql(features: Sequence[str], centres: str, max_centres: int) -> str:
    """Build SQL for the index of the nearest of up to `max_centres` in the flat array `centres`."""
    distances = ", ".join(
        " + ".join(
            f"pow({name} - get({centres}, {index * len(features) + axis}), 2)"
            for axis, name in enumerate(features)
        )
        for index in range(max_centres)
    )
    return f"int(array_position(array({distances}), array_min(array({distances})))) - 1"


def nearest_centre(features: Sequence[str], centres: np.ndarray) -> Column:
    """Return the index of the centre nearest to the row's features; ties go to the lowest index."""
    return F.expr(
        _nearest_centre_sql(features, _centres_literal(centres), len(centres))
    )


def fit_centres(
    points: DataFrame, features: Sequence[str], group_col: str, k: int
) -> np.ndarray:
    """Fit at most `k` centres whose cost does not exceed that of the baseline grouping.

    `group_col` holds the baseline's integer labels, with at most `k` groups. Two runs share each
    pass over the data. One is initialized from the baseline. The other starts from a single
    cluster, which avoids wasting a centre on a tiny group. `points` is scanned many times, so it
    should be materialized.
    """
    init_expr = f"posexplode(array(int({group_col}), 0)) AS (search, cluster)"
    runs = _compute_cluster_stats(points.selectExpr(*features, init_expr), features)
    candidates = []
    while runs:
        next_centres = [
            run.with_one_more() if len(run.means) < k else run.means for run in runs
        ]
        centres_expr = f"posexplode(array({', '.join(map(_centres_literal, next_centres))})) AS (search, centres)"
        assignments = points.selectExpr(*features, centres_expr).selectExpr(
            "*", f"{_nearest_centre_sql(features, 'centres', k)} AS cluster"
        )
        updates, runs = zip(runs, _compute_cluster_stats(assignments, features)), []
        for previous, current in updates:
            split_improved = (
                len(current.means) > len(previous.means)
                and current.cost < previous.cost
            )
            if split_improved or 0 < current.cost < (1 - MIN_GAIN) * previous.cost:
                runs.append(current)
            else:
                candidates += [previous, current]
    if not candidates:
        return np.zeros((1, len(features)))
    return min(candidates, key=lambda stats: stats.cost).means


def _compute_cluster_stats(
    assignments: DataFrame, features: Sequence[str]
) -> list[_ClusterStats]:
    """Compute statistics for each non-empty `cluster` in each run (the `search` column)."""
    scale = 2**_FRACTION_BITS
    num_features = len(features)
    quantized = assignments.withColumns(
        {c: F.floor(F.col(c) * scale + 0.5) for c in features}
    )
    terms = [*features, *map(" * ".join, combinations_with_replacement(features, 2))]
    # Sum the high and low bits of each term separately to avoid overflow.
    sum_exprs = (
        f"array(sum({term} DIV {scale}), sum({term} % {scale}))" for term in terms
    )
    moments = quantized.groupBy("search", "cluster").agg(
        F.count("*"), *map(F.expr, sum_exprs)
    )
    runs = defaultdict(list)
    for run_id, _, size, *partial_sums in sorted(moments.collect()):
        sums = np.array([high * scale + low for high, low in partial_sums], object)
        totals = sums[:num_features]
        products = np.zeros((num_features, num_features), object)
        row, column = np.triu_indices(num_features)
        products[row, column] = products[column, row] = sums[num_features:]
        scatter = (size * products - np.outer(totals, totals)) / (size * scale**2)
        runs[run_id].append((size, totals / (size * scale), scatter))
    return [
        _ClusterStats(*(np.array(field, float) for field in zip(*stats)))
        for stats in runs.values()
    ]
