"""Two-way fixed effects: least squares for `value = unit effect + period effect` at any scale.

Demeaning by unit removes the unit effects (Frisch-Waugh-Lovell). This leaves one linear equation
per period, whose coefficients are sums over units. Tasks compute partial sums and Spark aggregates
them, so only a periods-by-periods system is solved in a single task.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessmart.operators.frames import sums

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TERMS_SCHEMA = "group bigint, period int, other int, overlap double, deviation double, units bigint"
_EFFECTS_SCHEMA = "group bigint, period int, units bigint, effect double"


def period_effects(
    df: DataFrame, group_col: str, unit_col: str, period_col: str, value_col: str
) -> DataFrame:
    """Fit each group separately and return the `effect` and number of `units` for each period.

    `group_col` must be a bigint and `period_col` a date, with at most one row per unit and period.
    A group's earliest period is the baseline, with effect 0. Periods not connected to it through
    shared units are excluded, because their effects are not identifiable.
    """
    observation = F.struct(
        F.unix_date(period_col).alias("period"), F.col(value_col).alias("value")
    )
    series = df.groupBy(unit_col, group_col).agg(
        F.collect_list(observation).alias("observations")
    )
    equations = (
        series.select(F.col(group_col).alias("group"), "observations")
        .mapInArrow(_terms_by_batch, _TERMS_SCHEMA)
        .groupBy("group", "period", "other")
        .agg(*sums(["overlap", "deviation", "units"]))
    )
    return (
        equations.groupBy("group")
        .applyInArrow(_solve_effects, _EFFECTS_SCHEMA)
        .withColumn("period", F.date_from_unix_date("period"))
        .toDF(group_col, period_col, "units", "effect")
    )


def _terms_by_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in batch["group"].unique():
            series = batch["observations"].filter(pc.equal(batch["group"], group))
            yield _compute_terms(group.as_py(), series)


def _compute_terms(group: int, series: pa.ListArray) -> pa.RecordBatch:
    """Compute partial sums of the normal equations. Per-period terms are stored on the diagonal."""
    unit_idx = pc.list_parent_indices(series).to_numpy()
    observations = series.flatten()
    values = observations.field("value").to_numpy()
    periods, period_idx = np.unique(
        observations.field("period").to_numpy(), return_inverse=True
    )
    obs_counts = np.bincount(unit_idx)
    incidence = np.zeros((len(obs_counts), len(periods)))
    np.add.at(incidence, (unit_idx, period_idx), 1)

    overlap = incidence.T @ (incidence / obs_counts[:, None])
    deviation = np.bincount(
        period_idx, values - (np.bincount(unit_idx, values) / obs_counts)[unit_idx]
    )
    row, column = np.nonzero(overlap)
    return pa.record_batch(
        {
            "group": np.full(len(row), group, np.int64),
            "period": periods[row],
            "other": periods[column],
            "overlap": overlap[row, column],
            "deviation": np.diag(deviation)[row, column],
            "units": np.diag(np.bincount(period_idx))[row, column],
        }
    )


def _solve_effects(terms: pa.Table) -> pa.Table:
    periods, row = np.unique(terms["period"].to_numpy(), return_inverse=True)
    overlap = np.zeros((len(periods), len(periods)))
    overlap[row, np.searchsorted(periods, terms["other"].to_numpy())] = terms[
        "overlap"
    ].to_numpy()
    deviation = np.bincount(row, terms["deviation"].to_numpy())
    units = np.bincount(row, terms["units"].to_numpy())

    connected = overlap[0] > 0
    for _ in periods:
        connected = overlap[connected].any(axis=0)
    free_idx = np.flatnonzero(connected)[1:]
    effect = np.zeros(len(periods))
    effect[free_idx] = np.linalg.solve(
        (np.diag(units) - overlap)[np.ix_(free_idx, free_idx)], deviation[free_idx]
    )
    return pa.table(
        {
            "group": np.full(len(periods), terms["group"][0].as_py(), np.int64),
            "period": periods,
            "units": units.astype(np.int64),
            "effect": effect,
        }
    ).filter(connected)
