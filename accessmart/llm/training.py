"""Shared classifier utilities: bounded sampling of labelled texts and probability calibration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessmart.llm.texts import decode_texts
from accessmart.operators.frames import union_all
from accessmart.storage.scratch import Scratch

_NEWTON_STEPS = 50


@dataclass(frozen=True)
class LabelledSample:
    """Texts in deterministic pseudo-random order, with labels and inverse sampling rate weights."""

    texts: list[str]
    labels: np.ndarray
    weights: np.ndarray


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int, max_bytes: int
) -> LabelledSample:
    """Collect a stratified sample of full texts, up to `max_docs` and `max_bytes` per label.

    Sampling uses a hash of `doc_id`, so it is independent of partitioning. Labels other than 0 and
    1 (including null) and labels with no matching document are ignored. Duplicate IDs resolve to
    the maximum label and maximum text. Null text is treated as an empty string.
    """
    labelled = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    with Scratch(docs.sparkSession, "sample") as scratch:
        labelled = scratch.stage(labelled)
        totals = dict(labelled.groupBy("label").count().collect())
        sampled_ids = union_all(
            _lowest_draws(
                labelled.filter(F.col("label") == label), totals.get(label, 0), max_docs
            )
            for label in (0, 1)
        )
        candidates = scratch.stage(
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_ids), "doc_id")
            .groupBy("draw", "label")
            .agg(F.coalesce(F.max("text"), F.lit("")).alias("text"))
        )
        remaining_bytes = [max_bytes, max_bytes]
        selected_draws = []
        sizes = candidates.select("draw", "label", F.octet_length("text"))
        for draw, label, size in sorted(sizes.collect()):
            if size <= remaining_bytes[label]:
                remaining_bytes[label] -= size
                selected_draws.append(str(draw))
        selected = candidates.filter(f"draw IN ({', '.join(selected_draws) or 'NULL'})")
        sample = selected.toArrow().sort_by("draw")
    y = sample["label"].to_numpy()
    weights = np.array(
        [totals.get(label, 0) / max(1, (y == label).sum()) for label in (0, 1)]
    )
    return LabelledSample(list(decode_texts(sample["text"])), y, weights[y])


def _lowest_draws(df: DataFrame, total_rows: int, limit: int) -> DataFrame:
    """Return the `limit` rows with the lowest values of the uniformly distributed `draw` hash.

    A pre-filter drops rows that are very unlikely to qualify, so each task emits fewer rows.
    """
    fraction = (2 * limit + 100) / max(total_rows, 1)
    return (
        df.filter(F.col("draw") / 2.0**64 + 0.5 <= fraction)
        .orderBy("draw")
        .limit(limit)
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class Calibration:
    """Logistic model that maps a text's features to the probability of label 1."""

    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        ridge: float = 0.1,
    ) -> "Calibration":
        """Fit Platt scaling with Newton's method. `ridge` prevents divergence on separable data."""
        if not len(labels):
            return cls(np.zeros(features.shape[1]), 0.0)
        mean = features.mean(0)
        std = np.maximum(features.std(0), 1e-6)
        design = np.column_stack([(features - mean) / std, np.ones(len(labels))])
        weights = weights / weights.mean()
        params = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(design @ params)
            grad = design.T @ (weights * (probs - labels)) + ridge * params
            hessian = (design.T * (weights * probs * (1 - probs))) @ design
            step = np.linalg.solve(hessian + ridge * np.eye(len(params)), grad)
            params -= step / max(1, np.abs(step).max())
        slopes = params[:-1] / std
        return cls(slopes, float(params[-1] - slopes @ mean))

    def probability(self, features: np.ndarray) -> np.ndarray:
        return sigmoid((features * self.slopes).sum(1) + self.intercept)
