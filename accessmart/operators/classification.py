"""A classifier for categorical features of arbitrary cardinality.

The class frequencies of each context are smoothed toward those of the next coarser one
(hierarchical Dirichlet smoothing). Training is a grouped count and prediction is a few joins, so
the model is a distributed table that does not need to fit on one machine.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessmart.operators.frames import sums, sums_or_zero
from accessmart.operators.joins import skew_join
from accessmart.storage.scratch import stage

# Candidate smoothing strengths: the pseudo-count given to the prior from the coarser context.
# The last value effectively predicts from the coarsest context alone.
SMOOTHINGS = (1.0, 8.0, 64.0, 1e12)

_ROWS = "_rows"


@dataclass(frozen=True)
class ContextClassifier:
    """A trained model. `contexts` are non-null columns, ordered from coarsest to finest."""

    counts: DataFrame
    contexts: Sequence[str]
    classes: Sequence[str]
    smoothing: float = SMOOTHINGS[0]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        contexts: Sequence[str],
        label_column: str,
        classes: Sequence[str],
    ) -> "ContextClassifier":
        """Count classes per context and select the smoothing by leave-one-out log-likelihood."""
        class_counts = (
            F.count_if(F.col(label_column) == name).alias(name) for name in classes
        )
        counts = stage(
            df.groupBy(*contexts).agg(*class_counts, F.count("*").alias(_ROWS)), "model"
        )
        model = cls(counts, contexts, classes)
        models = [replace(model, smoothing=smoothing) for smoothing in SMOOTHINGS]
        scores = (
            model._with_counts(counts)
            .selectExpr(*map(cls._log_likelihood, models))
            .first()
        )
        return models[scores.index(max(scores))]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most probable class as `predicted`, breaking ties alphabetically."""
        scores = (
            f"(-{self._chance(name)} AS doubt, '{name}' AS name)"
            for name in self.classes
        )
        prediction = f"array_min(array({', '.join(scores)})).name AS predicted"
        return self._with_counts(df).selectExpr(*df.columns, prediction)

    def _with_counts(self, df: DataFrame) -> DataFrame:
        """Add the global training counts as `_in_all` and per-context counts as `_in_<name>`."""
        columns = (*self.classes, _ROWS)
        global_counts = self.counts.agg(*sums_or_zero(columns)).select(
            F.struct(*columns)
        )
        joined = df.withColumn("_in_all", global_counts.scalar())
        for context in self.contexts:
            counts = self.counts.groupBy(context).agg(*sums(columns))
            lookup = counts.select(context, F.struct(*columns).alias(f"_in_{context}"))
            joined = skew_join(
                joined, lookup, [context], "left", df.groupBy(context).count()
            )
        return joined

    def _chance(self, label: str, left_out: int = 0) -> str:
        """Build SQL for a class's smoothed probability, holding out `left_out` of its rows."""
        probability = f"{1 / len(self.classes)}D"
        for level, context in enumerate(("all", *self.contexts)):
            weight = f"{self.smoothing if level > 1 else 1.0}D"
            count, total = (
                f"coalesce(_in_{context}.{n}, 0) - {left_out}" for n in (label, _ROWS)
            )
            probability = (
                f"(({count} + {weight} * {probability}) / ({total} + {weight}))"
            )
        return probability

    def _log_likelihood(self) -> str:
        terms = (
            f"if({c} > 0, {c} * ln({self._chance(c, left_out=1)}), 0)"
            for c in self.classes
        )
        return f"coalesce(sum({' + '.join(terms)}), 0)"
