"""Table constraints as DataFrame operators, since Parquet tables do not enforce them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessmart.functions.numbers import INT_MAX, INT_MIN, sum_or_zero
from accessmart.operators.frames import TableReader, union_all
from accessmart.operators.joins import lookup


@dataclass(frozen=True)
class Check:
    """A row-level CHECK constraint. As in SQL, a null result passes."""

    name: str
    condition: str


@dataclass(frozen=True)
class ForeignKey:
    """Non-null values of `column` must exist in the same-named column of the `parent` table."""

    name: str
    column: str
    parent: str


@dataclass(frozen=True)
class Unique:
    """A UNIQUE constraint on `columns`. With `nulls_distinct`, nulls never compare equal."""

    name: str
    columns: tuple[str, ...]
    nulls_distinct: bool = False


RowRule = Check | ForeignKey
Rule = RowRule | Unique


def _check_each_column(name: str, columns: Sequence[str], condition: str) -> Check:
    return Check(name, " AND ".join(f"{column} {condition}" for column in columns))


def not_null(name: str, *columns: str) -> Check:
    return _check_each_column(name, columns, "IS NOT NULL")


def not_negative(name: str, *columns: str) -> Check:
    return _check_each_column(name, columns, ">= 0")


def within_int(name: str, *columns: str) -> Check:
    return _check_each_column(name, columns, f"BETWEEN {INT_MIN} AND {INT_MAX}")


def max_length(name: str, /, **limits: int) -> Check:
    return Check(
        name, " AND ".join(f"length({column}) <= {n}" for column, n in limits.items())
    )


def _evaluate_rules(
    df: DataFrame,
    rules: Sequence[RowRule],
    read_parent: TableReader,
    trust_parents: bool = True,
) -> tuple[DataFrame, dict[str, Column]]:
    """Return `df` joined to its parent tables, and a violation predicate for each rule name."""
    violations = {}
    for rule in rules:
        if isinstance(rule, Check):
            violations[rule.name] = ~F.expr(rule.condition)
        else:
            match_col = f"_found_{rule.column}"
            parent_keys = read_parent(rule.parent).select(
                rule.column, F.lit(True).alias(match_col)
            )
            df = lookup(
                df,
                parent_keys if trust_parents else parent_keys.distinct(),
                [rule.column],
                "left",
            )
            violations[rule.name] = (
                F.col(rule.column).isNotNull() & F.col(match_col).isNull()
            )
    return df, violations


def with_reject_reasons(
    df: DataFrame, rules: Sequence[RowRule], read_parent: TableReader
) -> DataFrame:
    """Add `reasons`: the comma-separated names of the rules a row violates, or empty if valid."""
    joined, violations = _evaluate_rules(df, rules, read_parent)
    reasons = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in violations.items())
    )
    return joined.select(*df.columns, reasons.alias("reasons"))


def split_rejects(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the result of `with_reject_reasons` into valid and rejected rows."""
    is_valid = F.col("reasons") == ""
    return df.filter(is_valid).drop("reasons"), df.filter(~is_valid)


def count_violations(
    df: DataFrame, rules: Sequence[Rule], read_parent: TableReader
) -> DataFrame:
    """Return one row per `rule` with the number of rows `checked` and of `violations`.

    Row-level rules share one scan; each unique rule needs its own aggregation. Parent keys are
    deduplicated, since duplicates are the parent's violation and must not fan out the child rows.
    """
    reports = [
        _count_duplicates(df, rule) for rule in rules if isinstance(rule, Unique)
    ]
    row_rules = [rule for rule in rules if not isinstance(rule, Unique)]
    joined, violations = _evaluate_rules(
        df, row_rules, read_parent, trust_parents=False
    )
    if violations:
        counts = joined.agg(
            F.count("*").alias("checked"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
        reports.append(
            counts.unpivot("checked", list(violations), "rule", "violations")
        )
    return union_all(reports).select("rule", "checked", "violations")


def _count_duplicates(df: DataFrame, rule: Unique) -> DataFrame:
    is_duplicate = F.col("count") > 1
    if rule.nulls_distinct:
        is_duplicate &= F.expr(not_null(rule.name, *rule.columns).condition)
    return (
        df.groupBy(*rule.columns)
        .count()
        .agg(
            F.lit(rule.name).alias("rule"),
            sum_or_zero("count").alias("checked"),
            sum_or_zero(F.when(is_duplicate, F.col("count"))).alias("violations"),
        )
    )
