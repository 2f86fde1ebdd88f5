"""Classification of companies and labels by substring matching.

Every function expects uppercased input. Callers project the uppercased text as a column first,
so that Spark does not recompute it for each rule.
"""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from accessmart.rules import CARRIER_RULES, OTHER_CARRIER, LabelClasses, count_columns


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return whether the text contains any of the substrings, or null for null text."""
    return reduce(
        operator.or_,
        (text.contains(substring) for substring in substrings),
        F.lit(False),
    )


def first_match(text: Column, rules: Mapping[str, Column | str]) -> Column:
    """Return the value of the first rule whose key occurs in the text, or null if none does."""
    return F.coalesce(
        *(F.when(text.contains(key), value) for key, value in rules.items())
    )


def carrier(company: Column, rules: Mapping[str, str] = CARRIER_RULES) -> Column:
    """Map a company to its carrier. Rules also match inside words, so `MULTIMIDIA` maps to TIM."""
    return F.coalesce(first_match(company, rules), F.lit(OTHER_CARRIER))


def matching_classes(label: Column, classes: LabelClasses) -> Column:
    """Return the names of all classes that match the label, which may be none or several."""
    matches = (
        F.when(contains_any(label, substrings), name)
        for name, substrings in classes.items()
    )
    return F.array_compact(F.array(*matches))


def unique_class(label: Column, classes: LabelClasses) -> Column:
    """Return the label's class name if exactly one class matches, otherwise null."""
    matches = [
        F.when(contains_any(label, substrings), name)
        for name, substrings in classes.items()
    ]
    return F.when(
        F.coalesce(*matches) == F.coalesce(*reversed(matches)), F.coalesce(*matches)
    )


def split_count_by_class(
    count: Column, label: Column, classes: LabelClasses, default: Column | None = None
) -> dict[str, Column]:
    """Return one column per class: `count` where the label matches, otherwise `default`."""
    return {
        column: F.when(contains_any(label, substrings), count).otherwise(default)
        for column, substrings in zip(count_columns(classes), classes.values())
    }
