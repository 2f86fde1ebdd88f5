"""Tests for column functions, using explicit cases and pure Python reference implementations."""

from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from accessmart.functions import dates, labels, numbers, text
from accessmart.rules import MEDIA
from tests import brute_force

large_example_settings = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)
label_text_strategy = st.text("aZéÇ2-/' \t\n\xa0\N{COMBINING TILDE}", max_size=8)


def apply(spark, column_fn, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_cases(spark, column_fn, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, apply(spark, column_fn, cases, data_type))) == cases


def test_counts_truncate_toward_zero_and_ignore_locale(spark):
    cases = {"12": 12, "12.0": 12, " +012 ": 12, "1.234": 1, "-1.9": -1, "1e3": 1000}
    cases |= dict.fromkeys(
        ["1,5", "abc", "inf", "1d", "0x1", "1e15", "\t1", "1\n", "", None], 7
    )
    assert_cases(spark, lambda cell: numbers.truncate_to_bigint(cell, 7), cases)


def test_parses_whole_numbers(spark):
    cases = {"12.0": 12, "1.2e1": 12, "9" * 15: 10**15 - 1, "0" * 20 + "1": 1}
    assert_cases(
        spark, numbers.whole, cases | dict.fromkeys(["1.5", "1" + "0" * 15, "x", None])
    )


def test_parsing_is_exact_beyond_double_precision(spark):
    truncated = {
        "0.99999999999999999": 0,
        "12.00000000000000001": 12,
        "999999999999999.99": 10**15 - 1,
    }
    truncated |= {
        "-2." + "9" * 50: -2,
        "9" * 40 + "e-39": 9,
        "1e-400": 0,
        "1" + "0" * 15 + ".01": 7,
    }
    assert_cases(spark, lambda cell: numbers.truncate_to_bigint(cell, 7), truncated)
    exact = {"12." + "0" * 50: 12, "0." + "0" * 30 + "5e31": 5, "0e-400": 0}
    assert_cases(spark, numbers.whole, dict.fromkeys(truncated) | exact)


def test_long_numbers_match_decimal_arithmetic(spark):
    cells = [
        f"{sign}{integer_part}.{digit * count}{last_digit}{exponent}"
        for sign, integer_part, digit, count, last_digit, exponent in product(
            ["", "-"],
            ["0", "9", "2025", "9" * 15],
            "09",
            range(0, 22, 3),
            "0159",
            ["", "e2"],
        )
    ]
    exact = [brute_force.number(cell) for cell in cells]
    truncated = [7 if number is None else int(number) for number in exact]
    assert (
        apply(spark, lambda cell: numbers.truncate_to_bigint(cell, 7), cells)
        == truncated
    )
    assert apply(spark, numbers.whole, cells) == [
        a if a == b else None for a, b in zip(truncated, exact)
    ]


@large_example_settings
@given(st.lists(st.text("019+-.e ,", max_size=5), min_size=200, max_size=200))
def test_numbers_match_decimal_arithmetic(spark, cells):
    exact = map(brute_force.number, cells)
    assert apply(spark, numbers.number, cells) == [
        None if n is None else float(n) for n in exact
    ]


@large_example_settings
@given(
    st.lists(
        st.tuples(*[st.integers(-(10**11), 10**11)] * 2), min_size=100, max_size=100
    )
)
def test_percentages_are_exact(spark, pairs):
    def compute_exact_percentage(part, total):
        if part is None or not total:
            return None
        quotient = Context(prec=60).divide(part * 100, total)
        return float(quotient.quantize(Decimal("0.01"), ROUND_HALF_UP))

    rounding_cases = [
        (201, 20000),
        (-201, 20000),
        (201, -20000),
        (201 * 10**14 - 1, 2 * 10**18),
    ]
    pairs = [*pairs, *rounding_cases, (1, 0), (None, 5), (5, None)]
    df = spark.createDataFrame(pairs, "part bigint, total bigint")
    actual = [
        row[0] for row in df.select(numbers.percentage("part", "total")).collect()
    ]
    assert actual == [compute_exact_percentage(*pair) for pair in pairs]


@large_example_settings
@given(st.lists(label_text_strategy, min_size=200, max_size=200))
def test_title_case_and_header_normalization_match_python(spark, names):
    assert apply(spark, text.trim_title_case, names) == [
        name.strip().title() for name in names
    ]
    headers = [name.strip().lower().replace(" ", "_") for name in names]
    assert apply(spark, text.normalize_header, names) == headers


def test_trim_title_case_handles_long_labels(spark):
    long_labels = [" ".join(["wi"] * 50_000), "a" + " " * 200_000 + "b "]
    assert apply(spark, text.trim_title_case, long_labels) == [
        label.strip().title() for label in long_labels
    ]


def test_folds_precomposed_and_combining_accents(spark):
    cases = {" Conceição ": "CONCEICAO", "ac\N{COMBINING CEDILLA}u": "ACU", None: None}
    assert_cases(spark, text.fold_accents, cases)


def test_carrier_uses_first_rule_matching_a_substring(spark):
    cases = {
        "claro s.a.": "Claro",
        "Telefônica": "Vivo",
        "TIM CLARO": "Claro",
        "Multimidia": "TIM",
        "Sky VoIP": "Oi",
        "Rede Azul": "Outras",
        None: "Outras",
    }
    assert_cases(spark, lambda name: labels.carrier(F.upper(name)), cases)


def test_carrier_accepts_custom_rules(spark):
    cases = {"REDE AZUL": "Azul", "CLARO": "Outras"}
    assert_cases(spark, lambda name: labels.carrier(name, {"AZUL": "Azul"}), cases)


def test_unique_class_is_null_for_ambiguous_label(spark):
    cases = {"FIBRA FTTH": "fibra", "FIBRA/CABO": None, "LTE": None, None: None}
    assert_cases(spark, lambda label: labels.unique_class(label, MEDIA), cases)


def test_month_start_is_null_for_invalid_month(spark):
    cases = {2: date(2020, 2, 1), 0: None, 13: None, 2**40: None, None: None}
    assert_cases(
        spark, lambda month: dates.month_start(F.lit(2020), month), cases, "bigint"
    )


def test_timestamps_convert_to_utc_dates(spark):
    timestamps = [
        datetime(2024, 3, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
    ]
    assert_cases(
        spark, dates.utc_day, {ts: ts.date() for ts in timestamps}, "timestamp"
    )
