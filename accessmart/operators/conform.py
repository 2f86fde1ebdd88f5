"""Convert raw extract lines, whose columns are all strings, to typed rows.

These operators neither shuffle nor validate, and they support streaming. Unknown columns pass
through, so callers keep their lineage columns.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessmart.functions.dates import month_start
from accessmart.functions.labels import carrier, split_count_by_class
from accessmart.functions.numbers import number, truncate_to_bigint, whole
from accessmart.functions.text import trim_title_case
from accessmart.operators.frames import with_columns_no_pushdown
from accessmart.rules import (
    BILLING,
    DEFAULT_WINDOW,
    GENERATIONS,
    MEDIA,
    MONTH,
    YearWindow,
)

# Month columns are named `2025-01` in file headers and `m2025_01` in tables.
_MONTH_COLUMN = re.compile(r"m?([0-9]{4})[-_]([0-9]{2})")


def _month_columns(df: DataFrame) -> list[re.Match]:
    return [match for match in map(_MONTH_COLUMN.fullmatch, df.columns) if match]


def _explode_months(
    df: DataFrame, months: list[re.Match], period_type: str
) -> DataFrame:
    structs = (
        f"struct(CAST('{month[1]}' AS {period_type}) AS ano,"
        f" CAST('{month[2]}' AS {period_type}) AS mes, `{month[0]}` AS acessos)"
        for month in months
    )
    array_type = (
        f"array<struct<ano: {period_type}, mes: {period_type}, acessos: string>>"
    )
    replaced_cols = {
        "ano",
        "mes",
        "acessos",
        *(month[0] for month in _month_columns(df)),
    }
    id_cols = [f"`{name}`" for name in df.columns if name not in replaced_cols]
    return df.selectExpr(
        *id_cols, f"inline(CAST(array({', '.join(structs)}) AS {array_type}))"
    )


def unpivot_months(df: DataFrame) -> DataFrame:
    """Unpivot month columns into rows with string columns `ano`, `mes` and `acessos`.

    Null cells still produce a row. Lines from multiple files with different months carry theirs in
    the `figures` array. A table with neither is already in long format and is returned unchanged.
    """
    if "figures" in df.columns:
        return df.select("*", F.inline_outer("figures")).drop("figures")
    months = _month_columns(df)
    return _explode_months(df, months, "string") if months else df


def _with_total(df: DataFrame) -> DataFrame:
    return df.withColumn("acessos_total", truncate_to_bigint(F.col("acessos"), 0))


def _cast_numeric_columns(df: DataFrame, year: Column) -> DataFrame:
    key_exprs = {
        "ano": year,
        "mes": whole(F.col("mes")),
        "cod_ibge": whole(F.col("cod_ibge")),
    }
    return _with_total(with_columns_no_pushdown(df, key_exprs))


def _cast_wide_lines(df: DataFrame, window: YearWindow) -> DataFrame:
    """Cast `cod_ibge` once per line, then unpivot only the month columns in the year window."""
    typed = with_columns_no_pushdown(df, {"cod_ibge": whole(F.col("cod_ibge"))})
    months = [month for month in _month_columns(df) if int(month[1]) in window.years]
    return _with_total(_explode_months(typed, months, "bigint"))


def _filter_valid_keys(df: DataFrame, window: YearWindow) -> DataFrame:
    """Keep rows in the year window with non-null `mes` and `cod_ibge`; add the reference date."""
    return (
        df.filter(F.col("ano").between(window.first, window.last))
        .dropna(subset=["mes", "cod_ibge"])
        .withColumn("ano", F.col("ano").cast("int"))
        .withColumn(MONTH, month_start(F.col("ano"), F.col("mes")))
    )


def cast_mobile_lines(df: DataFrame, window: YearWindow = DEFAULT_WINDOW) -> DataFrame:
    """Cast wide or long mobile lines to typed rows without filtering them.

    An unparseable year defaults to the window's first year. A generation or billing count is null
    if the line's label does not match that class. Month columns outside the window are not read.
    """
    labelled = df.withColumns(
        {
            "_company": F.upper("empresa"),
            "_generation": F.upper("tecnologia_geracao"),
            "_billing": F.upper("modalidade_de_cobranca"),
        }
    ).withColumn("_carrier", carrier(F.col("_company")))
    if _month_columns(df):
        typed = _cast_wide_lines(labelled, window)
    else:
        typed = _cast_numeric_columns(
            unpivot_months(labelled), truncate_to_bigint(F.col("ano"), window.first)
        )
    total = F.col("acessos_total")
    return typed.withColumns(
        {"nome_operadora": F.col("_carrier")}
        | split_count_by_class(total, F.col("_billing"), BILLING)
        | split_count_by_class(total, F.col("_generation"), GENERATIONS)
    ).drop("_company", "_carrier", "_generation", "_billing")


def conform_mobile(df: DataFrame, window: YearWindow = DEFAULT_WINDOW) -> DataFrame:
    """Return the typed mobile rows eligible for loading, without aggregating them."""
    return _filter_valid_keys(cast_mobile_lines(df, window), window)


def cast_lines_in_window(
    df: DataFrame, window: YearWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Cast the numeric columns of long-format lines and keep those in the year window.

    `data_referencia` is null if the month is an integer but out of range.
    """
    return _filter_valid_keys(_cast_numeric_columns(df, number(F.col("ano"))), window)


def conform_broadband(df: DataFrame, window: YearWindow = DEFAULT_WINDOW) -> DataFrame:
    """Return the typed broadband rows eligible for loading, with a normalised technology label.

    A medium's count is 0 if the label does not match it. It is null if the optional column
    `has_tecnologia` indicates that the source file reported no technology at all.
    """
    has_technology = (
        F.col("has_tecnologia") if "has_tecnologia" in df.columns else F.lit(True)
    )
    medium_counts = split_count_by_class(
        F.col("acessos_total"), F.col("_technology"), MEDIA, F.when(has_technology, 0)
    )
    return (
        cast_lines_in_window(unpivot_months(df), window)
        .withColumns(
            {"_company": F.upper("empresa"), "_technology": F.upper("tecnologia")}
        )
        .withColumns({"nome_operadora": carrier(F.col("_company")), **medium_counts})
        .withColumn("tecnologia", trim_title_case(F.col("tecnologia")))
        .withColumnRenamed("velocidade", "velocidade_contratada")
        .drop("_company", "_technology")
    )


def cast_period_columns(df: DataFrame) -> DataFrame:
    """Cast year and month to smallint to match the fact table schemas."""
    return df.withColumns(
        {name: F.col(name).try_cast("smallint") for name in ("ano", "mes")}
    )
