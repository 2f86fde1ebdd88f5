"""Joins from fact tables to their dimensions."""

from pyspark.sql import DataFrame

from accessmart.operators.frames import TableReader
from accessmart.operators.joins import lookup, skew_join


def with_state(
    df: DataFrame, read: TableReader, *attributes: str, lines: bool = False
) -> DataFrame:
    """Add `sigla_uf` and the given municipality attributes, dropping unmatched rows.

    The fact grain bounds the number of rows per municipality. Extract lines can be arbitrarily
    skewed, so with `lines=True` hot municipality keys are detected and salted.
    """
    municipalities = read("dim_municipios").select("cod_ibge", "sigla_uf", *attributes)
    if lines:
        return skew_join(df, municipalities, ["cod_ibge"])
    return df.join(municipalities, "cod_ibge")


def with_region(df: DataFrame, read: TableReader) -> DataFrame:
    """Add `nome_regiao` by joining on `sigla_uf`."""
    joined = lookup(
        df, read("dim_estados").select("sigla_uf", "id_regiao"), ["sigla_uf"]
    )
    return lookup(joined, read("dim_regioes"), ["id_regiao"]).drop("id_regiao")


def with_carrier_id(df: DataFrame, read: TableReader, how: str = "inner") -> DataFrame:
    """Add `id_operadora` by joining on carrier name. Unmatched rows are dropped by default."""
    carriers = read("dim_operadoras").select("nome_operadora", "id_operadora")
    return lookup(df, carriers, ["nome_operadora"], how)


def with_carrier_name(df: DataFrame, read: TableReader) -> DataFrame:
    """Add `nome_operadora`, whether or not the carrier is still active."""
    carriers = read("dim_operadoras").select("id_operadora", "nome_operadora")
    return lookup(df, carriers, ["id_operadora"])
