"""Parse the municipality register from JSON documents containing arrays of nested objects."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessmart.rules import CAPITAL_CODES

# The first `UF` is a map because a struct cannot distinguish a null `sigla` from a missing one.
ELEMENT_SCHEMA = """
    id string,
    nome string,
    microrregiao struct<mesorregiao: struct<UF: map<string, string>>>,
    `regiao-imediata` struct<`regiao-intermediaria`: struct<UF: struct<sigla: string>>>
"""

_STRICT_JSON = {"allowSingleQuotes": "false"}


def raw_elements(document: Column) -> Column:
    """Return the raw JSON of each element, or null if the document is not exactly one array."""
    # The parser ignores content after the first value, so append a sentinel and check that it comes
    # next. The sentinel is the document's own hash, so trailing content cannot spoof it.
    sentinel = F.md5(document)
    wrapped = F.concat(F.lit("["), document, F.lit(',["'), sentinel, F.lit('"]]'))
    parsed = F.array(F.from_json(wrapped, "array<array<string>>", _STRICT_JSON))
    valid = F.filter(parsed, lambda values: F.get(values, 1) == F.array(sentinel))
    return F.get(F.get(valid, 0), 0)


def extract_code(element: Column) -> Column:
    """Extract the integer id. On overflow, clamp it to the bigint range so it is rejected later."""
    raw_id = element["id"]
    clamped = F.when(raw_id.startswith("-"), -(2**63)).otherwise(2**63 - 1)
    return F.when(
        raw_id.rlike(r"\A-?[0-9]+\z"), F.coalesce(raw_id.try_cast("bigint"), clamped)
    )


def extract_state(element: Column) -> Column:
    """Extract the state from the legacy hierarchy if present (even as null), else the new one."""
    legacy_uf = element["microrregiao"]["mesorregiao"]["UF"]
    current_uf = element["regiao-imediata"]["regiao-intermediaria"]["UF"]
    return F.when(F.map_contains_key(legacy_uf, "sigla"), legacy_uf["sigla"]).otherwise(
        current_uf["sigla"]
    )


def register_elements(
    documents: DataFrame, capitals: Sequence[int] = CAPITAL_CODES
) -> DataFrame:
    """Flatten the documents to one row per element, with its 1-based array index in `posicao`.

    Elements are parsed individually so that a malformed one does not affect the others.
    """
    elements = F.transform(
        raw_elements(F.col("documento")),
        lambda raw_json: F.from_json(raw_json, ELEMENT_SCHEMA),
    )
    element = F.col("element")
    return (
        documents.select(
            "id_documento", F.posexplode(elements).alias("index", "element")
        )
        .select(
            "id_documento",
            (F.col("index") + 1).alias("posicao"),
            extract_code(element).alias("cod_ibge"),
            element["nome"].alias("nome_municipio"),
            extract_state(element).alias("sigla_uf"),
        )
        .withColumn("capital", F.col("cod_ibge").isin(*capitals))
    )


def register_entries(
    documents: DataFrame, capitals: Sequence[int] = CAPITAL_CODES
) -> DataFrame:
    """Return the elements eligible for loading: those with an integer id and a state."""
    return register_elements(documents, capitals).dropna(
        subset=["cod_ibge", "sigla_uf"]
    )
