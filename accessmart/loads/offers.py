"""Add lineage to feed lines and aggregate them into candidate rows for the fact tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessmart.operators.frames import sums
from accessmart.operators.ranking import hash_prefixed_key
from accessmart.rules import BROADBAND_COUNTS, MOBILE_COUNTS, MONTH
from accessmart.warehouse.audit import with_single_source_id
from accessmart.warehouse.schema import LOAD_ORDER

# Year and month stay in the grain because an invalid month has a null date.
MOBILE_GRAIN = ("ano", "mes", MONTH, "nome_operadora", "cod_ibge")
BROADBAND_GRAIN = (*MOBILE_GRAIN, "tecnologia", "velocidade_contratada")


def with_lineage(lines: DataFrame) -> DataFrame:
    """Add lineage columns to parsed lines; their load order depends only on `posicao`."""
    lineage = {"member_position": F.lit(0), "fonte_arquivo": F.col("membro")}
    return with_single_source_id(lines).withColumns(lineage)


def sum_broadband(df: DataFrame, member_key: Sequence[str]) -> DataFrame:
    """Aggregate conformed broadband rows to the fact grain within each archive member.

    Members overlap when a month is redelivered, so rows are never summed across members. Each
    output row has the `posicao` of its first line and the input line count in `lines`.
    """
    return df.groupBy(*member_key, *BROADBAND_GRAIN).agg(
        *sums(BROADBAND_COUNTS),
        F.count("*").alias("lines"),
        F.min("posicao").alias("posicao")
    )


def sum_mobile(df: DataFrame, origin_of_last: bool = False) -> DataFrame:
    """Sum conformed mobile rows to the fact grain, keeping the first or last row's lineage."""
    agg_func = F.max if origin_of_last else F.min
    lineage = agg_func(F.struct(*LOAD_ORDER, "fonte_arquivo")).alias("origin")
    totals = df.groupBy(*hash_prefixed_key(MOBILE_GRAIN)).agg(
        *sums(MOBILE_COUNTS), lineage
    )
    return totals.select(*MOBILE_GRAIN, *MOBILE_COUNTS, "origin.*")
