"""Reconciliation of municipalities across the extracts, the register and the stored dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessmart.functions.numbers import or_zero, whole
from accessmart.functions.text import fold_accents
from accessmart.loads.municipalities import parse_register
from accessmart.operators.constraints import with_reject_reasons
from accessmart.operators.frames import sums, union_all
from accessmart.operators.joins import lookup
from accessmart.sources.register import register_elements
from accessmart.sources.tables import Source, open_tables
from accessmart.warehouse.schema import MUNICIPALITIES


def orphan_municipality_codes(spark: SparkSession, source: Source) -> DataFrame:
    """List extract codes missing from the dimension, each with its most frequent name."""
    read = open_tables(spark, source)
    code = whole(F.col("cod_ibge")).alias("cod_ibge")
    extract_rows = union_all(
        read(table).select(
            code, "municipio", F.lit(table == "movel_linhas").alias("mobile")
        )
        for table in ("movel_linhas", "banda_larga_linhas")
    ).dropna(subset=["cod_ibge"])
    orphans = lookup(
        extract_rows,
        read("dim_municipios").select("cod_ibge"),
        ["cod_ibge"],
        "left_anti",
    )
    name_counts = orphans.groupBy("cod_ibge", "municipio").agg(
        F.count_if("mobile").alias("mobile_lines"),
        F.count_if(~F.col("mobile")).alias("broadband_lines"),
        (-F.count("*")).alias("rarity"),
    )
    sort_key = F.when(F.col("municipio").isNotNull(), F.struct("rarity", "municipio"))
    return name_counts.groupBy("cod_ibge").agg(
        *sums(["mobile_lines", "broadband_lines"]),
        F.min(sort_key)["municipio"].alias("usual_name"),
    )


def recover_codes_by_name(spark: SparkSession, source: Source) -> DataFrame:
    """Match broadband rows with a missing or unknown code to a municipality by state and name.

    Ambiguous matches within a state are counted in `candidates` but left unresolved.
    """
    read = open_tables(spark, source)
    municipalities = read("dim_municipios")
    extract_rows = read("banda_larga_linhas").withColumns(
        {"raw_code": F.col("cod_ibge"), "cod_ibge": whole(F.col("cod_ibge"))}
    )
    unmatched = lookup(
        extract_rows, municipalities.select("cod_ibge"), ["cod_ibge"], "left_anti"
    ).select(
        "posicao",
        "raw_code",
        fold_accents(F.col("uf")).alias("state"),
        fold_accents(F.col("municipio")).alias("name"),
    )
    codes_by_name = municipalities.groupBy(
        fold_accents(F.col("sigla_uf")).alias("state"),
        fold_accents(F.col("nome_municipio")).alias("name"),
    ).agg(F.count("*").alias("candidates"), F.min("cod_ibge").alias("cod_ibge"))
    return lookup(unmatched, codes_by_name, ["state", "name"], "left").select(
        "posicao",
        "raw_code",
        or_zero("candidates").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("cod_ibge")).alias("cod_ibge"),
    )


def json_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten every register element and report any rejection reasons in `problem`.

    Loads silently drop `no_id` and `no_state` elements; only this job reports them.
    """
    read = open_tables(spark, source)
    validated = with_reject_reasons(
        register_elements(read("municipios_json")), MUNICIPALITIES.rules, read
    )
    reject_reason = (
        F.when(F.col("cod_ibge").isNull(), "no_id")
        .when(F.col("sigla_uf").isNull(), "no_state")
        .when(F.col("reasons") != "", F.col("reasons"))
    )
    return validated.withColumn("problem", reject_reason).drop("reasons")


def municipality_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Diff the register against the dimension, including name and state changes loads ignore."""
    read = open_tables(spark, source)

    def select_prefixed(df: DataFrame, prefix: str) -> DataFrame:
        return df.selectExpr(
            "cod_ibge", f"nome_municipio {prefix}_name", f"sigla_uf {prefix}_uf"
        )

    register = select_prefixed(
        parse_register(read("municipios_json"), read), "register"
    )
    change_type = (
        F.when(F.col("stored_uf").isNull(), "new")
        .when(F.col("register_uf").isNull(), "unlisted")
        .when(F.col("stored_uf") != F.col("register_uf"), "moved")
        .when(F.col("stored_name") != F.col("register_name"), "renamed")
    )
    return (
        select_prefixed(read("dim_municipios"), "stored")
        .join(register, "cod_ibge", "full")
        .withColumn("change", change_type)
        .dropna(subset=["change"])
        .select(
            "cod_ibge",
            "change",
            "stored_name",
            "stored_uf",
            "register_name",
            "register_uf",
        )
    )
