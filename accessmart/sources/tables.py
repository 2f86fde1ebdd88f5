"""Source table schemas and their batch and streaming readers."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from accessmart.operators.frames import TableReader
from accessmart.operators.sizing import MEBIBYTE, repartition_if_small
from accessmart.storage.folders import Folder
from accessmart.warehouse.schema import TABLES

# A folder containing one `<table>.parquet` per table, or a reader such as `Warehouse.read`.
Source = str | TableReader

# By default, a file stream ignores new files over a week older than the latest file it has seen.
_MAX_FILE_AGE = f"{10_000 * 366}d"

_LINE_METADATA_SCHEMA = "posicao bigint, membro string, recebido_em timestamp"
_COMMON_LINE_COLUMNS = (
    "ano",
    "mes",
    "grupo_economico",
    "empresa",
    "uf",
    "municipio",
    "cod_ibge",
)


def _long_lines_schema(*extra_columns: str) -> str:
    return ", ".join(
        [
            _LINE_METADATA_SCHEMA,
            *(
                f"{name} string"
                for name in (*_COMMON_LINE_COLUMNS, *extra_columns, "acessos")
            ),
        ]
    )


# `movel_colunas` is intentionally omitted: its month columns change with every delivery.
SCHEMAS = {
    "arquivos_zip": (
        "id_arquivo bigint, servico string, origem string, recebido_em timestamp, conteudo binary"
    ),
    "arquivos_csv": (
        "id_csv bigint, servico string, nome string, recebido_em timestamp, conteudo binary"
    ),
    "municipios_json": "id_documento bigint, recebido_em timestamp, documento string",
    "banda_larga_linhas": _long_lines_schema("tecnologia", "velocidade"),
    "movel_linhas": _long_lines_schema("tecnologia_geracao", "modalidade_de_cobranca"),
    **{name: table.schema for name, table in TABLES.items()},
}


def open_tables(spark: SparkSession, source: Source) -> TableReader:
    """Return a function that reads the source's tables by name."""
    if callable(source):
        return source

    @cache
    def read(table_name: str) -> DataFrame:
        reader = (
            spark.read.schema(SCHEMAS[table_name])
            if table_name in SCHEMAS
            else spark.read
        )
        return reader.parquet(f"{source}/{table_name}.parquet")

    return read


def read_table(spark: SparkSession, source: Source, table_name: str) -> DataFrame:
    return open_tables(spark, source)(table_name)


def read_repartitioned_lines(read: TableReader, table_name: str) -> DataFrame:
    """Read a table of extract lines, repartitioning if needed so that casting uses all cores."""
    # Wide rows unpivot to one row per month, so the shuffle is worthwhile up to a larger size.
    bytes_per_core = (64 if table_name == "movel_colunas" else 6) * MEBIBYTE
    return repartition_if_small(read(table_name), "posicao", bytes_per_core)


def table_bytes(spark: SparkSession, folder: str, table_name: str) -> int:
    """Return the current size of the table's files in bytes, or 0 if it does not exist."""
    table_dir = Folder(spark, folder) / f"{table_name}.parquet"
    return sum(file.size for file in table_dir.files()) if table_dir.exists() else 0


def stream_table(
    spark: SparkSession, folder: str, table_name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the table's existing and newly added files, regardless of their age.

    With `batch_bytes`, a backlog is read in micro-batches of about that size, ordered by file
    modification time, so a restart reprocesses at most one batch. Use this only for jobs that do
    not depend on row order.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # A glob pattern can match a single file, whereas a plain path must be a directory.
    return reader.parquet(f"{folder}/{table_name}[.]parquet")
