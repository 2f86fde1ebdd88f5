"""Expose a landing folder of downloaded files as input tables for loads.

    <folder>/movel/**/*.zip, *.csv
    <folder>/banda_larga/**/*.zip, *.csv
    <folder>/municipios/**/*.json

Files are only listed here. Tasks open them by path, so archives and extracts may be of any size.
"""

from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessmart.functions.numbers import sum_or_zero
from accessmart.operators.frames import TableReader
from accessmart.operators.sizing import (
    MIN_TASK_BYTES,
    task_count,
    with_external_size_hint,
)
from accessmart.sources.unpack import read_whole
from accessmart.storage.folders import Folder

REGISTER_FOLDER = "municipios"

_LISTING_SCHEMA = pa.schema(
    {
        "id_arquivo": pa.int64(),
        "servico": pa.string(),
        "caminho": pa.string(),
        "modificado_em": pa.timestamp("us", "UTC"),
        "tamanho": pa.int64(),
    }
)


def list_landing(spark: SparkSession, folder: str, by_name: bool = False) -> DataFrame:
    """List all files recursively, including empty ones, which Spark's own listing skips.

    `servico` is the first folder below the root, or empty for a file in the root itself.
    `id_arquivo` numbers the files by modification time and then path, or by path only if `by_name`.
    """
    root = Folder(spark, folder).qualified()
    files = sorted(
        root.files(), key=lambda file: (0 if by_name else file.modified_ms, file.path)
    )
    rows = []
    for file_id, file in enumerate(files, 1):
        service, separator, _ = (
            file.path.removeprefix(root.path).lstrip("/").partition("/")
        )
        values = (
            file_id,
            service if separator else "",
            file.path,
            1000 * file.modified_ms,
            file.size,
        )
        rows.append(dict(zip(_LISTING_SCHEMA.names, values)))
    return spark.createDataFrame(pa.Table.from_pylist(rows, _LISTING_SCHEMA))


def has_extension(extension: str) -> Column:
    return F.lower("caminho").endswith(f".{extension}")


def _select_and_repartition_files(files: DataFrame, extension: str) -> DataFrame:
    """Filter by extension and repartition based on total file size, which Spark cannot infer from paths."""
    selected = files.filter(has_extension(extension))
    file_count, total_bytes = selected.agg(F.count("*"), sum_or_zero("tamanho")).first()
    hinted = with_external_size_hint(selected, "caminho", total_bytes)
    num_partitions = min(file_count, task_count(hinted, MIN_TASK_BYTES))
    return (
        hinted.repartition(num_partitions, "id_arquivo")
        if num_partitions > 1
        else hinted
    )


def landed_archives(files: DataFrame) -> DataFrame:
    """Return the listed archives in the `arquivos_zip` table layout."""
    return _select_and_repartition_files(files, "zip").selectExpr(
        "id_arquivo", "servico", "caminho origem", "caminho"
    )


def landed_extracts(files: DataFrame) -> DataFrame:
    """Return the listed uncompressed extracts in the `arquivos_csv` table layout."""
    return _select_and_repartition_files(files, "csv").selectExpr(
        "id_arquivo AS id_csv",
        "servico",
        "substring_index(caminho, '/', -1) AS nome",
        "caminho",
    )


def landed_register(files: DataFrame) -> DataFrame:
    """Return the listed register pages in the `municipios_json` table layout."""
    pages = _select_and_repartition_files(files, "json").selectExpr(
        "id_arquivo", "caminho AS origem", "caminho"
    )
    text = F.try_validate_utf8(F.col("content").cast("string"))
    return read_whole(pages).select(
        F.col("id_arquivo").alias("id_documento"),
        "origem",
        F.ltrim(text, F.lit("\N{BYTE ORDER MARK}")).alias("documento"),
    )


def landed_tables(files: DataFrame) -> TableReader:
    """Return a cached reader that looks up archives, extracts or register pages by table name."""
    readers = {
        "arquivos_zip": lambda: landed_archives(files),
        "arquivos_csv": lambda: landed_extracts(files),
        "municipios_json": lambda: landed_register(
            files.filter(files.servico == REGISTER_FOLDER)
        ),
    }
    return cache(lambda name: readers[name]())
