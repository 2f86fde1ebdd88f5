"""Export mobile totals as yearly wide-format CSV extracts in the mobile feed's layout."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessmart.concurrency import run_concurrently
from accessmart.operators.frames import union_all
from accessmart.storage.folders import Folder
from accessmart.storage.scratch import Scratch
from accessmart.storage.versions import current_version, new_version

MONTH_COLUMNS = {f"m{month:02d}": month for month in range(1, 13)}

_NAME_HEADERS = {
    "cod_ibge": "Código IBGE Município",
    "nome_municipio": "Município",
    "nome_operadora": "Empresa",
}
_TYPES = ("bigint", "string", "string", *("int" for _ in MONTH_COLUMNS))
_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
}
_NO_TRIM_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _headers(year: int) -> dict[str, str]:
    month_headers = {
        name: f"{year:04d}-{month:02d}" for name, month in MONTH_COLUMNS.items()
    }
    return _NAME_HEADERS | month_headers


def write_yearly(rows: DataFrame, target: Folder) -> None:
    """Publish a new version of the export under `target`, with a folder of CSV files per `ano`."""
    with Scratch(target.spark, "export") as scratch, new_version(target) as version:
        # Each year has its own header and needs a separate write; stage the rows to compute them once.
        staged = scratch.stage(rows, "ano")
        years = [row.ano for row in staged.select("ano").distinct().collect()]
        run_concurrently(
            target.spark,
            [partial(_write_year, staged, year, version) for year in years],
        )


def _write_year(rows: DataFrame, year: int, version: Folder) -> None:
    aliased_cols = (
        F.col(name).alias(header) for name, header in _headers(year).items()
    )
    year_df = rows.filter(F.col("ano") == year).select(*aliased_cols)
    year_df.write.csv((version / str(year)).path, **_CSV_OPTIONS, **_NO_TRIM_OPTIONS)


def read_yearly(target: Folder) -> DataFrame:
    """Read the current version of the export under `target`."""
    version = current_version(target)
    if version is None:
        raise FileNotFoundError(f"nothing has been exported to {target.path}")
    years = [int(name) for name in version.names() if name.isdigit()]

    def read_year(year: int, paths: list[str]) -> DataFrame:
        headers = _headers(year)
        schema = ", ".join(
            f"`{header}` {dtype}" for header, dtype in zip(headers.values(), _TYPES)
        )
        df = target.spark.read.csv(
            paths, schema, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
        )
        return df.toDF(*headers).select(F.lit(year).cast("smallint").alias("ano"), "*")

    dfs = [read_year(year, [(version / str(year)).path]) for year in years] or [
        read_year(0, [])
    ]
    # Name columns are never null, so restore empty cells to empty strings.
    return union_all(dfs).fillna("")
