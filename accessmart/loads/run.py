"""Run the selected loads in dependency order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessmart.concurrency import run_concurrently
from accessmart.loads.facts import (
    DEFAULT_OPTIONS,
    LoadOptions,
    load_archives,
    load_extracts,
)
from accessmart.loads.municipalities import REGISTER, load_register
from accessmart.operators.frames import TableReader
from accessmart.rules import FEEDS
from accessmart.warehouse.catalog import Warehouse
from accessmart.warehouse.schema import AUDIT_LOG

STEPS = ("municipios", *(feed.name for feed in FEEDS), "all")


def run_loads(
    warehouse: Warehouse,
    reader: TableReader,
    step: str = "all",
    options: LoadOptions = DEFAULT_OPTIONS,
    unpacked: bool = False,
) -> DataFrame:
    """Run one step or all steps, municipalities first, and return this run's audit rows.

    `reader` provides the `municipios_json` and `arquivos_zip` landing tables. If `unpacked` is set,
    facts are loaded from the CSV files in `arquivos_csv` instead of from archives.
    """
    if step not in STEPS:
        raise ValueError(f"step must be one of {', '.join(STEPS)}, not {step!r}")
    last_audit_id = warehouse.last_id(AUDIT_LOG)
    if step in ("municipios", "all"):
        load_register(warehouse, reader(REGISTER))
    load, table = (
        (load_extracts, "arquivos_csv") if unpacked else (load_archives, "arquivos_zip")
    )
    feeds = [feed for feed in FEEDS if step in (feed.name, "all")]
    loads = [partial(load, warehouse, feed, reader(table), options) for feed in feeds]
    run_concurrently(warehouse.spark, loads)
    return warehouse.read(AUDIT_LOG).filter(F.col("id") > last_audit_id)
