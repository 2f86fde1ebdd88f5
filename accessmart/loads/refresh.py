"""Incrementally load new and overwritten files from a landing folder into the warehouse.

A file version is identified by its path, modification time and size, and gets an id when first
seen. An unseen file is therefore treated as new regardless of age, as is an overwritten file.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessmart.concurrency import run_concurrently
from accessmart.loads.facts import DEFAULT_OPTIONS, LoadOptions, load_archives
from accessmart.loads.municipalities import REGISTER, load_register
from accessmart.rules import FEEDS
from accessmart.sources.landing import (
    REGISTER_FOLDER,
    has_extension,
    landed_tables,
    list_landing,
)
from accessmart.storage.scratch import Scratch
from accessmart.warehouse.audit import source_name
from accessmart.warehouse.catalog import Warehouse
from accessmart.warehouse.schema import AUDIT_LOG, RECEIVED_FILES, SKIPPED_FILES

log = logging.getLogger(__name__)


def register_landed_files(
    warehouse: Warehouse, folder: str, by_name: bool = False
) -> DataFrame:
    """Register the folder's files and return them with stable ids that define their load order.

    New files get ids above all existing ones, in `list_landing` order. Files outside the feed and
    register folders are recorded as skipped with status `no_feed`.
    """
    listing = list_landing(warehouse.spark, folder, by_name)
    file_id = F.col("id_arquivo") + warehouse.last_id(RECEIVED_FILES)
    warehouse.append_missing(RECEIVED_FILES, listing.withColumn("id_arquivo", file_id))
    files = (
        warehouse.read(RECEIVED_FILES)
        .join(listing, list(RECEIVED_FILES.key), "left_semi")
        .withColumn(
            "arquivo_origem", source_name(F.col("caminho"), F.col("id_arquivo"))
        )
    )
    has_no_feed = ~F.col("servico").isin(
        REGISTER_FOLDER, *(feed.name for feed in FEEDS)
    )
    if not listing.filter(has_no_feed).isEmpty():
        log.warning(
            "some files in %s belong to no feed; see %s", folder, SKIPPED_FILES.name
        )
        exprs = ("0 AS member_position", "caminho AS membro", "'no_feed' AS status")
        warehouse.append_missing(
            SKIPPED_FILES, files.filter(has_no_feed).selectExpr("*", *exprs)
        )
    return files


def refresh_from_folder(
    warehouse: Warehouse,
    folder: str,
    options: LoadOptions = DEFAULT_OPTIONS,
    by_name: bool = False,
) -> None:
    """Load pending register pages and then pending archives, each exactly once.

    A load writes a file's audit row last, so files without one are still pending, even after an
    interrupted run. An empty file is treated as a failed download and logged as `erro`.
    """
    in_register = F.col("servico") == REGISTER_FOLDER
    in_feed = F.col("servico").isin([feed.name for feed in FEEDS])
    is_loadable = in_register & has_extension("json") | in_feed & has_extension("zip")
    files = register_landed_files(warehouse, folder, by_name).filter(is_loadable)
    with Scratch(warehouse.spark, "refresh") as scratch:
        pending = files.join(warehouse.read(AUDIT_LOG), "arquivo_origem", "left_anti")
        pending, metrics = scratch.stage_noting(
            pending, services=F.collect_set("servico")
        )
        reader = landed_tables(pending)
        if REGISTER_FOLDER in metrics["services"]:
            load_register(warehouse, reader(REGISTER))
        feeds = [feed for feed in FEEDS if feed.name in metrics["services"]]
        load = partial(load_archives, warehouse, options=options)
        run_concurrently(
            warehouse.spark, [partial(load, f, reader("arquivos_zip")) for f in feeds]
        )
