"""Streaming loads. They are idempotent, so the checkpoint is the only state they need."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessmart.concurrency import run_concurrently
from accessmart.loads.facts import (
    DEFAULT_OPTIONS,
    LoadOptions,
    load_archives,
    load_lines,
)
from accessmart.rules import FEEDS, Feed
from accessmart.storage.folders import Folder
from accessmart.storage.scratch import Scratch
from accessmart.streaming.runs import run_until_idle
from accessmart.warehouse.audit import source_name
from accessmart.warehouse.catalog import Warehouse
from accessmart.warehouse.schema import AUDIT_LOG


def refresh_from_archives(
    warehouse: Warehouse,
    archives: DataFrame,
    state_folder: Folder,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> None:
    """Run the monthly refresh, loading each archive that arrived since the previous run.

    A load writes its audit row last, so an archive with an audit row is fully loaded and is
    skipped if it is replayed after a restart.
    """

    def load_batch(batch_df: DataFrame) -> None:
        named_df = batch_df.withColumn(
            "arquivo_origem", source_name(batch_df.origem, batch_df.id_arquivo)
        )
        processed_df = warehouse.read(AUDIT_LOG).select("arquivo_origem")
        with Scratch(warehouse.spark, "refresh") as scratch:
            new_df = named_df.join(processed_df, "arquivo_origem", "left_anti")
            pending_ids_df, metrics = scratch.stage_noting(
                new_df.groupBy("id_arquivo", "servico").count(),
                services=F.collect_set("servico"),
                landed_twice=F.max("count") > 1,
            )
            pending_df = batch_df.join(pending_ids_df, "id_arquivo", "left_semi")
            if metrics["landed_twice"]:
                pending_df = pending_df.dropDuplicates(["id_arquivo"])
            feeds = [feed for feed in FEEDS if feed.name in metrics["services"]]
            loads = [
                partial(load_archives, warehouse, feed, pending_df, options)
                for feed in feeds
            ]
            run_concurrently(warehouse.spark, loads)

    run_until_idle(archives, state_folder, load_batch)


def insert_from_lines(
    warehouse: Warehouse,
    feed: Feed,
    lines: DataFrame,
    name: str,
    state_folder: Folder,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> None:
    """Insert rows with new keys from the lines that arrived since the previous run.

    Lines must arrive in load order. Lines that are summed together must be in the same micro-batch.
    """
    run_until_idle(
        lines,
        state_folder,
        lambda batch_df: load_lines(warehouse, feed, batch_df, name, options),
    )
