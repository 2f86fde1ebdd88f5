"""Insert-if-absent, the single write path that loads use to add rows to a table.

Invalid rows are quarantined individually and never displace valid ones. Valid rows are deduplicated
by key, keeping the first in load order, and inserted unless the key already exists. Existing rows
are never updated. Every step checks what is already stored, so an interrupted load can be completed
by rerunning it.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessmart.concurrency import run_concurrently
from accessmart.operators.constraints import (
    not_null,
    split_rejects,
    with_reject_reasons,
)
from accessmart.operators.frames import in_months, collect_distinct_months, union_all
from accessmart.operators.joins import BROADCAST_KEYS, new_keys
from accessmart.operators.ranking import first_per_key
from accessmart.rules import MONTH
from accessmart.storage.scratch import Scratch
from accessmart.warehouse.audit import LoadCounts, append_audit, load_summary
from accessmart.warehouse.catalog import Warehouse
from accessmart.warehouse.schema import LOAD_ORDER, Table, staging_fields, quarantine_of


@dataclass(frozen=True)
class InsertPolicy:
    """Options that control how rows are inserted.

    With `nulls_distinct`, keys containing a null never match, as in a SQL unique constraint, so
    those rows are inserted again on every rerun. With `commits` above 1, the months are split
    across that many commits, so a long load that fails retains its committed progress.
    """

    nulls_distinct: bool = False
    commits: int = 1

    def __post_init__(self) -> None:
        if self.commits < 1:
            raise ValueError("a load needs at least one commit")


DEFAULT_POLICY = InsertPolicy()


@dataclass(frozen=True)
class StagedBatch:
    """A batch staged for loading, with its rows and their validation results in `checked`.

    `months` lists the months of the valid rows. `rejected_range` holds the min and max of each
    load order column over the rejected rows, and is empty if there are none.
    `only_source` is the `source_id` shared by all rows, if there is one.
    """

    table: Table
    checked: DataFrame
    valid_rows: int
    months: Sequence[date]
    rejected_range: Mapping[str, Sequence[int]]
    rejected_rows: int
    only_source: int | None

    @property
    def valid(self) -> DataFrame:
        return split_rejects(self.checked)[0]

    def tally(self, inserted_count: int) -> LoadCounts | None:
        """Return the audit counts for a single-source batch, or None otherwise."""
        if self.only_source is None:
            return None
        return LoadCounts(
            self.only_source, self.valid_rows, self.rejected_rows, inserted_count
        )


class StagedBatchCache:
    """Caches staged batches in `scratch` so that repeated loads compute the same rows only once.

    Batches are matched by query plan, so the underlying input and dimension files must not change
    between these loads.
    """

    def __init__(self, scratch: Scratch) -> None:
        self._scratch = scratch
        self._staged: list[tuple[DataFrame, StagedBatch]] = []

    def stage(self, table: Table, checked_df: DataFrame) -> StagedBatch:
        for previous_df, batch in self._staged:
            if batch.table == table and previous_df.sameSemantics(checked_df):
                return batch
        batch = stage_batch(self._scratch, table, checked_df)
        self._staged.append((checked_df, batch))
        return batch


def insert_if_absent(
    warehouse: Warehouse,
    table: Table,
    incoming_df: DataFrame,
    sources_df: DataFrame,
    policy: InsertPolicy = DEFAULT_POLICY,
    cache: StagedBatchCache | None = None,
) -> None:
    """Load rows that have the table's `staging_fields`, and write one audit row per source."""
    with Scratch(warehouse.spark, "load") as scratch:
        checked_df = validate_batch(warehouse, table, incoming_df)
        batch = (
            cache.stage(table, checked_df)
            if cache
            else stage_batch(scratch, table, checked_df)
        )
        tasks = (
            lambda: scratch.stage_noting(
                select_rows_to_insert(warehouse, batch, policy.nulls_distinct),
                rows=F.count("*"),
            ),
            lambda: quarantine(warehouse, batch),
        )
        (inserts_df, metrics), _ = run_concurrently(warehouse.spark, tasks)
        if batch.valid_rows:
            for chunk_df in _split_into_commits(
                inserts_df, policy.commits if table.monthly else 1
            ):
                warehouse.append(table, chunk_df)
        summary = load_summary(
            sources_df, batch.checked, inserts_df, batch.tally(metrics["rows"])
        )
        append_audit(warehouse, table, summary)


def validate_batch(
    warehouse: Warehouse, table: Table, incoming_df: DataFrame
) -> DataFrame:
    """Cast rows to the staging schema and add a `reasons` column listing any rule violations."""
    typed_df = incoming_df.selectExpr(
        *(f"CAST({f.name} AS {f.type})" for f in staging_fields(table))
    )
    return with_reject_reasons(typed_df, table.rules, warehouse.read)


def stage_batch(scratch: Scratch, table: Table, checked_df: DataFrame) -> StagedBatch:
    """Stage the checked rows, collecting the metrics that later steps need in the same pass."""
    is_valid = F.col("reasons") == ""
    is_single_source = (F.min("source_id") == F.max("source_id")) & (
        F.count("source_id") == F.count("*")
    )
    aggregates = {
        "valid_rows": F.count_if(is_valid),
        "rejected_rows": F.count_if(~is_valid),
        "only_source": F.when(is_single_source, F.min("source_id")),
    }
    for name in LOAD_ORDER:
        rejected_value = F.when(~is_valid, F.col(name))
        aggregates[name] = F.array(F.min(rejected_value), F.max(rejected_value))
    if table.monthly:
        aggregates["months"] = F.collect_set(F.when(is_valid, F.col(MONTH)))
    staged_df, metrics = scratch.stage_noting(checked_df, **aggregates)
    rejected_range = {
        name: metrics[name] for name in LOAD_ORDER if None not in metrics[name]
    }
    return StagedBatch(
        table,
        staged_df,
        valid_rows=metrics["valid_rows"],
        months=sorted(metrics.get("months", ())),
        rejected_range=rejected_range,
        rejected_rows=metrics["rejected_rows"],
        only_source=metrics["only_source"],
    )


def read_previously_quarantined(warehouse: Warehouse, batch: StagedBatch) -> DataFrame:
    """Read the quarantined rows within the load order range of the batch's rejected rows.

    Each load writes its own files, so file statistics let the scan skip rows from other loads.
    """
    quarantined_df = warehouse.read(quarantine_of(batch.table))
    for name, bounds in batch.rejected_range.items():
        quarantined_df = quarantined_df.filter(F.col(name).between(*bounds))
    return quarantined_df


def quarantine(warehouse: Warehouse, batch: StagedBatch) -> None:
    """Append rejected rows to the quarantine table, skipping those an earlier attempt wrote."""
    if batch.rejected_range:
        target, (_, rejected_df) = quarantine_of(batch.table), split_rejects(
            batch.checked
        )
        existing_df = read_previously_quarantined(warehouse, batch)
        warehouse.append(
            target, new_keys(rejected_df, existing_df, target.key, target.nullable_key)
        )


def read_conflict_candidates(warehouse: Warehouse, batch: StagedBatch) -> DataFrame:
    """Read the existing rows whose keys may conflict with the batch's valid rows.

    Fact partitions for other months are pruned. For a small batch, a broadcast semi join filters
    out unrelated keys during the scan, which avoids shuffling the table.
    """
    existing_df = warehouse.read(batch.table)
    if not batch.table.monthly:
        return existing_df
    existing_df = existing_df.filter(in_months(batch.months))
    if batch.valid_rows > BROADCAST_KEYS:
        return existing_df
    key_hash = F.xxhash64(*batch.table.key)
    batch_hashes_df = F.broadcast(batch.valid.select(key_hash.alias("offered_hash")))
    return existing_df.join(
        batch_hashes_df, key_hash == F.col("offered_hash"), "left_semi"
    )


def select_rows_to_insert(
    warehouse: Warehouse, batch: StagedBatch, nulls_distinct: bool = False
) -> DataFrame:
    """Return the first valid row for each key that is not already in the table.

    Existing keys are unioned in with null load order values, which sort first. A single shuffle
    therefore both deduplicates the batch and excludes existing keys.
    """
    table = batch.table
    needs_dedup = F.lit(True)
    if nulls_distinct and table.nullable_key:
        needs_dedup = F.expr(not_null("filled", *table.nullable_key).condition)
    existing_keys_df = read_conflict_candidates(warehouse, batch).select(*table.key)
    deduped_df = first_per_key(
        union_all([batch.valid.filter(needs_dedup), existing_keys_df]),
        table.key,
        LOAD_ORDER,
    )
    return deduped_df.dropna(subset=["source_id"]).unionByName(
        batch.valid.filter(~needs_dedup)
    )


def _split_into_commits(df: DataFrame, num_commits: int) -> Iterator[DataFrame]:
    """Split `df` into at most `num_commits` chunks, each covering a range of months."""
    if num_commits == 1:
        yield df
        return
    months = collect_distinct_months(df)
    for i in range(num_commits):
        if chunk := months[
            len(months) * i // num_commits : len(months) * (i + 1) // num_commits
        ]:
            yield df.filter(in_months(chunk))
