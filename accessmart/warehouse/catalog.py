"""Warehouse of Parquet tables registered in a single Spark catalog namespace.

All state needed to reopen the warehouse is stored under its root directory, so it works with or
without a persistent metastore. Only one process may write to it at a time.
"""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial
from math import ceil
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from accessmart.concurrency import run_concurrently
from accessmart.operators.frames import TableReader, in_months, union_all
from accessmart.operators.joins import new_keys
from accessmart.operators.sizing import MEBIBYTE, sort_task_count, task_count
from accessmart.rules import MONTH
from accessmart.storage.folders import Folder
from accessmart.storage.scratch import unique_folder
from accessmart.storage.versions import complete_versions, current_version, new_version
from accessmart.warehouse.schema import BASE_DIMENSIONS, CARRIERS, TABLES, Table
from accessmart.warehouse.seeds import seed_dimensions
from accessmart.warehouse.views import VIEWS, View

DEFAULT_NAMESPACE = "accessmart"

FILE_BYTES = 128 * MEBIBYTE
# Even a small load writes one file per month, which a single task would do sequentially.
_MIN_FACT_WRITERS = 8
_FACT_ORDER = (MONTH, "cod_ibge", "id_operadora")


def _quote_path(folder: Folder) -> str:
    return "'" + folder.path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Repartition for evenly sized files, with each fact file covering a municipality range."""
    if not table.monthly:
        return df.hint("rebalance")
    num_partitions = max(
        task_count(df, FILE_BYTES), sort_task_count(df), _MIN_FACT_WRITERS
    )
    # Scale up for extra columns, which widen the sorted rows but not the input files.
    num_partitions = ceil(
        num_partitions * len(table.fields) / len(TABLES.get(table.name, table).fields)
    )
    return _repartition_by_range(df, num_partitions).sortWithinPartitions(*_FACT_ORDER)


def _repartition_by_range(facts_df: DataFrame, num_partitions: int) -> DataFrame:
    # Salt with a row hash so that a skewed municipality can span multiple partitions.
    salted_df = facts_df.selectExpr("*", "hash(*) AS _split")
    return salted_df.repartitionByRange(num_partitions, *_FACT_ORDER, "_split")


def _repartition_by_file_counts(
    facts_df: DataFrame, files: Mapping[date, int]
) -> DataFrame:
    """Repartition facts so that each month produces at most `files[month]` files."""
    single_file_months = [month for month, count in files.items() if count == 1]
    dfs = [facts_df.filter(in_months(single_file_months)).repartition(MONTH)]
    dfs += [
        _repartition_by_range(facts_df.filter(in_months([m])), n)
        for m, n in files.items()
        if n > 1
    ]
    return union_all(dfs).sortWithinPartitions(*_FACT_ORDER)


def scratch_location(spark: SparkSession) -> tuple[str, str]:
    """Return a unique root path and namespace for a temporary warehouse."""
    return unique_folder(spark, "warehouse").path, f"trial_{uuid.uuid4().hex}"


class Warehouse:
    """Reads and writes the tables under `root`, registering each in the catalog on first use.

    Any number of `read_only` instances can run concurrently with the writer, because they do not
    modify existing catalog entries.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = DEFAULT_NAMESPACE,
        read_only: bool = False,
    ) -> None:
        if not namespace.isidentifier():
            raise ValueError(f"not a namespace: {namespace!r}")
        self.spark = spark
        self.root = Folder(spark, root).qualified()
        self.namespace = namespace
        self.read_only = read_only
        self._catalog_lock = Lock()
        self._attached: set[str] = set()
        self._append_locks: dict[str, Lock] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {_quote_path(self.root)}"
        )
        location = unquote(spark.catalog.getDatabase(namespace).locationUri)
        if Folder(spark, location).qualified() != self.root:
            raise ValueError(
                f"namespace {namespace} belongs to {location}, not to {root}"
            )

    def create(self, seed_reader: TableReader | None = None) -> None:
        """Register all tables and views, and insert any missing regions, states and carriers.

        `seed_reader` returns these three dimensions by table name and defaults to Brazil's data.
        """
        seed_reader = seed_reader or seed_dimensions(self.spark).__getitem__
        qualified_names = {
            table.name: self._declare(table) for table in TABLES.values()
        }
        seed_tasks = [
            partial(self.append_missing, t, seed_reader(t.name))
            for t in BASE_DIMENSIONS
        ]
        run_concurrently(self.spark, seed_tasks)
        for view in VIEWS:
            query = view.definition(qualified_names)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.namespace}.{view.name} AS {query}"
            )

    def exists(self) -> bool:
        """Return whether `create` has run. Without carriers, a load would drop every row."""
        return (self.root / CARRIERS.name).exists()

    def read(self, table: Table | str) -> DataFrame:
        """Return the table's current rows. Call again after a write to see the changes."""
        table = TABLES[table] if isinstance(table, str) else table
        return self.spark.table(self._declare(table)).select(*table.columns)

    def view(self, view: View) -> DataFrame:
        """Query a reporting view over the current data. Requires `create` to have run."""
        return self.spark.table(f"{self.namespace}.{view.name}")

    def last_id(self, table: Table) -> int:
        """Return the highest ID ever stored, or 0. Rows inserted later get higher IDs.

        Each fact write first records the ID high-water mark, and a completed append records the
        new one. File statistics then let the scan skip older rows, and an ID is not reused after
        a repair deletes its row.
        """
        high_water_mark = max(map(int, self._id_marks(table).names()), default=0)
        newer_df = self.read(table).filter(F.col(table.identity) > high_water_mark)
        return newer_df.agg(F.max(table.identity)).first()[0] or high_water_mark

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without validation, filling in IDs and omitted columns."""
        qualified_name = self._declare_for_writing(table)
        with self._append_locks.setdefault(table.name, Lock()):
            output_df, observation = (
                self._as_stored(table, _repartition_for_write(table, df)),
                Observation(),
            )
            track_max_id = table.monthly and table.identity
            if track_max_id:
                output_df = output_df.observe(
                    observation, F.max(table.identity).alias("id")
                )
            output_df.write.insertInto(qualified_name)
            self.spark.catalog.refreshTable(qualified_name)
            if track_max_id and (max_id := observation.get["id"]):
                self._id_marks(table).mark(str(max_id))

    def append_missing(self, table: Table, df: DataFrame) -> None:
        """Append rows whose key is not already in the table, using null-safe equality."""
        self.append(
            table, new_keys(df, self.read(table), table.key, table.nullable_key)
        )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        months: Iterable[date] = (),
        files: Mapping[date, int] | None = None,
    ) -> Sequence[date]:
        """Overwrite the table with `df`; for a monthly table, only the partitions in `df`.

        Partitions in `months` are overwritten even if `df` has no rows for them, and `files` caps
        the file count per month. Data is written to a new version before the catalog is updated,
        so `df` may be derived from the table itself and an interruption loses no data. Returns
        the overwritten months.
        """
        self._declare_for_writing(table)
        repartitioned_df = (
            _repartition_by_file_counts(df, files)
            if files
            else _repartition_for_write(table, df)
        )
        with new_version(self._versions(table)) as version:
            writer = self._as_stored(table, repartitioned_df).write
            writer.parquet(version.path, partitionBy=MONTH if table.monthly else None)
            for month in months:
                (version / f"{MONTH}={month}").make()
        self._attached.discard(table.name)
        self._declare(table)
        return sorted(self._months_in(version))

    def month_folders(self, table: Table) -> dict[date, Folder]:
        """Return the current partition directory for each month of a monthly table."""
        return self._months_in(self._home(table)) | self._rewritten_months(table)

    def superseded(self, table: Table) -> list[Folder]:
        """List directories superseded by overwrites. Cleanup is left to the storage owner."""
        newest_first = [*complete_versions(self._versions(table)), self._home(table)]
        if not table.monthly:
            return [folder for folder in newest_first[1:] if folder.names()]
        seen_months, obsolete = set(), []
        for version in newest_first:
            partitions = self._months_in(version)
            obsolete += [
                folder for month, folder in partitions.items() if month in seen_months
            ]
            seen_months.update(partitions)
        return obsolete

    def _as_stored(self, table: Table, df: DataFrame) -> DataFrame:
        """Conform `df` to the table schema, with the partition column last as Spark expects."""
        column_exprs = {
            field.name: (
                field.name if field.name in df.columns else field.default or "NULL"
            )
            for field in table.fields
        }
        if table.identity:
            last_id = self.last_id(table)
            if table.monthly:
                self._id_marks(table).mark(str(last_id))
            id_expr = f"monotonically_increasing_id() + {last_id + 1}L"
            column_exprs[table.identity] = (
                f"coalesce({column_exprs[table.identity]}, {id_expr})"
            )
        fields = sorted(
            table.fields, key=lambda field: table.monthly and field.name == MONTH
        )
        return df.selectExpr(
            *(
                f"CAST({column_exprs[field.name]} AS {field.type}) AS {field.name}"
                for field in fields
            )
        )

    def _name(self, table: Table) -> str:
        return f"{self.namespace}.{table.name}"

    def _home(self, table: Table) -> Folder:
        return self.root / table.name / "data"

    def _id_marks(self, table: Table) -> Folder:
        return self.root / table.name / "ids"

    def _versions(self, table: Table) -> Folder:
        return self.root / table.name / "versions"

    def _declare(self, table: Table) -> str:
        """Register the table on first use and return its qualified name."""
        with self._catalog_lock:
            if table.name not in self._attached:
                self._attach(table)
                self._attached.add(table.name)
        return self._name(table)

    def _declare_for_writing(self, table: Table) -> str:
        if self.read_only:
            raise PermissionError(
                f"the warehouse at {self.root.path} is open for reading only"
            )
        return self._declare(table)

    def _attach(self, table: Table) -> None:
        """Sync the catalog entry with the table's directories."""
        if self.read_only and self.spark.catalog.tableExists(self._name(table)):
            return
        data_dir = self._home(table)
        has_history = (self.root / table.name).exists()
        data_dir.make()
        columns_ddl = ", ".join(
            f"{field.name} {field.type}"
            + (f" DEFAULT {field.default}" if field.default else "")
            for field in table.fields
        )
        partition_clause = f"PARTITIONED BY ({MONTH})" if table.monthly else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name(table)} ({columns_ddl}) USING parquet "
            f"{partition_clause} LOCATION {_quote_path(data_dir)}"
        )
        if has_history:
            self._recover(table)

    def _recover(self, table: Table) -> None:
        """Point the table, or each of its partitions, at its latest complete version."""
        if table.monthly:
            self.spark.catalog.recoverPartitions(self._name(table))
            self._move_months(table, self._rewritten_months(table))
        elif version := current_version(self._versions(table)):
            self.spark.sql(
                f"ALTER TABLE {self._name(table)} SET LOCATION {_quote_path(version)}"
            )
        self.spark.catalog.refreshTable(self._name(table))

    def _rewritten_months(self, table: Table) -> dict[date, Folder]:
        latest_partitions: dict[date, Folder] = {}
        for version in complete_versions(self._versions(table)):
            latest_partitions = self._months_in(version) | latest_partitions
        return latest_partitions

    @staticmethod
    def _months_in(version: Folder) -> dict[date, Folder]:
        names = (name for name in version.names() if name.startswith(f"{MONTH}="))
        return {
            date.fromisoformat(name.split("=")[1]): version / name for name in names
        }

    def _move_months(self, table: Table, partition_dirs: dict[date, Folder]) -> None:
        name = self._name(table)
        existing_partitions = {
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        add_clauses = []
        for month, folder in partition_dirs.items():
            partition = f"PARTITION ({MONTH} = '{month}')"
            if f"{MONTH}={month}" in existing_partitions:
                self.spark.sql(
                    f"ALTER TABLE {name} {partition} SET LOCATION {_quote_path(folder)}"
                )
            else:
                add_clauses.append(f"{partition} LOCATION {_quote_path(folder)}")
        if add_clauses:
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(add_clauses)}")
