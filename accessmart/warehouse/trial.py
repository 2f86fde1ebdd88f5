"""Copy-on-write overlay of existing tables, for dry runs of loads and repairs."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessmart.operators.frames import TableReader, in_months
from accessmart.warehouse.catalog import Warehouse, scratch_location
from accessmart.warehouse.schema import AUDIT_LOG, TABLES, Table
from accessmart.warehouse.views import View


class TrialWarehouse(Warehouse):
    """A warehouse that overlays the tables from `base_reader` without modifying them.

    No data is copied: a read returns the union of the base rows and the rows written during the
    trial. The audit log and quarantine tables start empty.
    """

    def __init__(self, spark: SparkSession, base_reader: TableReader) -> None:
        super().__init__(spark, *scratch_location(spark))
        self._stored = base_reader
        self._inherited: dict[str, DataFrame] = {}
        self._written: set[str] = set()

    def inherited(self, table: Table) -> DataFrame:
        """Return the base table rows that have not been overwritten during the trial."""
        if table.name not in self._inherited:
            self._inherited[table.name] = self._stored(table.name).select(
                *table.columns
            )
        return self._inherited[table.name]

    def written(self, table: Table) -> DataFrame:
        """Read back the rows written to the table during the trial."""
        return super().read(table)

    def read(self, table: Table | str) -> DataFrame:
        table = TABLES[table] if isinstance(table, str) else table
        if not self._inherits(table):
            return self.written(table)
        if table.name not in self._written:
            return self.inherited(table)
        return self.inherited(table).unionByName(self.written(table))

    def view(self, view: View) -> DataFrame:
        return view.over(self.read)

    def append(self, table: Table, df: DataFrame) -> None:
        super().append(table, df)
        self._written.add(table.name)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        months: Iterable[date] = (),
        files: Mapping[date, int] | None = None,
    ) -> Sequence[date]:
        months = super().replace(table, df, months, files)
        self._written.add(table.name)
        if self._inherits(table):
            is_retained = ~in_months(months) if table.monthly else F.lit(False)
            self._inherited[table.name] = self.inherited(table).filter(is_retained)
        return months

    @staticmethod
    def _inherits(table: Table) -> bool:
        return table.name in TABLES and table != AUDIT_LOG
