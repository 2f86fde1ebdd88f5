"""Compaction of the small files that monthly and late-arriving loads leave in a fact table."""

from datetime import date
from math import ceil

from accessmart.operators.frames import in_months
from accessmart.warehouse.catalog import FILE_BYTES, Warehouse
from accessmart.warehouse.schema import Table


def file_sizes(warehouse: Warehouse, table: Table) -> dict[date, list[int]]:
    """Return the data file sizes, in bytes, for each monthly partition."""
    folders = warehouse.month_folders(table)
    return {
        month: [file.size for file in folder.files()]
        for month, folder in folders.items()
    }


def compact(
    warehouse: Warehouse, table: Table, target_bytes: int = FILE_BYTES
) -> list[date]:
    """Compact partitions that have more files than their size requires and return their months.

    Row values are unchanged and other partitions are not read. The new files are sorted by
    municipality and carrier, and become visible only after all of them are written.
    """
    if target_bytes < 1:
        raise ValueError("the target size must be positive")
    target_file_counts = {
        month: target_count
        for month, sizes in file_sizes(warehouse, table).items()
        if len(sizes) > (target_count := ceil(sum(sizes) / target_bytes))
    }
    if target_file_counts:
        fragmented_df = warehouse.read(table).filter(in_months(target_file_counts))
        warehouse.replace(table, fragmented_df, files=target_file_counts)
    return sorted(target_file_counts)
