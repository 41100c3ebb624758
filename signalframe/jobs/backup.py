"""Back up, diff and restore the store's three core tables.

Backups use the snapshot directory layout, so any plan can also run against a backup.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct

from signalframe.functions.time import utc_date
from signalframe.operators.joins import union_all
from signalframe.schemas import CORE_TABLES, SUMMARIES, TableSpec
from signalframe.session import run_concurrently
from signalframe.sources.folders import SharedPath
from signalframe.sources.snapshot import Snapshot
from signalframe.sources.store import Store

# Written last, so that an incomplete backup is never restored.
COMPLETION_MARKER = "_COMPLETE"

DAY_KEY = ["table_name", "window_date"]


class BackupError(RuntimeError):
    """Raised when a backup is missing or incomplete, or the restored tables do not match it."""


def back_up(store: Store, location: str) -> None:
    """Copy the three core tables to a new directory that shares no files with the store."""
    backup_dir = SharedPath(store.spark, location)
    if backup_dir.exists() and backup_dir.names():
        raise FileExistsError(f"{backup_dir} is not empty")

    def copy_table(spec: TableSpec) -> None:
        with store.locked(spec):
            store.table(spec).read().write.parquet(
                str(backup_dir / f"{spec.name}.parquet")
            )

    run_concurrently(store.spark, [partial(copy_table, spec) for spec in CORE_TABLES])
    (backup_dir / COMPLETION_MARKER).create()


def diff_against_backup(store: Store, location: str) -> DataFrame:
    """Count intact, altered, lost and extra rows per table and UTC window date.

    Rows are joined to the backup on id. Altered rows are counted under their date in the backup.
    """
    backup = _open_snapshot(store, location)
    backup_row = col("saved")
    current_row = col("stored")
    conditions = {
        "intact_count": backup_row == current_row,
        "altered_count": backup_row != current_row,
        "lost_count": current_row.isNull(),
        "extra_count": backup_row.isNull(),
    }

    def diff_table(spec: TableSpec) -> DataFrame:
        backup_df = backup.read(spec).select("id", struct(*spec.columns).alias("saved"))
        current_df = (
            store.table(spec).read().select("id", struct(*spec.columns).alias("stored"))
        )
        window_date = utc_date(
            coalesce(backup_row, current_row)[get_window_column(spec)]
        )
        return backup_df.join(current_df, "id", "full").select(
            lit(spec.name), window_date, *conditions.values()
        )

    diffs = union_all(
        [diff_table(spec).toDF(*DAY_KEY, *conditions) for spec in CORE_TABLES]
    )
    return diffs.groupBy(*DAY_KEY).agg(
        *[count_if(name).alias(name) for name in conditions]
    )


def restore(store: Store, location: str) -> DataFrame:
    """Restore the three core tables from a backup and return ``restored_count`` per table and day.

    Only partitions that differ are rewritten. Modified tables are then verified against the backup.
    """
    backup = _open_snapshot(store, location)

    def restore_table(spec: TableSpec) -> DataFrame:
        table = store.table(spec)
        backup_df = backup.read(spec)
        with table.lock:
            if table.restore(backup_df) and table.differing_partitions(backup_df):
                raise BackupError(
                    f"{spec.name} still differs from the backup at {location}"
                )
        return (
            table.read()
            .select(lit(spec.name), utc_date(get_window_column(spec)))
            .toDF(*DAY_KEY)
        )

    row_dates = run_concurrently(
        store.spark, [partial(restore_table, spec) for spec in CORE_TABLES]
    )
    return (
        union_all(row_dates).groupBy(*DAY_KEY).agg(count("*").alias("restored_count"))
    )


def get_window_column(spec: TableSpec) -> str:
    """Return the name of the table's window start column."""
    return "time_window_start" if spec is SUMMARIES else "window_start"


def _open_snapshot(store: Store, location: str) -> Snapshot:
    if not (SharedPath(store.spark, location) / COMPLETION_MARKER).exists():
        raise BackupError(f"no complete backup at {location}")
    return Snapshot(store.spark, location)
