"""Time-partitioned Parquet tables in Spark's catalog, with append, upsert and delete.

Plain Parquet has no ``MERGE`` or ``DELETE``, so both are implemented as an ``INSERT OVERWRITE`` of
the affected partitions. Spark stages the write and commits the partitions once every task has
succeeded, so a lost executor only causes a retry. The commit itself is not atomic, and concurrent
writers to a table are not supported.

Each partition holds one *period*: the time range from its start to the start of the next one.
Periods start at fixed intervals and are split further when a load or upsert exceeds the row limit.
This bounds the number of rows an upsert rewrites around each affected minute, regardless of table
size.
"""

import threading
from bisect import bisect_right
from collections.abc import Callable, Collection, Iterable, Sequence, Set
from datetime import datetime, timedelta
from functools import wraps
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    desc,
    expr,
    get,
    greatest,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from signalframe.functions.search import constant_array, count_at_or_below
from signalframe.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_seconds,
    timestamp_literal,
    since_epoch,
)
from signalframe.lineage import checkpoint_and_aggregate
from signalframe.operators.joins import upsert_by_key, union_all, anti_join_by_key
from signalframe.operators.numbering import serial_number
from signalframe.schemas import TableSpec
from signalframe.session import (
    rebind_to_session,
    run_with_settings,
    get_shuffle_partitions,
)
from signalframe.sources.folders import SharedPath

# Partition columns, in epoch seconds: the start of the row's period and, for tables with a
# secondary time column, that column truncated to the day.
PERIOD = "period"
SECOND_DAY = "second_day"
UNDATED_PARTITION = -1

# Row limit per period. A single minute is never split, so it can exceed this limit.
PERIOD_ROWS = 100_000

# A period is compacted once it holds more than this many files below this size.
MAX_SMALL_FILES = 32
SMALL_FILE_BYTES = 4 * 1024**2

Partition = tuple[int, ...]


class DeleteResult(NamedTuple):
    deleted: int
    kept: int


class StagedBatch(NamedTuple):
    """Checkpointed rows and their *slots*: the minute buckets they fall in, in epoch seconds."""

    rows: DataFrame
    slots: list[int]


class Table:
    """Base class for time-range reads. Jobs in one application hold ``lock`` while reading."""

    def __init__(self, spec: TableSpec) -> None:
        self.spec = spec
        self.lock = threading.RLock()

    def read(self, since: datetime | None = None, by: str | None = None) -> DataFrame:
        """Read all rows, or those where ``by`` (default: the time column) is >= ``since``."""
        df = self._scan()
        column = by or self.spec.time_column
        if since is not None:
            df = self._pruned(df, column, since).filter(
                col(column) >= timestamp_literal(since)
            )
        return df.select(*self.spec.columns)

    def read_unlocked(self) -> DataFrame:
        """Read all rows for long-running counts. Concurrently rewritten periods may be missed."""
        return self.read()

    def stage(self, rows: DataFrame | StagedBatch) -> StagedBatch:
        """Checkpoint ``rows`` unless already staged. They must include this table's time column."""
        if isinstance(rows, StagedBatch):
            return rows
        return StagedBatch(
            *checkpoint_and_aggregate(rows, collect_set(self._start_of(MINUTE)))
        )

    def read_slots(
        self,
        slots: Collection[int],
        before: timedelta = timedelta(0),
        after: timedelta = timedelta(0),
    ) -> DataFrame:
        """Read the rows in each slot, with the range extended by ``before`` and ``after``.

        The result may include other rows from the same hours.
        """
        start_offset = before // SECOND
        end_offset = (after + MINUTE) // SECOND
        hour_secs = HOUR // SECOND
        hour_ranges = {
            ((slot - start_offset) // hour_secs, (slot + end_offset - 1) // hour_secs)
            for slot in slots
        }
        hours = {
            i * hour_secs for first, last in hour_ranges for i in range(first, last + 1)
        }
        start = min(slots, default=0) - start_offset
        end = max(slots, default=0) + end_offset
        time_col = col(self.spec.time_column)
        return (
            self._read_spans(
                [(max(hour, start), min(hour + hour_secs, end)) for hour in hours]
            )
            # Range predicates are pushed down to skip Parquet row groups; the IN filter is not.
            .filter(time_col >= timestamp_seconds(lit(start)))
            .filter(time_col < timestamp_seconds(lit(end)))
            .withColumn("_hour", self._start_of(HOUR))
            .filter(_is_in("_hour", hours))
            .drop("_hour")
        )

    def refresh(self) -> None:
        """Refresh table metadata to pick up external writes."""

    def read_added(self, known_files: Set[str]) -> tuple[DataFrame, Set[str]]:
        """Return at least the rows not in ``known_files``, and the updated set of known files."""
        return self.read(), known_files

    def _scan(self) -> DataFrame:
        """Return all rows, including any partition columns."""
        raise NotImplementedError

    def _pruned(self, rows: DataFrame, column: str, since: datetime) -> DataFrame:
        """Prune partitions in which every value of ``column`` is before ``since``."""
        return rows

    def _read_spans(self, time_ranges: Iterable[tuple[int, int]]) -> DataFrame:
        """Read at least the rows in the given half-open ranges of epoch seconds."""
        return self.read()

    def _start_of(self, interval: timedelta, column: str | None = None) -> Column:
        undated = lit(UNDATED_PARTITION).cast("bigint")
        column = column or self.spec.time_column
        return coalesce(floor_seconds(column, interval), undated) if column else undated


class ReadOnlyTable(Table):
    """A read-only table backed by a DataFrame and read in place."""

    def __init__(self, spec: TableSpec, rows: DataFrame) -> None:
        super().__init__(spec)
        self._rows = rows

    def _scan(self) -> DataFrame:
        return self._rows


def _with_lock(change: Callable) -> Callable:
    @wraps(change)
    def wrapper(table: Table, *args, **kwargs):
        with table.lock:
            return change(table, *args, **kwargs)

    return wrapper


class StoredTable(Table):
    """A writable Parquet table. Get instances from ``Store`` rather than constructing them."""

    def __init__(
        self, spec: TableSpec, period: timedelta, database: str, table_dir: SharedPath
    ) -> None:
        super().__init__(spec)
        self.period = period
        self.spark = table_dir.spark
        self.name = f"{database}.{spec.name}"
        self.location = str(table_dir)
        self._folder = table_dir
        self._levels = [PERIOD, SECOND_DAY] if spec.second_time_column else [PERIOD]
        self._ddl = ", ".join(
            [spec.ddl, *(f"{column} bigint" for column in self._levels)]
        )
        self._partitions: set[Partition] = set()
        self._periods: list[int] = []
        # For each column holding this table's ids, the files already scanned for ``_last_id``.
        self._id_files: dict[tuple[Table, str], Set[str]] = {(self, "id"): set()}
        self._last_id = 0
        table_dir.make_folder()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self._ddl}) "
            f"USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
            f"PARTITIONED BY ({', '.join(self._levels)}) LOCATION {sql_text(self.location)}"
        )

    def reserve_ids_in(self, referencing_table: Table, column: str) -> None:
        """Prevent reuse of ids referenced by a foreign key, even after their rows are deleted."""
        self._id_files[referencing_table, column] = set()

    def stream(self) -> DataFrame:
        """Stream rows as they are written. Rows in a rewritten partition are emitted again."""
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, ignoreMissingFiles=True
        )
        return reader.schema(self.spec.ddl).parquet(self.location)

    def read_unlocked(self) -> DataFrame:
        return self._unlocked_scan().select(*self.spec.columns)

    def read_added(self, known_files: Set[str]) -> tuple[DataFrame, Set[str]]:
        df = self._scan()
        files = {path.rpartition("/")[2] for path in df.inputFiles()}
        if not files.isdisjoint(known_files):
            new_files_sql = ", ".join(map(sql_text, files - known_files)) or "NULL"
            df = df.filter(f"_metadata.file_name IN ({new_files_sql})")
        return df.select(*self.spec.columns), files

    @_with_lock
    def last_id(self) -> int:
        """Return the highest id in use, or 0 if there is none.

        Another application may have written since the last call. Files are immutable and each
        write uses new file names, so only files added since then are scanned.
        """
        id_dfs, scanned_files = [], {}
        for (table, column), known_files in self._id_files.items():
            df, scanned_files[table, column] = table.read_added(known_files)
            id_dfs.append(df.select(column).toDF("id"))
        max_id_row = (
            union_all(id_dfs)
            .filter(col("id") > self._last_id)
            .orderBy(desc("id"))
            .first()
        )
        if max_id_row is not None:
            self._last_id = max_id_row.id
        self._id_files = scanned_files
        return self._last_id

    @_with_lock
    def load(self, rows: DataFrame) -> None:
        """Overwrite the partitions that ``rows`` fall in, preserving the supplied ids."""
        self.refresh()
        self._write(rows, overwrite=True, cuts=self._cuts_for(rows))

    @_with_lock
    def append(self, rows: DataFrame) -> None:
        """Append rows, generating ids if the table has an id column and the input does not."""
        self.refresh()
        self._write(self._with_ids(rows), overwrite=False)

    @_with_lock
    def append_returning(self, rows: DataFrame) -> DataFrame:
        """Append rows that have no ids yet and return them with their generated ids."""
        with_ids_df = self._with_ids(rows)
        first_id = self._last_id + 1
        self._write(with_ids_df, overwrite=False)
        return self.read().filter(col("id").between(first_id, self.last_id()))

    @_with_lock
    def append_missing(self, rows: DataFrame | StagedBatch) -> None:
        """Append only rows whose key does not exist yet, making the write idempotent."""
        staged_df, slots = self.stage(rows)
        if slots:
            self.refresh()
            existing_df = self._read_periods(self._periods_of(slots))
            self._write(
                anti_join_by_key(staged_df, existing_df, self.spec.key), overwrite=False
            )

    @_with_lock
    def upsert(
        self,
        rows: DataFrame | StagedBatch,
        replace: Sequence[str] | None = None,
        key: Sequence[str] = (),
    ) -> StagedBatch:
        """Insert rows with new keys and update the ``replace`` columns of matching rows.

        ``replace`` defaults to all columns except the id, and ``key`` to the table's natural key.
        ``rows`` must have unique keys and must not change the time columns of existing rows.
        Returns the staged batch.
        """
        if replace is None:
            replace = [name for name in self.spec.columns if name != "id"]
        staged = self.stage(rows)
        if staged.slots:
            self.refresh()
            existing_df = self._read_periods(self._periods_of(staged.slots))
            with_ids_df = self._with_ids(staged.rows)
            merged_df = upsert_by_key(
                existing_df, with_ids_df, key or self.spec.key, replace
            )
            self._write(
                merged_df, overwrite=True, cuts=self._cuts_for(existing_df, staged.rows)
            )
        return staged

    @_with_lock
    def delete(self, condition: Column) -> DeleteResult:
        """Delete rows matching ``condition``. As in SQL, rows where it is null are kept."""
        return self._delete_among(self._scan(), condition)

    def expire(self, cutoff: datetime) -> DeleteResult:
        """Delete rows older than ``cutoff``. For streamed tables, only whole periods are deleted.

        Expired periods are identified by partition value, so only the period containing the cutoff
        is read. The lock is acquired per period to minimize blocking of writers to other periods.
        """
        self.refresh()
        (cutoff_period,) = self._periods_of(
            [since_epoch(cutoff) // MINUTE * (MINUTE // SECOND)]
        )
        expired_periods = {
            period
            for period in self._periods
            if UNDATED_PARTITION != period < cutoff_period
        }
        is_expired = _is_in(PERIOD, expired_periods)
        deleted, total = (
            self._unlocked_scan().agg(count_if(is_expired), F.count("*")).first()
        )
        self._drop(
            [
                partition
                for partition in self._partitions
                if partition[0] in expired_periods
            ]
        )
        if cutoff_period in self._periods and not self.spec.streamed:
            with self.lock:
                period_df = self._scan().filter(col(PERIOD) == cutoff_period)
                deleted += self._delete_among(
                    period_df, col(self.spec.time_column) < timestamp_literal(cutoff)
                )[0]
        return DeleteResult(deleted, total - deleted)

    @_with_lock
    def differing_partitions(self, rows: DataFrame) -> dict[Partition, int]:
        """Map each partition whose content differs from ``rows`` to its expected row count."""
        existing_df = self._scan().withColumn("_wanted", lit(False))
        expected_df = self._placed(rows).withColumn("_wanted", lit(True))
        diff_df = (
            existing_df.unionByName(expected_df)
            .groupBy(*self._levels, *self.spec.columns)
            .agg(count_if("_wanted").alias("_wanted"), F.count("*").alias("_both"))
            .groupBy(*self._levels)
            .agg(F.sum("_wanted"), bool_or(col("_both") != 2 * col("_wanted")))
        )
        return {
            tuple(values): count
            for *values, count, differs in diff_df.collect()
            if differs
        }

    @_with_lock
    def restore(self, rows: DataFrame) -> bool:
        """Restore the table to ``rows``, rewriting only the periods that differ.

        Returns whether anything changed.
        """
        expected_counts = self.differing_partitions(rows)
        periods_to_rewrite = {
            partition[0] for partition, count in expected_counts.items() if count
        }
        if periods_to_rewrite:
            self._write(
                self._placed(rows).filter(_is_in(PERIOD, periods_to_rewrite)),
                overwrite=True,
            )
        self._drop(
            [partition for partition, count in expected_counts.items() if not count]
        )
        return bool(expected_counts)

    @_with_lock
    def compact(self) -> None:
        """Compact periods that have accumulated too many small files from frequent appends."""
        small_files_df = self._scan().filter(
            col("_metadata.file_size") < SMALL_FILE_BYTES
        )
        file_counts = (
            small_files_df.groupBy(*self._levels)
            .agg(count_distinct("_metadata.file_name"))
            .collect()
        )
        periods_to_compact = {
            period for period, *_, count in file_counts if count > MAX_SMALL_FILES
        }
        if periods_to_compact:
            self._write(self._read_periods(periods_to_compact), overwrite=True)

    def analyze(self) -> None:
        """Compute catalog statistics (row, null and distinct counts) for the optimizer and users.

        The scan runs without the lock and skips files replaced by concurrent writes.
        """
        self.refresh()
        statement = f"ANALYZE TABLE {self.name} COMPUTE STATISTICS FOR ALL COLUMNS"
        run_with_settings(
            self.spark, statement, {"spark.sql.files.ignoreMissingFiles": "true"}
        )

    @_with_lock
    def refresh(self) -> None:
        """Sync the catalog with partitions and files written by other applications."""
        partitions = self._folder.partitions(self._levels)
        new_partitions_sql = " ".join(map(self._clause, partitions - self._partitions))
        if new_partitions_sql:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {new_partitions_sql}"
            )
        self._partitions = partitions
        self._periods = sorted({partition[0] for partition in partitions})
        self.spark.catalog.refreshTable(self.name)

    def _scan(self) -> DataFrame:
        self.refresh()
        df = self.spark.table(self.name)
        # limit(0) marks the relation as empty, so the optimizer can drop dependent joins and jobs.
        return df if self._partitions else df.limit(0)

    def _unlocked_scan(self) -> DataFrame:
        with self.lock:
            reader = self.spark.read.schema(self._ddl).option(
                "ignoreMissingFiles", True
            )
            return reader.parquet(self.location)

    def _pruned(self, rows: DataFrame, column: str, since: datetime) -> DataFrame:
        if column == self.spec.second_time_column:
            return rows.filter(
                col(SECOND_DAY) >= floor_seconds(timestamp_literal(since), DAY)
            )
        (first_period,) = self._periods_of(
            [since_epoch(since) // MINUTE * (MINUTE // SECOND)]
        )
        return (
            rows.filter(col(PERIOD) >= first_period)
            if column == self.spec.time_column
            else rows
        )

    def _read_spans(self, time_ranges: Iterable[tuple[int, int]]) -> DataFrame:
        self.refresh()
        slots = (
            slot
            for start, end in time_ranges
            for slot in range(start, end, MINUTE // SECOND)
        )
        return self._read_periods(self._periods_of(slots))

    def _read_periods(self, periods: Collection[int]) -> DataFrame:
        df = (
            self.spark.table(self.name)
            .filter(_is_in(PERIOD, periods))
            .drop(*self._levels)
        )
        return df.limit(0) if set(periods).isdisjoint(self._periods) else df

    def _periods_of(self, slots: Iterable[int]) -> set[int]:
        period_secs = self.period // SECOND
        boundaries = [period for period in self._periods if period != UNDATED_PARTITION]

        def find_period(slot: int) -> int:
            index = bisect_right(boundaries, slot)
            return max(
                [slot - slot % period_secs, *boundaries[max(index - 1, 0) : index]]
            )

        return {
            slot if slot == UNDATED_PARTITION else find_period(slot) for slot in slots
        }

    def _cuts_for(self, *dfs: DataFrame) -> list[int]:
        """Compute new period boundaries from per-minute row counts collected to the driver.

        The inputs mostly replace each other's rows, so each minute's size is estimated as its
        maximum count across the inputs.
        """
        if self.spec.time_column is None or self.spec.sparse:
            return []
        slot_dfs = [
            df.select(self._start_of(MINUTE), lit(i)) for i, df in enumerate(dfs)
        ]
        tagged_df = rebind_to_session(
            self.spark, union_all([df.toDF("slot", "part") for df in slot_dfs])
        )
        counts = sorted(
            tagged_df.groupBy("slot", "part").count().drop("part").collect()
        )
        boundaries = []
        period_rows = 0
        prev_slot = 0
        period_secs = self.period // SECOND
        for slot, count in dict(counts).items():
            crosses_boundary = bisect_right(self._periods, slot) > bisect_right(
                self._periods, prev_slot
            )
            if slot // period_secs != prev_slot // period_secs or crosses_boundary:
                period_rows = 0
            if (
                period_rows
                and period_rows + count > PERIOD_ROWS
                and slot != UNDATED_PARTITION
            ):
                boundaries.append(slot)
                period_rows = 0
            period_rows, prev_slot = period_rows + count, slot
        return boundaries

    def _placed(
        self, rows: DataFrame, new_boundaries: Collection[int] = ()
    ) -> DataFrame:
        """Select the table's columns and append the derived partition columns."""
        period_secs = self.period // SECOND
        period = self._start_of(self.period)
        boundaries = sorted(
            {
                *new_boundaries,
                *(start for start in self._periods if start % period_secs),
            }
            - {UNDATED_PARTITION}
        )
        if boundaries:
            index = count_at_or_below(boundaries, unix_seconds(self.spec.time_column))
            period = greatest(
                period, get(constant_array(boundaries, "bigint"), index - 1)
            )
        values = period, self._start_of(DAY, self.spec.second_time_column)
        return rows.select(*self.spec.columns).withColumns(
            dict(zip(self._levels, values))
        )

    def _with_ids(self, rows: DataFrame) -> DataFrame:
        if "id" not in self.spec.columns or "id" in rows.columns:
            return rows
        # Use several buckets per task to reduce skew.
        num_buckets = 8 * get_shuffle_partitions(rows.sparkSession)
        return rows.withColumn(
            "id", serial_number(self.spec.key, num_buckets) + self.last_id() + 1
        )

    def _write(
        self, rows: DataFrame, overwrite: bool, cuts: Collection[int] = ()
    ) -> None:
        # Rebalancing coalesces a small period into one file and splits a large one across tasks.
        output_df = rebind_to_session(self.spark, self._placed(rows, cuts)).hint(
            "rebalance", PERIOD
        )
        if self.spec.time_column is not None:
            output_df = output_df.sortWithinPartitions(
                *self._levels, self.spec.time_column
            )
        output_df.write.insertInto(self.name, overwrite)

    def _delete_among(self, df: DataFrame, condition: Column) -> DeleteResult:
        should_delete = coalesce(condition, lit(False))
        counts = (
            df.groupBy(*self._levels)
            .agg(count_if(should_delete), count_if(~should_delete))
            .collect()
        )
        results = {tuple(row[:-2]): DeleteResult(*row[-2:]) for row in counts}
        periods_to_rewrite = {
            partition[0] for partition, result in results.items() if all(result)
        }
        if periods_to_rewrite:
            self._write(
                self._read_periods(periods_to_rewrite).filter(~should_delete),
                overwrite=True,
            )
        self._drop(
            [partition for partition, result in results.items() if not result.kept]
        )
        return DeleteResult(
            sum(row[-2] for row in counts), sum(row[-1] for row in counts)
        )

    def _drop(self, partitions: Collection[Partition]) -> None:
        # Dynamic overwrite skips partitions that receive no rows, so use a static partition spec
        # to empty each one.
        empty_query = f"SELECT {', '.join(['NULL'] * len(self.spec.columns))} LIMIT 0"
        clauses = list(map(self._clause, partitions))
        for clause in clauses:
            with self.lock:
                self.spark.sql(f"INSERT OVERWRITE {self.name} {clause} {empty_query}")
        if clauses:
            with self.lock:
                self.spark.sql(
                    f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(clauses)}"
                )
                self._partitions -= set(partitions)

    def _clause(self, partition: Partition) -> str:
        assignments = (
            f"{column} = {value}" for column, value in zip(self._levels, partition)
        )
        return f"PARTITION ({', '.join(assignments)})"


def _is_in(column: str, numbers: Collection[int]) -> Column:
    # Building the IN list as a SQL string takes one JVM call instead of one per value.
    return expr(f"{column} IN ({', '.join(map(str, sorted(numbers))) or 'NULL'})")


def sql_text(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
