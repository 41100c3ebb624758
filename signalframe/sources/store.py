"""Directory-backed store for the metrics, anomalies and summaries tables and jobs' side tables."""

import hashlib
import json
import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from signalframe.functions.time import DAY, HOUR, MINUTE, SECOND
from signalframe.schemas import ANOMALIES, CORE_TABLES, METRICS, SUMMARIES, TableSpec
from signalframe.session import run_concurrently
from signalframe.side_tables import SIDE_TABLES
from signalframe.sources.folders import SharedPath
from signalframe.sources.tables import ReadOnlyTable, StoredTable, Table, sql_text

# Written first. Marks the directory as a store and records its partition period.
LAYOUT_FILE = "_store.json"
# Marker file written to a table's directory once the table is created and loaded.
READY_FILE = "_READY"


class StoreMissingError(FileNotFoundError):
    """Raised when no initialized store exists at the given location."""


class Store:
    """A set of catalog tables in one database, whose name is derived from the store's location.

    Concurrent jobs in one application share a ``Store`` and hold a table's lock while reading
    it, so they never see a partially overwritten partition.
    """

    def __init__(self, root: SharedPath, period: timedelta) -> None:
        self.spark = root.spark
        self.location = str(root)
        self.period = period
        self.database = (
            f"signalframe_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )
        self._attaching = threading.Lock()
        self._folder = root
        self._tables: dict[str, Table] = {}
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {sql_text(self.location)}"
        )

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str,
        period: timedelta = DAY,
        load: Mapping[str, DataFrame] | None = None,
        read_only: Mapping[str, DataFrame] | None = None,
    ) -> "Store":
        """Initialize a store idempotently, creating only what is missing.

        ``period`` is the maximum time span of a partition; a full partition rolls over earlier.
        ``load`` maps table names to initial data for the tables that this call creates. Tables in
        ``read_only`` are not persisted; jobs read the given DataFrames instead.
        """
        if period < MINUTE or period % MINUTE:
            raise ValueError("period must be a whole number of minutes")
        root = SharedPath(spark, location).qualified()
        if not (root / LAYOUT_FILE).exists():
            if root.exists() and root.names():
                raise FileExistsError(f"{root} holds files and is not a store")
            (root / LAYOUT_FILE).create(
                json.dumps({"period_seconds": period // SECOND})
            )
        store = cls(root, _read_period(root))
        store._attach_core_tables(load or {}, read_only or {})
        return store

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Store":
        """Open a store initialized by ``create`` in this or an earlier application."""
        root = SharedPath(spark, location).qualified()
        if not all((root / spec.name / READY_FILE).exists() for spec in CORE_TABLES):
            raise StoreMissingError(
                f"no store at {root}; set one up with `signalframe init`"
            )
        store = cls(root, _read_period(root))
        store._attach_core_tables({}, {})
        for spec in filter(store.has, SIDE_TABLES):
            store._attach(spec)
        return store

    @property
    def metrics(self) -> StoredTable:
        return self.table(METRICS)

    @property
    def anomalies(self) -> StoredTable:
        return self.table(ANOMALIES)

    @property
    def summaries(self) -> StoredTable:
        return self.table(SUMMARIES)

    def table(self, spec: TableSpec) -> StoredTable:
        """Return the table for ``spec``, creating an empty one on first use."""
        with self._attaching:
            if spec.name not in self._tables:
                self._attach(spec)
            return self._tables[spec.name]

    @contextmanager
    def locked(self, *specs: TableSpec) -> Iterator[None]:
        """Lock tables against concurrent writes. Pass every table the block reads or writes.

        To prevent deadlocks, locks are acquired in a fixed order: side tables before core tables,
        each group sorted by name.
        """
        with ExitStack() as stack:
            for spec in sorted(
                specs, key=lambda spec: (spec in CORE_TABLES, spec.name)
            ):
                stack.enter_context(self.table(spec).lock)
            yield

    def has(self, spec: TableSpec) -> bool:
        return (self._folder / spec.name / READY_FILE).exists()

    def table_names(self) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN {self.database}").collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def sql(self, query: str) -> DataFrame:
        """Run a query, resolving unqualified table names against the store's database."""
        for table in self._tables.values():
            table.refresh()
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(query)
        finally:
            catalog.setCurrentDatabase(previous_database)

    def path(self, name: str) -> str:
        """Return a path inside the store for output that is a plain directory, not a table."""
        return str(self._folder / name)

    def _attach_core_tables(
        self, load: Mapping[str, DataFrame], read_only: Mapping[str, DataFrame]
    ) -> None:
        attach_actions = []
        for spec in CORE_TABLES:
            if spec.name in read_only:
                self._tables[spec.name] = ReadOnlyTable(spec, read_only[spec.name])
            else:
                attach_actions.append(partial(self._attach, spec, load.get(spec.name)))
        run_concurrently(self.spark, attach_actions)
        if ANOMALIES.name not in read_only:
            # Prevent ID reuse, which would link a new anomaly to a deleted anomaly's summary.
            self.anomalies.reserve_ids_in(self.summaries, "anomaly_id")

    def _attach(self, spec: TableSpec, initial_df: DataFrame | None = None) -> None:
        table_dir = self._folder / spec.name
        period = DAY if spec.sparse else HOUR if spec.streamed else self.period
        table = StoredTable(spec, period, self.database, table_dir)
        if not (table_dir / READY_FILE).exists():
            if initial_df is not None:
                table.load(initial_df)
            (table_dir / READY_FILE).create()
        else:
            table.refresh()
        self._tables[spec.name] = table


def _read_period(root: SharedPath) -> timedelta:
    return timedelta(
        seconds=json.loads((root / LAYOUT_FILE).read_text())["period_seconds"]
    )
