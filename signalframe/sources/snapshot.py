"""Read-only snapshots of exported tables, with one ``NAME.parquet`` file or directory per table."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from signalframe.lineage import new_scratch_path
from signalframe.schemas import (
    ANOMALIES,
    CALLS,
    EPISODES,
    EVENTS,
    MESSAGES,
    METRICS,
    REPLIES,
    SLAS,
    SUMMARIES,
    UPDATES,
    TableSpec,
)
from signalframe.sources.folders import SharedPath
from signalframe.sources.store import Store


def _table_property(spec: TableSpec) -> property:
    return property(
        lambda snapshot: snapshot.read(spec), doc=f"The ``{spec.name}`` table."
    )


@dataclass(frozen=True)
class Snapshot:
    spark: SparkSession
    folder: str

    events = _table_property(EVENTS)
    messages = _table_property(MESSAGES)
    metrics = _table_property(METRICS)
    updates = _table_property(UPDATES)
    anomalies = _table_property(ANOMALIES)
    summaries = _table_property(SUMMARIES)
    replies = _table_property(REPLIES)
    episodes = _table_property(EPISODES)
    calls = _table_property(CALLS)
    slas = _table_property(SLAS)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.ddl).parquet(str(self._path(spec)))

    def stream(self, spec: TableSpec) -> DataFrame:
        """Read a table in place as a stream, with all rows available as the initial backlog."""
        # The file source accepts a directory or glob but not a single file; a glob matches either.
        pattern = SharedPath(self.spark, str(self.folder)) / f"{{{spec.name}.parquet}}"
        return self.spark.readStream.schema(spec.ddl).parquet(str(pattern))

    def has(self, spec: TableSpec) -> bool:
        return self._path(spec).exists()

    def working_store(
        self, copy: Collection[TableSpec] = (), read_only: Collection[TableSpec] = ()
    ) -> Store:
        """Create a scratch store in the shared directory so jobs do not modify the snapshot.

        Tables in ``copy`` are copied for the job to modify, tables in ``read_only`` are read in
        place, and the others start empty.
        """
        if ANOMALIES in copy and SUMMARIES not in copy and self.has(SUMMARIES):
            # Summaries may reference deleted anomalies, whose IDs must not be reused.
            read_only = [*read_only, SUMMARIES]
        return Store.create(
            self.spark,
            new_scratch_path(self.spark, "store"),
            load={spec.name: self.read(spec) for spec in copy},
            read_only={spec.name: self.read(spec) for spec in read_only},
        )

    def _path(self, spec: TableSpec) -> SharedPath:
        return SharedPath(self.spark, str(self.folder)) / f"{spec.name}.parquet"
