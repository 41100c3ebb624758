"""Plans for store initialization, health monitoring, data quality checks and maintenance."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from signalframe.jobs import maintenance
from signalframe.jobs.reports import monitor_health
from signalframe.operators import health, quality
from signalframe.operators.joins import union_all
from signalframe.plans.defaults import SNAPSHOT_TIME
from signalframe.schemas import ANOMALIES, CORE_TABLES, METRICS, SUMMARIES
from signalframe.sources.snapshot import Snapshot
from signalframe.sources.store import Store


def init_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a store from the snapshot twice to simulate a restart, then profile its tables."""
    snapshot = Snapshot(spark, data_dir)
    location = snapshot.working_store(copy=CORE_TABLES).location
    tables = {spec.name: snapshot.read(spec) for spec in CORE_TABLES}
    return maintenance.profile_tables(Store.create(spark, location, load=tables))


def health_monitor_job(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Save and return a health report on freshness, activity, table sizes and active services."""
    return monitor_health(
        Snapshot(spark, data_dir).working_store(read_only=CORE_TABLES), as_of
    )


def active_services(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return one row for each service with a metrics window in the last five minutes."""
    return health.active_services(Snapshot(spark, data_dir).metrics, as_of)


def service_freshness(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return when each service last reported metrics and whether it is considered active."""
    return health.check_service_freshness(Snapshot(spark, data_dir).metrics, as_of)


def quality_report(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count metric rows with null, negative or outlier values in each of the three check modes."""
    return quality.build_quality_report(Snapshot(spark, data_dir).metrics, as_of)


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the tables and pending updates for not-null, unique and foreign key violations."""
    snapshot = Snapshot(spark, data_dir)
    return quality.audit_constraints(
        snapshot.metrics, snapshot.updates, snapshot.anomalies, snapshot.summaries
    )


def stable_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deterministic row IDs, so replays and parallel writers need no shared sequence."""
    snapshot = Snapshot(spark, data_dir)
    return union_all(
        [
            quality.compute_stable_row_ids(snapshot.read(spec), spec)
            for spec in CORE_TABLES
        ]
    )


def maintenance_job(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run maintenance on a copy of the tables and report what it found, deleted and retained."""
    return maintenance.maintain(
        Snapshot(spark, data_dir).working_store(copy=CORE_TABLES), as_of
    )


def expire_metrics(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Apply the seven-day retention policy and return the remaining metrics."""
    store = Snapshot(spark, data_dir).working_store(copy=[METRICS])
    maintenance.expire_metrics(store, as_of)
    return store.metrics.read()


def expire_incidents(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Apply retention and return remaining anomalies and summaries, flagging orphaned summaries."""
    store = Snapshot(spark, data_dir).working_store(copy=[ANOMALIES, SUMMARIES])
    maintenance.expire_incidents(store, as_of)
    anomalies = store.anomalies.read()
    retained_by_table = {
        ANOMALIES.name: anomalies.withColumn("is_orphan", lit(False)),
        SUMMARIES.name: quality.flag_orphans(store.summaries.read(), anomalies),
    }
    return union_all(
        [
            df.select(lit(table_name).alias("table_name"), "id", "service", "is_orphan")
            for table_name, df in retained_by_table.items()
        ]
    )


def table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return catalog row, null and estimated distinct counts for copied tables."""
    return maintenance.refresh_statistics(
        Snapshot(spark, data_dir).working_store(copy=CORE_TABLES)
    )
