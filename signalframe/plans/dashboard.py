"""Plans for dashboard views and quick table inspection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from signalframe.jobs.reports import DEFAULT_RANGE_HOURS, refresh_dashboard
from signalframe.lineage import new_scratch_path
from signalframe.operators import dashboard
from signalframe.plans.defaults import SNAPSHOT_TIME
from signalframe.schemas import CORE_TABLES
from signalframe.sources.snapshot import Snapshot


def dashboard_refresh_job(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    hours: int = DEFAULT_RANGE_HOURS,
) -> DataFrame:
    """Write the three dashboard panels to a new directory and return the summary metrics."""
    store = Snapshot(spark, data_dir).working_store(read_only=CORE_TABLES)
    return refresh_dashboard(store, as_of, hours).deliver(
        new_scratch_path(spark, "dashboard")
    )


def dashboard_views_job(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    hours: int = 24,
) -> DataFrame:
    """Write a day's chart series, timeline, listing and cards, and return their union."""
    store = Snapshot(spark, data_dir).working_store(read_only=CORE_TABLES)
    views = refresh_dashboard(store, as_of, hours).deliver_views(
        new_scratch_path(spark, "views")
    )
    return dashboard.union_dashboard_views(views)


def overview_by_range(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute the summary metrics for all five selectable time ranges."""
    snapshot = Snapshot(spark, data_dir)
    return dashboard.compute_overview_by_range(
        snapshot.metrics, snapshot.anomalies, as_of
    )


def recent_metrics(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the last hour of minute metrics, newest first."""
    return dashboard.get_recent_metrics(Snapshot(spark, data_dir).metrics, as_of).drop(
        "id"
    )


def recent_anomalies(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the anomalies detected in the last 24 hours, newest first."""
    return dashboard.get_recent_anomalies(Snapshot(spark, data_dir).anomalies, as_of)


def incident_feed(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the last 24 hours of summaries with anomaly severity and type, newest first."""
    snapshot = Snapshot(spark, data_dir)
    return dashboard.incident_feed(snapshot.summaries, snapshot.anomalies, as_of)


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the stored minute metrics into the four chart series."""
    return dashboard.build_metric_series(Snapshot(spark, data_dir).metrics)


def anomaly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one chart point per anomaly, sized and coloured by severity."""
    return dashboard.build_anomaly_timeline(Snapshot(spark, data_dir).anomalies)


def anomaly_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the anomalies for display in a table."""
    return dashboard.build_anomaly_listing(Snapshot(spark, data_dir).anomalies)


def incident_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a display card for each summary that has a matching anomaly."""
    snapshot = Snapshot(spark, data_dir)
    return dashboard.build_incident_cards(
        dashboard.incidents(snapshot.summaries, snapshot.anomalies)
    )


def error_rate_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's mean error rate over all stored minute metrics."""
    return dashboard.compute_error_rate_by_service(Snapshot(spark, data_dir).metrics)


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest metric rows as a data freshness check."""
    return dashboard.get_latest_metrics(Snapshot(spark, data_dir).metrics)


def latest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently detected anomalies."""
    return dashboard.get_latest_anomalies(Snapshot(spark, data_dir).anomalies)


def preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary rows from each core table to check it is readable and non-empty."""
    snapshot = Snapshot(spark, data_dir)
    return dashboard.build_table_preview(
        {spec.name: snapshot.read(spec) for spec in CORE_TABLES}
    )
