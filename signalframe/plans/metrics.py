"""Plans that aggregate, upsert, reconcile and roll up metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from signalframe.jobs import metrics as jobs
from signalframe.operators import metrics, traffic
from signalframe.plans.defaults import MERGE_TIME
from signalframe.schemas import MEASURES, METRICS, WINDOW_COLUMNS
from signalframe.sources.snapshot import Snapshot


def minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, errors and latency per service and minute from the archived requests."""
    return metrics.aggregate_minute_metrics(Snapshot(spark, data_dir).events)


def upsert_metrics(
    spark: SparkSession, data_dir: str, *, as_of: datetime = MERGE_TIME
) -> DataFrame:
    """Upsert pending updates and return the metrics table. ``prior_id`` is null for new rows."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store(copy=[METRICS])
    is_existing = col("id") <= store.metrics.last_id()
    jobs.merge_updates(store, snapshot.updates, as_of)
    return (
        store.metrics.read()
        .withColumn("prior_id", when(is_existing, col("id")))
        .drop("id")
    )


def backfill_metrics(
    spark: SparkSession, data_dir: str, *, as_of: datetime = MERGE_TIME
) -> DataFrame:
    """Backfill the metrics table from the archived requests and return each row with its origin."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store(copy=[METRICS])
    backfilled = jobs.backfill_metrics(store, snapshot.events, as_of)
    return backfilled.select(*WINDOW_COLUMNS, *MEASURES, "origin")


def reconcile_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether stored counts match, differ or are missing for each archived minute."""
    snapshot = Snapshot(spark, data_dir)
    return metrics.reconcile_metrics(snapshot.events, snapshot.metrics)


def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored per-minute metrics by hour, for long dashboard time ranges."""
    return metrics.aggregate_hourly_metrics(Snapshot(spark, data_dir).metrics)


def top_failing_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three endpoints with the most errors per service and hour."""
    return traffic.get_top_failing_endpoints(Snapshot(spark, data_dir).events)


def latency_percentile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency percentiles at three rollup levels.

    Uses the request events because per-minute percentiles cannot be averaged.
    """
    return traffic.roll_up_latency_percentiles(Snapshot(spark, data_dir).events)


def endpoint_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct endpoints per service, to assess the cost of per-endpoint metrics."""
    return traffic.estimate_endpoint_cardinality(Snapshot(spark, data_dir).events)
