"""Pipeline health and data freshness checks, overall and per service."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, count_if, sort_array

from signalframe.functions.time import timestamp_literal, is_recent, seconds_between
from signalframe.operators.joins import combine_single_rows

FRESHNESS_THRESHOLD = timedelta(minutes=5)
DETECTION_ACTIVITY_LOOKBACK = timedelta(minutes=10)


def active_services(metrics: DataFrame, as_of: datetime) -> DataFrame:
    """Return the distinct services that have a recent metric window."""
    recent = metrics.filter(is_recent("window_start", as_of, FRESHNESS_THRESHOLD))
    return recent.select("service").distinct()


def check_metrics_freshness(metrics: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with the count of recent metric rows and whether any exist."""
    recent = metrics.filter(is_recent("window_start", as_of, FRESHNESS_THRESHOLD))
    row_count = count("*")
    return recent.agg(
        row_count.alias("recent_metric_count"), (row_count > 0).alias("is_fresh")
    )


def count_recent_anomalies(anomalies: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with the count of recently detected anomalies. Zero is also healthy."""
    recent = anomalies.filter(
        is_recent("detected_at", as_of, DETECTION_ACTIVITY_LOOKBACK)
    )
    return recent.agg(count("*").alias("recent_anomaly_count"))


def count_table_rows(
    metrics: DataFrame, anomalies: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Return one row with the row count of each core table."""
    return combine_single_rows(
        metrics.agg(count("*").alias("metrics_count")),
        anomalies.agg(count("*").alias("anomalies_count")),
        summaries.agg(count("*").alias("summaries_count")),
    )


def build_health_report(
    metrics: DataFrame, anomalies: DataFrame, row_counts: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row with freshness, detection activity, table row counts and active services.

    ``row_counts`` is the output of ``count_table_rows``. ``metrics`` and ``anomalies`` only need
    to contain recent rows.
    """
    service_names = sort_array(collect_list("service")).alias("active_services")
    return combine_single_rows(
        check_metrics_freshness(metrics, as_of),
        count_recent_anomalies(anomalies, as_of),
        row_counts,
        active_services(metrics, as_of).agg(service_names),
    )


def check_service_freshness(metrics: DataFrame, as_of: datetime) -> DataFrame:
    """Report freshness per service, so that an active service cannot mask a stale one."""
    last_window_start = F.max("window_start")
    recent_count = count_if(is_recent("window_start", as_of, FRESHNESS_THRESHOLD))
    return metrics.groupBy("service").agg(
        last_window_start.alias("last_window_start"),
        seconds_between(last_window_start, timestamp_literal(as_of))
        .cast("bigint")
        .alias("age_seconds"),
        recent_count.alias("recent_windows"),
        (recent_count > 0).alias("is_active"),
    )
