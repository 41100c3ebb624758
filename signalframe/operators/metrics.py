"""Aggregate, deduplicate, reconcile and roll up per-service minute metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    max_by,
    nullifzero,
    percentile_approx,
    when,
    window,
)

from signalframe.functions.time import HOUR, floor_time
from signalframe.operators.events import is_error
from signalframe.schemas import MEASURES, PERCENTILES, WINDOW_KEY

# The relative rank error is at most 1 / accuracy. Results are exact below accuracy / 2 values.
PERCENTILE_ACCURACY = 10_000


def aggregate_minute_metrics(
    events: DataFrame, window_duration: str = "1 minute"
) -> DataFrame:
    """Aggregate batch or streaming events into traffic, errors and latency per service and minute.

    Events with a null timestamp or service are dropped; those with a null latency still count as
    requests. Percentiles are observed latencies, and a zero percentile is reported as null. All
    metrics are partially aggregated before the shuffle, so a high-traffic service shuffles only
    one bounded sketch per task and minute. Override ``window_duration`` for ad hoc analysis only;
    the store and the detection rules expect one-minute windows.
    """
    approx_percentiles = percentile_approx(
        "latency_ms", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    percentile_columns = [
        nullifzero(get("percentiles", index).cast("double")).alias(name)
        for index, name in enumerate(PERCENTILES)
    ]
    return (
        events.filter(col("service").isNotNull())
        .groupBy(window("event_time", window_duration), "service")
        .agg(
            count("*").alias("request_count"),
            count_if(is_error()).alias("error_count"),
            avg("latency_ms").alias("avg_latency_ms"),
            approx_percentiles.alias("percentiles"),
        )
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "service",
            "request_count",
            "error_count",
            (col("error_count") / col("request_count")).alias("error_rate"),
            "avg_latency_ms",
            *percentile_columns,
        )
    )


def is_storable() -> Column:
    """Check that a row has the non-null service and mean latency the metrics table requires."""
    return col("service").isNotNull() & col("avg_latency_ms").isNotNull()


def get_latest_revisions(updates: DataFrame) -> DataFrame:
    """Return the revision with the highest ``batch_id`` for each window."""
    latest_values = [
        max_by(name, "batch_id").alias(name) for name in ("window_end", *MEASURES)
    ]
    return updates.groupBy(*WINDOW_KEY).agg(*latest_values)


def reconcile_metrics(events: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compare per-minute request and error counts from ``events`` with the stored metrics."""
    event_counts = aggregate_minute_metrics(events).select(
        *WINDOW_KEY,
        col("request_count").alias("event_requests"),
        col("error_count").alias("event_errors"),
    )
    stored_counts = metrics.select(
        *WINDOW_KEY,
        col("request_count").alias("stored_requests"),
        col("error_count").alias("stored_errors"),
    )
    requests_match = col("event_requests") == col("stored_requests")
    errors_match = col("event_errors") == col("stored_errors")
    verdict = (
        when(col("stored_requests").isNull(), "missing")
        .when(requests_match & errors_match, "equal")
        .otherwise("differs")
    )
    return event_counts.join(stored_counts, list(WINDOW_KEY), "left").withColumn(
        "verdict", verdict
    )


def aggregate_hourly_metrics(metrics: DataFrame) -> DataFrame:
    """Roll up minutes with traffic to UTC hours, weighting each minute by its request count."""
    total_requests = F.sum("request_count")
    total_latency = F.sum(col("avg_latency_ms") * col("request_count"))
    return (
        metrics.filter(col("request_count") > 0)
        .groupBy(floor_time("window_start", HOUR).alias("hour_start"), "service")
        .agg(
            count("*").alias("minute_count"),
            total_requests.alias("request_count"),
            F.sum("error_count").alias("error_count"),
            (F.sum("error_count") / total_requests).alias("error_rate"),
            (total_latency / total_requests).alias("avg_latency_ms"),
            F.max("p99_latency_ms").alias("worst_p99_ms"),
        )
    )
