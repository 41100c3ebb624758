"""Aggregations over raw request events that cannot be derived from minute metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from signalframe.functions.time import HOUR, floor_time
from signalframe.operators.events import is_error
from signalframe.schemas import PERCENTILES

# A latency sketch of this size is exact up to 2,000 values, with about 0.15% rank error above that.
LATENCY_SKETCH_SIZE = 2_000

# A distinct-count sketch retains 2 ** 13 hashes: exact up to that count, about 1% error above it.
CARDINALITY_SKETCH_BITS = 13


def get_top_failing_endpoints(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the endpoints with the most errors per service and UTC hour, breaking ties by name."""
    rank_window = Window.partitionBy("service", "hour_start").orderBy(
        desc("error_count"), "endpoint"
    )
    return (
        _get_valid_events_with_hour(events, "endpoint")
        .groupBy("service", "hour_start", "endpoint")
        .agg(
            count("*").alias("request_count"),
            count_if(is_error()).alias("error_count"),
            avg("latency_ms").alias("avg_latency_ms"),
        )
        .filter(col("error_count") > 0)
        .select(
            "service",
            "hour_start",
            row_number().over(rank_window).alias("error_rank"),
            "endpoint",
            "request_count",
            "error_count",
            (col("error_count") / col("request_count")).alias("error_rate"),
            "avg_latency_ms",
        )
        .filter(col("error_rank") <= top_n)
    )


def roll_up_latency_percentiles(events: DataFrame) -> DataFrame:
    """Approximate latency percentiles per service and hour, per service, and for the fleet.

    Each request is added to one hourly KLL sketch. Higher rollup levels merge those sketches.
    """
    sketch = kll_sketch_agg_bigint("latency_ms", LATENCY_SKETCH_SIZE)
    grain = (
        when(col("service").isNull(), "fleet")
        .when(col("hour_start").isNull(), "service")
        .otherwise("service_hour")
    )
    percentiles = [
        kll_sketch_get_quantile_bigint("sketch", lit(quantile))
        .cast("double")
        .alias(name)
        for name, quantile in PERCENTILES.items()
    ]
    return (
        _get_valid_events_with_hour(events, "latency_ms")
        .groupBy("service", "hour_start")
        .agg(count("*").alias("latency_count"), sketch.alias("sketch"))
        .rollup("service", "hour_start")
        .agg(
            F.sum("latency_count").alias("latency_count"),
            kll_merge_agg_bigint("sketch", LATENCY_SKETCH_SIZE).alias("sketch"),
        )
        .select(
            grain.alias("grain"), "service", "hour_start", "latency_count", *percentiles
        )
    )


def estimate_endpoint_cardinality(events: DataFrame) -> DataFrame:
    """Estimate each service's distinct endpoints per UTC hour and over all hours.

    Hourly theta sketches are merged per service, so the requests are scanned only once. A theta
    sketch retains the smallest hashes, so it is unaffected by duplicates or row order.
    """
    # Hash the endpoint first, because the sketch ignores empty strings.
    sketch = theta_sketch_agg(xxhash64("endpoint"), CARDINALITY_SKETCH_BITS)
    service_window = Window.partitionBy("service")
    service_sketch = theta_union_agg("sketch", CARDINALITY_SKETCH_BITS).over(
        service_window
    )
    return (
        _get_valid_events_with_hour(events, "endpoint")
        .groupBy("service", "hour_start")
        .agg(count("*").alias("request_count"), sketch.alias("sketch"))
        .withColumn("hour_endpoints", theta_sketch_estimate("sketch"))
        .withColumn("service_endpoints", theta_sketch_estimate(service_sketch))
        .drop("sketch")
    )


def _get_valid_events_with_hour(events: DataFrame, required_col: str) -> DataFrame:
    """Keep events with a non-null time, service and ``required_col``, and add ``hour_start``."""
    has_time_and_service = col("event_time").isNotNull() & col("service").isNotNull()
    valid_events = events.filter(has_time_and_service & col(required_col).isNotNull())
    return valid_events.withColumn("hour_start", floor_time("event_time", HOUR))
