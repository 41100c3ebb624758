"""Evaluation of detectors against operator-confirmed faults."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    when,
    zeroifnull,
)

from signalframe.functions.time import (
    MICROSECOND,
    MINUTE,
    SECOND,
    floor_seconds,
    seconds_between,
    shift_time,
)
from signalframe.lineage import checkpoint_and_aggregate
from signalframe.operators.baselines import add_rolling_baselines
from signalframe.operators.episodes import (
    explode_episode_minutes,
    join_fault_intervals,
    label_minutes,
)
from signalframe.operators.events import is_error
from signalframe.operators.joins import broadcast_if_small, union_all
from signalframe.operators.ranges import (
    BLOCK_KEY,
    explode_covering_blocks,
    explode_enclosing_blocks,
)
from signalframe.operators.rules import evaluate_rules
from signalframe.schemas import ERROR_SURGE
from signalframe.settings import DEFAULT_RULES, Rules

DETECTION_TARGET = MINUTE

# Sentinel end time for open episodes, in microseconds since the Unix epoch.
_END_OF_TIME = 2**62

# Aggregate functions for rolling up per-interval statistics.
_TOTAL_AGGREGATIONS = {
    **dict.fromkeys(
        ("requests", "errors", "timed", "total_latency", "endpoints"), F.sum
    ),
    "max_latency": F.max,
}


def compute_rule_accuracy(
    metrics: DataFrame,
    slas: DataFrame,
    episodes: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score each rule's per-minute predictions against faults of the same type, per service."""
    labelled = label_minutes(add_rolling_baselines(metrics, rules), episodes, metrics)
    is_error_rule = col("anomaly_type") == ERROR_SURGE
    is_faulty = when(is_error_rule, col("in_surge")).otherwise(col("in_spike"))
    return (
        evaluate_rules(labelled, slas, rules)
        .groupBy("service", "anomaly_type")
        .agg(*_classification_metrics(col("fired"), is_faulty))
    )


def build_detector_scorecard(
    predictions: DataFrame, alarm_cols: Mapping[str, str]
) -> DataFrame:
    """Compute precision, recall and F1 against ``is_faulty`` for each detector's alarm column."""
    detector_alarms = predictions.select("is_faulty", *alarm_cols.values()).toDF(
        "is_faulty", *alarm_cols
    )
    f1_numerator = 2 * col("hits")
    f1_score = try_divide(
        f1_numerator, f1_numerator + col("false_alarms") + col("misses")
    )
    return (
        detector_alarms.unpivot("is_faulty", list(alarm_cols), "detector", "alarm")
        .groupBy("detector")
        .agg(*_classification_metrics(col("alarm"), col("is_faulty")))
        .withColumn("f1_score", f1_score)
    )


def _classification_metrics(alarm: Column, is_faulty: Column) -> list[Column]:
    true_positives = count_if(alarm & is_faulty)
    return [
        true_positives.alias("hits"),
        count_if(alarm & ~is_faulty).alias("false_alarms"),
        count_if(~alarm & is_faulty).alias("misses"),
        count_if(~alarm & ~is_faulty).alias("quiet"),
        try_divide(true_positives, count_if(alarm)).alias("precision_rate"),
        try_divide(true_positives, count_if(is_faulty)).alias("recall_rate"),
    ]


def compute_detection_delay(episodes: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Count each episode's overlapping anomalies of the same type and the delay to the first one.

    Anomalies are pre-aggregated into blocks of minutes, so even a long episode joins to few rows.
    """
    minute = _epoch_minute("window_start")
    join_keys = ["service", "fault_type", *BLOCK_KEY]
    first_minute, last_minute = (
        bound or 0 for bound in anomalies.agg(F.min(minute), F.max(minute)).first()
    )
    max_span = last_minute - first_minute + 1
    detections = anomalies.withColumnRenamed("anomaly_type", "fault_type")
    block_totals = (
        explode_enclosing_blocks(detections, minute, max_span)
        .groupBy(*join_keys)
        .agg(count("*").alias("anomalies"), F.min("detected_at").alias("detected_at"))
    )
    start = greatest(_epoch_minute("started_at"), lit(first_minute))
    end = (
        least(_epoch_minute(shift_time("ended_at", -MICROSECOND)), lit(last_minute)) + 1
    )
    spans = episodes.withColumns({"start": start, "end": end})
    detected_episodes = (
        explode_covering_blocks(spans, col("start"), col("end"), max_span)
        .join(block_totals, join_keys)
        .groupBy("episode_id")
        .agg(
            F.sum("anomalies").alias("anomalies"),
            F.min("detected_at").alias("first_detected_at"),
        )
    )
    delay = seconds_between("started_at", "first_detected_at")
    return episodes.join(detected_episodes, "episode_id", "left").select(
        "episode_id",
        zeroifnull("anomalies").alias("anomaly_count"),
        "first_detected_at",
        delay.alias("delay_seconds"),
        coalesce(delay <= DETECTION_TARGET.total_seconds(), lit(False)).alias(
            "within_target"
        ),
    )


def _epoch_minute(time_col: Column | str) -> Column:
    return (floor_seconds(time_col, MINUTE) / (MINUTE // SECOND)).cast("bigint")


def compute_fault_impact(events: DataFrame, episodes: DataFrame) -> DataFrame:
    """Compute request, error, endpoint and latency statistics for each episode with requests.

    Episode boundaries split a service's timeline into numbered intervals. Requests are aggregated
    per interval and per block of intervals, so overlapping episodes share partial aggregates and
    each reads only a few. An endpoint is counted only where its previous use precedes the episode,
    which a running sum within each block computes for all episodes at once.
    """
    bounds, max_span = checkpoint_and_aggregate(
        _index_episode_bounds(episodes), F.max("stretch")
    )
    interval_index = col("stretch")
    spans = bounds.groupBy("episode_id", "service", "fault_type").agg(
        F.min(interval_index).alias("start"), F.max(interval_index).alias("end")
    )
    episode_blocks = explode_covering_blocks(
        spans, col("start"), col("end"), max_span or 0
    )
    partial_totals = (
        explode_enclosing_blocks(
            _aggregate_endpoint_usage(events, bounds), interval_index, max_span or 0
        )
        .groupBy("service", *BLOCK_KEY, "start")
        .agg(
            *[
                agg_func(name).alias(name)
                for name, agg_func in _TOTAL_AGGREGATIONS.items()
            ]
        )
    )
    running_window = Window.partitionBy("service", *BLOCK_KEY).orderBy("start")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_aggs = {
        name: agg_func(name).over(
            running_window if name == "endpoints" else unbounded_window
        )
        for name, agg_func in _TOTAL_AGGREGATIONS.items()
    }
    return (
        union_all([partial_totals, episode_blocks])
        .withColumns(block_aggs)
        .dropna(subset=["episode_id", "requests"])
        .groupBy("episode_id", "service", "fault_type")
        .agg(
            F.sum("requests").alias("request_count"),
            F.sum("errors").alias("error_count"),
            zeroifnull(F.sum("endpoints")).alias("endpoint_count"),
            try_divide(F.sum("total_latency"), F.sum("timed")).alias("avg_latency_ms"),
            F.max("max_latency").alias("max_latency_ms"),
        )
    )


def _index_episode_bounds(episodes: DataFrame) -> DataFrame:
    """Return each episode boundary with the index and coverage flag of the interval it starts."""
    end = coalesce("ended_at", timestamp_micros(lit(_END_OF_TIME)))
    bounds = array(
        struct(col("started_at").alias("time"), lit(1).alias("step")),
        struct(end.alias("time"), lit(-1).alias("step")),
    )
    boundary_window = Window.partitionBy("service").orderBy("time")
    return (
        episodes.filter(col("started_at") < end)
        .select("episode_id", "service", "fault_type", inline(bounds))
        .withColumns(
            {
                "stretch": dense_rank().over(boundary_window),
                "is_covered": F.sum("step").over(boundary_window) > 0,
                "next_time": lead("time").over(boundary_window),
            }
        )
    )


def _aggregate_endpoint_usage(events: DataFrame, bounds: DataFrame) -> DataFrame:
    """Aggregate requests per interval and endpoint.

    A row is the endpoint's first use in any covering episode beginning at index ``start`` or later.
    """
    covered_intervals = bounds.filter("is_covered AND time < next_time").selectExpr(
        "service", "stretch", "time AS started_at", "next_time AS ended_at"
    )
    interval_minutes = explode_episode_minutes(
        covered_intervals, events, "event_time"
    ).select(
        col("service").alias("stretch_service"),
        "stretch",
        "window_start",
        "since",
        "until",
    )
    endpoint_window = Window.partitionBy("service", "endpoint").orderBy("stretch")
    return (
        join_fault_intervals(events, broadcast_if_small(interval_minutes))
        .groupBy("service", "stretch", "endpoint")
        .agg(
            count("*").alias("requests"),
            count_if(is_error()).alias("errors"),
            count("latency_ms").alias("timed"),
            F.sum(col("latency_ms").cast("double")).alias("total_latency"),
            F.max("latency_ms").alias("max_latency"),
        )
        .withColumn("endpoints", col("endpoint").isNotNull().cast("int"))
        .withColumn("start", lag("stretch", default=0).over(endpoint_window) + 1)
    )
