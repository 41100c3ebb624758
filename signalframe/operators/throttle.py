"""Throttle notifications to at most one anomaly per service and type in any quiet period.

Each notification depends on the previous one, so a sequential scan would put all of a service's
anomalies in a single task. Two techniques avoid this. First, an anomaly after a gap of at least the
quiet period is always notified, so detections can be sessionized into independent bursts. Second,
notifications within a burst are selected by pointer doubling, which needs a number of joins
logarithmic in the burst's duration.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    min_by,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from signalframe.functions.time import MICROSECOND, SECOND
from signalframe.lineage import checkpoint, write_and_aggregate
from signalframe.operators.joins import union_all

CHANNEL_KEY = ("service", "anomaly_type")

_BURST_KEY = (*CHANNEL_KEY, "burst")


def throttle(anomalies: DataFrame, quiet_period: timedelta) -> DataFrame:
    """Select each channel's first anomaly, then each at least ``quiet_period`` after the last kept.

    ``anomalies`` must have ``anomaly_id``, the ``CHANNEL_KEY`` columns, ``severity``, a non-null
    ``detected_at`` and ``weight``, the number of anomalies the row represents. Ties are broken by
    lowest id. The result includes the number of anomalies suppressed before each notification and,
    for a channel's last notification only, the number suppressed after it.
    """
    quiet_micros = quiet_period // MICROSECOND
    detections = checkpoint(_sessionize_detections(anomalies, quiet_micros))
    return _count_suppressed(
        detections, _select_notification_times(detections, quiet_micros), quiet_micros
    )


def _start_of(time_col: str, bucket_size: int) -> Column:
    return col(time_col) - pmod(time_col, lit(bucket_size))


def _sessionize_detections(anomalies: DataFrame, quiet_micros: int) -> DataFrame:
    """Return one row per channel and detection ``time`` (microseconds), with its burst start.

    Times are bucketed into slots one quiet period long. A gap that ends a burst cannot fit inside
    a slot, so burst boundaries depend only on each slot's first and last times.
    """
    detections = (
        anomalies.groupBy(*CHANNEL_KEY, unix_micros("detected_at").alias("time"))
        .agg(
            F.min("anomaly_id").alias("anomaly_id"),
            min_by("severity", "anomaly_id").alias("severity"),
            F.sum("weight").alias("weight"),
        )
        .withColumn("slot", _start_of("time", quiet_micros))
    )
    slot_window = Window.partitionBy(*CHANNEL_KEY).orderBy("slot")
    continues_burst = col("first") - lag("last").over(slot_window) < quiet_micros
    slots = (
        detections.groupBy(*CHANNEL_KEY, "slot")
        .agg(F.min("time").alias("first"), F.max("time").alias("last"))
        .withColumn("burst", when(continues_burst, None).otherwise(col("first")))
        .withColumn("burst", F.max("burst").over(slot_window))
    )
    return detections.join(slots.select(*_BURST_KEY, "slot"), [*CHANNEL_KEY, "slot"])


def _select_notification_times(detections: DataFrame, quiet_micros: int) -> DataFrame:
    """Select the notification times in each burst by pointer doubling.

    Given the first n notifications and pointers that jump n ahead, one iteration finds the next n.
    """
    is_chosen = col("is_chosen")
    detection_key = [*_BURST_KEY, "time"]
    pointers = _find_next_allowed_times(detections, quiet_micros).withColumn(
        "is_chosen", col("time") == col("burst")
    )
    while True:
        pointers, pending_count = write_and_aggregate(
            pointers, count(when(is_chosen, col("next")))
        )
        if not pending_count:
            return pointers.filter(is_chosen)
        successors = (
            pointers.filter(is_chosen)
            .select(*_BURST_KEY, "next", is_chosen)
            .toDF(*detection_key, "is_next")
        )
        second_hops = pointers.select(*detection_key, "next").toDF(
            *_BURST_KEY, "next", "after_next"
        )
        pointers = (
            pointers.join(successors, detection_key, "left")
            .join(second_hops, [*_BURST_KEY, "next"], "left")
            .select(
                *detection_key, "after_next", is_chosen | col("is_next").isNotNull()
            )
            .toDF(*detection_key, "next", "is_chosen")
        )


def _find_next_allowed_times(detections: DataFrame, quiet_micros: int) -> DataFrame:
    """For each ``time``, find the ``next`` detection in its burst at least a quiet period later.

    Search within the one-second bucket where the quiet period ends, then fall back to the earliest
    detection in any later bucket.
    """
    time = col("time")
    markers = union_all(
        [
            detections.select(*_BURST_KEY, time.alias("position"), time.alias("next")),
            detections.select(
                *_BURST_KEY, (time + quiet_micros).alias("position"), time
            ),
        ]
    ).withColumn("second", _start_of("position", SECOND // MICROSECOND))
    descending_window = Window.partitionBy(*_BURST_KEY).orderBy(desc("second"))
    later_seconds_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    fallbacks = (
        markers.groupBy(*_BURST_KEY, "second")
        .agg(F.min("next").alias("first"))
        .select(
            *_BURST_KEY,
            "second",
            F.min("first").over(later_seconds_window).alias("fallback"),
        )
    )
    same_second_window = Window.partitionBy(*_BURST_KEY, "second").orderBy(
        desc("position")
    )
    next_time = coalesce(F.min("next").over(same_second_window), "fallback")
    return (
        markers.join(fallbacks, [*_BURST_KEY, "second"])
        .select(*_BURST_KEY, time, next_time.alias("next"))
        .dropna(subset="time")
    )


def _count_suppressed(
    detections: DataFrame, notifications: DataFrame, quiet_micros: int
) -> DataFrame:
    """Count suppressed anomalies from the gaps between notifications' positions in their channel.

    A slot contains at most one notification, so per-slot sums are enough to compute the positions.
    """
    time = col("time")
    notification_time = col("choice")
    notification_slots = notifications.select(
        *CHANNEL_KEY,
        _start_of("time", quiet_micros).alias("slot"),
        time.alias("choice"),
    )
    slots = (
        detections.join(notification_slots, [*CHANNEL_KEY, "slot"], "left")
        .groupBy(*CHANNEL_KEY, "slot", "choice")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(when(time >= notification_time, col("weight"))).alias("from_choice"),
            F.max(when(time == notification_time, col("anomaly_id"))).alias(
                "anomaly_id"
            ),
            F.max(when(time == notification_time, col("severity"))).alias("severity"),
        )
    )
    channel_window = Window.partitionBy(*CHANNEL_KEY)
    slot_window = channel_window.orderBy("slot")
    position = col("number")
    is_last = lead(position).over(slot_window).isNull()
    return (
        slots.withColumn(
            "number", F.sum("weight").over(slot_window) - col("from_choice") + 1
        )
        .withColumn("total", F.sum("weight").over(channel_window))
        .filter(notification_time.isNotNull())
        .select(
            "anomaly_id",
            *CHANNEL_KEY,
            "severity",
            timestamp_micros(notification_time).alias("detected_at"),
            (position - lag(position, default=0).over(slot_window) - 1).alias(
                "suppressed_before"
            ),
            when(is_last, col("total") - position).alias("suppressed_after"),
        )
    )
