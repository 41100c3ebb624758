"""Interval joins between confirmed fault episodes and the minutes and requests they cover.

A range join on service and time would compare each request with every episode of its service.
Episodes are split into one-minute buckets instead, which makes every match an equi-join on service
and minute and distributes a high-traffic service across many tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from signalframe.functions.time import (
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    floor_seconds,
    floor_time,
    shift_time,
)
from signalframe.operators.joins import broadcast_if_small, join_on_skewed_key
from signalframe.schemas import ERROR_SURGE, LATENCY_SPIKE, WINDOW_KEY

# Longer episodes, and open ones, are expanded only into the minutes that have data.
SHORT_EPISODE_THRESHOLD = 2 * HOUR

FAULT_FLAGS = {"in_spike": LATENCY_SPIKE, "in_surge": ERROR_SURGE}


def explode_episode_minutes(
    episodes: DataFrame, observed: DataFrame, time_col: str
) -> DataFrame:
    """Explode each episode into one row per overlapping minute, with overlap ``[since, until)``.

    Every such minute in which ``observed`` has a row for the service, based on ``time_col``, is
    included; other minutes may be omitted.
    """
    started_at = col("started_at")
    ended_at = col("ended_at")
    window_start = col("window_start")
    window_end = shift_time("window_start", MINUTE)
    is_long = ended_at.isNull() | (
        ended_at > shift_time(started_at, SHORT_EPISODE_THRESHOLD)
    )

    first_bucket = floor_seconds(started_at, MINUTE)
    last_bucket = floor_seconds(shift_time(ended_at, -MICROSECOND), MINUTE)
    buckets = when(
        first_bucket <= last_bucket,
        sequence(first_bucket, last_bucket, lit(MINUTE // SECOND)),
    )
    episode_minutes = (
        episodes.filter(~is_long)
        .withColumn("window_start", explode(buckets))
        .withColumn("window_start", timestamp_seconds(window_start))
    )
    # Open episodes are usually recent, so this lower bound lets the scan skip most of the history.
    (earliest_long_start,) = episodes.filter(is_long).agg(F.min(first_bucket)).first()
    if earliest_long_start is not None:
        observed_minutes = (
            observed.filter(
                col(time_col) >= timestamp_seconds(lit(earliest_long_start))
            )
            .select("service", floor_time(time_col, MINUTE).alias("window_start"))
            .distinct()
        )
        candidates = join_on_skewed_key(
            observed_minutes, episodes.filter(is_long), ["service"], "window_start"
        )
        overlaps = (started_at < window_end) & (
            ended_at.isNull() | (ended_at > window_start)
        )
        episode_minutes = episode_minutes.unionByName(candidates.filter(overlaps))
    return episode_minutes.withColumns(
        {
            "since": greatest(started_at, window_start),
            "until": least(ended_at, window_end),
        }
    )


def label_minutes(
    metrics: DataFrame, episodes: DataFrame, source_metrics: DataFrame
) -> DataFrame:
    """Add ``is_faulty``, ``in_spike`` and ``in_surge`` flags for the episodes overlapping each row.

    ``source_metrics`` is the table that ``metrics`` was derived from. It is read instead where only
    the keys are needed, to avoid computing ``metrics`` twice.
    """
    flags = {
        name: bool_or(col("fault_type") == fault_type)
        for name, fault_type in FAULT_FLAGS.items()
    }
    flags["is_faulty"] = lit(True)
    labels = (
        explode_episode_minutes(
            _drop_nested_episodes(episodes), source_metrics, "window_start"
        )
        .groupBy(*WINDOW_KEY)
        .agg(*[flag.alias(name) for name, flag in flags.items()])
    )
    labelled = metrics.join(broadcast_if_small(labels), list(WINDOW_KEY), "left")
    return labelled.fillna(False, list(flags))


def get_covered_intervals(episodes: DataFrame, events: DataFrame) -> DataFrame:
    """Return the fault intervals that may contain events, without distinguishing episodes."""
    return build_fault_intervals(
        explode_episode_minutes(_drop_nested_episodes(episodes), events, "event_time")
    )


def build_fault_intervals(episode_minutes: DataFrame) -> DataFrame:
    """Flatten ``explode_episode_minutes`` output into disjoint intervals ``[since, until)``.

    The set of active episodes is constant within an interval, so a request matches at most one
    interval however many episodes cover it. The result is materialized and marked for broadcast if
    small, ready for ``join_fault_intervals``.
    """
    bounds = array(
        struct(col("since"), lit(1).alias("step")),
        struct(col("until").alias("since"), lit(-1).alias("step")),
    )
    deltas_by_type = [
        F.sum(when(col("fault_type") == fault_type, col("step")).otherwise(0)).alias(
            name
        )
        for name, fault_type in FAULT_FLAGS.items()
    ]
    boundary_window = Window.partitionBy(*WINDOW_KEY).orderBy("since")
    active_flags = {
        name: F.sum(name).over(boundary_window) > 0
        for name in ("is_faulty", *FAULT_FLAGS)
    }
    return broadcast_if_small(
        episode_minutes.filter(col("since") < col("until"))
        .select(*WINDOW_KEY, "fault_type", inline(bounds))
        .groupBy(*WINDOW_KEY, "since")
        .agg(F.sum("step").alias("is_faulty"), *deltas_by_type)
        .withColumns({**active_flags, "until": lead("since").over(boundary_window)})
        .filter("is_faulty")
        .select(
            col("service").alias("stretch_service"),
            "window_start",
            "since",
            "until",
            *FAULT_FLAGS,
        )
    )


def join_fault_intervals(
    events: DataFrame, intervals: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each event to the interval from ``build_fault_intervals`` that contains it."""
    event_time = col("event_time")
    join_conditions = [
        col("service") == col("stretch_service"),
        floor_time(event_time, MINUTE) == col("window_start"),
        event_time >= col("since"),
        event_time < col("until"),
    ]
    return events.join(intervals, join_conditions, how).drop("stretch_service")


def _drop_nested_episodes(episodes: DataFrame) -> DataFrame:
    """Keep the earliest episode per service, type and end time (or null), as it covers the rest."""
    return episodes.groupBy("service", "fault_type", "ended_at").agg(
        F.min("started_at").alias("started_at")
    )
