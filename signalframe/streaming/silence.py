"""Alerts for services that have stopped reporting.

Timeouts cannot rely on a watermark, because it stops advancing when all services stop reporting.
State is instead stored in the ``last_reports`` table, which any scheduled run can compare with
the current time.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct
from pyspark.sql.streaming import StreamingQuery

from signalframe.functions.time import timestamp_literal, seconds_between, utc_now
from signalframe.lineage import checkpoint, checkpoint_and_aggregate
from signalframe.operators.joins import union_all
from signalframe.operators.timeline import with_previous_value
from signalframe.schemas import WINDOW_COLUMNS
from signalframe.side_tables import IGNORED_REPORTS, LAST_REPORTS, SILENCE_ALERTS
from signalframe.sources.store import Store
from signalframe.streaming.running import Clock, start

SILENCE_INTERVAL = timedelta(seconds=30)
SILENCE_THRESHOLD = timedelta(minutes=2)


def start_silence_alerts(
    metrics: DataFrame,
    store: Store,
    checkpoint_dir: str,
    trigger_interval: timedelta | None = SILENCE_INTERVAL,
    threshold: timedelta = SILENCE_THRESHOLD,
    clock: Clock = utc_now,
) -> StreamingQuery:
    """Run ``check_silence`` on each micro-batch of a time-ordered stream of per-minute metrics."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        check_silence(store, clock(), batch_df, threshold)

    return start(
        metrics.writeStream.foreachBatch(process_batch),
        checkpoint_dir,
        trigger_interval,
    )


def check_silence(
    store: Store,
    as_of: datetime,
    metrics: DataFrame | None = None,
    threshold: timedelta = SILENCE_THRESHOLD,
) -> None:
    """Open alerts for services silent beyond ``threshold``; close them when ``metrics`` resume.

    Metrics no newer than their service's last report do not affect alerts, so replays are
    idempotent. Late metrics are written to ``ignored_reports``.
    """
    with store.locked(IGNORED_REPORTS, LAST_REPORTS, SILENCE_ALERTS):
        last_reports = store.table(LAST_REPORTS)
        reports = last_reports.read()
        if metrics is not None:
            reports = reports.unionByName(_filter_new_reports(store, metrics, reports))
        gaps = checkpoint(_find_silence_gaps(reports, as_of, threshold))
        is_open = col("silent_until").isNull()
        # Write the alerts first: once last_reports is updated, a replayed batch is ignored.
        store.table(SILENCE_ALERTS).upsert(
            gaps.filter(col("is_alerted") & ~(is_open & col("was_alerted")))
        )
        last_reports.load(
            gaps.filter(is_open).withColumnRenamed("silent_from", "window_end")
        )


def silence_alerts(store: Store, as_of: datetime) -> DataFrame:
    """Return stored alerts with their duration in seconds, measuring open ones up to ``as_of``."""
    alerts = store.table(SILENCE_ALERTS).read()
    return alerts.withColumn("silent_seconds", _silent_seconds(as_of).cast("bigint"))


def _filter_new_reports(
    store: Store, metrics: DataFrame, last_reports: DataFrame
) -> DataFrame:
    """Return reports newer than their service's last; write late ones to ``ignored_reports``."""
    window_start = col("window_start")
    last_start = col("known_start")
    high_water_marks = last_reports.select("service", window_start.alias("known_start"))
    joined = metrics.select(*WINDOW_COLUMNS).join(high_water_marks, "service", "left")
    incoming, late_count = checkpoint_and_aggregate(
        joined, count_if(window_start < last_start)
    )
    if late_count:
        store.table(IGNORED_REPORTS).append_missing(
            incoming.filter(window_start < last_start).distinct()
        )
    new_reports = incoming.filter(last_start.isNull() | (window_start > last_start))
    return new_reports.select(*WINDOW_COLUMNS, lit(False).alias("is_alerted"))


def _find_silence_gaps(
    reports: DataFrame, as_of: datetime, threshold: timedelta
) -> DataFrame:
    """Return reporting gaps that need an alert, plus the open gap after each last report."""
    report = struct(
        "window_start",
        col("window_end").alias("silent_from"),
        col("is_alerted").alias("was_alerted"),
    )
    timeline = reports.select("service", "window_start", report.alias("report"))
    gaps = with_previous_value(timeline, "report", "before").select(
        "service", "before.*", col("window_start").alias("silent_until")
    )
    latest = timeline.groupBy("service").agg(F.max("report").alias("report"))
    needs_alert = col("was_alerted") | (
        _silent_seconds(as_of) > threshold.total_seconds()
    )
    return (
        union_all([gaps, latest.select("service", "report.*")])
        .withColumn("is_alerted", needs_alert)
        .filter(col("is_alerted") | col("silent_until").isNull())
    )


def _silent_seconds(as_of: datetime) -> Column:
    return seconds_between(
        "silent_from", coalesce("silent_until", timestamp_literal(as_of))
    )
