"""Plans that run the streaming jobs on a replay of the snapshot.

When the replay has several deliveries (input batches), the job stops after each one and restarts
from its checkpoint for the next, simulating scheduled runs.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from signalframe.functions.time import timestamp_literal
from signalframe.jobs.end_to_end import (
    events_to_incidents,
    get_anomalies_with_summaries,
)
from signalframe.plans.defaults import (
    CONSUMER_STOP_TIME,
    DELIVERY_CUTOFFS,
    FIRST_CHECK_TIME,
    MERGE_TIME,
    SNAPSHOT_TIME,
    get_configured_model,
    build_offline_policy,
    stream_settings,
)
from signalframe.schemas import (
    ANOMALIES,
    CORE_TABLES,
    FINDING_COLUMNS,
    FINDING_KEY,
    MESSAGES,
    METRICS,
    PERCENTILES,
    SUMMARIES,
    UPDATES,
    WINDOW_COLUMNS,
    WINDOW_KEY,
)
from signalframe.settings import BACKLOG_POLICY
from signalframe.side_tables import DISTINCT_METRICS, FIRST_FINDINGS, NARRATIONS, OUTBOX
from signalframe.sources.models import RecordedModel
from signalframe.sources.replay import Replay
from signalframe.sources.snapshot import Snapshot
from signalframe.streaming.detection import start_detection, start_revision_detection
from signalframe.streaming.feed import read_incident_feed, start_incident_feed
from signalframe.streaming.ingestion import (
    start_distinct_metrics,
    start_ingestion,
    start_window_updates,
)
from signalframe.streaming.live import Cadence, start_live_services
from signalframe.streaming.narration import (
    CHECK_INTERVAL,
    start_narration,
    start_timed_narration,
)
from signalframe.streaming.notifications import start_notifications
from signalframe.streaming.running import (
    AVAILABLE_NOW,
    ManualClock,
    stopping,
    await_queries,
)
from signalframe.streaming.silence import silence_alerts, start_silence_alerts

NUM_DELIVERIES = 3
NUM_TOPIC_PARTITIONS = 4

# Replay data is available immediately, so all three services use a short trigger interval.
REPLAY_CADENCE = Cadence(*[timedelta(milliseconds=200)] * 3)

_INCIDENT_COLUMNS = (
    *WINDOW_COLUMNS,
    "anomaly_type",
    "severity",
    "metric_value",
    "threshold_value",
    "summary",
)


def stream_metrics_job(
    spark: SparkSession, data_dir: str, *, as_of: datetime = MERGE_TIME
) -> DataFrame:
    """Ingest the topic's backlog and return the updated metrics table."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store(copy=[METRICS])
    messages = snapshot.stream(MESSAGES)
    checkpoint_dir = store.path("checkpoint")
    with stream_settings(spark):
        await_queries(
            *start_ingestion(
                messages, store, checkpoint_dir, AVAILABLE_NOW, clock=ManualClock(as_of)
            )
        )
    return store.metrics.read().drop("id")


def stream_metrics_restart(
    spark: SparkSession, data_dir: str, *, stopped_at: datetime = CONSUMER_STOP_TIME
) -> DataFrame:
    """Run ingestion with one restart from its checkpoint and return the resulting metrics."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store()
    replay = Replay(
        snapshot.messages, "received_at", [stopped_at], NUM_TOPIC_PARTITIONS
    )
    checkpoint_dir = store.path("checkpoint")
    with stream_settings(spark):
        for _ in replay:
            await_queries(
                *start_ingestion(replay.stream(), store, checkpoint_dir, AVAILABLE_NOW)
            )
    return store.metrics.read().drop("id", *PERCENTILES, "created_at")


def stream_late_events(
    spark: SparkSession, data_dir: str, *, cuts: Sequence[datetime] = DELIVERY_CUTOFFS
) -> DataFrame:
    """Return the windows updated by each delivery. Late events only update open windows."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store()
    updates_table = store.table(UPDATES)
    checkpoint_dir = store.path("checkpoint")

    def append_updates(delivery_id: int, batch_df: DataFrame, _: int) -> None:
        updates_table.append_missing(batch_df.withColumn("batch_id", lit(delivery_id)))

    replay = Replay(snapshot.messages, "received_at", cuts, NUM_TOPIC_PARTITIONS)
    with stream_settings(spark):
        for delivery in replay:
            messages, write_batch = replay.stream(), partial(
                append_updates, delivery.number
            )
            await_queries(
                start_window_updates(
                    messages,
                    write_batch,
                    checkpoint_dir,
                    AVAILABLE_NOW,
                    percentiles=False,
                )
            )
    delivery_number = col("batch_id").cast("int").alias("delivery")
    return updates_table.read().select(
        delivery_number, *WINDOW_KEY, "request_count", "error_count", "avg_latency_ms"
    )


def stream_dedup_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    cuts: Sequence[datetime] = (CONSUMER_STOP_TIME,),
) -> DataFrame:
    """Compute per-minute metrics, deduplicating requests within and across deliveries."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store()
    replay = Replay(snapshot.messages, "received_at", cuts, NUM_TOPIC_PARTITIONS)
    checkpoint_dir = store.path("checkpoint")
    with stream_settings(spark):
        for _ in replay:
            await_queries(
                start_distinct_metrics(
                    replay.stream(), store, checkpoint_dir, AVAILABLE_NOW
                )
            )
    return store.table(DISTINCT_METRICS).read().drop("window_end")


def stream_detection(
    spark: SparkSession, data_dir: str, *, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Detect anomalies in a replay of the stored metrics, keeping baselines across deliveries."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store()
    replay = Replay.in_order(snapshot.metrics, "window_start", deliveries)
    checkpoint_dir = store.path("checkpoint")
    with stream_settings(spark):
        for _ in replay:
            await_queries(
                start_detection(
                    replay.stream(), store, snapshot.slas, checkpoint_dir, AVAILABLE_NOW
                )
            )
    return store.anomalies.read().select(*FINDING_COLUMNS)


def stream_first_findings(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = MERGE_TIME,
    deliveries: int = 2,
) -> DataFrame:
    """Return the first pending update that violates each rule, per window and service."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store(copy=[ANOMALIES], read_only=[METRICS])
    replay = Replay.in_order(snapshot.updates, "batch_id", deliveries)
    checkpoint_dir = store.path("checkpoint")
    clock = ManualClock(as_of)
    with stream_settings(spark):
        for _ in replay:
            await_queries(
                start_revision_detection(
                    replay.stream(),
                    store,
                    snapshot.slas,
                    checkpoint_dir,
                    AVAILABLE_NOW,
                    clock=clock,
                )
            )
    findings = store.table(FIRST_FINDINGS).read()
    return findings.select(
        *FINDING_KEY, "batch_id", "severity", "metric_value", "threshold_value"
    )


def stream_narration(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    deliveries: int = 2,
) -> DataFrame:
    """Narrate the last day's unsummarized anomalies and return attempt counts and responses."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store(copy=[SUMMARIES], read_only=[METRICS, ANOMALIES])
    model = RecordedModel(snapshot.replies)
    policy = build_offline_policy(spark, attempts=None)
    replay = Replay.in_order(snapshot.anomalies, "id", deliveries)
    checkpoint_dir = store.path("checkpoint")
    clock = ManualClock(as_of)
    with stream_settings(spark):
        for _ in replay:
            await_queries(
                start_narration(
                    replay.stream(),
                    store,
                    model,
                    checkpoint_dir,
                    AVAILABLE_NOW,
                    policy,
                    clock=clock,
                )
            )
    is_narrated = col("response").isNotNull().alias("is_narrated")
    narrations = store.table(NARRATIONS).read()
    return narrations.select(
        "anomaly_id", "attempts", is_narrated, "reply_id", "llm_model", "response"
    )


def timed_narration_job(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = FIRST_CHECK_TIME,
    checks: int = 6,
) -> DataFrame:
    """Run periodic narration checks starting at ``as_of``; return each attempted anomaly's status.

    The status is ``narrated``, ``pending``, or ``expired`` if the anomaly left the lookback window
    without a response.
    """
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store(copy=[SUMMARIES], read_only=[METRICS, ANOMALIES])
    model = RecordedModel(snapshot.replies, keeps_failing=True)
    policy = build_offline_policy(spark, 1)
    checkpoint_dir = store.path("checkpoint")
    clock = ManualClock(as_of)
    with stream_settings(spark):
        for check_index in range(checks):
            clock.now = as_of + check_index * CHECK_INTERVAL
            await_queries(
                start_timed_narration(
                    store, model, checkpoint_dir, AVAILABLE_NOW, policy, clock=clock
                )
            )
    is_narrated = col("response").isNotNull()
    called_at = col("called_at")
    status = when(is_narrated, "narrated").when(
        called_at == timestamp_literal(clock.now), "pending"
    )
    narrations = store.table(NARRATIONS).read()
    return narrations.select(
        "anomaly_id",
        "attempts",
        "first_called_at",
        when(is_narrated, called_at).alias("narrated_at"),
        "reply_id",
        status.otherwise("expired").alias("status"),
    )


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Return open and closed alerts for services that reported no metrics for over two minutes."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store()
    replay = Replay.in_order(
        snapshot.metrics.select(*WINDOW_COLUMNS), "window_start", deliveries
    )
    metrics_stream = replay.stream()
    checkpoint_dir = store.path("checkpoint")
    with stream_settings(spark):
        for delivery in replay:
            clock = ManualClock(min(delivery.end or as_of, as_of))
            await_queries(
                start_silence_alerts(
                    metrics_stream, store, checkpoint_dir, AVAILABLE_NOW, clock=clock
                )
            )
    return silence_alerts(store, as_of)


def stream_incident_feed(
    spark: SparkSession, data_dir: str, *, deliveries: int = 2
) -> DataFrame:
    """Build the incident feed with a stream-stream join of summaries and anomalies."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store()
    summaries = Replay.in_order(snapshot.summaries, "created_at", deliveries)
    anomalies = Replay.in_order(snapshot.anomalies, "detected_at", deliveries)
    streams = (summaries.stream(), anomalies.stream())
    checkpoint_dir = store.path("checkpoint")
    with stream_settings(spark):
        for _ in zip(summaries, anomalies, strict=True):
            await_queries(
                start_incident_feed(*streams, store, checkpoint_dir, AVAILABLE_NOW)
            )
    return read_incident_feed(store)


def stream_alert_notifications(
    spark: SparkSession, data_dir: str, *, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Return outbox notifications, throttled to one per service and anomaly type in ten minutes."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store()
    replay = Replay.in_order(snapshot.anomalies, "detected_at", deliveries)
    checkpoint_dir = store.path("checkpoint")
    with stream_settings(spark):
        for _ in replay:
            await_queries(
                start_notifications(
                    replay.stream(), store, checkpoint_dir, AVAILABLE_NOW
                )
            )
    return store.table(OUTBOX).read()


def events_to_incidents_job(
    spark: SparkSession, data_dir: str, *, as_of: datetime = MERGE_TIME
) -> DataFrame:
    """Run the end-to-end pipeline on an empty store and return anomalies with their summaries."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store()
    model, policy = get_configured_model(spark, BACKLOG_POLICY)
    with stream_settings(spark):
        incidents = events_to_incidents(
            snapshot.stream(MESSAGES), store, snapshot.slas, model, as_of, policy=policy
        )
    return incidents.select(*_INCIDENT_COLUMNS)


def live_services_run(
    spark: SparkSession,
    data_dir: str,
    *,
    cuts: Sequence[datetime] = (CONSUMER_STOP_TIME,),
    until: datetime = MERGE_TIME,
) -> DataFrame:
    """Run ingestion, detection and narration concurrently and return the new incidents.

    The queries run without restarts on a copy of the tables while the topic is replayed. The clock
    is held at each delivery's end time until all three have processed that delivery.
    """
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store(copy=CORE_TABLES)
    is_new = col("id") > store.anomalies.last_id()
    model, policy = get_configured_model(spark)
    replay = Replay(snapshot.messages, "received_at", cuts, NUM_TOPIC_PARTITIONS)
    checkpoint_dir = store.path("checkpoint")
    clock = ManualClock(min(cuts, default=until))
    messages, slas = replay.stream(), snapshot.slas
    with stream_settings(spark):
        *queries, timer = start_live_services(
            messages,
            store,
            slas,
            model,
            checkpoint_dir,
            REPLAY_CADENCE,
            policy=policy,
            clock=clock,
        )
        with stopping(*queries, timer):
            for delivery in replay:
                clock.now = delivery.end or until
                for query in queries:
                    query.processAllAvailable()
    return (
        get_anomalies_with_summaries(store)
        .filter(is_new)
        .select(*_INCIDENT_COLUMNS, "detected_at")
    )
