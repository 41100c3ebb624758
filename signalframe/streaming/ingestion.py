"""Streaming queries that publish events to a topic and aggregate its messages into metrics."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from signalframe.functions.time import shift_time, utc_now
from signalframe.jobs.events import publish_events
from signalframe.jobs.metrics import upsert_metrics
from signalframe.operators.events import get_rejected_messages, parse_valid_events
from signalframe.operators.metrics import aggregate_minute_metrics
from signalframe.schemas import EVENTS, PERCENTILES, UPDATES
from signalframe.settings import ALLOWED_LATENESS
from signalframe.side_tables import DISTINCT_METRICS, SEEN_REQUESTS
from signalframe.sources.store import Store
from signalframe.sources.topics import Topic
from signalframe.streaming.running import Clock, start

INGESTION_INTERVAL = timedelta(seconds=30)
QUARANTINE = "quarantine"

# The watermark starts at the Unix epoch and would drop all earlier events, so event times are
# shifted forward by more than 1970 years before windowing.
WATERMARK_HEADROOM = timedelta(days=720_000)


def start_publishing(
    events_df: DataFrame,
    topic: Topic,
    checkpoint_dir: str,
    trigger_interval: timedelta | None,
) -> StreamingQuery:
    """Publish a stream of events to a topic with at-least-once delivery."""
    writer = events_df.writeStream.foreachBatch(
        lambda batch_df, _: publish_events(batch_df, topic)
    )
    return start(writer, checkpoint_dir, trigger_interval)


def start_window_updates(
    messages_df: DataFrame,
    on_update: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_interval: timedelta | None = INGESTION_INTERVAL,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
    max_lead: timedelta | None = None,
    percentiles: bool = True,
) -> StreamingQuery:
    """After each micro-batch, pass the full state of every changed window to ``on_update``.

    A window accepts late events until the maximum event time is ``allowed_lateness`` past its end;
    then its state is evicted and further events for it are dropped. If ``percentiles`` is false,
    the percentile columns are null and the window state holds only sums, with no quantile sketch.
    """
    events_df = (
        parse_valid_events(messages_df, max_lead)
        .withColumn("event_time", shift_time("event_time", WATERMARK_HEADROOM))
        .select(*EVENTS.columns)
        .withWatermark("event_time", f"{allowed_lateness.total_seconds()} seconds")
    )
    window_bounds = {
        column: shift_time(column, -WATERMARK_HEADROOM)
        for column in ("window_start", "window_end")
    }
    null_percentiles = (
        {} if percentiles else dict.fromkeys(PERCENTILES, lit(None).cast("double"))
    )
    writer = (
        aggregate_minute_metrics(events_df)
        .withColumns(window_bounds | null_percentiles)
        .writeStream.outputMode("update")
    )
    return start(writer.foreachBatch(on_update), checkpoint_dir, trigger_interval)


def start_quarantine(
    messages_df: DataFrame,
    store: Store,
    checkpoint_dir: str,
    trigger_interval: timedelta | None = INGESTION_INTERVAL,
    max_lead: timedelta | None = None,
) -> StreamingQuery:
    """Write messages that fail validation to the store's ``quarantine`` directory."""
    writer = get_rejected_messages(messages_df, max_lead).writeStream.format("parquet")
    return start(
        writer.option("path", store.path(QUARANTINE)), checkpoint_dir, trigger_interval
    )


def start_ingestion(
    messages_df: DataFrame,
    store: Store,
    checkpoint_dir: str,
    trigger_interval: timedelta | None = INGESTION_INTERVAL,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
    clock: Clock = utc_now,
    log_revisions: bool = False,
    max_lead: timedelta | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start and return the queries that upsert metrics and quarantine invalid messages.

    Batch writes are idempotent. With ``log_revisions``, each change is also appended to
    ``metric_updates`` for downstream queries. Set ``max_lead`` for live topics to quarantine events
    dated far in the future by clock skew; one such event would advance the watermark past every
    open window.
    """
    revisions_table = store.table(UPDATES) if log_revisions else None

    def upsert_windows(windows_df: DataFrame, batch_id: int) -> None:
        staged = store.metrics.stage(windows_df.withColumn("batch_id", lit(batch_id)))
        upsert_metrics(store, staged, clock())
        if revisions_table is not None:
            revisions_table.append_missing(staged)

    checkpoint_dirs = f"{checkpoint_dir}/metrics", f"{checkpoint_dir}/quarantine"
    return (
        start_window_updates(
            messages_df,
            upsert_windows,
            checkpoint_dirs[0],
            trigger_interval,
            allowed_lateness,
            max_lead,
        ),
        start_quarantine(
            messages_df, store, checkpoint_dirs[1], trigger_interval, max_lead
        ),
    )


def start_distinct_metrics(
    messages_df: DataFrame,
    store: Store,
    checkpoint_dir: str,
    trigger_interval: timedelta | None = INGESTION_INTERVAL,
) -> StreamingQuery:
    """Maintain ``distinct_request_metrics``, deduplicating redelivered messages.

    The query is stateless and never drops late data. Each micro-batch appends its new requests to
    ``seen_requests``, then recomputes the affected minute windows from that table.
    """
    seen_table = store.table(SEEN_REQUESTS)
    metrics_table = store.table(DISTINCT_METRICS)

    def deduplicate_and_aggregate(events_df: DataFrame, _: int) -> None:
        staged = seen_table.stage(events_df.distinct())
        with store.locked(SEEN_REQUESTS, DISTINCT_METRICS):
            seen_table.append_missing(staged)
            metrics_table.upsert(
                aggregate_minute_metrics(seen_table.read_slots(staged.slots)).drop(
                    *PERCENTILES
                )
            )

    requests_df = parse_valid_events(messages_df).select(*EVENTS.columns)
    return start(
        requests_df.writeStream.foreachBatch(deduplicate_and_aggregate),
        checkpoint_dir,
        trigger_interval,
    )
