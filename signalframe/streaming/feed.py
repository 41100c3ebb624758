"""Incrementally build the incident feed from the summary and anomaly streams.

A stream-stream join needs a watermark to evict state and drops data that arrives behind it. Both
inputs are buffered in a table instead, so the feed does not depend on arrival order.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from signalframe.functions.time import DAY, shift_time
from signalframe.operators.joins import union_all, anti_join_by_key
from signalframe.side_tables import FEED_INPUTS, INCIDENT_FEED
from signalframe.sources.store import Store
from signalframe.streaming.running import start

FEED_INTERVAL = timedelta(seconds=30)

# A summary is included in the feed only if it was created at most this long after detection.
MAX_WAIT = DAY


def start_incident_feed(
    summaries_df: DataFrame,
    anomalies_df: DataFrame,
    store: Store,
    checkpoint_dir: str,
    trigger_interval: timedelta | None = FEED_INTERVAL,
) -> StreamingQuery:
    """Join each summary to its anomaly and append it to the feed once, in either arrival order.

    Each micro-batch is joined only with buffered rows within ``MAX_WAIT`` of its timestamps.
    """
    buffer_table = store.table(FEED_INPUTS)
    feed_table = store.table(INCIDENT_FEED)
    summary_inputs_df = summaries_df.withColumns(
        {"is_summary": lit(True), "time": col("created_at")}
    )
    anomaly_inputs_df = anomalies_df.withColumns(
        {"is_summary": lit(False), "time": col("detected_at"), "anomaly_id": col("id")}
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        staged_df, slots = buffer_table.stage(batch_df.dropna(subset="time").distinct())
        if slots:
            with store.locked(FEED_INPUTS, INCIDENT_FEED):
                buffered_df = buffer_table.read_slots(
                    slots, before=MAX_WAIT, after=MAX_WAIT
                )
                new_df = anti_join_by_key(staged_df, buffered_df, FEED_INPUTS.key)
                # Write the feed first: once the inputs are buffered, a replay filters them out.
                feed_table.append_missing(_join_incremental(new_df, buffered_df))
                buffer_table.append(new_df)

    inputs_df = union_all([summary_inputs_df, anomaly_inputs_df]).select(
        *FEED_INPUTS.columns
    )
    return start(
        inputs_df.writeStream.foreachBatch(process_batch),
        checkpoint_dir,
        trigger_interval,
    )


def read_incident_feed(store: Store) -> DataFrame:
    return store.table(INCIDENT_FEED).read()


def _join_incremental(new_df: DataFrame, buffered_df: DataFrame) -> DataFrame:
    """Join summaries to anomalies, keeping matches where at least one side is new."""
    inputs_df = union_all([new_df.withColumn("is_new", lit(True)), buffered_df])
    summaries_df = inputs_df.filter("is_summary").select(
        "id",
        "anomaly_id",
        col("time").alias("created_at"),
        "service",
        "summary",
        "is_new",
    )
    anomalies_df = inputs_df.filter(~col("is_summary")).select(
        "anomaly_id",
        col("time").alias("detected_at"),
        "severity",
        "anomaly_type",
        col("is_new").alias("is_new_finding"),
    )
    detected_at = col("detected_at")
    is_within_max_wait = col("created_at").between(
        detected_at, shift_time(detected_at, MAX_WAIT)
    )
    joined_df = (
        summaries_df.join(anomalies_df, "anomaly_id")
        .filter("is_new OR is_new_finding")
        .filter(is_within_max_wait)
    )
    return joined_df.select(*INCIDENT_FEED.columns)
