"""Convert anomalies into throttled notifications to avoid flooding on-call engineers."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct
from pyspark.sql.streaming import StreamingQuery

from signalframe.lineage import checkpoint_and_aggregate
from signalframe.operators.joins import join_on_skewed_key, union_all
from signalframe.operators.throttle import CHANNEL_KEY, throttle
from signalframe.side_tables import IGNORED_ANOMALIES, LAST_NOTIFICATIONS, OUTBOX
from signalframe.sources.store import Store
from signalframe.sources.tables import StagedBatch
from signalframe.streaming.running import start

NOTIFICATION_INTERVAL = timedelta(seconds=10)
COOLDOWN_PERIOD = timedelta(minutes=10)

_log = logging.getLogger(__name__)


def start_notifications(
    anomalies: DataFrame,
    store: Store,
    checkpoint_dir: str,
    trigger_interval: timedelta | None = NOTIFICATION_INTERVAL,
    cooldown: timedelta = COOLDOWN_PERIOD,
) -> StreamingQuery:
    """Append at most one anomaly per service and type to the ``outbox`` table per ``cooldown``.

    Each notification includes the number of anomalies suppressed since the previous one.
    Suppressed anomalies do not extend the cooldown. An anomaly that is no newer than its channel's
    latest, by detection time and id, is late or a duplicate and triggers no notification. Late
    anomalies are written to ``ignored_anomalies``.
    """
    outbox = store.table(OUTBOX)
    last_notifications = store.table(LAST_NOTIFICATIONS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        state = last_notifications.read()
        is_late = col("last_seen") < col("seen_before")
        incoming, late_count = checkpoint_and_aggregate(
            _placed(batch_df, state), count_if(is_late)
        )
        if late_count:
            _log.warning(
                "%d anomalies came after newer ones and notify nobody", late_count
            )
            store.table(IGNORED_ANOMALIES).append_missing(
                incoming.filter(is_late).distinct()
            )
        new_anomalies = incoming.filter(
            "seen_before IS NULL OR last_seen > seen_before"
        )
        # Each channel's last notification sorts before its new anomalies, and its weight
        # accounts for the anomalies suppressed since it was sent.
        candidates = union_all([new_anomalies, state])
        notifications, slots = outbox.stage(throttle(candidates, cooldown))
        # Write the outbox first: once the state is updated, a replayed batch is ignored.
        outbox.append_missing(
            StagedBatch(notifications.join(state, "anomaly_id", "left_anti"), slots)
        )
        high_water_marks = candidates.groupBy(*CHANNEL_KEY).agg(
            F.max("last_seen").alias("last_seen")
        )
        latest = notifications.withColumn("weight", col("suppressed_after") + 1).dropna(
            subset="weight"
        )
        last_notifications.load(latest.join(high_water_marks, list(CHANNEL_KEY)))

    return start(
        anomalies.writeStream.foreachBatch(process_batch),
        checkpoint_dir,
        trigger_interval,
    )


def _placed(anomalies: DataFrame, state: DataFrame) -> DataFrame:
    """Return each anomaly with its sort key and its channel's high-water mark before the batch."""
    timestamped = anomalies.filter(col("detected_at").isNotNull())
    high_water_marks = state.select(*CHANNEL_KEY, col("last_seen").alias("seen_before"))
    return join_on_skewed_key(
        timestamped, high_water_marks, CHANNEL_KEY, "id", how="left"
    ).select(
        col("id").alias("anomaly_id"),
        *CHANNEL_KEY,
        "severity",
        "detected_at",
        lit(1).alias("weight"),
        struct("detected_at", "id").alias("last_seen"),
        "seen_before",
    )
