"""Publish events to a topic, and split a topic's messages into accepted and rejected records."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from signalframe.operators.events import encode_events, parse_events
from signalframe.schemas import MESSAGES
from signalframe.sources.topics import Topic


class ValidatedMessages(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


def publish_events(events: DataFrame, topic: Topic) -> None:
    """Publish one JSON message per event. Not idempotent: rerunning publishes duplicates."""
    topic.publish(encode_events(events))


def quarantine_messages(messages: DataFrame, destination: str) -> ValidatedMessages:
    """Write parsed events to ``verdict=accepted`` and invalid messages to ``verdict=rejected``.

    Both partitions are created under the new directory ``destination`` in a single write, so each
    message is parsed once and lands in exactly one. Only rejected messages keep their payload.
    """
    is_rejected = col("reason").isNotNull()
    classified = parse_events(messages).withColumns(
        {
            "payload": when(is_rejected, col("payload")),
            "verdict": when(is_rejected, "rejected").otherwise("accepted"),
        }
    )
    classified.write.partitionBy("verdict").parquet(destination)
    written = messages.sparkSession.read.schema(classified.schema).parquet(destination)
    return ValidatedMessages(
        accepted=written.filter(col("verdict") == "accepted").drop(
            "payload", "reason", "verdict"
        ),
        rejected=written.filter(col("verdict") == "rejected").select(
            *MESSAGES.columns, "reason"
        ),
    )
