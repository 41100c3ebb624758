"""Plans that publish, parse and monitor messages on the event topic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from signalframe.jobs import events as jobs
from signalframe.lineage import new_scratch_path
from signalframe.operators import events
from signalframe.plans.defaults import CONSUMER_STOP_TIME
from signalframe.schemas import EVENTS
from signalframe.sources.snapshot import Snapshot
from signalframe.sources.topics import FolderTopic


def publish_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived requests to a file-backed topic, then read them back and parse them."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    jobs.publish_events(Snapshot(spark, data_dir).events, topic)
    return events.parse_events(topic.read(spark)).select("payload", *EVENTS.columns)


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw messages into typed event columns, with nulls for unparseable values."""
    parsed = events.parse_events(Snapshot(spark, data_dir).messages)
    return parsed.select("topic_partition", "topic_offset", *EVENTS.columns, "is_error")


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid messages separately, and return the invalid ones with a reason."""
    messages = Snapshot(spark, data_dir).messages
    return jobs.quarantine_messages(
        messages, new_scratch_path(spark, "messages")
    ).rejected


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event arrival delay per service, to validate the allowed lateness."""
    return events.compute_lateness_profile(Snapshot(spark, data_dir).messages)


def topic_lag(
    spark: SparkSession, data_dir: str, *, stopped_at: datetime = CONSUMER_STOP_TIME
) -> DataFrame:
    """Compute consumer lag and count missing offsets for each topic partition."""
    return events.compute_topic_lag(Snapshot(spark, data_dir).messages, stopped_at)
