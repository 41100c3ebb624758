"""Helpers for starting, awaiting and stopping streaming queries."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Supplies the current time to a streaming job.
Clock = Callable[[], datetime]

# Pass as the trigger interval to process all available data and then stop.
AVAILABLE_NOW = None

_POLL_INTERVAL_SECONDS = 1

_log = logging.getLogger(__name__)


@dataclass
class ManualClock:
    """A clock that returns a manually set time, used for replays."""

    now: datetime

    def __call__(self) -> datetime:
        return self.now


def start(
    writer: DataStreamWriter, checkpoint_dir: str, trigger_interval: timedelta | None
) -> StreamingQuery:
    """Start or resume a query with a processing-time or ``AVAILABLE_NOW`` trigger."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if trigger_interval is AVAILABLE_NOW:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{trigger_interval.total_seconds()} seconds"
    ).start()


def start_periodic(
    spark: SparkSession,
    job: Callable[[], object],
    checkpoint_dir: str,
    trigger_interval: timedelta | None,
) -> StreamingQuery:
    """Run a batch job on a streaming trigger so it can be monitored and stopped like a stream.

    Failures are logged and the job is retried on the next trigger. With ``AVAILABLE_NOW`` the job
    runs once and any failure is raised.
    """

    def run_job(*_: object) -> None:
        try:
            job()
        except Exception:
            if trigger_interval is AVAILABLE_NOW:
                raise
            _log.exception(
                "the job of %s failed and runs again in %s",
                checkpoint_dir,
                trigger_interval,
            )

    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start(
        rate_stream.writeStream.foreachBatch(run_job), checkpoint_dir, trigger_interval
    )


@contextmanager
def stopping(*queries: StreamingQuery) -> Iterator[None]:
    """Stop the queries on exit, even if the block raises."""
    try:
        yield
    finally:
        for query in queries:
            query.stop()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    with stopping(*queries):
        active = queries
        while active:
            active = [
                query
                for query in active
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
