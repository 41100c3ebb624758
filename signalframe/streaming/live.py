"""Run ingestion, detection and narration concurrently, along with alerting and maintenance."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from signalframe.functions.time import utc_now
from signalframe.jobs.maintenance import maintain
from signalframe.jobs.reports import monitor_health
from signalframe.schemas import UPDATES
from signalframe.settings import (
    DEFAULT_RULES,
    LIVE_POLICY,
    MAX_CLOCK_LEAD,
    CallPolicy,
    Rules,
)
from signalframe.sources.models import LanguageModel
from signalframe.sources.store import Store
from signalframe.streaming.detection import DETECTION_INTERVAL, start_revision_detection
from signalframe.streaming.feed import start_incident_feed
from signalframe.streaming.ingestion import INGESTION_INTERVAL, start_ingestion
from signalframe.streaming.narration import (
    CHECK_INTERVAL,
    NARRATION_INTERVAL,
    start_narration,
    start_timed_narration,
)
from signalframe.streaming.notifications import start_notifications
from signalframe.streaming.running import Clock, start_periodic
from signalframe.streaming.silence import check_silence, start_silence_alerts


@dataclass(frozen=True)
class Cadence:
    """Trigger interval for each service. The first three add up to under two minutes."""

    ingestion: timedelta = INGESTION_INTERVAL
    detection: timedelta = DETECTION_INTERVAL
    narration: timedelta = NARRATION_INTERVAL
    retry: timedelta = CHECK_INTERVAL
    alerting: timedelta = timedelta(seconds=30)
    health: timedelta = timedelta(minutes=5)
    upkeep: timedelta = timedelta(hours=6)


LIVE_TRIGGER_INTERVALS = Cadence()


def start_live_services(
    messages_df: DataFrame,
    store: Store,
    slas: DataFrame,
    model: LanguageModel,
    checkpoint_dir: str,
    intervals: Cadence = LIVE_TRIGGER_INTERVALS,
    rules: Rules = DEFAULT_RULES,
    policy: CallPolicy = LIVE_POLICY,
    clock: Clock = utc_now,
) -> list[StreamingQuery]:
    """Start ingestion, detection and narration, and return their queries in pipeline order.

    Each stage streams the previous stage's output table: detection reads ``metric_updates`` and
    narration reads ``anomalies``, so a slow model does not block the upstream stages. The last
    query periodically retries failed model calls for a day after an anomaly is detected.
    """
    ingestion_queries = start_ingestion(
        messages_df,
        store,
        f"{checkpoint_dir}/ingestion",
        intervals.ingestion,
        clock=clock,
        log_revisions=True,
        max_lead=MAX_CLOCK_LEAD,
    )
    detection_query = start_revision_detection(
        store.table(UPDATES).stream(),
        store,
        slas,
        f"{checkpoint_dir}/detector",
        intervals.detection,
        rules,
        clock,
    )
    narration_query = start_narration(
        store.anomalies.stream(),
        store,
        model,
        f"{checkpoint_dir}/narrator",
        intervals.narration,
        policy,
        clock=clock,
    )
    retry_query = start_timed_narration(
        store, model, f"{checkpoint_dir}/retries", intervals.retry, policy, clock=clock
    )
    return [*ingestion_queries, detection_query, narration_query, retry_query]


def start_alerting(
    store: Store,
    checkpoint_dir: str,
    intervals: Cadence = LIVE_TRIGGER_INTERVALS,
    clock: Clock = utc_now,
) -> list[StreamingQuery]:
    """Start the outbox, incident feed and silence alert queries alongside the live services.

    The last query checks for silence periodically, so alerts fire even when no metrics arrive.
    """
    anomalies_df = store.anomalies.stream()
    summaries_df = store.summaries.stream()
    updates_df = store.table(UPDATES).stream()
    trigger_interval = intervals.alerting
    return [
        start_notifications(
            anomalies_df, store, f"{checkpoint_dir}/notifications", trigger_interval
        ),
        start_incident_feed(
            summaries_df,
            anomalies_df,
            store,
            f"{checkpoint_dir}/feed",
            trigger_interval,
        ),
        start_silence_alerts(
            updates_df,
            store,
            f"{checkpoint_dir}/silence",
            trigger_interval,
            clock=clock,
        ),
        start_periodic(
            store.spark,
            lambda: check_silence(store, clock()),
            f"{checkpoint_dir}/timer",
            trigger_interval,
        ),
    ]


def start_maintenance(
    store: Store,
    checkpoint_dir: str,
    intervals: Cadence = LIVE_TRIGGER_INTERVALS,
    clock: Clock = utc_now,
) -> list[StreamingQuery]:
    """Schedule the health and maintenance jobs alongside the live services, starting immediately.

    Maintenance writes to the same tables as the services, so it must share their ``Store``. Neither
    job blocks ingestion for long, and a failed run does not stop any query.
    """

    def start_job(
        job: Callable[[Store, datetime], DataFrame], trigger_interval: timedelta
    ) -> StreamingQuery:
        job_checkpoint_dir = f"{checkpoint_dir}/{job.__name__}"
        return start_periodic(
            store.spark,
            lambda: job(store, clock()),
            job_checkpoint_dir,
            trigger_interval,
        )

    return [
        start_job(monitor_health, intervals.health),
        start_job(maintain, intervals.upkeep),
    ]
