"""End-to-end pipeline: ingest messages, compute metrics, detect anomalies and summarize them."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from signalframe.jobs.detection import backfill_anomalies
from signalframe.jobs.narration import narrate_backlog
from signalframe.settings import BACKLOG_POLICY, DEFAULT_RULES, CallPolicy, Rules
from signalframe.sources.models import LanguageModel
from signalframe.sources.store import Store
from signalframe.streaming.ingestion import start_ingestion
from signalframe.streaming.running import AVAILABLE_NOW, ManualClock, await_queries


def events_to_incidents(
    messages: DataFrame,
    store: Store,
    slas: DataFrame,
    model: LanguageModel,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
    policy: CallPolicy = BACKLOG_POLICY,
) -> DataFrame:
    """Ingest a stream's backlog, detect anomalies in all stored metrics and summarize them.

    The streaming checkpoint is kept in the store, so later runs only ingest new messages. Returns
    the result of ``get_anomalies_with_summaries``.
    """
    checkpoint_dir = store.path("checkpoints/events_to_incidents")
    await_queries(
        *start_ingestion(
            messages, store, checkpoint_dir, AVAILABLE_NOW, clock=ManualClock(as_of)
        )
    )
    backfill_anomalies(store, slas, rules)
    narrate_backlog(store, model, as_of, policy)
    return get_anomalies_with_summaries(store)


def get_anomalies_with_summaries(store: Store) -> DataFrame:
    """Return the stored anomalies with their ``summary``, which is null until one is generated."""
    summaries = store.summaries.read().select(col("anomaly_id").alias("id"), "summary")
    return store.anomalies.read().join(summaries, "id", "left")
