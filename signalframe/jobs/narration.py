"""Jobs that summarize stored anomalies with a language model."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from signalframe.lineage import checkpoint
from signalframe.operators.inference import generate_text
from signalframe.operators.narration import (
    to_summary_rows,
    build_prompts,
    newest_first,
    get_unexplained_anomalies,
)
from signalframe.settings import (
    BACKLOG_POLICY,
    LIVE_POLICY,
    NARRATION_LOOKBACK,
    NARRATION_PASS_SIZE,
    CallPolicy,
)
from signalframe.sources.models import LanguageModel
from signalframe.sources.store import Store
from signalframe.sources.tables import StagedBatch, Table


def summarize_incidents(
    store: Store,
    model: LanguageModel,
    as_of: datetime,
    policy: CallPolicy = LIVE_POLICY,
    batch_size: int = NARRATION_PASS_SIZE,
) -> DataFrame:
    """Summarize one batch of the latest pending anomalies and return the appended summaries."""
    recent_df = store.anomalies.read(as_of - NARRATION_LOOKBACK, by="detected_at")
    pending_df = get_unexplained_anomalies(
        recent_df,
        store.summaries.read().filter(in_anomaly_id_range(recent_df.select("id"))),
    )
    return _summarize_anomalies(
        store,
        pending_df.orderBy(*newest_first()).limit(batch_size),
        model,
        as_of,
        policy,
    )


def narrate_backlog(
    store: Store,
    model: LanguageModel,
    as_of: datetime,
    policy: CallPolicy = BACKLOG_POLICY,
) -> DataFrame:
    """Summarize all pending anomalies, regardless of age, and return the appended summaries."""
    backlog_df = get_unexplained_anomalies(
        store.anomalies.read(), store.summaries.read()
    )
    return _summarize_anomalies(store, backlog_df, model, as_of, policy)


def in_anomaly_id_range(ids_df: DataFrame) -> Column:
    """Build a min/max predicate on ``anomaly_id`` from ``ids_df`` so scans skip old summaries."""
    min_id, max_id = ids_df.toDF("id").agg(F.min("id"), F.max("id")).first()
    return col("anomaly_id").between(min_id, max_id)


def build_prompts_with_pruning(
    anomalies: DataFrame | StagedBatch, metrics_table: Table
) -> DataFrame:
    """Run ``build_prompts``, reading only the hourly metric partitions that cover the anomalies."""
    staged_df, slots = metrics_table.stage(anomalies)
    return build_prompts(staged_df, metrics_table.read_slots(slots))


def _summarize_anomalies(
    store: Store,
    anomalies_df: DataFrame,
    model: LanguageModel,
    as_of: datetime,
    policy: CallPolicy,
) -> DataFrame:
    """Generate and append summaries. Anomalies with no model response remain pending."""
    prompts_df = build_prompts_with_pruning(anomalies_df, store.metrics)
    # Checkpoint first so that a failed or retried write cannot repeat billed model calls.
    responses_df = checkpoint(
        generate_text(prompts_df, model, policy).drop("facts", "prompt")
    )
    return store.summaries.append_returning(to_summary_rows(responses_df, as_of))
