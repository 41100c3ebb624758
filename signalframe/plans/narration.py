"""Plans that summarize anomalies with an LLM and monitor summary coverage and model calls."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from signalframe.jobs import narration as jobs
from signalframe.lineage import checkpoint
from signalframe.operators import narration
from signalframe.operators.inference import generate_text
from signalframe.plans.defaults import (
    SNAPSHOT_TIME,
    get_configured_model,
    build_offline_policy,
)
from signalframe.schemas import ANOMALIES, METRICS, SUMMARIES, WINDOW_COLUMNS
from signalframe.sources.models import RecordedModel
from signalframe.sources.snapshot import Snapshot
from signalframe.sources.tables import ReadOnlyTable


def pending_anomalies(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return recent anomalies that have no summary, with their position in the narration queue."""
    snapshot = Snapshot(spark, data_dir)
    pending = narration.get_pending_anomalies(
        snapshot.anomalies, snapshot.summaries, as_of
    )
    return narration.build_narration_queue(pending.drop("resolved", "resolved_at"))


def anomaly_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each anomaly with the traffic, error and latency metrics for its window."""
    snapshot = Snapshot(spark, data_dir)
    anomalies = snapshot.anomalies.select(
        "id", *WINDOW_COLUMNS, "anomaly_type", "severity"
    )
    context = narration.attach_window_metrics(anomalies, snapshot.metrics)
    return context.select(
        *anomalies.columns, "has_metrics", *narration.CONTEXT_MEASURES
    )


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the formatted facts and the LLM prompt for each anomaly."""
    snapshot = Snapshot(spark, data_dir)
    prompts = narration.build_prompts(snapshot.anomalies, snapshot.metrics)
    return prompts.select("anomaly_id", "facts", "prompt")


def generate_narratives(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the configured model's response or the failure reason for each pending anomaly."""
    snapshot = Snapshot(spark, data_dir)
    pending = narration.get_pending_anomalies(
        snapshot.anomalies, snapshot.summaries, as_of
    )
    prompts = jobs.build_prompts_with_pruning(
        pending, ReadOnlyTable(METRICS, snapshot.metrics)
    )
    results = generate_text(prompts, *get_configured_model(spark))
    return checkpoint(
        results.select("anomaly_id", "attempts", "llm_model", "response", "failure")
    )


def split_reply_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each recorded response into summary, possible causes and recommended actions."""
    return narration.split_sections(Snapshot(spark, data_dir).replies).select(
        "reply_id", "anomaly_id", "summary", "possible_causes", "recommended_actions"
    )


def narrate_incidents_job(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the summaries appended by one narration run, using one recorded call per anomaly."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store(copy=[SUMMARIES], read_only=[METRICS, ANOMALIES])
    model = RecordedModel(snapshot.replies)
    policy = build_offline_policy(spark, attempts=1)
    return jobs.summarize_incidents(store, model, as_of, policy).drop(
        "id", "created_at"
    )


def narrate_backlog(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backfill missing summaries from recorded calls, with retries, and return the new rows."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store(copy=[SUMMARIES], read_only=[METRICS, ANOMALIES])
    model = RecordedModel(snapshot.replies)
    policy = build_offline_policy(spark, attempts=None)
    return jobs.narrate_backlog(store, model, as_of, policy).drop("id", "created_at")


def narration_coverage(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count narrated, pending and abandoned anomalies per day and severity, with wait times."""
    snapshot = Snapshot(spark, data_dir)
    return narration.compute_narration_coverage(
        snapshot.anomalies, snapshot.summaries, as_of
    )


def model_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed calls, blank responses and slow calls per model and hour."""
    return narration.compute_model_call_health(Snapshot(spark, data_dir).replies)
