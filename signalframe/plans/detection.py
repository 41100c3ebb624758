"""Plans for baselines, detection rules and the anomaly lifecycle."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from signalframe.jobs import detection as jobs
from signalframe.operators import baselines, detection, lifecycle
from signalframe.operators.metrics import aggregate_minute_metrics
from signalframe.operators.rules import description
from signalframe.plans.defaults import SNAPSHOT_TIME
from signalframe.schemas import ANOMALIES, FINDING_COLUMNS, METRICS, WINDOW_KEY
from signalframe.sources.snapshot import Snapshot


def service_baselines(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute each service's baseline over the past hour, excluding the last five minutes."""
    return baselines.compute_service_baselines(Snapshot(spark, data_dir).metrics, as_of)


def rolling_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's rolling baseline as of the end of every stored minute."""
    return baselines.add_rolling_baselines(Snapshot(spark, data_dir).metrics).select(
        *WINDOW_KEY,
        "window_count",
        "baseline_error_rate",
        "baseline_latency_ms",
        "median_latency_ms",
    )


def clean_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's baseline error rate, excluding minutes that the rule would flag."""
    return baselines.compute_trimmed_baselines(Snapshot(spark, data_dir).metrics)


def anomalies_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-minute error and latency breaches in the archived requests, with severity."""
    snapshot = Snapshot(spark, data_dir)
    findings = detection.detect_historical_findings(
        aggregate_minute_metrics(snapshot.events), snapshot.slas
    )
    return findings.select(*FINDING_COLUMNS, "request_count")


def detect_anomalies_job(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run one detector pass over the last five minutes and return the appended anomalies."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store(copy=[ANOMALIES], read_only=[METRICS])
    appended = jobs.detect_anomalies(store, snapshot.slas, as_of)
    return appended.select(*FINDING_COLUMNS, "detected_at", "resolved")


def backfill_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the anomalies that the live detector missed and return all historical findings."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_store(copy=[ANOMALIES], read_only=[METRICS])
    return jobs.backfill_anomalies(store, snapshot.slas)


def replay_detector_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error surges that a once-a-minute detector would record over the full history."""
    return detection.replay_detector_passes(Snapshot(spark, data_dir).metrics)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings at alternative threshold multipliers to preview a settings change."""
    snapshot = Snapshot(spark, data_dir)
    return detection.threshold_sweep(snapshot.metrics, snapshot.slas)


def sla_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of minutes whose mean latency met the SLA, per service and day."""
    snapshot = Snapshot(spark, data_dir)
    return detection.compute_sla_compliance(snapshot.metrics, snapshot.slas)


def describe_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regenerate the standard one-line description of every stored anomaly."""
    return Snapshot(spark, data_dir).anomalies.select(
        "id", description().alias("description")
    )


def recheck_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-evaluate each anomaly against the final metrics for its window."""
    snapshot = Snapshot(spark, data_dir)
    return lifecycle.recheck_anomalies(snapshot.anomalies, snapshot.metrics)


def resolve_recovered_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve anomalies whose service is back under the threshold; return every anomaly's state."""
    store = Snapshot(spark, data_dir).working_store(
        copy=[ANOMALIES], read_only=[METRICS]
    )
    updated = jobs.resolve_recovered(store).select("id", lit(True).alias("was_updated"))
    states = store.anomalies.read().select("id", "resolved", "resolved_at")
    return states.join(updated, "id", "left").fillna({"was_updated": False})


def merge_anomaly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge anomalies in consecutive minutes into continuous incidents."""
    return lifecycle.merge_anomaly_runs(Snapshot(spark, data_dir).anomalies)
