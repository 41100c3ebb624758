"""Jobs that detect, backfill and resolve anomalies in the store."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from signalframe.functions.time import timestamp_literal
from signalframe.lineage import checkpoint
from signalframe.operators.detection import (
    to_anomaly_rows,
    flag_new_findings,
    detect_historical_findings,
    filter_new_findings,
    detect_recent_findings,
)
from signalframe.operators.lifecycle import resolve_recovered_anomalies
from signalframe.schemas import FINDING_COLUMNS
from signalframe.settings import DEFAULT_RULES, Rules
from signalframe.sources.store import Store


def detect_anomalies(
    store: Store, slas: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run one detection pass over recent metrics, then append and return the new anomalies."""
    metrics = store.metrics.read(since=as_of - rules.baseline_lookback)
    findings = detect_recent_findings(metrics, slas, as_of, rules)
    new_findings = filter_new_findings(
        findings, store.anomalies.read(since=as_of - rules.pass_lookback)
    )
    return store.anomalies.append_returning(
        to_anomaly_rows(new_findings, timestamp_literal(as_of))
    )


def backfill_anomalies(
    store: Store, slas: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run detection on all stored metrics and append missing anomalies.

    Returns all findings, with ``detected_at`` set to the window end; ``is_new`` flags appended rows.
    """
    historical = detect_historical_findings(store.metrics.read(), slas, rules)
    timestamped = historical.select(
        *FINDING_COLUMNS, col("window_end").alias("detected_at")
    )
    findings = checkpoint(flag_new_findings(timestamped, store.anomalies.read()))
    store.anomalies.append(
        to_anomaly_rows(findings.filter("is_new"), col("detected_at"))
    )
    return findings


def resolve_recovered(store: Store, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Resolve the open anomalies whose service has recovered. Returns the updated rows."""
    recovered = checkpoint(
        resolve_recovered_anomalies(store.anomalies.read(), store.metrics.read(), rules)
    )
    store.anomalies.upsert(recovered, replace=["resolved", "resolved_at"], key=["id"])
    return recovered
