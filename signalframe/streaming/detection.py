"""Streaming anomaly detection on per-minute metrics.

Baselines come from the stored metrics table rather than from per-service streaming state, so they
survive restarts and a micro-batch that spans days is evaluated in parallel like any batch job.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from signalframe.functions.time import timestamp_literal, utc_now
from signalframe.jobs.metrics import upsert_metrics
from signalframe.operators.detection import (
    to_anomaly_rows,
    first_findings,
    detect_historical_findings,
    filter_new_findings,
)
from signalframe.schemas import ANOMALIES, CORE_TABLES, METRICS, SUMMARIES, WINDOW_KEY
from signalframe.settings import DEFAULT_RULES, Rules
from signalframe.side_tables import FIRST_FINDINGS
from signalframe.sources.store import Store
from signalframe.sources.tables import StagedBatch
from signalframe.streaming.running import Clock, start

DETECTION_INTERVAL = timedelta(minutes=1)


def start_detection(
    metrics_df: DataFrame,
    store: Store,
    slas: DataFrame,
    checkpoint_dir: str,
    trigger_interval: timedelta | None = DETECTION_INTERVAL,
    rules: Rules = DEFAULT_RULES,
    clock: Clock = utc_now,
) -> StreamingQuery:
    """Upsert a stream of finalized minute windows and append their findings to the anomalies table.

    Windows must arrive in event-time order. A finding's detection time is the end of its window.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        staged = upsert_metrics(store, batch_df, clock())
        with store.locked(*CORE_TABLES):
            all_findings_df = detect_historical_findings(
                _read_baseline_history(staged, store, rules), slas, rules
            )
            findings_df = all_findings_df.join(
                staged.rows, list(WINDOW_KEY), "left_semi"
            )
            new_findings_df = filter_new_findings(
                findings_df, store.anomalies.read_slots(staged.slots)
            )
            store.anomalies.append(to_anomaly_rows(new_findings_df, col("window_end")))

    return start(
        metrics_df.writeStream.foreachBatch(process_batch),
        checkpoint_dir,
        trigger_interval,
    )


def start_revision_detection(
    revisions_df: DataFrame,
    store: Store,
    slas: DataFrame,
    checkpoint_dir: str,
    trigger_interval: timedelta | None = DETECTION_INTERVAL,
    rules: Rules = DEFAULT_RULES,
    clock: Clock = utc_now,
) -> StreamingQuery:
    """Detect anomalies in open windows, recording the first revision that violates a rule.

    Findings are written to the anomalies table, and to ``first_findings`` with the revision's
    ``batch_id``. Later revisions do not update or retract them.
    """
    findings_table = store.table(FIRST_FINDINGS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        staged = store.metrics.stage(batch_df)
        with store.locked(METRICS):
            detected_df = first_findings(
                staged.rows, _read_baseline_history(staged, store, rules), slas, rules
            )
            findings_df, slots = findings_table.stage(
                detected_df.select(*FIRST_FINDINGS.columns)
            )
        if slots:
            with store.locked(FIRST_FINDINGS, ANOMALIES, SUMMARIES):
                new_findings_df = filter_new_findings(
                    findings_df, store.anomalies.read_slots(slots)
                )
                # Log the findings first: once the anomalies are stored, a replay filters them out.
                findings_table.append_missing(StagedBatch(new_findings_df, slots))
                store.anomalies.append(
                    to_anomaly_rows(new_findings_df, timestamp_literal(clock()))
                )

    return start(
        revisions_df.writeStream.foreachBatch(process_batch),
        checkpoint_dir,
        trigger_interval,
    )


def _read_baseline_history(batch: StagedBatch, store: Store, rules: Rules) -> DataFrame:
    """Read the stored metrics for the batch's services, covering the baseline lookback window."""
    history_df = store.metrics.read_slots(batch.slots, before=rules.baseline_lookback)
    return history_df.join(
        batch.rows.select("service").distinct(), "service", "left_semi"
    )
