"""Rule-based detection over recent metrics, full history, revisions and what-if scenarios."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    row_number,
    struct,
    when,
)

from signalframe.functions.time import MINUTE, is_recent, shift_time, utc_date
from signalframe.operators.baselines import (
    add_rolling_baselines,
    compute_service_baselines,
)
from signalframe.operators.joins import union_all
from signalframe.operators.metrics import is_storable
from signalframe.operators.rules import (
    apply_rules,
    attach_sla,
    description,
    has_enough_requests,
    is_above,
    evaluate_rules,
    severity,
)
from signalframe.operators.timeline import (
    apply_timeline_windows,
    with_overlapping_means,
)
from signalframe.schemas import (
    ERROR_SURGE,
    FINDING_COLUMNS,
    FINDING_KEY,
    LATENCY_SPIKE,
    WINDOW_KEY,
)
from signalframe.session import create_literal_df
from signalframe.settings import DEFAULT_RULES, Rules

SWEEP_MULTIPLIERS = (1.5, 2.0, 3.0, 4.0, 5.0)


def detect_recent_findings(
    metrics: DataFrame, slas: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run one detector pass, evaluating recent minutes against the baselines at ``as_of``."""
    recent = metrics.filter(is_recent("window_start", as_of, rules.pass_lookback))
    with_baselines = recent.join(
        compute_service_baselines(metrics, as_of, rules), "service", "left"
    )
    return apply_rules(with_baselines, slas, rules)


def detect_historical_findings(
    metrics: DataFrame,
    slas: DataFrame,
    rules: Rules = DEFAULT_RULES,
    history: DataFrame | None = None,
) -> DataFrame:
    """Evaluate each row once, against its service's baseline as of the end of that minute."""
    return apply_rules(add_rolling_baselines(metrics, rules, history), slas, rules)


def first_findings(
    revisions: DataFrame,
    history: DataFrame,
    slas: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the finding from the earliest violating revision for each window and rule."""
    batch_window = Window.partitionBy(*FINDING_KEY).orderBy("batch_id")
    valid_revisions = revisions.filter(
        is_storable() & has_enough_requests(rules)
    ).distinct()
    return (
        detect_historical_findings(valid_revisions, slas, rules, history)
        .withColumn("_turn", row_number().over(batch_window))
        .filter(col("_turn") == 1)
        .drop("_turn")
    )


def flag_new_findings(findings: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Add ``is_new``: false if an open anomaly has the same window, service and type.

    A finding whose anomaly was resolved counts as new again.
    """
    open_keys = anomalies.filter(~col("resolved")).select(*FINDING_KEY).distinct()
    existing = open_keys.withColumn("is_new", lit(False))
    flagged = findings.join(existing, list(FINDING_KEY), "left").fillna(
        {"is_new": True}
    )
    return flagged.select(*findings.columns, "is_new")


def filter_new_findings(findings: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Return the findings with no matching open anomaly."""
    return findings.join(
        anomalies.filter(~col("resolved")), list(FINDING_KEY), "left_anti"
    )


def to_anomaly_rows(findings: DataFrame, detected_at: Column) -> DataFrame:
    """Convert findings to unresolved anomaly rows with descriptions, without assigning ids."""
    return findings.select(
        *FINDING_COLUMNS,
        detected_at.alias("detected_at"),
        description().alias("description"),
        lit(False).alias("resolved"),
        lit(None).cast("timestamp").alias("resolved_at"),
    )


def replay_detector_passes(
    metrics: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the error surges that a detector running once a minute would have recorded.

    Each minute is evaluated by every pass whose lookback includes it, against that pass's baseline,
    and the first finding is kept. Passes are window frames over one sort, avoiding repeated scans.
    """
    error_rate = col("error_rate")
    baseline_ranges, pass_findings = {}, []
    for pass_number in range(1, rules.pass_lookback // MINUTE + 1):
        delay = pass_number * MINUTE
        baseline_col = f"baseline_{pass_number}"
        baseline_ranges[baseline_col] = (
            rules.baseline_gap - delay,
            rules.baseline_lookback - delay,
        )
        threshold = (
            coalesce(baseline_col, lit(rules.fallback_error_rate))
            * rules.error_multiplier
        )
        finding = struct(
            shift_time("window_start", delay).alias("detected_at"),
            error_rate,
            col(baseline_col).alias("baseline_value"),
            threshold.alias("threshold_value"),
        )
        pass_findings.append(when(is_above(error_rate, threshold), finding))
    add_baselines = partial(
        with_overlapping_means, value=error_rate, ranges=baseline_ranges
    )
    return (
        apply_timeline_windows(metrics, rules.baseline_lookback, add_baselines)
        .withColumn("first", coalesce(*pass_findings))
        .filter(has_enough_requests(rules) & col("first").isNotNull())
        .select(*WINDOW_KEY, "first.*")
        .withColumn("severity", severity(error_rate, col("threshold_value"), rules))
    )


def threshold_sweep(
    metrics: DataFrame,
    slas: DataFrame,
    multipliers: Sequence[float] = SWEEP_MULTIPLIERS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the findings over the full history for each rule and threshold multiplier."""
    value = col("metric_value")
    threshold = col("norm") * col("multiplier")
    findings = (
        evaluate_rules(
            add_rolling_baselines(metrics, rules).filter(has_enough_requests(rules)),
            slas,
            rules,
        )
        .withColumn(
            "multiplier",
            explode(lit([float(multiplier) for multiplier in multipliers])),
        )
        .filter(is_above(value, threshold))
        .withColumn("grade", severity(value, threshold, rules))
        .select("anomaly_type", "multiplier", "service", "grade")
    )
    param_grid = [
        {"anomaly_type": anomaly_type, "multiplier": multiplier}
        for anomaly_type in (ERROR_SURGE, LATENCY_SPIKE)
        for multiplier in multipliers
    ]
    placeholders = create_literal_df(
        metrics.sparkSession, param_grid, "anomaly_type string, multiplier double"
    )
    severity_counts = [
        count_if(col("grade") == level).alias(f"{level}_count")
        for level in ("medium", "high", "critical")
    ]
    return (
        union_all([findings, placeholders])
        .groupBy("anomaly_type", "multiplier")
        .agg(
            count("grade").alias("finding_count"),
            count_distinct("service").alias("service_count"),
            *severity_counts,
        )
    )


def compute_sla_compliance(
    metrics: DataFrame, slas: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute latency SLA compliance per service and UTC day, over the minutes with traffic."""
    is_breach = col("avg_latency_ms") > col("sla_ms")
    return (
        attach_sla(metrics.filter(col("request_count") > 0), slas, rules)
        .groupBy("service", utc_date("window_start").alias("metric_date"), "sla_ms")
        .agg(
            count("*").alias("minute_count"),
            count_if(is_breach).alias("breach_minutes"),
            F.sum(when(is_breach, col("request_count")).otherwise(0)).alias(
                "breach_requests"
            ),
            (count_if(~is_breach) / count("*")).alias("compliance"),
        )
    )
