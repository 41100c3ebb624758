"""Recheck recorded anomalies, resolve them and merge them into contiguous runs."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, lit, when

from signalframe.functions.text import map_lookup
from signalframe.functions.time import DAY, HOUR, MINUTE, floor_time, shift_time
from signalframe.operators.joins import join_on_skewed_key
from signalframe.operators.rules import has_enough_requests, named_metric_value
from signalframe.operators.timeline import with_daily_runs, with_whole_runs
from signalframe.schemas import SEVERITIES, WINDOW_KEY
from signalframe.settings import DEFAULT_RULES, Rules

_RULE_METRICS = ("error_rate", "avg_latency_ms")
_RECOVERY_SEARCH_COLUMNS = (
    "id",
    "service",
    "window_end",
    "metric_name",
    "threshold_value",
)


def recheck_anomalies(
    anomalies: DataFrame, metrics: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Re-evaluate anomalies detected on partial windows against the final window metrics."""
    final_metrics = metrics.select(*WINDOW_KEY, "request_count", *_RULE_METRICS)
    value = named_metric_value()
    threshold = col("threshold_value")
    verdict = (
        when(value.isNull() | threshold.isNull(), "unknown")
        .when((value > threshold) & has_enough_requests(rules), "confirmed")
        .otherwise("cleared")
    )
    return anomalies.join(final_metrics, list(WINDOW_KEY), "left").select(
        "id",
        "metric_value",
        threshold,
        value.alias("final_value"),
        verdict.alias("verdict"),
    )


def resolve_recovered_anomalies(
    anomalies: DataFrame, metrics: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the open anomalies whose service has recovered, marked as resolved.

    The recovery time is the end of the first subsequent minute with enough requests and a value
    at or below the anomaly's threshold. To avoid joining each anomaly to every later minute, the
    search narrows from days to hours to minutes, pruning on the minimum value in each span.
    """
    minute_metrics = metrics.filter(has_enough_requests(rules)).select(
        "service", col("window_start").alias("start"), *_RULE_METRICS
    )
    hourly_minimums = _aggregate_span_minimums(minute_metrics, HOUR)
    daily_minimums = _aggregate_span_minimums(hourly_minimums, DAY)

    open_anomalies = anomalies.filter(~col("resolved"))
    candidates = _prune_candidate_spans(
        join_on_skewed_key(open_anomalies, daily_minimums, ["service"], spread_by="id"),
        DAY,
    )
    for spans, duration, parent_duration in (
        (hourly_minimums, HOUR, DAY),
        (minute_metrics, MINUTE, HOUR),
    ):
        child_spans = spans.withColumn("lead", floor_time("start", parent_duration))
        candidates = _prune_candidate_spans(
            candidates.join(child_spans, ["service", "lead"]), duration
        )

    return (
        open_anomalies.join(candidates.select("id", "lead"), "id")
        .withColumns({"resolved": lit(True), "resolved_at": shift_time("lead", MINUTE)})
        .drop("lead")
    )


def _aggregate_span_minimums(spans: DataFrame, duration: timedelta) -> DataFrame:
    minimums = [F.min(name).alias(name) for name in _RULE_METRICS]
    return spans.groupBy("service", floor_time("start", duration).alias("start")).agg(
        *minimums
    )


def _prune_candidate_spans(candidates: DataFrame, duration: timedelta) -> DataFrame:
    """Keep at most two spans per anomaly whose minimum is at or below its threshold.

    In the span containing the end of the anomaly's window, that minimum may predate the anomaly.
    The first qualifying span after the window is guaranteed to contain a recovery.
    """
    ends_after_window = shift_time("start", duration) > col("window_end")
    return (
        candidates.filter(
            ends_after_window & (named_metric_value() <= col("threshold_value"))
        )
        .groupBy(
            *_RECOVERY_SEARCH_COLUMNS,
            (col("start") >= col("window_end")).alias("is_certain")
        )
        .agg(F.min("start").alias("lead"))
        .drop("is_certain")
    )


def merge_anomaly_runs(anomalies: DataFrame) -> DataFrame:
    """Merge anomalies with contiguous windows into runs, per service and anomaly type."""
    key = ["service", "anomaly_type"]
    severity_rank = map_lookup(
        "severity", {name: rank for rank, name in enumerate(SEVERITIES)}
    )
    spans = anomalies.groupBy(*key, "window_start").agg(
        F.max("window_end").alias("window_end"),
        count("*").alias("anomaly_count"),
        lit(1).alias("window_count"),
        F.max("metric_value").alias("peak_value"),
        count_if(~col("resolved")).alias("open_count"),
        F.max(severity_rank).alias("grade"),
    )
    for with_runs in (with_daily_runs, with_whole_runs):
        spans = (
            with_runs(spans, key)
            .groupBy(*key, col("run_start").alias("window_start"))
            .agg(
                F.max("window_end").alias("window_end"),
                F.sum("anomaly_count").alias("anomaly_count"),
                F.sum("window_count").alias("window_count"),
                F.max("peak_value").alias("peak_value"),
                F.sum("open_count").alias("open_count"),
                F.max("grade").alias("grade"),
            )
        )
    return (
        spans.withColumnsRenamed({"window_start": "run_start", "window_end": "run_end"})
        .withColumn("worst_severity", get(lit(list(SEVERITIES)), col("grade")))
        .drop("grade")
    )
