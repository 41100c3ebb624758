"""Build prompts from anomalies and parse model responses into incident summaries."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    when,
)

from signalframe.functions.sections import build_section_columns, split_tagged_passages
from signalframe.functions.text import (
    format_fixed,
    format_millis,
    format_percent,
    has_text,
    concat_text,
)
from signalframe.functions.time import (
    HOUR,
    floor_time,
    format_time,
    timestamp_literal,
    is_recent,
    seconds_between,
    utc_date,
)
from signalframe.operators.numbering import with_global_row_number
from signalframe.schemas import MEASURES, WINDOW_COLUMNS
from signalframe.settings import NARRATION_LOOKBACK, NARRATION_PASS_SIZE

CONTEXT_MEASURES = tuple(name for name in MEASURES if name != "p50_latency_ms")
SLOW_CALL_MS = 30_000

PROMPT_ROLE = "You help the engineer on call for a fleet of web services. A limit was just broken."
PROMPT_REQUEST = (
    "Begin with a brief explanation of the figures, in no more than three sentences. Then list up "
    'to three likely causes under the heading "Possible causes:", and what to do first under the '
    'heading "Recommended actions:". Put each heading on a line of its own, and use no figures '
    "but those above."
)


def newest_first() -> list[Column]:
    """Return the deterministic sort order used to display and narrate anomalies."""
    return [desc_nulls_last("detected_at"), desc("id")]


def get_unexplained_anomalies(anomalies: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the anomalies that have no summary, including resolved ones."""
    return anomalies.join(
        summaries.select(col("anomaly_id").alias("id")), "id", "left_anti"
    )


def get_pending_anomalies(
    anomalies: DataFrame,
    summaries: DataFrame,
    as_of: datetime,
    lookback: timedelta = NARRATION_LOOKBACK,
) -> DataFrame:
    """Return the anomalies detected within ``lookback`` that have no summary."""
    return get_unexplained_anomalies(
        anomalies.filter(is_recent("detected_at", as_of, lookback)), summaries
    )


def build_narration_queue(
    pending: DataFrame, pass_size: int = NARRATION_PASS_SIZE
) -> DataFrame:
    """Add each pending anomaly's queue position and whether it is included in the next pass."""
    queue = with_global_row_number(pending, newest_first(), "queue_position")
    return queue.withColumn("in_next_pass", col("queue_position") <= pass_size)


def attach_window_metrics(anomalies: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left join each anomaly to its window's metrics, flagging matches with ``has_metrics``."""
    window_metrics = metrics.select(
        *WINDOW_COLUMNS, lit(True).alias("has_metrics"), *CONTEXT_MEASURES
    )
    return anomalies.join(window_metrics, list(WINDOW_COLUMNS), "left").fillna(
        {"has_metrics": False}
    )


def build_prompts(anomalies: DataFrame, metrics: DataFrame) -> DataFrame:
    """Build ``facts`` and ``prompt`` for each anomaly, keeping the columns its summary needs.

    Prompts contain only aggregates; individual request data is never sent to the model.
    """

    def format_fact(label: Column | str, value: Column) -> Column:
        return concat_text(label, ": ", coalesce(value.cast("string"), lit("n/a")))

    window_text = concat_text(
        format_time("window_start"), " to ", format_time("window_end"), " UTC"
    )
    metric_lines = array(
        format_fact("- Total Requests", col("request_count")),
        format_fact("- Error Count", col("error_count")),
        format_fact("- Error Rate", format_percent(col("error_rate"))),
        format_fact("- Avg Latency", format_millis(col("avg_latency_ms"))),
        format_fact("- P95 Latency", format_millis(col("p95_latency_ms"))),
        format_fact("- P99 Latency", format_millis(col("p99_latency_ms"))),
    )
    metric_name = col("metric_name")
    baseline = col("baseline_value")
    facts = concat_ws(
        "\n",
        format_fact("Time Window", window_text),
        format_fact("Service", col("service")),
        format_fact("Anomaly Type", col("anomaly_type")),
        format_fact("Severity", col("severity")),
        when(col("has_metrics"), metric_lines),
        when(
            baseline != 0,
            format_fact(
                concat_text("Baseline ", metric_name), format_fixed(baseline, 2)
            ),
        ),
        format_fact(
            concat_text("Current ", metric_name), format_fixed(col("metric_value"), 2)
        ),
        format_fact("Threshold", format_fixed(col("threshold_value"), 2)),
    )
    prompt = concat_ws("\n\n", lit(PROMPT_ROLE), "facts", lit(PROMPT_REQUEST))
    return (
        attach_window_metrics(anomalies, metrics)
        .select(
            col("id").alias("anomaly_id"),
            "detected_at",
            *WINDOW_COLUMNS,
            "metric_name",
            facts.alias("facts"),
        )
        .withColumn("prompt", prompt)
    )


def split_sections(replies: DataFrame) -> DataFrame:
    """Parse non-blank responses into ``summary``, ``possible_causes`` and ``recommended_actions``."""
    response = col("response")
    return (
        replies.filter(has_text(response))
        .withColumn("_passages", split_tagged_passages(response))
        .withColumns(build_section_columns(response, col("_passages")))
        .drop("_passages")
    )


def to_summary_rows(outcomes: DataFrame, created_at: datetime) -> DataFrame:
    """Convert successful model responses to summaries table rows, without assigning ids."""
    return split_sections(outcomes).select(
        timestamp_literal(created_at).alias("created_at"),
        "anomaly_id",
        "service",
        col("window_start").alias("time_window_start"),
        col("window_end").alias("time_window_end"),
        concat_ws(" ", "summary", "recommended_actions").alias("summary"),
        "possible_causes",
        col("metric_name").alias("affected_metrics"),
        "llm_model",
    )


def compute_narration_coverage(
    anomalies: DataFrame, summaries: DataFrame, as_of: datetime
) -> DataFrame:
    """Count narrated, pending and abandoned anomalies per UTC day and severity."""
    first_summaries = summaries.groupBy("anomaly_id").agg(
        F.min("created_at").alias("explained_at")
    )
    is_narrated = col("anomaly_id").isNotNull()
    is_within_lookback = is_recent("detected_at", as_of, NARRATION_LOOKBACK)
    wait_seconds = seconds_between("detected_at", "explained_at")
    return (
        anomalies.filter(col("detected_at").isNotNull())
        .join(first_summaries, col("id") == col("anomaly_id"), "left")
        .groupBy(utc_date("detected_at").alias("detected_date"), "severity")
        .agg(
            count("*").alias("anomaly_count"),
            count_if(is_narrated).alias("narrated_count"),
            count_if(~is_narrated & is_within_lookback).alias("pending_count"),
            count_if(~is_narrated & ~is_within_lookback).alias("abandoned_count"),
            avg(wait_seconds).alias("avg_wait_seconds"),
            F.max(wait_seconds).alias("max_wait_seconds"),
        )
    )


def compute_model_call_health(
    replies: DataFrame, slow_threshold_ms: int = SLOW_CALL_MS
) -> DataFrame:
    """Count failed, blank, usable and slow calls per model and UTC hour."""
    has_failed = col("response").isNull()
    is_usable = has_text("response")
    return replies.groupBy(
        "llm_model", floor_time("called_at", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("call_count"),
        count_if(has_failed).alias("failed_count"),
        count_if(~has_failed & ~is_usable).alias("blank_count"),
        count_if(is_usable).alias("usable_count"),
        count_if(col("elapsed_ms") > slow_threshold_ms).alias("slow_count"),
        avg("elapsed_ms").alias("avg_elapsed_ms"),
    )
