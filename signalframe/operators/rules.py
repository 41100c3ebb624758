"""Error surge and latency spike detection rules, and the findings they produce."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from signalframe.functions.text import format_millis, format_percent, concat_text
from signalframe.schemas import ERROR_SURGE, LATENCY_SPIKE, SLAS
from signalframe.session import create_literal_df
from signalframe.settings import DEFAULT_RULES, DEFAULT_SLAS, Rules

# A value must exceed a threshold by more than this, so floating-point error cannot fire a rule.
TOLERANCE = 1e-9

# The metric label and value formatter used to describe each anomaly type.
_DESCRIPTION_FORMATS = {
    ERROR_SURGE: ("Error rate", format_percent),
    LATENCY_SPIKE: ("Avg latency", format_millis),
}


def build_default_slas(spark: SparkSession) -> DataFrame:
    rows = [
        {"service": service, "sla_ms": sla_ms}
        for service, sla_ms in DEFAULT_SLAS.items()
    ]
    return create_literal_df(spark, rows, SLAS.ddl)


def attach_sla(
    metrics: DataFrame, slas: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add each row's latency SLA. Spark broadcasts ``slas`` automatically if it is small enough."""
    return metrics.join(slas, "service", "left").fillna(
        {"sla_ms": rules.default_sla_ms}
    )


def is_above(value: Column, threshold: Column) -> Column:
    return value - threshold > TOLERANCE


def has_enough_requests(rules: Rules) -> Column:
    return col("request_count") >= rules.min_requests


def severity(value: Column, threshold: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the severity level of a value that exceeds its threshold."""
    return (
        when(is_above(value, threshold * rules.critical_factor), "critical")
        .when(is_above(value, threshold * rules.high_factor), "high")
        .otherwise("medium")
    )


def build_rule_checks(rules: Rules) -> list[Column]:
    """Build one struct column per rule, for metric rows with baselines and an SLA.

    Each struct holds the evaluated metric value, the reference value (``norm``) that is multiplied
    to get the threshold, and a ``fired`` flag.
    """

    def build_check(
        anomaly_type: str, metric_name: str, reference_value: Column, multiplier: float
    ) -> Column:
        threshold = reference_value * multiplier
        fired = has_enough_requests(rules) & is_above(col(metric_name), threshold)
        return struct(
            lit(anomaly_type).alias("anomaly_type"),
            lit(metric_name).alias("metric_name"),
            col(metric_name).alias("metric_value"),
            reference_value.alias("norm"),
            threshold.alias("threshold_value"),
            coalesce(fired, lit(False)).alias("fired"),
        )

    baseline_rate = coalesce("baseline_error_rate", lit(rules.fallback_error_rate))
    return [
        build_check(ERROR_SURGE, "error_rate", baseline_rate, rules.error_multiplier),
        build_check(
            LATENCY_SPIKE, "avg_latency_ms", col("sla_ms"), rules.latency_multiplier
        ),
    ]


def breaks_any_rule(rules: Rules) -> Column:
    error_check, latency_check = build_rule_checks(rules)
    return error_check["fired"] | latency_check["fired"]


def evaluate_rules(
    metrics: DataFrame, slas: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Explode each metric row with baselines into one row per rule, whether or not it fired."""
    return attach_sla(metrics, slas, rules).select(
        "*", inline(array(*build_rule_checks(rules)))
    )


def apply_rules(
    metrics: DataFrame, slas: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one finding per fired rule (up to two) for each metric row with baselines."""
    baseline_rate = col("baseline_error_rate")
    baseline_latency = col("baseline_latency_ms")
    baseline = when(col("anomaly_type") == ERROR_SURGE, baseline_rate).otherwise(
        baseline_latency
    )
    return (
        evaluate_rules(metrics, slas, rules)
        # The first predicate is implied by the second, but drops healthy rows before the explode.
        .filter(breaks_any_rule(rules) & col("fired"))
        .withColumn("baseline_value", baseline)
        .withColumn(
            "severity", severity(col("metric_value"), col("threshold_value"), rules)
        )
        .drop("fired", "norm")
    )


def description() -> Column:
    """Format a finding as one line, such as ``Error rate 20.00% exceeds threshold 6.00%``.

    The baseline, if present, is appended in parentheses. Returns null for an unknown anomaly type
    or a null threshold.
    """
    messages = []
    for anomaly_type, (metric_label, formatter) in _DESCRIPTION_FORMATS.items():
        value = formatter(col("metric_value"))
        threshold = formatter(col("threshold_value"))
        baseline_suffix = concat_text(
            " (baseline: ", formatter(col("baseline_value")), ")"
        )
        message = concat_text(
            metric_label,
            " ",
            value,
            " exceeds threshold ",
            threshold,
            coalesce(baseline_suffix, lit("")),
        )
        messages.append(when(col("anomaly_type") == anomaly_type, message))
    return coalesce(*messages)


def named_metric_value() -> Column:
    """Return the error rate or mean latency selected by ``metric_name``, or null for other names."""
    metric_name = col("metric_name")
    return when(metric_name == "error_rate", col("error_rate")).when(
        metric_name == "avg_latency_ms", col("avg_latency_ms")
    )
