"""DuckDB reference queries for ``plans.detection``."""

from signalframe.plans.metrics_sql import MINUTE_METRICS

FINDING_SELECT_LIST = """window_start, window_end, service, anomaly_type, severity, metric_name, metric_value,
    baseline_value, threshold_value"""

IS_NEW = """NOT EXISTS (
    SELECT 1 FROM anomalies a
    WHERE a.window_start = f.window_start AND a.service = f.service
        AND a.anomaly_type = f.anomaly_type AND NOT a.resolved
)"""


def _severity_sql(value: str, threshold: str) -> str:
    return f"""CASE WHEN {value} > {threshold} + 1e-9 THEN
        CASE WHEN {value} > 2 * {threshold} + 1e-9 THEN 'critical'
            WHEN {value} > 1.5 * {threshold} + 1e-9 THEN 'high' ELSE 'medium' END
        END"""


def rolling_baselines_sql(metrics: str) -> str:
    """Build SQL that adds rolling baselines to a metrics table or parenthesized subquery."""
    return f"""
SELECT *, count(*) OVER history AS window_count,
    avg(error_rate) OVER history AS baseline_error_rate,
    avg(avg_latency_ms) OVER history AS baseline_latency_ms,
    median(avg_latency_ms) OVER history AS median_latency_ms
FROM {metrics}
WINDOW history AS (
    PARTITION BY service ORDER BY epoch(window_start) RANGE BETWEEN 3540 PRECEDING AND 300 PRECEDING
)
"""


def rule_evaluation_sql(metrics_query: str) -> str:
    """Build SQL that evaluates both detection rules on a query of metrics with baselines."""
    return f"""
WITH scored AS ({metrics_query}),
checks AS (
    SELECT *, 'error_surge' AS anomaly_type, 'error_rate' AS metric_name,
        error_rate AS metric_value, baseline_error_rate AS baseline_value,
        coalesce(baseline_error_rate, 0.05) AS norm, 3 * norm AS threshold_value
    FROM scored
    UNION ALL
    SELECT scored.*, 'latency_spike', 'avg_latency_ms', avg_latency_ms, baseline_latency_ms,
        coalesce(sla_ms, 200) AS norm, 2 * norm
    FROM scored LEFT JOIN service_slas USING (service)
)
SELECT *, {_severity_sql("metric_value", "threshold_value")} AS severity,
    request_count >= 10 AND severity IS NOT NULL AS fired
FROM checks
"""


EVALUATED_HISTORY = rule_evaluation_sql(rolling_baselines_sql("service_metrics"))

SERVICE_BASELINES = """
SELECT service, count(*) AS window_count, avg(error_rate) AS baseline_error_rate,
    avg(avg_latency_ms) AS baseline_latency_ms, median(avg_latency_ms) AS median_latency_ms
FROM service_metrics
WHERE window_start >= TIMESTAMPTZ '2025-03-10 00:00:00Z'
    AND window_start < TIMESTAMPTZ '2025-03-10 00:55:00Z'
GROUP BY service
"""

ROLLING_BASELINES = f"""
SELECT window_start, service, window_count, baseline_error_rate, baseline_latency_ms,
    median_latency_ms
FROM ({rolling_baselines_sql("service_metrics")})
"""

CLEAN_BASELINES = """
WITH RECURSIVE minutes AS (
    SELECT service, error_rate FROM service_metrics WHERE request_count >= 10 AND error_rate >= 0
),
trims AS (
    SELECT service, 0 AS step, avg(error_rate) AS mean, count(*) AS kept
    FROM minutes GROUP BY service
    UNION ALL
    SELECT service, step + 1, avg(error_rate), count(*)
    FROM trims JOIN minutes USING (service)
    WHERE error_rate <= 3 * mean + 1e-9
    GROUP BY service, step, kept
    HAVING count(*) < kept
)
SELECT service, arg_min(mean, step) AS raw_baseline, arg_max(mean, step) AS clean_baseline,
    min(kept) AS kept_count, max(kept) - min(kept) AS removed_count, max(step) AS rounds
FROM trims GROUP BY service
"""

ANOMALIES_FROM_EVENTS = f"""
SELECT {FINDING_SELECT_LIST}, request_count FROM ({rule_evaluation_sql(rolling_baselines_sql(f"({MINUTE_METRICS})"))}) WHERE fired
"""

_RECENT_WITH_BASELINES = f"""
SELECT * FROM service_metrics LEFT JOIN ({SERVICE_BASELINES}) USING (service)
WHERE window_start >= TIMESTAMPTZ '2025-03-10 00:55:00Z'
"""

DETECTED_ANOMALIES = f"""
SELECT {FINDING_SELECT_LIST}, TIMESTAMPTZ '2025-03-10 01:00:00Z' AS detected_at, false AS resolved
FROM ({rule_evaluation_sql(_RECENT_WITH_BASELINES)}) f
WHERE fired AND {IS_NEW}
"""

BACKFILLED_ANOMALIES = f"""
SELECT {FINDING_SELECT_LIST}, window_end AS detected_at, {IS_NEW} AS is_new
FROM ({EVALUATED_HISTORY}) f WHERE fired
"""

REPLAYED_DETECTOR_PASSES = f"""
WITH passes AS (
    SELECT window_start, service, error_rate, window_start + to_minutes(delay) AS detected_at
    FROM service_metrics, range(1, 6) AS delays(delay)
    WHERE request_count >= 10
),
timeline AS (
    SELECT *, detected_at AS moment FROM passes
    UNION ALL BY NAME
    SELECT service, window_start AS moment, error_rate AS past_rate FROM service_metrics
),
scored AS (
    SELECT window_start, service, detected_at, error_rate,
        avg(past_rate) OVER (
            PARTITION BY service ORDER BY epoch(moment)
            RANGE BETWEEN 3600 PRECEDING AND 360 PRECEDING
        ) AS baseline_value,
        3 * coalesce(baseline_value, 0.05) AS threshold_value
    FROM timeline
)
SELECT *, {_severity_sql("error_rate", "threshold_value")} AS severity
FROM scored
WHERE severity IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY window_start, service ORDER BY detected_at) = 1
"""

THRESHOLD_SWEEP = f"""
WITH settings AS (
    SELECT anomaly_type, multiplier::DOUBLE AS multiplier
    FROM (VALUES ('error_surge'), ('latency_spike')) AS kinds(anomaly_type),
        (VALUES (1.5), (2), (3), (4), (5)) AS multipliers(multiplier)
),
findings AS (
    SELECT anomaly_type, multiplier, service,
        {_severity_sql("metric_value", "(multiplier * norm)")} AS grade
    FROM ({EVALUATED_HISTORY}) JOIN settings USING (anomaly_type)
    WHERE request_count >= 10 AND grade IS NOT NULL
)
SELECT anomaly_type, multiplier, count(grade) AS finding_count,
    count(DISTINCT service) AS service_count,
    count(*) FILTER (grade = 'medium') AS medium_count,
    count(*) FILTER (grade = 'high') AS high_count,
    count(*) FILTER (grade = 'critical') AS critical_count
FROM settings LEFT JOIN findings USING (anomaly_type, multiplier)
GROUP BY anomaly_type, multiplier
"""

SLA_COMPLIANCE = """
SELECT service, window_start::DATE AS metric_date, limit_ms AS sla_ms, count(*) AS minute_count,
    count(*) FILTER (avg_latency_ms > limit_ms) AS breach_minutes,
    coalesce(sum(request_count) FILTER (avg_latency_ms > limit_ms), 0)::BIGINT AS breach_requests,
    (minute_count - breach_minutes) / minute_count AS compliance
FROM (
    SELECT m.*, coalesce(sla_ms, 200) AS limit_ms
    FROM service_metrics m LEFT JOIN service_slas USING (service)
)
WHERE request_count > 0
GROUP BY 1, 2, 3
"""

FINDING_DESCRIPTIONS = """
SELECT id, CASE anomaly_type
    WHEN 'error_surge' THEN
        printf('Error rate %.2f%% exceeds', metric_value * 100)
        || printf(' threshold %.2f%%', threshold_value * 100)
        || coalesce(printf(' (baseline: %.2f%%)', baseline_value * 100), '')
    WHEN 'latency_spike' THEN
        printf('Avg latency %.1fms exceeds threshold %.1fms', metric_value, threshold_value)
        || coalesce(printf(' (baseline: %.1fms)', baseline_value), '')
    END AS description
FROM anomalies
"""

_NAMED_METRIC_VALUE = """CASE metric_name
    WHEN 'error_rate' THEN error_rate WHEN 'avg_latency_ms' THEN avg_latency_ms END"""

RECHECKED_ANOMALIES = f"""
SELECT a.id, metric_value, threshold_value, {_NAMED_METRIC_VALUE} AS final_value,
    CASE WHEN final_value IS NULL OR threshold_value IS NULL THEN 'unknown'
        WHEN final_value > threshold_value AND request_count >= 10 THEN 'confirmed'
        ELSE 'cleared' END AS verdict
FROM anomalies a LEFT JOIN service_metrics USING (window_start, service)
"""

RESOLVED_ANOMALIES = f"""
WITH recoveries AS (
    SELECT a.id, min(m.window_end) AS recovered_at
    FROM anomalies a JOIN service_metrics m USING (service)
    WHERE NOT resolved AND m.window_start >= a.window_end AND request_count >= 10
        AND {_NAMED_METRIC_VALUE} <= threshold_value
    GROUP BY a.id
)
SELECT id, recovered_at IS NOT NULL OR resolved AS resolved,
    coalesce(recovered_at, resolved_at) AS resolved_at, recovered_at IS NOT NULL AS was_updated
FROM anomalies LEFT JOIN recoveries USING (id)
"""

ANOMALY_RUNS = """
SELECT service, anomaly_type, min(window_start) AS run_start, max(window_end) AS run_end,
    count(*) AS anomaly_count, count(DISTINCT window_start) AS window_count,
    max(metric_value) AS peak_value, count(*) FILTER (NOT resolved) AS open_count,
    arg_max(severity, list_position(['low', 'medium', 'high', 'critical'], severity))
        AS worst_severity
FROM (
    SELECT *, epoch(window_start) / 60
        - dense_rank() OVER (PARTITION BY service, anomaly_type ORDER BY window_start) AS island
    FROM anomalies
)
GROUP BY service, anomaly_type, island
"""
