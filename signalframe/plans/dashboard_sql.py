"""DuckDB reference queries for ``plans.dashboard``."""

OVERVIEW_BY_RANGE = """
SELECT range_hours, total_requests, avg_error_rate, anomalies_detected, active_anomalies
FROM (
    SELECT range_hours, TIMESTAMPTZ '2025-03-10 01:00:00Z' - to_hours(range_hours) AS start
    FROM (VALUES (1), (3), (6), (12), (24)) AS ranges(range_hours)
),
LATERAL (
    SELECT coalesce(sum(request_count), 0)::BIGINT AS total_requests,
        coalesce(avg(error_rate), 0) AS avg_error_rate
    FROM service_metrics WHERE window_start >= start
),
LATERAL (
    SELECT count(*) AS anomalies_detected, count(*) FILTER (NOT resolved) AS active_anomalies
    FROM anomalies WHERE detected_at >= start
)
"""

DASHBOARD_HEADLINE = f"""
SELECT * EXCLUDE (range_hours),
    (
        SELECT count(*) FROM incident_summaries JOIN anomalies a ON a.id = anomaly_id
        WHERE created_at >= TIMESTAMPTZ '2025-03-09 22:00:00Z'
    ) AS incident_count,
    printf('%,d', total_requests) AS total_requests_text,
    printf('%.2f%%', avg_error_rate * 100) AS avg_error_rate_text
FROM ({OVERVIEW_BY_RANGE})
WHERE range_hours = 3
"""

RECENT_METRICS = """
SELECT * EXCLUDE (id, p50_latency_ms, created_at) FROM service_metrics
WHERE window_start >= TIMESTAMPTZ '2025-03-10 00:00:00Z'
ORDER BY window_start DESC, service
"""

RECENT_ANOMALIES = """
SELECT * EXCLUDE (resolved_at) FROM anomalies
WHERE detected_at >= TIMESTAMPTZ '2025-03-09 01:00:00Z'
ORDER BY detected_at DESC, id DESC
"""

INCIDENT_FEED = """
SELECT s.* EXCLUDE (anomaly_id), severity, anomaly_type
FROM incident_summaries s JOIN anomalies a ON a.id = anomaly_id
WHERE created_at >= TIMESTAMPTZ '2025-03-09 01:00:00Z'
ORDER BY created_at DESC, s.id DESC
"""

METRIC_SERIES = """
SELECT service, window_start,
    unnest(['request_count', 'error_rate', 'avg_latency_ms', 'p95_latency_ms']) AS series,
    unnest([request_count::DOUBLE, error_rate, avg_latency_ms, p95_latency_ms]) AS series_value
FROM service_metrics
"""

ANOMALY_TIMELINE = """
SELECT id, detected_at, service, anomaly_type, severity, description, severity_size, color
FROM anomalies LEFT JOIN (
    VALUES ('low', 10, 'blue'), ('medium', 20, 'yellow'), ('high', 30, 'orange'),
        ('critical', 40, 'red')
) AS styles(severity, severity_size, color) USING (severity)
"""

ANOMALY_LISTING = """
SELECT id, strftime(detected_at, '%Y-%m-%d %H:%M:%S') AS detected_text,
    service, anomaly_type, severity, description, resolved,
    CASE severity WHEN 'medium' THEN '#ffffcc' WHEN 'high' THEN '#ffe6cc'
        WHEN 'critical' THEN '#ffcccc' END AS highlight
FROM anomalies
"""

INCIDENT_CARDS = """
SELECT s.id,
    CASE severity WHEN 'low' THEN '🟢' WHEN 'medium' THEN '🟡' WHEN 'high' THEN '🟠'
        WHEN 'critical' THEN '🔴' ELSE '⚪' END
        || ' ' || s.service || ' - ' || anomaly_type
        || strftime(created_at, ' (%Y-%m-%d %H:%M)') AS title,
    strftime(time_window_start, '%Y-%m-%d %H:%M:%S')
        || strftime(time_window_end, ' to %Y-%m-%d %H:%M:%S') AS window_text,
    upper(severity) AS severity_text, summary, possible_causes, affected_metrics, llm_model
FROM incident_summaries s JOIN anomalies a ON a.id = anomaly_id
"""

ERROR_RATE_BY_SERVICE = """
SELECT service, avg(error_rate) AS avg_error_rate FROM service_metrics GROUP BY service
"""

LATEST_METRICS = """
SELECT window_start, service, request_count, error_rate FROM service_metrics
ORDER BY window_start DESC, service LIMIT 5
"""

LATEST_ANOMALIES = """
SELECT id, detected_at, service, anomaly_type, severity FROM anomalies
ORDER BY detected_at DESC NULLS LAST, id DESC LIMIT 5
"""

DASHBOARD_VIEW_ROWS = f"""
SELECT view_name, id, shown_at, service, severity, amount, color, label, body FROM (
    SELECT unnest(['request_count', 'error_rate', 'avg_latency_ms', 'p95_latency_ms']) AS view_name,
        id, window_start AS shown_at, service,
        unnest([request_count::DOUBLE, error_rate, avg_latency_ms, p95_latency_ms]) AS amount
    FROM service_metrics
    UNION ALL BY NAME
    SELECT 'timeline' AS view_name, id, detected_at AS shown_at, service, severity,
        severity_size::DOUBLE AS amount, color, anomaly_type AS label, description AS body
    FROM ({ANOMALY_TIMELINE})
    UNION ALL BY NAME
    SELECT 'listing' AS view_name, id, detected_at AS shown_at, a.service, a.severity,
        highlight AS color, detected_text AS label, a.description AS body
    FROM ({ANOMALY_LISTING}) JOIN anomalies a USING (id)
    UNION ALL BY NAME
    SELECT 'cards' AS view_name, s.id, created_at AS shown_at, s.service, severity,
        title AS label, s.summary AS body
    FROM ({INCIDENT_CARDS}) c JOIN incident_summaries s ON s.id = c.id
        JOIN anomalies a ON a.id = anomaly_id
)
WHERE shown_at >= TIMESTAMPTZ '2025-03-09 01:00:00Z'
"""
