"""DuckDB reference queries for ``plans.faults``."""

from signalframe.plans.detection_sql import EVALUATED_HISTORY

RULE_ACCURACY = f"""
SELECT service, anomaly_type,
    count(*) FILTER (fired AND faulty) AS hits,
    count(*) FILTER (fired AND NOT faulty) AS false_alarms,
    count(*) FILTER (NOT fired AND faulty) AS misses,
    count(*) FILTER (NOT fired AND NOT faulty) AS quiet,
    hits / nullif(hits + false_alarms, 0) AS precision_rate,
    hits / nullif(hits + misses, 0) AS recall_rate
FROM (
    SELECT service, anomaly_type, fired, EXISTS (
        SELECT 1 FROM fault_episodes e
        WHERE e.service = j.service AND fault_type = anomaly_type
            AND started_at < window_end AND (ended_at IS NULL OR ended_at > window_start)
    ) AS faulty
    FROM ({EVALUATED_HISTORY}) j
)
GROUP BY service, anomaly_type
"""

DETECTION_DELAY = """
SELECT episode_id, count(a.id) AS anomaly_count, min(detected_at) AS first_detected_at,
    (epoch_us(first_detected_at) - epoch_us(started_at)) / 1e6 AS delay_seconds,
    coalesce(delay_seconds <= 60, false) AS within_target
FROM fault_episodes e LEFT JOIN anomalies a
    ON a.service = e.service AND anomaly_type = fault_type
    AND window_end > started_at AND (ended_at IS NULL OR window_start < ended_at)
GROUP BY episode_id, started_at
"""

FAULT_IMPACT = """
SELECT episode_id, service, fault_type, count(*) AS request_count,
    count(*) FILTER (status_code >= 400) AS error_count,
    count(DISTINCT endpoint) AS endpoint_count,
    avg(latency_ms) AS avg_latency_ms, max(latency_ms) AS max_latency_ms
FROM fault_episodes JOIN request_events USING (service)
WHERE event_time >= started_at AND (ended_at IS NULL OR event_time < ended_at)
GROUP BY episode_id, service, fault_type
"""
