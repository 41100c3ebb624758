"""DuckDB reference queries for ``plans.narration``."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]+"

TRIMMED_REPLIES = f"""
SELECT * REPLACE (regexp_replace(response, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g') AS response)
FROM model_replies
"""

UNEXPLAINED_ANOMALIES = "SELECT * FROM anomalies WHERE id NOT IN (SELECT anomaly_id FROM incident_summaries)"

PENDING_ANOMALIES = f"""
SELECT * EXCLUDE (resolved, resolved_at),
    row_number() OVER (ORDER BY detected_at DESC, id DESC) AS queue_position,
    queue_position <= 5 AS in_next_pass
FROM ({UNEXPLAINED_ANOMALIES})
WHERE detected_at >= TIMESTAMPTZ '2025-03-10 00:50:00Z'
"""

ANOMALY_CONTEXT = """
SELECT a.id, window_start, window_end, service, anomaly_type, severity,
    m.id IS NOT NULL AS has_metrics,
    request_count, error_count, error_rate, avg_latency_ms, p95_latency_ms, p99_latency_ms
FROM anomalies a LEFT JOIN service_metrics m USING (window_start, window_end, service)
"""

# The output of ``build_prompts``, excluding the free-text prompt column.
PROMPT_FACTS = """
SELECT a.id AS anomaly_id, concat_ws(
    chr(10),
    'Time Window: ' || strftime(window_start, '%Y-%m-%d %H:%M:%S')
        || ' to ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || ' UTC',
    'Service: ' || service,
    'Anomaly Type: ' || anomaly_type,
    'Severity: ' || severity,
    CASE WHEN m.id IS NOT NULL THEN concat_ws(
        chr(10),
        '- Total Requests: ' || request_count,
        '- Error Count: ' || error_count,
        '- Error Rate: ' || printf('%.2f%%', error_rate * 100),
        '- Avg Latency: ' || printf('%.1fms', avg_latency_ms),
        '- P95 Latency: ' || coalesce(printf('%.1fms', p95_latency_ms), 'n/a'),
        '- P99 Latency: ' || coalesce(printf('%.1fms', p99_latency_ms), 'n/a')
    ) END,
    printf('Baseline %s: %.2f', metric_name, nullif(baseline_value, 0)),
    printf('Current %s: %.2f', metric_name, metric_value),
    'Threshold: ' || coalesce(printf('%.2f', threshold_value), 'n/a')
) AS facts
FROM anomalies a LEFT JOIN service_metrics m USING (window_start, window_end, service)
"""

REPLY_SECTIONS = f"""
WITH answers AS (SELECT * FROM ({TRIMMED_REPLIES}) WHERE response <> ''),
lines AS (
    SELECT reply_id, number, regexp_replace(piece, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g') AS line,
        CASE WHEN line ILIKE '%possible%' AND (line ILIKE '%cause%' OR line ILIKE '%root%')
                THEN 'causes'
            WHEN line ILIKE '%recommend%' OR line ILIKE '%action%' THEN 'actions' END AS heading
    FROM answers, unnest(string_split(response, chr(10))) WITH ORDINALITY AS pieces(piece, number)
),
placed AS (
    SELECT *, coalesce(
        last_value(heading IGNORE NULLS) OVER (PARTITION BY reply_id ORDER BY number), 'summary'
    ) AS section
    FROM lines
),
sections AS (
    SELECT reply_id,
        string_agg(line, ' ' ORDER BY number) FILTER (section = 'summary') AS opening,
        string_agg(line, ' ' ORDER BY number) FILTER (section = 'causes') AS causes,
        string_agg(line, ' ' ORDER BY number) FILTER (section = 'actions') AS actions
    FROM placed WHERE heading IS NULL AND line <> '' GROUP BY reply_id
)
SELECT reply_id, anomaly_id, coalesce(opening, left(response, 200)) AS summary,
    coalesce(causes, 'Multiple potential factors may have contributed to this anomaly.')
        AS possible_causes,
    coalesce(actions, 'Monitor service health and investigate underlying infrastructure.')
        AS recommended_actions
FROM answers LEFT JOIN sections USING (reply_id)
"""


def _summaries_sql(anomalies_query: str, replies_source: str) -> str:
    """Build SQL that derives each anomaly's summary from its first reply in ``replies_source``."""
    return f"""
SELECT a.id AS anomaly_id, service,
    window_start AS time_window_start, window_end AS time_window_end,
    summary || ' ' || recommended_actions AS summary, possible_causes,
    metric_name AS affected_metrics, llm_model
FROM ({anomalies_query}) a
JOIN ({REPLY_SECTIONS}) s ON s.anomaly_id = a.id
JOIN model_replies USING (reply_id)
WHERE reply_id IN (SELECT min(reply_id) FROM {replies_source} GROUP BY anomaly_id)
"""


NARRATED_INCIDENTS = _summaries_sql(
    f"SELECT * FROM ({PENDING_ANOMALIES}) WHERE in_next_pass", "model_replies"
)

NARRATED_BACKLOG = _summaries_sql(
    UNEXPLAINED_ANOMALIES, f"({TRIMMED_REPLIES}) WHERE response <> ''"
)

NARRATION_COVERAGE = """
SELECT detected_at::DATE AS detected_date, severity, count(*) AS anomaly_count,
    count(*) FILTER (summaries > 0) AS narrated_count,
    count(*) FILTER (summaries = 0 AND detected_at >= TIMESTAMPTZ '2025-03-10 00:50:00Z')
        AS pending_count,
    anomaly_count - narrated_count - pending_count AS abandoned_count,
    avg(wait) AS avg_wait_seconds, max(wait) AS max_wait_seconds
FROM (
    SELECT a.id, detected_at, severity, count(s.id) AS summaries,
        (epoch_us(min(created_at)) - epoch_us(detected_at)) / 1e6 AS wait
    FROM anomalies a LEFT JOIN incident_summaries s ON anomaly_id = a.id
    WHERE detected_at IS NOT NULL
    GROUP BY a.id, detected_at, severity
)
GROUP BY 1, 2
"""

MODEL_CALL_HEALTH = f"""
SELECT llm_model, date_trunc('hour', called_at) AS hour_start, count(*) AS call_count,
    count(*) FILTER (response IS NULL) AS failed_count,
    count(*) FILTER (response = '') AS blank_count,
    count(*) FILTER (response <> '') AS usable_count,
    count(*) FILTER (elapsed_ms > 30000) AS slow_count,
    avg(elapsed_ms) AS avg_elapsed_ms
FROM ({TRIMMED_REPLIES})
GROUP BY 1, 2
"""
