"""DuckDB batch reference queries for the final outputs of ``plans.streams``."""

from signalframe.plans.detection_sql import (
    FINDING_SELECT_LIST,
    IS_NEW,
    EVALUATED_HISTORY,
    rule_evaluation_sql,
    rolling_baselines_sql,
)
from signalframe.plans.messages_sql import VALID_EVENTS
from signalframe.plans.metrics_sql import upsert_metrics_sql, minute_metrics_sql
from signalframe.plans.narration_sql import TRIMMED_REPLIES, UNEXPLAINED_ANOMALIES


def _watermarked_events_sql(*cutoffs: str) -> str:
    """Build SQL that assigns each valid event a delivery number.

    Events are dropped if the watermark had already closed their window.
    """
    cutoffs_passed = " + ".join(
        f"(received_at >= TIMESTAMPTZ '2025-03-10 {cutoff}:00Z')::INT"
        for cutoff in cutoffs
    )
    return f"""
WITH delivered AS (SELECT *, 1 + {cutoffs_passed} AS delivery FROM ({VALID_EVENTS})),
clocks AS (
    SELECT delivery, max(max(event_time)) OVER (
        ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_before
    FROM delivered GROUP BY delivery
)
SELECT * FROM delivered JOIN clocks USING (delivery)
WHERE newest_before IS NULL
    OR date_trunc('minute', event_time) + INTERVAL 1 MINUTE > newest_before - INTERVAL 2 MINUTES
"""


_TOPIC_MINUTES = minute_metrics_sql(f"({VALID_EVENTS})")

INGESTED_METRICS = f"""
SELECT * EXCLUDE (prior_id, origin) FROM ({upsert_metrics_sql(_TOPIC_MINUTES)})
"""

_EVENTS_AROUND_RESTART = _watermarked_events_sql("01:40")

METRICS_AFTER_RESTART = f"""
SELECT window_start, window_end, service, request_count, error_count, error_rate, avg_latency_ms
FROM ({minute_metrics_sql(f"({_EVENTS_AROUND_RESTART})")})
WHERE avg_latency_ms IS NOT NULL
"""

WINDOW_REVISIONS = f"""
SELECT DISTINCT delivery, date_trunc('minute', event_time) AS window_start, service,
    count(*) OVER so_far AS request_count,
    count(*) FILTER (status_code >= 400) OVER so_far AS error_count,
    avg(latency_ms) OVER so_far AS avg_latency_ms
FROM ({_watermarked_events_sql("01:20", "01:40", "02:00")})
WINDOW so_far AS (PARTITION BY service, date_trunc('minute', event_time) ORDER BY delivery)
"""

_DISTINCT_REQUESTS = f"""(
    SELECT DISTINCT event_time, service, endpoint, latency_ms, status_code FROM ({VALID_EVENTS})
)"""

DISTINCT_REQUEST_METRICS = f"""
SELECT window_start, service, request_count, error_count, error_rate, avg_latency_ms
FROM ({minute_metrics_sql(_DISTINCT_REQUESTS)})
"""

STREAMED_FINDINGS = (
    f"SELECT {FINDING_SELECT_LIST} FROM ({EVALUATED_HISTORY}) WHERE fired"
)

_STORED_TOPIC_MINUTES = (
    f"(SELECT * FROM ({_TOPIC_MINUTES}) WHERE avg_latency_ms IS NOT NULL)"
)

# The end-to-end pipeline's output, excluding summaries because their text depends on the model.
TOPIC_FINDINGS = f"""
SELECT window_start, window_end, service, anomaly_type, severity, metric_value, threshold_value
FROM ({rule_evaluation_sql(rolling_baselines_sql(_STORED_TOPIC_MINUTES))})
WHERE fired
"""

_REVISIONS_WITH_BASELINES = """
SELECT *, NULL::DOUBLE AS baseline_latency_ms, (
    SELECT avg(m.error_rate) FROM service_metrics m
    WHERE m.service = u.service
        AND epoch(u.window_start) - epoch(m.window_start) BETWEEN 300 AND 3540
) AS baseline_error_rate
FROM metric_updates u
WHERE service IS NOT NULL AND avg_latency_ms IS NOT NULL
"""

FIRST_FINDINGS = f"""
SELECT window_start, service, anomaly_type, batch_id, severity, metric_value, threshold_value
FROM ({rule_evaluation_sql(_REVISIONS_WITH_BASELINES)}) f
WHERE fired AND {IS_NEW}
QUALIFY row_number() OVER (PARTITION BY window_start, service, anomaly_type ORDER BY batch_id) = 1
"""

NARRATION_OUTCOMES = f"""
WITH answers AS (
    SELECT * FROM ({TRIMMED_REPLIES}) WHERE response <> ''
    QUALIFY row_number() OVER (PARTITION BY anomaly_id ORDER BY reply_id) = 1
)
SELECT a.id AS anomaly_id,
    (
        SELECT count(*) FROM model_replies r
        WHERE r.anomaly_id = a.id AND (answers.reply_id IS NULL OR r.reply_id <= answers.reply_id)
    ) AS attempts,
    reply_id IS NOT NULL AS is_narrated, reply_id, llm_model, response
FROM ({UNEXPLAINED_ANOMALIES}) a LEFT JOIN answers ON answers.anomaly_id = a.id
WHERE detected_at >= TIMESTAMPTZ '2025-03-09 01:00:00Z'
"""

SILENCE_ALERTS = """
SELECT service, window_end AS silent_from,
    lead(window_start) OVER (PARTITION BY service ORDER BY window_start) AS silent_until,
    date_diff('second', silent_from, coalesce(silent_until, TIMESTAMPTZ '2025-03-10 01:00:00Z'))
        AS silent_seconds
FROM service_metrics
QUALIFY silent_seconds > 120
"""

PAIRED_INCIDENTS = """
SELECT s.id, anomaly_id, created_at, detected_at, s.service, severity, anomaly_type, summary
FROM incident_summaries s JOIN anomalies a ON a.id = anomaly_id
WHERE created_at BETWEEN detected_at AND detected_at + INTERVAL 24 HOURS
"""

NOTIFICATIONS = """
WITH RECURSIVE ordered AS (
    SELECT *,
        row_number() OVER (PARTITION BY service, anomaly_type ORDER BY detected_at, id) AS turn
    FROM anomalies WHERE detected_at IS NOT NULL
),
notified AS (
    SELECT service, anomaly_type, turn, detected_at AS sent_at, 0::BIGINT AS suppressed_before
    FROM ordered WHERE turn = 1
    UNION ALL
    SELECT service, anomaly_type, min(o.turn), min(detected_at), min(o.turn) - n.turn - 1
    FROM notified n JOIN ordered o USING (service, anomaly_type)
    WHERE detected_at >= sent_at + INTERVAL 10 MINUTES
    GROUP BY service, anomaly_type, n.turn
)
SELECT id AS anomaly_id, service, anomaly_type, severity, detected_at, suppressed_before
FROM notified JOIN ordered USING (service, anomaly_type, turn)
"""

TIMED_NARRATIONS = f"""
WITH calls AS (
    SELECT id AS anomaly_id, checked_at,
        row_number() OVER (PARTITION BY id ORDER BY checked_at) AS turn
    FROM ({UNEXPLAINED_ANOMALIES}) JOIN generate_series(
        TIMESTAMPTZ '2025-03-10 00:58:00Z', TIMESTAMPTZ '2025-03-10 01:03:00Z', INTERVAL 1 MINUTE
    ) AS checks(checked_at) ON checked_at BETWEEN detected_at AND detected_at + INTERVAL 24 HOURS
),
answers AS (
    SELECT anomaly_id, min(turn) AS turn, min(reply_id) AS reply_id FROM (
        SELECT *, row_number() OVER (PARTITION BY anomaly_id ORDER BY reply_id) AS turn
        FROM ({TRIMMED_REPLIES})
    ) WHERE response <> '' GROUP BY anomaly_id
)
SELECT anomaly_id, coalesce(max(turn) FILTER (reply_id IS NOT NULL), count(*)) AS attempts,
    min(checked_at) AS first_called_at,
    max(checked_at) FILTER (reply_id IS NOT NULL) AS narrated_at,
    max(reply_id) AS reply_id,
    CASE WHEN narrated_at IS NOT NULL THEN 'narrated'
        WHEN max(checked_at) = TIMESTAMPTZ '2025-03-10 01:03:00Z' THEN 'pending'
        ELSE 'expired' END AS status
FROM calls LEFT JOIN answers USING (anomaly_id, turn)
GROUP BY anomaly_id
"""
