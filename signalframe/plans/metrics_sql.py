"""DuckDB reference queries for ``plans.metrics``. These use exact percentiles."""

MEASURES = """request_count, error_count, error_rate, avg_latency_ms,
    p50_latency_ms, p95_latency_ms, p99_latency_ms"""


def minute_metrics_sql(events_source: str) -> str:
    """Build SQL that aggregates an events table or parenthesized subquery by service and minute."""
    return f"""
SELECT date_trunc('minute', event_time) AS window_start,
    date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
    service,
    count(*) AS request_count,
    count(*) FILTER (status_code >= 400) AS error_count,
    error_count / request_count AS error_rate,
    avg(latency_ms) AS avg_latency_ms,
    nullif(quantile_disc(latency_ms, 0.5), 0)::DOUBLE AS p50_latency_ms,
    nullif(quantile_disc(latency_ms, 0.95), 0)::DOUBLE AS p95_latency_ms,
    nullif(quantile_disc(latency_ms, 0.99), 0)::DOUBLE AS p99_latency_ms
FROM {events_source}
WHERE event_time IS NOT NULL AND service IS NOT NULL
GROUP BY 1, 2, 3
"""


def upsert_metrics_sql(updates_query: str) -> str:
    """Build SQL that returns ``service_metrics`` with the given updates upserted.

    ``updates_query`` must return one row per window and service.
    """
    return f"""
WITH fresh AS (SELECT * FROM ({updates_query}) WHERE avg_latency_ms IS NOT NULL),
stored AS (SELECT window_start, service, window_end, created_at, id FROM service_metrics)
SELECT window_start, coalesce(stored.window_end, fresh.window_end) AS window_end, service,
    {MEASURES},
    CASE WHEN id IS NULL THEN TIMESTAMPTZ '2025-03-10 03:00:00Z' ELSE created_at END AS created_at,
    id AS prior_id,
    CASE WHEN id IS NULL THEN 'inserted' ELSE 'replaced' END AS origin
FROM fresh LEFT JOIN stored USING (window_start, service)
UNION ALL
SELECT window_start, window_end, service, {MEASURES}, created_at, id, 'kept'
FROM service_metrics ANTI JOIN fresh USING (window_start, service)
"""


MINUTE_METRICS = minute_metrics_sql("request_events")

_LATEST_UPDATES = """
SELECT * FROM metric_updates
WHERE service IS NOT NULL AND avg_latency_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY window_start, service ORDER BY batch_id DESC) = 1
"""

UPSERTED_METRICS = (
    f"SELECT * EXCLUDE (origin) FROM ({upsert_metrics_sql(_LATEST_UPDATES)})"
)

BACKFILLED_METRICS = f"""
SELECT * EXCLUDE (created_at, prior_id) FROM ({upsert_metrics_sql(MINUTE_METRICS)})
"""

RECONCILED_METRICS = f"""
SELECT window_start, service,
    e.request_count AS event_requests, e.error_count AS event_errors,
    m.request_count AS stored_requests, m.error_count AS stored_errors,
    CASE WHEN m.id IS NULL THEN 'missing'
        WHEN e.request_count = m.request_count AND e.error_count = m.error_count THEN 'equal'
        ELSE 'differs' END AS verdict
FROM ({MINUTE_METRICS}) e LEFT JOIN service_metrics m USING (window_start, service)
"""

HOURLY_METRICS = """
SELECT date_trunc('hour', window_start) AS hour_start, service, count(*) AS minute_count,
    sum(m.request_count)::BIGINT AS request_count,
    sum(m.error_count)::BIGINT AS error_count,
    sum(m.error_count) / sum(m.request_count) AS error_rate,
    sum(m.avg_latency_ms * m.request_count) / sum(m.request_count) AS avg_latency_ms,
    max(p99_latency_ms) AS worst_p99_ms
FROM service_metrics m
WHERE m.request_count > 0
GROUP BY 1, 2
"""

TOP_FAILING_ENDPOINTS = """
SELECT service, hour_start,
    row_number() OVER (
        PARTITION BY service, hour_start ORDER BY error_count DESC, endpoint
    )::INTEGER AS error_rank,
    endpoint, request_count, error_count, error_count / request_count AS error_rate, avg_latency_ms
FROM (
    SELECT service, date_trunc('hour', event_time) AS hour_start, endpoint,
        count(*) AS request_count, count(*) FILTER (status_code >= 400) AS error_count,
        avg(latency_ms) AS avg_latency_ms
    FROM request_events
    WHERE event_time IS NOT NULL AND service IS NOT NULL AND endpoint IS NOT NULL
    GROUP BY 1, 2, 3
)
WHERE error_count > 0
QUALIFY error_rank <= 3
"""
