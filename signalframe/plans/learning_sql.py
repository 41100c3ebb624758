"""DuckDB reference queries for the model-independent outputs of ``plans.learning``."""

LABELLED_MINUTES = """
SELECT window_start, service, EXISTS (
    SELECT 1 FROM fault_episodes e
    WHERE e.service = m.service
        AND started_at < window_end AND (ended_at IS NULL OR ended_at > window_start)
) AS is_faulty
FROM service_metrics m
"""

PREVIOUS_COUNTS = """
SELECT window_start, service, request_count,
    lag(request_count) OVER (PARTITION BY service ORDER BY window_start) AS previous_count
FROM service_metrics
WHERE request_count > 0
QUALIFY previous_count IS NOT NULL AND window_start >= TIMESTAMPTZ '2025-03-10 00:00:00Z'
"""
