"""DuckDB reference queries for ``plans.dependencies``."""

_CALL_PAIRS_CTE = "pairs AS (SELECT DISTINCT caller, callee FROM service_calls WHERE caller <> callee)"


def _correlation_sql(column: str) -> str:
    return f"""CASE WHEN min(a.{column}) < max(a.{column}) AND min(b.{column}) < max(b.{column})
        THEN corr(a.{column}, b.{column}) END"""


SERVICE_CORRELATION = f"""
WITH {_CALL_PAIRS_CTE}
SELECT caller, callee, count(*) AS shared_minutes,
    {_correlation_sql("request_count")} AS traffic_corr,
    {_correlation_sql("error_rate")} AS error_corr,
    {_correlation_sql("avg_latency_ms")} AS latency_corr
FROM pairs
JOIN service_metrics a ON a.service = caller
JOIN service_metrics b ON b.service = callee AND b.window_start = a.window_start
GROUP BY caller, callee
HAVING count(*) >= 30
"""

BLAST_RADIUS = f"""
WITH RECURSIVE {_CALL_PAIRS_CTE},
services AS (
    SELECT caller AS service FROM service_calls
    UNION SELECT callee FROM service_calls WHERE callee IS NOT NULL
),
reach(service, dependant, hops) USING KEY (service, dependant) AS (
    SELECT service, service, 0 FROM services
    UNION ALL
    SELECT DISTINCT r.service, caller, hops + 1
    FROM reach r JOIN pairs ON callee = dependant
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.reach seen
        WHERE seen.service = r.service AND seen.dependant = caller
    )
)
SELECT service, count(*) FILTER (hops = 1) AS direct_count, count(*) - 1 AS total_count,
    max(hops) AS max_hops
FROM reach GROUP BY service
"""

ROOT_CAUSE_CANDIDATES = f"""
WITH RECURSIVE {_CALL_PAIRS_CTE},
troubled AS (SELECT DISTINCT window_start, service FROM anomalies),
reach(window_start, service, reached, depth) USING KEY (window_start, service, reached) AS (
    SELECT window_start, service, service, 0 FROM troubled
    UNION ALL
    SELECT DISTINCT r.window_start, r.service, callee, depth + 1
    FROM reach r
    JOIN pairs ON caller = reached
    JOIN troubled t ON t.service = callee AND t.window_start = r.window_start
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.reach seen
        WHERE seen.window_start = r.window_start AND seen.service = r.service
            AND seen.reached = callee
    )
)
SELECT window_start, service, first(reached ORDER BY depth DESC, reached) AS root_service,
    max(depth) AS hops, count(*) - 1 AS reached_count
FROM reach GROUP BY window_start, service
"""

INCIDENT_CLUSTERS = f"""
WITH RECURSIVE {_CALL_PAIRS_CTE},
related AS (
    SELECT caller AS one, callee AS other FROM pairs
    UNION SELECT callee, caller FROM pairs
    UNION SELECT service, service FROM anomalies
),
links AS (
    SELECT a.id AS source, b.id AS target
    FROM anomalies a JOIN related ON one = a.service JOIN anomalies b ON b.service = other
    WHERE abs(epoch(a.window_start) - epoch(b.window_start)) <= 60
),
reach AS (
    SELECT id, id AS reached FROM anomalies
    UNION SELECT id, target FROM reach JOIN links ON source = reached
),
members AS (SELECT id, min(reached) AS incident_id FROM reach GROUP BY id)
SELECT id AS anomaly_id, incident_id, count(*) OVER incident AS anomaly_count,
    count(DISTINCT service) OVER incident AS service_count,
    min(window_start) OVER incident AS incident_start, max(window_end) OVER incident AS incident_end
FROM anomalies JOIN members USING (id)
WINDOW incident AS (PARTITION BY incident_id)
"""
