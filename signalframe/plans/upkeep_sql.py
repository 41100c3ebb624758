"""DuckDB SQL equivalents of the queries in ``plans.upkeep``."""

from signalframe.schemas import CORE_TABLES

_IS_FRESH = "window_start >= TIMESTAMPTZ '2025-03-10 00:55:00Z'"
_RETENTION_CUTOFF = "TIMESTAMPTZ '2025-03-03 01:00:00Z'"

STORE_INVENTORY = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, '{column}' AS column_name,
        {position} AS column_position, count(*) AS row_count, count({column}) AS filled_count
    FROM {spec.name}"""
    for spec in CORE_TABLES
    for position, column in enumerate(spec.columns, start=1)
)

ACTIVE_SERVICES = f"SELECT DISTINCT service FROM service_metrics WHERE {_IS_FRESH}"

HEALTH_REPORT = f"""
SELECT count(*) FILTER ({_IS_FRESH}) AS recent_metric_count,
    recent_metric_count > 0 AS is_fresh,
    (SELECT count(*) FROM anomalies WHERE detected_at >= TIMESTAMPTZ '2025-03-10 00:50:00Z')
        AS recent_anomaly_count,
    count(*) AS metrics_count,
    (SELECT count(*) FROM anomalies) AS anomalies_count,
    (SELECT count(*) FROM incident_summaries) AS summaries_count,
    (SELECT coalesce(list(service ORDER BY service), []) FROM ({ACTIVE_SERVICES}))
        AS active_services
FROM service_metrics
"""

SERVICE_FRESHNESS = f"""
SELECT service, max(window_start) AS last_window_start,
    date_diff('second', last_window_start, TIMESTAMPTZ '2025-03-10 01:00:00Z') AS age_seconds,
    count(*) FILTER ({_IS_FRESH}) AS recent_windows, recent_windows > 0 AS is_active
FROM service_metrics GROUP BY service
"""


def _quality_counts_sql(mode: str, scope: str) -> str:
    return f"""
SELECT '{mode}' AS check_mode,
    count(*) FILTER ((service IS NULL OR request_count IS NULL OR error_rate IS NULL) {scope})
        AS null_count,
    count(*) FILTER ((request_count < 0 OR error_count < 0 OR avg_latency_ms < 0) {scope})
        AS negative_count,
    count(*) FILTER ((avg_latency_ms > 30000 OR error_rate > 1) {scope}) AS outlier_count
FROM (SELECT *, window_start >= TIMESTAMPTZ '2025-03-10 00:00:00Z' AS recent FROM service_metrics)
"""


QUALITY_REPORT = f"""
{_quality_counts_sql("scoped", "AND recent")}
UNION ALL {_quality_counts_sql("literal", "OR recent")}
UNION ALL {_quality_counts_sql("all", "")}
"""


def _not_null_check_sql(table: str, nullable_columns: str) -> str:
    return f"""SELECT '{table}', 'not_null', (SELECT count(*) FROM {table}) - count(*)
        FROM {table} WHERE COLUMNS(* EXCLUDE ({nullable_columns})) IS NOT NULL"""


def _uniqueness_check_sql(
    table: str, check_name: str, key: str, where: str = "true"
) -> str:
    return f"""SELECT '{table}', '{check_name}', count(*) - count(DISTINCT row({key}))
        FROM {table} WHERE {where}"""


_PERCENTILES = "p50_latency_ms, p95_latency_ms, p99_latency_ms"
_NULLABLE_ANOMALY_COLUMNS = (
    "detected_at, baseline_value, threshold_value, description, resolved, resolved_at"
)
_NULLABLE_SUMMARY_COLUMNS = "created_at, possible_causes, affected_metrics, llm_model"
_FINDING_KEY = "window_start, service, anomaly_type"

CONSTRAINT_AUDIT = " UNION ALL ".join(
    [
        """SELECT 'incident_summaries' AS table_name, 'foreign_key' AS check_name,
            count(*) AS violation_count
        FROM incident_summaries WHERE anomaly_id NOT IN (SELECT id FROM anomalies)""",
        _not_null_check_sql("service_metrics", f"{_PERCENTILES}, created_at"),
        _not_null_check_sql("metric_updates", _PERCENTILES),
        _not_null_check_sql("anomalies", _NULLABLE_ANOMALY_COLUMNS),
        _not_null_check_sql("incident_summaries", _NULLABLE_SUMMARY_COLUMNS),
        *[
            _uniqueness_check_sql(spec.name, "primary_key", "id")
            for spec in CORE_TABLES
        ],
        _uniqueness_check_sql(
            "service_metrics", "unique_window", "window_start, service"
        ),
        _uniqueness_check_sql(
            "metric_updates", "unique_window", "window_start, service"
        ),
        _uniqueness_check_sql(
            "anomalies", "one_open_finding", _FINDING_KEY, "NOT resolved"
        ),
        _uniqueness_check_sql("incident_summaries", "one_summary", "anomaly_id"),
    ]
)

RETAINED_METRICS = (
    f"SELECT * FROM service_metrics WHERE window_start >= {_RETENTION_CUTOFF}"
)

_RETENTION_CTES = f"""
WITH kept_metrics AS ({RETAINED_METRICS}),
kept_anomalies AS (
    SELECT * FROM anomalies WHERE (resolved AND resolved_at < {_RETENTION_CUTOFF}) IS NOT TRUE
),
kept_summaries AS (
    SELECT * FROM incident_summaries WHERE (created_at < {_RETENTION_CUTOFF}) IS NOT TRUE
)
"""

RETAINED_INCIDENTS = f"""
{_RETENTION_CTES}
SELECT 'anomalies' AS table_name, id, service, false AS is_orphan FROM kept_anomalies
UNION ALL
SELECT 'incident_summaries', id, service, anomaly_id NOT IN (SELECT id FROM kept_anomalies)
FROM kept_summaries
"""

MAINTENANCE_REPORT = f"""
{_RETENTION_CTES}
SELECT null_count, negative_count, outlier_count,
    (SELECT count(*) FROM service_metrics ANTI JOIN kept_metrics USING (id)) AS metrics_deleted,
    (SELECT count(*) FROM kept_metrics) AS metrics_kept,
    (SELECT count(*) FROM anomalies ANTI JOIN kept_anomalies USING (id)) AS anomalies_deleted,
    (SELECT count(*) FROM kept_anomalies) AS anomalies_kept,
    (SELECT count(*) FROM incident_summaries ANTI JOIN kept_summaries USING (id))
        AS summaries_deleted,
    (SELECT count(*) FROM kept_summaries) AS summaries_kept
FROM ({_quality_counts_sql("scoped", "AND recent")})
"""
