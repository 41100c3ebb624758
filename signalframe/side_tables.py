"""Auxiliary tables that jobs store alongside the three core tables, each created on first use."""

from dataclasses import replace

from signalframe.schemas import (
    EVENTS,
    FINDING_COLUMNS,
    FINDING_KEY,
    MEASURES,
    OUTCOME_COLUMNS,
    PERCENTILES,
    UPDATES,
    WINDOW_COLUMNS,
    WINDOW_KEY,
    TableSpec,
)

# Metric updates that could not be merged because the service or mean latency is missing.
REJECTED_UPDATES = replace(
    UPDATES, name="rejected_updates", sparse=True, streamed=False
)

# All distinct requests seen so far, used to deduplicate redelivered messages.
SEEN_REQUESTS = replace(
    EVENTS,
    name="seen_requests",
    key=tuple(EVENTS.columns),
    time_column="event_time",
    streamed=True,
)

# Per-minute metrics over deduplicated requests.
DISTINCT_METRICS = TableSpec(
    "distinct_request_metrics",
    {
        **WINDOW_COLUMNS,
        **{name: MEASURES[name] for name in MEASURES if name not in PERCENTILES},
    },
    key=WINDOW_KEY,
    time_column="window_start",
)

# The metric update that triggered each anomaly raised while its window was still open.
FIRST_FINDINGS = TableSpec(
    "first_findings",
    {"batch_id": "bigint", **FINDING_COLUMNS},
    key=(*FINDING_KEY, "batch_id"),
    time_column="window_start",
    sparse=True,
)

# Streaming narrator state per anomaly: the prompt, the attempts so far and the response, if any.
NARRATIONS = TableSpec(
    "narrations",
    {
        "anomaly_id": "bigint",
        "detected_at": "timestamp",
        **WINDOW_COLUMNS,
        "metric_name": "string",
        "facts": "string",
        "prompt": "string",
        **OUTCOME_COLUMNS,
        "first_called_at": "timestamp",
        "called_at": "timestamp",
    },
    key=("anomaly_id",),
    time_column="detected_at",
    sparse=True,
)

# The summaries and anomalies that the feed has received, with their creation or detection time.
FEED_INPUTS = TableSpec(
    "feed_inputs",
    {
        "is_summary": "boolean",
        "id": "bigint",
        "anomaly_id": "bigint",
        "time": "timestamp",
        "service": "string",
        "severity": "string",
        "anomaly_type": "string",
        "summary": "string",
    },
    key=("is_summary", "id"),
    time_column="time",
    sparse=True,
)

# Summaries joined to their anomalies.
INCIDENT_FEED = TableSpec(
    "incident_feed",
    {
        "id": "bigint",
        "anomaly_id": "bigint",
        "created_at": "timestamp",
        "detected_at": "timestamp",
        "service": "string",
        "severity": "string",
        "anomaly_type": "string",
        "summary": "string",
    },
    key=("id",),
    time_column="created_at",
    sparse=True,
)

# Out-of-order windows (older than the service's latest report), ignored by silence detection.
IGNORED_REPORTS = TableSpec(
    "ignored_reports",
    WINDOW_COLUMNS,
    key=WINDOW_KEY,
    time_column="window_start",
    streamed=True,
)

# Out-of-order anomalies (older than their channel's latest), which triggered no notification.
IGNORED_ANOMALIES = TableSpec(
    "ignored_anomalies",
    {
        "anomaly_id": "bigint",
        "service": "string",
        "anomaly_type": "string",
        "severity": "string",
        "detected_at": "timestamp",
    },
    key=("anomaly_id",),
    time_column="detected_at",
    sparse=True,
)

# Each service's latest window, and whether a silence alert is open for the gap after it.
LAST_REPORTS = TableSpec(
    "last_reports", {**WINDOW_COLUMNS, "is_alerted": "boolean"}, key=("service",)
)

# One row per alert; ``silent_until`` is null until the service resumes reporting.
SILENCE_ALERTS = TableSpec(
    "silence_alerts",
    {"service": "string", "silent_from": "timestamp", "silent_until": "timestamp"},
    key=("service", "silent_from"),
    time_column="silent_from",
)

# Notifications for on-call staff.
OUTBOX = TableSpec(
    "outbox",
    {
        "anomaly_id": "bigint",
        "service": "string",
        "anomaly_type": "string",
        "severity": "string",
        "detected_at": "timestamp",
        "suppressed_before": "bigint",
    },
    key=("anomaly_id",),
    time_column="detected_at",
    sparse=True,
)

# Notification state per service and anomaly type: the last notified anomaly, the anomaly count
# since then (inclusive), and the last anomaly seen.
LAST_NOTIFICATIONS = TableSpec(
    "last_notifications",
    {
        "service": "string",
        "anomaly_type": "string",
        "anomaly_id": "bigint",
        "detected_at": "timestamp",
        "weight": "bigint",
        "last_seen": "struct<detected_at: timestamp, id: bigint>",
    },
    key=("service", "anomaly_type"),
)

# One row per health check run.
HEALTH_REPORTS = TableSpec(
    "health_reports",
    {
        "checked_at": "timestamp",
        "recent_metric_count": "bigint",
        "is_fresh": "boolean",
        "recent_anomaly_count": "bigint",
        "metrics_count": "bigint",
        "anomalies_count": "bigint",
        "summaries_count": "bigint",
        "active_services": "array<string>",
    },
    key=("checked_at",),
    time_column="checked_at",
    sparse=True,
)

# Side tables with retention based on their time column, like the metrics table.
RETENTION_TABLES = (
    UPDATES,
    REJECTED_UPDATES,
    SEEN_REQUESTS,
    DISTINCT_METRICS,
    FIRST_FINDINGS,
    NARRATIONS,
    FEED_INPUTS,
    INCIDENT_FEED,
    IGNORED_REPORTS,
    IGNORED_ANOMALIES,
    OUTBOX,
    HEALTH_REPORTS,
)
SIDE_TABLES = (*RETENTION_TABLES, LAST_REPORTS, SILENCE_ALERTS, LAST_NOTIFICATIONS)
