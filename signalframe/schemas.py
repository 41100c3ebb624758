"""Schemas of the tables that the library reads and writes."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and partitioning.

    ``key`` is the natural key, ``time_column`` determines a stored row's partition, and
    ``required`` lists the columns that should never be null. A ``sparse`` table is low-volume,
    mostly appended to, and partitioned by day, with daily subpartitions on ``second_time_column``
    if set. A ``streamed`` table is an append-only log that grows with every batch and may be a
    streaming source, so it is partitioned by hour and its files are never rewritten.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    time_column: str | None = None
    required: tuple[str, ...] = ()
    sparse: bool = False
    second_time_column: str | None = None
    streamed: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


ERROR_SURGE = "error_surge"
LATENCY_SPIKE = "latency_spike"
SEVERITIES = ("low", "medium", "high", "critical")

WINDOW_KEY = ("window_start", "service")
FINDING_KEY = (*WINDOW_KEY, "anomaly_type")

WINDOW_COLUMNS = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "service": "string",
}
MEASURES = {
    "request_count": "bigint",
    "error_count": "bigint",
    "error_rate": "double",
    "avg_latency_ms": "double",
    "p50_latency_ms": "double",
    "p95_latency_ms": "double",
    "p99_latency_ms": "double",
}
PERCENTILES = {"p50_latency_ms": 0.5, "p95_latency_ms": 0.95, "p99_latency_ms": 0.99}
_REQUIRED_MEASURES = tuple(name for name in MEASURES if name not in PERCENTILES)

# Output columns of a detection rule.
FINDING_COLUMNS = {
    **WINDOW_COLUMNS,
    "anomaly_type": "string",
    "severity": "string",
    "metric_name": "string",
    "metric_value": "double",
    "baseline_value": "double",
    "threshold_value": "double",
}

# Result of the LLM calls for one anomaly.
OUTCOME_COLUMNS = {
    "attempts": "bigint",
    "reply_id": "bigint",
    "llm_model": "string",
    "response": "string",
    "failure": "string",
}

EVENTS = TableSpec(
    "request_events",
    {
        "event_time": "timestamp",
        "service": "string",
        "endpoint": "string",
        "latency_ms": "int",
        "status_code": "int",
    },
)

MESSAGES = TableSpec(
    "raw_events",
    {
        "topic_partition": "bigint",
        "topic_offset": "bigint",
        "received_at": "timestamp",
        "payload": "string",
    },
)

METRICS = TableSpec(
    "service_metrics",
    {"id": "bigint", **WINDOW_COLUMNS, **MEASURES, "created_at": "timestamp"},
    key=WINDOW_KEY,
    time_column="window_start",
    required=("id", *WINDOW_COLUMNS, *_REQUIRED_MEASURES),
)

UPDATES = TableSpec(
    "metric_updates",
    {"batch_id": "bigint", **WINDOW_COLUMNS, **MEASURES},
    key=("batch_id", *WINDOW_KEY),
    time_column="window_start",
    required=("batch_id", *WINDOW_COLUMNS, *_REQUIRED_MEASURES),
    streamed=True,
)

ANOMALIES = TableSpec(
    "anomalies",
    {
        "id": "bigint",
        "detected_at": "timestamp",
        **FINDING_COLUMNS,
        "description": "string",
        "resolved": "boolean",
        "resolved_at": "timestamp",
    },
    key=(*FINDING_KEY, "detected_at"),
    time_column="window_start",
    required=(
        "id",
        *WINDOW_COLUMNS,
        "anomaly_type",
        "severity",
        "metric_name",
        "metric_value",
    ),
    sparse=True,
    second_time_column="detected_at",
)

SUMMARIES = TableSpec(
    "incident_summaries",
    {
        "id": "bigint",
        "created_at": "timestamp",
        "anomaly_id": "bigint",
        "service": "string",
        "time_window_start": "timestamp",
        "time_window_end": "timestamp",
        "summary": "string",
        "possible_causes": "string",
        "affected_metrics": "string",
        "llm_model": "string",
    },
    key=("anomaly_id",),
    time_column="created_at",
    required=(
        "id",
        "anomaly_id",
        "service",
        "time_window_start",
        "time_window_end",
        "summary",
    ),
    sparse=True,
)

REPLIES = TableSpec(
    "model_replies",
    {
        "reply_id": "bigint",
        "anomaly_id": "bigint",
        "called_at": "timestamp",
        "llm_model": "string",
        "elapsed_ms": "int",
        "failure": "string",
        "response": "string",
    },
)

EPISODES = TableSpec(
    "fault_episodes",
    {
        "episode_id": "bigint",
        "service": "string",
        "fault_type": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
    },
)

CALLS = TableSpec(
    "service_calls", {"caller": "string", "callee": "string", "seen_at": "timestamp"}
)

SLAS = TableSpec("service_slas", {"service": "string", "sla_ms": "double"})

CORE_TABLES = (METRICS, ANOMALIES, SUMMARIES)
