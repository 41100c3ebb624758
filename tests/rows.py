"""Helpers for building test rows. Times are given in minutes after ``START``."""

import json
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from signalframe import schemas
from signalframe.schemas import TableSpec

START = datetime(2025, 3, 10, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_INPUT_TABLES = [spec for spec in vars(schemas).values() if isinstance(spec, TableSpec)]


def at(minutes: float | None, seconds: float = 0) -> datetime | None:
    return (
        None if minutes is None else START + timedelta(minutes=minutes, seconds=seconds)
    )


def make_event(
    minute, service="checkout", latency=100, status=200, endpoint="/cart"
) -> dict:
    return {
        "event_time": at(minute),
        "service": service,
        "endpoint": endpoint,
        "latency_ms": latency,
        "status_code": status,
    }


def payload(*args, **fields) -> str:
    return json.dumps(make_event(*args, **fields), default=datetime.isoformat)


def make_message(offset, text, minute=0, partition=0) -> dict:
    return {
        "topic_partition": partition,
        "topic_offset": offset,
        "received_at": at(minute),
        "payload": text,
    }


def make_metric(
    minute, service="checkout", requests=100, errors=0, latency=100.0, **overrides
) -> dict:
    return {
        "window_start": at(minute),
        "window_end": at(minute + 1),
        "service": service,
        "request_count": requests,
        "error_count": errors,
        "error_rate": errors / requests if requests else 0.0,
        "avg_latency_ms": latency,
        "p50_latency_ms": latency,
        "p95_latency_ms": latency,
        "p99_latency_ms": latency,
        "created_at": at(minute + 1),
        **overrides,
    }


def make_anomaly(
    row_id, minute, service="checkout", kind=schemas.ERROR_SURGE, **overrides
) -> dict:
    return {
        "id": row_id,
        "detected_at": at(minute + 1),
        "window_start": at(minute),
        "window_end": at(minute + 1),
        "service": service,
        "anomaly_type": kind,
        "severity": "high",
        "metric_name": (
            "error_rate" if kind == schemas.ERROR_SURGE else "avg_latency_ms"
        ),
        "metric_value": 0.3,
        "baseline_value": 0.05,
        "threshold_value": 0.15,
        "resolved": False,
        **overrides,
    }


def summary(row_id, anomaly_id, minute=0, **overrides) -> dict:
    return {
        "id": row_id,
        "created_at": at(minute + 2),
        "anomaly_id": anomaly_id,
        "service": "checkout",
        "time_window_start": at(minute),
        "time_window_end": at(minute + 1),
        "summary": "Errors rose.",
        **overrides,
    }


def make_reply(row_id, anomaly_id, response, **overrides) -> dict:
    return {
        "reply_id": row_id,
        "anomaly_id": anomaly_id,
        "called_at": at(row_id),
        "llm_model": "small",
        "response": response,
        **overrides,
    }


def make_episode(
    row_id, start, end, service="checkout", kind=schemas.ERROR_SURGE
) -> dict:
    return {
        "episode_id": row_id,
        "service": service,
        "fault_type": kind,
        "started_at": at(start),
        "ended_at": at(end),
    }


def with_sequential_ids(rows: list[dict]) -> list[dict]:
    return [{**row, "id": row_id} for row_id, row in enumerate(rows, start=1)]


def make_arrow_table(spec: TableSpec, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in spec.columns.items()]
    )
    return pa.Table.from_pylist(rows, schema)


def make_dataframe(spark: SparkSession, spec: TableSpec, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows) if rows else [], spec.ddl)


def write_snapshot(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write a Parquet snapshot of all input tables. Any missing from ``tables`` are empty."""
    for spec in _INPUT_TABLES:
        table = make_arrow_table(spec, tables.get(spec.name, []))
        pq.write_table(table, output_dir / f"{spec.name}.parquet")
    return str(output_dir)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


class FileStreamSource:
    """A streaming source that tests write to one Parquet file at a time."""

    def __init__(self, spark: SparkSession, spec: TableSpec, base_dir: Path) -> None:
        self._spark = spark
        self._spec = spec
        self._folder = base_dir / spec.name
        self._files = 0
        self._folder.mkdir()

    def stream(self) -> DataFrame:
        return self._spark.readStream.schema(self._spec.ddl).parquet(str(self._folder))

    def deliver(self, rows: list[dict]) -> None:
        self._files += 1
        staging_path = self._folder / f"_{self._files}"
        pq.write_table(make_arrow_table(self._spec, rows), staging_path)
        staging_path.rename(self._folder / f"{self._files}.parquet")
