"""Store maintenance: data quality checks, retention, statistics and table profiling."""

import re
from datetime import datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct

from signalframe.functions.time import timestamp_literal
from signalframe.operators.joins import union_all
from signalframe.operators.quality import CHECK_LOOKBACK, build_quality_report
from signalframe.schemas import CORE_TABLES, METRICS
from signalframe.session import create_literal_df, run_concurrently
from signalframe.settings import RETENTION
from signalframe.side_tables import RETENTION_TABLES
from signalframe.sources.store import Store
from signalframe.sources.tables import DeleteResult, StoredTable

_STATISTICS_SCHEMA = (
    "table_name string, column_name string, "
    "row_count bigint, null_count bigint, distinct_estimate bigint"
)


def expire_metrics(
    store: Store, as_of: datetime, retention: timedelta = RETENTION
) -> DeleteResult:
    """Delete metric rows whose window started more than ``retention`` before ``as_of``."""
    return store.metrics.expire(as_of - retention)


def expire_incidents(
    store: Store, as_of: datetime, retention: timedelta = RETENTION
) -> dict[str, DeleteResult]:
    """Delete summaries created before the retention cutoff, then anomalies resolved before it.

    Unresolved anomalies are retained regardless of age. Deletes do not cascade.
    """
    cutoff = timestamp_literal(as_of - retention)
    summaries_result = store.summaries.expire(as_of - retention)
    anomalies_result = store.anomalies.delete(
        col("resolved") & (col("resolved_at") < cutoff)
    )
    return {"anomalies": anomalies_result, "summaries": summaries_result}


def expire_log_tables(
    store: Store, as_of: datetime, retention: timedelta = RETENTION
) -> None:
    """Delete expired rows from the job log tables that exist in the store.

    Logs used as streaming sources expire in whole hours only. Rewriting a partial hour would
    redeliver its remaining rows, and the detector would evaluate them without their expired
    baselines.
    """
    for spec in filter(store.has, RETENTION_TABLES):
        store.table(spec).expire(as_of - retention)


def maintain(
    store: Store, as_of: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """Validate the last hour of metrics, apply retention, compact, then refresh statistics.

    Returns one row with the invalid row counts and each table's deleted and retained row counts.
    Invalid rows never fail the run.
    """
    with store.locked(METRICS):
        recent_df = store.metrics.read(since=as_of - CHECK_LOOKBACK)
        counts = (
            build_quality_report(recent_df, as_of, ["scoped"])
            .drop("check_mode")
            .first()
            .asDict()
        )
    retention_tasks = [
        partial(job, store, as_of, retention)
        for job in (expire_metrics, expire_incidents)
    ]
    metrics_result, incident_results = run_concurrently(store.spark, retention_tasks)
    for name, result in {"metrics": metrics_result, **incident_results}.items():
        counts |= {f"{name}_deleted": result.deleted, f"{name}_kept": result.kept}
    expire_log_tables(store, as_of, retention)
    run_concurrently(
        store.spark,
        [partial(_maintain_table, store.table(spec)) for spec in CORE_TABLES],
    )
    return create_literal_df(
        store.spark, [counts], ", ".join(f"{name} bigint" for name in counts)
    )


def _maintain_table(table: StoredTable) -> None:
    # Upserts rewrite whole time partitions, so only appended tables accumulate small files.
    if table.spec.sparse:
        table.compact()
    table.analyze()


def refresh_statistics(store: Store) -> DataFrame:
    """Analyze the three core tables and return the updated catalog statistics per column."""
    tasks = [
        partial(_compute_table_statistics, store.table(spec)) for spec in CORE_TABLES
    ]
    column_stats = [
        stats for table in run_concurrently(store.spark, tasks) for stats in table
    ]
    return create_literal_df(store.spark, column_stats, _STATISTICS_SCHEMA)


def _compute_table_statistics(table: StoredTable) -> list[dict[str, Any]]:
    def describe(column: str = "") -> dict[str, str]:
        rows = table.spark.sql(f"DESCRIBE EXTENDED {table.name} {column}").collect()
        return {row[0]: row[1] for row in rows}

    table.analyze()
    row_count = int(re.search(r"(\d+) rows", describe()["Statistics"]).group(1))
    stats_by_column = {column: describe(column) for column in table.spec.columns}
    return [
        {
            "table_name": table.spec.name,
            "column_name": column,
            "row_count": row_count,
            "null_count": int(stats["num_nulls"]),
            "distinct_estimate": int(stats["distinct_count"]),
        }
        for column, stats in stats_by_column.items()
    ]


def profile_tables(store: Store) -> DataFrame:
    """Scan the core tables and return each column's position, row count and non-null count."""

    def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
        column_profiles = [
            struct(
                lit(table_name).alias("table_name"),
                lit(column).alias("column_name"),
                lit(position).alias("column_position"),
                count("*").alias("row_count"),
                count(column).alias("filled_count"),
            )
            for position, column in enumerate(df.columns, start=1)
        ]
        return df.agg(array(*column_profiles).alias("entries")).select(
            inline("entries")
        )

    return union_all(
        [profile_columns(spec.name, store.table(spec).read()) for spec in CORE_TABLES]
    )
