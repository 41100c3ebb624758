"""Data quality checks for value ranges, key uniqueness, referential integrity and stable ids."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
    zeroifnull,
)

from signalframe.functions.hashing import row_id
from signalframe.functions.time import HOUR, is_recent
from signalframe.operators.joins import union_all
from signalframe.schemas import (
    ANOMALIES,
    FINDING_KEY,
    METRICS,
    SUMMARIES,
    UPDATES,
    WINDOW_KEY,
    TableSpec,
)

CHECK_MODES = ("scoped", "literal", "all")
CHECK_LOOKBACK = HOUR
MAX_PLAUSIBLE_LATENCY_MS = 30_000


def build_quality_report(
    metrics: DataFrame, as_of: datetime, modes: Sequence[str] = CHECK_MODES
) -> DataFrame:
    """Count metric rows with null, negative and outlier values in a single scan.

    Returns one row per mode. ``scoped`` counts invalid rows from the last hour, and ``all`` counts
    them regardless of age. ``literal`` counts rows that are invalid *or* recent, for comparison
    with monitors that define the checks that way.
    """
    checks = {
        "null_count": _any_null(["service", "request_count", "error_rate"]),
        "negative_count": least("request_count", "error_count", "avg_latency_ms") < 0,
        "outlier_count": (col("avg_latency_ms") > MAX_PLAUSIBLE_LATENCY_MS)
        | (col("error_rate") > 1),
    }
    recent = is_recent("window_start", as_of, CHECK_LOOKBACK)

    def apply_mode(is_invalid: Column, mode: str) -> Column:
        return {
            "scoped": is_invalid & recent,
            "literal": is_invalid | recent,
            "all": is_invalid,
        }[mode]

    def build_mode_report(mode: str) -> Column:
        counts = [
            count_if(apply_mode(is_invalid, mode)).alias(name)
            for name, is_invalid in checks.items()
        ]
        return struct(lit(mode).alias("check_mode"), *counts)

    return metrics.agg(array(*map(build_mode_report, modes)).alias("reports")).select(
        inline("reports")
    )


def audit_constraints(
    metrics: DataFrame, updates: DataFrame, anomalies: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Count not-null, uniqueness and foreign key violations, as Parquet enforces none of these."""
    tables_with_ids = [
        (METRICS, metrics),
        (ANOMALIES, anomalies),
        (SUMMARIES, summaries),
    ]
    tables = [*tables_with_ids, (UPDATES, updates)]
    checks = [
        *[
            (spec, "not_null", _to_unit_counts(df.filter(_any_null(spec.required))))
            for spec, df in tables
        ],
        *[
            (spec, "primary_key", _count_duplicates(df, ["id"]))
            for spec, df in tables_with_ids
        ],
        (METRICS, "unique_window", _count_duplicates(metrics, WINDOW_KEY)),
        (UPDATES, "unique_window", _count_duplicates(updates, WINDOW_KEY)),
        (
            ANOMALIES,
            "one_open_finding",
            _count_duplicates(anomalies.filter(~col("resolved")), FINDING_KEY),
        ),
        (SUMMARIES, "one_summary", _count_duplicates(summaries, SUMMARIES.key)),
        (SUMMARIES, "foreign_key", _find_orphaned_references(summaries, anomalies)),
    ]
    violation_counts = [
        violations.agg(
            lit(spec.name).alias("table_name"),
            lit(check_name).alias("check_name"),
            zeroifnull(F.sum("count")).alias("violation_count"),
        )
        for spec, check_name, violations in checks
    ]
    return union_all(violation_counts)


def flag_orphans(summaries: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Add ``is_orphan``, which is true when a summary references a missing anomaly."""
    anomaly_ids = anomalies.select(
        col("id").alias("anomaly_id"), lit(False).alias("is_orphan")
    )
    return summaries.join(anomaly_ids, "anomaly_id", "left").fillna({"is_orphan": True})


def compute_stable_row_ids(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each row's current id, its natural key hash and the number of rows with that key."""
    key = struct(*spec.key).alias("key")
    duplicate_keys = (
        df.groupBy(*spec.key).count().filter(col("count") > 1).select(key, "count")
    )
    return (
        df.select("id", key)
        .join(duplicate_keys, "key", "left")
        .select("id", "key.*", "count")
        .select(
            lit(spec.name).alias("table_name"),
            "id",
            row_id(spec).alias("row_id"),
            coalesce("count", lit(1)).alias("key_rows"),
        )
    )


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, [col(name).isNull() for name in columns])


def _to_unit_counts(df: DataFrame) -> DataFrame:
    return df.select(lit(1).alias("count"))


def _count_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.groupBy(*key).agg((count("*") - 1).alias("count"))


def _find_orphaned_references(summaries: DataFrame, anomalies: DataFrame) -> DataFrame:
    reference_counts = summaries.groupBy(col("anomaly_id").alias("id")).count()
    return reference_counts.join(anomalies, "id", "left_anti")
