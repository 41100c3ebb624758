"""Synthetic traffic and fault injection for load testing and validating the detection rules."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, timestamp_micros, when

from signalframe.functions.hashing import DeterministicRandom
from signalframe.functions.text import map_lookup
from signalframe.functions.time import MICROSECOND, SECOND, since_epoch
from signalframe.lineage import checkpoint
from signalframe.operators.episodes import (
    FAULT_FLAGS,
    get_covered_intervals,
    join_fault_intervals,
)
from signalframe.operators.evaluation import compute_rule_accuracy
from signalframe.operators.joins import union_all
from signalframe.operators.metrics import aggregate_minute_metrics
from signalframe.operators.numbering import repeat_rows
from signalframe.schemas import EVENTS, PERCENTILES
from signalframe.settings import DEFAULT_RULES, Rules

# Sample services: their endpoints and their normal mean latencies in milliseconds.
ENDPOINTS = {
    "checkout": ["/basket", "/basket/voucher", "/orders/confirm"],
    "payments": ["/charges", "/charges/capture", "/wallets/balance"],
    "search": ["/catalog/query", "/catalog/suggest", "/catalog/facets"],
}
NORMAL_LATENCY_MS = {"checkout": 150, "payments": 200, "search": 50}
DEFAULT_LATENCY_MS = 100

# Healthy traffic: relative standard deviation of latency, minimum latency, and error rate.
LATENCY_SPREAD = 0.2
MIN_LATENCY_MS = 10
NORMAL_ERROR_RATE = 0.02

# Faults: ranges for a spike's latency multiplier and a surge's error rate.
SPIKE_FACTOR_RANGE = (5, 10)
SURGE_ERROR_RATE_RANGE = (0.2, 0.4)

ERROR_STATUSES = [500, 503, 504, 429]
SUCCESS_STATUSES = [200, 201, 204]


def generate_synthetic_events(
    spark: SparkSession,
    num_events: int,
    start: datetime,
    events_per_second: float = 10,
    seed: int = 0,
) -> DataFrame:
    """Generate ``num_events`` evenly spaced requests of healthy traffic to the sample services."""
    rng = DeterministicRandom(seed, ["id"])
    elapsed_micros = (col("id") * (SECOND / MICROSECOND / events_per_second)).cast(
        "bigint"
    )
    latency = _normal_latency() * (1 + LATENCY_SPREAD * rng.normal("latency"))
    return (
        spark.range(num_events)
        .withColumn("service", rng.choice("service", lit(list(ENDPOINTS))))
        .select(
            timestamp_micros(elapsed_micros + since_epoch(start) // MICROSECOND).alias(
                "event_time"
            ),
            "service",
            rng.choice("endpoint", map_lookup("service", ENDPOINTS)).alias("endpoint"),
            greatest(latency.cast("int"), lit(MIN_LATENCY_MS)).alias("latency_ms"),
            _sample_status_code(rng, lit(NORMAL_ERROR_RATE)).alias("status_code"),
        )
    )


def inject_faults(events: DataFrame, episodes: DataFrame, seed: int = 0) -> DataFrame:
    """Add each request's simulated latency and status with the episodes at full intensity.

    Duplicate requests are numbered and sampled independently, so the result depends on the seed and
    the rows but not on row order. Only requests inside an episode are shuffled for this step.
    """
    intervals = get_covered_intervals(episodes, events)
    unaffected = join_fault_intervals(events, intervals, "left_anti")
    affected_counts = (
        join_fault_intervals(events, intervals)
        .groupBy(*EVENTS.columns, *FAULT_FLAGS)
        .count()
    )
    flagged = union_all([unaffected, repeat_rows(affected_counts, "count", "copy")])

    rng = DeterministicRandom(seed, [*EVENTS.columns, "copy"])
    spike_latency = (
        _normal_latency() * rng.uniform("slowdown", *SPIKE_FACTOR_RANGE)
    ).cast("int")
    surge_status = _sample_status_code(
        rng, rng.uniform("share", *SURGE_ERROR_RATE_RANGE)
    )
    return flagged.fillna(False, list(FAULT_FLAGS)).select(
        *EVENTS.columns,
        *FAULT_FLAGS,
        when(col("in_spike"), spike_latency)
        .otherwise(col("latency_ms"))
        .alias("new_latency_ms"),
        when(col("in_surge"), surge_status)
        .otherwise(col("status_code"))
        .alias("new_status_code"),
    )


def with_faults(events: DataFrame, episodes: DataFrame, seed: int = 0) -> DataFrame:
    """Overwrite latency and status with the ``inject_faults`` values, keeping the event schema."""
    overrides = {
        "latency_ms": col("new_latency_ms"),
        "status_code": col("new_status_code"),
    }
    return (
        inject_faults(events, episodes, seed)
        .withColumns(overrides)
        .select(*EVENTS.columns)
    )


def run_fault_drill(
    events: DataFrame,
    episodes: DataFrame,
    slas: DataFrame,
    rules: Rules = DEFAULT_RULES,
    seed: int = 0,
) -> DataFrame:
    """Inject the fault episodes into the events and run ``compute_rule_accuracy``.

    A false negative here indicates a gap in the rules, such as a low-traffic service or a threshold
    that a fivefold slowdown does not reach, rather than a fault that was too mild.
    """
    metrics = checkpoint(
        aggregate_minute_metrics(with_faults(events, episodes, seed)).drop(*PERCENTILES)
    )
    return compute_rule_accuracy(metrics, slas, episodes, rules)


def _normal_latency() -> Column:
    return map_lookup("service", NORMAL_LATENCY_MS, DEFAULT_LATENCY_MS)


def _sample_status_code(rng: DeterministicRandom, error_rate: Column) -> Column:
    is_failure = rng.uniform("failure") < error_rate
    statuses = when(is_failure, lit(ERROR_STATUSES)).otherwise(lit(SUCCESS_STATUSES))
    return rng.choice("status", statuses)
