"""Per-service baselines that the detection rules compare each minute's metrics against.

Every minute is weighted equally in a baseline, regardless of its traffic.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    lit,
    median,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from signalframe.functions.time import MINUTE, SECOND, is_recent
from signalframe.lineage import checkpoint, write_and_aggregate
from signalframe.operators.joins import union_all
from signalframe.operators.rules import has_enough_requests, is_above
from signalframe.operators.timeline import apply_timeline_windows, lookback_window
from signalframe.schemas import WINDOW_KEY
from signalframe.settings import DEFAULT_RULES, Rules

# Number of top error rates per service scanned in one pass of ``compute_trimmed_baselines``. For
# limits up to 1,000, Spark applies the top-k filter before the shuffle.
RATES_PER_PASS = 1_000


def compute_service_baselines(
    metrics: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each service's baseline at ``as_of``, omitting services with no metrics in range."""
    return (
        metrics.filter(is_recent("window_start", as_of, rules.baseline_lookback))
        .filter(~is_recent("window_start", as_of, rules.baseline_gap))
        .groupBy("service")
        .agg(
            count("*").alias("window_count"),
            avg("error_rate").alias("baseline_error_rate"),
            avg("avg_latency_ms").alias("baseline_latency_ms"),
            median("avg_latency_ms").alias("median_latency_ms"),
        )
    )


def add_rolling_baselines(
    metrics: DataFrame, rules: Rules = DEFAULT_RULES, history: DataFrame | None = None
) -> DataFrame:
    """Add to each metric row its service's baseline as of the end of that minute.

    Baselines come from ``history`` if it is given, otherwise from ``metrics`` itself.
    """
    history_cols = {"_rate": col("error_rate"), "_latency": col("avg_latency_ms")}
    target_df = metrics.withColumn("_is_judged", lit(True))
    if history is None:
        input_df = target_df.withColumns(history_cols)
    else:
        input_df = union_all(
            [
                target_df,
                history.withColumns(history_cols).select(*WINDOW_KEY, *history_cols),
            ]
        )
    # Frame bounds are relative to the minute's start and exclude the first minute of the gap.
    frame = lookback_window(
        rules.baseline_lookback - MINUTE, rules.baseline_gap - MINUTE + SECOND
    )
    baselines = {
        "window_count": count("_rate").over(frame),
        "baseline_error_rate": avg("_rate").over(frame),
        "baseline_latency_ms": avg("_latency").over(frame),
        # Sorting the frame's few values is three times faster than ``percentile`` over it.
        "median_latency_ms": sort_array(collect_list("_latency").over(frame)),
    }
    return (
        apply_timeline_windows(
            input_df, rules.baseline_lookback, lambda df: df.withColumns(baselines)
        )
        .filter("_is_judged")
        .select(*metrics.columns, *baselines)
        .withColumn("median_latency_ms", _median_of_sorted(col("median_latency_ms")))
    )


def _median_of_sorted(ordered: Column) -> Column:
    size = F.size(ordered)
    return (
        get(ordered, shiftright(size - 1, 1)) / 2
        + get(ordered, shiftright(size, 1)) / 2
    )


def compute_trimmed_baselines(
    metrics: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each service's mean error rate, excluding minutes flagged by the error rule.

    Trimming lowers the mean, which can expose more outliers, so it repeats until convergence;
    ``rounds`` counts the iterations that removed data. Only the highest rates are ever trimmed, so
    one Spark pass runs all iterations within a service's top ``RATES_PER_PASS`` rates. Services
    that have not converged get another pass over their remaining rates.
    """
    rate = col("error_rate")
    histogram = checkpoint(
        metrics.filter(has_enough_requests(rules) & (rate >= 0))
        .groupBy("service", rate)
        .agg(count("*").alias("minutes"))
        .withColumn("total", rate * col("minutes"))
    )
    remaining = histogram.withColumn("rounds", lit(0))
    converged = []
    while True:
        is_pending = col("kept_count").isNull()
        results, pending_count = write_and_aggregate(
            _trim_outliers(remaining, rules), count_if(is_pending)
        )
        converged.append(results.filter(~is_pending))
        if not pending_count:
            break
        remaining = histogram.join(results.filter(is_pending), "service").filter(
            ~is_above(rate, col("limit"))
        )
    raw_baselines = histogram.groupBy("service").agg(
        (F.sum("total") / F.sum("minutes")).alias("raw_baseline"),
        F.sum("minutes").alias("minutes"),
    )
    removed_count = (col("minutes") - col("kept_count")).alias("removed_count")
    return raw_baselines.join(union_all(converged), "service").select(
        "service",
        "raw_baseline",
        "clean_baseline",
        "kept_count",
        removed_count,
        "rounds",
    )


def _trim_outliers(histogram: DataFrame, rules: Rules) -> DataFrame:
    """Trim each service's top rates, highest first; ``kept_count`` is null if all are removed."""

    def make_state(
        limit: Column, rounds: Column, kept_count: Column | None, mean: Column | None
    ) -> Column:
        return struct(
            limit.alias("limit"),
            rounds.alias("rounds"),
            lit(kept_count).cast("bigint").alias("kept_count"),
            lit(mean).cast("double").alias("clean_baseline"),
        )

    def update_state(acc: Column, entry: Column) -> Column:
        kept_count = entry["minutes"] + zeroifnull("lower_minutes")
        mean = (entry["total"] + zeroifnull("lower_total")) / kept_count
        limit = mean * rules.error_multiplier
        should_skip = acc["kept_count"].isNotNull() | is_above(
            entry["rate"], acc["limit"]
        )
        return (
            when(should_skip, acc)
            .when(
                is_above(entry["rate"], limit),
                make_state(limit, acc["rounds"] + 1, None, None),
            )
            .otherwise(make_state(limit, acc["rounds"], kept_count, mean))
        )

    initial_state = make_state(lit(float("inf")), col("rounds"), None, None)
    final_state = aggregate("highest", initial_state, update_state).alias("outcome")
    return (
        _collect_top_error_rates(histogram)
        .select("service", final_state)
        .select("service", "outcome.*")
    )


def _collect_top_error_rates(histogram: DataFrame) -> DataFrame:
    """Collect each service's top rates (descending, with running sums) and totals for the rest."""
    service_window = Window.partitionBy("service")
    cumulative_window = service_window.orderBy("error_rate")
    entry = struct(
        col("error_rate").alias("rate"),
        F.sum("minutes").over(cumulative_window).alias("minutes"),
        F.sum("total").over(cumulative_window).alias("total"),
    )
    top_rates = (
        histogram.withColumn(
            "rank", row_number().over(service_window.orderBy(desc("error_rate")))
        )
        .filter(col("rank") <= RATES_PER_PASS)
        .withColumn("entry", entry)
        .groupBy("service", "rounds")
        .agg(
            sort_array(collect_list("entry"), asc=False).alias("highest"),
            F.min("error_rate").alias("floor"),
        )
    )
    lower_totals = (
        histogram.join(top_rates.select("service", "floor"), "service")
        .filter(col("error_rate") < col("floor"))
        .groupBy("service")
        .agg(
            F.sum("minutes").alias("lower_minutes"), F.sum("total").alias("lower_total")
        )
    )
    return top_rates.join(lower_totals, "service", "left")
