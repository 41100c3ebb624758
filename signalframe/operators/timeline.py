"""Window calculations over per-service minute metrics, partitioned by day.

A window partitioned only by service sorts that service's entire history in one task. Here each
partition is one service-day of at most 1,440 minutes, and only the data needed across midnight is
carried over.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lit,
    max_by,
    sequence,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from signalframe.functions.time import DAY, SECOND, floor_seconds, shift_time


def apply_timeline_windows(
    df: DataFrame, max_lookback: timedelta, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add windowed columns by applying ``transform`` to service-day partitions.

    Its ``lookback_window`` frames must not exceed ``max_lookback``. Rows within ``max_lookback``
    of midnight are copied into the next day's partition as context, and the copies are dropped
    afterwards.
    """
    first_day = floor_seconds("window_start", DAY)
    last_day = floor_seconds(shift_time("window_start", max_lookback), DAY)
    days = explode(sequence(first_day, last_day, lit(DAY // SECOND)))
    exploded = df.select(
        "*", unix_seconds("window_start").alias("_second"), days.alias("_day")
    )
    return (
        transform(exploded)
        .filter(col("_second") >= col("_day"))
        .drop("_second", "_day")
    )


def lookback_window(max_lookback: timedelta, min_lookback: timedelta) -> WindowSpec:
    """Return a window over the service's rows between the two lookback offsets, inclusive.

    For use inside ``apply_timeline_windows``.
    """
    return _service_day_window().rangeBetween(
        -(max_lookback // SECOND), -(min_lookback // SECOND)
    )


def with_overlapping_means(
    days: DataFrame, value: Column, ranges: Mapping[str, tuple[timedelta, timedelta]]
) -> DataFrame:
    """Add a mean of ``value`` for each named range, over ``lower < lookback <= upper``.

    For use inside ``apply_timeline_windows``. The ranges are split into disjoint segments so that
    overlaps are summed only once.
    """
    boundaries = sorted({bound for bounds in ranges.values() for bound in bounds})
    partial_aggs, means = {}, {}
    for segment, (lower, upper) in enumerate(pairwise(boundaries)):
        frame = lookback_window(upper, lower + SECOND)
        partial_aggs[f"_sum{segment}"] = F.sum(value).over(frame)
        partial_aggs[f"_count{segment}"] = count(value).over(frame)
    for name, (lower, upper) in ranges.items():
        segments = range(boundaries.index(lower), boundaries.index(upper))
        total = sum(zeroifnull(f"_sum{segment}") for segment in segments)
        means[name] = try_divide(
            total, sum(col(f"_count{segment}") for segment in segments)
        )
    return days.withColumns(partial_aggs).withColumns(means).drop(*partial_aggs)


def trailing_mean(value: Column, lookback: timedelta) -> Column:
    """Return the mean over the ``lookback`` period before each row, or null if it is empty.

    For use inside ``apply_timeline_windows``. The mean uses the difference of two running sums, so
    its cost does not grow with the lookback. A single very large value would cause precision loss
    in later means; use this only for clipped or compressed values.
    """
    preceding_window = _service_day_window().rangeBetween(Window.unboundedPreceding, -1)
    before_lookback_window = _service_day_window().rangeBetween(
        Window.unboundedPreceding, -(lookback // SECOND) - 1
    )
    total = F.sum(value).over(preceding_window) - zeroifnull(
        F.sum(value).over(before_lookback_window)
    )
    return try_divide(
        total,
        count(value).over(preceding_window) - count(value).over(before_lookback_window),
    )


def _service_day_window() -> WindowSpec:
    return Window.partitionBy("service", "_day").orderBy("_second")


def with_previous_value(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add the non-null ``input_col`` from the service's previous row, regardless of its age."""
    with_day = df.withColumn("_day", floor_seconds("window_start", DAY))
    service_window = Window.partitionBy("service").orderBy("_day")
    previous_day_values = (
        with_day.groupBy("service", "_day")
        .agg(max_by(input_col, "window_start").alias("_last"))
        .select("service", "_day", lag("_last").over(service_window).alias("_carried"))
    )
    day_window = Window.partitionBy("service", "_day").orderBy("window_start")
    previous_value = coalesce(lag(input_col).over(day_window), "_carried")
    return with_day.join(previous_day_values, ["service", "_day"]).select(
        *df.columns, previous_value.alias(output_col)
    )


def with_daily_runs(windows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``run_start``, the start of each row's run of contiguous windows within its UTC day."""
    day = floor_seconds("window_start", DAY)
    return _with_run_start(windows.withColumn("_part", day), key).drop("_part")


def with_whole_runs(daily_runs: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``run_start`` to rows that each represent a daily run, merging runs across midnight.

    Only runs that touch midnight (at most two per day) go into the shared partition for their key.
    """
    start_day, end_day = (
        floor_seconds(bound, DAY) for bound in ("window_start", "window_end")
    )
    is_inside_day = (unix_seconds("window_start") > start_day) & (start_day == end_day)
    partitioned_runs = daily_runs.withColumn("_part", when(is_inside_day, start_day))
    return _with_run_start(partitioned_runs, key).drop("_part")


def _with_run_start(windows: DataFrame, key: Sequence[str]) -> DataFrame:
    window_spec = Window.partitionBy(*key, "_part").orderBy("window_start")
    continues_run = lag("window_end").over(window_spec) >= col("window_start")
    run_start = when(continues_run, None).otherwise(col("window_start"))
    return windows.withColumn("run_start", run_start).withColumn(
        "run_start", F.max("run_start").over(window_spec)
    )
