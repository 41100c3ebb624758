"""Feature transforms that make metrics comparable across services and robust to invalid values."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, coalesce, col, greatest, least, lit, log1p, sqrt

from signalframe.operators.quality import MAX_PLAUSIBLE_LATENCY_MS

# Fitted weights are rounded to mask floating-point differences caused by task summation order.
WEIGHT_DECIMALS = 6


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to ``[low, high]``. Nulls become ``low``."""
    return least(greatest(value, lit(float(low))), lit(float(high)))


def log_latency(latency: Column) -> Column:
    """Clip and log-transform latency so that relative slowdowns are comparable across services."""
    return log1p(clip(latency, 0, MAX_PLAUSIBLE_LATENCY_MS))


def typical_latency() -> Column:
    """Return the median latency, which is robust to outliers, falling back to the mean if null."""
    return coalesce("p50_latency_ms", "avg_latency_ms")


def clipped_error_rate() -> Column:
    return clip(col("error_rate"), 0, 1)


def error_excess(baseline_rate: Column) -> Column:
    """Return the z-score of a minute's error rate relative to ``baseline_rate``.

    The arcsine transform makes the variance of a proportion depend only on the request count, so
    low-traffic minutes need a larger increase and a zero baseline needs no special handling.
    """
    arcsine_diff = asin(sqrt(clipped_error_rate())) - asin(sqrt(baseline_rate))
    return 2 * sqrt(greatest("request_count", lit(1))) * arcsine_diff


def weighted_sum(intercept: float, weights: dict[str, float]) -> Column:
    return sum((col(name) * weight for name, weight in weights.items()), lit(intercept))
