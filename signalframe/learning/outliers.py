"""Unsupervised outlier scoring per service and minute, without labels, thresholds or rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    get,
    greatest,
    hypot,
    lit,
    percentile,
)

from signalframe.learning.signals import (
    error_excess,
    log_latency,
    clipped_error_rate,
    typical_latency,
)
from signalframe.operators.joins import join_on_skewed_key

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

# Lower bound on the log latency spread, to avoid division by zero when latency is constant.
MIN_LATENCY_SPREAD = 0.1


def build_service_profiles(metrics_df: DataFrame) -> DataFrame:
    """Compute each service's median log latency, its IQR-based spread and the mean error rate.

    Quartiles make the profile robust to faults in the data. Latencies are first quantized to about
    1%, which bounds the exact percentile state at roughly 1,000 values regardless of volume.
    """
    quartiles = percentile(
        floor(log_latency(typical_latency()) * 100), [0.25, 0.5, 0.75]
    )
    q1, median, q3 = (get(quartiles, index) / 100 for index in range(3))
    robust_stddev = greatest((q3 - q1) / _IQR_PER_STDDEV, lit(MIN_LATENCY_SPREAD))
    # Sum as fixed-point integers (millionths) so that the result is independent of row order.
    mean_rate = F.sum(floor(clipped_error_rate() * 1e6)) / count("*") / 1e6
    return metrics_df.groupBy("service").agg(
        median.alias("normal_latency"),
        robust_stddev.alias("latency_spread"),
        mean_rate.alias("normal_rate"),
    )


def add_outlier_scores(metrics_df: DataFrame) -> DataFrame:
    """Add ``outlier_score``, measuring how far latency and error rate exceed the service profile.

    Both components are z-scores, so scores are comparable across services.
    """
    latency_zscore = (log_latency(typical_latency()) - col("normal_latency")) / col(
        "latency_spread"
    )
    error_zscore = error_excess(col("normal_rate"))
    score = hypot(greatest(latency_zscore, lit(0.0)), greatest(error_zscore, lit(0.0)))
    joined_df = join_on_skewed_key(
        metrics_df, build_service_profiles(metrics_df), ["service"], "window_start"
    )
    return joined_df.select(*metrics_df.columns, score.alias("outlier_score"))
