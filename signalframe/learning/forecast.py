"""One-minute-ahead traffic forecasts per service, with prediction intervals.

Counts are square-root transformed to stabilize the variance of Poisson arrivals across volumes.
The baseline level is the 15-minute trailing mean. A single linear regression across all services
learns how far to adjust it towards the means of shorter and longer windows. Its training residuals
determine the prediction interval.
"""

from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    percentile,
    rint,
    sqrt,
    zeroifnull,
)

from signalframe.functions.time import timestamp_literal
from signalframe.learning.signals import WEIGHT_DECIMALS, clip, weighted_sum
from signalframe.lineage import checkpoint
from signalframe.operators.timeline import (
    apply_timeline_windows,
    trailing_mean,
    with_previous_value,
)
from signalframe.schemas import WINDOW_KEY

SHORT_SPAN, LEVEL_SPAN, LONG_SPAN = (
    timedelta(minutes=minutes) for minutes in (5, 15, 59)
)
COVERAGE = 0.9
FEATURES = ("previous_step", "short_step", "long_step")

# High-traffic services also vary in proportion to their volume; this increases their noise scale.
PROPORTIONAL_NOISE = 0.025
# Clip steps (deviations from the level, in noise units) so that one outlier cannot dominate the fit.
MAX_STEP = 5


@dataclass(frozen=True)
class TrafficModel:
    """Fitted weights and residual quantiles. The defaults predict the unadjusted baseline level."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)
    low_error: float = -0.82
    high_error: float = 0.82

    def expected_step(self) -> Column:
        return weighted_sum(self.intercept, self.weights)

    def forecast(self, features_df: DataFrame) -> DataFrame:
        """Return forecasts, intervals and ``is_unusual`` for ``build_traffic_features`` output."""

        def predict_count(residual: float) -> Column:
            sqrt_count = col("level") + (self.expected_step() + residual) * col("noise")
            return F.pow(greatest(sqrt_count, lit(0.0)), 2)

        lower = predict_count(min(self.low_error, 0))
        upper = predict_count(max(self.high_error, 0))
        return features_df.select(
            *WINDOW_KEY,
            "request_count",
            "previous_count",
            predict_count(0).alias("predicted_count"),
            lower.alias("lower_count"),
            upper.alias("upper_count"),
            (~col("request_count").between(lower, upper)).alias("is_unusual"),
        )


def build_traffic_features(metrics_df: DataFrame) -> DataFrame:
    """Compute the level, ``FEATURES`` and label for minutes with traffic and a previous count."""
    counts_df = metrics_df.filter(col("request_count") > 0).select(
        *WINDOW_KEY, "request_count"
    )
    sqrt_count = sqrt("request_count")
    sqrt_previous_count = sqrt("previous_count")
    trailing_means = {
        name: trailing_mean(sqrt_count, lookback)
        for name, lookback in {
            "short": SHORT_SPAN,
            "level": LEVEL_SPAN,
            "long": LONG_SPAN,
        }.items()
    }

    def standardize(value: Column) -> Column:
        return clip(
            zeroifnull((value - col("level")) / col("noise")), -MAX_STEP, MAX_STEP
        )

    return (
        apply_timeline_windows(
            with_previous_value(counts_df, "request_count", "previous_count"),
            LONG_SPAN,
            lambda df: df.withColumns(trailing_means),
        )
        .filter(col("previous_count").isNotNull())
        .withColumn("level", coalesce("level", "long", sqrt_previous_count))
        .withColumn("noise", 1 + PROPORTIONAL_NOISE * col("level"))
        .withColumns(
            {
                "previous_step": standardize(sqrt_previous_count),
                "short_step": standardize(col("short")),
                "long_step": standardize(col("long")),
                "label": standardize(sqrt_count),
            }
        )
        .drop("short", "long")
    )


def train_traffic_model(train_df: DataFrame) -> TrafficModel:
    """Fit a model on ``build_traffic_features`` output. Nothing is sampled, so no seed is needed."""
    label = col("label")
    if not train_df.agg(F.min(label) < F.max(label)).first()[0]:
        return TrafficModel()
    glm = GeneralizedLinearRegression(regParam=1e-3).fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
            train_df
        )
    )
    weights = [round(float(weight), WEIGHT_DECIMALS) for weight in glm.coefficients]
    model = TrafficModel(
        round(glm.intercept, WEIGHT_DECIMALS), dict(zip(FEATURES, weights, strict=True))
    )
    # Round the clipped residuals to two decimals: low cardinality keeps exact quantile state small.
    residual = rint((label - model.expected_step()) * 100) / 100
    tail_prob = (1 - COVERAGE) / 2
    lower, upper = train_df.agg(
        percentile(residual, [tail_prob, 1 - tail_prob])
    ).first()[0]
    return replace(model, low_error=lower, high_error=upper)


def forecast_traffic(metrics_df: DataFrame, train_before: datetime) -> DataFrame:
    """Train on minutes before ``train_before`` and return one-step-ahead forecasts for the rest."""
    features_df = checkpoint(build_traffic_features(metrics_df))
    is_train = col("window_start") < timestamp_literal(train_before)
    return train_traffic_model(features_df.filter(is_train)).forecast(
        features_df.filter(~is_train)
    )
