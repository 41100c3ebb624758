"""Logistic regression fault detector, trained on confirmed faults using deviations from baseline."""

import json
import logging
import math
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    last,
    lit,
    log,
    sqrt,
    struct,
    zeroifnull,
)

from signalframe.functions.time import MINUTE, timestamp_literal
from signalframe.learning.signals import (
    WEIGHT_DECIMALS,
    clip,
    error_excess,
    log_latency,
    clipped_error_rate,
    typical_latency,
    weighted_sum,
)
from signalframe.lineage import checkpoint_and_aggregate
from signalframe.operators.baselines import add_rolling_baselines
from signalframe.operators.episodes import label_minutes
from signalframe.operators.evaluation import build_detector_scorecard
from signalframe.operators.rules import attach_sla, breaks_any_rule
from signalframe.operators.timeline import (
    apply_timeline_windows,
    lookback_window,
    trailing_mean,
)
from signalframe.schemas import WINDOW_KEY
from signalframe.settings import DEFAULT_RULES, Rules
from signalframe.sources.folders import SharedPath

logger = logging.getLogger(__name__)

# Lookbacks for the rolling baselines and the lag features, respectively.
HISTORY_LOOKBACK = timedelta(minutes=59)
RECENT_LOOKBACK = timedelta(minutes=2)

ASSUMED_ERROR_RATE = 0.02
SCORE_BINS = 100
FEATURES = (
    "slowdown",
    "clear_slowdown",
    "error_excess",
    "error_rise",
    "log_requests",
    "recent_slowdown",
    "recent_error_excess",
)


@dataclass(frozen=True)
class FaultDetector:
    """Fitted logistic regression weights and the score threshold for raising an alarm."""

    intercept: float
    weights: dict[str, float]
    alarm_score: float = 0.5

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``fault_score`` (0 to 1) and ``model_alarm`` to the ``add_fault_features`` output."""
        score = 1 / (1 + exp(-weighted_sum(self.intercept, self.weights)))
        prediction_columns = {
            "fault_score": score,
            "model_alarm": score >= self.alarm_score,
        }
        return features_df.withColumns(prediction_columns)

    def score_since(self, metrics_df: DataFrame, since: datetime) -> DataFrame:
        """Score the minutes at or after ``since``, reading only the history their features need."""
        window_start = col("window_start")
        input_df = metrics_df.filter(
            window_start
            >= timestamp_literal(since - HISTORY_LOOKBACK - RECENT_LOOKBACK)
        )
        return self.score(
            add_fault_features(input_df).filter(
                window_start >= timestamp_literal(since)
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the detector to a new JSON file."""
        SharedPath(spark, path).create(json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FaultDetector":
        return cls(**json.loads(SharedPath(spark, path).read_text()))


def add_fault_features(metrics_df: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` columns. They use only current and preceding rows and are never null."""
    latency = log_latency(typical_latency())
    error_rate = clipped_error_rate()
    # Averaging on log and square-root scales limits the effect of past faults on the baselines.
    baseline_rate = F.pow(trailing_mean(sqrt(error_rate), HISTORY_LOOKBACK), 2)
    rolling_columns = {
        "slowdown": clip(latency - trailing_mean(latency, HISTORY_LOOKBACK), 0, 2.5),
        "normal_rate": clip(coalesce(baseline_rate, lit(ASSUMED_ERROR_RATE)), 0, 1),
    }
    derived_columns = {
        "clear_slowdown": clip(col("slowdown"), 0.25, 0.8),
        "error_excess": clip(error_excess(col("normal_rate")), 0, 8),
        "error_rise": clip(error_rate - col("normal_rate"), 0, 0.4),
        "log_requests": log(greatest("request_count", lit(1))),
    }
    lag_window = lookback_window(RECENT_LOOKBACK, MINUTE)
    lag_columns = {
        "recent_slowdown": zeroifnull(last("slowdown").over(lag_window)),
        "recent_error_excess": zeroifnull(last("error_excess").over(lag_window)),
    }
    return apply_timeline_windows(
        metrics_df,
        HISTORY_LOOKBACK + RECENT_LOOKBACK,
        lambda df: df.withColumns(rolling_columns)
        .withColumns(derived_columns)
        .withColumns(lag_columns),
    ).select(*metrics_df.columns, *FEATURES)


def train_fault_detector(
    metrics_df: DataFrame, episodes_df: DataFrame, train_before: datetime
) -> FaultDetector:
    """Fit a detector and tune its threshold for F1 on minutes starting before ``train_before``.

    There is no sampling, so training is reproducible without a seed. If the training data has only
    one class (all faulty or all healthy), the detector predicts a constant score.
    """
    history_df = metrics_df.filter(
        col("window_start") < timestamp_literal(train_before)
    )
    labelled_df = label_minutes(add_fault_features(history_df), episodes_df, history_df)
    train_df, (total_count, positive_count) = checkpoint_and_aggregate(
        labelled_df.select(*FEATURES, col("is_faulty").cast("double").alias("label")),
        struct(count("*"), count_if(col("label") == 1)),
    )
    if positive_count in (0, total_count):
        return FaultDetector(
            math.log((positive_count + 1) / (total_count - positive_count + 2)), {}
        )

    estimator = LogisticRegression(regParam=1e-3, maxIter=20, tol=1e-4)
    model = estimator.fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
            train_df
        )
    )
    weights = [round(float(weight), WEIGHT_DECIMALS) for weight in model.coefficients]
    detector = FaultDetector(
        round(model.intercept, WEIGHT_DECIMALS),
        dict(zip(FEATURES, weights, strict=True)),
    )
    return replace(
        detector,
        alarm_score=_find_best_threshold(detector.score(train_df), positive_count),
    )


def _find_best_threshold(scored_df: DataFrame, positive_count: int) -> float:
    """Return the threshold that maximizes F1, using a histogram with ``SCORE_BINS`` bins."""
    score_bin = floor(col("fault_score") * SCORE_BINS)
    histogram = scored_df.groupBy(score_bin).agg(count("*"), F.sum("label")).collect()
    predicted_positives = 0
    true_positives = 0
    f1_by_bin = {}
    for bin_index, bin_count, bin_positives in sorted(histogram, reverse=True):
        predicted_positives = predicted_positives + bin_count
        true_positives = true_positives + bin_positives
        f1_by_bin[bin_index] = (
            2 * true_positives / (predicted_positives + positive_count)
        )
    return max(f1_by_bin, key=f1_by_bin.get) / SCORE_BINS


def compare_with_rules(
    detector: FaultDetector,
    metrics_df: DataFrame,
    slas_df: DataFrame,
    episodes_df: DataFrame,
    since: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the fault label, rule alarm and model alarm for each minute at or after ``since``."""
    window_start = col("window_start")
    max_lookback = max(rules.baseline_lookback, HISTORY_LOOKBACK + RECENT_LOOKBACK)
    input_df = metrics_df.filter(
        window_start >= timestamp_literal(since - max_lookback)
    )
    scored_df = attach_sla(
        detector.score_since(add_rolling_baselines(input_df, rules), since),
        slas_df,
        rules,
    )
    return label_minutes(
        scored_df,
        episodes_df,
        metrics_df.filter(window_start >= timestamp_literal(since)),
    ).select(
        *WINDOW_KEY,
        "is_faulty",
        breaks_any_rule(rules).alias("rule_alarm"),
        "model_alarm"
    )


def compute_scorecard(predictions_df: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for both detectors from ``compare_with_rules`` output."""
    return build_detector_scorecard(
        predictions_df, {"rules": "rule_alarm", "model": "model_alarm"}
    )


def log_scorecard(predictions_df: DataFrame) -> None:
    """Log each detector's precision, recall and F1 from ``compute_scorecard``."""
    scorecard_df = compute_scorecard(predictions_df).select(
        "detector", "precision_rate", "recall_rate", "f1_score"
    )
    for row in scorecard_df.collect():
        logger.info("%s: precision %s, recall %s, F1 %s", *row)
