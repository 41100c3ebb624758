"""Plans that train and evaluate models on the stored per-minute metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from signalframe.functions.time import timestamp_literal
from signalframe.learning import forecast, outliers
from signalframe.learning.fault_detector import (
    FaultDetector,
    compare_with_rules,
    log_scorecard,
    compute_scorecard,
    train_fault_detector,
)
from signalframe.lineage import checkpoint, new_scratch_path
from signalframe.operators.episodes import label_minutes
from signalframe.plans.defaults import TRAINING_END
from signalframe.schemas import WINDOW_KEY
from signalframe.sources.snapshot import Snapshot


def forecast_traffic(
    spark: SparkSession, data_dir: str, *, train_before: datetime = TRAINING_END
) -> DataFrame:
    """Forecast per-minute traffic after the training period, with a 90% prediction interval."""
    return forecast.forecast_traffic(Snapshot(spark, data_dir).metrics, train_before)


def outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute outlier scores. Labels are added after scoring, for evaluation only."""
    snapshot = Snapshot(spark, data_dir)
    scored = outliers.add_outlier_scores(snapshot.metrics)
    labelled = label_minutes(scored, snapshot.episodes, snapshot.metrics)
    return labelled.select(*WINDOW_KEY, "outlier_score", "is_faulty")


def learned_fault_scores(
    spark: SparkSession, data_dir: str, *, train_before: datetime = TRAINING_END
) -> DataFrame:
    """Train and save a fault detector, then reload it to score the holdout period."""
    snapshot = Snapshot(spark, data_dir)
    model_path = f"{new_scratch_path(spark, 'models')}/fault_detector.json"
    train_fault_detector(snapshot.metrics, snapshot.episodes, train_before).save(
        spark, model_path
    )
    scored = FaultDetector.load(spark, model_path).score_since(
        snapshot.metrics, train_before
    )
    holdout = snapshot.metrics.filter(
        col("window_start") >= timestamp_literal(train_before)
    )
    labelled = label_minutes(scored, snapshot.episodes, holdout)
    return labelled.select(*WINDOW_KEY, "is_faulty", "fault_score")


def learned_versus_rules(
    spark: SparkSession, data_dir: str, *, train_before: datetime = TRAINING_END
) -> DataFrame:
    """Return model and rule-based predictions for the holdout period, and log the scorecard."""
    predictions = checkpoint(
        _train_and_compare_detectors(Snapshot(spark, data_dir), train_before)
    )
    log_scorecard(predictions)
    return predictions


def detector_scorecard(
    spark: SparkSession, data_dir: str, *, train_before: datetime = TRAINING_END
) -> DataFrame:
    """Compute precision, recall and F1 for the model and the rules on the same holdout period."""
    return compute_scorecard(
        _train_and_compare_detectors(Snapshot(spark, data_dir), train_before)
    )


def _train_and_compare_detectors(
    snapshot: Snapshot, train_before: datetime
) -> DataFrame:
    metrics = snapshot.metrics
    episodes = snapshot.episodes
    detector = train_fault_detector(metrics, episodes, train_before)
    return compare_with_rules(detector, metrics, snapshot.slas, episodes, train_before)
