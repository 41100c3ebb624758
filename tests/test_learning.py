"""Test the ML jobs for holdout accuracy, absence of data leakage and edge-case handling."""

import logging

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from signalframe.functions.time import timestamp_literal
from signalframe.learning.fault_detector import (
    FaultDetector,
    compute_scorecard,
    train_fault_detector,
)
from signalframe.learning.forecast import forecast_traffic
from signalframe.learning.outliers import add_outlier_scores
from signalframe.plans import learning
from signalframe.plans.detection_sql import EVALUATED_HISTORY
from signalframe.plans.learning_sql import LABELLED_MINUTES, PREVIOUS_COUNTS
from signalframe.schemas import EPISODES, METRICS
from signalframe.sources.snapshot import Snapshot
from tests.comparing import assert_same_rows, run_sql
from tests.rows import (
    START,
    at,
    collect_dicts,
    make_episode,
    make_dataframe,
    make_metric,
    with_sequential_ids,
    values,
    write_snapshot,
)

HOLDOUT_FILTER = "window_start >= '2025-03-10 00:00:00Z'"


def compute_roc_auc(df, score_col):
    pdf = df.select(score_col, "is_faulty").toPandas()
    num_positives = pdf.is_faulty.sum()
    num_negatives = (~pdf.is_faulty).sum()
    assert min(num_positives, num_negatives) >= 100
    positive_rank_sum = pdf[score_col].rank()[pdf.is_faulty].sum()
    return (
        (positive_rank_sum - num_positives * (num_positives + 1) / 2)
        / num_positives
        / num_negatives
    )


def corrupt_metrics_from(metrics, start_minute):
    """Multiply selected measures by 50 for windows starting at or after `start_minute`."""
    factor = when(
        col("window_start") >= timestamp_literal(at(start_minute)), 50
    ).otherwise(1)
    columns = ("request_count", "error_rate", "avg_latency_ms", "p50_latency_ms")
    return metrics.withColumns({name: col(name) * factor for name in columns})


def test_forecast_beats_naive_baseline_with_expected_interval_coverage(
    spark, sample_dir
):
    pdf = learning.forecast_traffic(spark, sample_dir).toPandas()
    mae = (pdf.predicted_count - pdf.request_count).abs().mean()
    assert mae < 0.9 * (pdf.previous_count - pdf.request_count).abs().mean()
    assert 0.85 <= 1 - pdf.is_unusual.mean() <= 0.95


@pytest.mark.parametrize("snapshot", ["awkward_dir", "empty_dir"])
def test_every_minute_with_previous_count_has_valid_prediction_interval(
    spark, request, snapshot
):
    data_dir = request.getfixturevalue(snapshot)
    forecasts = learning.forecast_traffic(spark, data_dir)
    assert_same_rows(
        forecasts.select(*forecasts.columns[:4]), run_sql(PREVIOUS_COUNTS, data_dir)
    )
    for row in collect_dicts(forecasts):
        assert (
            0
            <= row["lower_count"]
            <= row["predicted_count"]
            <= row["upper_count"]
            < np.inf
        )
        is_in_range = row["lower_count"] <= row["request_count"] <= row["upper_count"]
        assert row["is_unusual"] != is_in_range


def test_forecast_does_not_leak_current_or_future_metrics(spark, awkward_dir):
    def compute_forecasts(metrics):
        df = forecast_traffic(metrics, START).where(
            col("window_start") <= timestamp_literal(at(20))
        )
        return df.drop("request_count", "is_unusual")

    metrics = Snapshot(spark, awkward_dir).metrics
    assert_same_rows(
        compute_forecasts(corrupt_metrics_from(metrics, 20).repartition(3)),
        compute_forecasts(metrics),
    )


def test_fault_scores_meet_auc_threshold_on_holdout(spark, sample_dir):
    scores = learning.learned_fault_scores(spark, sample_dir)
    labels = run_sql(f"FROM ({LABELLED_MINUTES}) WHERE {HOLDOUT_FILTER}", sample_dir)
    assert_same_rows(scores.drop("fault_score"), labels)
    assert compute_roc_auc(scores, "fault_score") >= 0.9


def test_fault_scores_do_not_leak_future_metrics_or_labels(
    spark, awkward_dir, tmp_path
):
    def train_and_score(metrics, episodes, model_name):
        model_path = str(tmp_path / model_name)
        train_fault_detector(metrics, episodes, START).save(spark, model_path)
        scored = FaultDetector.load(spark, model_path).score_since(metrics, START)
        return values(
            scored.where(col("window_start") < timestamp_literal(at(20))),
            "id",
            "fault_score",
        )

    snapshot = Snapshot(spark, awkward_dir)
    original_scores = train_and_score(snapshot.metrics, snapshot.episodes, "original")
    assert all(0 <= score <= 1 for _, score in original_scores)
    modified_episodes = snapshot.episodes.union(
        make_dataframe(spark, EPISODES, [make_episode(999, 0, None, "steady")])
    )
    corrupted_metrics = corrupt_metrics_from(snapshot.metrics, 20).repartition(3)
    assert (
        train_and_score(corrupted_metrics, modified_episodes, "other")
        == original_scores
    )


def test_detector_trained_without_positive_labels_raises_no_alarms(spark):
    metrics = make_dataframe(
        spark, METRICS, [make_metric(minute) for minute in range(-5, 5)]
    )
    detector = train_fault_detector(metrics, make_dataframe(spark, EPISODES, []), START)
    assert values(detector.score_since(metrics, START), "model_alarm") == [False] * 5


def test_model_and_rules_are_evaluated_on_same_holdout(spark, sample_dir, caplog):
    with caplog.at_level(logging.INFO, "signalframe"):
        predictions = learning.learned_versus_rules(spark, sample_dir)
    assert "rules: precision" in caplog.text and "model: precision" in caplog.text
    expected_query = f"""
        SELECT window_start, service, is_faulty, bool_or(fired) AS rule_alarm
        FROM ({LABELLED_MINUTES}) JOIN ({EVALUATED_HISTORY}) USING (window_start, service)
        WHERE {HOLDOUT_FILTER} GROUP BY ALL"""
    assert_same_rows(
        predictions.drop("model_alarm"), run_sql(expected_query, sample_dir)
    )

    pdf = predictions.toPandas()
    true_positives = (pdf.model_alarm & pdf.is_faulty).sum()
    f1_score = 2 * true_positives / (pdf.model_alarm.sum() + pdf.is_faulty.sum())
    assert f1_score >= 0.75
    f1_by_detector = dict(
        values(compute_scorecard(predictions), "detector", "f1_score")
    )
    assert f1_by_detector["model"] == pytest.approx(f1_score)


def test_scorecard_plan_matches_hand_computed_rule_metrics(spark, tmp_path):
    spike_minutes = {-90, -89, -40, 1, 2, 8}
    metrics = [
        make_metric(minute, latency=900.0 if minute in spike_minutes else 100.0)
        for minute in range(-120, 10)
    ]
    episodes = [
        make_episode(1, -90, -88),
        make_episode(2, -40, -39),
        make_episode(3, 1, 5),
    ]
    tables = {
        "service_metrics": with_sequential_ids(metrics),
        "fault_episodes": episodes,
    }
    scorecard = learning.detector_scorecard(spark, write_snapshot(tmp_path, tables))
    stats_by_detector = {row.detector: tuple(row)[1:] for row in scorecard.collect()}
    assert stats_by_detector["rules"] == pytest.approx(
        (2, 1, 2, 5, 2 / 3, 1 / 2, 4 / 7)
    )
    assert sum(stats_by_detector["model"][:4]) == 10


def test_unsupervised_outlier_scores_meet_auc_threshold(spark, sample_dir):
    scores = learning.outlier_scores(spark, sample_dir)
    assert_same_rows(
        scores.drop("outlier_score"), run_sql(LABELLED_MINUTES, sample_dir)
    )
    assert compute_roc_auc(scores, "outlier_score") >= 0.9


def test_outlier_scores_are_finite_and_deterministic_on_edge_cases(spark, awkward_dir):
    metrics = Snapshot(spark, awkward_dir).metrics
    scores = values(add_outlier_scores(metrics), "id", "outlier_score")
    assert len(scores) == metrics.count()
    assert np.isfinite([score for _, score in scores]).all()
    assert (
        values(add_outlier_scores(metrics.repartition(5)), "id", "outlier_score")
        == scores
    )


@pytest.mark.parametrize(
    "plan",
    [
        learning.outlier_scores,
        learning.learned_fault_scores,
        learning.detector_scorecard,
    ],
)
def test_learning_plans_return_no_rows_for_empty_input(spark, empty_dir, plan):
    assert plan(spark, empty_dir).isEmpty()
