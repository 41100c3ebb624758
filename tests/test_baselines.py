from datetime import timedelta
from random import Random
from statistics import fmean, median

import pytest

from signalframe.operators import baselines
from signalframe.operators.baselines import (
    compute_trimmed_baselines,
    add_rolling_baselines,
    compute_service_baselines,
)
from signalframe.operators.detection import (
    detect_recent_findings,
    replay_detector_passes,
)
from signalframe.operators.rules import build_default_slas
from signalframe.schemas import METRICS
from signalframe.settings import Rules
from tests.rows import at, collect_dicts, make_dataframe, make_metric, values

BASELINE_COLUMNS = (
    "window_count",
    "baseline_error_rate",
    "baseline_latency_ms",
    "median_latency_ms",
)


def test_baseline_is_unweighted_over_past_hour_excluding_last_five_minutes(spark):
    rows = [
        make_metric(-1, errors=90),
        make_metric(0, requests=1000, errors=0, latency=100.0),
        make_metric(54, requests=2, errors=1, latency=200.0),
        make_metric(55, errors=90),
        make_metric(59, "new"),
    ]
    actual = compute_service_baselines(make_dataframe(spark, METRICS, rows), at(60))
    assert values(actual, "service", *BASELINE_COLUMNS) == [
        ("checkout", 2, 0.25, 150.0, 150.0)
    ]


@pytest.mark.parametrize(
    "rules", [Rules(), Rules(baseline_lookback=timedelta(days=2, hours=3))]
)
def test_rolling_baselines_match_brute_force(spark, rules):
    rng = Random(5)
    minutes = [*rng.sample(range(-90, 90), 70), *range(-6000, -100, 450)]
    rows = [
        make_metric(minute, errors=rng.randrange(3), latency=rng.random())
        for minute in minutes
    ]
    actual = collect_dicts(
        add_rolling_baselines(make_dataframe(spark, METRICS, rows), rules)
    )
    assert len(actual) == len(rows)
    for row in actual:
        start = row["window_end"] - rules.baseline_lookback
        end = row["window_end"] - rules.baseline_gap
        history = [other for other in rows if start <= other["window_start"] < end]
        rates = [other["error_rate"] for other in history]
        latencies = [other["avg_latency_ms"] for other in history]
        expected = (
            (fmean(rates), fmean(latencies), median(latencies))
            if history
            else (None,) * 3
        )
        assert [row[name] for name in BASELINE_COLUMNS] == pytest.approx(
            [len(history), *expected]
        )


def test_outlier_outside_lookback_does_not_affect_baseline(spark):
    rows = [
        make_metric(0, errors=7, latency=1e300),
        *[make_metric(minute, latency=0.1) for minute in (60, 70)],
    ]
    actual = add_rolling_baselines(make_dataframe(spark, METRICS, rows))
    assert values(actual, "window_start", *BASELINE_COLUMNS)[-1] == (
        at(70),
        1,
        0.0,
        0.1,
        0.1,
    )


def test_rolling_baselines_accept_separate_history_table(spark):
    revisions = make_dataframe(
        spark, METRICS, [make_metric(2, errors=50), make_metric(10, errors=50)] * 2
    )
    actual = add_rolling_baselines(
        revisions, history=make_dataframe(spark, METRICS, [make_metric(-2, errors=4)])
    )
    assert values(actual, "baseline_error_rate") == [None, None, 0.04, 0.04]


def test_replay_matches_running_detector_every_minute(spark):
    # As high-error windows age out of the baseline, minutes that earlier passes accepted are flagged.
    old_incident = [make_metric(minute, errors=40) for minute in range(-62, -56)]
    recent = [make_metric(minute, errors=30) for minute in range(-3, 3)]
    healthy = [make_metric(minute) for minute in range(-30, -20)]
    metrics = make_dataframe(spark, METRICS, old_incident + healthy + recent)
    first_seen = {}
    for now in map(at, [*range(-61, -51), *range(-2, 8)]):
        for row in collect_dicts(
            detect_recent_findings(metrics, build_default_slas(spark), now)
        ):
            if row["window_end"] <= now:
                first_seen.setdefault(row["window_start"], (now, row["severity"]))
    assert any(
        now - start > timedelta(minutes=1) for start, (now, _) in first_seen.items()
    )
    replayed = values(
        replay_detector_passes(metrics), "window_start", "detected_at", "severity"
    )
    assert replayed == sorted(
        (start, *finding) for start, finding in first_seen.items()
    )


def compute_trimmed_stats(rates):
    raw_mean = fmean(rates)
    total = len(rates)
    iterations = 0
    while len(
        inliers := [rate for rate in rates if rate - 3 * fmean(rates) <= 1e-9]
    ) < len(rates):
        rates, iterations = inliers, iterations + 1
    return [raw_mean, fmean(rates), len(rates), total - len(rates), iterations]


@pytest.mark.parametrize("rates_per_pass", [1000, 4])
def test_trimmed_baselines_match_iterative_trimming(spark, monkeypatch, rates_per_pass):
    monkeypatch.setattr(baselines, "RATES_PER_PASS", rates_per_pass)
    rng = Random(2)
    rates_by_service = {
        "heavy tail": [rng.paretovariate(0.8) / 1000 for _ in range(200)],
        "down to zero": [0.0] * 5 + [10.0**power for power in range(-6, 9)],
        "on the limit": [0.0, 0.0, 0.3],
        "single": [0.5],
    }
    rows = [
        make_metric(minute, service, error_rate=rate)
        for service, rates in rates_by_service.items()
        for minute, rate in enumerate(rates)
    ]
    ignored = [
        make_metric(-1, "single", requests=9),
        make_metric(-1, "negative", errors=-1),
    ]
    actual = collect_dicts(
        compute_trimmed_baselines(make_dataframe(spark, METRICS, rows + ignored))
    )
    assert {row["service"] for row in actual} == set(rates_by_service)
    for service, *stats in (row.values() for row in actual):
        assert stats == pytest.approx(
            compute_trimmed_stats(rates_by_service[service]), rel=1e-9, abs=0
        )
