import pytest
from pyspark.sql.functions import lit

from signalframe.operators.detection import flag_new_findings, filter_new_findings
from signalframe.operators.rules import apply_rules, build_default_slas, description
from signalframe.schemas import ANOMALIES, FINDING_KEY, LATENCY_SPIKE, METRICS
from signalframe.settings import DEFAULT_RULES, CallPolicy, Rules
from tests.rows import make_anomaly, at, make_dataframe, make_metric, values


def evaluate_rules(spark, row, baseline=None, rules=DEFAULT_RULES):
    baselines = {"baseline_error_rate": baseline, "baseline_latency_ms": None}
    baseline_columns = {
        name: lit(value).cast("double") for name, value in baselines.items()
    }
    metrics_df = make_dataframe(spark, METRICS, [row]).withColumns(baseline_columns)
    return apply_rules(metrics_df, build_default_slas(spark), rules)


@pytest.mark.parametrize(
    ("errors", "requests", "baseline", "expected"),
    [
        (15, 100, None, []),
        (16, 100, None, ["medium"]),
        (23, 100, None, ["high"]),
        (30, 100, None, ["high"]),
        (31, 100, None, ["critical"]),
        (10, 10, None, ["critical"]),
        (9, 9, None, []),
        (7, 100, 0.02, ["medium"]),
        (90, 100, 0.3, []),
        (0, 100, 0.0, []),
        (1, 100, 0.0, ["critical"]),
        (100, 100, 0.4, []),
    ],
)
def test_error_rule(spark, errors, requests, baseline, expected):
    findings = evaluate_rules(
        spark, make_metric(0, requests=requests, errors=errors), baseline
    )
    assert values(findings, "severity") == expected


@pytest.mark.parametrize(
    ("service", "latency", "expected"),
    [
        ("checkout", 600.0, []),
        ("checkout", 600.1, ["medium"]),
        ("checkout", 900.0, ["medium"]),
        ("checkout", 900.1, ["high"]),
        ("checkout", 1200.0, ["high"]),
        ("checkout", 1200.1, ["critical"]),
        ("checkout", None, []),
        ("payments", 800.0, []),
        ("search", 300.1, ["medium"]),
        ("Checkout", 400.1, ["medium"]),
    ],
)
def test_latency_rule(spark, service, latency, expected):
    assert (
        values(
            evaluate_rules(spark, make_metric(0, service, latency=latency)), "severity"
        )
        == expected
    )


def test_describes_each_finding_when_window_violates_both_rules(spark):
    findings = evaluate_rules(
        spark, make_metric(0, errors=1, latency=1234.25), baseline=0.0
    )
    assert values(findings.select(description().alias("text")), "text") == [
        "Avg latency 1234.2ms exceeds threshold 600.0ms",
        "Error rate 1.00% exceeds threshold 0.00% (baseline: 0.00%)",
    ]


def test_thresholds_are_configurable(spark):
    rules = Rules(
        error_multiplier=2,
        fallback_error_rate=0.1,
        latency_multiplier=1,
        min_requests=4,
    )
    findings = evaluate_rules(
        spark, make_metric(0, requests=4, errors=1, latency=301.0), rules=rules
    )
    assert values(findings, "threshold_value") == [0.2, 300.0]


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="error_multiplier"):
        Rules(error_multiplier=0.5)
    with pytest.raises(ValueError, match="baseline_gap"):
        Rules(baseline_gap=DEFAULT_RULES.baseline_lookback)
    with pytest.raises(ValueError, match="pass_lookback"):
        Rules(pass_lookback=2 * DEFAULT_RULES.baseline_gap)
    with pytest.raises(ValueError, match="at least 1"):
        CallPolicy(concurrency=0)


def test_deduplicates_findings_only_against_open_anomalies_of_same_type(spark):
    findings = make_dataframe(
        spark, ANOMALIES, [make_anomaly(0, n) for n in range(4)]
    ).select(*FINDING_KEY)
    existing_rows = [
        make_anomaly(1, 0),
        make_anomaly(2, 0),
        make_anomaly(3, 1, resolved=True),
        make_anomaly(4, 2, resolved=None),
        make_anomaly(5, 3, kind=LATENCY_SPIKE),
    ]
    anomalies = make_dataframe(spark, ANOMALIES, existing_rows)
    assert values(filter_new_findings(findings, anomalies), "window_start") == [
        at(1),
        at(2),
        at(3),
    ]
    assert values(flag_new_findings(findings, anomalies), "is_new") == [
        False,
        True,
        True,
        True,
    ]
