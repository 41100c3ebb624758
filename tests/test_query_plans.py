"""Test the physical plan properties that determine whether queries scale to large tables."""

import re

import pytest

from signalframe.jobs.narration import summarize_incidents
from signalframe.jobs.reports import monitor_health, refresh_dashboard
from signalframe.plans import dashboard, detection, messages, metrics, narration, upkeep
from signalframe.schemas import ANOMALIES, METRICS
from signalframe.settings import CallPolicy
from signalframe.sources.models import TemplateModel
from signalframe.sources.tables import Table
from tests.rows import make_anomaly, at, make_dataframe, make_metric, values


@pytest.fixture
def explain(spark, capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("plan", "scans", "shuffles"),
    [
        (messages.parse_events, 1, 0),
        (messages.lateness_profile, 1, 1),
        (metrics.minute_metrics, 1, 1),
        (metrics.top_failing_endpoints, 1, 2),
        (metrics.latency_percentile_rollup, 1, 2),
        (metrics.endpoint_cardinality, 1, 2),
        (detection.rolling_baselines, 1, 1),
        (detection.replay_detector_passes, 1, 1),
        (detection.anomalies_from_events, 2, 2),
        (detection.describe_findings, 1, 0),
        (narration.split_reply_sections, 1, 0),
        (dashboard.latest_metrics, 1, 0),
        (upkeep.quality_report, 1, 1),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_plan_has_expected_scans_and_shuffles_and_no_python_udfs(
    spark, awkward_dir, explain, plan, scans, shuffles
):
    physical_plan = explain(plan(spark, awkward_dir))
    assert count_operators(physical_plan, "Scan parquet") == scans
    assert count_operators(physical_plan, "Exchange") == shuffles
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan)


def test_filters_do_not_duplicate_json_parsing(spark, awkward_dir, explain):
    assert (
        explain(messages.lateness_profile(spark, awkward_dir)).count("from_json") == 2
    )


def test_detection_prunes_unused_columns_and_aggregates(spark, awkward_dir, explain):
    physical_plan = explain(detection.anomalies_from_events(spark, awkward_dir))
    assert not re.search("endpoint|percentile|collect_list", physical_plan)


def test_top_endpoints_limit_is_applied_before_shuffle(spark, awkward_dir, explain):
    physical_plan = explain(metrics.top_failing_endpoints(spark, awkward_dir))
    assert count_operators(physical_plan, "WindowGroupLimit") == 2


def test_time_range_reads_prune_partitions_and_push_down_filters(spark, store, explain):
    _, slots = store.metrics.upsert(
        make_dataframe(spark, METRICS, [make_metric(0, id=1), make_metric(120, id=2)])
    )
    assert count_operators(explain(store.metrics.read_slots([0])), "Scan parquet") == 0
    for df in (store.metrics.read(since=at(0)), store.metrics.read_slots(slots)):
        physical_plan = explain(df)
        assert re.search(r"PartitionFilters: \[.*period", physical_plan)
        assert re.search(
            r"PushedFilters: \[.*GreaterThanOrEqual\(window_start", physical_plan
        )


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (lambda store: monitor_health(store, at(1)), [METRICS, ANOMALIES]),
        (lambda store: refresh_dashboard(store, at(1)), [METRICS, ANOMALIES]),
        (
            lambda store: summarize_incidents(
                store, TemplateModel(), at(1), CallPolicy()
            ),
            [ANOMALIES],
        ),
    ],
    ids=["health", "dashboard", "narrator"],
)
def test_jobs_prune_partitions_when_reading_recent_rows(
    spark, store, explain, monkeypatch, job, tables
):
    store.metrics.load(
        make_dataframe(spark, METRICS, [make_metric(0, id=1), make_metric(-9000, id=2)])
    )
    late_anomaly = make_anomaly(2, -9000, detected_at=at(0))
    store.anomalies.load(
        make_dataframe(spark, ANOMALIES, [make_anomaly(1, -9000), late_anomaly])
    )
    first_reads, original_read = {}, Table.read

    def spy_read(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        first_reads.setdefault(table.spec.name, df)
        return df

    monkeypatch.setattr(Table, "read", spy_read)
    job(store)
    for spec in tables:
        df = first_reads[spec.name]
        assert re.search(
            r"PartitionFilters: \[.*(period|second_day)\S* >=", explain(df)
        )
        assert values(df, "id") == [1 if spec is METRICS else 2]
