"""Test the data that batch jobs write to the store and verify that reruns are idempotent."""

import json

import pytest
from pyspark.sql.functions import col

from signalframe.jobs.backup import BackupError, back_up, diff_against_backup, restore
from signalframe.jobs.detection import (
    backfill_anomalies,
    detect_anomalies,
    resolve_recovered,
)
from signalframe.jobs.maintenance import maintain
from signalframe.jobs.metrics import backfill_metrics, merge_updates
from signalframe.jobs.narration import narrate_backlog, summarize_incidents
from signalframe.jobs.reports import monitor_health, refresh_dashboard
from signalframe.operators.rules import build_default_slas
from signalframe.plans.dashboard import preview_tables
from signalframe.plans.upkeep import stable_row_ids, table_statistics
from signalframe.schemas import (
    ANOMALIES,
    CORE_TABLES,
    EVENTS,
    METRICS,
    SUMMARIES,
    UPDATES,
)
from signalframe.settings import CallPolicy
from signalframe.side_tables import HEALTH_REPORTS, REJECTED_UPDATES
from signalframe.sources.models import FunctionModel
from signalframe.sources.snapshot import Snapshot
from signalframe.sources.store import Store
from tests.comparing import assert_same_rows
from tests.rows import (
    make_anomaly,
    at,
    collect_dicts,
    make_event,
    make_dataframe,
    make_metric,
    with_sequential_ids,
    summary,
    values,
)

MINUTES_PER_WEEK = 7 * 24 * 60
NO_DELAY_POLICY = CallPolicy(concurrency=2, pause_seconds=0)


@pytest.fixture
def stocked(spark, tmp_path):
    def create_store(metrics=(), anomalies=(), summaries=()):
        tables = zip(
            CORE_TABLES,
            (with_sequential_ids(metrics), anomalies, summaries),
            strict=True,
        )
        initial_data = {
            spec.name: make_dataframe(spark, spec, rows)
            for spec, rows in tables
            if rows
        }
        return Store.create(spark, str(tmp_path / "stocked"), load=initial_data)

    return create_store


def test_bulk_merge_matches_incremental_merge(spark, store, stocked):
    rows = [
        make_metric(0, requests=9, batch_id=2),
        make_metric(0, requests=50, batch_id=1),
        make_metric(0, latency=None, batch_id=3),
        make_metric(1, None, batch_id=1),
        make_metric(70, batch_id=1),
    ]
    updates = make_dataframe(spark, UPDATES, rows * 2)
    incremental_store = stocked()
    for batch_id in (1, 2, 3):
        merge_updates(
            incremental_store, updates.filter(f"batch_id = {batch_id}"), at(99)
        )
    for _ in range(2):
        merge_updates(store, updates, at(99))
        assert values(store.metrics.read(), "request_count") == [9, 100]
        assert_same_rows(
            store.table(REJECTED_UPDATES).read(),
            make_dataframe(spark, UPDATES, rows[2:4]),
        )
    assert_same_rows(
        store.metrics.read().drop("id"), incremental_store.metrics.read().drop("id")
    )


def test_metrics_backfill_preserves_created_at_and_is_idempotent(spark, stocked):
    store = stocked([make_metric(0), make_metric(1)])
    events = make_dataframe(
        spark,
        EVENTS,
        [make_event(0), make_event(0), make_event(1, latency=None), make_event(2)],
    )
    backfilled = backfill_metrics(store, events, at(99))
    assert values(backfilled, "created_at", "request_count", "origin") == [
        (at(1), 2, "replaced"),
        (at(2), 100, "kept"),
        (at(99), 1, "inserted"),
    ]
    first_run_metrics = store.metrics.read().toArrow()
    backfill_metrics(store, events, at(199))
    assert_same_rows(store.metrics.read(), first_run_metrics)


def test_detection_appends_anomalies_with_descriptions_and_is_idempotent(
    spark, stocked
):
    metrics = [
        make_metric(30, errors=2),
        *[make_metric(minute, errors=20) for minute in (55, 56, 61)],
    ]
    store = stocked(
        [*metrics, make_metric(54, "old", errors=90)], [make_anomaly(8, 56)]
    )
    appended = collect_dicts(detect_anomalies(store, build_default_slas(spark), at(60)))
    assert sorted(row["window_start"] for row in appended) == [at(55), at(61)]
    for row in appended:
        assert (
            row["id"] > 8 and row["detected_at"] == at(60) and row["resolved"] is False
        )
        assert (
            row["description"]
            == "Error rate 20.00% exceeds threshold 6.00% (baseline: 2.00%)"
        )
    assert detect_anomalies(store, build_default_slas(spark), at(60)).isEmpty()
    assert_same_rows(
        store.anomalies.read(),
        make_dataframe(spark, ANOMALIES, [make_anomaly(8, 56), *appended]),
    )


def test_anomaly_backfill_appends_only_missing_anomalies(spark, stocked):
    store = stocked(
        [make_metric(0, errors=20), make_metric(500, errors=20)], [make_anomaly(8, 0)]
    )
    assert values(backfill_anomalies(store, build_default_slas(spark)), "is_new") == [
        False,
        True,
    ]
    assert values(backfill_anomalies(store, build_default_slas(spark)), "is_new") == [
        False,
        False,
    ]
    assert values(store.anomalies.read(), "detected_at", "description") == [
        (at(1), None),
        (at(501), "Error rate 20.00% exceeds threshold 15.00%"),
    ]


def test_resolve_finds_late_recovery_and_leaves_other_anomalies_unchanged(
    spark, stocked
):
    unhealthy = [make_metric(minute, errors=50) for minute in (31, 70, 1500)]
    before_anomaly = make_metric(29)
    low_traffic = make_metric(40, requests=9)
    metrics = [
        before_anomaly,
        low_traffic,
        *unhealthy,
        make_metric(4000, errors=15),
        make_metric(4001),
    ]
    unchanged = [
        make_anomaly(2, 30, resolved=None),
        make_anomaly(3, 30, "other"),
        make_anomaly(4, 5000),
    ]
    store = stocked(metrics, [make_anomaly(1, 30), *unchanged])
    assert values(resolve_recovered(store), "id") == [1]
    assert resolve_recovered(store).isEmpty()
    expected = [make_anomaly(1, 30, resolved=True, resolved_at=at(4001)), *unchanged]
    assert_same_rows(store.anomalies.read(), make_dataframe(spark, ANOMALIES, expected))


def test_summarization_processes_backlog_with_one_model_call_per_anomaly(
    stocked, tmp_path
):
    call_log_path = tmp_path / "calls"

    def fake_completion(prompt):
        with call_log_path.open("a") as log:
            log.write("x")
        return (
            None
            if "Service: mute" in prompt
            else f"Saw {prompt.count('Requests: 100')}."
        )

    recent_anomalies = [
        make_anomaly(anomaly_id, 50 + anomaly_id) for anomaly_id in range(1, 7)
    ]
    anomalies = [*recent_anomalies, make_anomaly(7, 57, "mute"), make_anomaly(8, 0)]
    store = stocked([make_metric(56)], anomalies, [summary(3, 99)])
    model = FunctionModel("f", fake_completion)

    first_batch = summarize_incidents(store, model, at(60), NO_DELAY_POLICY)
    prefixes = [
        (anomaly_id, text[:6])
        for anomaly_id, text in values(first_batch, "anomaly_id", "summary")
    ]
    assert prefixes == [(3, "Saw 0."), (4, "Saw 0."), (5, "Saw 0."), (6, "Saw 1.")]
    assert len(call_log_path.read_text()) == 5
    assert values(
        summarize_incidents(store, model, at(60), NO_DELAY_POLICY), "anomaly_id"
    ) == [1, 2]
    assert values(
        narrate_backlog(store, model, at(60), NO_DELAY_POLICY), "anomaly_id"
    ) == [8]
    assert narrate_backlog(store, model, at(60), NO_DELAY_POLICY).isEmpty()
    assert (
        len(set(values(store.summaries.read(), "id")))
        == store.summaries.read().count()
        == 8
    )


def test_dashboard_sorts_panels_newest_first_and_writes_them(spark, stocked, tmp_path):
    anomalies = [make_anomaly(1, -300), make_anomaly(2, 10), make_anomaly(3, 30)]
    summaries = [summary(1, 1, 10), summary(2, 2, 20), summary(3, 99, 30)]
    store = stocked(
        [make_metric(minute) for minute in (-1, 0, 61, 30)], anomalies, summaries
    )
    dashboard = refresh_dashboard(store, at(60), hours=1)
    assert [row["window_start"] for row in collect_dicts(dashboard.metrics)] == [
        at(61),
        at(30),
        at(0),
    ]
    assert [row["id"] for row in collect_dicts(dashboard.anomalies)] == [3, 2]
    assert [row["id"] for row in collect_dicts(dashboard.incidents)] == [2, 1]
    assert_same_rows(dashboard.deliver(str(tmp_path / "out")), dashboard.headline())
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/incidents")), dashboard.incidents
    )
    with pytest.raises(ValueError, match="hours"):
        refresh_dashboard(store, at(60), hours=2)


def test_dashboard_views_filter_by_time_range_and_preserve_order(stocked, tmp_path):
    anomalies = [make_anomaly(1, -300), make_anomaly(2, 10), make_anomaly(3, 30)]
    store = stocked(
        [make_metric(-1), make_metric(30)],
        anomalies,
        [summary(1, 1, 10), summary(2, 2, 20)],
    )
    views = refresh_dashboard(store, at(60), hours=1).deliver_views(
        str(tmp_path / "now")
    )
    assert values(views["series"], "id") == [2] * 4 and values(
        views["timeline"], "id"
    ) == [2, 3]
    assert [row["id"] for row in collect_dicts(views["listing"])] == [3, 2]
    assert [row["id"] for row in collect_dicts(views["cards"])] == [2, 1]
    later_views = refresh_dashboard(store, at(MINUTES_PER_WEEK)).deliver_views(
        str(tmp_path / "later")
    )
    assert all(view.isEmpty() for view in later_views.values())


def test_backup_diff_reports_changes_and_restore_is_idempotent(
    spark, stocked, tmp_path
):
    metrics = [
        make_metric(-MINUTES_PER_WEEK),
        make_metric(0, p50_latency_ms=None),
        make_metric(1),
    ]
    store = stocked(
        metrics,
        [make_anomaly(1, 0), make_anomaly(2, 0, detected_at=None)],
        [summary(1, 1)],
    )
    original_tables = [store.table(spec).read().toArrow() for spec in CORE_TABLES]
    backup_dir = str(tmp_path / "backup")
    with pytest.raises(BackupError):
        restore(store, backup_dir)
    back_up(store, backup_dir)
    with pytest.raises(FileExistsError):
        back_up(store, backup_dir)

    updates = [
        make_metric(1, requests=5, batch_id=1),
        make_metric(MINUTES_PER_WEEK, batch_id=1),
    ]
    merge_updates(store, make_dataframe(spark, UPDATES, updates), at(9))
    store.metrics.expire(at(0))
    store.anomalies.delete(col("id") == 2)
    count_columns = "intact_count", "altered_count", "lost_count", "extra_count"
    assert values(
        diff_against_backup(store, backup_dir), "table_name", *count_columns
    ) == [
        ("anomalies", 1, 0, 1, 0),
        ("incident_summaries", 1, 0, 0, 0),
        ("service_metrics", 0, 0, 0, 1),
        ("service_metrics", 0, 0, 1, 0),
        ("service_metrics", 1, 1, 0, 0),
    ]

    files_per_run = []
    for _ in range(2):
        assert values(restore(store, backup_dir), "restored_count") == [1, 1, 2, 2]
        files_per_run.append(set((tmp_path / "stocked").rglob("*.parquet")))
    assert files_per_run[0] == files_per_run[1]
    for spec, expected in zip(CORE_TABLES, original_tables, strict=True):
        assert_same_rows(store.table(spec).read(), expected)


def test_health_reports_are_written_even_when_metrics_are_stale(stocked):
    store = stocked([make_metric(0)])
    for minute in (5, 6, 6):
        assert monitor_health(store, at(minute)).count() == 1
    reports = store.table(HEALTH_REPORTS).read()
    assert values(reports, "checked_at", "is_fresh", "active_services") == [
        (at(5), True, ["checkout"]),
        (at(6), False, []),
    ]


def test_maintenance_applies_retention_idempotently_and_records_statistics(
    spark, stocked
):
    anomalies = [
        make_anomaly(1, -2 * MINUTES_PER_WEEK),
        make_anomaly(2, -2 * MINUTES_PER_WEEK, resolved=True),
        make_anomaly(
            3,
            -2 * MINUTES_PER_WEEK,
            resolved=True,
            resolved_at=at(-MINUTES_PER_WEEK, -1),
        ),
    ]
    summaries = [summary(1, 1, -2 * MINUTES_PER_WEEK), summary(2, 3, created_at=None)]
    metrics = [
        make_metric(-MINUTES_PER_WEEK - 1),
        make_metric(-MINUTES_PER_WEEK),
        make_metric(-1, requests=-4),
    ]
    store = stocked(metrics, anomalies, summaries)
    assert tuple(maintain(store, at(0)).first()) == (0, 1, 0, 1, 2, 1, 2, 1, 1)
    assert tuple(maintain(store, at(0)).first()) == (0, 1, 0, 0, 2, 0, 2, 0, 1)
    details = spark.sql(f"DESCRIBE EXTENDED {store.metrics.name}")
    assert dict(values(details, "col_name", "data_type"))["Statistics"].endswith(
        " 2 rows"
    )


def read_core_tables(spark, data_dir):
    return {
        spec.name: collect_dicts(Snapshot(spark, data_dir).read(spec))
        for spec in CORE_TABLES
    }


@pytest.mark.parametrize("snapshot", ["sample_dir", "awkward_dir", "empty_dir"])
def test_table_statistics_report_exact_counts_and_approximate_cardinality(
    spark, request, snapshot
):
    data_dir = request.getfixturevalue(snapshot)
    tables = read_core_tables(spark, data_dir)
    column_stats = collect_dicts(table_statistics(spark, data_dir))
    assert len(column_stats) == sum(len(spec.columns) for spec in CORE_TABLES)
    for stats in column_stats:
        column_values = [
            row[stats["column_name"]] for row in tables[stats["table_name"]]
        ]
        assert (stats["row_count"], stats["null_count"]) == (
            len(column_values),
            column_values.count(None),
        )
        assert stats["distinct_estimate"] == pytest.approx(
            len(set(column_values) - {None}), rel=0.2, abs=2
        )


def test_stable_row_ids_group_rows_by_natural_key(spark, awkward_dir):
    actual = values(
        stable_row_ids(spark, awkward_dir), "table_name", "id", "row_id", "key_rows"
    )
    tables = read_core_tables(spark, awkward_dir)
    for spec in (METRICS, ANOMALIES, SUMMARIES):
        keys = {
            row["id"]: tuple(row[name] for name in spec.key)
            for row in tables[spec.name]
        }
        table_rows = [row[1:] for row in actual if row[0] == spec.name]
        assert [record_id for record_id, _, _ in table_rows] == sorted(keys)
        pairs = {(keys[record_id], digest) for record_id, digest, _ in table_rows}
        assert (
            len(pairs)
            == len(set(keys.values()))
            == len({digest for _, digest in pairs})
        )
        assert all(
            count == list(keys.values()).count(keys[record_id])
            for record_id, _, count in table_rows
        )


def test_preview_returns_five_source_rows_per_table(spark, awkward_dir):
    preview = values(preview_tables(spark, awkward_dir), "table_name", "id", "row_json")
    assert len({preview_row[:2] for preview_row in preview}) == 15
    tables = read_core_tables(spark, awkward_dir)
    for table_name, record_id, row_json in preview:
        (row,) = [row for row in tables[table_name] if row["id"] == record_id]
        non_null_fields = {
            column: value for column, value in row.items() if value is not None
        }
        expected = json.dumps(
            non_null_fields, default=lambda ts: f"{ts:%Y-%m-%dT%H:%M:%S.%f}Z"
        )
        assert json.loads(row_json) == json.loads(expected)
