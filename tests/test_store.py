from datetime import timedelta
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, udf, when

from signalframe.functions.time import HOUR, timestamp_literal
from signalframe.jobs.metrics import upsert_metrics
from signalframe.schemas import ANOMALIES, METRICS, SUMMARIES, UPDATES
from signalframe.sources import tables
from signalframe.sources.store import Store, StoreMissingError
from tests.comparing import assert_same_rows
from tests.rows import (
    make_anomaly,
    at,
    collect_dicts,
    make_dataframe,
    make_metric,
    with_sequential_ids,
    summary,
    values,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store.create(spark, str(tmp_path / "store"), period=HOUR)


def list_data_files(store):
    table_dir = Path(store.metrics.location.removeprefix("file:"))
    return {path.relative_to(table_dir) for path in table_dir.rglob("*.parquet")}


def test_create_is_idempotent_and_registers_tables(spark, tmp_path):
    location = str(tmp_path / "it's a store")
    initial_df = make_dataframe(
        spark,
        METRICS,
        with_sequential_ids([make_metric(0), make_metric(90, created_at=None)]),
    )
    Store.create(spark, location, HOUR, load={METRICS.name: initial_df})
    other_df = make_dataframe(spark, METRICS, with_sequential_ids([make_metric(500)]))
    store = Store.create(
        spark, location, timedelta(days=1), load={METRICS.name: other_df}
    )
    assert store.period == HOUR
    assert store.table_names() == ["anomalies", "incident_summaries", "service_metrics"]
    assert_same_rows(store.metrics.read(), initial_df)
    assert store.sql("SELECT count(*) FROM service_metrics").first()[0] == 2


def test_open_recovers_tables_when_catalog_is_empty(spark, store):
    for spec in (METRICS, UPDATES):
        store.table(spec).append(
            make_dataframe(spark, spec, [make_metric(0, id=41, batch_id=3)])
        )
    for name in store.table_names():
        spark.sql(f"DROP TABLE {store.database}.{name}")
    reopened = Store.open(spark, store.location)
    assert values(reopened.metrics.read(), "id") == [41]
    assert reopened.metrics.last_id() == 41
    assert values(reopened.sql("SELECT * FROM metric_updates"), "batch_id") == [3]


def test_long_lived_writer_accounts_for_external_writes(spark, store):
    upsert_metrics(store, make_dataframe(spark, METRICS, [make_metric(0)]), at(300))
    external_df = make_dataframe(spark, METRICS, [make_metric(60, id=10**6)])
    external_df.write.parquet(
        f"{store.metrics.location}/period={int(at(60).timestamp())}"
    )
    upsert_metrics(store, make_dataframe(spark, METRICS, [make_metric(61)]), at(300))
    rows_by_id = values(store.metrics.read(), "id", "window_start")
    assert [start for _, start in rows_by_id] == [at(0), at(60), at(61)]


def test_last_id_scans_only_new_files(spark, store):
    store.metrics.append(make_dataframe(spark, METRICS, [make_metric(0, id=5)]))
    assert store.metrics.last_id() == 5
    # Corrupt the scanned file so that any attempt to read it again fails.
    (scanned_file,) = list_data_files(store)
    Path(store.metrics.location.removeprefix("file:"), scanned_file).write_bytes(
        b"not Parquet"
    )
    assert store.metrics.last_id() == 5
    store.metrics.append(
        make_dataframe(spark, METRICS, [make_metric(1, id=9), make_metric(60, id=8)])
    )
    assert store.metrics.last_id() == 9


def test_open_and_create_reject_non_store_directory_without_modifying_it(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("not a table")
    with pytest.raises(StoreMissingError):
        Store.open(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        Store.create(spark, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_upsert_updates_measures_and_preserves_identity_columns(spark, store):
    existing_rows = with_sequential_ids(
        [make_metric(0, requests=2, created_at=None), make_metric(1), make_metric(200)]
    )
    store.metrics.load(make_dataframe(spark, METRICS, existing_rows))
    updated_row = make_metric(0, requests=3, p50_latency_ms=None)
    updates_df = make_dataframe(
        spark, METRICS, [{**updated_row, "window_end": at(9)}, make_metric(2)]
    )
    upsert_metrics(store, updates_df, at(300))
    merged_rows = sorted(collect_dicts(store.metrics.read()), key=lambda row: row["id"])
    assert merged_rows[:3] == [
        {**updated_row, "id": 1, "created_at": None},
        *existing_rows[1:],
    ]
    assert merged_rows[3:] == [
        make_metric(2, id=merged_rows[3]["id"], created_at=at(300))
    ]

    upsert_metrics(store, updates_df, at(400))
    assert (
        sorted(collect_dicts(store.metrics.read()), key=lambda row: row["id"])
        == merged_rows
    )


def test_upsert_rewrites_only_affected_partitions(spark, store):
    store.metrics.load(
        make_dataframe(
            spark,
            METRICS,
            with_sequential_ids([make_metric(0), make_metric(60), make_metric(120)]),
        )
    )
    files_before = list_data_files(store)
    upsert_metrics(store, make_dataframe(spark, METRICS, []), at(300))
    assert list_data_files(store) == files_before
    upsert_metrics(store, make_dataframe(spark, METRICS, [make_metric(61)]), at(300))
    assert len(files_before & list_data_files(store)) == 2


def test_splits_full_partitions_to_limit_upsert_rewrites(spark, store, monkeypatch):
    monkeypatch.setattr(tables, "PERIOD_ROWS", 4)
    rows = with_sequential_ids(
        [make_metric(minute, service) for minute in range(6) for service in "ab"]
    )
    store.metrics.load(make_dataframe(spark, METRICS, rows))
    files_before = list_data_files(store)
    assert len(files_before) == 3

    updates = [
        make_metric(5, "a", requests=7),
        make_metric(6, "a"),
        make_metric(7, "a"),
    ]
    for _ in range(2):
        upsert_metrics(store, make_dataframe(spark, METRICS, updates), at(300))
        assert (
            len(files_before & list_data_files(store)),
            len(list_data_files(store)),
        ) == (2, 4)
        assert values(store.metrics.read(), "request_count") == [7, *[100] * 13]
    assert store.metrics.read(since=at(3)).count() == 8
    assert store.metrics.expire(at(3)) == (6, 8)
    upsert_metrics(
        store,
        make_dataframe(
            spark, METRICS, [make_metric(0), make_metric(2), make_metric(3, "a")]
        ),
        at(300),
    )
    assert store.metrics.read().count() == 10


def test_expire_rewrites_only_partition_containing_cutoff(spark, store):
    rows = with_sequential_ids(
        [make_metric(minute) for minute in (-600, 0, 60, 70, 120)]
    )
    store.metrics.load(make_dataframe(spark, METRICS, rows))
    files_before = list_data_files(store)
    assert store.metrics.expire(at(70)) == (3, 2)
    assert (
        len(files_before & list_data_files(store)),
        len(list_data_files(store)),
    ) == (1, 2)
    assert store.metrics.expire(at(70)) == (0, 2)
    assert store.metrics.expire(at(999)) == (2, 0)
    assert not list_data_files(store) and store.metrics.read().isEmpty()


def test_new_ids_do_not_collide_with_existing_or_referenced_ids(spark, tmp_path):
    initial_data = {
        ANOMALIES.name: make_dataframe(spark, ANOMALIES, [make_anomaly(7, 0)]),
        SUMMARIES.name: make_dataframe(spark, SUMMARIES, [summary(1, anomaly_id=5000)]),
    }
    store = Store.create(spark, str(tmp_path), load=initial_data)
    for minutes in (range(300), [], range(300)):
        df = make_dataframe(
            spark, ANOMALIES, [make_anomaly(0, minute) for minute in minutes]
        )
        store.anomalies.append(df.drop("id"))
    existing_id, *new_ids = values(store.anomalies.read(), "id")
    assert existing_id == 7
    assert len(set(new_ids)) == 600 and min(new_ids) > 5000


def test_reads_filter_by_time_range(spark, store):
    rows = with_sequential_ids([make_metric(minute) for minute in range(-90, 300, 30)])
    store.metrics.load(make_dataframe(spark, METRICS, rows))
    assert values(store.metrics.read(since=at(210)), "window_start") == [
        at(210),
        at(240),
        at(270),
    ]
    _, slots = store.metrics.stage(
        make_dataframe(spark, METRICS, [make_metric(5), make_metric(245)])
    )
    lookback_df = store.metrics.read_slots(slots, before=timedelta(minutes=35))
    assert values(lookback_df, "window_start") == list(
        map(at, [-30, 0, 30, 180, 210, 240])
    )
    assert store.metrics.read_slots([]).isEmpty()


def test_table_stays_readable_after_partial_and_full_partition_deletes(spark, store):
    store.metrics.load(
        make_dataframe(
            spark,
            METRICS,
            with_sequential_ids([make_metric(minute) for minute in (0, 60, 70, 120)]),
        )
    )
    is_old = col("window_start") < timestamp_literal(at(70))
    assert store.metrics.delete(is_old) == (2, 2)
    assert len(list_data_files(store)) == 2
    assert store.metrics.delete(is_old) == (0, 2)
    assert store.metrics.delete(lit(None).cast("boolean")) == (0, 2)
    assert store.metrics.delete(lit(True)) == (2, 0)
    assert not list_data_files(store)
    assert Store.open(spark, store.location).metrics.read().isEmpty()


def test_compacts_only_partitions_with_too_many_small_files(spark, store, monkeypatch):
    monkeypatch.setattr(tables, "MAX_SMALL_FILES", 2)
    rows = with_sequential_ids([make_metric(minute) for minute in (0, 1, 2, 60, 61)])
    for row in rows:
        store.metrics.append(make_dataframe(spark, METRICS, [row]))
    store.metrics.compact()
    assert len(list_data_files(store)) == 3
    assert_same_rows(store.metrics.read(), make_dataframe(spark, METRICS, rows))


def test_task_retries_write_each_row_exactly_once(spark, store):
    @udf("double")
    def fail_on_first_attempt(value):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")
        return value

    df = make_dataframe(
        spark, METRICS, [make_metric(minute) for minute in range(200)]
    ).repartition(3)
    flaky_df = df.withColumn("error_rate", fail_on_first_attempt("error_rate"))
    upsert_metrics(store, flaky_df, at(300))
    assert values(store.metrics.read(), "window_start") == [
        at(minute) for minute in range(200)
    ]
    assert len(set(values(store.metrics.read(), "id"))) == 200


def test_failed_overwrite_leaves_table_unchanged(spark, store):
    original_df = make_dataframe(
        spark, METRICS, with_sequential_ids([make_metric(0), make_metric(1)])
    )
    store.metrics.load(original_df)
    failing_expr = when(col("id") == 2, raise_error("broken on purpose")).otherwise(
        "other"
    )
    with pytest.raises(PySparkException, match="broken on purpose"):
        store.metrics.load(store.metrics.read().withColumn("service", failing_expr))
    assert_same_rows(store.metrics.read(), original_df)
