"""Tests for streaming jobs using one input file per run, including restarts and batch replays."""

import threading
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from signalframe.jobs.end_to_end import (
    events_to_incidents,
    get_anomalies_with_summaries,
)
from signalframe.jobs.maintenance import maintain
from signalframe.operators.rules import build_default_slas
from signalframe.plans import streams, streams_sql
from signalframe.schemas import (
    ANOMALIES,
    CORE_TABLES,
    EVENTS,
    MESSAGES,
    METRICS,
    REPLIES,
    SUMMARIES,
    UPDATES,
)
from signalframe.session import ROCKSDB_STATE, session_settings
from signalframe.settings import CallPolicy
from signalframe.side_tables import (
    DISTINCT_METRICS,
    FIRST_FINDINGS,
    HEALTH_REPORTS,
    IGNORED_ANOMALIES,
    IGNORED_REPORTS,
    NARRATIONS,
    OUTBOX,
    SILENCE_ALERTS,
)
from signalframe.sources import tables
from signalframe.sources.models import FunctionModel, RecordedModel, TemplateModel
from signalframe.sources.snapshot import Snapshot
from signalframe.sources.topics import FolderTopic
from signalframe.streaming.detection import start_detection, start_revision_detection
from signalframe.streaming.feed import read_incident_feed, start_incident_feed
from signalframe.streaming.ingestion import (
    QUARANTINE,
    start_distinct_metrics,
    start_ingestion,
    start_publishing,
    start_window_updates,
)
from signalframe.streaming.live import (
    Cadence,
    start_alerting,
    start_maintenance,
    start_live_services,
)
from signalframe.streaming.narration import check_narrations, start_narration
from signalframe.streaming.notifications import start_notifications
from signalframe.streaming.running import (
    AVAILABLE_NOW,
    ManualClock,
    start,
    stopping,
    await_queries,
)
from signalframe.streaming.silence import (
    check_silence,
    silence_alerts,
    start_silence_alerts,
)
from tests.comparing import assert_same_rows, run_sql
from tests.rows import (
    FileStreamSource,
    make_anomaly,
    at,
    collect_dicts,
    make_event,
    make_dataframe,
    make_message,
    make_metric,
    payload,
    make_reply,
    summary,
    values,
    write_snapshot,
)

SEQUENTIAL_POLICY = CallPolicy(concurrency=1, pause_seconds=0)
MINUTES_PER_DAY = 24 * 60
HDFS_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "checkpoint")


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash after the last batch was written."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def make_messages(*minutes, **fields):
    return [make_message(0, payload(minute, **fields)) for minute in minutes]


def poll_store(store, fetch):
    """Poll ``fetch`` until it returns a truthy value or times out, and return the last result.

    Each call holds the table locks because running jobs may be writing to the store.
    """
    deadline, result = time.monotonic() + 120, []
    while not result and time.monotonic() < deadline:
        time.sleep(1)
        with store.locked(*CORE_TABLES, SILENCE_ALERTS):
            result = fetch()
    return result


def count_input_rows(query):
    return sum(progress.numInputRows for progress in query.recentProgress)


@pytest.mark.parametrize(
    "state", [HDFS_STATE_STORE_CONF, ROCKSDB_STATE], ids=["heap", "rocksdb"]
)
def test_ingestion_updates_open_windows_and_drops_late_events(
    spark, store, tmp_path, folder, state
):
    source = FileStreamSource(spark, MESSAGES, tmp_path)

    def ingest(*minutes):
        if minutes:
            source.deliver(make_messages(*minutes))
        with session_settings(spark, state):
            queries = start_ingestion(source.stream(), store, folder, AVAILABLE_NOW)
            await_queries(*queries)
        assert count_input_rows(queries[0]) == len(minutes)
        return queries[0]

    def get_request_counts():
        rows = values(store.metrics.read(), "window_start", "request_count")
        return {window_start.minute: count for window_start, count in rows}

    ingest(0.1, 0.9, None, 2.5)
    initial_ids = values(store.metrics.read(), "id")
    ingest(0.3, 5)
    assert get_request_counts() == {0: 3, 2: 1, 5: 1}
    query = ingest(0.5, 2.9, 3.1)
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    ingest()
    assert get_request_counts() == {0: 3, 2: 1, 3: 1, 5: 1}
    assert values(store.metrics.read(), "id")[:2] == initial_ids
    assert values(spark.read.parquet(store.path(QUARANTINE)), "reason") == ["bad_time"]


@pytest.mark.parametrize("percentiles", [True, False])
def test_window_state_has_sketch_only_with_percentiles(
    spark, awkward_dir, folder, percentiles
):
    medians = []

    def collect_medians(batch_df, _):
        medians.extend(row.p50_latency_ms for row in batch_df.collect())

    messages = Snapshot(spark, awkward_dir).stream(MESSAGES)
    await_queries(
        start_window_updates(
            messages, collect_medians, folder, AVAILABLE_NOW, percentiles=percentiles
        )
    )
    state_df = spark.read.format("statestore").load(folder).select("value.*")
    assert medians and any(medians) == percentiles
    assert ("binary" in dict(state_df.dtypes).values()) == percentiles


def test_published_stream_can_be_ingested(spark, store, tmp_path, folder):
    source = FileStreamSource(spark, EVENTS, tmp_path)
    topic = FolderTopic(str(tmp_path / "topic"))
    for status in (200, 500):
        source.deliver([make_event(0.5, status=status)])
        await_queries(
            start_publishing(
                source.stream(), topic, f"{folder}/producer", AVAILABLE_NOW
            )
        )
    await_queries(*start_ingestion(topic.stream(spark), store, folder, AVAILABLE_NOW))
    assert values(store.metrics.read(), "request_count", "error_count") == [(2, 1)]


def test_metrics_batch_replay_is_idempotent(spark, store, tmp_path, folder):
    source = FileStreamSource(spark, MESSAGES, tmp_path)
    for minutes in ([0.5, 1], [0.6, 0.7]):
        source.deliver(make_messages(*minutes))
        await_queries(
            *start_ingestion(
                source.stream(), store, folder, AVAILABLE_NOW, log_revisions=True
            )
        )
    before_replay = store.metrics.read().toArrow()
    delete_last_commit(f"{folder}/metrics")
    queries = start_ingestion(
        source.stream(), store, folder, AVAILABLE_NOW, log_revisions=True
    )
    await_queries(*queries)
    assert count_input_rows(queries[0]) == 2
    assert_same_rows(store.metrics.read(), before_replay)
    assert values(store.table(UPDATES).read(), "request_count") == [1, 1, 3]


@pytest.mark.parametrize(
    "plan",
    [
        streams.stream_metrics_job,
        streams.stream_metrics_restart,
        streams.stream_late_events,
        streams.events_to_incidents_job,
    ],
)
def test_pre_epoch_events_are_not_dropped_as_late(spark, tmp_path, plan):
    minute = -at(0).timestamp() / 60 - 0.5
    data_dir = write_snapshot(
        tmp_path, {MESSAGES.name: make_messages(*[minute] * 10, status=500)}
    )
    assert values(plan(spark, data_dir), "window_start") == [at(minute - 0.5)]


def test_far_future_event_does_not_advance_watermark(spark, store, tmp_path, folder):
    source = FileStreamSource(spark, MESSAGES, tmp_path)
    max_lead = timedelta(minutes=2)
    for minute in (3650 * MINUTES_PER_DAY, 0.5):
        source.deliver(make_messages(minute))
        await_queries(
            *start_ingestion(
                source.stream(), store, folder, AVAILABLE_NOW, max_lead=max_lead
            )
        )
    assert values(store.metrics.read(), "window_start") == [at(0)]
    assert values(spark.read.parquet(store.path(QUARANTINE)), "reason") == [
        "future_time"
    ]


def test_requests_are_deduplicated_regardless_of_lateness(
    spark, store, tmp_path, folder
):
    source = FileStreamSource(spark, MESSAGES, tmp_path)
    equivalent_payload = (
        '{"service": "checkout", "event_time": "2025-03-10T02:00:30+02:00", "more": 1}'
    )
    null_fields = {"latency": None, "status": None, "endpoint": None}
    first_batch = make_messages(0.5, 0.5, MINUTES_PER_DAY, **null_fields)
    second_batch = [make_message(1, equivalent_payload), *make_messages(0.5)]
    for batch in (first_batch, second_batch):
        source.deliver(batch)
        await_queries(
            start_distinct_metrics(source.stream(), store, folder, AVAILABLE_NOW)
        )
    delete_last_commit(folder)
    replay_query = start_distinct_metrics(source.stream(), store, folder, AVAILABLE_NOW)
    await_queries(replay_query)
    assert (
        count_input_rows(replay_query) == 2
        and not replay_query.lastProgress.stateOperators
    )
    assert values(store.table(DISTINCT_METRICS).read(), "request_count") == [1, 2]


def test_detection_preserves_baselines_across_restarts_and_replays(
    spark, store, tmp_path, folder
):
    source = FileStreamSource(spark, METRICS, tmp_path)

    def detect():
        await_queries(
            start_detection(
                source.stream(), store, build_default_slas(spark), folder, AVAILABLE_NOW
            )
        )
        return values(
            store.anomalies.read(), "window_start", "baseline_value", "severity"
        )

    source.deliver([make_metric(-30, errors=1)])
    assert detect() == []
    source.deliver(
        [make_metric(10, errors=4), make_metric(3 * MINUTES_PER_DAY, errors=4)]
    )
    assert detect() == [(at(10), 0.01, "medium")]
    delete_last_commit(folder)
    assert detect() == [(at(10), 0.01, "medium")]


def test_detection_keeps_first_revision_that_violates_rule(
    spark, store, tmp_path, folder
):
    source = FileStreamSource(spark, UPDATES, tmp_path)
    slas = build_default_slas(spark)

    def detect_and_verify():
        await_queries(
            start_revision_detection(
                source.stream(), store, slas, folder, AVAILABLE_NOW
            )
        )
        assert values(store.anomalies.read(), "metric_value") == [0.2]
        assert values(store.table(FIRST_FINDINGS).read(), "batch_id") == [2]

    source.deliver(
        [
            make_metric(0, errors=10 * batch_id, batch_id=batch_id)
            for batch_id in (3, 1, 2, 2)
        ]
    )
    detect_and_verify()
    delete_last_commit(folder)
    detect_and_verify()
    source.deliver([make_metric(0, errors=90, batch_id=4)])
    detect_and_verify()


def test_maintenance_does_not_rerun_detection_on_old_windows(spark, store, folder):
    steady_metrics = [
        make_metric(minute, errors=20, id=minute, batch_id=minute)
        for minute in range(100)
    ]
    store.metrics.load(make_dataframe(spark, METRICS, steady_metrics))
    store.table(UPDATES).append(make_dataframe(spark, UPDATES, steady_metrics[30:]))

    def detect_and_notify():
        revisions = store.table(UPDATES).stream()
        slas = build_default_slas(spark)
        await_queries(
            start_revision_detection(
                revisions, store, slas, f"{folder}/a", AVAILABLE_NOW
            )
        )
        await_queries(
            start_notifications(
                store.anomalies.stream(), store, f"{folder}/b", AVAILABLE_NOW
            )
        )
        assert store.anomalies.read().isEmpty() and store.table(OUTBOX).read().isEmpty()

    detect_and_notify()
    maintain(store, at(7 * MINUTES_PER_DAY + 80))
    assert (store.metrics.read().count(), store.table(UPDATES).read().count()) == (
        20,
        40,
    )
    detect_and_notify()


def test_narration_check_calls_model_once_per_timestamp(spark, store):
    store.anomalies.load(
        make_dataframe(spark, ANOMALIES, [make_anomaly(1, 0), make_anomaly(2, 20)])
    )
    # The recorded responses are synthetic test data.
    model = RecordedModel(
        make_dataframe(
            spark, REPLIES, [make_reply(1, 1, " "), make_reply(2, 1, "Second try.")]
        )
    )
    for minute in (12, 12, 13, 14):
        check_narrations(store, model, at(minute), SEQUENTIAL_POLICY)
    assert values(store.summaries.read(), "anomaly_id", "created_at") == [(1, at(13))]
    assert values(store.table(NARRATIONS).read(), "attempts", "first_called_at") == [
        (2, at(12))
    ]


def test_failed_narrations_are_retried_with_later_batches(
    spark, store, tmp_path, folder
):
    source = FileStreamSource(spark, ANOMALIES, tmp_path)
    clock = ManualClock(at(60))
    # The recorded responses are synthetic test data.
    replies = [
        make_reply(1, 1, None),
        make_reply(2, 1, "Second try."),
        make_reply(3, 2, "First try."),
    ]
    model = RecordedModel(make_dataframe(spark, REPLIES, replies))

    def run_narration():
        stream = source.stream()
        await_queries(
            start_narration(
                stream,
                store,
                model,
                folder,
                AVAILABLE_NOW,
                SEQUENTIAL_POLICY,
                clock=clock,
            )
        )
        return values(store.summaries.read(), "anomaly_id")

    source.deliver([make_anomaly(1, 0), make_anomaly(9, -2 * MINUTES_PER_DAY)])
    assert run_narration() == []
    source.deliver([make_anomaly(2, 1), make_anomaly(2, 1), make_anomaly(1, 0)])
    assert run_narration() == [1, 2]
    delete_last_commit(folder)
    assert run_narration() == [1, 2]
    assert values(store.table(NARRATIONS).read(), "anomaly_id", "attempts") == [
        (1, 2),
        (2, 1),
    ]


def test_silence_alert_opens_during_gap_and_closes_on_recovery(
    spark, store, tmp_path, folder
):
    source = FileStreamSource(spark, METRICS, tmp_path)
    clock = ManualClock(at(3))

    def run_silence_alerts():
        await_queries(
            start_silence_alerts(
                source.stream(), store, folder, AVAILABLE_NOW, clock=clock
            )
        )
        return values(
            silence_alerts(store, clock.now),
            "service",
            "silent_until",
            "silent_seconds",
        )

    source.deliver([make_metric(0, "a"), make_metric(0, "b")])
    assert run_silence_alerts() == []
    clock.now = at(4)
    source.deliver([make_metric(3, "b")])
    assert run_silence_alerts() == [("a", None, 180)]
    clock.now = at(6)
    source.deliver([make_metric(5, "a")])
    assert run_silence_alerts() == [("a", at(5), 240)]
    delete_last_commit(folder)
    assert run_silence_alerts() == [("a", at(5), 240)]

    source.deliver([make_metric(2, "a")])
    assert run_silence_alerts() == [("a", at(5), 240)]
    assert values(store.table(IGNORED_REPORTS).read(), "window_start") == [at(2)]

    clock.now = at(10)
    check_silence(store, clock.now)
    assert run_silence_alerts() == [
        ("a", None, 240),
        ("a", at(5), 240),
        ("b", None, 360),
    ]


def test_incident_feed_joins_whichever_side_arrives_first(
    spark, store, tmp_path, folder
):
    summary_source = FileStreamSource(spark, SUMMARIES, tmp_path)
    anomaly_source = FileStreamSource(spark, ANOMALIES, tmp_path)

    def run_incident_feed():
        input_streams = summary_source.stream(), anomaly_source.stream()
        await_queries(start_incident_feed(*input_streams, store, folder, AVAILABLE_NOW))

    summary_source.deliver([summary(1, 1, 0), summary(2, 2, 5 * MINUTES_PER_DAY)])
    run_incident_feed()
    anomaly_source.deliver(
        [
            make_anomaly(1, 0),
            make_anomaly(2, 5 * MINUTES_PER_DAY),
            make_anomaly(3, 9 * MINUTES_PER_DAY),
        ]
    )
    run_incident_feed()
    summary_source.deliver(
        [summary(3, 3, 9 * MINUTES_PER_DAY), summary(4, 3, 10 * MINUTES_PER_DAY)]
    )
    run_incident_feed()
    assert values(read_incident_feed(store), "id") == [1, 2, 3]

    # Duplicates and replays add no rows, and a summary arriving days late still joins its anomaly.
    summary_source.deliver(
        [
            summary(3, 3, 9 * MINUTES_PER_DAY),
            summary(5, 4, 11 * MINUTES_PER_DAY),
            summary(6, 1, 30),
        ]
    )
    anomaly_source.deliver(
        [make_anomaly(3, 9 * MINUTES_PER_DAY), make_anomaly(4, 11 * MINUTES_PER_DAY)]
    )
    run_incident_feed()
    delete_last_commit(folder)
    run_incident_feed()
    assert values(read_incident_feed(store), "id") == [1, 2, 3, 5, 6]


@pytest.mark.parametrize("order", ["even ids first", "newest first"])
def test_incident_feed_handles_out_of_order_rows(
    spark, store, tmp_path, folder, sample_dir, order
):
    def is_in_first_batch(row):
        timestamp = row.get("created_at") or row.get("detected_at") or at(0)
        return (
            row["id"] % 2 == 0
            if order == "even ids first"
            else timestamp > at(-2 * MINUTES_PER_DAY)
        )

    sources = [
        (spec, FileStreamSource(spark, spec, tmp_path))
        for spec in (SUMMARIES, ANOMALIES)
    ]
    for is_first_batch in (True, False):
        for spec, source in sources:
            rows = collect_dicts(Snapshot(spark, sample_dir).read(spec))
            source.deliver(
                [row for row in rows if is_in_first_batch(row) == is_first_batch]
            )
        input_streams = [source.stream() for _, source in sources]
        await_queries(start_incident_feed(*input_streams, store, folder, AVAILABLE_NOW))
    assert_same_rows(
        read_incident_feed(store), run_sql(streams_sql.PAIRED_INCIDENTS, sample_dir)
    )


def test_notification_cooldown_persists_across_restarts(spark, store, tmp_path, folder):
    source = FileStreamSource(spark, ANOMALIES, tmp_path)

    def notify():
        await_queries(
            start_notifications(source.stream(), store, folder, AVAILABLE_NOW)
        )
        return values(store.table(OUTBOX).read(), "anomaly_id", "suppressed_before")

    source.deliver(
        [
            make_anomaly(3, 9),
            make_anomaly(2, 0),
            make_anomaly(8, 0),
            make_anomaly(1, 0),
            make_anomaly(4, 5, "b"),
        ]
    )
    assert notify() == [(1, 0), (4, 0)]
    source.deliver(
        [
            make_anomaly(7, 20),
            make_anomaly(5, 9.99),
            make_anomaly(9, 10),
            make_anomaly(6, 10),
        ]
    )
    assert notify() == [(1, 0), (4, 0), (6, 4), (7, 1)]
    assert store.table(IGNORED_ANOMALIES).read().isEmpty()
    delete_last_commit(folder)
    assert notify() == [(1, 0), (4, 0), (6, 4), (7, 1)]
    source.deliver([make_anomaly(10, -60)])
    assert notify() == [(1, 0), (4, 0), (6, 4), (7, 1)]
    assert 10 in values(store.table(IGNORED_ANOMALIES).read(), "anomaly_id")


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (streams.stream_detection, streams_sql.STREAMED_FINDINGS),
        (streams.stream_silence_alerts, streams_sql.SILENCE_ALERTS),
        (streams.stream_incident_feed, streams_sql.PAIRED_INCIDENTS),
        (streams.stream_alert_notifications, streams_sql.NOTIFICATIONS),
    ],
    ids=["detection", "silence", "feed", "notifications"],
)
def test_results_are_independent_of_batch_boundaries(
    spark, awkward_dir, plan, statement
):
    assert_same_rows(
        plan(spark, awkward_dir, deliveries=5), run_sql(statement, awkward_dir)
    )


@pytest.mark.parametrize("snapshot", ["sample_dir", "awkward_dir", "empty_dir"])
def test_end_to_end_pipeline_summarizes_every_anomaly(spark, request, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    incidents = streams.events_to_incidents_job(spark, data_dir)
    assert_same_rows(
        incidents.drop("summary"), run_sql(streams_sql.TOPIC_FINDINGS, data_dir)
    )
    assert all(text.strip() for text in values(incidents, "summary"))


def test_snapshot_supports_multi_file_tables(spark, awkward_dir, tmp_path):
    for spec in (MESSAGES, METRICS):
        df = Snapshot(spark, awkward_dir).read(spec)
        df.repartition(3).write.parquet(str(tmp_path / f"{spec.name}.parquet"))
    expected = run_sql(streams_sql.INGESTED_METRICS, awkward_dir)
    assert_same_rows(streams.stream_metrics_job(spark, str(tmp_path)), expected)


def test_end_to_end_pipeline_is_idempotent(spark, store, tmp_path):
    source = FileStreamSource(spark, MESSAGES, tmp_path)
    source.deliver(make_messages(*[0.5] * 10, latency=5000, status=500))

    def run_pipeline(minute):
        stream = source.stream()
        slas = build_default_slas(spark)
        model = TemplateModel()
        return events_to_incidents(
            stream, store, slas, model, at(minute), policy=SEQUENTIAL_POLICY
        )

    first_result = run_pipeline(5).toArrow()
    assert first_result.num_rows == 2
    assert_same_rows(run_pipeline(6), first_result)


def test_anomalies_are_returned_when_model_always_fails(spark, store, tmp_path):
    source = FileStreamSource(spark, MESSAGES, tmp_path)
    failing_model = FunctionModel("mute", lambda prompt: None)
    source.deliver(make_messages(*[0.5] * 10, status=500))
    slas = build_default_slas(spark)
    incidents = events_to_incidents(
        source.stream(), store, slas, failing_model, at(5), policy=SEQUENTIAL_POLICY
    )
    assert values(incidents, "service", "summary") == [("checkout", None)]


def test_live_narration_retries_without_new_anomalies(spark, store, tmp_path, folder):
    store.anomalies.load(make_dataframe(spark, ANOMALIES, [make_anomaly(1, 0)]))
    # The recorded responses are synthetic test data.
    model = RecordedModel(
        make_dataframe(
            spark, REPLIES, [make_reply(1, 1, None), make_reply(2, 1, "Second try.")]
        )
    )
    messages = FileStreamSource(spark, MESSAGES, tmp_path).stream()
    start_time = time.monotonic()
    options = {
        "policy": SEQUENTIAL_POLICY,
        "clock": lambda: at(12, time.monotonic() - start_time),
    }
    slas = build_default_slas(spark)
    intervals = Cadence(retry=timedelta(seconds=3))
    with stopping(
        *start_live_services(messages, store, slas, model, folder, intervals, **options)
    ):
        assert poll_store(
            store, lambda: values(store.summaries.read(), "anomaly_id")
        ) == [1]


def test_live_services_create_incident_from_error_burst(spark, store, tmp_path, folder):
    source = FileStreamSource(spark, MESSAGES, tmp_path)
    intervals = Cadence(*[timedelta(seconds=1)] * 3)
    slas = build_default_slas(spark)
    clock = ManualClock(at(1))
    queries = start_live_services(
        source.stream(),
        store,
        slas,
        TemplateModel(),
        folder,
        intervals,
        policy=SEQUENTIAL_POLICY,
        clock=clock,
    )
    with stopping(*queries):
        source.deliver(make_messages(*[0.5] * 10, status=500))
        incidents = poll_store(
            store,
            lambda: collect_dicts(
                get_anomalies_with_summaries(store).dropna(subset="summary")
            ),
        )
        for query in queries[:-1]:
            query.processAllAvailable()
    assert [(row["service"], row["severity"]) for row in incidents] == [
        ("checkout", "critical")
    ]


def test_alerting_streams_from_stored_tables(spark, store, folder):
    store.table(UPDATES).append(
        make_dataframe(spark, UPDATES, [make_metric(0, batch_id=n) for n in (1, 2)])
    )
    store.anomalies.append(
        make_dataframe(spark, ANOMALIES, [make_anomaly(1, 0), make_anomaly(2, 1)])
    )
    store.summaries.append(make_dataframe(spark, SUMMARIES, [summary(7, anomaly_id=1)]))
    clock = ManualClock(at(2))
    *table_queries, timer = start_alerting(
        store, folder, Cadence(alerting=timedelta(seconds=2)), clock
    )
    with stopping(*table_queries, timer):
        for query in table_queries:
            query.processAllAvailable()
        clock.now = at(10)
        alerts = poll_store(
            store, lambda: values(silence_alerts(store, clock.now), "silent_seconds")
        )
    assert alerts == [540]
    assert values(store.table(OUTBOX).read(), "anomaly_id") == [1]
    assert values(read_incident_feed(store), "id") == [7]


def test_maintenance_writes_health_report_and_applies_retention(spark, store, folder):
    rows = [
        make_metric(-8 * MINUTES_PER_DAY, id=1, batch_id=1),
        make_metric(0, id=2, batch_id=2),
    ]
    for spec in (METRICS, UPDATES):
        store.table(spec).load(make_dataframe(spark, spec, rows))
    for minute in (1, 2):
        queries = start_maintenance(store, folder, clock=ManualClock(at(minute)))
        with stopping(*queries):
            deadline = time.monotonic() + 120
            while (
                not all(query.lastProgress for query in queries)
                and time.monotonic() < deadline
            ):
                assert not any(query.awaitTermination(1) for query in queries)
    assert values(store.table(HEALTH_REPORTS).read(), "checked_at") == [at(1), at(2)]
    assert values(store.metrics.read(), "id") == [2]
    assert values(store.table(UPDATES).read(), "batch_id") == [2]


def test_ingestion_continues_when_maintenance_hangs_then_fails(
    spark, store, tmp_path, folder, monkeypatch, caplog
):
    scan_started = threading.Event()
    allow_failure = threading.Event()

    def hang_then_fail(*_):
        scan_started.set()
        allow_failure.wait(120)
        raise RuntimeError("broken on purpose")

    monkeypatch.setattr(tables, "run_with_settings", hang_then_fail)
    source = FileStreamSource(spark, MESSAGES, tmp_path)
    ingestion_queries = start_ingestion(
        source.stream(), store, folder, timedelta(seconds=1)
    )
    maintenance_queries = start_maintenance(store, folder, clock=ManualClock(at(1)))
    with stopping(*ingestion_queries, *maintenance_queries):
        assert scan_started.wait(120)
        for minute in (0, 1):
            source.deliver(make_messages(minute))
            ingestion_queries[0].processAllAvailable()
            assert store.metrics.read().count() == minute + 1
            allow_failure.set()
        assert poll_store(store, lambda: "broken on purpose" in caplog.text)
        assert all(
            query.isActive for query in (*ingestion_queries, *maintenance_queries)
        )


def test_live_replay_matches_latency_spikes_from_finalized_windows(spark, sample_dir):
    incidents = streams.live_services_run(spark, sample_dir, cuts=[])
    after_snapshot = (
        "anomaly_type = 'latency_spike' AND window_start >= '2025-03-10 01:00:00Z'"
    )
    expected = run_sql(
        f"FROM ({streams_sql.TOPIC_FINDINGS}) WHERE {after_snapshot}", sample_dir
    )
    assert expected.num_rows
    assert_same_rows(
        incidents.filter(after_snapshot).drop("summary", "detected_at"), expected
    )


def test_query_failure_stops_other_queries(spark, tmp_path, folder):
    def fail_batch(batch_df, batch_id):
        raise RuntimeError("broken on purpose")

    source = FileStreamSource(spark, METRICS, tmp_path)
    source.deliver([make_metric(0)])
    healthy_query = start(
        source.stream().writeStream.format("noop"), f"{folder}/a", timedelta(seconds=1)
    )
    failing_query = start(
        source.stream().writeStream.foreachBatch(fail_batch),
        f"{folder}/b",
        AVAILABLE_NOW,
    )
    with pytest.raises(StreamingQueryException, match="broken on purpose"):
        await_queries(healthy_query, failing_query)
    assert not healthy_query.isActive
