import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, sort_array, std

from signalframe.operators.drills import (
    ENDPOINTS,
    run_fault_drill,
    inject_faults,
    generate_synthetic_events,
)
from signalframe.operators.rules import build_default_slas
from signalframe.plans import faults
from signalframe.schemas import EPISODES, ERROR_SURGE, EVENTS, LATENCY_SPIKE
from signalframe.sources.snapshot import Snapshot
from tests.comparing import assert_same_rows
from tests.rows import (
    START,
    at,
    collect_dicts,
    make_episode,
    make_event,
    make_dataframe,
    values,
    write_snapshot,
)


def fault_covers_row(fault, row, fault_type):
    event_time = row["event_time"]
    return (
        (fault["service"], fault["fault_type"]) == (row["service"], fault_type)
        and event_time is not None
        and fault["started_at"] <= event_time
        and (fault["ended_at"] is None or event_time < fault["ended_at"])
    )


def test_fault_injection_modifies_only_events_within_episodes(spark, awkward_dir):
    snapshot = Snapshot(spark, awkward_dir)
    injected = inject_faults(snapshot.events, snapshot.episodes)
    episodes = collect_dicts(snapshot.episodes)
    assert_same_rows(injected.select(*EVENTS.columns), snapshot.events)
    for row in collect_dicts(injected):
        assert row["in_spike"] == any(
            fault_covers_row(episode, row, LATENCY_SPIKE) for episode in episodes
        )
        assert row["in_surge"] == any(
            fault_covers_row(episode, row, ERROR_SURGE) for episode in episodes
        )
        base_latency = {"checkout": 150, "search": 50}.get(row["service"], 100)
        latencies = (
            range(5 * base_latency, 10 * base_latency)
            if row["in_spike"]
            else [row["latency_ms"]]
        )
        statuses = (
            [200, 201, 204, 429, 500, 503, 504]
            if row["in_surge"]
            else [row["status_code"]]
        )
        assert row["new_latency_ms"] in latencies
        assert row["new_status_code"] in statuses


def test_duplicate_events_are_sampled_independently_and_deterministically(spark):
    num_events = 10_000
    events = make_dataframe(spark, EVENTS, [make_event(1)] * num_events)
    episodes = make_dataframe(spark, EPISODES, [make_episode(1, 0, None)])
    injected = inject_faults(events, episodes, seed=4)
    error_rate = injected.filter("new_status_code >= 400").count() / num_events
    assert error_rate == pytest.approx(0.3, abs=2.5 / math.sqrt(num_events))
    assert_same_rows(inject_faults(events.repartition(5), episodes, seed=4), injected)
    reseeded = inject_faults(events, episodes, seed=5)
    assert values(reseeded, "new_status_code") != values(injected, "new_status_code")


def test_synthetic_events_match_baseline_distributions(spark):
    events = generate_synthetic_events(spark, 30_000, START)
    assert values(events, "event_time")[::29_999] == [at(0), at(0, 2999.9)]
    service_stats = events.groupBy("service").agg(
        sort_array(collect_set("endpoint")),
        F.count("*"),
        avg("latency_ms"),
        std("latency_ms"),
        avg((col("status_code") >= 400).cast("int")),
    )
    for service, endpoints, count, mean, stddev, error_rate in service_stats.collect():
        base_latency = {"checkout": 150, "payments": 200, "search": 50}[service]
        assert endpoints == sorted(ENDPOINTS[service])
        assert (count, mean, stddev) == pytest.approx(
            (10_000, base_latency, 0.2 * base_latency), rel=0.05
        )
        assert error_rate == pytest.approx(0.02, abs=0.005)


def test_fault_drill_detects_every_minute_of_injected_faults(spark):
    episodes = [
        make_episode(1, 70, 73, "search", LATENCY_SPIKE),
        make_episode(2, 80, 84, "payments"),
    ]
    events = generate_synthetic_events(spark, 90 * 600, START)
    report = run_fault_drill(
        events, make_dataframe(spark, EPISODES, episodes), build_default_slas(spark)
    )
    fault_results = report.filter("hits + misses > 0")
    assert values(fault_results, "service", "anomaly_type", "hits", "misses") == [
        ("payments", ERROR_SURGE, 4, 0),
        ("search", LATENCY_SPIKE, 3, 0),
    ]


def test_fault_plans_match_hand_computed_results(spark, tmp_path):
    counts_by_minute = {0: 10, 1: 10, 2: 9, 3: 10}
    events = [
        make_event(minute + 0.5)
        for minute, count in counts_by_minute.items()
        for _ in range(count)
    ]
    tables = {
        EVENTS.name: events,
        EPISODES.name: [make_episode(1, 1, 3, kind=LATENCY_SPIKE)],
    }
    data_dir = write_snapshot(tmp_path, tables)

    injected = faults.inject_faults(spark, data_dir)
    spike_events = injected.filter("new_latency_ms BETWEEN 750 AND 1500")
    assert values(spike_events, "event_time") == [at(1.5)] * 10 + [at(2.5)] * 9
    assert injected.filter("new_latency_ms = 100").count() == 20
    assert set(values(injected, "new_status_code")) == {200}

    # The second faulty minute has too few requests for any rule to fire.
    columns = "anomaly_type", "hits", "false_alarms", "misses", "quiet"
    assert values(faults.fault_drill(spark, data_dir), *columns) == [
        (ERROR_SURGE, 0, 0, 0, 4),
        (LATENCY_SPIKE, 1, 0, 1, 2),
    ]
