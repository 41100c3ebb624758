import math
from collections import defaultdict
from random import Random

import pytest

from signalframe.operators.metrics import aggregate_minute_metrics
from signalframe.operators.traffic import (
    estimate_endpoint_cardinality,
    roll_up_latency_percentiles,
)
from signalframe.schemas import EVENTS, MEASURES, PERCENTILES
from tests.comparing import assert_same_rows
from tests.rows import at, collect_dicts, make_event, make_dataframe, values


def get_event_hour(row):
    return row["event_time"].replace(minute=0, second=0, microsecond=0)


def test_minute_metrics_include_counts_mean_and_nearest_rank_percentiles(spark):
    rows = [
        make_event(0.5, latency=n, status=500 if n <= 2 else 200) for n in range(1, 21)
    ]
    metrics = aggregate_minute_metrics(make_dataframe(spark, EVENTS, rows))
    assert values(metrics, *MEASURES) == [(20, 2, 0.1, 10.5, 10.0, 19.0, 20.0)]


def test_windows_are_half_open_and_exclude_null_event_time_or_service(spark):
    boundary_event = {**make_event(0), "event_time": at(0, 59.999999)}
    rows = [
        boundary_event,
        make_event(1),
        make_event(None),
        make_event(1, service=None),
    ]
    metrics = aggregate_minute_metrics(make_dataframe(spark, EVENTS, rows))
    assert values(metrics, "window_start", "window_end", "request_count") == [
        (at(0), at(1), 1),
        (at(1), at(2), 1),
    ]


def test_zero_percentiles_and_missing_latencies_are_null(spark):
    metrics = aggregate_minute_metrics(
        make_dataframe(
            spark, EVENTS, [make_event(0, latency=0), make_event(1, latency=None)]
        )
    )
    assert values(
        metrics, "window_start", "request_count", "avg_latency_ms", "p50_latency_ms"
    ) == [
        (at(0), 1, 0.0, None),
        (at(1), 1, None, None),
    ]


@pytest.fixture(scope="module")
def heavy_traffic():
    """Generate enough events per minute and distinct endpoints to make every sketch compress."""
    rng = Random(3)
    high_volume = [
        make_event(
            minute,
            latency=rng.randrange(-5, 10**6),
            endpoint=f"/{rng.randrange(40_000)}",
        )
        for minute in [0] * 60_000 + [61] * 20_000
    ]
    low_volume = [
        make_event(0, "", latency=0, endpoint=""),
        make_event(0, "search", latency=None, endpoint=None),
    ]
    return [*high_volume, *low_volume, make_event(None), make_event(0, service=None)]


def test_high_volume_percentiles_are_within_rank_error_bound(spark, heavy_traffic):
    rows = heavy_traffic[:60_000]
    (actual,) = collect_dicts(
        aggregate_minute_metrics(make_dataframe(spark, EVENTS, rows).repartition(7))
    )
    sorted_latencies = sorted(row["latency_ms"] for row in rows)
    rank_tolerance = len(rows) // 5000
    for name, quantile in PERCENTILES.items():
        index = math.ceil(quantile * len(rows)) - 1
        assert (
            actual[name]
            in sorted_latencies[index - rank_tolerance : index + rank_tolerance + 1]
        )


def test_rollup_percentiles_are_within_half_percent_rank_error(spark, heavy_traffic):
    groups = defaultdict(list)
    for row in heavy_traffic:
        if None not in (row["event_time"], row["service"], row["latency_ms"]):
            groups["service_hour", row["service"], get_event_hour(row)].append(
                row["latency_ms"]
            )
            groups["service", row["service"], None].append(row["latency_ms"])
            groups["fleet", None, None].append(row["latency_ms"])
    actual = collect_dicts(
        roll_up_latency_percentiles(make_dataframe(spark, EVENTS, heavy_traffic))
    )
    assert len(actual) == len(groups)
    for row in actual:
        sorted_latencies = sorted(
            groups[row["grain"], row["service"], row["hour_start"]]
        )
        count = len(sorted_latencies)
        assert row["latency_count"] == count
        for name, quantile in PERCENTILES.items():
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count))
            assert (
                sorted_latencies[min_rank - 1]
                <= row[name]
                <= sorted_latencies[max_rank - 1]
            )


def test_endpoint_cardinality_is_within_tolerance_and_ignores_duplicates_and_order(
    spark, heavy_traffic
):
    hourly_endpoints = defaultdict(list)
    service_endpoints = defaultdict(set)
    for row in heavy_traffic:
        if None not in (row["event_time"], row["service"], row["endpoint"]):
            hourly_endpoints[row["service"], get_event_hour(row)].append(
                row["endpoint"]
            )
            service_endpoints[row["service"]].add(row["endpoint"])
    events = make_dataframe(spark, EVENTS, heavy_traffic)
    estimates = estimate_endpoint_cardinality(events)
    assert values(estimates, "service", "hour_start") == sorted(hourly_endpoints)
    for row in collect_dicts(estimates):
        endpoints = hourly_endpoints[row["service"], row["hour_start"]]
        assert row["request_count"] == len(endpoints)
        assert row["hour_endpoints"] == pytest.approx(len(set(endpoints)), rel=0.05)
        assert row["service_endpoints"] == pytest.approx(
            len(service_endpoints[row["service"]]), rel=0.05
        )
    for repartitioned in (events.union(events).repartition(13), events.coalesce(1)):
        recomputed = estimate_endpoint_cardinality(repartitioned)
        assert_same_rows(
            recomputed.drop("request_count"), estimates.drop("request_count")
        )


def test_sketch_aggregations_return_no_rows_for_empty_input(spark):
    events = make_dataframe(spark, EVENTS, [])
    assert roll_up_latency_percentiles(events).isEmpty()
    assert estimate_endpoint_cardinality(events).isEmpty()
