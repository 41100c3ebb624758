import json
from datetime import timedelta

import pytest

from signalframe.jobs.events import quarantine_messages
from signalframe.operators.events import (
    parse_events,
    get_rejected_messages,
    compute_topic_lag,
    parse_valid_events,
)
from signalframe.plans.messages import publish_events_job
from signalframe.schemas import EVENTS, MESSAGES
from signalframe.sources.snapshot import Snapshot
from signalframe.sources.topics import FolderTopic, KafkaTopic, resolve_topic
from tests.comparing import assert_same_rows
from tests.rows import at, collect_dicts, make_dataframe, make_message, payload, values

EVENT_TIME_JSON = '"event_time": "2025-03-10T00:01:00Z"'
PAYLOAD_PREFIX = f'{EVENT_TIME_JSON}, "service": "a"'
NULL_EVENT = (None,) * 5

# Synthetic test cases: (payload, five expected event fields, rejection reason or None).
PARSE_CASES = [
    (payload(1), (at(1), "checkout", "/cart", 100, 200), None),
    (payload(1, service=" ", latency=-1), (at(1), " ", "/cart", -1, 200), None),
    (payload(1, service="", latency="12"), (at(1), "", "/cart", None, 200), None),
    (
        payload(1, latency=1.0, status=True),
        (at(1), "checkout", "/cart", None, None),
        None,
    ),
    (
        payload(1, latency=2**31, status=[500]),
        (at(1), "checkout", "/cart", None, None),
        None,
    ),
    (
        payload(1, latency={"service": "x"}),
        (at(1), "checkout", "/cart", None, 200),
        None,
    ),
    (
        payload(1, service=7, endpoint={"a": [1, 2]}),
        (at(1), "7", '{"a":[1,2]}', 100, 200),
        None,
    ),
    (
        f' {{"service": "a", {EVENT_TIME_JSON}, "service": "b"}}\n',
        (at(1), "b", None, None, None),
        None,
    ),
    (
        f'{{{PAYLOAD_PREFIX}, "latency_ms": 5, "latency_ms": ""}}',
        (at(1), "a", None, None, None),
        None,
    ),
    (
        f'{{{PAYLOAD_PREFIX}, "latency_ms": "", "latency_ms": 5}}',
        (at(1), "a", None, 5, None),
        None,
    ),
    (
        f'{{{EVENT_TIME_JSON}, "Service": "a", "more": {{"service": "b"}}}}',
        (at(1), *[None] * 4),
        "no_service",
    ),
    ('{"event_time": 2025, "service": "a"}', (None, "a", None, None, None), "bad_time"),
    (
        payload(1).replace("03-10", "02-30"),
        (None, "checkout", "/cart", 100, 200),
        "bad_time",
    ),
    ("{}", NULL_EVENT, "bad_time"),
    ('{"event_time": "20250310T000100Z"}', (at(1), *[None] * 4), "no_service"),
    ('{"event_time": "20250310T0201+0200"}', (at(1), *[None] * 4), "no_service"),
    (
        '{"event_time": "2025-03-10T00:01:00,5Z"}',
        (at(1, 0.5), *[None] * 4),
        "no_service",
    ),
    ('{"event_time": "2025-03-10T000100Z"}', NULL_EVENT, "bad_time"),
    (f'{{{PAYLOAD_PREFIX}, "seal": {{"x": 1}}}}', (at(1), "a", None, None, None), None),
    *[
        (text, NULL_EVENT, "not_json_object")
        for text in [
            None,
            "",
            "null",
            "42",
            '""',
            f"[{payload(1)}]",
            payload(1)[:-1],
            payload(1) + "]",
            payload(1) + " x",
            payload(1) + ",null]} garbage",
            payload(1) + ',{"seal":"0"}]} garbage',
            '],"items":[' + payload(1),
            'null],"items":[{},' + payload(1),
            f"{payload(1)},{payload(1)}",
            payload(1).replace('"', "'"),
            payload(1).replace("100", "NaN"),
            payload(1).replace("100", "0100"),
            payload(1).replace("/cart", "/ca\trt"),
            f'{{{PAYLOAD_PREFIX}, "endpoint": "b\n}}',
        ]
    ],
]


@pytest.fixture
def messages(spark):
    return make_dataframe(
        spark,
        MESSAGES,
        [make_message(offset, case[0]) for offset, case in enumerate(PARSE_CASES)],
    )


def test_parse_events_returns_expected_fields_and_rejection_reasons(messages):
    parsed = values(
        parse_events(messages), "topic_offset", "payload", "reason", *EVENTS.columns
    )
    assert [
        (text, tuple(fields), reason) for _, text, reason, *fields in parsed
    ] == PARSE_CASES


def test_every_message_is_either_accepted_or_rejected(messages, tmp_path):
    valid_offsets = [
        offset for offset, case in enumerate(PARSE_CASES) if case[2] is None
    ]
    expected_rejected = [
        (offset, text, reason)
        for offset, (text, _, reason) in enumerate(PARSE_CASES)
        if reason
    ]
    written = quarantine_messages(messages, str(tmp_path / "sorted"))
    for accepted, rejected in (
        written,
        (parse_valid_events(messages), get_rejected_messages(messages)),
    ):
        assert values(accepted, "topic_offset") == valid_offsets
        assert (
            values(rejected, "topic_offset", "payload", "reason") == expected_rejected
        )
    assert dict(written.accepted.dtypes).items() >= EVENTS.columns.items()


def test_errors_start_at_status_400(spark):
    rows = [
        make_message(offset, payload(1, status=status))
        for offset, status in enumerate([399, 400, 429, None])
    ]
    flags = values(
        parse_events(make_dataframe(spark, MESSAGES, rows)), "topic_offset", "is_error"
    )
    assert [flag for _, flag in flags] == [0, 1, 1, 0]


@pytest.mark.parametrize("snapshot", ["awkward_dir", "empty_dir"])
def test_published_events_round_trip_unchanged(spark, request, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    received = publish_events_job(spark, data_dir)
    assert_same_rows(received.drop("payload"), Snapshot(spark, data_dir).events)
    for row in collect_dicts(received.filter("event_time IS NOT NULL")):
        serialized_time = json.loads(row["payload"])["event_time"]
        assert serialized_time == f"{row['event_time']:%Y-%m-%dT%H:%M:%S.%f}Z"


def test_future_events_are_rejected_only_when_max_clock_skew_is_set(spark):
    rows = [
        make_message(offset, payload(minute))
        for offset, minute in enumerate([2, 2.1, 5_000_000])
    ]
    messages = make_dataframe(spark, MESSAGES, rows)
    max_clock_skew = timedelta(minutes=2)
    assert values(parse_valid_events(messages), "topic_offset") == [0, 1, 2]
    assert values(parse_valid_events(messages, max_clock_skew), "topic_offset") == [0]
    assert (
        values(get_rejected_messages(messages, max_clock_skew), "reason")
        == ["future_time"] * 2
    )


def test_lag_counts_messages_after_committed_offset_regardless_of_arrival_time(spark):
    rows = [
        make_message(offset, None, minute)
        for offset, minute in [(1, 0), (2, 9), (4, 1), (9, 5)]
    ]
    lag = compute_topic_lag(
        make_dataframe(spark, MESSAGES, [*rows, make_message(7, None, 9, 1)]),
        at(5),
        tolerated=0,
    )
    assert values(
        lag, "topic_partition", "lost_offsets", "committed_offset", "lag_messages"
    ) == [
        (0, 5, 4, 1),
        (1, 0, None, 1),
    ]


def test_resolve_topic_parses_kafka_and_folder_uris():
    assert resolve_topic("kafka://a:9092,b:9092/requests") == KafkaTopic(
        "a:9092,b:9092", "requests"
    )
    assert resolve_topic("hdfs://cluster/topic") == FolderTopic("hdfs://cluster/topic")
    assert (
        resolve_topic("kafka://a:9092", batch_limit=9).read_options[
            "maxOffsetsPerTrigger"
        ]
        == "9"
    )
    assert resolve_topic("kafka://a:9092").read_options == {
        "kafka.bootstrap.servers": "a:9092",
        "subscribe": "raw_events",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }


def test_kafka_records_are_converted_to_message_schema(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records = spark.createDataFrame(
        [(None, "caf\u00e9".encode(), 2, 17, at(3))], schema
    )
    expected = make_dataframe(
        spark, MESSAGES, [make_message(17, "caf\u00e9", 3, partition=2)]
    )
    assert_same_rows(KafkaTopic.as_messages(records), expected)
