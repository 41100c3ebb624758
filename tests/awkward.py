"""Generate a small snapshot of edge cases: day boundaries, thresholds, ties and nulls.

All data is synthetic, including the malformed payloads and LLM responses.
"""

from itertools import count
from random import Random

from signalframe.schemas import ERROR_SURGE, LATENCY_SPIKE
from tests.rows import (
    make_anomaly,
    at,
    make_episode,
    make_event,
    make_message,
    make_metric,
    with_sequential_ids,
    payload,
    make_reply,
    summary,
)

# The NFC and NFD forms of one word, and two names whose UTF-16 and code point sort orders differ.
UNICODE_NAMES = ["caf\u00e9", "cafe\u0301", "😀", "\uffee"]
SERVICE_NAMES = ["checkout", "Checkout", "search", "search ", "", *UNICODE_NAMES]
ANOMALY_TYPES = [ERROR_SURGE, LATENCY_SPIKE]

MINUTES_PER_DAY = 24 * 60
# Offsets around the retention cutoff, an earlier midnight, the test session's DST transition
# and the end of the snapshot.
MINUTE_OFFSETS = [
    *range(-7 * MINUTES_PER_DAY + 57, -7 * MINUTES_PER_DAY + 63),
    *range(-MINUTES_PER_DAY - 8, -MINUTES_PER_DAY + 8),
    *range(-MINUTES_PER_DAY + 58, -MINUTES_PER_DAY + 62),
    *range(-MINUTES_PER_DAY + 148, -MINUTES_PER_DAY + 152),
    *range(-MINUTES_PER_DAY + 328, -MINUTES_PER_DAY + 332),
    *range(-65, 64),
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    f"[{payload(61)}]",
    payload(61)[:-9],
    payload(61) + " trailing",
    payload(61) * 2,
    payload(61).replace("+00:00", "+00:00Z"),
    payload(61).replace("03-10", "02-30"),
    payload(None),
    payload(500, service=None),
]
LLM_RESPONSES = [
    None,
    "",
    " \u00a0\r\n\u3000",
    "Errors rose.",
    "Possible causes: a bad release",
    "😀" * 150 + " transaction " + "\u00e9" * 100,
    "A.\r\n\tPOSSIBLE ROOT ACTIONS\r\n\u2003B  b.\r\nActions\nC.\n\nPossible causes\nD.\u2028E.",
    "Slow.\nEach transaction failed.\nRetries piled up.",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    anomalies = _generate_anomalies(rng)
    return {
        "request_events": _generate_events(rng),
        "raw_events": _messages(rng),
        "service_metrics": _generate_metrics(rng),
        "metric_updates": _generate_updates(rng),
        "anomalies": anomalies,
        "incident_summaries": _generate_summaries(rng, anomalies),
        "model_replies": _replies(rng, anomalies),
        "fault_episodes": _generate_episodes(rng),
        "service_calls": _generate_service_calls(rng),
        "service_slas": [
            {"service": "checkout", "sla_ms": 300.0},
            {"service": "", "sla_ms": 50.0},
        ],
    }


def _random_skewed_service(rng: Random) -> str:
    return rng.choice(["checkout"] * 6 + SERVICE_NAMES)


def _random_minute_fraction(rng: Random) -> float:
    return rng.choice([0, 0, 0.5, 1 - 1e-6 / 60, rng.random()])


def _generate_request(rng: Random, minute: float | None) -> dict:
    is_anomalous = minute is not None and int(minute) % 7 == 0
    return {
        "minute": minute,
        "service": rng.choice([_random_skewed_service(rng)] * 30 + [None]),
        "latency": rng.choice(
            [None, 0, 0, -1, 40, 100, 2**31 - 1 if is_anomalous else 700]
        ),
        "status": rng.choice(
            [None, 0, 200, 399, 999 if is_anomalous else 200] * 4 + [400]
        ),
        "endpoint": rng.choice([None, "", "/a", "/A", '/"q"\n', "/😀", "/\uffee"]),
    }


def _generate_events(rng: Random) -> list[dict]:
    minutes = [
        rng.randrange(-12, 12) + _random_minute_fraction(rng) for _ in range(1200)
    ]
    rows = [
        make_event(**_generate_request(rng, minute))
        for minute in [*minutes, None, None, -400 * MINUTES_PER_DAY]
    ]
    return rows + rows[:80] + [make_event(3, "search ", latency=None)] * 12


def _messages(rng: Random) -> list[dict]:
    messages = [(text, 70) for text in MALFORMED_PAYLOADS]
    for _ in range(900):
        minute = rng.choice(
            [*range(75, 83), *range(95, 103), 119, 120]
        ) + _random_minute_fraction(rng)
        request = _generate_request(rng, minute)
        if rng.random() < 0.1:
            request[rng.choice(["latency", "status"])] = rng.choice(
                ["12", 1.5, True, 2**31]
            )
        for _ in range(rng.choice([1, 1, 1, 2])):
            messages.append(
                (payload(**request), minute + rng.choice([0, 0, 0, -0.1, 2, 4, 21]))
            )
    offsets = count(0, 2)
    return [
        make_message(next(offsets), text, minute, rng.randrange(2))
        for text, minute in messages
    ]


def _generate_measures(rng: Random) -> dict:
    return {
        "requests": rng.choice([100, 100, 100, 100, 20, 10, 9, 0, -5]),
        "errors": rng.choice([0] * 8 + [1, 1, 2, 3, 6, 15, 16, 30, 31, 150, -1]),
        "latency": rng.choice(
            [80.0, 100.0, 200.0, 400.0, 600.0, 1234.25, 30000.0, 4e4, -3.0]
        ),
        "p50_latency_ms": rng.choice([None, 90.0]),
        "p99_latency_ms": rng.choice([None, 0.25, 2000.0]),
    }


def _generate_metrics(rng: Random) -> list[dict]:
    rows = [
        make_metric(minute, service, **_generate_measures(rng))
        for minute in MINUTE_OFFSETS
        for service in SERVICE_NAMES
        if service == "checkout" or rng.random() < 0.55
    ]
    steady_rows = [
        make_metric(minute, "steady", errors=int(minute == 57))
        for minute in range(-10, 58)
    ]
    single_window_rows = [
        make_metric(59, "new", errors=16, created_at=None),
        make_metric(300, "early"),
    ]
    return with_sequential_ids(rows + steady_rows + single_window_rows)


def _generate_updates(rng: Random) -> list[dict]:
    rows = [
        make_metric(minute, service, **_generate_measures(rng), batch_id=batch_id)
        for minute in [-MINUTES_PER_DAY, -1, 0, 2, *range(55, 68)]
        for service in [*SERVICE_NAMES[:4], None]
        for batch_id in rng.sample(range(6), rng.randrange(4))
    ]
    rows = [
        {**row, "avg_latency_ms": None} if rng.random() < 0.1 else row for row in rows
    ]
    return rows + rows[:20]


def _generate_anomalies(rng: Random) -> list[dict]:
    rows = []
    for anomaly_id in rng.sample(range(1, 2000), 330):
        minute = rng.choice([*MINUTE_OFFSETS, *range(-3, 3), *range(48, 62)])
        anomaly_type = rng.choice(ANOMALY_TYPES)
        thresholds = (
            [None, 0.0, 0.03, 0.15]
            if anomaly_type == ERROR_SURGE
            else [None, -9.0, 0.0, 80.0, 400.0]
        )
        overrides = {
            "detected_at": at(
                rng.choice(
                    [minute + 1] * 4 + [None, minute + _random_minute_fraction(rng)]
                )
            ),
            "severity": rng.choice(
                ["low", "medium", "high", "critical", "CRITICAL", "notice"]
            ),
            "metric_value": rng.choice([0.00125, 0.125, 0.35, 1234.25, 2.675, 1e7]),
            "baseline_value": rng.choice([None, 0.0, 0.005, -0.00001, 80.05]),
            "threshold_value": rng.choice(thresholds),
            "resolved": rng.choice([False, False, False, True, None]),
            "resolved_at": at(
                rng.choice(
                    [
                        None,
                        -7 * MINUTES_PER_DAY + 59,
                        -7 * MINUTES_PER_DAY + 60,
                        minute + 5,
                    ]
                )
            ),
        }
        rows.append(
            make_anomaly(
                anomaly_id,
                minute,
                _random_skewed_service(rng),
                anomaly_type,
                **overrides,
            )
        )
    return rows


def _generate_summaries(rng: Random, anomalies: list[dict]) -> list[dict]:
    rows = [summary(1, 2001), summary(2, 5000, -9 * MINUTES_PER_DAY)]
    for summary_id, anomaly in enumerate(rng.choices(anomalies, k=170), start=3):
        delay = at(
            rng.choice(
                [
                    0,
                    1,
                    3,
                    -1,
                    MINUTES_PER_DAY,
                    MINUTES_PER_DAY + 1e-6 / 60,
                    MINUTES_PER_DAY - 30,
                ]
            )
        ) - at(0)
        created_at = anomaly["detected_at"] and anomaly["detected_at"] + delay
        rows.append(
            summary(
                summary_id, anomaly["id"], -MINUTES_PER_DAY + 150, created_at=created_at
            )
        )
    return rows


def _replies(rng: Random, anomalies: list[dict]) -> list[dict]:
    return [
        make_reply(
            reply_id, anomaly["id"], rng.choice(LLM_RESPONSES), elapsed_ms=elapsed_ms
        )
        for reply_id, anomaly in enumerate(rng.choices(anomalies, k=700))
        for elapsed_ms in [rng.choice([None, 30_000, 30_001])]
    ]


def _generate_episodes(rng: Random) -> list[dict]:
    rows = [
        make_episode(
            100, -30 * 365 * MINUTES_PER_DAY, 900 * 365 * MINUTES_PER_DAY, "search"
        ),
        make_episode(101, 0, 5, "absent"),
    ]
    for episode_id in range(45):
        start = rng.randrange(-14, 14) + _random_minute_fraction(rng)
        end = rng.choice(
            [None, start, start - 0.2, start - 3, start + 200] + [start + 2.5] * 6
        )
        rows.append(
            make_episode(
                episode_id,
                start,
                end,
                _random_skewed_service(rng),
                rng.choice(ANOMALY_TYPES),
            )
        )
    return rows + [{**rows[-1], "episode_id": 102}]


def _generate_service_calls(rng: Random) -> list[dict]:
    edges = [
        (rng.choice(SERVICE_NAMES), rng.choice([*SERVICE_NAMES, None]))
        for _ in range(13)
    ]
    edges += [
        ("checkout", "steady"),
        ("steady", "checkout"),
        ("alone", "alone"),
        ("mute", None),
    ]
    return [
        {"caller": caller, "callee": callee, "seen_at": at(0)}
        for caller, callee in edges * 2
    ]
