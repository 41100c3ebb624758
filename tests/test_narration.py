import io
import json
import time
import urllib.request
from itertools import pairwise

import pytest
from pyspark import TaskContext

from signalframe.functions.sections import DEFAULT_ACTIONS, DEFAULT_CAUSES
from signalframe.operators.inference import generate_text
from signalframe.operators.narration import build_prompts, split_sections
from signalframe.plans import narration as plans
from signalframe.plans.defaults import (
    MODEL_NAME_SETTING,
    MODEL_URL_SETTING,
    get_configured_model,
)
from signalframe.plans.narration_sql import PROMPT_FACTS
from signalframe.schemas import ANOMALIES, METRICS, REPLIES
from signalframe.session import session_settings
from signalframe.settings import LIVE_POLICY, CallPolicy
from signalframe.sources.models import FunctionModel, OllamaModel, RecordedModel, Reply
from tests.comparing import assert_same_rows, run_sql
from tests.rows import (
    make_anomaly,
    collect_dicts,
    make_dataframe,
    make_metric,
    make_reply,
    values,
)

PROMPT_HEADER_LINES = [
    "Time Window: 2025-03-10 00:05:00 to 2025-03-10 00:06:00 UTC",
    "Service: checkout",
    "Anomaly Type: error_surge",
    "Severity: high",
]


def build_service_prompts(spark, *services):
    rows = [
        make_anomaly(anomaly_id, 5, service)
        for anomaly_id, service in enumerate(services)
    ]
    return build_prompts(
        make_dataframe(spark, ANOMALIES, rows), make_dataframe(spark, METRICS, [])
    )


def test_prompt_includes_anomaly_and_window_metrics(spark):
    metric_row = make_metric(
        5, requests=1200, errors=30, latency=80.25, p99_latency_ms=None
    )
    anomalies = make_dataframe(spark, ANOMALIES, [make_anomaly(1, 5)])
    (row,) = collect_dicts(
        build_prompts(anomalies, make_dataframe(spark, METRICS, [metric_row]))
    )
    assert row["facts"].split("\n") == [
        *PROMPT_HEADER_LINES,
        "- Total Requests: 1200",
        "- Error Count: 30",
        "- Error Rate: 2.50%",
        "- Avg Latency: 80.2ms",
        "- P95 Latency: 80.2ms",
        "- P99 Latency: n/a",
        "Baseline error_rate: 0.05",
        "Current error_rate: 0.30",
        "Threshold: 0.15",
    ]
    role, facts, instructions = row["prompt"].split("\n\n")
    assert role and facts == row["facts"]
    for section in ("explanation", "Possible causes", "Recommended actions"):
        assert section in instructions


@pytest.mark.parametrize("baseline", [None, 0.0])
def test_prompt_omits_missing_metrics_and_baseline(spark, baseline):
    row = make_anomaly(1, 5, baseline_value=baseline, threshold_value=None)
    prompts = build_prompts(
        make_dataframe(spark, ANOMALIES, [row]),
        make_dataframe(spark, METRICS, [make_metric(6)]),
    )
    (facts,) = values(prompts, "facts")
    assert facts.split("\n") == [
        *PROMPT_HEADER_LINES,
        "Current error_rate: 0.30",
        "Threshold: n/a",
    ]


@pytest.mark.parametrize("snapshot", ["sample_dir", "awkward_dir", "empty_dir"])
def test_prompt_facts_match_reference_sql(spark, request, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    prompts = plans.build_prompts(spark, data_dir)
    assert_same_rows(prompts.drop("prompt"), run_sql(PROMPT_FACTS, data_dir))


# The model responses in this file are synthetic test data.
@pytest.mark.parametrize(
    ("response", "sections"),
    [
        (
            "Slow.\n\nPossible causes:\n- disk\n- cache\nRecommended actions:\n- scale  out",
            ("Slow.", "- disk - cache", "- scale  out"),
        ),
        ("Errors rose.", ("Errors rose.", DEFAULT_CAUSES, DEFAULT_ACTIONS)),
        (
            "Up.\nEach transaction failed.\nRetries.",
            ("Up.", DEFAULT_CAUSES, "Retries."),
        ),
        (
            "Up.\nRoot causes:\n- deploy",
            ("Up. Root causes: - deploy", DEFAULT_CAUSES, DEFAULT_ACTIONS),
        ),
        (
            "A\r\n\tPOSSIBLE ROOT ACTIONS\r\n\tS\r\nActions\nC\nPossible causes\nA",
            ("A", "S A", "C"),
        ),
        (
            "\u3000action " + "😀" * 300,
            ("action " + "😀" * 193, DEFAULT_CAUSES, DEFAULT_ACTIONS),
        ),
        (
            "x\n" * 50_000 + "Actions\nend",
            (" ".join("x" * 50_000), DEFAULT_CAUSES, "end"),
        ),
    ],
    ids=[
        "all",
        "none",
        "inner word",
        "no heading",
        "reopened",
        "fallback",
        "very long",
    ],
)
def test_splits_response_into_sections(spark, response, sections):
    rows = [
        make_reply(1, 1, response),
        make_reply(2, 1, " \xa0\n"),
        make_reply(3, 1, None),
    ]
    sections_df = split_sections(make_dataframe(spark, REPLIES, rows))
    assert values(sections_df, "summary", "possible_causes", "recommended_actions") == [
        sections
    ]


def test_model_errors_and_blank_responses_are_isolated_per_row(spark):
    def fake_generate(prompt):
        if "Service: down" in prompt:
            raise TimeoutError("too slow")
        return "\u2003" if "Service: blank" in prompt else " Fine. "

    policy = CallPolicy(concurrency=1, attempts=3, pause_seconds=0)
    prompts = build_service_prompts(spark, "blank", "down", "up")
    outcomes = generate_text(prompts, FunctionModel("f", fake_generate), policy)
    assert values(
        outcomes, "service", "attempts", "llm_model", "response", "failure"
    ) == [
        ("blank", 3, None, None, "blank answer"),
        ("down", 3, None, None, "TimeoutError: too slow"),
        ("up", 1, "f", "Fine.", None),
    ]


def test_model_calls_respect_concurrency_and_rate_limits(spark):
    model = FunctionModel(
        "f", lambda _: f"{TaskContext.get().partitionId()} {time.monotonic()}"
    )
    outcomes = generate_text(
        build_service_prompts(spark, *"abcdefghij"), model, CallPolicy(2, 1, 0.05)
    )
    calls = sorted(
        tuple(map(float, text.split())) for text in values(outcomes, "response")
    )
    assert len({partition_id for partition_id, _ in calls}) == 2
    for (partition_id, call_time), (next_partition_id, next_call_time) in pairwise(
        calls
    ):
        assert partition_id != next_partition_id or next_call_time - call_time >= 0.05


@pytest.mark.parametrize(
    ("limit", "expected"),
    [
        (1, [(0, 1, None), (1, 1, None), (2, 0, None)]),
        (None, [(0, 3, 7), (1, 2, None), (2, 0, None)]),
    ],
)
def test_recorded_model_replays_calls_in_order(spark, limit, expected):
    answered_anomaly_calls = [
        (9, 0, "Too late."),
        (7, 0, "Yes."),
        (2, 0, None),
        (3, 0, " "),
    ]
    recorded_calls = [*answered_anomaly_calls, (4, 1, None), (5, 1, "")]
    model = RecordedModel(
        make_dataframe(spark, REPLIES, [make_reply(*call) for call in recorded_calls])
    )
    outcomes = generate_text(
        build_service_prompts(spark, *"abc"), model, CallPolicy(None, limit, 0)
    )
    assert values(outcomes, "anomaly_id", "attempts", "reply_id") == expected


def test_ollama_model_sends_one_request_with_timeout_and_token_limit(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(
            (request.get_method(), request.full_url, json.loads(request.data), timeout)
        )
        return io.BytesIO(b'{"response": "Fine.", "done": true}')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert OllamaModel("http://model.invalid/").call({"prompt": "Why?"}, 0) == Reply(
        "Fine.", "phi"
    )
    options = {"temperature": 0.3, "num_predict": 300}
    body = {"model": "phi", "prompt": "Why?", "stream": False, "options": options}
    assert sent_requests == [("POST", "http://model.invalid/api/generate", body, 60)]


def test_session_settings_enable_live_model(spark):
    settings = {MODEL_URL_SETTING: "http://model.invalid", MODEL_NAME_SETTING: "m"}
    with session_settings(spark, settings):
        assert get_configured_model(spark) == (
            OllamaModel("http://model.invalid", "m"),
            LIVE_POLICY,
        )


def test_generates_narrative_for_each_pending_anomaly(spark, awkward_dir):
    narratives = plans.generate_narratives(spark, awkward_dir)
    pending = plans.pending_anomalies(spark, awkward_dir)
    assert values(narratives, "anomaly_id") == values(pending, "id")
    assert set(values(narratives, "attempts", "llm_model", "failure")) == {
        (1, "template", None)
    }
