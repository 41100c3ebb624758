"""Batch inference: calling a language model from executors at a limited rate."""

import itertools
import time
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from signalframe.functions.text import WHITE_SPACE
from signalframe.schemas import OUTCOME_COLUMNS
from signalframe.settings import CallPolicy
from signalframe.sources.models import LanguageModel, RepliesExhaustedError, Reply

_ARROW_TYPES = {"bigint": pa.int64(), "string": pa.string()}

ModelCall = Callable[[Mapping[str, Any], int], Reply]


def generate_text(
    prompts: DataFrame, model: LanguageModel, policy: CallPolicy
) -> DataFrame:
    """Ask ``model`` about every row and add the outcome.

    ``response`` is the trimmed answer, or null if every call failed or came back blank; then
    ``failure`` tells why. ``attempts`` counts the calls, going on from that column if ``prompts``
    has it. Each task calls one at a time, so the number of tasks limits the load on the model.

    Evaluating the result makes the calls; checkpoint it before using it twice.
    """
    call = model.call
    carried = [name for name in prompts.columns if name not in OUTCOME_COLUMNS]
    earlier_calls = col("attempts") if "attempts" in prompts.columns else lit(0)
    requests = model.prepare(prompts).select(
        *carried, "request", earlier_calls.alias("calls")
    )
    if policy.concurrency is not None:
        requests = requests.repartition(policy.concurrency, "anomaly_id")

    def ask_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paced_call = _rate_limit(call, policy.pause_seconds)
        for batch in batches:
            asked = zip(
                batch["request"].to_pylist(), batch["calls"].to_pylist(), strict=True
            )
            outcomes = [
                _call_with_retries(paced_call, *each, policy.attempts) for each in asked
            ]
            answered = batch.select(carried)
            for name, kind in OUTCOME_COLUMNS.items():
                values = [outcome.get(name) for outcome in outcomes]
                answered = answered.append_column(
                    name, pa.array(values, _ARROW_TYPES[kind])
                )
            yield answered

    blanks = [
        lit(None).cast(kind).alias(name) for name, kind in OUTCOME_COLUMNS.items()
    ]
    return requests.mapInArrow(ask_all, requests.select(*carried, *blanks).schema)


def _rate_limit(call: ModelCall, pause_seconds: float) -> ModelCall:
    """``call``, held back until ``pause_seconds`` after the end of the previous one."""
    if not pause_seconds:
        return call
    ready_at = time.monotonic()

    def paced_call(request: Mapping[str, Any], earlier_calls: int) -> Reply:
        nonlocal ready_at
        time.sleep(max(0.0, ready_at - time.monotonic()))
        try:
            return call(request, earlier_calls)
        finally:
            ready_at = time.monotonic() + pause_seconds

    return paced_call


def _call_with_retries(
    call: ModelCall, request: Mapping[str, Any], calls: int, limit: int | None
) -> dict[str, Any]:
    """Call until there is an answer, the limit is reached or the model has no more replies."""
    failure = None
    for _ in itertools.islice(itertools.count(), limit):
        try:
            reply = call(request, calls)
            response = (reply.response or "").strip(WHITE_SPACE)
        except RepliesExhaustedError:
            return {"attempts": calls, "failure": failure or "no more replies"}
        except Exception as error:
            failure = f"{type(error).__name__}: {error}"
        else:
            if response:
                return {**reply._asdict(), "response": response, "attempts": calls + 1}
            failure = "blank answer"
        calls += 1
    return {"attempts": calls, "failure": failure}
