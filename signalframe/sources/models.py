"""LLM clients for the narrator, backed by a live model, recorded replies or any callable."""

import json
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by, struct, zeroifnull

from signalframe.functions.text import has_text


class Reply(NamedTuple):
    response: str | None
    llm_model: str
    reply_id: int | None = None


class RepliesExhaustedError(Exception):
    """Raised when no replies remain and retries should stop. Does not count as an attempt."""


class LanguageModel:
    """Model interface used by ``generate_text``. ``call`` is pickled and runs on executors."""

    def prepare(self, prompts_df: DataFrame) -> DataFrame:
        """Add a ``request`` struct column containing the inputs to ``call``."""
        return prompts_df.withColumn("request", struct("prompt"))

    def call(self, request: Mapping[str, Any], prior_attempts: int) -> Reply:
        """Call the model once. An exception fails only this call."""
        raise NotImplementedError


@dataclass(frozen=True)
class FunctionModel(LanguageModel):
    """Adapter for a callable that maps a prompt to a response, such as a hosted model's client."""

    name: str
    answer: Callable[[str], str | None]

    def call(self, request: Mapping[str, Any], prior_attempts: int) -> Reply:
        return Reply(self.answer(request["prompt"]), self.name)


@dataclass(frozen=True)
class OllamaModel(LanguageModel):
    """Client for Ollama's HTTP API, defaulting to short, low-temperature responses."""

    url: str
    name: str = "phi"
    temperature: float = 0.3
    max_tokens: int = 300
    timeout_seconds: float = 60

    def call(self, request: Mapping[str, Any], prior_attempts: int) -> Reply:
        params = {"temperature": self.temperature, "num_predict": self.max_tokens}
        body = {
            "model": self.name,
            "prompt": request["prompt"],
            "stream": False,
            "options": params,
        }
        http_request = urllib.request.Request(
            f"{self.url.rstrip('/')}/api/generate",
            data=json.dumps(body).encode(),
            headers={"Content-Type": "application/json"},
        )
        with urllib.request.urlopen(
            http_request, timeout=self.timeout_seconds
        ) as http_response:
            return Reply(json.load(http_response).get("response"), self.name)


class TemplateModel(LanguageModel):
    """Fallback for when no LLM is available. Formats the prompt's facts as a single line."""

    def prepare(self, prompts_df: DataFrame) -> DataFrame:
        return prompts_df.withColumn("request", struct("facts"))

    def call(self, request: Mapping[str, Any], prior_attempts: int) -> Reply:
        facts = (line.removeprefix("- ") for line in request["facts"].split("\n"))
        return Reply(f"A limit was broken. {'; '.join(facts)}.", "template")


class RecordedModel(LanguageModel):
    """Replays a table of recorded calls: an anomaly's n-th call gets its n-th recorded outcome.

    The recorded calls are joined to the prompts, so they can scale to the same size. Once an
    anomaly's recorded calls are exhausted without a response, further calls raise
    ``RepliesExhaustedError``, or count as failed attempts if ``keeps_failing`` is set.
    """

    def __init__(self, replies_df: DataFrame, keeps_failing: bool = False) -> None:
        self._replies = replies_df
        self._keeps_failing = keeps_failing

    def prepare(self, prompts_df: DataFrame) -> DataFrame:
        reply = struct("response", "llm_model", "reply_id")
        first_answers_df = (
            self._replies.filter(has_text("response"))
            .groupBy("anomaly_id")
            .agg(min_by(reply, "reply_id").alias("answer"))
        )
        ids_df = first_answers_df.select(
            "anomaly_id", col("answer.reply_id").alias("answer_id")
        )
        failure_counts_df = (
            self._replies.select("anomaly_id", "reply_id")
            .join(ids_df, "anomaly_id", "left")
            .filter(col("answer_id").isNull() | (col("reply_id") < col("answer_id")))
            .groupBy("anomaly_id")
            .count()
        )
        request = struct(
            "prompt",
            zeroifnull("count").alias("unanswered_calls"),
            "answer",
            (col("answer").isNull() & lit(self._keeps_failing)).alias("always_fails"),
        )
        return (
            prompts_df.join(first_answers_df, "anomaly_id", "left")
            .join(failure_counts_df, "anomaly_id", "left")
            .select(*prompts_df.columns, request.alias("request"))
        )

    @staticmethod
    def call(request: Mapping[str, Any], prior_attempts: int) -> Reply:
        if prior_attempts < request["unanswered_calls"] or request["always_fails"]:
            raise RuntimeError("the recorded call gave no answer")
        if request["answer"] is None:
            raise RepliesExhaustedError
        return Reply(**request["answer"])
