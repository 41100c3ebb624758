"""Generate anomaly summaries as anomalies arrive and on a schedule.

The ``narrations`` table stores each anomaly's prompt, attempt count and response. An anomaly with
no response is retried by every later batch or check until it falls outside the lookback window,
which must be shorter than the retention period for summaries. Other jobs can use the store while
model calls are in flight.
"""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from signalframe.functions.time import DAY, timestamp_literal, is_recent, utc_now
from signalframe.jobs.narration import in_anomaly_id_range, build_prompts_with_pruning
from signalframe.lineage import checkpoint_and_aggregate
from signalframe.operators.inference import generate_text
from signalframe.operators.joins import union_all
from signalframe.operators.narration import to_summary_rows, get_unexplained_anomalies
from signalframe.schemas import CORE_TABLES, METRICS, SUMMARIES
from signalframe.settings import LIVE_POLICY, CallPolicy
from signalframe.side_tables import NARRATIONS
from signalframe.sources.models import LanguageModel
from signalframe.sources.store import Store
from signalframe.streaming.running import Clock, start, start_periodic

NARRATION_INTERVAL = timedelta(seconds=5)
CHECK_INTERVAL = timedelta(minutes=1)


def start_narration(
    anomalies_df: DataFrame,
    store: Store,
    model: LanguageModel,
    checkpoint_dir: str,
    trigger_interval: timedelta | None = NARRATION_INTERVAL,
    policy: CallPolicy = LIVE_POLICY,
    lookback: timedelta = DAY,
    clock: Clock = utc_now,
) -> StreamingQuery:
    """Append a summary for each streamed anomaly within ``lookback`` that does not have one."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        as_of = clock()
        candidates_df = batch_df.filter(
            is_recent("detected_at", as_of, lookback)
        ).dropDuplicates(["id"])
        with store.locked(NARRATIONS):
            with store.locked(METRICS, SUMMARIES):
                pending = _waiting(
                    store, candidates_df, as_of, lookback, may_retry=lit(True)
                )
            _process_pending_narrations(store, pending, model, policy, as_of)

    return start(
        anomalies_df.writeStream.foreachBatch(process_batch),
        checkpoint_dir,
        trigger_interval,
    )


def start_timed_narration(
    store: Store,
    model: LanguageModel,
    checkpoint_dir: str,
    trigger_interval: timedelta | None = CHECK_INTERVAL,
    policy: CallPolicy = LIVE_POLICY,
    lookback: timedelta = DAY,
    clock: Clock = utc_now,
) -> StreamingQuery:
    """Run ``check_narrations`` periodically, whether or not new anomalies have arrived."""

    def run_check() -> None:
        check_narrations(store, model, clock(), policy, lookback)

    return start_periodic(store.spark, run_check, checkpoint_dir, trigger_interval)


def check_narrations(
    store: Store,
    model: LanguageModel,
    as_of: datetime,
    policy: CallPolicy = LIVE_POLICY,
    lookback: timedelta = DAY,
) -> None:
    """Generate missing summaries for stored anomalies in the ``lookback`` window up to ``as_of``.

    Rerunning with the same ``as_of``, for example after a restart, makes no additional model calls.
    """
    now = timestamp_literal(as_of)
    with store.locked(NARRATIONS):
        with store.locked(*CORE_TABLES):
            recent_df = store.anomalies.read(as_of - lookback, by="detected_at")
            candidates_df = recent_df.filter(col("detected_at") <= now)
            pending = _waiting(
                store, candidates_df, as_of, lookback, may_retry=col("called_at") < now
            )
        _process_pending_narrations(store, pending, model, policy, as_of)


class _PendingNarrations(NamedTuple):
    """Checkpointed narration rows for anomalies without a summary.

    ``to_ask`` counts rows that need a model call; ``answered`` counts rows that have a response.
    """

    rows: DataFrame
    to_ask: int
    answered: int


def _waiting(
    store: Store,
    candidates_df: DataFrame,
    as_of: datetime,
    lookback: timedelta,
    may_retry: Column,
) -> _PendingNarrations:
    logged_df = store.table(NARRATIONS).read(since=as_of - lookback)
    logged_ids_df = logged_df.select("anomaly_id")
    is_in_id_range = in_anomaly_id_range(
        logged_ids_df.union(candidates_df.select("id"))
    )
    summarized_ids_df = (
        store.summaries.read().select("anomaly_id").filter(is_in_id_range)
    )
    pending_df = logged_df.join(summarized_ids_df, "anomaly_id", "anti")
    new_anomalies = store.metrics.stage(
        get_unexplained_anomalies(candidates_df, summarized_ids_df.union(logged_ids_df))
    )
    if new_anomalies.slots:
        initial_values = {
            "attempts": lit(0),
            "first_called_at": timestamp_literal(as_of),
        }
        pending_df = union_all(
            [
                pending_df,
                build_prompts_with_pruning(new_anomalies, store.metrics).withColumns(
                    initial_values
                ),
            ]
        )
    needs_call = col("response").isNull() & (col("called_at").isNull() | may_retry)
    counts_expr = array(count_if("needs_call"), count("response"))
    checkpointed_df, counts = checkpoint_and_aggregate(
        pending_df.withColumn("needs_call", needs_call), counts_expr
    )
    return _PendingNarrations(checkpointed_df, *counts)


def _process_pending_narrations(
    store: Store,
    pending: _PendingNarrations,
    model: LanguageModel,
    policy: CallPolicy,
    as_of: datetime,
) -> None:
    """Call the model and append summaries, including responses logged by an interrupted run."""
    result_dfs = [pending.rows] if pending.answered else []
    if pending.to_ask:
        responses_df = generate_text(pending.rows.filter("needs_call"), model, policy)
        staged = store.table(NARRATIONS).upsert(
            responses_df.withColumn("called_at", timestamp_literal(as_of))
        )
        result_dfs.append(staged.rows)
    if result_dfs:
        store.summaries.append(to_summary_rows(union_all(result_dfs), as_of))
