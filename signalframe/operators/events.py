"""Event parsing and serialization, plus lateness and consumer lag metrics for the topic."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    inline_outer,
    lit,
    when,
)

from signalframe.functions.messages import (
    parse_fallback,
    extract_event_fields,
    parse_fast_path,
    make_sentinel,
    to_json_object,
    extract_canonical_event_time,
)
from signalframe.functions.time import (
    timestamp_literal,
    parse_time,
    seconds_between,
    shift_time,
)
from signalframe.operators.joins import join_on_skewed_key
from signalframe.schemas import EVENTS, MESSAGES
from signalframe.settings import ALLOWED_LATENESS, MIN_ERROR_STATUS

MAX_CONSUMER_LAG = 1000


def is_error() -> Column:
    """Return whether a request failed. A null status code counts as a success."""
    return coalesce(col("status_code") >= MIN_ERROR_STATUS, lit(False))


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event to a JSON ``payload``."""
    return events.select(to_json_object(*EVENTS.columns).alias("payload"))


def parse_events(
    messages: DataFrame, max_clock_lead: timedelta | None = None
) -> DataFrame:
    """Add the event fields and ``is_error`` to every message. Bad input yields nulls, not errors.

    ``reason`` holds the rejection reason and is null for valid messages. If ``max_clock_lead`` is
    set, events timestamped more than that after their ``received_at`` are also rejected.
    """
    payload, sentinel, fast_path_result, fields = map(
        col, ("payload", "_seal", "_quick", "_fields")
    )
    event = fields.withField("event_time", parse_time(fields["event_time"]))
    reason = (
        when(fields.isNull(), "not_json_object")
        .when(col("event_time").isNull(), "bad_time")
        .when(col("service").isNull(), "no_service")
        .when(_exceeds_clock_lead(col("event_time"), max_clock_lead), "future_time")
    )
    return (
        messages.withColumn("_seal", make_sentinel(payload))
        .withColumn("_quick", parse_fast_path(payload, sentinel))
        .withColumn("_careful", parse_fallback(payload, sentinel, fast_path_result))
        .withColumn(
            "_fields", extract_event_fields(sentinel, fast_path_result, col("_careful"))
        )
        # The generator blocks predicate pushdown, which would duplicate the parsing in each filter.
        .select("*", inline_outer(array(event)))
        .withColumns({"is_error": is_error().cast("int"), "reason": reason})
        .drop("_seal", "_quick", "_careful", "_fields")
    )


def parse_valid_events(
    messages: DataFrame, max_clock_lead: timedelta | None = None
) -> DataFrame:
    """Parse messages and keep those with a valid event time and a service."""
    parsed = parse_events(messages, max_clock_lead)
    return parsed.filter(col("reason").isNull()).drop("payload", "reason")


def get_rejected_messages(
    messages: DataFrame, max_clock_lead: timedelta | None = None
) -> DataFrame:
    """Return the raw messages that ``parse_valid_events`` rejects, each with its ``reason``.

    This runs alongside ``parse_valid_events`` on the same topic, so it avoids reparsing everything:
    a cheaper regex check skips messages in the canonical format with a valid timestamp.
    """
    time_text = explode_outer(array(extract_canonical_event_time(col("payload"))))
    event_time = parse_time(col("_time"))
    needs_full_parse = event_time.isNull() | _exceeds_clock_lead(
        event_time, max_clock_lead
    )
    candidates = messages.withColumn("_time", time_text).filter(needs_full_parse)
    rejected = parse_events(candidates, max_clock_lead).filter(
        col("reason").isNotNull()
    )
    return rejected.select(*MESSAGES.columns, "reason")


def _exceeds_clock_lead(event_time: Column, max_clock_lead: timedelta | None) -> Column:
    return (
        lit(False)
        if max_clock_lead is None
        else event_time > shift_time("received_at", max_clock_lead)
    )


def compute_lateness_profile(
    messages: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Count events per service that arrived early, within the allowed lateness, or late."""
    delay = col("delay")
    allowed_seconds = allowed_lateness.total_seconds()
    return (
        parse_valid_events(messages)
        .withColumn("delay", seconds_between("event_time", "received_at"))
        .groupBy("service")
        .agg(
            count("*").alias("message_count"),
            count_if(delay < 0).alias("early_count"),
            count_if(delay.between(0, allowed_seconds)).alias("on_time_count"),
            count_if(delay > allowed_seconds).alias("late_count"),
            (count_if(delay > allowed_seconds) / count("*")).alias("late_share"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def compute_topic_lag(
    messages: DataFrame, stopped_at: datetime, tolerated: int = MAX_CONSUMER_LAG
) -> DataFrame:
    """Compute lost offsets and lag per topic partition for a consumer stopped at ``stopped_at``.

    Lag is a message count, since subtracting offsets would also count the lost ones.
    """
    offset = col("topic_offset")
    committed_offset = col("committed_offset")
    commits = messages.groupBy("topic_partition").agg(
        F.max(when(col("received_at") < timestamp_literal(stopped_at), offset)).alias(
            "committed_offset"
        )
    )
    return (
        join_on_skewed_key(
            messages, commits, ["topic_partition"], spread_by="topic_offset"
        )
        .groupBy("topic_partition")
        .agg(
            count("*").alias("message_count"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            (F.max(offset) - F.min(offset) + 1 - count("*")).alias("lost_offsets"),
            F.max(committed_offset).alias("committed_offset"),
            count_if(committed_offset.isNull() | (offset > committed_offset)).alias(
                "lag_messages"
            ),
        )
        .withColumn("is_lagging", col("lag_messages") > tolerated)
    )
