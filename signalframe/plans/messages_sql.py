"""DuckDB reference queries for ``plans.messages``."""

_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?"


def _integer_field_sql(field: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '{field}' AS INTEGER) END AS {field}"""


DECODED_MESSAGES = f"""
SELECT topic_partition, topic_offset, received_at, payload, doc IS NOT NULL AS is_object,
    CASE WHEN regexp_full_match(doc ->> 'event_time', '{_ISO_TIMESTAMP_PATTERN}')
        THEN try_cast(doc ->> 'event_time' AS TIMESTAMPTZ) END AS event_time,
    doc ->> 'service' AS service,
    doc ->> 'endpoint' AS endpoint,
    {_integer_field_sql("latency_ms")},
    {_integer_field_sql("status_code")}
FROM (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT'
        THEN try_cast(payload AS JSON) END AS doc
    FROM raw_events
)
"""

VALID_EVENTS = f"""
SELECT * FROM ({DECODED_MESSAGES}) WHERE event_time IS NOT NULL AND service IS NOT NULL
"""

PARSED_EVENTS = f"""
SELECT topic_partition, topic_offset, event_time, service, endpoint, latency_ms, status_code,
    CASE WHEN status_code >= 400 THEN 1 ELSE 0 END AS is_error
FROM ({DECODED_MESSAGES})
"""

QUARANTINED_MESSAGES = f"""
SELECT topic_partition, topic_offset, received_at, payload,
    CASE WHEN NOT is_object THEN 'not_json_object'
        WHEN event_time IS NULL THEN 'bad_time' ELSE 'no_service' END AS reason
FROM ({DECODED_MESSAGES})
WHERE event_time IS NULL OR service IS NULL
"""

LATENESS_PROFILE = f"""
SELECT service, count(*) AS message_count,
    count(*) FILTER (delay < 0) AS early_count,
    count(*) FILTER (delay BETWEEN 0 AND 120) AS on_time_count,
    count(*) FILTER (delay > 120) AS late_count,
    late_count / message_count AS late_share,
    max(delay) AS max_delay_seconds
FROM (
    SELECT service, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay
    FROM ({VALID_EVENTS})
)
GROUP BY service
"""

TOPIC_LAG = """
SELECT topic_partition, count(*) AS message_count,
    min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
    last_offset - first_offset + 1 - count(DISTINCT topic_offset) AS lost_offsets,
    committed_offset,
    count(*) FILTER (committed_offset IS NULL OR topic_offset > committed_offset) AS lag_messages,
    lag_messages > 1000 AS is_lagging
FROM (
    SELECT *, max(topic_offset) FILTER (received_at < TIMESTAMPTZ '2025-03-10 01:40:00Z')
        OVER (PARTITION BY topic_partition) AS committed_offset
    FROM raw_events
)
GROUP BY topic_partition, committed_offset
"""
