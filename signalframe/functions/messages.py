"""Serialization and parsing for the event wire format: one JSON object per message."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_json,
    get,
    json_object_keys,
    regexp_extract,
    schema_of_variant,
    size,
    struct,
    to_json,
    try_variant_get,
    when,
    xxhash64,
)

from signalframe.functions.text import concat_text

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_ISO_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}

_TEXT_FIELDS = ("event_time", "service", "endpoint")
_NUMBER_FIELDS = ("latency_ms", "status_code")

# The canonical format that producers usually send: all five fields in order, no escape sequences.
_TEXT_PATTERN = r'"([^"\\\x00-\x1f]*+)"'
_NUMBER_PATTERN = r"(?:0|[1-9]\d{0,8})"
_CANONICAL_MESSAGE_PATTERN = (
    rf'\A\{{"event_time": ?{_TEXT_PATTERN}, ?"service": ?{_TEXT_PATTERN}, ?"endpoint": ?{_TEXT_PATTERN}, ?'
    rf'"latency_ms": ?{_NUMBER_PATTERN}, ?"status_code": ?{_NUMBER_PATTERN}\}}\z'
)


def to_json_object(*columns: str) -> Column:
    """Serialize columns as a single-line JSON object, with microsecond UTC timestamps."""
    return to_json(struct(*columns), _ISO_TIMESTAMP_OPTIONS)


def extract_canonical_event_time(payload: Column) -> Column:
    """Extract ``event_time`` without JSON parsing. Non-canonical messages give an empty string."""
    return regexp_extract(payload, _CANONICAL_MESSAGE_PATTERN, 1)


def make_sentinel(payload: Column) -> Column:
    """Hash the payload into a sentinel it cannot contain, shared by the three parsing steps."""
    return xxhash64(payload).cast("string")


def parse_fast_path(payload: Column, sentinel: Column) -> Column:
    """Parse a payload with the expected field types. This handles nearly every message."""
    return _parse_with_sentinels(payload, sentinel, "int")


def parse_fallback(payload: Column, sentinel: Column, fast_result: Column) -> Column:
    """Reparse payloads that failed ``parse_fast_path``, reading numeric fields as variants.

    The parser can recover from some malformed strings, so the JSON syntax is validated as well.
    """
    should_retry = (
        fast_result["unparsed"].isNotNull() & json_object_keys(payload).isNotNull()
    )
    return when(should_retry, _parse_with_sentinels(payload, sentinel, "variant"))


def extract_event_fields(
    sentinel: Column, fast_result: Column, fallback_result: Column
) -> Column:
    """Return a struct of the five event fields, or null unless the payload is one JSON object.

    ``event_time`` stays a string. A number that is not int32 becomes null; other fields are kept.
    """
    fallback_event = _unwrap_payload(fallback_result, sentinel)
    text_fields = [fallback_event[name].alias(name) for name in _TEXT_FIELDS]
    number_fields = [
        _variant_to_int(fallback_event[name]).alias(name) for name in _NUMBER_FIELDS
    ]
    return when(
        fast_result["unparsed"].isNull(), _unwrap_payload(fast_result, sentinel)
    ).when(fallback_event.isNotNull(), struct(*text_fields, *number_fields))


def _parse_with_sentinels(
    payload: Column, sentinel: Column, number_type: str
) -> Column:
    """Parse the payload as the middle element of a JSON array, between two sentinels.

    ``from_json`` ignores trailing content after the first value, but in an array it is an error.
    A payload that closes the array early cannot forge the sentinels, as they are its own hash.
    """
    fields = [f"{name} string" for name in _TEXT_FIELDS]
    fields += [f"{name} {number_type}" for name in _NUMBER_FIELDS]
    schema = f"items array<struct<{', '.join(fields)}, seal string>>, unparsed string"
    wrapped = concat_text(
        '{"items":[{"seal":"', sentinel, '"},', payload, ',{"seal":"', sentinel, '"}]}'
    )
    return from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def _unwrap_payload(parsed: Column, sentinel: Column) -> Column:
    items = parsed["items"]
    sentinels_match = (get(items, 0)["seal"] == sentinel) & (
        get(items, 2)["seal"] == sentinel
    )
    return when((size(items) == 3) & sentinels_match, get(items, 1).dropFields("seal"))


def _variant_to_int(value: Column) -> Column:
    return when(
        schema_of_variant(value) == "BIGINT", try_variant_get(value, "$", "int")
    )
