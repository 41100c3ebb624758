"""String helpers and display formatting for numbers and labels."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    create_map,
    format_number,
    lit,
    try_element_at,
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def has_text(text: Column | str) -> Column:
    """Return whether a string is neither null nor blank."""
    return coalesce(strip(text) != "", lit(False))


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals. Returns null if any part is null."""
    return concat(*[lit(part) for part in parts])


def format_fixed(number: Column, decimals: int) -> Column:
    """Format a double with a fixed number of decimals and no thousands separators.

    Unlike ``format_string``, this applies half-even rounding to the exact binary value. Digits
    beyond a double's 16 significant digits are shown as zeros.
    """
    return call_function("format_number", number, lit("0." + "0" * decimals))


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage, e.g. 0.025 as ``2.50%``."""
    return concat_text(format_fixed(fraction * 100, 2), "%")


def format_millis(latency: Column) -> Column:
    """Format a latency in milliseconds, e.g. 80 as ``80.0ms``."""
    return concat_text(format_fixed(latency, 1), "ms")


def format_count(count: Column) -> Column:
    """Format a count with thousands separators, e.g. 1234567 as ``1,234,567``."""
    return format_number(count, 0)


def map_lookup(key: str, mapping: Mapping[str, Any], default: Any = None) -> Column:
    """Look up column ``key`` in a small constant mapping by exact match, or return ``default``."""
    map_column = create_map(*[lit(item) for entry in mapping.items() for item in entry])
    return coalesce(try_element_at(map_column, col(key)), lit(default))
