"""Lookups in large constant arrays."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array from a single literal instead of one expression per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def count_at_or_below(
    bounds: Sequence, value: Column, element_type: str = "bigint"
) -> Column:
    """Count the sorted ``bounds`` at or below ``value`` by binary search. Returns 0 for null."""
    bounds_array = constant_array(bounds, element_type)
    strides = [2**power for power in reversed(range(len(bounds).bit_length()))]

    def advance(count: Column, stride: Column) -> Column:
        is_at_or_below = get(bounds_array, count + stride - 1) <= value
        return when(is_at_or_below, count + stride).otherwise(count)

    return aggregate(constant_array(strides, "int"), lit(0), advance)
