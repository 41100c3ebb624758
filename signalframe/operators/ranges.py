"""Aggregate over integer ranges without joining each range to every value it covers.

Integers are grouped into a hierarchy of blocks with branching factor ``FAN_OUT``, as in a segment
tree. Each range decomposes into a few blocks per level, so per-block aggregates can serve any
number of overlapping ranges with an equi-join on ``BLOCK_KEY``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    explode,
    lit,
    sequence,
    when,
)

FAN_OUT_BITS = 3
FAN_OUT = 2**FAN_OUT_BITS

BLOCK_KEY = ("level", "block")


def explode_enclosing_blocks(
    df: DataFrame, value: Column, max_range_length: int
) -> DataFrame:
    """Explode each row into one row per level, with the block that contains ``value``."""
    with_levels = _explode_levels(df, max_range_length)
    return with_levels.withColumn("block", _block_index(value, col("level")))


def explode_covering_blocks(
    df: DataFrame, start: Column, end: Column, max_range_length: int
) -> DataFrame:
    """Explode each row into the largest blocks that exactly cover its range ``[start, end)``."""

    def get_full_block_bounds(level: Column) -> tuple[Column, Column]:
        return _block_index(start - 1, level) + 1, _block_index(end, level)

    def build_range(lower: Column, upper: Column) -> Column:
        return when(lower < upper, sequence(lower, upper - 1)).otherwise(array())

    block_start, block_end = get_full_block_bounds(col("level"))
    inner_start, inner_end = (
        FAN_OUT * bound for bound in get_full_block_bounds(col("level") + 1)
    )
    boundary_blocks = concat(
        build_range(block_start, inner_start), build_range(inner_end, block_end)
    )
    blocks = when(inner_start < inner_end, boundary_blocks).otherwise(
        build_range(block_start, block_end)
    )
    return _explode_levels(df, max_range_length).withColumn("block", explode(blocks))


def _explode_levels(df: DataFrame, max_range_length: int) -> DataFrame:
    max_level = (max(max_range_length, 1).bit_length() - 1) // FAN_OUT_BITS
    return df.withColumn("level", explode(sequence(lit(0), lit(max_level))))


def _block_index(value: Column, level: Column) -> Column:
    return call_function("shiftright", value.cast("bigint"), level * FAN_OUT_BITS)
