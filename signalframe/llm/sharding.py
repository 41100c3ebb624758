"""Byte-balanced sharding by histogram sort, using only DataFrame functions.

Sampled range boundaries can be skewed by a few long documents. Instead, each pass counts the exact
bytes between candidate boundaries (probes). If no probe is close enough to a target byte offset,
the next pass subdivides that bucket. Passes read only keys and sizes, and the full rows are
shuffled once, after all splitters are known.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    get,
    lit,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from signalframe.functions.search import constant_array, count_at_or_below
from signalframe.llm.documents import unpack_rows, text_or_empty
from signalframe.llm.shuffles import saved
from signalframe.session import get_shuffle_partitions

PROBES_PER_SPLITTER = 64
SMALLEST_KEY = -(2**63)

Key = tuple[int, ...]


class Bucket(NamedTuple):
    """A histogram bucket between two probes: min and max key, and cumulative row and byte counts."""

    low: Key
    high: Key
    rows_below: int
    bytes_below: int
    bytes_through: int


def stored_size_bytes() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one for a separator."""
    return octet_length(text_or_empty()).cast("bigint") + 1


def shard_by_bytes(
    docs: DataFrame,
    num_shards: int,
    order: Sequence[Column] | None = None,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both zero-based and contiguous.

    Rows are range-partitioned by ``order``, a list of integer columns sorted nulls first. The
    default is a hash of the text followed by ``doc_id``, which mixes sources and keeps duplicate
    texts adjacent while allowing a large group of duplicates to span shards.

    A shard deviates from its target byte size by at most ``tolerance`` times that target, or by the
    total size of the largest key if that is greater: rows with identical keys stay together in
    consecutive slots. With too few rows, some shards are empty. All other columns pass through.
    """
    if num_shards < 1:
        raise ValueError("at least one shard is needed")
    order = order or [xxhash64(text_or_empty()), col("doc_id")]
    sort_key = array(
        *[coalesce(column.cast("bigint"), lit(SMALLEST_KEY)) for column in order]
    )

    # Split each shard into enough ranges to maintain parallelism even when there are few shards.
    ranges_per_shard = math.ceil(get_shuffle_partitions(docs.sparkSession) / num_shards)
    num_ranges = num_shards * ranges_per_shard
    key_sizes_df = saved(
        docs.select(sort_key.alias("key"), stored_size_bytes().alias("size"))
    )
    splitters = find_splitters(key_sizes_df, num_ranges, tolerance / 2)

    row_offsets = [0, *(splitter.rows_below for splitter in splitters)]
    slot_offsets = [
        offset - row_offsets[range_id - range_id % ranges_per_shard]
        for range_id, offset in enumerate(row_offsets)
    ]
    index_in_range = row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    partitioned_df = (
        docs.select(sort_key.alias("key"), struct("*").alias("row"))
        .withColumn("range", _bucket_index([splitter.low for splitter in splitters]))
        .repartitionById(num_ranges, col("range"))
    )
    return unpack_rows(
        partitioned_df,
        shard=floor(col("range") / ranges_per_shard).cast("int"),
        slot=get(constant_array(slot_offsets, "bigint"), col("range")) + index_in_range,
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write ``shard_by_bytes`` output as new ``shard=N`` Parquet partitions, sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def find_splitters(
    key_sizes_df: DataFrame, num_ranges: int, tolerance: float
) -> list[Bucket]:
    """Return the starting bucket of each of ``num_ranges`` byte-balanced ranges except the first.

    ``key_sizes_df`` must have a ``key`` array and a ``size``. Trailing empty ranges are omitted.
    """
    probes: set[Key] = set()
    while buckets := _compute_histogram(key_sizes_df, sorted(probes)):
        bytes_per_range = buckets[-1].bytes_through / num_ranges
        byte_offsets = [bucket.bytes_below for bucket in buckets]
        splitters = []
        buckets_to_refine = Counter()
        probes = set()
        for target in (bytes_per_range * range_id for range_id in range(1, num_ranges)):
            index = bisect_right(byte_offsets, target) - 1
            bucket = buckets[index]
            undershoot = target - bucket.bytes_below
            overshoot = bucket.bytes_through - target
            if (
                min(undershoot, overshoot) > tolerance * bytes_per_range
                and bucket.low != bucket.high
            ):
                buckets_to_refine[bucket] += 1
            splitters += (
                [bucket] if undershoot <= overshoot else buckets[index + 1 : index + 2]
            )
            probes.update(neighbour.low for neighbour in buckets[index : index + 2])
        if not buckets_to_refine:
            return splitters
        for bucket, num_targets in buckets_to_refine.items():
            probes.update(_refine_probes(bucket, num_targets * PROBES_PER_SPLITTER))
    return []


def _compute_histogram(key_sizes_df: DataFrame, probes: list[Key]) -> list[Bucket]:
    """Count rows and bytes between the probes. Collects at most one row per bucket to the driver."""
    histogram_df = key_sizes_df.groupBy(_bucket_index(probes).alias("bucket")).agg(
        F.min("key"), F.max("key"), count("*"), F.sum("size")
    )
    buckets, rows_below, bytes_below = [], 0, 0
    for _, low, high, num_rows, num_bytes in sorted(histogram_df.collect()):
        buckets.append(
            Bucket(
                tuple(low),
                tuple(high),
                rows_below,
                bytes_below,
                bytes_below + num_bytes,
            )
        )
        rows_below = rows_below + num_rows
        bytes_below = bytes_below + num_bytes
    return buckets


def _refine_probes(bucket: Bucket, num_probes: int) -> set[Key]:
    """Return evenly spaced probes along the first key component that varies within the bucket."""
    index = next(
        i for i, (low, high) in enumerate(zip(bucket.low, bucket.high)) if low != high
    )
    low, high = bucket.low[index], bucket.high[index]
    return {
        (*bucket.low[:index], high - (high - low) * step // num_probes)
        for step in range(num_probes)
    }


def _bucket_index(probes: list[Key]) -> Column:
    return count_at_or_below(probes, col("key"), "array<bigint>")
