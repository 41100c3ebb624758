"""Number and replicate rows without shuffling them into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from signalframe.lineage import checkpoint
from signalframe.session import get_shuffle_partitions

COPIES_PER_CHUNK = 100_000

# ``monotonically_increasing_id`` stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def serial_number(
    key: Sequence[str], num_buckets: int, partition_by: Sequence[str] = ()
) -> Column:
    """Return a zero-based number, unique within each ``partition_by`` group, with few gaps.

    Rows are hashed into ``num_buckets`` buckets that are numbered in parallel and interleaved.
    The numbers depend only on the keys, so they are deterministic across task retries.
    """
    bucket = pmod(xxhash64(*key), lit(num_buckets))
    row_offset = (
        F.row_number().over(Window.partitionBy(*partition_by, bucket).orderBy(*key)) - 1
    )
    return row_offset.cast("bigint") * num_buckets + bucket


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column], name: str
) -> DataFrame:
    """Add a one-based global row number, following the total ordering given by ``order``.

    Range partitions are sorted in parallel; only their row counts are collected to the driver.
    """
    partitioned = checkpoint(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_range", spark_partition_id())
        .withColumn(
            "_place", monotonically_increasing_id().bitwiseAND(2**_ROW_OFFSET_BITS - 1)
        )
    )
    partition_sizes = dict(partitioned.groupBy("_range").count().collect())
    partition_starts = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    row_number = get(lit(list(partition_starts)), col("_range")) + col("_place")
    return partitioned.select(*rows.columns, row_number.alias(name))


def repeat_rows(rows: DataFrame, count_column: str, index_column: str) -> DataFrame:
    """Replicate each row ``count_column`` times, numbering the copies from 0 in ``index_column``.

    Counts must be positive. Large counts are split into chunks that are exploded in parallel.
    """
    last_index = col(count_column) - 1
    chunk_starts = sequence(lit(0), last_index, lit(COPIES_PER_CHUNK))
    copy_indices = sequence(
        "_chunk", least(col("_chunk") + (COPIES_PER_CHUNK - 1), last_index)
    )
    return (
        rows.withColumn("_chunk", explode(chunk_starts))
        .repartition(get_shuffle_partitions(rows.sparkSession), *rows.columns, "_chunk")
        .withColumn(index_column, explode(copy_indices))
        .drop("_chunk", count_column)
    )
