"""Skew-resistant joins, running totals and materialization of intermediate tables."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64, zeroifnull

from signalframe.lineage import new_scratch_path
from signalframe.session import get_shuffle_partitions


def saved(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory and read it back."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def compute_group_count(spark: SparkSession, total_size: int, group_size: int) -> int:
    """Return the number of groups needed for ``total_size``, at least one per shuffle partition."""
    return max(get_shuffle_partitions(spark), math.ceil(total_size / group_size))


def repartition_by_group(df: DataFrame, group_col: str) -> DataFrame:
    """Assign zero-based group ids to partitions round-robin, which balances better than hashing."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), col(group_col))


def salt(spark: SparkSession, *columns: str) -> Column:
    """Hash ``columns`` into a salt that can spread one key across all shuffle partitions."""
    return pmod(xxhash64(*columns), lit(get_shuffle_partitions(spark)))


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join an arbitrarily skewed ``df`` to a ``lookup_df`` with one row per key.

    Lookup rows are replicated only for salts that occur with their key, so rare keys add no cost.
    """
    salted_df = df.withColumn("salt", salt(df.sparkSession, *salt_cols))
    salted_lookup_df = (
        salted_df.select(join_key, "salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "salt"], "left").drop("salt")


def with_running_total(
    df: DataFrame, weight_col: str, group_col: str, order_col: str, output_col: str
) -> DataFrame:
    """Add the running total of ``weight_col`` per group, including the current row and its ties.

    Rows are ordered by their ``chunk`` column and then by ``order_col``. Chunks are summed in
    parallel, so a task processes a chunk's rows or a group's chunk totals, never the whole group.
    """
    preceding_chunks = (
        Window.partitionBy(group_col)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_offsets_df = (
        df.groupBy(group_col, "chunk")
        .agg(F.sum(weight_col).alias("chunk_total"))
        .select(
            group_col,
            "chunk",
            zeroifnull(F.sum("chunk_total").over(preceding_chunks)).alias("carried"),
        )
    )
    chunk_running_total = F.sum(weight_col).over(
        Window.partitionBy(group_col, "chunk").orderBy(order_col)
    )
    joined_df = df.join(chunk_offsets_df, [group_col, "chunk"])
    return joined_df.withColumn(output_col, col("carried") + chunk_running_total).drop(
        "carried"
    )
