"""Skew-aware joins, unions and upserts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    first,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from signalframe.lineage import checkpoint_and_aggregate
from signalframe.session import get_shuffle_partitions

BROADCAST_SETTING = "spark.signalframe.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
SALT_BUCKETS = 32


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine one-row DataFrames with different columns into one row, without a join."""
    unioned = union_all(dfs)
    return unioned.agg(
        *[first(name, ignorenulls=True).alias(name) for name in unioned.columns]
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and hint a broadcast or sort-merge join based on its measured size.

    Size estimates are unreliable after an aggregation or an explode, and by the time adaptive
    query execution has runtime statistics, it has begun to shuffle the other, much larger side.
    """
    checkpointed, is_small = _checkpoint_and_check_size(df)
    return broadcast(checkpointed) if is_small else checkpointed.hint("merge")


def join_on_skewed_key(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join where ``left`` may be skewed on the join key.

    ``right`` is broadcast if it is small enough. Otherwise ``left`` is salted with a hash of its
    ``spread_by`` column and ``right`` is replicated once per salt bucket.
    """
    checkpointed, is_small = _checkpoint_and_check_size(right)
    if is_small:
        return left.join(broadcast(checkpointed), list(key), how)
    salted = left.withColumn("_salt", pmod(F.hash(spread_by), lit(SALT_BUCKETS)))
    replicated = checkpointed.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    # An explicit partition count stops AQE from coalescing small inputs with a large join output.
    repartitioned = salted.repartition(
        get_shuffle_partitions(left.sparkSession), *key, "_salt"
    )
    return repartitioned.join(replicated.hint("merge"), [*key, "_salt"], how).drop(
        "_salt"
    )


def anti_join_by_key(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose key is not in ``right``, using null-safe equality."""
    return left.alias("new").join(
        right.alias("old"), _null_safe_join_conditions(key), "left_anti"
    )


def upsert_by_key(
    current: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Insert rows with new keys, and overwrite only ``update_columns`` for existing keys.

    Updates apply whenever the key matches, so a null in ``updates`` overwrites an existing value.
    ``updates`` must have the columns of ``current`` and at most one row per key.
    """
    old = current.withColumn("_is_stored", lit(True)).alias("old")
    new = updates.withColumn("_is_updated", lit(True)).alias("new")

    def merge_column(name: str) -> Column:
        use_new = (
            col("_is_updated") if name in update_columns else col("_is_stored").isNull()
        )
        return (
            when(use_new, col(f"new.{name}")).otherwise(col(f"old.{name}")).alias(name)
        )

    return old.join(new, _null_safe_join_conditions(key), "full").select(
        *map(merge_column, current.columns)
    )


def _null_safe_join_conditions(key: Sequence[str]) -> list[Column]:
    return [col(f"old.{name}").eqNullSafe(col(f"new.{name}")) for name in key]


def _checkpoint_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the checkpointed DataFrame and whether it is small enough to broadcast.

    The size calculation assumes that ``df`` has no array or map columns.
    """
    string_sizes = [
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    row_bytes = sum(string_sizes, lit(8 * (len(df.columns) + 1)).cast("bigint"))
    checkpointed, total_bytes = checkpoint_and_aggregate(df, F.sum(row_bytes))
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return checkpointed, (total_bytes or 0) <= max_bytes
