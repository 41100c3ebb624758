"""Replay a recorded table as a streaming source, one batch at a time."""

from collections.abc import Iterator, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    unix_micros,
)

from signalframe.functions.search import count_at_or_below
from signalframe.functions.time import EPOCH, MICROSECOND, since_epoch
from signalframe.lineage import new_scratch_path
from signalframe.sources.folders import SharedPath

BatchBoundary = datetime | int

# Each batch of a time-ordered table spans few files; small row groups allow parallel reads.
_ROW_GROUP_BYTES = 2 * 1024**2


class ReplayBatch(NamedTuple):
    """A batch's 1-based ``number`` and exclusive upper bound ``end`` (None for the last batch)."""

    number: int
    end: BatchBoundary | None


class Replay:
    """A table split into batches at ascending boundary values (``cuts``) of one column.

    Rows on a boundary go to the later batch and nulls to the first. All batches are staged in the
    shared directory in one pass; iterating moves each into the directory that ``stream`` reads.
    Each task writes its rows round-robin to ``num_buckets`` files, which parallelizes expensive
    reads without a shuffle.
    """

    def __init__(
        self,
        rows: DataFrame,
        column: str,
        cuts: Sequence[BatchBoundary],
        num_buckets: int = 1,
    ) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._cuts = list(cuts)
        replay_dir = SharedPath(self._spark, new_scratch_path(self._spark, "replay"))
        self._waiting = replay_dir / "waiting"
        self._inbox = replay_dir / "inbox"
        self._inbox.make_folder()
        batched_df = rows.withColumn("delivery", _batch_number(col(column), self._cuts))
        bucketed_df = batched_df.withColumn(
            "lane", monotonically_increasing_id() % num_buckets
        )
        writer = bucketed_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.partitionBy("delivery", "lane").parquet(str(self._waiting))

    @classmethod
    def in_order(cls, rows: DataFrame, column: str, num_batches: int) -> "Replay":
        """Split the rows into batches of roughly equal size.

        Rows with the same value in the timestamp or integer ``column`` stay in the same batch.
        """
        is_timestamp = dict(rows.dtypes)[column] == "timestamp"
        sort_key = unix_micros(column) if is_timestamp else col(column)
        probabilities = [number / num_batches for number in range(1, num_batches + 1)]
        (quantiles,) = rows.agg(percentile_approx(sort_key, probabilities)).first()
        boundaries = (quantiles or [0] * num_batches)[:-1]
        return cls(
            rows,
            column,
            [EPOCH + b * MICROSECOND if is_timestamp else b for b in boundaries],
        )

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(str(self._inbox))

    def __iter__(self) -> Iterator[ReplayBatch]:
        for number, end in enumerate([*self._cuts, None], start=1):
            batch_dir = self._waiting / f"delivery={number}"
            if batch_dir.exists():
                batch_dir.rename(self._inbox / str(number))
            yield ReplayBatch(number, end)


def _batch_number(value: Column, cuts: Sequence[BatchBoundary]) -> Column:
    if cuts and isinstance(cuts[0], datetime):
        value, cuts = unix_micros(value), [
            since_epoch(cut) // MICROSECOND for cut in cuts
        ]
    return count_at_or_below(cuts, value) + 1 if cuts else lit(1)
