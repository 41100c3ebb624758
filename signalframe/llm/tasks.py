"""Helpers for running Arrow functions in Spark tasks with bounded memory."""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from signalframe.llm.arrays import value_lengths, lengths_to_offsets

SLICE_LENGTH = 4 * 1024**2
MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Made = TypeVar("Made")


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` in batches of about ``SLICE_LENGTH`` bytes, unless configured otherwise.

    By default Spark batches up to 64 MB of text, and the executor and worker each hold several
    copies. Spark reads the batch size only when a job runs, so it is left set on the session.
    """
    conf = df.sparkSession.conf
    if conf.get(MAX_BATCH_BYTES_CONF, None) is None:
        conf.set(MAX_BATCH_BYTES_CONF, str(SLICE_LENGTH))
    return df.mapInArrow(function, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str | int, length: int = SLICE_LENGTH
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly at row boundaries into about ``length`` bytes or elements of a column."""
    for batch in batches:
        offsets = lengths_to_offsets(value_lengths(batch[column]))
        slice_count = max(round(offsets[-1] / length), 1)
        split_points = (
            np.flatnonzero(np.diff(offsets[1:] * slice_count // (offsets[-1] + 1))) + 1
        )
        for start, end in pairwise([0, *split_points, len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Sequence[pa.Array | np.ndarray]],
    ddl: str,
    drop: Sequence[str] = (),
    length: int = SLICE_LENGTH,
) -> DataFrame:
    """Append the columns declared in ``ddl`` by applying ``compute`` to slices of ``inputs``.

    Existing columns named in ``ddl`` or ``drop`` are dropped; all others pass through regardless
    of their names. Slice length is measured on the first input.
    """
    computed_schema = StructType.fromDDL(ddl)
    dropped_names = {name.lower() for name in (*computed_schema.names, *drop)}
    passthrough_indices = [
        index
        for index, name in enumerate(df.columns)
        if name.lower() not in dropped_names
    ]
    aliases = [f"c{index}" for index in range(len(df.columns) + len(inputs))]
    input_df = df.select("*", *inputs).toDF(*aliases)
    input_df = input_df.select(
        *[aliases[index] for index in passthrough_indices], *aliases[-len(inputs) :]
    )
    passthrough_fields = [
        StructField(field.name, field.dataType)
        for field in input_df.schema[: len(passthrough_indices)]
    ]
    output_schema = StructType([*passthrough_fields, *computed_schema])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, len(passthrough_indices), length):
            results = compute(*batch.columns[len(passthrough_indices) :])
            yield pa.record_batch(
                [*batch.columns[: len(passthrough_indices)], *results],
                names=output_schema.names,
            )

    passthrough_names = [df.columns[index] for index in passthrough_indices]
    return map_batches(input_df, process_batches, output_schema).toDF(
        *passthrough_names, *computed_schema.names
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Made]
) -> Callable[[], Made]:
    """Return a getter that calls ``factory`` once per Python worker and caches across tasks.

    ``factory`` is broadcast, so anything it references must be of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> Made:
        cache = broadcast.value
        if "made" not in cache:
            # A previous job's model and its caches form reference cycles, and array code allocates
            # too few objects to ever trigger the garbage collection that frees them.
            gc.collect()
            cache["made"] = cloudpickle.loads(cache["recipe"])()
        return cache["made"]

    return get_or_create
