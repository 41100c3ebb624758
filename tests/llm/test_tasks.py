import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, repeat

from signalframe.llm.tasks import (
    MAX_BATCH_BYTES_CONF,
    SLICE_LENGTH,
    map_batches,
    slice_batches,
)
from signalframe.session import session_settings

TEXT_BYTES = 10_000


def slice_texts(texts, length):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    return [part["text"].to_pylist() for part in slice_batches([batch], "text", length)]


@settings(deadline=None, database=None)
@given(
    texts=st.lists(st.none() | st.text("ab", max_size=40)), length=st.integers(1, 100)
)
def test_slices_preserve_rows_and_stay_near_target_length(texts, length):
    parts = slice_texts(texts, length)
    assert all(parts) and [text for part in parts for text in part] == texts
    assert all(len("".join(filter(None, part[1:]))) <= 1.5 * length for part in parts)


def test_slightly_oversized_batch_has_no_small_trailing_slice():
    assert list(map(len, slice_texts(["ten bytes."] * 11, 100))) == [11]
    assert list(map(len, slice_texts(["ten bytes."] * 22, 100))) == [11, 11]


@pytest.mark.parametrize("chosen", [None, 1_000_000])
def test_batch_size_defaults_to_slice_length_unless_configured(spark, chosen):
    def count_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    texts = spark.range(1000, numPartitions=1).select(repeat(lit("x"), TEXT_BYTES))
    with session_settings(spark, {MAX_BATCH_BYTES_CONF: str(chosen or 1)}):
        if chosen is None:
            spark.conf.unset(MAX_BATCH_BYTES_CONF)
        counts = [
            row.rows for row in map_batches(texts, count_rows, "rows bigint").collect()
        ]
    assert sum(counts) == 1000
    assert max(counts) == pytest.approx((chosen or SLICE_LENGTH) / TEXT_BYTES, abs=1)
