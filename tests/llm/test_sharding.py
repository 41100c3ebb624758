import re
import zlib
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

from signalframe.llm import queries
from signalframe.llm.sharding import shard_by_bytes, stored_size_bytes, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    in_order,
    with_conflicting_columns,
)


def assert_balanced_and_contiguous(rows, num_shards, tolerance=0.005):
    target_bytes = sum(row["size"] for row in rows) / num_shards
    max_deviation = max(tolerance * target_bytes, *(row["size"] for row in rows))
    assert {row.shard for row in rows} <= set(range(num_shards))
    for shard in range(num_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert (
            abs(sum(row["size"] for row in shard_rows) - target_bytes) <= max_deviation
        )


def collect_shard_assignments(docs, num_shards, **options):
    sharded = shard_by_bytes(docs, num_shards, **options)
    return sharded.select(
        "shard", "slot", "doc_id", stored_size_bytes().alias("size")
    ).collect()


def test_duplicates_are_split_across_shards_regardless_of_partitioning(spark):
    rng = Random(7)
    texts = [
        "x" * rng.randrange(200) + str(n) if n % 2 else "copy " * 30
        for n in range(6000)
    ]
    rows = collect_shard_assignments(documents(spark, list(enumerate(texts))), 3)
    assert_balanced_and_contiguous(rows, 3)
    assert in_order(
        collect_shard_assignments(documents(spark, list(enumerate(texts)), 7), 3)
    ) == in_order(rows)


def test_finds_exact_shard_boundaries_for_clustered_keys(spark):
    keys = [None, -(2**62), *range(10**15, 10**15 + 997), 2**63 - 1]
    docs = documents(spark, [(key, "same size") for key in keys])
    rows = collect_shard_assignments(docs, 5, order=[col("doc_id")], tolerance=0)
    assert in_order(rows) == [
        (n // 200, n % 200, key, 10) for n, key in enumerate(keys)
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (3, "one"), (3, "one")]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "shard", lit("replaced")
    )
    assert_balanced_and_contiguous(collect_shard_assignments(docs.drop("size"), 20), 20)
    write_shards(shard_by_bytes(docs, 2), str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out"))
    assert in_order(written.select("doc_id", "text").collect()) == in_order(rows)
    assert_conflicting_columns_preserved(written)
    assert collect_shard_assignments(documents(spark, []), 4) == []


def test_query_shuffles_once_without_python_udfs(spark, sample_dir, capsys):
    sharded = queries.balanced_shards(spark, sample_dir)
    sharded.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search(
        "Python|Arrow|Pandas|from_json", plan
    )

    rows = sharded.collect()
    assert_balanced_and_contiguous(rows, 8)
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    bytes_by_id = {row["doc_id"]: row["text"].encode() for row in table}
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes")
        for doc_id, data in bytes_by_id.items()
    ]
    assert in_order(row[:4] for row in rows) == in_order(expected)
