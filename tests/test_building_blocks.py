from random import Random

import pytest
from pyspark.sql.functions import asc, col, desc, spark_partition_id

from signalframe import lineage
from signalframe.operators import numbering
from signalframe.operators.joins import BROADCAST_SETTING, join_on_skewed_key
from signalframe.operators.numbering import (
    repeat_rows,
    serial_number,
    with_global_row_number,
)
from signalframe.operators.timeline import with_previous_value
from signalframe.plans import dependencies, detection, faults, messages, streams
from signalframe.schemas import METRICS
from signalframe.session import session_settings
from tests.comparing import assert_same_rows, run_sql
from tests.rows import at, make_dataframe, make_metric, values
from tests.test_plans_against_sql import REFERENCE_SQL

NO_BROADCAST = {BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_hot_key_is_spread_across_partitions_when_lookup_is_too_large_to_broadcast(
    spark,
):
    # Give every row the same join key without a literal, which the optimizer could constant-fold.
    join_key = (col("id") >= 0).alias("key")
    skewed_df = spark.range(8000).select("id", join_key)
    lookup_df = spark.range(2).select(join_key)
    with session_settings(spark, NO_BROADCAST):
        joined = join_on_skewed_key(skewed_df, lookup_df, ["key"], spread_by="id")
        partition_sizes = values(joined.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 16_000
    assert max(partition_sizes) < 16_000 / 3


@pytest.mark.parametrize(
    "plan",
    [
        messages.topic_lag,
        detection.resolve_recovered_anomalies,
        faults.rule_accuracy,
        faults.fault_impact,
        dependencies.root_cause_candidates,
        dependencies.incident_clusters,
        streams.stream_alert_notifications,
    ],
    ids=lambda plan: plan.__name__,
)
def test_plan_matches_reference_sql_with_broadcast_disabled(spark, awkward_dir, plan):
    with session_settings(spark, NO_BROADCAST):
        assert_same_rows(
            plan(spark, awkward_dir), run_sql(REFERENCE_SQL[plan], awkward_dir)
        )


def test_serial_numbers_are_distinct_dense_and_independent_of_partitioning(spark):
    def collect_serial_numbers(num_partitions):
        df = spark.range(5000, numPartitions=num_partitions)
        return dict(
            values(df.withColumn("number", serial_number(["id"], 16)), "id", "number")
        )

    actual = collect_serial_numbers(1)
    assert len(set(actual.values())) == 5000
    assert 0 <= min(actual.values()) and max(actual.values()) < 6500
    assert collect_serial_numbers(7) == actual


def test_global_row_numbers_are_contiguous_across_partitions_with_tied_first_key(spark):
    df = spark.range(3000).withColumn("tied", col("id") < 2000)
    with session_settings(spark, NO_COALESCING):
        numbered = with_global_row_number(df, [asc("tied"), desc("id")], "position")
        assert values(numbered, "position", "id") == [
            (n, 3000 - n) for n in range(1, 3001)
        ]


def test_rows_are_repeated_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(numbering, "COPIES_PER_CHUNK", 4)
    df = spark.range(1, 10).withColumn("copies", col("id"))
    expected = [(size, copy) for size in range(1, 10) for copy in range(size)]
    assert values(repeat_rows(df, "copies", "copy"), "id", "copy") == expected


def test_finds_previous_value_across_multi_day_gaps(spark):
    minutes = sorted([-1, 0, *Random(1).sample(range(1, 40_000), 30)])
    df = make_dataframe(
        spark,
        METRICS,
        [make_metric(minute, service) for minute in minutes for service in "ab"],
    )
    lagged = with_previous_value(df, "window_start", "before")
    actual = values(lagged, "service", "window_start", "before")
    pairs = list(zip(minutes, [None, *minutes], strict=False))
    assert actual == [
        (service, at(current), at(previous))
        for service in "ab"
        for current, previous in pairs
    ]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert lineage.new_scratch_path(spark, "a").startswith(
        lineage.get_shared_dir(spark) + "/a-"
    )
    assert lineage.new_scratch_path(spark, "a") != lineage.new_scratch_path(spark, "a")


def test_cluster_without_shared_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(lineage, "CHECKPOINT_SETTING", "spark.signalframe.notSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        lineage.get_shared_dir(spark)
