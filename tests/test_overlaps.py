"""Test that range joins over many overlapping episodes are exact and need few intermediate rows."""

from random import Random

import pytest
from pyspark.sql.functions import col

from signalframe.operators.ranges import FAN_OUT, explode_covering_blocks
from signalframe.plans import faults, faults_sql
from tests.comparing import assert_same_rows, run_sql
from tests.rows import make_anomaly, make_episode, make_event, write_snapshot


def test_ranges_are_covered_exactly_with_bounded_block_count(spark):
    rng = Random(30)
    spans = {(rng.randint(-600, 600), rng.randint(-600, 600)) for _ in range(300)}
    spans |= {(0, 512), (-512, 512), (7, 7), (7, 8), (1, 15)}
    df = spark.createDataFrame(list(spans), "start int, end int")
    covered = {span: [] for span in spans}
    blocks = explode_covering_blocks(df, col("start"), col("end"), 1200).collect()
    for start, end, level, block in blocks:
        covered[start, end] += range(
            block * FAN_OUT**level, (block + 1) * FAN_OUT**level
        )
    assert all(
        sorted(positions) == list(range(*span)) for span, positions in covered.items()
    )
    assert len(blocks) < 15 * len(spans)


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (faults.fault_impact, faults_sql.FAULT_IMPACT),
        (faults.detection_delay, faults_sql.DETECTION_DELAY),
    ],
    ids=["impact", "delay"],
)
def test_matches_naive_join_with_many_overlapping_episodes(
    spark, tmp_path, plan, statement
):
    rng = Random(31)

    def random_minute():
        return rng.randrange(2400) / 4

    endpoints = [None, *(f"/page/{number}" for number in range(400))]
    tables = {
        "fault_episodes": [
            make_episode(n, random_minute(), random_minute() if n % 3 else None)
            for n in range(700)
        ],
        "anomalies": [make_anomaly(n, int(random_minute())) for n in range(300)],
        "request_events": [
            make_event(
                random_minute(),
                latency=n * 37 % 999,
                status=n % 600,
                endpoint=rng.choice(endpoints),
            )
            for n in range(2000)
        ],
    }
    data_dir = write_snapshot(tmp_path, tables)
    assert_same_rows(plan(spark, data_dir), run_sql(statement, data_dir))
