from datetime import UTC, date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, corr, lit, std

from signalframe.functions.hashing import DeterministicRandom, row_id
from signalframe.functions.text import format_count, format_fixed, format_percent
from signalframe.functions.time import (
    HOUR,
    floor_time,
    format_time,
    timestamp_literal,
    parse_time,
    utc_date,
)
from signalframe.schemas import ANOMALIES
from signalframe.session import session_settings
from tests.rows import make_anomaly, at, collect_dicts, make_dataframe, values


def evaluate(spark, column):
    return collect_dicts(spark.range(1).select(column.alias("value")))[0]["value"]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("2025-03-10T00:09:52.214823Z", at(9, 52.214823)),
        ("2025-03-10T00:09:52.2148239Z", at(9, 52.214823)),
        ("2025-03-10T02:09:52+02:00", at(9, 52)),
        ("2025-03-09T18:39:52-0530", at(9, 52)),
        ("2025-03-10T00:09:52", at(9, 52)),
        ("2025-03-10T01:09+01", at(9)),
        ("2025-03-10T00:09:52+00:00Z", None),
        ("2025-02-30T00:09:52Z", None),
        ("2025-03-10T25:09:52Z", None),
        ("2025-03-10T00:09:52Z\n", None),
        ("2025-03-10", None),
        ("2025", None),
        ("now", None),
        ("", None),
    ],
)
def test_parse_time_accepts_only_valid_iso_timestamps(spark, text, expected):
    assert evaluate(spark, parse_time(lit(text))) == expected


@pytest.mark.parametrize(
    "moment",
    [
        datetime(2025, 3, 9, 2, 30, 59, 999999, UTC),
        datetime(2025, 3, 10, 0, 0, 0, 0, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500000, UTC),
    ],
)
def test_time_functions_ignore_session_timezone(spark, moment):
    timestamp = timestamp_literal(moment)
    assert evaluate(spark, format_time(timestamp)) == f"{moment:%Y-%m-%d %H:%M:%S}"
    assert (
        evaluate(spark, format_time(timestamp, "minute")) == f"{moment:%Y-%m-%d %H:%M}"
    )
    assert evaluate(spark, utc_date(timestamp)) == moment.date()
    hour_start = moment.replace(minute=0, second=0, microsecond=0)
    assert evaluate(spark, floor_time(timestamp, HOUR)) == hour_start


def test_naive_datetime_is_treated_as_utc(spark):
    assert evaluate(
        spark, utc_date(timestamp_literal(datetime(2025, 3, 9, 23, 59)))
    ) == date(2025, 3, 9)


def test_number_formatting_matches_python_rounding(spark):
    rng = Random(0)
    numbers = [
        rng.randrange(-2000, 2_000_000) / scale for scale in (8, 200, 20_000) * 500
    ]
    numbers += [0.0, 0.005, 0.05, 0.00005, 1234.25, 2.675, 2147483647.0, 1e12 + 0.25]
    number_col = col("number")
    formatted = spark.createDataFrame(
        [(number,) for number in numbers], "number double"
    ).select(
        number_col,
        format_fixed(number_col, 1),
        format_fixed(number_col, 2),
        format_percent(number_col),
    )
    for value, *actual in formatted.collect():
        assert actual == [f"{value:.1f}", f"{value:.2f}", f"{value:.2%}"]
    assert evaluate(spark, format_count(lit(-1234567))) == "-1,234,567"


def test_row_ids_map_one_to_one_to_natural_keys(spark):
    distinct_rows = [
        make_anomaly(1, 0),
        make_anomaly(2, 0, detected_at=at(1, 1e-6)),
        make_anomaly(3, 0, detected_at=None),
        make_anomaly(4, 0, "Checkout"),
        make_anomaly(5, 0, "a", "bc"),
        make_anomaly(6, 0, "ab", "c"),
        make_anomaly(7, 0, "caf\u00e9"),
        make_anomaly(8, 0, "cafe\u0301"),
    ]
    df = make_dataframe(
        spark,
        ANOMALIES,
        [*distinct_rows, make_anomaly(9, 0, detected_at=None, severity="low")],
    )

    def collect_row_ids():
        return dict(values(df.withColumn("row_id", row_id(ANOMALIES)), "id", "row_id"))

    row_ids = collect_row_ids()
    assert len(set(row_ids.values())) == len(distinct_rows)
    assert row_ids[3] == row_ids[9]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert collect_row_ids() == row_ids


def test_random_samples_have_expected_statistics_and_are_uncorrelated(spark):
    rng = DeterministicRandom(7, ["id"])
    uniform_a = rng.uniform("a", 5, 10)
    uniform_b = rng.uniform("b")
    normal = rng.normal("c")
    agg_exprs = [
        F.min(uniform_a),
        F.max(uniform_a),
        corr(uniform_a, uniform_b),
        avg(normal),
        std(normal),
    ]
    actual = spark.range(50_000).agg(*agg_exprs).first()
    assert list(actual) == pytest.approx([5, 10, 0, 0, 1], abs=0.02)
