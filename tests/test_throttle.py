from datetime import timedelta
from random import Random

from pyspark.sql.functions import lit

from signalframe.operators import throttle
from signalframe.schemas import ANOMALIES
from tests.rows import make_anomaly, at, make_dataframe, values

COOLDOWN = timedelta(minutes=10)


def throttle_sequentially(rows):
    sent, last_sent_at, suppressed_counts = [], {}, {}
    for row in sorted(rows, key=lambda row: (row["detected_at"], row["id"])):
        service = row["service"]
        detected_at = row["detected_at"]
        if service in last_sent_at and detected_at - last_sent_at[service] < COOLDOWN:
            suppressed_counts[service] += 1
        else:
            sent.append((row["id"], suppressed_counts.get(service, 0)))
            last_sent_at[service], suppressed_counts[service] = detected_at, 0
    return sorted(sent), sorted(suppressed_counts.items())


def test_throttle_matches_sequential_reference(spark):
    rng = Random(8)
    times_by_service = {
        "relentless": [at(rng.uniform(0, 400)) for _ in range(3000)],
        "sporadic": [at(rng.randrange(-900, 900)) for _ in range(200)],
        "on the limit": [
            at(n // 3 * 10, rng.choice([-1e-6, 0, 1e-6])) for n in range(27)
        ],
        "before 1970": [at(-30_000_000 + 4 * step) for step in range(9)],
        "all at once": [at(5)] * 40,
    }
    detections = [
        (service, time) for service, times in times_by_service.items() for time in times
    ]
    rng.shuffle(detections)
    rows = [
        make_anomaly(n, 0, service, detected_at=time)
        for n, (service, time) in enumerate(detections)
    ]
    anomalies_df = make_dataframe(spark, ANOMALIES, rows).withColumnRenamed(
        "id", "anomaly_id"
    )

    throttled_df = throttle.throttle(
        anomalies_df.withColumn("weight", lit(1)), COOLDOWN
    )
    expected_sent, expected_suppressed_after = throttle_sequentially(rows)
    assert values(throttled_df, "anomaly_id", "suppressed_before") == expected_sent
    assert (
        values(throttled_df.dropna(), "service", "suppressed_after")
        == expected_suppressed_after
    )
