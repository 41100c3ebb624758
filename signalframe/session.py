"""SparkSession creation and session utilities for jobs."""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SESSION_DEFAULTS = {
    **ROCKSDB_STATE,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reduce the overhead of building and compiling the same plans for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, none of which affect results."""
    builder = SparkSession.builder.appName("signalframe")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings. A streaming query started in the block keeps them."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_with_settings(
    spark: SparkSession, statement: str, settings: Mapping[str, str]
) -> None:
    """Run a SQL statement in an isolated session so its settings do not affect other threads."""
    # Wrapping the JVM session in a Python SparkSession would make it the default session.
    session = spark._jsparkSession.newSession()
    for name, value in settings.items():
        session.conf().set(name, value)
    session.sql(statement)


def rebind_to_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Rebind a micro-batch to ``spark`` to use AQE, which is disabled in the streaming session."""
    columns = [lit(None).alias(name) for name in batch_df.columns]
    return spark.range(0).limit(0).select(*columns).union(batch_df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently so small ones do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: list[dict[str, Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame of literal rows that can be evaluated without a Python worker."""
    parsed = from_json(
        lit(json.dumps(rows)), f"array<struct<{ddl}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))
