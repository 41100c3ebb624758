"""Helpers for materializing intermediate results so that they survive executor loss."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    A checkpoint directory is optional only in local mode, which falls back to a temporary one.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="signalframe-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_aggregate(
    rows: DataFrame, agg_expr: Column
) -> tuple[DataFrame, Any]:
    """Checkpoint ``rows`` and evaluate one aggregate over them in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(rows.observe(observation, agg_expr.alias("measure")))
    return checkpointed_df, observation.get["measure"]


def write_and_aggregate(rows: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Like ``checkpoint_and_aggregate``, but materialize as Parquet in the shared directory.

    A checkpoint inherits the size estimate of its plan. In iterative self-joins those estimates
    compound until query planning stalls, whereas a Parquet table reports its actual size.
    """
    spark = rows.sparkSession
    observation = Observation()
    path = new_scratch_path(spark, "table")
    rows.observe(observation, agg_expr.alias("measure")).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path), observation.get["measure"]
