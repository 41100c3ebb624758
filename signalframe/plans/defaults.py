"""Default timestamps, model configuration and streaming settings for the plans."""

from contextlib import AbstractContextManager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from signalframe.session import ROCKSDB_STATE, session_settings
from signalframe.settings import LIVE_POLICY, CallPolicy
from signalframe.sources.models import LanguageModel, OllamaModel, TemplateModel

# Export time of the stored tables, and merge time for subsequent messages and updates.
SNAPSHOT_TIME = datetime(2025, 3, 10, 1, tzinfo=UTC)
MERGE_TIME = datetime(2025, 3, 10, 3, tzinfo=UTC)

# Batch cutoffs for the topic replay, and the time its consumer is assumed to have stopped.
DELIVERY_CUTOFFS = (
    datetime(2025, 3, 10, 1, 20, tzinfo=UTC),
    datetime(2025, 3, 10, 1, 40, tzinfo=UTC),
    datetime(2025, 3, 10, 2, 0, tzinfo=UTC),
)
CONSUMER_STOP_TIME = datetime(2025, 3, 10, 1, 40, tzinfo=UTC)

# Time of the first check when replaying the scheduled incident summarizer.
FIRST_CHECK_TIME = datetime(2025, 3, 10, 0, 58, tzinfo=UTC)

# Train/test split: models are trained on metrics before this time and evaluated on the rest.
TRAINING_END = datetime(2025, 3, 10, tzinfo=UTC)

MODEL_URL_SETTING = "spark.signalframe.model.url"
MODEL_NAME_SETTING = "spark.signalframe.model.name"
PARTITIONS_SETTING = "spark.signalframe.streamPartitions"


def build_offline_policy(spark: SparkSession, attempts: int | None) -> CallPolicy:
    """Build a policy for an offline model needing no rate limit: one caller per core, no delay."""
    return CallPolicy(spark.sparkContext.defaultParallelism, attempts, pause_seconds=0)


def get_configured_model(
    spark: SparkSession, policy: CallPolicy = LIVE_POLICY
) -> tuple[LanguageModel, CallPolicy]:
    """Return the configured model and its call policy.

    Use the live model at ``spark.signalframe.model.url``, or the template model if it is unset.
    """
    url = spark.conf.get(MODEL_URL_SETTING, None)
    if not url:
        return TemplateModel(), build_offline_policy(spark, attempts=1)
    return (
        OllamaModel(url, spark.conf.get(MODEL_NAME_SETTING, OllamaModel.name)),
        policy,
    )


def stream_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable the RocksDB state store and set the shuffle partition count.

    The count comes from ``spark.signalframe.streamPartitions`` and defaults to one per core.
    """
    num_partitions = spark.conf.get(
        PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)
    )
    return session_settings(
        spark, {"spark.sql.shuffle.partitions": num_partitions, **ROCKSDB_STATE}
    )
