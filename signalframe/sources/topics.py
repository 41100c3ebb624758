"""Event topics backed by Kafka or by a directory of text files.

Batch and streaming reads of any topic return the same schema: ``topic_partition``,
``topic_offset``, ``received_at`` and ``payload``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from signalframe.sources.folders import SharedPath

KAFKA_SCHEME = "kafka://"
DEFAULT_TOPIC = "raw_events"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, read from the earliest offset without failing on data loss.

    Requires the ``spark-sql-kafka-0-10`` package. ``batch_limit`` caps the number of messages per
    micro-batch while a stream catches up on a backlog.
    """

    servers: str
    name: str = DEFAULT_TOPIC
    batch_limit: int | None = None

    @property
    def read_options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }
        if self.batch_limit is not None:
            options["maxOffsetsPerTrigger"] = str(self.batch_limit)
        return options

    def read(self, spark: SparkSession) -> DataFrame:
        return self.as_messages(spark.read.load(format="kafka", **self.read_options))

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.as_messages(
            spark.readStream.load(format="kafka", **self.read_options)
        )

    def publish(self, payloads_df: DataFrame) -> None:
        """Publish each ``payload`` without a key, to spread busy services across all partitions."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        payloads_df.select(col("payload").alias("value")).write.save(
            format="kafka", **options
        )

    @staticmethod
    def as_messages(records_df: DataFrame) -> DataFrame:
        return records_df.select(
            col("partition").cast("bigint").alias("topic_partition"),
            col("offset").alias("topic_offset"),
            col("timestamp").alias("received_at"),
            col("value").cast("string").alias("payload"),
        )


@dataclass(frozen=True)
class FolderTopic:
    """A directory of text files with one message per line. It has no partitions or offsets.

    ``batch_limit`` caps the number of files per micro-batch.
    """

    path: str
    batch_limit: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return self.as_messages(spark.read.text(self.path))

    def stream(self, spark: SparkSession) -> DataFrame:
        SharedPath(spark, self.path).make_folder()
        options = (
            {} if self.batch_limit is None else {"maxFilesPerTrigger": self.batch_limit}
        )
        return self.as_messages(spark.readStream.options(**options).text(self.path))

    def publish(self, payloads_df: DataFrame) -> None:
        payloads_df.select("payload").write.mode("append").text(self.path)

    @staticmethod
    def as_messages(lines_df: DataFrame) -> DataFrame:
        return lines_df.select(
            lit(None).cast("bigint").alias("topic_partition"),
            lit(None).cast("bigint").alias("topic_offset"),
            col("_metadata.file_modification_time").alias("received_at"),
            col("value").alias("payload"),
        )


Topic = KafkaTopic | FolderTopic


def resolve_topic(uri: str, batch_limit: int | None = None) -> Topic:
    """Parse ``kafka://host:9092,other:9092/name`` as a Kafka topic and anything else as a path."""
    if not uri.startswith(KAFKA_SCHEME):
        return FolderTopic(uri, batch_limit)
    servers, _, name = uri.removeprefix(KAFKA_SCHEME).partition("/")
    return KafkaTopic(servers, name or DEFAULT_TOPIC, batch_limit)
