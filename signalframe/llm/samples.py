"""Deterministic, size-limited sampling for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from signalframe.llm.documents import doc_id


def sample_by_hash(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the lowest hash of ``column``, regardless of partitioning."""
    return df.orderBy(xxhash64(column), column).limit(limit)


def sample_labelled_ids(
    labels_df: DataFrame, label_column: str, label: int, limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct ``doc_id`` values with the given ``label``.

    Rows with a null id or label are ignored. If an id has multiple labels, the maximum is used.
    """
    deduplicated_df = labels_df.groupBy(doc_id()).agg(
        F.max(col(label_column).cast("int")).alias("label")
    )
    return sample_by_hash(
        deduplicated_df.dropna().filter(col("label") == label), "doc_id", limit
    )
