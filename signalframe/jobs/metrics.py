"""Jobs that write per-minute metrics to the store."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from signalframe.functions.time import timestamp_literal
from signalframe.lineage import checkpoint
from signalframe.operators.metrics import (
    is_storable,
    get_latest_revisions,
    aggregate_minute_metrics,
)
from signalframe.schemas import MEASURES, WINDOW_KEY
from signalframe.session import run_concurrently
from signalframe.side_tables import REJECTED_UPDATES
from signalframe.sources.store import Store
from signalframe.sources.tables import StagedBatch


def upsert_metrics(
    store: Store, metrics: DataFrame | StagedBatch, as_of: datetime
) -> StagedBatch:
    """Upsert metrics by window, overwriting the stored measures rather than incrementing them.

    Existing windows keep their id, end time and creation time. New windows get ``as_of`` as their
    creation time. Returns the written rows.
    """
    df, slots = store.metrics.stage(metrics)
    df = (
        df.filter(is_storable())
        .drop("id")
        .withColumn("created_at", timestamp_literal(as_of))
    )
    return store.metrics.upsert(StagedBatch(df, slots), replace=list(MEASURES))


def merge_updates(store: Store, updates_df: DataFrame, as_of: datetime) -> None:
    """Upsert each window's latest valid revision and append invalid ones to ``rejected_updates``."""
    rejected_table = store.table(REJECTED_UPDATES)
    run_concurrently(
        store.spark,
        [
            lambda: upsert_metrics(
                store, get_latest_revisions(updates_df.filter(is_storable())), as_of
            ),
            lambda: rejected_table.append_missing(
                updates_df.filter(~is_storable()).distinct()
            ),
        ],
    )


def backfill_metrics(store: Store, events_df: DataFrame, as_of: datetime) -> DataFrame:
    """Recompute per-minute metrics from archived events and upsert them.

    Returns the backfilled table, with ``origin`` marking each row as inserted, replaced or kept.
    """
    recomputed_df = checkpoint(
        aggregate_minute_metrics(events_df).filter(is_storable())
    )
    last_id = store.metrics.last_id()
    upsert_metrics(store, recomputed_df, as_of)
    upserted_keys_df = recomputed_df.select(
        *WINDOW_KEY, lit("replaced").alias("origin")
    )
    origin = coalesce(when(col("id") > last_id, "inserted"), "origin", lit("kept"))
    return (
        store.metrics.read()
        .join(upserted_keys_df, list(WINDOW_KEY), "left")
        .withColumn("origin", origin)
    )
