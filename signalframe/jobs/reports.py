"""Dashboard refresh and health check jobs. Neither modifies the three core tables."""

from dataclasses import dataclass, fields
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from signalframe.functions.time import HOUR, timestamp_literal
from signalframe.lineage import checkpoint
from signalframe.operators import dashboard
from signalframe.operators.health import (
    DETECTION_ACTIVITY_LOOKBACK,
    FRESHNESS_THRESHOLD,
    build_health_report,
    count_table_rows,
)
from signalframe.schemas import ANOMALIES, CORE_TABLES, METRICS
from signalframe.session import run_concurrently
from signalframe.side_tables import HEALTH_REPORTS
from signalframe.sources.store import Store

DEFAULT_RANGE_HOURS = 3


@dataclass(frozen=True)
class Dashboard:
    """DataFrames for the three dashboard panels, each sorted newest first."""

    metrics: DataFrame
    anomalies: DataFrame
    incidents: DataFrame

    def headline(self) -> DataFrame:
        return dashboard.headline(self.metrics, self.anomalies, self.incidents)

    def views(self) -> dict[str, DataFrame]:
        """Build the dashboard views from the panels. The listing and cards preserve sort order."""
        card_columns = ["created_at", "service", "severity"]
        return {
            "series": dashboard.build_metric_series(self.metrics, ["id"]),
            "timeline": dashboard.build_anomaly_timeline(self.anomalies),
            "listing": dashboard.build_anomaly_listing(self.anomalies, ["detected_at"]),
            "cards": dashboard.build_incident_cards(self.incidents, card_columns),
        }

    def deliver(self, output_dir: str) -> DataFrame:
        """Write the panels and the headline to new subdirectories of ``output_dir``.

        Returns the headline, read back from storage.
        """
        panels = {panel.name: getattr(self, panel.name) for panel in fields(self)}
        return _write_reports({**panels, "headline": self.headline()}, output_dir)[
            "headline"
        ]

    def deliver_views(self, output_dir: str) -> dict[str, DataFrame]:
        """Write the ``views`` to new subdirectories of ``output_dir`` and read them back."""
        return _write_reports(self.views(), output_dir)


def _write_reports(
    reports: dict[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    def write_report(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{output_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")

    spark = next(iter(reports.values())).sparkSession
    return dict(
        zip(
            reports,
            run_concurrently(
                spark, [partial(write_report, *item) for item in reports.items()]
            ),
        )
    )


def refresh_dashboard(
    store: Store, as_of: datetime, hours: int = DEFAULT_RANGE_HOURS
) -> Dashboard:
    """Build the dashboard for the time range starting ``hours`` before ``as_of``."""
    if hours not in dashboard.RANGE_HOURS:
        raise ValueError(f"hours must be one of {dashboard.RANGE_HOURS}")
    lookback = hours * HOUR
    start = as_of - lookback
    anomalies_df = store.anomalies.read(start, by="detected_at")
    summaries_df = store.summaries.read(start)
    return Dashboard(
        metrics=dashboard.get_recent_metrics(
            store.metrics.read(start), as_of, lookback
        ),
        anomalies=dashboard.get_recent_anomalies(anomalies_df, as_of, lookback),
        # Read all anomalies, since a recent summary can reference an anomaly of any age.
        incidents=dashboard.incident_feed(
            summaries_df, store.anomalies.read(), as_of, lookback
        ),
    )


def monitor_health(store: Store, as_of: datetime) -> DataFrame:
    """Upsert a health report into ``health_reports`` for downstream tasks and return it.

    Stale metrics and an inactive detector are reported without raising an exception.
    """
    counts_df = checkpoint(
        count_table_rows(*(store.table(spec).read_unlocked() for spec in CORE_TABLES))
    )
    reports_table = store.table(HEALTH_REPORTS)
    with store.locked(METRICS, ANOMALIES):
        metrics_df = store.metrics.read(as_of - FRESHNESS_THRESHOLD)
        anomalies_df = store.anomalies.read(
            as_of - DETECTION_ACTIVITY_LOOKBACK, by="detected_at"
        )
        report_df = build_health_report(metrics_df, anomalies_df, counts_df, as_of)
        staged_batch = reports_table.stage(
            report_df.withColumn("checked_at", timestamp_literal(as_of))
        )
    reports_table.upsert(staged_batch)
    return (
        reports_table.read(since=as_of)
        .filter(col("checked_at") == timestamp_literal(as_of))
        .drop("checked_at")
    )
