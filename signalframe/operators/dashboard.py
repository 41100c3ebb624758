"""Dashboard datasets: panels, chart series, display text and summary KPIs."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from signalframe.functions.messages import to_json_object
from signalframe.functions.text import (
    format_count,
    format_percent,
    concat_text,
    map_lookup,
)
from signalframe.functions.time import DAY, HOUR, format_time, is_recent
from signalframe.operators.joins import combine_single_rows, union_all
from signalframe.operators.narration import newest_first
from signalframe.schemas import SUMMARIES
from signalframe.session import create_literal_df

RANGE_HOURS = (1, 3, 6, 12, 24)
CHARTED_SERIES = ("request_count", "error_rate", "avg_latency_ms", "p95_latency_ms")

# Display styles per severity: point size and colour, table row colour, and card marker.
POINT_SIZES = {"low": 10, "medium": 20, "high": 30, "critical": 40}
POINT_COLORS = {"low": "blue", "medium": "yellow", "high": "orange", "critical": "red"}
ROW_COLORS = {"medium": "#ffffcc", "high": "#ffe6cc", "critical": "#ffcccc"}
CARD_MARKERS = {"low": "🟢", "medium": "🟡", "high": "🟠", "critical": "🔴"}
UNKNOWN_MARKER = "⚪"


def get_recent_metrics(
    metrics: DataFrame, as_of: datetime, lookback: timedelta = HOUR
) -> DataFrame:
    """Return the metric rows within the lookback period, newest first."""
    recent = metrics.filter(is_recent("window_start", as_of, lookback))
    projected = recent.drop("p50_latency_ms", "created_at")
    return projected.orderBy(desc("window_start"), "service")


def get_recent_anomalies(
    anomalies: DataFrame, as_of: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Return the anomalies detected within the lookback period, newest first."""
    recent = anomalies.filter(is_recent("detected_at", as_of, lookback))
    return recent.drop("resolved_at").orderBy(*newest_first())


def incident_feed(
    summaries: DataFrame,
    anomalies: DataFrame,
    as_of: datetime,
    lookback: timedelta = DAY,
) -> DataFrame:
    """Return recently created summaries with their anomaly's severity and type, newest first."""
    recent = summaries.filter(is_recent("created_at", as_of, lookback))
    return incidents(recent, anomalies).orderBy(desc("created_at"), desc("id"))


def incidents(summaries: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Inner join summaries to their anomalies to add the severity and anomaly type."""
    anomaly_attrs = anomalies.select(
        col("id").alias("anomaly_id"), "severity", "anomaly_type"
    )
    summary_cols = [name for name in SUMMARIES.columns if name != "anomaly_id"]
    return summaries.join(anomaly_attrs, "anomaly_id").select(
        *summary_cols, "severity", "anomaly_type"
    )


def build_metric_series(
    metrics: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each metric row into one row per series. Nulls are kept so charts show gaps."""
    id_cols = [*extra_cols, "service", "window_start"]
    return metrics.unpivot(id_cols, CHARTED_SERIES, "series", "series_value")


def build_anomaly_timeline(anomalies: DataFrame) -> DataFrame:
    """Build one chart point per anomaly, sized and coloured by severity."""
    return anomalies.select(
        "id",
        "detected_at",
        "service",
        "anomaly_type",
        "severity",
        "description",
        map_lookup("severity", POINT_SIZES).alias("severity_size"),
        map_lookup("severity", POINT_COLORS).alias("color"),
    )


def build_anomaly_listing(
    anomalies: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Format anomalies as table rows with a readable timestamp and a severity colour."""
    return anomalies.select(
        "id",
        format_time("detected_at").alias("detected_text"),
        "service",
        "anomaly_type",
        "severity",
        "description",
        "resolved",
        map_lookup("severity", ROW_COLORS).alias("highlight"),
        *extra_cols,
    )


def build_incident_cards(feed: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Format the output of ``incidents`` or ``incident_feed`` as display cards."""
    marker = map_lookup("severity", CARD_MARKERS, UNKNOWN_MARKER)
    subject = concat_text(col("service"), " - ", col("anomaly_type"))
    title = concat_text(
        marker, " ", subject, " (", format_time("created_at", "minute"), ")"
    )
    window_text = concat_text(
        format_time("time_window_start"), " to ", format_time("time_window_end")
    )
    return feed.select(
        "id",
        title.alias("title"),
        window_text.alias("window_text"),
        upper("severity").alias("severity_text"),
        "summary",
        "possible_causes",
        "affected_metrics",
        "llm_model",
        *extra_cols,
    )


def union_dashboard_views(views: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four views into a common schema, with one row per displayed element."""

    def project_view(
        view_key: str, view_name: Column | None = None, **column_mapping: str
    ) -> DataFrame:
        columns = [
            col(source).alias(target) for target, source in column_mapping.items()
        ]
        view_name = lit(view_key) if view_name is None else view_name
        return views[view_key].select(
            view_name.alias("view_name"), "id", "service", *columns
        )

    anomaly_mapping = {
        "shown_at": "detected_at",
        "severity": "severity",
        "body": "description",
    }
    projected_views = [
        project_view(
            "series", col("series"), shown_at="window_start", amount="series_value"
        ),
        project_view(
            "timeline",
            **anomaly_mapping,
            amount="severity_size",
            color="color",
            label="anomaly_type",
        ),
        project_view(
            "listing", **anomaly_mapping, color="highlight", label="detected_text"
        ),
        project_view(
            "cards",
            shown_at="created_at",
            severity="severity",
            label="title",
            body="summary",
        ),
    ]
    return union_all(projected_views).select(
        "view_name",
        "id",
        "shown_at",
        "service",
        "severity",
        "amount",
        "color",
        "label",
        "body",
    )


def headline(metrics: DataFrame, anomalies: DataFrame, feed: DataFrame) -> DataFrame:
    """Aggregate the three panels' data into one row of KPIs, each 0 if its input is empty."""
    traffic_totals = metrics.agg(
        zeroifnull(F.sum("request_count")).alias("total_requests"),
        zeroifnull(avg("error_rate")).alias("avg_error_rate"),
    )
    anomaly_counts = anomalies.agg(
        count("*").alias("anomalies_detected"),
        count_if(~col("resolved")).alias("active_anomalies"),
    )
    formatted_cols = {
        "total_requests_text": format_count(col("total_requests")),
        "avg_error_rate_text": format_percent(col("avg_error_rate")),
    }
    incident_counts = feed.agg(count("*").alias("incident_count"))
    return combine_single_rows(
        traffic_totals, anomaly_counts, incident_counts
    ).withColumns(formatted_cols)


def compute_overview_by_range(
    metrics: DataFrame,
    anomalies: DataFrame,
    as_of: datetime,
    range_hours: Sequence[int] = RANGE_HOURS,
) -> DataFrame:
    """Compute the summary KPIs for several nested time ranges with one scan of each table.

    Each row is pre-aggregated into the narrowest range containing it, then rolled up to wider ones.
    """

    def group_by_narrowest_range(df: DataFrame, time_col: str) -> GroupedData:
        range_cases = [
            when(is_recent(time_col, as_of, hours * HOUR), hours)
            for hours in sorted(range_hours)
        ]
        recent = df.filter(is_recent(time_col, as_of, max(range_hours) * HOUR))
        return recent.groupBy(coalesce(*range_cases).alias("narrowest"))

    traffic_totals = group_by_narrowest_range(metrics, "window_start").agg(
        F.sum("request_count").alias("requests"),
        F.sum("error_rate").alias("rates"),
        count("error_rate").alias("minutes"),
    )
    anomaly_counts = group_by_narrowest_range(anomalies, "detected_at").agg(
        count("*").alias("detected"), count_if(~col("resolved")).alias("active")
    )
    placeholder = create_literal_df(
        metrics.sparkSession, [{"narrowest": min(range_hours)}], "narrowest int"
    )
    return (
        union_all([traffic_totals, anomaly_counts, placeholder])
        .withColumn("range_hours", explode(lit(list(range_hours))))
        .filter(col("range_hours") >= col("narrowest"))
        .groupBy("range_hours")
        .agg(
            F.sum("requests").alias("total_requests"),
            try_divide(F.sum("rates"), F.sum("minutes")).alias("avg_error_rate"),
            F.sum("detected").alias("anomalies_detected"),
            F.sum("active").alias("active_anomalies"),
        )
        .fillna(0)
    )


def compute_error_rate_by_service(metrics: DataFrame) -> DataFrame:
    """Compute the mean error rate per service, weighting every minute equally."""
    return metrics.groupBy("service").agg(avg("error_rate").alias("avg_error_rate"))


def get_latest_metrics(metrics: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest metric rows, breaking ties by service."""
    projected = metrics.select("window_start", "service", "request_count", "error_rate")
    return projected.orderBy(desc("window_start"), "service").limit(limit)


def get_latest_anomalies(anomalies: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most recently detected anomalies."""
    projected = anomalies.select(
        "id", "detected_at", "service", "anomaly_type", "severity"
    )
    return projected.orderBy(*newest_first()).limit(limit)


def build_table_preview(tables: Mapping[str, DataFrame], limit: int = 5) -> DataFrame:
    """Return up to ``limit`` arbitrary rows per table, encoded as JSON to share one schema."""
    samples = [
        df.limit(limit).select(
            lit(name).alias("table_name"),
            "id",
            to_json_object(*df.columns).alias("row_json"),
        )
        for name, df in tables.items()
    ]
    return union_all(samples)
