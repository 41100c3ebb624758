"""Analysis of metrics and anomalies over the service call graph."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    covar_pop,
    explode,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from signalframe.functions.time import MINUTE, shift_time
from signalframe.lineage import checkpoint
from signalframe.operators.graph import connected_components, compute_reachability
from signalframe.operators.joins import broadcast_if_small, join_on_skewed_key
from signalframe.operators.timeline import with_daily_runs
from signalframe.schemas import WINDOW_KEY

MIN_SHARED_MINUTES = 30

_CORRELATION_COLUMNS = {
    "traffic_corr": "request_count",
    "error_corr": "error_rate",
    "latency_corr": "avg_latency_ms",
}


def get_distinct_call_pairs(calls: DataFrame) -> DataFrame:
    """Return distinct caller-callee pairs, excluding self-calls and null callees."""
    return (
        calls.filter(col("caller") != col("callee"))
        .select("caller", "callee")
        .distinct()
    )


def compute_service_correlation(
    metrics: DataFrame, calls: DataFrame, min_minutes: int = MIN_SHARED_MINUTES
) -> DataFrame:
    """Compute Pearson correlations of traffic, errors and latency for each caller-callee pair.

    Only minutes present for both services count. A correlation is null if either side is constant.
    """

    def select_role_metrics(role: str) -> DataFrame:
        metric_cols = [
            col(name).alias(f"{role}_{name}") for name in _CORRELATION_COLUMNS.values()
        ]
        return metrics.select(col("service").alias(role), "window_start", *metric_cols)

    def correlation(name: str) -> Column:
        left = col(f"caller_{name}")
        right = col(f"callee_{name}")
        both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
        stddev_product = stddev_pop(left) * stddev_pop(right)
        return when(both_vary, try_divide(covar_pop(left, right), stddev_product))

    return (
        join_on_skewed_key(
            select_role_metrics("caller"),
            get_distinct_call_pairs(calls),
            ["caller"],
            spread_by="window_start",
        )
        .join(select_role_metrics("callee"), ["callee", "window_start"])
        .groupBy("caller", "callee")
        .agg(
            count("*").alias("shared_minutes"),
            *[
                correlation(metric_col).alias(name)
                for name, metric_col in _CORRELATION_COLUMNS.items()
            ],
        )
        .filter(col("shared_minutes") >= min_minutes)
    )


def compute_blast_radius(calls: DataFrame) -> DataFrame:
    """Compute each service's direct and transitive caller counts and maximum hop distance."""
    nodes = calls.select(explode(array("caller", "callee")).alias("node")).dropna()
    upstream_edges = get_distinct_call_pairs(calls).withColumnsRenamed(
        {"callee": "source", "caller": "target"}
    )
    direct_counts = upstream_edges.groupBy(col("source").alias("node")).count()
    return (
        compute_reachability(nodes.distinct(), upstream_edges)
        .join(direct_counts, "node", "left")
        .select(
            col("node").alias("service"),
            zeroifnull("count").alias("direct_count"),
            col("reached_count").alias("total_count"),
            col("hops").alias("max_hops"),
        )
    )


def find_root_cause_candidates(anomalies: DataFrame, calls: DataFrame) -> DataFrame:
    """Traverse each anomalous service's calls through services anomalous in the same minute.

    The farthest reachable one is the likeliest root cause, as faults propagate from callee to caller.
    """
    anomalous_nodes = anomalies.select(
        "window_start", col("service").alias("node")
    ).distinct()
    downstream_edges = get_distinct_call_pairs(calls).withColumnsRenamed(
        {"caller": "source", "callee": "target"}
    )
    anomalous_edges = join_on_skewed_key(
        anomalous_nodes.withColumnRenamed("node", "source"),
        downstream_edges,
        ["source"],
        "window_start",
    ).join(
        anomalous_nodes.withColumnRenamed("node", "target"),
        ["window_start", "target"],
        "left_semi",
    )
    return compute_reachability(
        anomalous_nodes, anomalous_edges, scope=["window_start"]
    ).select(
        "window_start",
        col("node").alias("service"),
        col("farthest").alias("root_service"),
        "hops",
        "reached_count",
    )


def cluster_anomalies(anomalies: DataFrame, calls: DataFrame) -> DataFrame:
    """Group anomalies into incidents, each identified by its smallest anomaly id.

    Anomalies are connected if they are at most a minute apart and belong to the same service or to
    a caller-callee pair. Each service's runs of consecutive minutes are first collapsed into single
    nodes, which gives a much smaller graph with no edges between individual anomalies.
    """
    anomaly_minutes = anomalies.groupBy(*WINDOW_KEY).agg(
        F.max("window_end").alias("window_end"),
        F.min("id").alias("first_id"),
        count("*").alias("anomalies"),
    )
    run_id = F.min("first_id").over(Window.partitionBy("service", "run_start"))
    anomaly_minutes = checkpoint(
        with_daily_runs(anomaly_minutes, ["service"]).withColumn("node", run_id)
    )
    labelled = checkpoint(
        anomaly_minutes.join(
            connected_components(_find_linked_runs(anomaly_minutes, calls)),
            "node",
            "left",
        ).withColumn("component", coalesce("component", "node"))
    )
    incidents = labelled.groupBy("component").agg(
        F.min("first_id").alias("incident_id"),
        F.sum("anomalies").alias("anomaly_count"),
        count_distinct("service").alias("service_count"),
        F.min("window_start").alias("incident_start"),
        F.max("window_end").alias("incident_end"),
    )
    members = anomalies.join(
        broadcast_if_small(labelled.select(*WINDOW_KEY, "component")), list(WINDOW_KEY)
    ).select(col("id").alias("anomaly_id"), "component")
    return join_on_skewed_key(members, incidents, ["component"], "anomaly_id").drop(
        "component"
    )


def _find_linked_runs(anomaly_minutes: DataFrame, calls: DataFrame) -> DataFrame:
    """Return edges between runs at most a minute apart, in one service or a caller-callee pair."""
    sources = anomaly_minutes.select("node", "window_start", "service").toDF(
        "source", "window_start", "caller"
    )
    with_callees = join_on_skewed_key(
        sources, get_distinct_call_pairs(calls), ["caller"], spread_by="window_start"
    )
    adjacent_minutes = array(
        *[shift_time("window_start", offset * MINUTE) for offset in (-1, 0, 1)]
    )
    return (
        with_callees.unionByName(sources.withColumn("callee", col("caller")))
        .select(
            "source",
            col("callee").alias("service"),
            explode(adjacent_minutes).alias("window_start"),
        )
        .join(
            anomaly_minutes.select(*WINDOW_KEY, col("node").alias("target")),
            list(WINDOW_KEY),
        )
        .select("source", "target")
    )
