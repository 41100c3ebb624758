"""Plans that analyse the service call graph."""

from pyspark.sql import DataFrame, SparkSession

from signalframe.operators import dependencies
from signalframe.sources.snapshot import Snapshot


def service_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each service's traffic, error rate and latency with those of its callees."""
    snapshot = Snapshot(spark, data_dir)
    return dependencies.compute_service_correlation(snapshot.metrics, snapshot.calls)


def blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the services that depend on each service, directly or transitively."""
    return dependencies.compute_blast_radius(Snapshot(spark, data_dir).calls)


def root_cause_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the deepest anomalous dependency for each anomalous service and minute."""
    snapshot = Snapshot(spark, data_dir)
    return dependencies.find_root_cause_candidates(snapshot.anomalies, snapshot.calls)


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster anomalies into incidents by proximity in time and in the call graph."""
    snapshot = Snapshot(spark, data_dir)
    return dependencies.cluster_anomalies(snapshot.anomalies, snapshot.calls)
