"""Plans that use manually confirmed fault episodes."""

from pyspark.sql import DataFrame, SparkSession

from signalframe.operators import drills, evaluation
from signalframe.sources.snapshot import Snapshot


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true positives, false positives and false negatives for both rules, per service."""
    snapshot = Snapshot(spark, data_dir)
    return evaluation.compute_rule_accuracy(
        snapshot.metrics, snapshot.slas, snapshot.episodes
    )


def detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each fault was detected and compare its delay with the one-minute target."""
    snapshot = Snapshot(spark, data_dir)
    return evaluation.compute_detection_delay(snapshot.episodes, snapshot.anomalies)


def fault_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count, errors and latency of the archived requests affected by each fault."""
    snapshot = Snapshot(spark, data_dir)
    return evaluation.compute_fault_impact(snapshot.events, snapshot.episodes)


def inject_faults(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Inject every fault episode into the archived requests at full intensity."""
    snapshot = Snapshot(spark, data_dir)
    return drills.inject_faults(snapshot.events, snapshot.episodes, seed)


def fault_drill(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Evaluate detection of faults injected at full intensity, per service and rule."""
    snapshot = Snapshot(spark, data_dir)
    return drills.run_fault_drill(
        snapshot.events, snapshot.episodes, snapshot.slas, seed=seed
    )
