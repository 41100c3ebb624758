"""Compare each plan that can be expressed in SQL against its reference query run in DuckDB."""

import pytest

from signalframe.plans import (
    dashboard,
    dashboard_sql,
    dependencies,
    dependencies_sql,
    detection,
    detection_sql,
    faults,
    faults_sql,
    messages,
    messages_sql,
    metrics,
    metrics_sql,
    narration,
    narration_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)
from tests.comparing import assert_same_rows, run_sql

REFERENCE_SQL = {
    messages.parse_events: messages_sql.PARSED_EVENTS,
    messages.quarantine_messages: messages_sql.QUARANTINED_MESSAGES,
    messages.lateness_profile: messages_sql.LATENESS_PROFILE,
    messages.topic_lag: messages_sql.TOPIC_LAG,
    metrics.minute_metrics: metrics_sql.MINUTE_METRICS,
    metrics.upsert_metrics: metrics_sql.UPSERTED_METRICS,
    metrics.backfill_metrics: metrics_sql.BACKFILLED_METRICS,
    metrics.reconcile_metrics: metrics_sql.RECONCILED_METRICS,
    metrics.hourly_metrics: metrics_sql.HOURLY_METRICS,
    metrics.top_failing_endpoints: metrics_sql.TOP_FAILING_ENDPOINTS,
    detection.service_baselines: detection_sql.SERVICE_BASELINES,
    detection.rolling_baselines: detection_sql.ROLLING_BASELINES,
    detection.clean_baselines: detection_sql.CLEAN_BASELINES,
    detection.anomalies_from_events: detection_sql.ANOMALIES_FROM_EVENTS,
    detection.detect_anomalies_job: detection_sql.DETECTED_ANOMALIES,
    detection.backfill_anomalies: detection_sql.BACKFILLED_ANOMALIES,
    detection.replay_detector_passes: detection_sql.REPLAYED_DETECTOR_PASSES,
    detection.threshold_sweep: detection_sql.THRESHOLD_SWEEP,
    detection.sla_compliance: detection_sql.SLA_COMPLIANCE,
    detection.describe_findings: detection_sql.FINDING_DESCRIPTIONS,
    detection.recheck_anomalies: detection_sql.RECHECKED_ANOMALIES,
    detection.resolve_recovered_anomalies: detection_sql.RESOLVED_ANOMALIES,
    detection.merge_anomaly_runs: detection_sql.ANOMALY_RUNS,
    faults.rule_accuracy: faults_sql.RULE_ACCURACY,
    faults.detection_delay: faults_sql.DETECTION_DELAY,
    faults.fault_impact: faults_sql.FAULT_IMPACT,
    dependencies.service_correlation: dependencies_sql.SERVICE_CORRELATION,
    dependencies.blast_radius: dependencies_sql.BLAST_RADIUS,
    dependencies.root_cause_candidates: dependencies_sql.ROOT_CAUSE_CANDIDATES,
    dependencies.incident_clusters: dependencies_sql.INCIDENT_CLUSTERS,
    narration.pending_anomalies: narration_sql.PENDING_ANOMALIES,
    narration.anomaly_context: narration_sql.ANOMALY_CONTEXT,
    narration.split_reply_sections: narration_sql.REPLY_SECTIONS,
    narration.narrate_incidents_job: narration_sql.NARRATED_INCIDENTS,
    narration.narrate_backlog: narration_sql.NARRATED_BACKLOG,
    narration.narration_coverage: narration_sql.NARRATION_COVERAGE,
    narration.model_call_health: narration_sql.MODEL_CALL_HEALTH,
    dashboard.dashboard_refresh_job: dashboard_sql.DASHBOARD_HEADLINE,
    dashboard.dashboard_views_job: dashboard_sql.DASHBOARD_VIEW_ROWS,
    dashboard.overview_by_range: dashboard_sql.OVERVIEW_BY_RANGE,
    dashboard.recent_metrics: dashboard_sql.RECENT_METRICS,
    dashboard.recent_anomalies: dashboard_sql.RECENT_ANOMALIES,
    dashboard.incident_feed: dashboard_sql.INCIDENT_FEED,
    dashboard.metric_series: dashboard_sql.METRIC_SERIES,
    dashboard.anomaly_timeline: dashboard_sql.ANOMALY_TIMELINE,
    dashboard.anomaly_listing: dashboard_sql.ANOMALY_LISTING,
    dashboard.incident_cards: dashboard_sql.INCIDENT_CARDS,
    dashboard.error_rate_by_service: dashboard_sql.ERROR_RATE_BY_SERVICE,
    dashboard.latest_metrics: dashboard_sql.LATEST_METRICS,
    dashboard.latest_anomalies: dashboard_sql.LATEST_ANOMALIES,
    upkeep.init_store_job: upkeep_sql.STORE_INVENTORY,
    upkeep.health_monitor_job: upkeep_sql.HEALTH_REPORT,
    upkeep.active_services: upkeep_sql.ACTIVE_SERVICES,
    upkeep.service_freshness: upkeep_sql.SERVICE_FRESHNESS,
    upkeep.quality_report: upkeep_sql.QUALITY_REPORT,
    upkeep.constraint_audit: upkeep_sql.CONSTRAINT_AUDIT,
    upkeep.maintenance_job: upkeep_sql.MAINTENANCE_REPORT,
    upkeep.expire_metrics: upkeep_sql.RETAINED_METRICS,
    upkeep.expire_incidents: upkeep_sql.RETAINED_INCIDENTS,
    streams.stream_metrics_job: streams_sql.INGESTED_METRICS,
    streams.stream_metrics_restart: streams_sql.METRICS_AFTER_RESTART,
    streams.stream_late_events: streams_sql.WINDOW_REVISIONS,
    streams.stream_dedup_metrics: streams_sql.DISTINCT_REQUEST_METRICS,
    streams.stream_detection: streams_sql.STREAMED_FINDINGS,
    streams.stream_first_findings: streams_sql.FIRST_FINDINGS,
    streams.stream_narration: streams_sql.NARRATION_OUTCOMES,
    streams.timed_narration_job: streams_sql.TIMED_NARRATIONS,
    streams.stream_silence_alerts: streams_sql.SILENCE_ALERTS,
    streams.stream_incident_feed: streams_sql.PAIRED_INCIDENTS,
    streams.stream_alert_notifications: streams_sql.NOTIFICATIONS,
}
ORDERED_QUERIES = {
    dashboard.recent_metrics,
    dashboard.recent_anomalies,
    dashboard.incident_feed,
    dashboard.latest_metrics,
    dashboard.latest_anomalies,
}


@pytest.mark.parametrize("snapshot", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("plan", REFERENCE_SQL, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(spark, request, plan, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    expected = run_sql(REFERENCE_SQL[plan], data_dir)
    assert_same_rows(plan(spark, data_dir), expected, ordered=plan in ORDERED_QUERIES)
