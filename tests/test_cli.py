import shlex

import pytest

from signalframe import cli
from signalframe.functions.time import SECOND
from signalframe.schemas import LATENCY_SPIKE
from signalframe.sources.store import Store
from signalframe.streaming.live import Cadence
from tests.rows import at, make_episode, values, write_snapshot

AS_OF_ARG = "--as-of 2025-03-10T01:00"


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        cli.main(shlex.split(command), spark)
        return capsys.readouterr().out

    return run_command


def test_injected_fault_end_to_end_from_topic_to_dashboard(spark, run, tmp_path):
    write_snapshot(
        tmp_path, {"fault_episodes": [make_episode(1, 56, 58, "search", LATENCY_SPIKE)]}
    )
    store_arg = f"--store {tmp_path}/store"
    topic_arg = f"--topic {tmp_path}/topic"
    run(f"init {store_arg}")
    run(
        f"publish {topic_arg} {AS_OF_ARG} --generate 6000 --faults {tmp_path}/fault_episodes.parquet"
    )
    run(
        f"ingest {store_arg} {topic_arg} --checkpoint {tmp_path}/checkpoint --once --batch-limit 99"
    )
    assert "Avg latency" in run(f"detect {store_arg} {AS_OF_ARG} --error-multiplier 10")
    assert "A limit was broken" in run(f"narrate {store_arg} {AS_OF_ARG} --template")
    run(f"resolve {store_arg}")
    assert "6,000" in run(
        f"dashboard {store_arg} {AS_OF_ARG} --hours 1 --out {tmp_path}/dashboard"
    )
    assert "[checkout, payments, search]" in run(f"health {store_arg} {AS_OF_ARG}")
    assert "template" in run(
        f"sql {store_arg} 'SELECT llm_model FROM incident_summaries'"
    )

    anomalies = Store.open(spark, f"{tmp_path}/store").anomalies
    resolutions = values(anomalies.read(), "window_start", "resolved_at")
    assert resolutions == [(at(56), at(59)), (at(57), at(59))]
    run(f"back-up {store_arg} --backup {tmp_path}/backup")
    run(f"maintain {store_arg} --as-of 2025-03-13 --retention-days 2")
    assert anomalies.read().isEmpty()
    assert "lost_count" in run(f"compare {store_arg} --backup {tmp_path}/backup")
    run(f"restore {store_arg} --backup {tmp_path}/backup")
    assert values(anomalies.read(), "window_start", "resolved_at") == resolutions
    assert spark.read.parquet(f"{tmp_path}/dashboard/cards").count() == 2


def test_live_command_accepts_trigger_intervals_and_batch_limit(
    run, store, tmp_path, monkeypatch
):
    calls = []
    monkeypatch.setattr(
        cli, "start_live_services", lambda *args, **_: calls.append(args) or []
    )
    path_args = f"--store {store.location} --topic {tmp_path}/topic --checkpoint {tmp_path}/checkpoint"
    run(
        f"live {path_args} --template --detection-every 7.5 --retry-every 20 --batch-limit 3"
    )
    assert calls[0][-1] == Cadence(detection=7.5 * SECOND, retry=20 * SECOND)


def test_loads_backfills_and_summarizes_snapshot(spark, run, tmp_path, awkward_dir):
    store_arg = f"--store {tmp_path}/store"
    assert "service_metrics" in run(
        f"init {store_arg} --snapshot {awkward_dir} --period-minutes 1440"
    )
    run(f"merge-updates {store_arg} --updates {awkward_dir}/metric_updates.parquet")
    backfill_output = run(
        f"backfill-metrics {store_arg} --events {awkward_dir}/request_events.parquet"
    )
    assert "inserted" in backfill_output
    run(f"backfill-anomalies {store_arg} --slas {awkward_dir}/service_slas.parquet")
    run(f"narrate-backlog {store_arg} --template")
    unsummarized_query = "SELECT a.id FROM anomalies a ANTI JOIN incident_summaries s ON anomaly_id = a.id"
    assert Store.open(spark, f"{tmp_path}/store").sql(unsummarized_query).isEmpty()


def test_run_command_executes_full_pipeline(run, tmp_path):
    store_arg = f"--store {tmp_path}/store"
    topic_arg = f"--topic {tmp_path}/topic"
    run(f"publish {topic_arg} {AS_OF_ARG} --generate 600")
    assert "latency_spike" in run(
        f"run {store_arg} {topic_arg} --template --latency-multiplier 0.1"
    )


def test_plan_command_runs_plan_by_name(spark, run, tmp_path, awkward_dir):
    output_dir = f"{tmp_path}/out"
    run(
        f"plan upkeep.active_services --snapshot {awkward_dir} --as-of 2025-03-10T05 --out {output_dir}"
    )
    assert values(spark.read.parquet(output_dir), "service") == ["early"]


def test_ingest_command_fails_when_store_is_missing(run, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        run(
            f"ingest --store {tmp_path}/none --topic {tmp_path}/topic --checkpoint {tmp_path}/c"
        )
    assert "no store at" in capsys.readouterr().err
