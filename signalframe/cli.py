"""The command line: one subcommand per job, for a scheduler or a person to run."""

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from signalframe.functions.time import DAY, EPOCH, MINUTE, SECOND, since_epoch, utc_now
from signalframe.jobs import (
    backup,
    detection,
    events,
    maintenance,
    metrics,
    narration,
    reports,
)
from signalframe.jobs.end_to_end import events_to_incidents
from signalframe.operators.dashboard import RANGE_HOURS
from signalframe.operators.drills import generate_synthetic_events, with_faults
from signalframe.operators.rules import build_default_slas
from signalframe.schemas import CORE_TABLES, EPISODES, EVENTS, SLAS, UPDATES, TableSpec
from signalframe.session import build_session
from signalframe.settings import (
    BACKLOG_POLICY,
    DEFAULT_RULES,
    LIVE_POLICY,
    MAX_CLOCK_LEAD,
    RETENTION,
    CallPolicy,
    Rules,
)
from signalframe.sources.models import LanguageModel, OllamaModel, TemplateModel
from signalframe.sources.snapshot import Snapshot
from signalframe.sources.store import Store, StoreMissingError
from signalframe.sources.topics import resolve_topic
from signalframe.streaming.ingestion import INGESTION_INTERVAL, start_ingestion
from signalframe.streaming.live import (
    Cadence,
    start_alerting,
    start_maintenance,
    start_live_services,
)
from signalframe.streaming.narration import CHECK_INTERVAL, start_timed_narration
from signalframe.streaming.running import AVAILABLE_NOW, await_queries

Arguments = argparse.Namespace
CommandHandler = Callable[[SparkSession, Arguments], DataFrame | None]
OptionGroup = Callable[[argparse.ArgumentParser], None]

_THRESHOLD_OPTIONS = (
    "error_multiplier",
    "fallback_error_rate",
    "latency_multiplier",
    "default_sla_ms",
    "min_requests",
)
_PLAN_TIMESTAMP_OPTIONS = ("as_of", "stopped_at", "train_before")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one subcommand and show the start of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("signalframe").setLevel(logging.INFO)
    try:
        result = args.command(spark or build_session(args.master), args)
    except (StoreMissingError, FileExistsError, backup.BackupError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result is not None:
        result.show(args.show, truncate=100)


def init(spark: SparkSession, args: Arguments) -> DataFrame:
    """Create the store's tables if they are missing, and list what it holds."""
    snapshot = Snapshot(spark, args.snapshot)
    load = (
        {spec.name: snapshot.read(spec) for spec in CORE_TABLES}
        if args.snapshot
        else None
    )
    store = Store.create(spark, args.store, args.period_minutes * MINUTE, load)
    return maintenance.profile_tables(store)


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish archived or generated requests as JSON messages."""
    if args.events:
        requests = _read_parquet(spark, EVENTS, args.events)
    else:
        start = args.as_of - args.generate / args.per_second / 60 * MINUTE
        requests = generate_synthetic_events(
            spark, args.generate, start, args.per_second, args.seed
        )
    if args.faults:
        requests = with_faults(
            requests, _read_parquet(spark, EPISODES, args.faults), args.seed
        )
    events.publish_events(requests, resolve_topic(args.topic))


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Turn a topic's messages into stored minute metrics."""
    store = Store.open(spark, args.store)
    every = AVAILABLE_NOW if args.once else args.every
    messages = _messages(spark, args)
    await_queries(
        *start_ingestion(
            messages, store, args.checkpoint, every, max_lead=MAX_CLOCK_LEAD
        )
    )


def merge_updates(spark: SparkSession, args: Arguments) -> None:
    """Merge batches of revised minute metrics into the store."""
    store = Store.open(spark, args.store)
    metrics.merge_updates(
        store, _read_parquet(spark, UPDATES, args.updates), args.as_of
    )


def backfill_metrics(spark: SparkSession, args: Arguments) -> DataFrame:
    """Repair the stored metrics from archived requests."""
    store = Store.open(spark, args.store)
    repaired = metrics.backfill_metrics(
        store, _read_parquet(spark, EVENTS, args.events), args.as_of
    )
    return repaired.groupBy("origin").count()


def detect(spark: SparkSession, args: Arguments) -> DataFrame:
    """Judge the last five minutes and append new anomalies."""
    store = Store.open(spark, args.store)
    return detection.detect_anomalies(
        store, _load_slas(spark, args), args.as_of, _build_rules(args)
    )


def backfill_anomalies(spark: SparkSession, args: Arguments) -> DataFrame:
    """Judge all stored minutes and append the anomalies that were missed."""
    store = Store.open(spark, args.store)
    return detection.backfill_anomalies(
        store, _load_slas(spark, args), _build_rules(args)
    ).filter("is_new")


def resolve(spark: SparkSession, args: Arguments) -> DataFrame:
    """Resolve the open anomalies whose service has recovered."""
    return detection.resolve_recovered(Store.open(spark, args.store))


def narrate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Explain the five newest pending anomalies."""
    store = Store.open(spark, args.store)
    policy = _build_call_policy(args, LIVE_POLICY)
    return narration.summarize_incidents(store, _model(args), args.as_of, policy)


def narrate_timed(spark: SparkSession, args: Arguments) -> None:
    """Explain the last day's pending anomalies at every check, until stopped."""
    store = Store.open(spark, args.store)
    policy = _build_call_policy(args, LIVE_POLICY)
    await_queries(
        start_timed_narration(store, _model(args), args.checkpoint, args.every, policy)
    )


def narrate_backlog(spark: SparkSession, args: Arguments) -> DataFrame:
    """Explain every anomaly that has no summary."""
    store = Store.open(spark, args.store)
    policy = _build_call_policy(args, BACKLOG_POLICY)
    return narration.narrate_backlog(store, _model(args), args.as_of, policy)


def dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the dashboard's headline figures, and optionally write its panels and views."""
    panels = reports.refresh_dashboard(
        Store.open(spark, args.store), args.as_of, args.hours
    )
    if not args.out:
        return panels.headline()
    panels.deliver_views(args.out)
    return panels.deliver(args.out)


def health(spark: SparkSession, args: Arguments) -> DataFrame:
    """File and show a health report."""
    return reports.monitor_health(Store.open(spark, args.store), args.as_of)


def maintain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate recent metrics, apply retention and refresh statistics."""
    store = Store.open(spark, args.store)
    return maintenance.maintain(store, args.as_of, args.retention_days * DAY)


def back_up(spark: SparkSession, args: Arguments) -> None:
    """Copy the store's three tables to a new folder."""
    backup.back_up(Store.open(spark, args.store), args.backup)


def compare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the rows that were lost, altered or added since a backup."""
    return backup.diff_against_backup(
        Store.open(spark, args.store), args.backup
    ).orderBy(backup.DAY_KEY)


def restore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Make the store's three tables equal a backup again, discarding all later changes."""
    return backup.restore(Store.open(spark, args.store), args.backup).orderBy(
        backup.DAY_KEY
    )


def run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Take a topic's backlog all the way to incident summaries, creating the store if need be."""
    return events_to_incidents(
        _messages(spark, args),
        Store.create(spark, args.store),
        _load_slas(spark, args),
        _model(args),
        args.as_of,
        _build_rules(args),
        _build_call_policy(args, BACKLOG_POLICY),
    )


def live(spark: SparkSession, args: Arguments) -> None:
    """Run ingestion, detector and narrator side by side until stopped."""
    store = Store.open(spark, args.store)
    cadence = Cadence(
        *[getattr(args, f"{service.name}_every") for service in fields(Cadence)]
    )
    services = start_live_services(
        _messages(spark, args),
        store,
        _load_slas(spark, args),
        _model(args),
        args.checkpoint,
        cadence,
        rules=_build_rules(args),
        policy=_build_call_policy(args, LIVE_POLICY),
    )
    if args.alerting:
        services += start_alerting(store, args.checkpoint, cadence)
    if args.housekeeping:
        services += start_maintenance(store, args.checkpoint, cadence)
    await_queries(*services)


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL query on the store's tables."""
    return Store.open(spark, args.store).sql(args.query)


def plan(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query on a snapshot."""
    moments = {
        name: getattr(args, name)
        for name in _PLAN_TIMESTAMP_OPTIONS
        if getattr(args, name)
    }
    result = args.plan(spark, args.snapshot, **moments)
    if not args.out:
        return result
    result.write.parquet(args.out)
    return spark.read.parquet(args.out)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="signalframe", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    parser.add_argument(
        "--show", type=int, default=40, help="how many result rows to print"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: CommandHandler, *groups: OptionGroup) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        options = commands.add_parser(name, help=summary, description=summary)
        options.set_defaults(command=command)
        for add_group in groups:
            add_group(options)
        return options

    options = add(init, _store_option)
    options.add_argument(
        "--snapshot", help="folder of exported tables to load new tables from"
    )
    options.add_argument(
        "--period-minutes", type=int, default=1440, help="longest partition"
    )

    options = add(publish, _topic_option, _time_option)
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--events", help="Parquet table of requests")
    source.add_argument(
        "--generate", type=int, help="number of requests to make, up to --as-of"
    )
    options.add_argument(
        "--per-second", type=float, default=10, help="rate of generated requests"
    )
    options.add_argument("--faults", help="Parquet table of fault episodes to inject")
    options.add_argument("--seed", type=int, default=0)

    options = add(ingest, _store_option, _stream_options, _checkpoint_option)
    _add_interval_option(options, "--every", INGESTION_INTERVAL)
    options.add_argument(
        "--once", action="store_true", help="work off the backlog, then stop"
    )

    options = add(merge_updates, _store_option, _time_option)
    options.add_argument("--updates", required=True, help="Parquet table of revisions")

    options = add(backfill_metrics, _store_option, _time_option)
    options.add_argument("--events", required=True, help="Parquet table of requests")

    add(detect, _store_option, _time_option, _rule_options)
    add(backfill_anomalies, _store_option, _rule_options)
    add(resolve, _store_option)
    add(narrate, _store_option, _time_option, _model_options)
    add(narrate_backlog, _store_option, _time_option, _model_options)

    options = add(narrate_timed, _store_option, _checkpoint_option, _model_options)
    _add_interval_option(options, "--every", CHECK_INTERVAL)

    options = add(dashboard, _store_option, _time_option, _output_option)
    options.add_argument("--hours", type=int, choices=RANGE_HOURS)
    options.set_defaults(hours=reports.DEFAULT_RANGE_HOURS)

    add(health, _store_option, _time_option)

    options = add(maintain, _store_option, _time_option)
    options.add_argument("--retention-days", type=int, default=RETENTION.days)

    for command in (back_up, compare, restore):
        add(command, _store_option).add_argument(
            "--backup", required=True, help="backup folder"
        )

    add(
        run, _store_option, _stream_options, _time_option, _rule_options, _model_options
    )

    options = add(
        live,
        _store_option,
        _stream_options,
        _checkpoint_option,
        _rule_options,
        _model_options,
    )
    for service in fields(Cadence):
        _add_interval_option(options, f"--{service.name}-every", service.default)
    options.add_argument(
        "--alerting",
        action="store_true",
        help="also keep notifications, feed and silence alerts",
    )
    options.add_argument(
        "--housekeeping",
        action="store_true",
        help="also run health and seven-day upkeep",
    )

    add(sql, _store_option).add_argument("query")

    options = add(plan, _output_option)
    options.add_argument(
        "plan", type=_plan_named, help="such as detection.threshold_sweep"
    )
    options.add_argument("--snapshot", required=True, help="folder of exported tables")
    for name in _PLAN_TIMESTAMP_OPTIONS:
        options.add_argument(
            _to_flag(name), type=_moment, help="ISO-8601, for plans that take it"
        )
    return parser


def _to_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _store_option(options: argparse.ArgumentParser) -> None:
    options.add_argument("--store", required=True, help="the store's folder")


def _topic_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--topic", required=True, help="kafka://SERVERS/NAME, or a folder"
    )


def _stream_options(options: argparse.ArgumentParser) -> None:
    _topic_option(options)
    options.add_argument(
        "--batch-limit", type=int, help="most messages, or files, in one batch"
    )


def _add_interval_option(
    options: argparse.ArgumentParser, flag: str, default: timedelta
) -> None:
    def seconds(text: str) -> timedelta:
        return float(text) * SECOND

    hint = f"default {default // SECOND}"
    options.add_argument(
        flag, type=seconds, default=default, metavar="SECONDS", help=hint
    )


def _checkpoint_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--checkpoint", required=True, help="shared folder to resume from"
    )


def _output_option(options: argparse.ArgumentParser) -> None:
    options.add_argument("--out", help="new folder to write Parquet to")


def _time_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--as-of", type=_moment, default=utc_now(), help="ISO-8601; default now"
    )


def _rule_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--slas", help="Parquet table of latency limits per service")
    for name in _THRESHOLD_OPTIONS:
        default = getattr(DEFAULT_RULES, name)
        options.add_argument(
            _to_flag(name),
            type=type(default),
            default=default,
            help=f"default {default}",
        )


def _model_options(options: argparse.ArgumentParser) -> None:
    choice = options.add_mutually_exclusive_group(required=True)
    choice.add_argument("--model-url", help="address of an Ollama server")
    choice.add_argument(
        "--template", action="store_true", help="restate the facts; no model"
    )
    options.add_argument(
        "--model", default=OllamaModel.name, help="model name on that server"
    )
    options.add_argument("--concurrency", type=int, default=LIVE_POLICY.concurrency)
    options.add_argument(
        "--pause-seconds", type=float, default=LIVE_POLICY.pause_seconds
    )
    options.add_argument("--attempts", type=int, help="calls per anomaly and run")


def _moment(text: str) -> datetime:
    return EPOCH + since_epoch(datetime.fromisoformat(text))


def _plan_named(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(importlib.import_module(f"signalframe.plans.{module}"), function)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"signalframe.plans has no {name}") from None


def _read_parquet(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    return spark.read.schema(spec.ddl).parquet(path)


def _messages(spark: SparkSession, args: Arguments) -> DataFrame:
    return resolve_topic(args.topic, args.batch_limit).stream(spark)


def _load_slas(spark: SparkSession, args: Arguments) -> DataFrame:
    return (
        _read_parquet(spark, SLAS, args.slas)
        if args.slas
        else build_default_slas(spark)
    )


def _build_rules(args: Arguments) -> Rules:
    return Rules(**{name: getattr(args, name) for name in _THRESHOLD_OPTIONS})


def _model(args: Arguments) -> LanguageModel:
    return TemplateModel() if args.template else OllamaModel(args.model_url, args.model)


def _build_call_policy(args: Arguments, usual: CallPolicy) -> CallPolicy:
    if args.template:
        return CallPolicy(concurrency=None, pause_seconds=0)
    return CallPolicy(
        args.concurrency, args.attempts or usual.attempts, args.pause_seconds
    )
