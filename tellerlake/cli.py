"""Load a bank's CDC feed into a warehouse and run analytics jobs on it."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tellerlake.catalog import AREAS, JOBS
from tellerlake.feeds import ACCOUNTS, FEEDS, TRANSACTIONS
from tellerlake.functions.times import as_utc
from tellerlake.plans.ingest.landing import messages_to_bronze
from tellerlake.plans.ingest.snapshot import build_snapshot_messages
from tellerlake.plans.quality import suite
from tellerlake.plans.warehouse.store import Outcome, Warehouse
from tellerlake.runs import Run, build_runs, utc_now
from tellerlake.session import build_session
from tellerlake.sources import broker
from tellerlake.sources.database import read_source_table
from tellerlake.sources.landing_store import LandingFolder
from tellerlake.sources.replay import read_file_stream
from tellerlake.sources.schemas import BROKER_MESSAGE_SCHEMA
from tellerlake.streaming.account_state import AccountState
from tellerlake.streaming.catch_up import catch_up
from tellerlake.streaming.fraud_alerts import FraudAlerts
from tellerlake.streaming.landing import LandingConsumer
from tellerlake.streaming.net_flows import NetFlows

SUCCEEDED, CHECKS_FAILED = 0, 3

# Live tables that consume a single topic, mapped to their streaming job and source feed.
LIVE_TABLES = {
    "accounts": (AccountState, ACCOUNTS),
    "alerts": (FraudAlerts, TRANSACTIONS),
    "flows": (NetFlows, TRANSACTIONS),
}


def snapshot(options: argparse.Namespace) -> int:
    """Publish a full snapshot of the source database to the CDC topics."""
    spark = _create_session(options)
    for feed in FEEDS:
        source_df = read_source_table(
            spark,
            options.jdbc_url,
            feed,
            options.connections,
            properties=dict(options.jdbc_option),
        )
        broker.write_topics(
            build_snapshot_messages(source_df, feed, utc_now(), options.lsn),
            options.brokers,
        )
    return SUCCEEDED


def land(options: argparse.Namespace) -> int:
    """Consume the CDC topics into hourly landing files."""
    spark = _create_session(options)
    consumer = LandingConsumer(spark, options.landing)
    consumer.start(
        _read_kafka_messages(spark, options), options.every
    ).awaitTermination()
    return SUCCEEDED


def refresh(options: argparse.Namespace) -> int:
    """Load pending landing files, then rebuild, merge and validate the warehouse tables."""
    warehouse = _open_warehouse(options)
    landing = (
        LandingFolder(warehouse.spark, options.landing) if options.landing else None
    )
    return _report_check_outcome(
        warehouse.refresh(Run(options.time or utc_now()), landing, options.archive)
    )


def catchup(options: argparse.Namespace) -> int:
    """Land, load and archive the Kafka backlog, then refresh the warehouse."""
    warehouse = _open_warehouse(options)
    messages_df = _read_kafka_messages(warehouse.spark, options)
    run_time = options.time or utc_now()
    return _report_check_outcome(
        catch_up(warehouse, messages_df, options.landing, Run(run_time))
    )


def settle(options: argparse.Namespace) -> int:
    """Compact incrementally written datasets and list the superseded directories."""
    warehouse = Warehouse(_create_session(options), options.warehouse)
    warehouse.settle()
    for folder in warehouse.superseded_folders(options.keep):
        print(folder)
    return SUCCEEDED


def watch(options: argparse.Namespace) -> int:
    """Update a live table by streaming directly from the CDC topics."""
    spark = _create_session(options)
    job_cls, feed = LIVE_TABLES[options.table]
    events_df = messages_to_bronze(_read_kafka_messages(spark, options), feed)
    job_cls(spark, options.folder).start(events_df, options.every).awaitTermination()
    return SUCCEEDED


def sql(options: argparse.Namespace) -> int:
    """Query warehouse tables with Spark SQL."""
    spark = _create_session(options)
    Warehouse(spark, options.warehouse).create_views()
    return _output_result(spark.sql(options.query), options)


def run(options: argparse.Namespace) -> int:
    """Run one job on a data directory, and show or save its result."""
    job = JOBS[options.job]
    parsers = _get_parameter_parsers(job)
    if unknown := dict(options.set).keys() - parsers.keys():
        raise SystemExit(
            f"{options.job} takes {sorted(parsers)}, but not {sorted(unknown)}"
        )
    parameters = {name: parsers[name](text) for name, text in options.set}
    return _output_result(
        job(_create_session(options), options.data, **parameters), options
    )


def jobs(options: argparse.Namespace) -> int:
    """List the available jobs with their descriptions and parameters."""
    lines = []
    for area, area_jobs in AREAS.items():
        lines.append(area)
        for job in area_jobs:
            lines.append(f"  {job.__name__:<32}{job.__doc__.splitlines()[0]}")
            if parameters := _get_parameter_parsers(job):
                lines.append(f"  {'':<32}--set {', '.join(parameters)}")
    print("\n".join(lines))
    return SUCCEEDED


def main(argv: Sequence[str] | None = None) -> int:
    """Parse ``argv``, run the selected subcommand and return its exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tellerlake").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    return options.command(options)


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master, dict(options.conf))


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    accepted_values = (
        suite.ACCEPTED_VALUES_WITH_FRAUD_FLAGS
        if options.allow_fraud_flags
        else suite.ACCEPTED_VALUES
    )
    checks = suite.build_warehouse_checks(accepted_values)
    warehouse = Warehouse(_create_session(options), options.warehouse, suite=checks)
    if options.adopt:
        warehouse.bronze.adopt(options.adopt)
    return warehouse


def _report_check_outcome(result: Outcome) -> int:
    for check in result.failed_checks:
        print(f"failed: {check}")
    return SUCCEEDED if result.passed else CHECKS_FAILED


def _read_kafka_messages(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.messages:
        return read_file_stream(
            spark, options.messages, BROKER_MESSAGE_SCHEMA, options.max_batch_files
        )
    batch_limits = (options.min_batch_rows, options.max_batch_rows)
    return broker.read_topics(
        spark, broker.consumer_options(options.brokers, *batch_limits)
    )


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> int:
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.show, truncate=40)
    return SUCCEEDED


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _get_parameter_parsers(job: Callable) -> dict[str, Callable[[str], object]]:
    """Return a parser for each ``job`` parameter that can be set from the command line."""
    parsers_by_type = {
        "str": str,
        "int": int,
        "float": float,
        "date": date.fromisoformat,
        "datetime": _time,
        "timedelta": _seconds,
        "Sequence[int]": lambda text: [int(number) for number in text.split(",")],
        "Sequence[Run]": lambda text: build_runs(*map(_time, text.split(","))),
    }
    return {
        name: parsers_by_type[type_name]
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "data_dir"
        and (type_name := parameter.annotation.removesuffix(" | None"))
        in parsers_by_type
    }


def _build_stream_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--brokers", help="Kafka bootstrap servers")
    source_group.add_argument(
        "--messages", help="a folder of stored broker messages to read instead"
    )
    add_arg = parser.add_argument
    add_arg(
        "--min-batch-rows",
        type=int,
        help="wait up to two minutes for this many from Kafka",
    )
    add_arg(
        "--max-batch-rows", type=int, help="take at most this many from Kafka per batch"
    )
    add_arg(
        "--max-batch-files",
        type=int,
        help="take at most this many stored files per batch",
    )
    return parser


def _build_run_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add_arg = parser.add_argument
    add_arg("--warehouse", required=True, help="the warehouse folder")
    add_arg(
        "--adopt",
        help="a data folder whose bronze tables and load audit are copied in first",
    )
    add_arg("--time", type=_time, help="the run's time; repeat it to resume a run")
    add_arg(
        "--allow-fraud-flags",
        action="store_true",
        help="let flagged transactions pass the checks",
    )
    return parser


def _build_result_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--save", help="a new folder for the result, as Parquet")
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print if it is not saved"
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    setting_kwargs = {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    interval_kwargs = {
        "type": _seconds,
        "help": "seconds between batches; without it, drain and stop",
    }
    parser = argparse.ArgumentParser("tellerlake", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit decides"
    )
    parser.add_argument(
        "--conf", help="a Spark setting; may be repeated", **setting_kwargs
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(command: Callable, *parents: argparse.ArgumentParser) -> Callable:
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser.add_argument

    add_arg = add_command(snapshot)
    add_arg("--jdbc-url", required=True, help="the source database")
    add_arg(
        "--jdbc-option", help="a connection property; may be repeated", **setting_kwargs
    )
    add_arg(
        "--connections", type=int, default=8, help="key ranges to read side by side"
    )
    add_arg(
        "--lsn",
        type=int,
        default=0,
        help="the position in the database log that it reflects",
    )
    add_arg("--brokers", required=True, help="Kafka bootstrap servers")

    add_arg = add_command(land, _build_stream_parser())
    add_arg("--landing", required=True, help="the landing folder")
    add_arg("--every", **interval_kwargs)

    add_arg = add_command(refresh, _build_run_parser())
    add_arg("--landing", help="the landing folder to load from")
    add_arg(
        "--archive",
        action="store_true",
        help="move loaded files from raw/ to processed/",
    )

    add_arg = add_command(catchup, _build_stream_parser(), _build_run_parser())
    add_arg("--landing", required=True, help="the landing folder")

    add_arg = add_command(settle)
    add_arg("--warehouse", required=True, help="the warehouse folder")
    add_arg(
        "--keep",
        type=int,
        default=1,
        help="replaced copies of each table to leave off the list",
    )

    add_arg = add_command(watch, _build_stream_parser())
    add_arg("table", choices=LIVE_TABLES)
    add_arg("--every", **interval_kwargs)
    add_arg(
        "--folder",
        required=True,
        help="where the table and the stream's progress are kept",
    )

    add_arg = add_command(sql, _build_result_parser())
    add_arg("query")
    add_arg("--warehouse", required=True, help="the warehouse folder")

    add_arg = add_command(run, _build_result_parser())
    add_arg(
        "job",
        choices=JOBS,
        metavar="job",
        help="one of those that the command 'jobs' lists",
    )
    add_arg(
        "--data",
        required=True,
        help="a data folder, or a warehouse for its bronze tables",
    )
    add_arg(
        "--set",
        help="a parameter of the job, such as output_dir; may be repeated",
        **setting_kwargs,
    )

    add_command(jobs)
    return parser
