"""Command-line interface. Each job is a subcommand with options derived from its function signature."""

import argparse
import inspect
import os
import typing
from collections.abc import Callable, Sequence
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import JOBS
from shoptrail.sinks.console import preview
from shoptrail.sinks.keyvalue import KeyValueStore
from shoptrail.sinks.reports import CatalogReports, JdbcReportSink, Reports
from shoptrail.sinks.tables import replace_table
from shoptrail.streaming.job import Schedule
from shoptrail.workspace import temporary_intermediates

JDBC_PASSWORD_VARIABLE = "SHOPTRAIL_JDBC_PASSWORD"

# Help text for common parameters. Job-specific parameters are documented in each job's description.
_OPTION_HELP = {
    "data_dir": "folder that holds the input tables as NAME.parquet",
    "output": "folder to write to; default: a new one under spark.checkpoint.dir",
    "source": "data folder, kafka://BROKERS/TOPIC[?OPTION=VALUE&...], text:FOLDER or socket://HOST:PORT",
    "store": "folder of the job's tables and checkpoints; give the same one again to resume",
    "start_date": "first day, inclusive; blank for no bound",
    "end_date": "last day, inclusive; blank for no bound",
    "threshold": "clicks on one ad in one day that make a user an offender",
    "blacklist": "Parquet file or folder of banned user_id values; default: that of the data folder",
    "time_zone": "zone whose midnight ends a day, such as Asia/Shanghai or +08:00",
    "late_hours": "bound the state, by dropping clicks this many hours from their arrival; default: keep all",
}


def main(
    argv: Sequence[str] | None = None, jobs: Sequence[Callable[..., DataFrame]] = JOBS
) -> None:
    """Run the selected job in its own Spark application."""
    options = build_parser(jobs).parse_args(argv)
    builder = SparkSession.builder.appName(f"shoptrail {options.job.__name__}")
    builder = builder.config("spark.sql.session.timeZone", "UTC")
    with (
        builder.enableHiveSupport() if options.hive else builder
    ).getOrCreate() as spark:
        run(spark, options)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected job, then optionally save and preview its result."""
    job_kwargs = {
        parameter.name: _BUILDERS.get(parameter.name, attrgetter(parameter.name))(
            options
        )
        for parameter in _get_job_parameters(options.job)
    }
    with temporary_intermediates(spark):
        result_df = options.job(spark, **job_kwargs)
        if options.save_result:
            result_df = replace_table(result_df, options.save_result)
        if options.show:
            preview(result_df, options.job.__name__, options.show)


def build_parser(
    jobs: Sequence[Callable[..., DataFrame]] = JOBS,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="shoptrail", description="Clickstream and ad-click analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_options(subparser, parameter)
        subparser.add_argument(
            "--save-result",
            metavar="FOLDER",
            help="replace a Parquet table with the result",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        subparser.add_argument(
            "--hive", action="store_true", help="use the Hive metastore as the catalog"
        )
    return parser


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_options(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    add = subparser.add_argument
    if parameter.name == "schedule":
        add(
            "--interval",
            type=float,
            metavar="SECONDS",
            help="keep running, with a micro-batch at this interval",
        )
        add(
            "--stop-marker",
            metavar="PATH",
            help="finish what was received and stop once this path exists",
        )
        add(
            "--batch-limit",
            type=int,
            help="most files or Kafka records per micro-batch",
        )
    elif parameter.name == "serving":
        add("--redis-url", help="also serve the results from this Redis")
    elif parameter.name == "reports":
        sink_group = subparser.add_mutually_exclusive_group()
        sink_group.add_argument(
            "--report-database", help="catalog database of the report table"
        )
        sink_group.add_argument(
            "--jdbc-url",
            help=f"database of the report table; password in ${JDBC_PASSWORD_VARIABLE}",
        )
        add(
            "--jdbc-option",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "VALUE"),
            help="such as user",
        )
        add(
            "--mysql-layout",
            action="store_true",
            help="use the column names of existing MySQL report tables",
        )
    else:
        required = parameter.default is parameter.empty
        default_help = (
            None if required or parameter.default is None else "default: %(default)s"
        )
        add(
            "--" + parameter.name.replace("_", "-"),
            type=(typing.get_args(parameter.annotation) or [parameter.annotation])[0],
            required=required,
            default=parameter.default,
            help="; ".join(
                filter(None, [_OPTION_HELP.get(parameter.name), default_help])
            ),
        )


def _schedule(options: argparse.Namespace) -> Schedule:
    return Schedule(options.interval, options.stop_marker, options.batch_limit)


def _serving(options: argparse.Namespace) -> KeyValueStore | None:
    return KeyValueStore.redis(options.redis_url) if options.redis_url else None


def _reports(options: argparse.Namespace) -> Reports | None:
    if not options.jdbc_url:
        return (
            CatalogReports(options.report_database) if options.report_database else None
        )
    jdbc_options = dict(options.jdbc_option)
    if JDBC_PASSWORD_VARIABLE in os.environ:
        jdbc_options["password"] = os.environ[JDBC_PASSWORD_VARIABLE]
    return JdbcReportSink(options.jdbc_url, jdbc_options, options.mysql_layout)


_BUILDERS = {"schedule": _schedule, "serving": _serving, "reports": _reports}
