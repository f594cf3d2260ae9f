"""Load, inspect and query a power producer's lakehouse."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattledger.plans.holdback import publish_with_holdback
from wattledger.plans.lakehouse import Lakehouse, RunContext
from wattledger.plans.nightly import run_nightly
from wattledger.plans.recovery import recover_late_rows
from wattledger.plans.stock import collect_table_stats
from wattledger.queries.catalog import QUERIES
from wattledger.session import build_session
from wattledger.sources.feeds import ALARMS, READINGS
from wattledger.sources.tables import read_table, find_tables
from wattledger.streaming import alarms, telemetry
from wattledger.streaming.files import Arrivals, read_feed_stream

# Maps each streaming job name to its function and its inputs, in argument order.
STREAMING_JOBS = {
    "clean-readings": (telemetry.append_clean_readings, ["readings"]),
    "distinct-readings": (telemetry.append_distinct_readings, ["readings"]),
    "daily-generation": (telemetry.maintain_daily_generation, ["readings"]),
    "status-board": (telemetry.maintain_status_board, ["readings"]),
    "client-revenue": (telemetry.maintain_client_revenue, ["readings", "plants"]),
    "alarm-floods": (alarms.detect_floods, ["alarms"]),
    "alarm-trips": (alarms.confirm_trips, ["alarms", "readings"]),
}
_STREAMED_FEEDS = {"readings": READINGS, "alarms": ALARMS}
_STREAM_INPUTS = {
    "readings": "folder of arriving reading files",
    "alarms": "folder of arriving alarm files",
    "plants": "path or catalog name of the plant dimension",
}
_OPTION_TYPES = {date: date.fromisoformat, float: float, int: int, type(None): str}
_OUTPUT_HELP = (
    "write the result to this new Parquet folder instead of showing its first rows"
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command, creating a SparkSession if none is given."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattledger").setLevel(logging.INFO)
    command = options.pop("command")
    command(spark or build_session(), **options)


def _cmd_nightly(spark: SparkSession, **options) -> None:
    print(json.dumps(run_nightly(spark, **options), default=str, indent=2))


def _cmd_recover(spark: SparkSession, **options) -> None:
    print(json.dumps(recover_late_rows(spark, **options), indent=2))


def _cmd_holdback(spark: SparkSession, root: str, run_date: date) -> None:
    lakehouse = Lakehouse(spark, root)
    print(
        json.dumps(
            publish_with_holdback(lakehouse, lakehouse, RunContext(run_date)), indent=2
        )
    )


def _cmd_inventory(spark: SparkSession, root: str) -> None:
    print(
        json.dumps(collect_table_stats(Lakehouse(spark, root)), default=str, indent=2)
    )


def _cmd_views(spark: SparkSession, root: str, database: str) -> None:
    Lakehouse(spark, root).publish_gold_views(database)


def _cmd_unused(spark: SparkSession, folder: str) -> None:
    for table in find_tables(spark, folder):
        for path in table.unused_paths():
            print(path)


def _cmd_sql(
    spark: SparkSession, root: str, statement: str, output: str | None
) -> None:
    Lakehouse(spark, root).create_views()
    _write_or_show(spark.sql(statement), output)


def _cmd_query(
    spark: SparkSession, name: str, folder: str, output: str | None, **options
) -> None:
    _write_or_show(QUERIES[name](spark, folder, **options), output)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)


def _cmd_stream(
    spark: SparkSession,
    name: str,
    target: str,
    every: str | None,
    file_format: str,
    files_per_batch: int | None,
    **paths: str,
) -> None:
    def read_input(input_name: str) -> Arrivals | DataFrame:
        if input_name in _STREAMED_FEEDS:
            return read_feed_stream(
                spark,
                paths[input_name],
                _STREAMED_FEEDS[input_name],
                file_format,
                files_per_batch,
            )
        return read_table(spark, paths[input_name])

    job, input_names = STREAMING_JOBS[name]
    job(*map(read_input, input_names), target, every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wattledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    nightly = subparsers.add_parser(
        "nightly", help="load one night's six CSV exports through to the gold tables"
    )
    nightly.set_defaults(command=_cmd_nightly)
    _add_run_arguments(nightly)
    nightly.add_argument(
        "--enforce-gates",
        action="store_true",
        help="publish no gold table if a gate fails",
    )
    nightly.add_argument(
        "--run-id", help="a new id, to load corrected exports on the same date"
    )
    nightly.add_argument(
        "--only",
        nargs="+",
        default=(),
        metavar="NAME",
        help="load only these layers or tables",
    )

    recover = subparsers.add_parser(
        "recover",
        help="bring in the rows of full exports that the watermarks passed over",
    )
    recover.set_defaults(command=_cmd_recover)
    _add_run_arguments(recover)

    holdback = subparsers.add_parser(
        "holdback",
        help="publish the plants that pass the gates, and hold back the rest",
    )
    holdback.set_defaults(command=_cmd_holdback)
    holdback.add_argument("root")
    holdback.add_argument("run_date", type=date.fromisoformat)

    stock = subparsers.add_parser(
        "stock", help="count the rows of a lakehouse's tables"
    )
    stock.set_defaults(command=_cmd_inventory)
    stock.add_argument("root")

    views = subparsers.add_parser(
        "views", help="point catalog views at the gold tables as they are now"
    )
    views.set_defaults(command=_cmd_views)
    views.add_argument("root")
    views.add_argument("database")

    unused = subparsers.add_parser(
        "unused", help="list the superseded files that a retention policy may remove"
    )
    unused.set_defaults(command=_cmd_unused)
    unused.add_argument("folder", help="a lakehouse's root or a streaming job's target")

    sql = subparsers.add_parser("sql", help="run Spark SQL over a lakehouse's tables")
    sql.set_defaults(command=_cmd_sql)
    sql.add_argument("root")
    sql.add_argument("statement")
    sql.add_argument("--output", help=_OUTPUT_HELP)

    _add_query_subcommands(
        subparsers.add_parser("query", help="run a ready-made query")
    )
    _add_stream_subcommands(
        subparsers.add_parser("stream", help="start or resume a streaming job")
    )
    return parser


def _add_run_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("source_folder")
    parser.add_argument("root", help="the lakehouse's storage root")
    parser.add_argument("run_date", type=date.fromisoformat)
    parser.add_argument(
        "--partition-facts",
        action="store_true",
        help="lay the reading facts out by year and month",
    )
    parser.add_argument(
        "--database",
        help="end by pointing this catalog database's views at the gold tables",
    )


def _add_query_subcommands(parser: argparse.ArgumentParser) -> None:
    """Add one subcommand per query, with an option for each keyword parameter of a supported type."""
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(query), description=_get_doc_summary(query)
        )
        subparser.set_defaults(command=_cmd_query, name=name)
        subparser.add_argument(
            "folder", help="a feed archive or, for most queries, a lakehouse's root"
        )
        subparser.add_argument("--output", help=_OUTPUT_HELP)
        for param in list(inspect.signature(query).parameters.values())[2:]:
            flag = "--" + param.name.replace("_", "-")
            param_type = type(param.default)
            if param_type is bool:
                subparser.add_argument(flag, action="store_true")
            elif param_type is tuple:
                subparser.add_argument(
                    flag, nargs="*", type=date.fromisoformat, default=param.default
                )
            elif param_type in _OPTION_TYPES:
                subparser.add_argument(
                    flag,
                    type=_OPTION_TYPES[param_type],
                    default=param.default,
                    help="[%(default)s]",
                )


def _add_stream_subcommands(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, input_names) in STREAMING_JOBS.items():
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(job), description=_get_doc_summary(job)
        )
        subparser.set_defaults(command=_cmd_stream, name=name)
        for input_name in input_names:
            subparser.add_argument(input_name, help=_STREAM_INPUTS[input_name])
        subparser.add_argument("target", help="the table to keep current")
        subparser.add_argument(
            "--every", help="keep running at this interval, such as '10 minutes'"
        )
        subparser.add_argument("--file-format", default="csv")
        subparser.add_argument(
            "--files-per-batch",
            type=int,
            help="work off a backlog in batches of this many files",
        )


def _get_doc_summary(func: object) -> str:
    return inspect.getdoc(func).splitlines()[0]
