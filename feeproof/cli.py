"""Check that every bank operation was charged the fee its tariff prescribes."""

from __future__ import annotations

import sys
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from feeproof.functions.classification import ONE_CENT
from feeproof.functions.pricing import CONVENTION_CHOICES, STANDARD, Convention
from feeproof.jobs import export, full_run, incremental, intake, load, mart, reports
from feeproof.operators.summaries import DEFAULT_TOP_N
from feeproof.operators.tariffs import PriceList
from feeproof.plans.registry import QUERIES
from feeproof.schemas import (
    CHARGE_FEED,
    CHARGES,
    OPERATION_FEED,
    OPERATIONS,
    RAW_TABLES,
    TARIFF_FEED,
    TARIFF_RULES,
    Table,
)
from feeproof.session import build_session
from feeproof.sources import catalog
from feeproof.sources.csv_files import CsvStyle
from feeproof.sources.database import DEFAULT_CONNECTIONS, PASSWORD_VARIABLE, Database
from feeproof.sources.monthly_tables import replace_monthly_table
from feeproof.sources.parquet import publish, read_parquet
from feeproof.streaming.control import LiveControl, LiveDailySummary, LiveTopCases
from feeproof.streaming.ingest import ChargesUpsert, PricedOperations
from feeproof.streaming.job import StreamSettings
from feeproof.streaming.monitors import FeedHealth, OverdueCharges, ZeroFeeBursts

CURRENT_OPERATIONS = "current_operations"

PRICING_STREAMS = {
    "priced-operations": PricedOperations,
    "control": LiveControl,
    "daily-summary": LiveDailySummary,
    "top-cases": LiveTopCases,
}
# The remaining streaming jobs, each with the raw tables it depends on.
OTHER_STREAMS = {
    "charges": (ChargesUpsert, CHARGES),
    "overdue-charges": (OverdueCharges, CHARGES),
    "feed-health": (FeedHealth,),
    "zero-fee-bursts": (ZeroFeeBursts, TARIFF_RULES),
}

CONVENTION_HELP = {
    "tie_break": "which rule id wins among rules that start on the same day",
    "unknown_fee_type": "what a rule of an unknown fee type costs",
    "floor": "when the minimum fee applies",
}
CONVENTION_OPTIONS = {
    f"--{name.replace('_', '-')}": {
        "choices": choices,
        "default": getattr(STANDARD, name),
        "help": CONVENTION_HELP[name],
    }
    for name, choices in CONVENTION_CHOICES.items()
}
OPTIONS = {
    "--input-dir": {"required": True, "help": "folder to read from"},
    "--output-dir": {"required": True, "help": "folder to write to"},
    "--raw": {"default": catalog.RAW, "help": "namespace of the raw tables"},
    "--mart": {"default": catalog.MART, "help": "namespace of the mart"},
    "--buckets": {
        "type": int,
        "help": "bucket new raw tables by operation id, so that they join without a shuffle",
    },
    "--recreate": {
        "action": "store_true",
        "help": "create the tables anew; the old ones stay under a dated name",
    },
    "--date-format": {
        "help": "a pattern such as dd.MM.yyyy in which dates may come besides YYYY-MM-DD"
    },
    "--single-line": {
        "action": "store_true",
        "help": "no value holds a line break, so large files can be split",
    },
    "--plain-files": {
        "action": "store_true",
        "help": "write the five small reports as single files, not folders",
    },
    "--table": {
        "default": reports.DEFAULT_CONTROL_TABLE,
        "help": "name of the control table",
    },
    "--top-n": {"type": int, "default": DEFAULT_TOP_N, "help": "number of top cases"},
    "--tolerance": {
        "type": Decimal,
        "default": ONE_CENT,
        "help": "largest difference that still counts as a match",
    },
    **CONVENTION_OPTIONS,
    "--url": {
        "required": True,
        "help": "JDBC URL, such as jdbc:postgresql://host:5432/fees",
    },
    "--user": {
        "help": f"database user; the password is taken from {PASSWORD_VARIABLE}"
    },
    "--connections": {
        "type": int,
        "default": DEFAULT_CONNECTIONS,
        "help": "parallel database connections",
    },
    "--run-id": {
        "required": True,
        "help": "name of the run; give the same one to resume it",
    },
    "--stop-after": {
        "choices": full_run.STAGES,
        "default": full_run.STAGES[-1],
        "help": "last stage to run",
    },
    "--interval": {
        "help": "time between batches, such as '5 minutes'; without it, catch up and stop"
    },
    "job": {"choices": [*PRICING_STREAMS, *OTHER_STREAMS]},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "one of the names that `feeproof queries` lists",
    },
}


def reconcile_csv(spark: SparkSession, args: Namespace) -> None:
    """Reconcile CSV files and write the six reports."""
    reports.reports_from_csv(
        spark,
        args.input_dir,
        args.output_dir,
        **_control_options(args),
        **_file_options(args),
    )
    _preview(spark, args.output_dir)
    for table, column, count in reports.unreadable_values(
        spark, args.input_dir, _style(args)
    ).collect():
        print(
            f"Unreadable values in {table}.{column}, taken as missing: {count}",
            file=sys.stderr,
        )


def report_from_mart(spark: SparkSession, args: Namespace) -> None:
    """Write the six reports from the mart's control table."""
    reports.reports_from_table(
        spark, args.output_dir, args.table, args.top_n, args.plain_files
    )
    _preview(spark, args.output_dir)


def report_from_database(spark: SparkSession, args: Namespace) -> None:
    """Write the six reports from a control table in a relational database."""
    database = Database(args.url, args.user, connections=args.connections)
    reports.reports_from_database(
        spark, database, args.output_dir, args.table, args.top_n, args.plain_files
    )
    _preview(spark, args.output_dir)


def load_tables(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the six raw tables from CSV files, provided all files pass validation."""
    load.load_raw_tables(
        spark,
        args.input_dir,
        args.raw,
        args.mart,
        _style(args),
        args.buckets,
        args.recreate,
    )
    load.control_totals(spark, args.raw).show(truncate=False)


def build_mart(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the mart from the raw tables and the feed records received since the last load."""
    for name in mart.MART_TABLES if args.recreate else ():
        catalog.archive_table(spark, f"{args.mart}.{name}")
    mart.build_mart(spark, args.raw, args.mart, **_control_options(args))


def run_all(spark: SparkSession, args: Namespace) -> None:
    """Load the raw tables, build the mart and write the reports, resuming after the run's last completed stage."""
    locations = args.input_dir, args.output_dir, args.raw, args.mart
    options = {**_control_options(args), **_file_options(args)}
    stages = full_run.run_all(
        spark, args.run_id, *locations, **options, stop_after=args.stop_after
    )
    print(f"Stages run: {', '.join(stages) or 'none'}")


def export_tables(spark: SparkSession, args: Namespace) -> None:
    """Export the six raw tables as CSV files."""
    export.export_dataset(
        spark,
        {table: _read_raw_table(spark, args, table) for table in RAW_TABLES},
        args.output_dir,
    )
    export.read_summary(spark, args.output_dir).show(truncate=False)


def merge_operations(spark: SparkSession, args: Namespace) -> None:
    """Merge operation_feed.parquet into a month-partitioned copy of the current operations, rebuilt after each load."""
    table = f"{args.raw}.{CURRENT_OPERATIONS}"
    generation = catalog.generation(spark, f"{args.raw}.{OPERATIONS.name}")
    if (
        not spark.catalog.tableExists(table)
        or catalog.generation(spark, table) != generation
    ):
        replace_monthly_table(
            intake.current_table(spark, args.raw, OPERATION_FEED), table
        )
        catalog.set_generation(spark, table, generation)
    changes = incremental.merge_operations(
        spark, read_parquet(spark, args.input_dir, OPERATION_FEED), table, args.raw
    )
    print(f"Rows changed in {table}: {changes.count()}")


def update_history(spark: SparkSession, args: Namespace) -> None:
    """Add charge_feed.parquet to the charge history."""
    incremental.update_charge_history(
        spark, read_parquet(spark, args.input_dir, CHARGE_FEED), args.raw, args.mart
    )


def refresh_mart(spark: SparkSession, args: Namespace) -> None:
    """Apply operation_feed.parquet and charge_feed.parquet to the mart."""
    feed_dfs = (
        read_parquet(spark, args.input_dir, feed)
        for feed in (OPERATION_FEED, CHARGE_FEED)
    )
    changes = incremental.refresh_mart(
        spark, *feed_dfs, args.raw, args.mart, **_control_options(args)
    )
    print(f"Control rows changed: {changes.count()}")


def restate_tariffs(spark: SparkSession, args: Namespace) -> None:
    """Apply tariff_feed.parquet to the price list and restate the mart."""
    feed_df = read_parquet(spark, args.input_dir, TARIFF_FEED)
    changes = incremental.restate_tariffs(
        spark, feed_df, args.raw, args.mart, **_control_options(args)
    )
    print(f"Control rows changed: {changes.count()}")


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the feed subdirectories of the input directory."""
    settings = StreamSettings(args.input_dir, args.output_dir)
    if args.job in PRICING_STREAMS:
        prices = PriceList(
            _read_raw_table(spark, args, TARIFF_RULES), _build_convention(args)
        )
        job = PRICING_STREAMS[args.job](spark, settings, prices)
    else:
        job_class, *tables = OTHER_STREAMS[args.job]
        job = job_class(
            spark, settings, *(_read_raw_table(spark, args, table) for table in tables)
        )
    job.start(args.interval).awaitTermination()
    job.result().show(truncate=40)


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of Parquet tables and write the result to a new <name>.parquet."""
    publish(
        QUERIES[args.name](spark, args.input_dir),
        f"{args.output_dir}/{args.name}.parquet",
    ).show(truncate=40)


DIRECTORY_OPTIONS = ("--input-dir", "--output-dir")
NAMESPACE_OPTIONS = ("--raw", "--mart")
CONTROL_OPTIONS = ("--top-n", "--tolerance", *CONVENTION_OPTIONS)
CSV_INPUT_OPTIONS = ("--date-format", "--single-line")
REPORT_OPTIONS = ("--output-dir", "--table", "--top-n", "--plain-files")
COMMANDS = {
    "reconcile": (
        reconcile_csv,
        *DIRECTORY_OPTIONS,
        *CONTROL_OPTIONS,
        *CSV_INPUT_OPTIONS,
        "--plain-files",
    ),
    "load": (
        load_tables,
        "--input-dir",
        *NAMESPACE_OPTIONS,
        *CSV_INPUT_OPTIONS,
        "--buckets",
        "--recreate",
    ),
    "mart": (build_mart, *NAMESPACE_OPTIONS, *CONTROL_OPTIONS, "--recreate"),
    "report": (report_from_mart, *REPORT_OPTIONS),
    "report-database": (
        report_from_database,
        *REPORT_OPTIONS,
        "--url",
        "--user",
        "--connections",
    ),
    "run": (
        run_all,
        "--run-id",
        *DIRECTORY_OPTIONS,
        *NAMESPACE_OPTIONS,
        *CONTROL_OPTIONS,
        *CSV_INPUT_OPTIONS,
        "--plain-files",
        "--stop-after",
    ),
    "export": (export_tables, "--output-dir", "--raw"),
    "merge": (merge_operations, "--input-dir", "--raw"),
    "history": (update_history, "--input-dir", *NAMESPACE_OPTIONS),
    "refresh": (refresh_mart, "--input-dir", *NAMESPACE_OPTIONS, *CONTROL_OPTIONS),
    "restate": (restate_tariffs, "--input-dir", *NAMESPACE_OPTIONS, *CONTROL_OPTIONS),
    "stream": (
        run_stream,
        "job",
        *DIRECTORY_OPTIONS,
        "--raw",
        "--interval",
        *CONVENTION_OPTIONS,
    ),
    "query": (run_query, "name", *DIRECTORY_OPTIONS),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="feeproof", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    parser.add_argument(
        "--hive",
        action="store_true",
        help="keep tables in a Hive metastore, so they outlast the run",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, *options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(action=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 1 if the inputs are missing or invalid."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        sys.stdout.write(
            "".join(f"{name:32}{query.__doc__}\n" for name, query in QUERIES.items())
        )
        return 0
    spark = build_session(
        args.master, {"spark.sql.catalogImplementation": "hive"} if args.hive else None
    )
    try:
        args.action(spark, args)
    except (FileNotFoundError, ValueError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_convention(args: Namespace) -> Convention:
    return Convention(args.tie_break, args.unknown_fee_type, args.floor)


def _control_options(args: Namespace) -> dict[str, object]:
    return {
        "top_n": args.top_n,
        "tolerance": args.tolerance,
        "convention": _build_convention(args),
    }


def _style(args: Namespace) -> CsvStyle:
    return CsvStyle(args.date_format, args.single_line)


def _file_options(args: Namespace) -> dict[str, object]:
    return {"style": _style(args), "plain_files": args.plain_files}


def _read_raw_table(spark: SparkSession, args: Namespace, table: Table) -> DataFrame:
    return spark.table(f"{args.raw}.{table.name}")


def _preview(spark: SparkSession, output_dir: str) -> None:
    reports.read_report(spark, output_dir, "fee_deviation_by_product").show(
        truncate=False
    )
    print(f"Reports written to {output_dir}: {', '.join(reports.REPORTS)}")
