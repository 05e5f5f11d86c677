"""Command-line interface: one subcommand per job, `query` for named queries, and `sql` for the stored tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from tallymill.catalog import discover_queries
from tallymill.functions.columns import is_in
from tallymill.ingest import cube, erp, hr, lists
from tallymill.operators.profile import count_rows
from tallymill.plans import analysis, jobs
from tallymill.plans.publishing import Schemas, publish_sales
from tallymill.plans.reports import REPORT_GROUPS
from tallymill.plans.storage import RawTables, Target
from tallymill.plans.warehouse import Warehouse
from tallymill.policy import Policy
from tallymill.session import session_builder
from tallymill.sources.landing import LandingFolder
from tallymill.sources.tables import CatalogTables, InputTables, Tables
from tallymill.staging.erp import StagedErp, collect_declared_columns
from tallymill.staging.rejects import find_rejects
from tallymill.streaming import feeds
from tallymill.streaming.inbox import read_inbox

SOURCE_TIME_ZONE = "America/New_York"
PREVIEW_ROWS = 200
CATALOG_PREFIX = "catalog:"

_ARGUMENTS = {
    "group": {"choices": list(REPORT_GROUPS), "help": "the report group"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "the named query",
    },
    "live_table": {
        "choices": list(feeds.STREAM_SOURCE_TABLES),
        "help": "the table to keep current",
    },
    "statement": {"help": "a query in Spark SQL that reads tables as AREA.TABLE"},
    "--restricted": {
        "action": "store_true",
        "help": "also name the tables that hold personal data",
    },
    "--inbox": {
        "required": True,
        "help": "the folder in which new rows arrive as Parquet files",
    },
    "--files-per-batch": {
        "type": int,
        "default": 1000,
        "help": "how many files a batch takes in at most",
    },
    "--every": {
        "help": "keep running, with a batch per interval such as '1 minute' (default: stop when current)"
    },
    "--landing": {
        "required": True,
        "help": "the folder that holds erp/, cube/, hr/ and lists/",
    },
    "--data": {
        "required": True,
        "help": f"the folder that holds the input tables, or {CATALOG_PREFIX}SCHEMA",
    },
    "--target": {"required": True, "help": "the folder of the warehouse"},
    "--publish": {
        "nargs": "+",
        "default": [],
        "type": lambda text: text.split("=", 1),
        "metavar": "AREA=SCHEMA",
        "help": "also name an area's tables in a schema of Spark's catalog, such as sales=gold_sales",
    },
    "--schemas": {
        "nargs": 3,
        "default": [],
        "metavar": ("INPUTS", "LOOKUPS", "MARTS"),
        "help": "the schemas' names",
    },
    "--buckets": {
        "type": int,
        "help": "the buckets of each input table (default: the shuffle partitions)",
    },
    "--now": {
        "type": datetime.fromisoformat,
        "help": f"the reporting time, such as 2026-08-14T15:00 (default: now in {SOURCE_TIME_ZONE})",
    },
    "--policy": {
        "help": "a TOML file that sets fields of the policy, such as budget_rates"
    },
    "--single-line": {
        "action": "store_true",
        "help": "no field holds a line break, which saves looking for the ends of records",
    },
    "--tables": {"nargs": "+", "help": "ERP tables (default: all that have landed)"},
    "--min-sources": {
        "type": int,
        "default": 1,
        "help": "refuse a table with fewer sources",
    },
    "--format": {
        "choices": ["parquet", "csv"],
        "default": "parquet",
        "help": "the reports' format",
    },
    "--conform": {
        "action": "store_true",
        "help": "derive the input tables from the raw tables; --data then holds only hand-kept ones",
    },
    "--output": {
        "help": "a new folder to write the result to as Parquet, instead of printing it"
    },
}
_LOAD_OPTIONS = "--landing --single-line --target --publish"
_BUILD_OPTIONS = "--data --target --publish --now --policy"
_COMMANDS = {
    "load-erp": (
        "Load ERP snapshots into raw tables",
        f"{_LOAD_OPTIONS} --tables --min-sources --policy",
    ),
    "load-cube": ("Load the cube's facts, trees and rates", _LOAD_OPTIONS),
    "load-hr": ("Load the international HR export", _LOAD_OPTIONS),
    "load-lists": ("Load the hand-kept lookup files", _LOAD_OPTIONS),
    "stage": (
        "Load the ERP, cube and HR files and store the staged tables",
        f"{_LOAD_OPTIONS} --policy",
    ),
    "stage-erp": (
        "Load ERP tables and store them with every column typed",
        f"{_LOAD_OPTIONS} --data --tables --policy",
    ),
    "check-erp": (
        "List the ERP snapshots' bad values and records by line",
        "--landing --data --target --tables",
    ),
    "merge-cube": (
        "Merge landed period files into the stored cube facts",
        _LOAD_OPTIONS,
    ),
    "build": (
        "Build every mart from the input and raw tables",
        f"{_BUILD_OPTIONS} --conform",
    ),
    "build-payroll": ("Build the payroll facts and the accrued pay", _BUILD_OPTIONS),
    "refresh": (
        "Load, build and report",
        f"group --landing --single-line {_BUILD_OPTIONS} --format --conform",
    ),
    "refresh-marts": (
        "Load ERP exports and lists, and build the ERP's marts",
        f"--landing --single-line {_BUILD_OPTIONS}",
    ),
    "refresh-cube": (
        "Load and stage the cube's files, and rebuild its dimensions and statements",
        _LOAD_OPTIONS,
    ),
    "refresh-lists": (
        "Load the lists, and rebuild the marts that they reach",
        f"--landing --single-line {_BUILD_OPTIONS}",
    ),
    "publish-sales": (
        "Publish the bucketed sales tables by name and audit them",
        f"{_BUILD_OPTIONS} --schemas --buckets",
    ),
    "report": (
        "Write a group's reports from the stored marts",
        "group --target --now --policy --format",
    ),
    "follow": (
        "Keep a live table current",
        f"live_table --inbox {_BUILD_OPTIONS} --every --files-per-batch",
    ),
    "query": ("Run a named query", "name --data --now --output"),
    "tables": (
        "List the stored tables by the names that sql knows them by",
        "--target --publish --restricted",
    ),
    "sql": (
        "Query the stored tables by name",
        "statement --target --publish --restricted --output",
    ),
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="tallymill", description="Load, build and report on ERP data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for command, (description, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command, help=description, description=description
        )
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a command and return the query result or job audit. Audits are also saved in full under `audits`."""
    if args.command == "query":
        query = discover_queries()[args.name]
        accepts_now = "now" in inspect.signature(query).parameters
        return (
            query(spark, args.data, now=_resolve_run_time(args))
            if accepts_now
            else query(spark, args.data)
        )
    target = Target(spark, args.target, dict(getattr(args, "publish", ())))
    if args.command == "tables":
        return analysis.register_tables(target, restricted=args.restricted)
    if args.command == "sql":
        return analysis.select(target, args.statement, restricted=args.restricted)
    audit_name = "-".join(
        vars(args)[key] for key in ("command", "group", "live_table") if key in args
    )
    return target.area("audits").replace(audit_name, _run_job(spark, args, target))


def _resolve_run_time(args: argparse.Namespace) -> datetime:
    return getattr(args, "now", None) or datetime.now(
        ZoneInfo(SOURCE_TIME_ZONE)
    ).replace(tzinfo=None)


def _get_input_tables(spark: SparkSession, location: str) -> Tables:
    if location.startswith(CATALOG_PREFIX):
        return CatalogTables(spark, location.removeprefix(CATALOG_PREFIX))
    return InputTables(spark, location)


def _run_job(
    spark: SparkSession, args: argparse.Namespace, target: Target
) -> DataFrame:
    now = _resolve_run_time(args)
    policy = (
        Policy.from_file(args.policy) if getattr(args, "policy", None) else Policy()
    )
    raw = RawTables(target)
    multiline = not getattr(args, "single_line", False)
    landing = (
        LandingFolder(spark, args.landing, multiline=multiline)
        if "landing" in args
        else None
    )
    inputs = _get_input_tables(spark, args.data) if "data" in args else None
    match args.command:
        case "load-erp":
            tables = args.tables or erp.list_landed_tables(landing)
            return erp.load_tables(
                tables,
                landing,
                raw.open,
                expected=policy.sources,
                min_sources=args.min_sources,
            )
        case "load-cube":
            cube.load_tables(landing, raw.open)
            return count_rows(
                {table: raw.read(table) for table in cube.FILE_PATTERNS}, "table_name"
            )
        case "load-hr":
            return count_rows(
                {hr.TABLE: hr.load_table(landing, raw.restricted)}, "table_name"
            )
        case "load-lists":
            loaded = lists.load_lists(landing, target.area("lists"))
            is_read_by_marts = is_in("table_name", filter(lists.list_file, loaded))
            return count_rows(loaded, "table_name").withColumn(
                "is_read_by_marts", is_read_by_marts
            )
        case "stage":
            return jobs.build_staging(landing, target, policy)
        case "stage-erp":
            tables = args.tables or erp.list_landed_tables(landing)
            erp.load_tables(tables, landing, raw.open, expected=policy.sources)
            return jobs.stage_erp_tables(
                tables, StagedErp(raw, inputs.read("erp_columns")), target
            )
        case "check-erp":
            tables = args.tables or erp.list_landed_tables(landing)
            return find_rejects(
                landing, tables, collect_declared_columns(inputs.read("erp_columns"))
            )
        case "merge-cube":
            return jobs.merge_cube_periods(landing, target)
        case "build":
            return jobs.build_marts(
                inputs, raw, target, now, policy, conform=args.conform
            )
        case "build-payroll":
            return jobs.build_marts(
                inputs, raw, target, now, policy, names=["payroll_facts", "accrued_pay"]
            )
        case "refresh-marts":
            return jobs.refresh_marts(inputs, landing, target, now, policy)
        case "refresh":
            return jobs.refresh(
                args.group,
                inputs,
                landing,
                target,
                now,
                policy,
                args.format,
                conform=args.conform,
            )
        case "refresh-cube":
            return jobs.refresh_cube(landing, target)
        case "refresh-lists":
            return jobs.refresh_lists(inputs, landing, target, now, policy)
        case "publish-sales":
            return publish_sales(
                inputs, target, Schemas(*args.schemas), now, policy, args.buckets
            )
        case "report":
            return jobs.rerun_reports(
                REPORT_GROUPS[args.group], target, now, policy, args.format
            )
        case "follow":
            table_name = args.live_table
            input_stream = read_inbox(
                spark,
                feeds.STREAM_SOURCE_TABLES[table_name],
                args.inbox,
                args.files_per_batch,
            )
            table, streaming_query = feeds.follow(
                table_name,
                input_stream,
                lambda: Warehouse(inputs, raw, _resolve_run_time(args), policy),
                target,
                args.every,
            )
            streaming_query.awaitTermination()
            return count_rows({table_name: table.read()}, "table_name")
    raise ValueError(f"Unknown command {args.command}")


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    result = run(session_builder(f"tallymill {args.command}").getOrCreate(), args)
    if getattr(args, "output", None):
        result.write.parquet(args.output)
    else:
        result.show(PREVIEW_ROWS, truncate=False)
