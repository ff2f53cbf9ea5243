"""Command-line interface. See ``python -m skyfurrow --help``."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyfurrow.jobs import batch, dashboard, models
from skyfurrow.plans.index import get_queries_by_name, writes_output
from skyfurrow.settings import build_session
from skyfurrow.sources.catalog import DEFAULT_DATABASE
from skyfurrow.sources.csv_files import read_event_csv, get_report_path
from skyfurrow.sources.folders import MissingInputError, qualify_path
from skyfurrow.sources.headed_files import MAX_WHOLE_FILE_BYTES, read_file_folder
from skyfurrow.sources.large_csv import read_large_csv
from skyfurrow.sources.raw_logs import LOG_ENCODING, read_upload_folder
from skyfurrow.sources.workspace import Workspace

_MAX_DISPLAY_ROWS = 20


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, show the first rows of its result and return the exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in get_queries_by_name().items():
            print(f"{name:34}{query.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("skyfurrow").setLevel(logging.INFO)
    try:
        options.run(spark or build_session(options.master), options).show(
            _MAX_DISPLAY_ROWS, truncate=40
        )
    except MissingInputError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = get_queries_by_name()[options.name]
    result = query(
        spark, options.data, *([options.output] if writes_output(query) else [])
    )
    if options.save is None:
        return result
    result.write.parquet(options.save)
    return spark.read.parquet(options.save)


def _run_batch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    workspace = _create_workspace(spark, options)
    if options.replace_all:
        logs = read_event_csv(
            spark, options.logs, code_page=LOG_ENCODING, hive_text=True
        )
        events = batch.land_as_csv(logs, workspace)
    else:
        events = batch.ingest_uploads(
            read_upload_folder(spark, options.logs), workspace
        )
    export = (
        batch.export_work_report
        if options.report == "work"
        else batch.export_drone_report
    )
    return export(batch.rebuild_analytics(events, workspace), workspace)


def _run_dashboard(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    workspace = _create_workspace(spark, options)
    report_panels = dashboard.build_report_panels(
        spark, get_report_path(workspace.folder(batch.DRONE_REPORT))
    )
    stored_panels = workspace.replace_table("dashboard_report", report_panels)
    try:
        files = read_file_folder(spark, options.files)
    except MissingInputError as error:
        logging.getLogger(__name__).warning("Skipping the event panels. %s", error)
        return stored_panels
    large_file_events = read_large_csv(
        spark, options.files, larger_than=MAX_WHOLE_FILE_BYTES
    )
    event_panels = dashboard.refresh_event_panels(files, workspace, large_file_events)
    return event_panels.unionByName(stored_panels, allowMissingColumns=True)


def _run_training(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    workspace = _create_workspace(spark, options)
    table = options.table or workspace.find_table(batch.ANALYTICS_TABLE)
    models.train_event_classifier(workspace, table)
    return batch.report_processing_time(workspace, table)


def _create_workspace(spark: SparkSession, options: argparse.Namespace) -> Workspace:
    return Workspace(spark, qualify_path(spark, options.output), options.database)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyfurrow", description="Drone swarm analytics."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    query_parser = subparsers.add_parser(
        "query", help="run a named query over a folder of Parquet tables"
    )
    query_parser.add_argument("name", choices=get_queries_by_name(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    query_parser.add_argument(
        "--output", help="where a query that publishes keeps its tables and files"
    )
    query_parser.add_argument(
        "--save", help="a new folder to write the result to, as Parquet"
    )
    query_parser.set_defaults(run=_run_query)

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", required=True, help="the folder for tables and reports"
    )
    output_parser.add_argument("--database", default=DEFAULT_DATABASE)

    batch_parser = subparsers.add_parser(
        "batch", parents=[output_parser], help="take logs to a CSV report"
    )
    batch_parser.add_argument(
        "--logs", required=True, help="a Windows-1251 log, or a folder of them"
    )
    batch_parser.add_argument("--report", choices=["drones", "work"], default="drones")
    batch_parser.add_argument(
        "--replace-all",
        action="store_true",
        help="use these logs alone instead of adding them to earlier ones; takes files over 2 GB",
    )
    batch_parser.set_defaults(run=_run_batch)

    dashboard_parser = subparsers.add_parser(
        "dashboard", parents=[output_parser], help="refresh the panel tables"
    )
    dashboard_parser.add_argument(
        "--files", required=True, help="a CSV of events, or a folder of them"
    )
    dashboard_parser.set_defaults(run=_run_dashboard)

    train_parser = subparsers.add_parser(
        "train", parents=[output_parser], help="train the event classifier"
    )
    train_parser.add_argument(
        "--table", help="a catalog table of events; by default the last batch's"
    )
    train_parser.set_defaults(run=_run_training)
    return parser
