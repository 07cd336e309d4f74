"""Command-line interface with one subcommand per job."""

import logging
import os
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlight.operators import profiles
from wardlight.operators.extraction import DateRange
from wardlight.operators.marts import MARTS
from wardlight.operators.reports import HOURLY_DIMENSIONS, SLICED_LABELS, Slicers
from wardlight.plans import build, cleaning, extract, profiling, release
from wardlight.plans.backfill import Backfill
from wardlight.plans.load import (
    LoadResult,
    LoadMode,
    LoadRefusedError,
    load_extracts,
    load_logged_runs,
    load_new_files,
)
from wardlight.plans.merging import IncrementalDailyBorough, RequestHistory
from wardlight.plans.refresh import refresh_from_files
from wardlight.plans.report import REPORT_TABLES, build_report_table
from wardlight.plans.star_schema import StarSchema
from wardlight.queries.catalog import QUERIES
from wardlight.schema import RAW_SCHEMA
from wardlight.scratch import scratch_scope
from wardlight.session import build_session
from wardlight.sources.files import SharedPath, escape_glob
from wardlight.sources.ndjson import arriving_lines
from wardlight.sources.tables import SCHEMAS
from wardlight.sources.warehouse import Warehouse
from wardlight.streaming.bursts import LocationBursts
from wardlight.streaming.job import arriving_files
from wardlight.streaming.loading import StageExtracts
from wardlight.streaming.requests import LatestVersions, OverdueRequests
from wardlight.streaming.volumes import DailyBorough, HourlyVolume, SurgeAlerts

log = logging.getLogger("wardlight")

TOKEN_ENV_VAR = "WARDLIGHT_API_TOKEN"
# Exit codes. An unhandled exception exits with Python's default of 1.
REFUSED, CHECKS_FAILED, PARTLY_LOADED = 2, 3, 4

# Streaming jobs that watch a single directory, as name -> (job class, stream reader).
_STREAMS = {
    "stage_extracts": (StageExtracts, arriving_lines),
    "daily_borough": (DailyBorough, arriving_files),
    "hourly_volume": (HourlyVolume, arriving_files),
    "surge_alerts": (SurgeAlerts, arriving_files),
    "location_bursts": (LocationBursts, arriving_files),
    "current_requests": (LatestVersions, arriving_files),
    "overdue_requests": (OverdueRequests, arriving_files),
}
_MAX_DISPLAY_ROWS = 50


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(
        spark, args.warehouse, args.raw_layer, args.staging_layer, args.marts_layer
    )


def _read_parquet(
    spark: SparkSession, path: str, schema: StructType | str = RAW_SCHEMA
) -> DataFrame:
    if not SharedPath(spark, path).exists():
        raise FileNotFoundError(f"no rows at {path}")
    return spark.read.schema(schema).parquet(escape_glob(path))


def _show_or_write(df: DataFrame, output_path: str | None = None) -> None:
    if not output_path:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif SharedPath(df.sparkSession, output_path).exists():
        raise FileExistsError(f"{output_path} already exists")
    else:
        df.write.parquet(output_path)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Write the requests created in a date range as an NDJSON extract."""
    date_range = DateRange(args.start, args.end)
    if args.source:
        source_df = _read_parquet(spark, args.source)
        extract.extract_window(
            source_df, date_range, args.out, args.cap, name=args.name
        )
    else:
        token = os.environ.get(TOKEN_ENV_VAR)
        extract.extract_from_api(
            spark,
            args.endpoint,
            date_range,
            args.out,
            args.cap,
            args.page_size,
            token,
            args.name,
        )


def _get_load_exit_code(result: LoadResult) -> int | None:
    result.log_check()
    return PARTLY_LOADED if result.rejected else None


def _load(spark: SparkSession, args: Namespace) -> int | None:
    """Load NDJSON extracts strictly into the raw table; the status is 4 if any is rejected."""
    warehouse = _warehouse(spark, args)
    return _get_load_exit_code(
        load_extracts(warehouse, args.extracts, args.table, args.mode, args.strict)
    )


def _load_new(spark: SparkSession, args: Namespace) -> int | None:
    """Append each extract of a folder to the raw table exactly once."""
    return _get_load_exit_code(
        load_new_files(_warehouse(spark, args), args.extracts, args.table)
    )


def _load_runs(spark: SparkSession, args: Namespace) -> int | None:
    """Append each completed run of a log of API calls to the raw table exactly once."""
    responses_df = _read_parquet(spark, args.calls, SCHEMAS["api_responses"])
    return _get_load_exit_code(
        load_logged_runs(_warehouse(spark, args), responses_df, args.table)
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Replace the raw table and all marts together; one bad line refuses the delivery."""
    warehouse = _warehouse(spark, args)
    release.publish_release(warehouse, args.extracts, args.table)
    _show_or_write(release.get_release_totals(warehouse, args.table))


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Run every profile of the raw table, store them as <table>_validation and show them."""
    report_df = profiling.store_validation_report(_warehouse(spark, args), args.table)
    for section in args.sections:
        _show_or_write(
            report_df.filter(report_df.section == section).drop("table_name")
        )


def _dictionary(spark: SparkSession, args: Namespace) -> None:
    """List every column of the warehouse with its type, assertions, nulls and meaning."""
    _show_or_write(
        profiling.build_data_dictionary(_warehouse(spark, args), args.table), args.out
    )


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split the raw table into <table>_clean and <table>_quarantine."""
    split = cleaning.quarantine(_warehouse(spark, args), args.table)
    _show_or_write(profiles.value_counts(split.set_aside, ["verdict"]))


def _build(spark: SparkSession, args: Namespace) -> None:
    """Publish the staging view and rebuild the marts."""
    _show_or_write(
        build.compute_mart_totals(
            build.build_marts(_warehouse(spark, args), args.table, args.marts)
        )
    )


def _check(spark: SparkSession, args: Namespace) -> int | None:
    """Run every data assertion; the exit status is 3 if any fails."""
    result = build.check_quality(_warehouse(spark, args), args.table)
    _show_or_write(
        result.report.orderBy("passed", "model_name", "test_name", "column_name")
    )
    return None if result.passed else CHECKS_FAILED


def _refresh(spark: SparkSession, args: Namespace) -> int | None:
    """Load, build and check in one run, and show the headline figures."""
    summary_df = refresh_from_files(_warehouse(spark, args), args.extracts, args.table)
    _show_or_write(summary_df)
    return PARTLY_LOADED if summary_df.first().files_rejected else None


def _report(spark: SparkSession, args: Namespace) -> None:
    """Give one table of the operations report, from the stored marts."""
    slicers = Slicers(
        **{field.name: getattr(args, field.name) for field in fields(Slicers)}
    )
    _show_or_write(
        build_report_table(_warehouse(spark, args), args.name, slicers, args.by),
        args.out,
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Fill the raw table with a range of months, skipping those already done."""
    backfill = Backfill(_warehouse(spark, args), args.out, args.table)
    backfill.run(_read_parquet(spark, args.source), args.first, args.last)
    _show_or_write(backfill.summary(args.first, args.last).orderBy("month_start"))


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge fetched rows into the current requests, their history and their daily mart."""
    updates_df = _read_parquet(spark, args.source)
    IncrementalDailyBorough(spark, args.folder).apply(updates_df, args.batch)
    RequestHistory(spark, args.folder).add(updates_df, args.batch)


def _star(spark: SparkSession, args: Namespace) -> None:
    """Take fetched rows into the report's dimension tables and daily facts."""
    star_schema = StarSchema(_warehouse(spark, args), args.folder)
    star_schema.load(_read_parquet(spark, args.source), args.batch)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from the files that arrive in a folder."""
    job_class, read_stream = _STREAMS[args.name]
    job = job_class(spark, args.folder)
    job.start(read_stream(spark, args.source), args.every).awaitTermination()
    _show_or_write(job.read())


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on the input tables of a folder."""
    _show_or_write(QUERIES[args.name](spark, args.data), args.out)


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _add_warehouse_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--warehouse", required=True, help="the folder that holds the layers"
    )
    command.add_argument(
        "--table", help="the raw table as layer.name (raw.service_requests)"
    )
    for layer in ("raw", "staging", "marts"):
        command.add_argument(
            f"--{layer}-layer", default=layer, help="the layer's namespace"
        )


def _add_extracts_option(command: ArgumentParser) -> None:
    command.add_argument("extracts", help="an NDJSON extract, or a folder of them")


def _add_source_option(command: ArgumentParser) -> None:
    command.add_argument("--source", required=True, help="Parquet files of raw rows")


def _add_folder_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--folder", required=True, help="where the job keeps its tables"
    )


def _add_batch_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--batch", required=True, type=int, help="counts up; repeat it to resume"
    )


def _add_out_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--out", help="write Parquet to this new folder instead of printing"
    )


def _add_extract_options(command: ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--endpoint", help=f"the API's URL; a token is read from {TOKEN_ENV_VAR}"
    )
    source_group.add_argument("--source", help="Parquet files of source rows")
    command.add_argument(
        "--start", required=True, type=date.fromisoformat, help="included"
    )
    command.add_argument(
        "--end", required=True, type=date.fromisoformat, help="excluded"
    )
    command.add_argument(
        "--out", required=True, help="the folder to put the extract in"
    )
    command.add_argument(
        "--name", help="the extract's name; by default it carries the range"
    )
    command.add_argument(
        "--cap", type=int, default=0, help="for a trial, the most rows to write"
    )
    command.add_argument(
        "--page-size", type=int, default=1000, help="records per API call"
    )


def _add_slicer_options(command: ArgumentParser) -> None:
    for flag in ("--first-day", "--last-day"):
        command.add_argument(flag, type=date.fromisoformat, help="included")
    for label in SLICED_LABELS:
        command.add_argument(
            f"--{label.replace('_', '-')}", action="append", help="repeatable"
        )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wardlight", description="Data jobs for city service requests."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_adders: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for add_options in option_adders:
            add_options(command)
        return command

    add_command("extract", _extract, _add_extract_options)

    load_parser = add_command(
        "load", _load, _add_extracts_option, _add_warehouse_options
    )
    load_parser.add_argument(
        "--mode", choices=[mode.value for mode in LoadMode], default="truncate"
    )
    load_parser.add_argument(
        "--all-or-nothing",
        action="store_true",
        dest="strict",
        help="refuse if any file is bad",
    )

    add_command("load-new", _load_new, _add_extracts_option, _add_warehouse_options)
    load_runs_parser = add_command("load-runs", _load_runs, _add_warehouse_options)
    load_runs_parser.add_argument("calls", help="Parquet files of logged API responses")
    add_command("publish", _publish, _add_extracts_option, _add_warehouse_options)

    profile_parser = add_command("profile", _profile, _add_warehouse_options)
    sections = list(profiling.SECTIONS)
    profile_parser.add_argument(
        "--sections", nargs="+", choices=sections, default=sections
    )

    add_command("dictionary", _dictionary, _add_warehouse_options, _add_out_option)
    add_command("quarantine", _quarantine, _add_warehouse_options)

    build_parser = add_command("build", _build, _add_warehouse_options)
    build_parser.add_argument("--marts", nargs="+", choices=MARTS, default=list(MARTS))

    add_command("check", _check, _add_warehouse_options)
    add_command("refresh", _refresh, _add_extracts_option, _add_warehouse_options)

    report_parser = add_command(
        "report", _report, _add_warehouse_options, _add_slicer_options, _add_out_option
    )
    report_parser.add_argument("name", choices=REPORT_TABLES)
    report_parser.add_argument(
        "--by", nargs="+", choices=HOURLY_DIMENSIONS, help="for hourly_breakdown"
    )

    backfill_parser = add_command(
        "backfill", _backfill, _add_source_option, _add_warehouse_options
    )
    backfill_parser.add_argument(
        "--out", required=True, help="the folder to put the monthly extracts in"
    )
    for flag in ("--first", "--last"):
        backfill_parser.add_argument(
            flag, required=True, type=_parse_month, help="YYYY-MM, included"
        )

    add_command(
        "merge", _merge, _add_source_option, _add_folder_option, _add_batch_option
    )
    add_command(
        "star",
        _star,
        _add_source_option,
        _add_folder_option,
        _add_batch_option,
        _add_warehouse_options,
    )

    stream_parser = add_command("stream", _stream, _add_folder_option)
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument(
        "--source", required=True, help="raw Parquet; NDJSON for stage_extracts"
    )
    stream_parser.add_argument(
        "--every", help="such as '1 minute'; by default, stop once caught up"
    )

    query_parser = add_command("query", _query, _add_out_option)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:29}{query.__doc__}" for name, query in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_scope(spark):
            return args.run(spark, args) or 0
    except (ValueError, FileExistsError, FileNotFoundError, LoadRefusedError) as exc:
        log.error("%s", exc)
        return REFUSED
