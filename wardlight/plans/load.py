"""Validate and load NDJSON extracts into the raw table. One invalid line rejects the whole file.

Alongside a raw table `<table>`, the `<table>_files` ledger records each submitted file's validation
result, and `<table>_refused` lists the rejected files of the last aborted all-or-nothing load.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.concurrency import run_concurrently
from wardlight.operators import profiles
from wardlight.operators.skew import broadcast_if_small, materialize_with_size
from wardlight.plans.extract import extract_logged_runs
from wardlight.schema import RAW_COLUMNS
from wardlight.scratch import materialize, materialize_with_metrics, new_scratch_path
from wardlight.sources import call_log, ndjson
from wardlight.sources.warehouse import PendingWrite, Warehouse

log = logging.getLogger(__name__)

# Target row count per output file when coalescing small extracts.
_ROWS_PER_FILE = 500_000


class LoadMode(StrEnum):
    """How a load handles a table that already has rows: overwrite, append or fail."""

    TRUNCATE = "truncate"
    APPEND = "append"
    IF_EMPTY = "if-empty"


class LoadRefusedError(RuntimeError):
    """Raised when a load is aborted before modifying the table."""


@dataclass(frozen=True)
class FileValidationResult:
    """Input lines and their validation results. `files` holds one result per file."""

    lines: DataFrame
    files: DataFrame
    accepted_files: int
    rejected_files: int
    verdict_bytes: int

    def _lines_of(self, outcome: str) -> DataFrame:
        file_names = self.files.filter(F.col("outcome") == outcome).select("file_name")
        return self.lines.join(
            broadcast_if_small(file_names, self.verdict_bytes), "file_name", "semi"
        )

    def accepted_rows(self) -> DataFrame:
        """Return one raw row per valid line of the files that passed validation."""
        return ndjson.parse_lines(self._lines_of("loaded"))

    def rejected_lines(self) -> DataFrame:
        """Return all lines of the rejected files, including the valid lines."""
        return self._lines_of("rejected")


@dataclass(frozen=True)
class LoadResult:
    """The result of loading files or runs. `rejected` counts invalid files or incomplete runs."""

    table: DataFrame
    rows_loaded: int
    accepted: int
    rejected: int

    @property
    def check(self) -> DataFrame:
        """Post-load table metrics. These are informational and never fail the load."""
        return profiles.after_load(self.table).selectExpr(
            f"{self.rows_loaded}L rows_loaded", "*"
        )

    def log_check(self) -> None:
        """Compute and log the post-load metrics. This requires a full table scan."""
        log.info("after the load: %s", self.check.first().asDict())


def validate_files(lines: DataFrame) -> FileValidationResult:
    """Validate each file in `lines` and log a warning if any are rejected."""
    is_rejected = F.col("outcome") == "rejected"
    files_df, metrics = materialize_with_size(
        ndjson.judge_files(lines),
        "files",
        rejected=F.count_if(is_rejected),
        example=F.min(F.when(is_rejected, F.col("file_name"))),
    )
    if metrics["rejected"]:
        log.warning("%(rejected)d files have bad lines, such as %(example)s", metrics)
    accepted_count = metrics["rows"] - metrics["rejected"]
    return FileValidationResult(
        lines, files_df, accepted_count, metrics["rejected"], metrics["bytes"]
    )


def fail_on_invalid_files(
    warehouse: Warehouse, validation: FileValidationResult, table: str
) -> None:
    """If any files were rejected, record them in `<table>_refused` and raise `LoadRefusedError`."""
    if validation.rejected_files:
        warehouse.write(
            validation.files.filter("outcome = 'rejected'"), f"{table}_refused"
        )
        raise LoadRefusedError(
            f"{validation.rejected_files} files have bad lines; {table}_refused names them all"
        )


def draft_empty_ledgers(
    warehouse: Warehouse,
    table: str,
    suffixes: Iterable[str] = ("files", "rejected", "runs"),
) -> list[PendingWrite]:
    """Prepare empty ledgers to publish with a raw table overwrite, so no stale entries remain."""
    ledgers = filter(warehouse.exists, (f"{table}_{suffix}" for suffix in suffixes))
    return [warehouse.draft(warehouse.read(name).limit(0), name) for name in ledgers]


def draft_files(
    warehouse: Warehouse,
    validation: FileValidationResult,
    table: str,
    part: str | None = None,
) -> list[PendingWrite]:
    """Return pending writes for the accepted rows, then the ledgers, as full tables or one `part`."""
    ledger_resets = (
        [] if part else draft_empty_ledgers(warehouse, table, ("rejected", "runs"))
    )
    accepted_df = validation.accepted_rows()
    write_args = [
        (accepted_df, table, "raw"),
        (validation.files, f"{table}_files", None),
    ]
    pending_writes = run_concurrently(
        warehouse.spark, lambda args: warehouse.draft(*args, part), write_args
    )
    return pending_writes + ledger_resets


def _build_load_result(
    warehouse: Warehouse, table: str, ledger_suffix: str, *counts: int
) -> LoadResult:
    log.info(
        "loaded %d rows; took %d and rejected %d, as %s_%s lists",
        *counts,
        table,
        ledger_suffix,
    )
    return LoadResult(warehouse.read(table), *counts)


def load_extracts(
    warehouse: Warehouse,
    path: str,
    table: str | None = None,
    mode: LoadMode = LoadMode.TRUNCATE,
    all_or_nothing: bool = False,
) -> LoadResult:
    """Load an extract or a folder of extracts into `table` (default: the warehouse's raw table).

    Rows are not deduplicated. Files with an invalid line are skipped, or abort the whole load if
    `all_or_nothing` is set. A failed load leaves the table and its ledger unchanged.
    """
    table = table or warehouse.raw_table
    mode = LoadMode(mode)
    lines = ndjson.read_lines(warehouse.spark, path)
    if mode is LoadMode.IF_EMPTY and warehouse.has_rows(table):
        raise LoadRefusedError(f"{table} already holds rows")
    validation = validate_files(lines)
    if all_or_nothing:
        fail_on_invalid_files(warehouse, validation, table)
    part = warehouse.new_part("files") if mode is LoadMode.APPEND else None
    raw_write, *ledger_writes = draft_files(warehouse, validation, table, part)
    warehouse.publish(raw_write, *ledger_writes)
    counts = raw_write.row_count, validation.accepted_files, validation.rejected_files
    return _build_load_result(warehouse, table, "files", *counts)


def _iter_batches(entries: DataFrame, batch_size: int) -> Iterator[list[str]]:
    """Yield sorted entry names in batches of at most `batch_size`."""
    remaining = entries = materialize(entries.select("entry"), "entries")
    while batch := [name for (name,) in remaining.orderBy("entry").take(batch_size)]:
        yield batch
        remaining = entries.filter(F.col("entry") > batch[-1])


def load_new_files(
    warehouse: Warehouse,
    folder: str,
    table: str | None = None,
    files_per_batch: int = 1000,
) -> LoadResult:
    """Append the extracts in `folder` that are not yet in the ledger, without reading the others.

    Each batch's rows and ledger entries are published atomically, so a file is loaded exactly once
    even if the load is interrupted. Lines from rejected files are written to `<table>_rejected`.
    """
    spark, table = warehouse.spark, table or warehouse.raw_table

    def load_batch(lines: DataFrame) -> tuple[int, int, int]:
        validation = validate_files(lines)
        part = warehouse.new_part("files")
        raw_write, ledger_write = draft_files(warehouse, validation, table, part)
        rejected_write = warehouse.draft(
            validation.rejected_lines(), f"{table}_rejected", part=part
        )
        warehouse.publish(raw_write, ledger_write, rejected_write)
        return raw_write.row_count, validation.accepted_files, validation.rejected_files

    new_files = ndjson.list_extracts(spark, folder)
    if has_ledger := warehouse.exists(f"{table}_files"):
        new_files = new_files.join(
            warehouse.read(f"{table}_files"), "file_name", "left_anti"
        )
    batch_counts = [
        load_batch(ndjson.with_line_numbers(ndjson.read_lines(spark, folder, entries)))
        for entries in _iter_batches(new_files, files_per_batch)
    ]
    if not batch_counts and not has_ledger:
        load_batch(
            spark.sql("SELECT '' AS file_name, 0L AS line_no, '' AS line LIMIT 0")
        )
    return _build_load_result(
        warehouse, table, "files", *map(sum, zip((0, 0, 0), *batch_counts))
    )


def load_logged_runs(
    warehouse: Warehouse, responses: DataFrame, table: str | None = None
) -> LoadResult:
    """Append the records of the call log's completed runs that have not been loaded yet.

    `<table>_runs` records each run's outcome. Incomplete runs are re-evaluated on the next load.
    """
    spark = warehouse.spark
    table = table or warehouse.raw_table
    existing_runs = (
        warehouse.read(f"{table}_runs") if warehouse.exists(f"{table}_runs") else None
    )
    if existing_runs is not None:
        responses = responses.join(
            call_log.completed_runs(existing_runs), "extract_id", "left_anti"
        )
    folder = new_scratch_path(spark, "extracts")
    published = extract_logged_runs(responses, folder)
    runs, metrics = materialize_with_metrics(
        call_log.audit_runs(published.steps),
        "runs",
        complete=F.expr("count_if(outcome = 'complete')"),
    )
    if existing_runs is not None:
        runs = runs.unionByName(existing_runs.join(runs, "extract_id", "left_anti"))
    num_partitions = max(
        spark.sparkContext.defaultParallelism, published.rows_written // _ROWS_PER_FILE
    )
    records = (
        ndjson.scan_extract(spark, folder).select(*RAW_COLUMNS).coalesce(num_partitions)
    )
    raw_write = warehouse.draft(records, table, "raw", warehouse.new_part("runs"))
    warehouse.publish(raw_write, warehouse.draft(runs, f"{table}_runs"))
    incomplete_count = metrics["rows"] - metrics["complete"]
    return _build_load_result(
        warehouse,
        table,
        "runs",
        raw_write.row_count,
        metrics["complete"],
        incomplete_count,
    )
