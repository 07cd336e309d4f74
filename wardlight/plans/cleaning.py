"""Jobs that deduplicate a raw table and quarantine invalid or superseded rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.operators.versions import newest, filter_unkeyed_rows, with_verdict
from wardlight.scratch import materialize
from wardlight.sources.warehouse import Warehouse


@dataclass(frozen=True)
class SplitResult:
    """The stored tables of retained and excluded rows produced by splitting a raw table."""

    kept: DataFrame
    set_aside: DataFrame


def deduplicate(warehouse: Warehouse, raw_table: str | None = None) -> SplitResult:
    """Write each request's latest row to `<table>_latest` and blank-key rows to `<table>_unkeyed`.

    `version_count` is the number of input rows for the request, including exact duplicates.
    """
    table = raw_table or warehouse.raw_table
    raw_df = warehouse.read(table)
    warehouse.write(newest(raw_df, version_count=F.count("*")), f"{table}_latest")
    warehouse.write(filter_unkeyed_rows(raw_df), f"{table}_unkeyed")
    return SplitResult(
        warehouse.read(f"{table}_latest"), warehouse.read(f"{table}_unkeyed")
    )


def quarantine(warehouse: Warehouse, raw_table: str | None = None) -> SplitResult:
    """Write rows that pass every assertion to `<table>_clean` and the rest to `<table>_quarantine`.

    Quarantined rows keep all columns plus `verdict`. Raises if input and output row counts differ.
    """
    table = raw_table or warehouse.raw_table
    raw_df = warehouse.read(table)
    classified_df = materialize(with_verdict(raw_df), "judged")
    clean_count = warehouse.write(
        classified_df.filter("verdict = 'clean'").drop("verdict"), f"{table}_clean"
    )
    quarantined_count = warehouse.write(
        classified_df.filter("verdict != 'clean'"), f"{table}_quarantine"
    )
    if clean_count + quarantined_count != (total := raw_df.count()):
        raise RuntimeError(
            f"{clean_count} clean and {quarantined_count} quarantined rows do not add up to {total}"
        )
    return SplitResult(
        warehouse.read(f"{table}_clean"), warehouse.read(f"{table}_quarantine")
    )
