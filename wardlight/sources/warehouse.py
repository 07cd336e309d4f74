"""The raw, staging and marts layers, as namespaces of the Spark catalog."""

import re
import threading
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.descriptions import MODELS, column_descriptions
from wardlight.schema import LOAD_COLUMN, MONTH_COLUMN
from wardlight.scratch import observe_metrics
from wardlight.sources.files import Journal, SharedPath, escape_glob

UNPARTITIONED = "whole"

# Serializes journal and catalog updates across concurrent jobs.
_lock = threading.RLock()


def split_table_name(table: str) -> tuple[str, str]:
    """Split `layer.name`. Both are used in SQL and paths, so they must be plain identifiers."""
    match = re.fullmatch(r"([A-Za-z_]\w*)\.([A-Za-z_]\w*)", table, re.ASCII)
    if not match:
        raise ValueError(f"{table!r} is not a table name of the form layer.name")
    return match[1].lower(), match[2].lower()


def _quote_sql_literal(text: str) -> str:
    return "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"


def _columns_ddl(columns: Iterable[tuple[str, str]], model: str | None) -> str:
    """Build a DDL column list, with the model's descriptions as column comments."""
    descriptions = column_descriptions(model)
    return ", ".join(
        f"`{name}` {dtype}"
        + (
            f" COMMENT {_quote_sql_literal(descriptions[name])}"
            if name in descriptions
            else ""
        )
        for name, dtype in columns
    )


def _comment_clause(model: str | None) -> str:
    return f"COMMENT {_quote_sql_literal(MODELS[model])}" if model in MODELS else ""


@dataclass(frozen=True)
class PendingWrite:
    """A completed write that is not visible to readers until it is published."""

    table: str
    rows: DataFrame
    row_count: int
    entry: dict
    keeps_other_parts: bool


@dataclass(frozen=True)
class Warehouse:
    """Parquet tables named `layer.name`, stored under `<root>/<layer>/<name>`.

    Tables are partitioned by load or by month. New rows are written to an inactive folder, and one
    journal commit then publishes any number of pending writes atomically, so a failed write leaves
    every table unchanged. Each partition alternates between two folders, so a reader must finish
    before the second overwrite after it starts.

    The journal is the source of truth and the catalog mirrors it. Assumes a single writer process.
    """

    spark: SparkSession
    root: str
    raw_layer: str = "raw"
    staging_layer: str = "staging"
    marts_layer: str = "marts"

    @property
    def raw_table(self) -> str:
        """The name of the default target table for loads."""
        return f"{self.raw_layer}.service_requests"

    @property
    def staging_view(self) -> str:
        """The name of the view that the marts are built from."""
        return f"{self.staging_layer}.service_requests"

    def mart_table(self, name: str) -> str:
        """Return the qualified name of a table in the marts layer."""
        return f"{self.marts_layer}.{name}"

    @cached_property
    def _base(self) -> str:
        return SharedPath(self.spark, self.root).qualified()

    @cached_property
    def _journal(self) -> Journal:
        return Journal(SharedPath(self.spark, self._base) / "_journal")

    @cached_property
    def _in_catalog(self) -> dict[str, dict]:
        return {}

    def _entry(self, table: str) -> dict | None:
        return self._journal.state().get(".".join(split_table_name(table)))

    def _ensure_layer(self, table: str) -> None:
        layer, _ = split_table_name(table)
        location = _quote_sql_literal(f"{self._base}/{layer}")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION {location}")

    def _register(self, table: str, entry: dict) -> None:
        """Sync the table's catalog definition and partitions with its journal entry."""
        if self._in_catalog.get(table) == entry and self.spark.catalog.tableExists(
            table
        ):
            return
        self._ensure_layer(table)
        columns = _columns_ddl(
            [*entry["columns"], (entry["layout"], "STRING")], entry["model"]
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({entry['layout']}) "
            f"LOCATION {_quote_sql_literal('/'.join([self._base, *split_table_name(table)]))} "
            f"{_comment_clause(entry['model'])}"
        )
        partition_clauses = " ".join(
            f"PARTITION ({entry['layout']} = '{part}') LOCATION {_quote_sql_literal(f'{self._base}/{folder}')}"
            for part, folder in entry["parts"].items()
        )
        if partition_clauses:
            self.spark.sql(f"ALTER TABLE {table} ADD {partition_clauses}")
        self._in_catalog[table] = entry

    def attach(self, table: str, path: str, schema: StructType | None = None) -> None:
        """Register existing Parquet files as an external table for reading, without copying."""
        self._ensure_layer(table)
        location = SharedPath(self.spark, path).qualified()
        self.spark.catalog.createTable(table, location, "parquet", schema)

    def exists(self, table: str) -> bool:
        """Return whether `table` is a published table, an attached table or a view."""
        with _lock:
            if entry := self._entry(table):
                self._register(table, entry)
            return bool(entry) or self.spark.catalog.tableExists(table)

    def parts(self, table: str) -> list[str]:
        """Return the names of the table's published partitions (loads or months)."""
        return list((self._entry(table) or {}).get("parts", {}))

    def new_part(self, prefix: str) -> str:
        """Return an unpublished partition name for a load. A retried load gets the same name."""
        return f"{prefix}-{self._journal.steps()}"

    def has_rows(self, table: str) -> bool:
        """Return whether the table exists and is not empty."""
        return self.exists(table) and not self.read(table).isEmpty()

    def read(self, table: str, layout: bool = False) -> DataFrame:
        """Read a table or view, including its partition column if `layout` is set."""
        with _lock:
            if not self.exists(table):
                raise FileNotFoundError(
                    f"no table {table} is in the catalog or under {self.root}"
                )
            df = self.spark.table(table)
        return df if layout else df.drop(LOAD_COLUMN, MONTH_COLUMN)

    def snapshot(
        self, table: str, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a snapshot of a table or selected partitions, excluding loads published later."""
        entry = self._entry(table)
        if not entry:
            return self.read(table)
        folders = map(
            entry["parts"].get, entry["parts"] if partitions is None else partitions
        )
        reader = self.spark.read.schema(_columns_ddl(entry["columns"], None))
        return reader.parquet(
            *(escape_glob(f"{self._base}/{folder}") for folder in folders)
        )

    def draft(
        self,
        df: DataFrame,
        table: str,
        model: str | None = None,
        part: str | None = None,
        monthly: bool = False,
    ) -> PendingWrite:
        """Write `df` as a pending overwrite of the whole table, or only of partition `part`.

        A `monthly` table is partitioned by the month of `created_date` (YYYY-MM) and sorted by day.
        `model` selects the descriptions that are stored with the table.
        """
        layer, name = split_table_name(table)
        current_entry = self._entry(table)
        entry = {
            "columns": list(map(list, df.dtypes)),
            "layout": MONTH_COLUMN if monthly else LOAD_COLUMN,
        }
        if part and not re.fullmatch(r"[\w-]+", part, re.ASCII):
            raise ValueError(f"{part!r} cannot name a part")
        if (
            part
            and self.exists(table)
            and not (current_entry and entry.items() <= current_entry.items())
        ):
            raise ValueError(
                f"{table} is attached or has other columns, so it cannot be added to"
            )
        first_slot, second_slot = (
            f"{layer}/{name}/{part or UNPARTITIONED}/{slot}" for slot in (0, 1)
        )
        first_in_use = current_entry and any(
            folder.startswith(first_slot) for folder in current_entry["parts"].values()
        )
        folder = second_slot if first_in_use else first_slot
        path = f"{self._base}/{folder}"

        if monthly and not part:
            output_df, observation = observe_metrics(
                df.withColumn(MONTH_COLUMN, F.expr("left(string(created_date), 7)"))
                .hint("rebalance", MONTH_COLUMN)
                .sortWithinPartitions(MONTH_COLUMN, "created_date"),
                months=F.collect_set(MONTH_COLUMN),
            )
            # A dynamic overwrite would leave stale month partitions from the folder's last write.
            writer = output_df.write.option("partitionOverwriteMode", "static")
            writer.parquet(path, "overwrite", MONTH_COLUMN)
            partitions = {
                month: f"{folder}/{MONTH_COLUMN}={month}"
                for month in observation.get["months"]
            }
        else:
            sorted_df = df.sortWithinPartitions("created_date") if monthly else df
            output_df, observation = observe_metrics(sorted_df)
            output_df.write.parquet(path, "overwrite")
            partitions = {part or UNPARTITIONED: folder}
        written_df = (
            self.spark.read.schema(df.schema)
            .parquet(escape_glob(path))
            .drop(MONTH_COLUMN)
        )
        entry |= {
            "model": model or (current_entry or {}).get("model"),
            "parts": partitions,
        }
        return PendingWrite(
            f"{layer}.{name}", written_df, observation.get["rows"], entry, bool(part)
        )

    def publish(self, *pending_writes: PendingWrite) -> None:
        """Atomically commit all pending writes, creating tables and layers as needed."""
        with _lock:
            tables = self._journal.state()
            for pending in pending_writes:
                existing_partitions = tables.get(pending.table, {}).get("parts", {})
                retained_partitions = (
                    existing_partitions if pending.keeps_other_parts else {}
                )
                tables[pending.table] = pending.entry | {
                    "parts": retained_partitions | pending.entry["parts"]
                }
            self._journal.record(tables)
            for pending in pending_writes:
                self._register(pending.table, tables[pending.table])

    def write(self, df: DataFrame, table: str, model: str | None = None) -> int:
        """Atomically overwrite a table and return the number of rows written."""
        pending = self.draft(df, table, model)
        self.publish(pending)
        return pending.row_count

    def publish_view(
        self, view: str, query: str, columns: Iterable[str], model: str | None = None
    ) -> DataFrame:
        """Create or replace a view, which always shows the current rows of its tables."""
        self._ensure_layer(view)
        column_list = _columns_ddl(((name, "") for name in columns), model)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} ({column_list}) {_comment_clause(model)} AS {query}"
        )
        return self.spark.table(view)
