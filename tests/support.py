"""Helpers for building small test tables and comparing results."""

import json
import math
import os
import random
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from wardlight.operators.staging import stage_requests
from wardlight.queries.duckdb_sql import prepend_definitions
from wardlight.schema import RAW_COLUMNS
from wardlight.sources.files import SharedPath
from wardlight.sources.tables import SCHEMAS, table_path

RAW_ARROW_SCHEMA = pa.schema([(name, pa.string()) for name in RAW_COLUMNS])


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def request(key: str | None = "1", **values: str | None) -> dict[str, str | None]:
    """Build a synthetic raw request row from valid defaults, overridden by `values`."""
    defaults = {
        "unique_key": key,
        "created_date": "2025-01-01T10:00:00.000",
        "agency": "AAA",
        "complaint_type": "Noise",
        "borough": "NORTH",
        "latitude": "40.7",
        "longitude": "-73.9",
        "ingested_at": "2025-02-01T00:00:00+00:00",
    }
    assert set(values) <= set(RAW_COLUMNS)
    return {**dict.fromkeys(RAW_COLUMNS), **defaults, **values}


def make_raw_arrow_table(rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), RAW_ARROW_SCHEMA)


def raw_table(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_raw_arrow_table(rows))


def make_staged_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return stage_requests(raw_table(spark, rows))


def generate_mutations(seeds: Sequence[str], alphabet: str, attempts: int) -> list[str]:
    """Return the seed strings plus up to `attempts` variants made by one to three random edits."""
    rng = random.Random(1)
    variants = set(seeds)
    for _ in range(attempts):
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        variants.add(text)
    return sorted(variants)


def evaluate(spark: SparkSession, expression: Column, **columns: Sequence) -> list:
    """Evaluate `expression` over the given columns and return the results in input order."""
    table = pa.table({name: pa.array(column) for name, column in columns.items()})
    df = spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )
    return [value for (value,) in df.select(expression).collect()]


def make_fetch_timestamp(day: int, second: int = 0) -> str:
    """Return an ISO 8601 fetch timestamp for the given day in February 2025."""
    return f"2025-02-{day:02}T00:00:{second:02}+00:00"


def write_ndjson(path: Path, *lines: dict | str) -> str:
    """Write an NDJSON file of rows and literal lines, and return its path."""
    texts = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in texts), "utf-8")
    return str(path)


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopping_at_note(number: int) -> Iterator[None]:
    """Simulate a crash in the enclosed job just before it writes its nth completion marker."""
    original_create_note = SharedPath.create_note
    call_counter = count(1)

    def create_or_crash(path: SharedPath, text: str = "") -> None:
        if next(call_counter) >= number:
            raise SimulatedCrash("stopped on purpose")
        original_create_note(path, text)

    with (
        patch.object(SharedPath, "create_note", create_or_crash),
        pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped on purpose"
        ),
    ):
        yield


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only `columns`."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_sort_key)


def run_duckdb_query(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB on the input tables in `data_dir` and return column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def run_reference_query(sql: str, data_dir: str) -> list[tuple]:
    """Run `sql` with the shared DuckDB definitions prepended and return its rows."""
    return run_duckdb_query(prepend_definitions(sql), data_dir)[1]


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values, then rounded floats, so floating-point error won't reorder rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.8g}") for value in row if isinstance(value, float)
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted


def assert_same_rows(got: Iterable[Sequence], wanted: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    got, wanted = (sorted(map(tuple, rows), key=_sort_key) for rows in (got, wanted))
    for left, right in zip(got, wanted):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(got) == len(wanted), f"{len(got)} rows, wanted {len(wanted)}"


def assert_rows(df: DataFrame, *wanted: Sequence) -> None:
    assert_same_rows(df.collect(), wanted)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns and rows as `sql` run on the tables in `data_dir`."""
    columns, rows = run_duckdb_query(sql, data_dir)
    assert sorted(df.columns) == sorted(columns)
    assert_same_rows(df.select(*columns).collect(), rows)
