"""Spark data source for the paginated open-data API.

Pages are fetched on executors. The date range is split into periods, and each period's pages are
assigned round-robin to `lanes` tasks, so both long ranges and high-volume days are read in parallel.
"""

import json
import logging
import sys
import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from http.client import HTTPException
from itertools import count, pairwise
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from wardlight.operators.extraction import DateRange
from wardlight.schema import RAW_COLUMNS, RAW_SCHEMA, SOURCE_COLUMNS

log = logging.getLogger(__name__)

# Retryable HTTP status codes, and the backoff delay before each attempt to fetch a page.
RETRY_STATUSES = (429, 500, 502, 503, 504)
RETRY_BACKOFF_SECONDS = (0, 2, 4)
TIMEOUT_SECONDS = 60

_MAX_ERROR_BODY_BYTES = 500


class ApiError(RuntimeError):
    """Raised on a non-retryable HTTP status, exhausted retries or a malformed response."""


@dataclass
class PagePartition(InputPartition):
    """Input partition covering a period's pages where `page % lanes == first_page`."""

    start: date
    end: date
    first_page: int


def _decode_page(body: bytes) -> list[list[str | None]]:
    """Decode each record's source fields as strings, preserving the original number formatting."""
    try:
        records = json.loads(body)
        raw_records = json.loads(body, parse_int=str, parse_float=str)
    except ValueError as error:
        raise ApiError(f"the answer is not JSON: {error}") from error
    if not isinstance(records, list) or not all(
        isinstance(item, dict) for item in records
    ):
        raise ApiError("the answer is not a list of records")

    def to_string(value: object, raw_value: object) -> str | None:
        if raw_value is None or isinstance(raw_value, str):
            return raw_value
        return json.dumps(value, ensure_ascii=False, separators=(",", ":"))

    return [
        [to_string(record.get(name), raw_record.get(name)) for name in SOURCE_COLUMNS]
        for record, raw_record in zip(records, raw_records)
    ]


class PageReader(DataSourceReader):
    """Reader that fetches pages with retries. Override `send` to use a different transport."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self.endpoint = options["endpoint"]
        self.start = date.fromisoformat(options["start"])
        self.end = date.fromisoformat(options["end"])
        self.page_size = int(options["page_size"])
        self.lanes = int(options["lanes"])
        self.period_days = int(options["period_days"])
        self.period_cap = int(options["period_cap"])
        self.headers = {"Accept": "application/json", "User-Agent": "wardlight"}
        if options.get("token"):
            self.headers["X-App-Token"] = options["token"]

    def partitions(self) -> list[PagePartition]:
        day_offsets = range(0, (self.end - self.start).days, self.period_days)
        boundaries = [
            *(self.start + timedelta(days=offset) for offset in day_offsets),
            self.end,
        ]
        return [
            PagePartition(*period, first_page)
            for period in pairwise(boundaries)
            for first_page in range(self.lanes)
        ]

    def send(self, url: str) -> tuple[int | None, bytes]:
        """Send one request and return the HTTP status (None on a network error) and body."""
        try:
            with urlopen(
                Request(url, headers=self.headers), timeout=TIMEOUT_SECONDS
            ) as response:
                return response.status, response.read()
        except HTTPError as error:
            return error.code, error.read(_MAX_ERROR_BODY_BYTES)
        except (OSError, HTTPException) as error:
            return None, str(error).encode()

    def wait(self, seconds: int) -> None:
        """Sleep before a retry."""
        time.sleep(seconds)

    def fetch(self, partition: PagePartition, offset: int) -> list[list[str | None]]:
        """Fetch one page of records for the partition's period, retrying transient failures."""
        start_literal, end_literal = (
            f"'{day}T00:00:00'" for day in (partition.start, partition.end)
        )
        query = {
            "$select": ",".join(SOURCE_COLUMNS),
            "$where": f"created_date >= {start_literal} AND created_date < {end_literal}",
            "$order": "created_date,unique_key",
            "$limit": self.page_size,
            "$offset": offset,
        }
        for seconds in RETRY_BACKOFF_SECONDS:
            if seconds:
                self.wait(seconds)
            status, body = self.send(f"{self.endpoint}?{urlencode(query)}")
            if status == 200:
                return _decode_page(body)
            cause = "a network error" if status is None else f"status {status}"
            error_message = f"the page at offset {offset} from {partition.start} failed with {cause}"
            log.warning(error_message)
            if status is not None and status not in RETRY_STATUSES:
                break
        raise ApiError(f"{error_message}: {body.decode(errors='replace')}")

    def read(self, partition: PagePartition) -> Iterator[pa.RecordBatch]:
        for page in count(partition.first_page, self.lanes):
            offset = page * self.page_size
            if 0 < self.period_cap <= offset:
                return
            records = self.fetch(partition, offset)
            if records:
                ingestion_timestamps = [
                    datetime.now(UTC).isoformat(timespec="seconds")
                ] * len(records)
                columns = [
                    pa.array(values, pa.string())
                    for values in (*zip(*records), ingestion_timestamps)
                ]
                yield pa.record_batch(columns, names=RAW_COLUMNS)
            if len(records) < self.page_size:
                return


class RequestApiDataSource(DataSource):
    """Data source for raw API rows, with `ingested_at` set to each page's fetch time."""

    page_reader = PageReader

    def schema(self) -> StructType:
        return RAW_SCHEMA

    def reader(self, schema: StructType) -> PageReader:
        return self.page_reader(self.options)


def read_api(
    spark: SparkSession,
    endpoint: str,
    dates: DateRange,
    page_size: int = 1000,
    token: str | None = None,
    lanes: int = 2,
    period_days: int = 1,
    period_cap: int = 0,
    source: type[RequestApiDataSource] = RequestApiDataSource,
) -> DataFrame:
    """Read requests created in the date range. Every action on the result calls the API again.

    For trial extracts, `period_cap` limits the records per period, rounded up to a whole page.
    """
    if min(page_size, lanes, period_days) < 1 or period_cap < 0:
        raise ValueError(
            "page_size, lanes and period_days must be positive, and no cap negative"
        )
    # Pickle this module by value so that executors do not need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(source)
    return spark.read.format(source.name()).load(
        endpoint=endpoint,
        start=dates.start.isoformat(),
        end=dates.end.isoformat(),
        page_size=page_size,
        lanes=lanes,
        period_days=period_days,
        period_cap=period_cap,
        token=token or "",
    )
