"""Streaming ingestion of NDJSON lines into typed staging tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.staging import stage_requests
from wardlight.sources.ndjson import bad_lines, with_line_numbers, parse_lines
from wardlight.sources.stores import AppendedTable
from wardlight.streaming.job import StreamJob


class LoadAndStage(StreamJob):
    """Appends valid lines as staged rows and quarantines invalid ones so the query keeps running.

    The stream has `line_id`, `file_name`, `line_no` and `line`. Unlike in a batch load, an invalid
    line does not reject its file, whose other lines may already have been committed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        staged_schema = stage_requests(spark.range(0).toDF("line_id")).schema
        self._staged = AppendedTable(spark, f"{self.folder}/staged", staged_schema)
        self._quarantine = AppendedTable(
            spark,
            f"{self.folder}/quarantine",
            "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING, "
            "reason STRING, field_name STRING",
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        invalid_df = self._quarantine.append(bad_lines(batch_df), batch)
        # An anti join against the few invalid lines is cheaper than revalidating every line.
        valid_df = batch_df.join(invalid_df, ["line_id", "line"], "left_anti")
        self._staged.append(
            stage_requests(parse_lines(valid_df, keep=["line_id"])), batch
        )

    def read(self) -> DataFrame:
        return self._staged.read()

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their file name, line number and rejection reason."""
        return self._quarantine.read()


class StageExtracts(LoadAndStage):
    """`LoadAndStage` for NDJSON files in a landing folder, read with `ndjson.arriving_lines`."""

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        line_id = F.xxhash64("file_name", "line_no").alias("line_id")
        super().apply(with_line_numbers(batch_df).select(line_id, "*"), batch)
