"""Streaming file source helpers and the base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardlight.schema import RAW_SCHEMA
from wardlight.scratch import scratch_scope
from wardlight.sources.files import SharedPath, escape_glob

_STATE_STORE = "spark.sql.streaming.stateStore"
# Keep state on disk in RocksDB and checkpoint only each batch's changelog.
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def arriving_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str = RAW_SCHEMA,
    file_format: str = "parquet",
    batch_bytes: int = 64 * 2**30,
) -> DataFrame:
    """Read a single file, or the files arriving in a folder, as a streaming DataFrame.

    `batch_bytes` limits the input per micro-batch, so a large backlog is processed incrementally.
    """
    pattern = escape_glob(path.rstrip("/"))
    location = SharedPath(spark, path)
    if location.exists() and not location.is_folder():
        # The file source accepts a single file only as a glob pattern.
        folder, _, name = escape_glob(location.qualified()).rpartition("/")
        pattern = f"{folder}/{{{name}}}"
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return reader.load(pattern, file_format)


def deduplicate_stream(
    stream_df: DataFrame, columns: Sequence[str], num_salts: int = 64
) -> DataFrame:
    """Emit each distinct combination of `columns` once, in the batch where it first appears.

    Spark versions this state by batch ID. A single `dropDuplicates` would shuffle every copy
    of a row to one task, so rows are first deduplicated within salt buckets.
    """
    salted_df = stream_df.select(
        *columns, (F.spark_partition_id() % num_salts).alias("lane")
    )
    return salted_df.dropDuplicates().drop("lane").dropDuplicates()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply `_STATE_SETTINGS` to queries started in the block, unless the session sets its own."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoint under `folder`.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. The tables
    track committed batch IDs, so each batch takes effect exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Update the stored tables with one micro-batch of prepared rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def _apply_in_scope(self, batch_df: DataFrame, batch: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df, batch)

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with `every` as its trigger interval, such as "1 minute".

        Without an interval, the query processes all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._apply_in_scope)
        )
        with _use_rocksdb_state_store(self.spark):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the output table."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _hold(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a batch to Parquet for reuse, overwriting the previous batch."""
        path = f"{self.folder}/incoming"
        batch_df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(batch_df.schema).parquet(escape_glob(path))
