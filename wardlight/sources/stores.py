"""Crash-safe Parquet tables that are updated one batch at a time.

All table types store plain Parquet under `<folder>/data`. A batch is committed once it is recorded
in the journal under `<folder>/done`. Batch IDs must increase, and a single writer is assumed.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.operators.counting import union_all
from wardlight.operators.skew import broadcast_if_small, materialize_with_size
from wardlight.scratch import observe_metrics
from wardlight.sources.files import Journal, SharedPath, escape_glob

NO_BATCH = -1


class _BatchedTable:
    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.schema = schema if isinstance(schema, str) else schema.toNullable().toDDL()
        self._data = f"{folder.rstrip('/')}/data"
        self._journal = Journal(SharedPath(spark, folder) / "done")

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or `NO_BATCH`."""
        return self._journal.state().get("batch", NO_BATCH)

    def has_batch(self, batch: int) -> bool:
        """Return whether the batch is already committed. Only the last batch may be replayed."""
        last_committed = self.last_batch()
        if batch < max(last_committed, 0):
            raise ValueError(
                f"batch {batch} came after batch {last_committed}; was a checkpoint lost?"
            )
        return batch == last_committed

    def _scan(self, *folders: str) -> DataFrame:
        if not folders:
            return self.spark.sql(
                f"SELECT inline(NULL::ARRAY<STRUCT<{self.schema}>>) LIMIT 0"
            )
        paths = (escape_glob(f"{self._data}/{folder}") for folder in folders)
        return self.spark.read.schema(self.schema).parquet(*paths)


class AppendedTable(_BatchedTable):
    """An append-only table with one partition per batch.

    A partially written batch is invisible to readers and is overwritten on retry.
    """

    def append(self, df: DataFrame, batch: int) -> DataFrame:
        """Write `df` as the given batch unless already committed, and return that batch's rows."""
        if not self.has_batch(batch):
            df.write.mode("overwrite").parquet(f"{self._data}/batch={batch}")
            self._journal.record({"batch": batch})
        return self._scan(f"batch={batch}")

    def read(self, up_to: int | None = None) -> DataFrame:
        """Read the committed batches, optionally only up to and including batch `up_to`."""
        max_batch = (
            self.last_batch() if up_to is None else min(up_to, self.last_batch())
        )
        if max_batch == NO_BATCH:
            return self._scan()
        reader = self.spark.read.schema(f"{self.schema}, batch BIGINT")
        return (
            reader.parquet(escape_glob(self._data))
            .filter(F.col("batch") <= max_batch)
            .drop("batch")
        )


class PartitionedTable(_BatchedTable):
    """A summary table in which each batch rewrites only the affected partitions.

    A crash during an overwrite can lose a partition, so each partition has two slots. A batch
    writes to the inactive slot, and the journal records which slots are active. Each batch becomes
    visible to readers atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        partition_expr: Column,
    ) -> None:
        """`partition_expr` must evaluate to a non-null bucket number, month or plain word."""
        super().__init__(spark, folder, schema)
        self._partition = partition_expr.cast("string").alias("part")

    def _slots(self) -> dict[str, int]:
        return self._journal.state().get("slots", {})

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the committed rows, optionally limited to `partitions`."""
        selected_slots = (
            item
            for item in self._slots().items()
            if partitions is None or item[0] in partitions
        )
        return self._scan(
            *(f"part={part}/slot={slot}" for part, slot in selected_slots)
        )

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in `df`."""
        return {row.part for row in df.select(self._partition).distinct().collect()}

    def replace(self, partitions: Collection[str], df: DataFrame, batch: int) -> None:
        """Overwrite `partitions` with `df`, unless the batch is already committed.

        Rows may create new partitions, but must not belong to existing ones outside `partitions`.
        """
        if self.has_batch(batch):
            return
        slots = self._slots()
        in_first_slot = {part for part, slot in slots.items() if slot == 0}
        output_df, observation = observe_metrics(
            df.select("*", self._partition)
            .hint("rebalance", "part")
            .withColumn("slot", F.col("part").isin(in_first_slot).cast("int")),
            parts=F.collect_set("part"),
        )
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("part", "slot").parquet(self._data)

        written_slots = {
            part: int(part in in_first_slot) for part in observation.get["parts"]
        }
        retained_slots = {
            part: slot for part, slot in slots.items() if part not in partitions
        }
        if conflicts := written_slots.keys() & retained_slots.keys():
            raise ValueError(
                f"rows fall outside the partitions being replaced: {sorted(conflicts)}"
            )
        self._journal.record({"batch": batch, "slots": retained_slots | written_slots})

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: int,
    ) -> None:
        """Overwrite the partitions affected by `df` with `merge_fn(existing_rows, df)`."""
        partitions = set() if self.last_batch() == NO_BATCH else self.parts_of(df)
        self.replace(partitions, merge_fn(self.read(partitions), df), batch)


class KeyedTable(_BatchedTable):
    """A large merge-on-read table that supports sparse upserts by `unique_key`.

    Each batch is stored as a sorted *run* of only its own rows, range-partitioned by key. Readers
    take each key's rows from the latest run that contains it. Runs are compacted once the newer
    ones total a quarter of an older one, which keeps the run count and write amplification low.
    """

    GROWTH = 4
    # Up to this many keys are pushed down as an IN filter, so the scan can skip Parquet pages.
    LISTED_KEYS = 1000

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        within: Sequence[str] = (),
    ) -> None:
        """`within` lists secondary sort columns, which let a hot key span multiple files."""
        super().__init__(spark, folder, schema)
        self._order = ["unique_key", *within]

    def _runs(self) -> list[dict]:
        return self._journal.state().get("runs", [])

    def _resolved(
        self, runs: Sequence[dict], filter_fn: Callable = lambda df: df
    ) -> DataFrame:
        scans = [filter_fn(self._scan(run["folder"])) for run in runs]
        if len(scans) < 2:
            return scans[0] if scans else self._scan()
        indexed_scans = [
            scan.withColumn("run", F.lit(index)) for index, scan in enumerate(scans)
        ]
        latest_runs = (
            union_all(indexed_scans[1:])
            .groupBy(F.col("unique_key").alias("key"))
            .max("run")
        )
        latest_runs = broadcast_if_small(
            latest_runs.toDF("key", "last"), sum(r["key_bytes"] for r in runs[1:])
        )
        is_superseded = F.expr("unique_key = key AND run < last")
        retained_df = union_all(indexed_scans[:-1]).join(
            latest_runs, is_superseded, "left_anti"
        )
        return retained_df.drop("run").unionByName(scans[-1])

    def read(self) -> DataFrame:
        """Read the current rows. Filters are pushed down to the scan of every run."""
        return self._resolved(self._runs())

    def last_rows(self) -> DataFrame:
        """Read the last batch's rows, for incrementally updating downstream tables."""
        return self._resolved(self._runs()[-1:])

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `df`."""
        runs, key = self._runs(), F.col("unique_key")
        if not runs:
            return self._scan()
        keys, metrics = materialize_with_size(
            df.select(key).distinct(), "keys", first=F.min(key), last=F.max(key)
        )
        if metrics["rows"] <= self.LISTED_KEYS:
            in_key_list = key.isin([value for (value,) in keys.collect()])
            return self._resolved(runs, lambda scan: scan.filter(in_key_list))
        in_key_range = key.between(metrics["first"], metrics["last"])
        keys = broadcast_if_small(keys, metrics["bytes"])
        return self._resolved(
            runs,
            lambda scan: scan.filter(in_key_range).join(keys, "unique_key", "semi"),
        )

    def _write_run(self, df: DataFrame, run_index: int, slots: dict[str, int]) -> dict:
        """Overwrite the inactive one of `run_index`'s two slots and return the run's metadata."""
        slot = slots[str(run_index)] = 1 - slots.get(str(run_index), 1)
        folder = f"run-{run_index}-{slot}"
        sorted_df, observation = observe_metrics(
            df.repartitionByRange(*self._order).sortWithinPartitions(*self._order),
            key_bytes=F.zeroifnull(F.sum(F.octet_length("unique_key") + 48)),
        )
        sorted_df.write.mode("overwrite").parquet(f"{self._data}/{folder}")
        return {"folder": folder, **observation.get}

    def replace(self, df: DataFrame, batch: int) -> None:
        """Upsert `df`, replacing all rows for its keys, unless the batch is already committed."""
        if self.has_batch(batch):
            return
        runs, slots = self._runs(), self._journal.state().get("slots", {})
        for index, run in enumerate(runs[:-1]):
            if (
                self.GROWTH * sum(newer["rows"] for newer in runs[index + 1 :])
                >= run["rows"]
            ):
                runs = [
                    *runs[:index],
                    self._write_run(self._resolved(runs[index:]), index, slots),
                ]
                break
        runs.append(self._write_run(df, len(runs), slots))
        self._journal.record({"batch": batch, "runs": runs, "slots": slots})
