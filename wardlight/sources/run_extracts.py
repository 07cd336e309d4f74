"""Write one NDJSON extract per run, scaling to large numbers of runs.

Spark's writer commits partition folders sequentially on the driver, which takes far longer than
writing them when there are many small runs. Tasks therefore write small runs directly, each as a
single atomically renamed file. Spark's writer is the fallback for runs too large for one task,
extracts that already contain other files, and folders that Arrow cannot access.
"""

import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from wardlight.operators.skew import (
    broadcast_if_small,
    materialize_with_size,
    split_hot_keys,
)
from wardlight.sources.files import SharedPath

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Runs with more lines than this may be split across tasks. Affects performance, never results.
LARGE_RUN_LINES = 100_000

_PART_FILE_NAME = "part-00000.txt"


def _try_get_filesystem(folder: str) -> fs.FileSystem | None:
    """Return a file system rooted at `folder`, or None if it is missing or inaccessible."""
    try:
        if folder.startswith("file:"):
            file_system, path = fs.LocalFileSystem(), folder.removeprefix("file:")
        else:
            file_system, path = fs.FileSystem.from_uri(
                re.sub("^s3[an]:", "s3:", folder)
            )
        is_directory = file_system.get_file_info(path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return None
    return fs.SubTreeFileSystem(path, file_system) if is_directory else None


def _has_other_files(file_system: fs.FileSystem, extract_dir: str) -> bool:
    files = file_system.get_file_info(
        fs.FileSelector(extract_dir, allow_not_found=True)
    )
    return any(file.base_name != _PART_FILE_NAME for file in files)


def _write_atomically(
    file_system: fs.FileSystem, extract_dir: str, lines: Iterable[bytes]
) -> None:
    """Write to a hidden temporary file, then rename it, so that task retries are safe."""
    temp_path = f".draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, None, buffer_size=1 << 16) as file:
        for line in lines:
            file.write(line + b"\n")
    file_system.create_dir(extract_dir)
    file_system.move(temp_path, f"{extract_dir}/{_PART_FILE_NAME}")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    for batch in batches:
        yield from zip(batch["extract_id"].to_pylist(), batch["line"].to_pylist())


def _write_in_tasks(lines: DataFrame, folder: str) -> DataFrame:
    """Lazily write runs from within tasks and return the `extract_id` of each skipped run."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = _try_get_filesystem(folder)
        skipped_ids = []
        for extract_id, rows in groupby(_rows(batches), itemgetter(0)):
            extract_dir = f"extract_id={extract_id}"
            if file_system is None or _has_other_files(file_system, extract_dir):
                skipped_ids.append(extract_id)
            else:
                _write_atomically(file_system, extract_dir, map(itemgetter(1), rows))
        yield pa.record_batch({"extract_id": pa.array(skipped_ids, pa.int64())})

    return (
        lines.repartition("extract_id")
        .sortWithinPartitions("extract_id", "record_no")
        .selectExpr("bigint(extract_id) AS extract_id", "binary(line) AS line")
        .mapInArrow(write_partition, "extract_id BIGINT")
    )


def write_runs(lines: DataFrame, folder: str) -> None:
    """Write or overwrite `<folder>/extract_id=<id>` with each run's lines, sorted by `record_no`.

    Other extracts in the folder are left unchanged. `lines` is evaluated more than once.
    """
    target = SharedPath(lines.sparkSession, folder)
    target.file_system.mkdirs(target.hadoop_path)
    small_runs, large_runs = split_hot_keys(lines, ["extract_id"], LARGE_RUN_LINES)
    unwritten_ids = _write_in_tasks(small_runs, target.qualified())
    if large_runs is not None:
        unwritten_ids = unwritten_ids.union(large_runs.select("extract_id").distinct())
    fallback_ids, metrics = materialize_with_size(unwritten_ids, "unwritten")
    if metrics["rows"]:
        (
            lines.join(
                broadcast_if_small(fallback_ids, metrics["bytes"]),
                "extract_id",
                "left_semi",
            )
            .hint("rebalance", "extract_id")
            .sortWithinPartitions("extract_id", "record_no")
            .drop("record_no")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("extract_id")
            .text(folder)
        )
