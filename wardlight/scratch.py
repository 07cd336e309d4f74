"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Results that are reused or feed an iterative computation are written here as Parquet. This truncates
lineage, tolerates executor loss and gives the optimizer accurate size statistics.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardlight.sources.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_lock = threading.Lock()
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    with _lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None)
            or spark.sparkContext.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wardlight-"))
        return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    path = f"{get_scratch_root(spark)}/wardlight-{label}-{uuid.uuid4().hex}"
    if (scoped_paths := _scoped_folders.get()) is not None:
        scoped_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the intermediate tables created within this context."""
    scoped_paths: list[str] = []
    token = _scoped_folders.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scoped_paths:
            shared_path = SharedPath(spark, path)
            shared_path.file_system.delete(shared_path.hadoop_path, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write `df` to Parquet and return a DataFrame that reads it back."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def observe_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Return `df` and an observation of its row count (`rows`) and aggregates, populated on write."""
    observation = Observation()
    metrics = (expr.alias(name) for name, expr in aggregates.items())
    return df.observe(observation, F.count("*").alias("rows"), *metrics), observation


def materialize_with_metrics(
    df: DataFrame, label: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and also return the row count (`rows`) and aggregates observed on write."""
    observed_df, observation = observe_metrics(df, **aggregates)
    return materialize(observed_df, label), observation.get
