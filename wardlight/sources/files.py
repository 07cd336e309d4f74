"""Path utilities and small metadata files for any file system that Spark can access."""

import json
import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class SharedPath:
    """A path on local disk, HDFS or an object store, resolved with the session's Hadoop config."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = path
        self.hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._text.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self.file_system.exists(self.hadoop_path)

    def is_folder(self) -> bool:
        """Return whether the path is a folder."""
        return self.file_system.isDirectory(self.hadoop_path)

    def qualified(self) -> str:
        """Return the absolute path, including its scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self.file_system.makeQualified(self.hadoop_path).depth()

    def create_note(self, text: str = "") -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self.hadoop_path.suffix(f".draft-{uuid.uuid4().hex}")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self.file_system.rename(temp_path, self.hadoop_path):
            raise OSError(f"could not create {self}")

    def read_note(self) -> str:
        """Read the text of a file written by `create_note`."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class Journal:
    """A commit log of atomic state snapshots, stored as JSON files numbered consecutively from 0.

    The latest commit is found by exponential search, never by listing the folder. Once it is
    cached, a single existence check detects whether there is a newer one.
    """

    def __init__(self, folder: SharedPath) -> None:
        self._folder = folder
        self._known: tuple[int, str] = 0, "{}"

    def _note(self, version: int) -> SharedPath:
        return self._folder / f"{version:012}.json"

    def _refreshed(self) -> tuple[int, str]:
        """Refresh the cache and return the commit count and the latest commit's JSON."""
        cached = self._known
        count, stride = cached[0], 1
        while self._note(count + stride - 1).exists():
            count, stride = count + stride, 2 * stride
        while stride := stride // 2:
            count += stride if self._note(count + stride - 1).exists() else 0
        if count > cached[0]:
            self._known = cached = count, self._note(count - 1).read_note()
        return cached

    def steps(self) -> int:
        """Return the number of commits."""
        return self._refreshed()[0]

    def state(self) -> dict:
        """Return a copy of the current state, which is empty before the first commit."""
        return json.loads(self._refreshed()[1])

    def record(self, state: dict) -> None:
        """Commit `state` as the current state."""
        version = self.steps()
        state_json = json.dumps(state)
        self._note(version).create_note(state_json)
        self._known = version + 1, state_json
