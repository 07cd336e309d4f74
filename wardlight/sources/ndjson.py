"""Write, read and validate NDJSON extracts.

An extract is a single file or, as Spark writes it, a folder of part files. Readers here return
*lines*, rows of `file_name` and `line`, so that a large extract is distributed across many tasks.

NDJSON repeats every field name on every line, so bulk extracts are written as gzip part files. The
readers accept both compressed and uncompressed files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.json_text import get_line_error, parse_record
from wardlight.functions.text import is_blank, is_not_blank
from wardlight.operators.skew import prepare_lookup
from wardlight.schema import RAW_COLUMNS, RAW_SCHEMA
from wardlight.scratch import materialize, observe_metrics
from wardlight.sources.files import SharedPath, escape_glob

EXTRACT_SUFFIX = ".ndjson"

# Extracts from a partitioned write have the prefixed, escaped names of Spark's partition folders.
_PARTITION_PREFIX = "file_name="
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
# Gzip is not splittable, so cap the number of lines in each part file.
_COMPRESSION_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 250_000,
}
_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 256


def to_json_line(columns: Sequence[str] = RAW_COLUMNS) -> Column:
    """Serialize a row as a JSON object with sorted keys, omitting null values."""
    return F.to_json(F.struct(*sorted(columns)), {"ignoreNullFields": "true"})


def write_extract(rows: DataFrame, path: str, compressed: bool = True) -> int:
    """Write or overwrite one UTF-8 extract and return its row count."""
    if not path.endswith(EXTRACT_SUFFIX):
        # Require the suffix so that the parent folder of the extracts is never overwritten.
        raise ValueError(
            f"an extract's name must end in {EXTRACT_SUFFIX}, unlike {path}"
        )
    lines, observation = observe_metrics(rows.select(to_json_line(rows.columns)))
    lines.write.mode("overwrite").options(
        **(_COMPRESSION_OPTIONS if compressed else {})
    ).text(path)
    return observation.get["rows"]


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, unless the session already sets a limit.

    By default a task writes one extract at a time, so it first sorts and spills all its lines.
    """
    if is_unset := spark.conf.get(_CONCURRENT_WRITERS_SETTING, None) is None:
        spark.conf.set(_CONCURRENT_WRITERS_SETTING, _MAX_CONCURRENT_WRITERS)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_CONCURRENT_WRITERS_SETTING)


def write_extracts(
    rows: DataFrame, folder: str, names: Sequence[str]
) -> dict[str, int]:
    """Write or overwrite several extracts in one pass and return their row counts by path.

    Raw rows are partitioned by `file_name`, which must be in `names`. Other extracts in the
    folder are left unchanged.
    """
    # Add a blank line per extract so that empty extracts are also created or overwritten.
    blank_lines = rows.sparkSession.tvf.explode(F.lit(list(names))).withColumn(
        "line", F.lit("")
    )
    is_record = F.col("line") != ""
    lines, observation = observe_metrics(
        rows.select("file_name", to_json_line().alias("line")).union(blank_lines),
        sizes=F.array(
            *(F.count_if(is_record & (F.col("file_name") == name)) for name in names)
        ),
    )
    writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with _enable_concurrent_writers(rows.sparkSession):
        writer.options(**_COMPRESSION_OPTIONS).partitionBy("file_name").text(folder)
    return {
        f"{folder}/{_PARTITION_PREFIX}{name}": count
        for name, count in zip(names, observation.get["sizes"])
    }


def scan_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read raw rows from an extract known to be valid, such as one written by `write_extract`."""
    return spark.read.schema(RAW_SCHEMA).json(escape_glob(path), mode="FAILFAST")


def normalize_line(line: str) -> Column:
    """Normalize a line for `write_lines_as_extracts`, preserving its validation result."""
    # A reader would split a line at a line feed and drop a leading byte order mark. JSON treats a
    # carriage return like a line feed and ignores a leading space.
    single_line = F.replace(line, F.lit("\n"), F.lit("\r"))
    return F.when(
        single_line.startswith("\ufeff"), F.concat(F.lit(" "), single_line)
    ).otherwise(single_line)


def write_lines_as_extracts(
    lines: DataFrame, folder: str, in_order: bool = False
) -> None:
    """Write a DataFrame of lines to a new folder, as one extract per `file_name`.

    With `in_order`, each extract's lines are sorted by `line_no`.
    """
    partitioned_lines = (
        lines.orderBy("file_name", "line_no")
        if in_order
        else lines.hint("rebalance", "file_name")
    )
    writer = partitioned_lines.select(
        "file_name", normalize_line("line")
    ).write.options(**_COMPRESSION_OPTIONS)
    writer.partitionBy("file_name").text(folder)


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _entry(depth: int) -> Column:
    """Return the input file's path component directly below the folder at `depth`."""
    pattern = rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{depth}}}/([^/]++)"
    return _percent_decode(F.regexp_extract("_metadata.file_path", pattern, 1)).alias(
        "entry"
    )


def _extract_name() -> Column:
    entry = F.col("entry")
    partition_value = _percent_decode(
        F.substr(entry, F.lit(len(_PARTITION_PREFIX) + 1))
    )
    return (
        F.when(entry.startswith(_PARTITION_PREFIX), partition_value)
        .otherwise(entry)
        .alias("file_name")
    )


def _with_file_metadata(text: DataFrame, depth: int) -> DataFrame:
    """Tag each `line` with its extract, part file and split; `depth` is the extract's parent's."""
    lines = text.select(
        _entry(depth),
        F.col("_metadata.file_path").alias("part"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )
    return lines.select(_extract_name(), "part", "split", "line")


def _require_existing_path(spark: SparkSession, path: str) -> SharedPath:
    location = SharedPath(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"no extracts at {path}")
    return location


def list_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """List each `entry` in a folder of extracts with its `file_name`, without opening any file."""
    depth = _require_existing_path(spark, folder).depth()
    files = spark.read.load(escape_glob(folder), "binaryFile", recursiveFileLookup=True)
    return files.select(_entry(depth)).distinct().select("entry", _extract_name())


def read_lines(
    spark: SparkSession, path: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Read the lines of one extract or a folder of extracts, optionally limited to `names`.

    A folder is treated as a single extract if its name ends in `.ndjson`.
    """
    location = _require_existing_path(spark, path)
    is_single_extract = (
        path.rstrip("/").endswith(EXTRACT_SUFFIX) or not location.is_folder()
    )
    paths = (
        [path] if names is None else [f"{path.rstrip('/')}/{name}" for name in names]
    )
    text = spark.read.text(list(map(escape_glob, paths)), **_TEXT_OPTIONS)
    return _with_file_metadata(text, location.depth() - is_single_extract)


def arriving_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of extracts as they arrive in a folder."""
    text = spark.readStream.text(escape_glob(folder), **_TEXT_OPTIONS)
    return _with_file_metadata(text, SharedPath(spark, folder).depth())


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based `line_no` within each extract. `lines` must be unmodified reader output.

    Lines are numbered within each input split, then offset by the line counts of the preceding
    splits, so no file has to pass through a single task and only those counts are shuffled.
    """
    indexed_lines = materialize(
        lines.withColumn("seen", F.monotonically_increasing_id()), "lines"
    )
    split_keys = ["file_name", "part", "split"]
    split_sizes = indexed_lines.groupBy(*split_keys).agg(
        F.count("*").alias("size"), F.max("seen").alias("last_seen")
    )
    last_line_no = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("part", "split")
    )
    offsets = split_sizes.select(
        *split_keys, (last_line_no - F.col("last_seen")).alias("shift")
    )
    lines_with_offsets = indexed_lines.join(
        prepare_lookup(offsets, "shifts"), split_keys
    )
    return lines_with_offsets.selectExpr("file_name", "seen + shift AS line_no", "line")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a `fault` struct of `reason` and `field_name`, null for valid and blank lines."""
    return lines.withColumn("fault", get_line_error("line", RAW_COLUMNS))


def bad_lines(lines: DataFrame) -> DataFrame:
    """Return lines that would make a strict load reject their file, with the reason and field."""
    return (
        validate_lines(lines)
        .filter("fault IS NOT NULL")
        .select(*lines.columns, "fault.*")
    )


def judge_files(lines: DataFrame) -> DataFrame:
    """Validate each file and return its line counts, load outcome and loadable row count.

    `first_bad_line_no` is null unless `lines` has a `line_no` column.
    """
    line_no = "line_no" if "line_no" in lines.columns else "CAST(NULL AS BIGINT)"
    file_stats = (
        validate_lines(lines)
        .withColumn("is_bad", F.col("fault").isNotNull())
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_blank("line")).alias("blank_lines"),
            F.count_if("is_bad").alias("bad_lines"),
            F.expr(f"min(IF(is_bad, {line_no}, NULL)) AS first_bad_line_no"),
        )
    )
    return file_stats.selectExpr(
        "*",
        "IF(bad_lines = 0, 'loaded', 'rejected') AS outcome",
        "IF(bad_lines = 0, line_count - blank_lines, 0) AS loaded_rows",
    )


def parse_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse lines into raw rows, with the `keep` columns first. Lines must be valid or blank."""
    records = lines.filter(is_not_blank("line")).withColumn(
        "record", parse_record("line", RAW_SCHEMA)
    )
    return records.select(*keep, "record.*")
