"""Parse raw string rows into typed requests, and provide row filters for downstream steps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions import rules
from wardlight.functions.text import fill_unknown
from wardlight.schema import CITY_BOUNDING_BOX, RAW_COLUMNS, BoundingBox

_TIMESTAMP_COLUMNS = [name for name in RAW_COLUMNS if name.endswith("_date")]
# Maps each staged column to its SQL expression over the raw column, in view column order.
_TYPED_COLUMNS = {
    "unique_key": "unique_key",
    **{f"{name}time": rules.parse_datetime_sql(name) for name in _TIMESTAMP_COLUMNS},
    **{name: name for name in RAW_COLUMNS if name not in _TIMESTAMP_COLUMNS},
    "borough": rules.normalize_sql("borough"),
    "latitude": rules.parse_double_sql("latitude"),
    "longitude": rules.parse_double_sql("longitude"),
}
STAGED_COLUMNS = (
    *_TYPED_COLUMNS,
    "is_closed",
    "has_valid_coordinates",
    "days_to_close",
    "is_late",
)


def _typed_projection() -> list[str]:
    """Build the first projection: parsed values and two flags that need the raw strings."""
    return [
        *(f"{expr} AS {name}" for name, expr in _TYPED_COLUMNS.items()),
        f"{rules.is_not_blank_sql('closed_date')} AS is_closed",
        "latitude IS NOT NULL AND longitude IS NOT NULL AS has_coordinates",
    ]


def _derived_projection(box: BoundingBox) -> list[str]:
    """Build the derived columns as a second projection, so that no value is parsed twice."""
    hours_sql = rules.hours_between_sql("created_datetime", "closed_datetime")
    in_box_sql = rules.inside_box_sql("latitude", "longitude", box)
    return [
        *_TYPED_COLUMNS,
        "is_closed",
        f"has_coordinates AND {in_box_sql} AS has_valid_coordinates",
        f"CASE WHEN closed_datetime >= created_datetime THEN {hours_sql} / 24D END AS days_to_close",
        "closed_datetime > due_datetime AS is_late",
    ]


def stage_requests(raw: DataFrame, box: BoundingBox = CITY_BOUNDING_BOX) -> DataFrame:
    """Parse raw rows into typed columns without dropping any. Unparseable values become null.

    Four columns are added:

    - `is_closed`: `closed_date` is not blank, regardless of `status`. Never null.
    - `has_valid_coordinates`: the point is in `box`; null if a parse failure leaves this unknown.
    - `days_to_close`: hour boundaries crossed until closure / 24; null if closed before created.
    - `is_late`: closed strictly after the due date; null if either timestamp is missing.

    Extra input columns are passed through and placed first. Missing raw columns are filled with
    null, so callers may prune columns beforehand. Supports streaming input and never shuffles.
    """
    extra_cols = [f"`{name}`" for name in raw.columns if name not in RAW_COLUMNS]
    missing_cols = [
        f"CAST(NULL AS STRING) AS {name}"
        for name in RAW_COLUMNS
        if name not in raw.columns
    ]
    aligned_df = raw.selectExpr("*", *missing_cols) if missing_cols else raw
    return aligned_df.selectExpr(*extra_cols, *_typed_projection()).selectExpr(
        *extra_cols, *_derived_projection(box)
    )


def build_staging_query(raw_table: str, box: BoundingBox = CITY_BOUNDING_BOX) -> str:
    """Build the SQL equivalent of `stage_requests` over a catalog table, for use as a view."""
    typed_sql = f"SELECT {', '.join(_typed_projection())} FROM {raw_table}"
    return f"SELECT {', '.join(_derived_projection(box))} FROM ({typed_sql})"


def filter_without_pushdown(staged: DataFrame, condition: Column) -> DataFrame:
    """Filter on parsed values while preventing predicate pushdown.

    Spark pushes a plain filter below the projection and then re-parses the string for every
    column reference. A generator that emits zero or one row is not pushed down.
    """
    filter_generator = F.explode(F.when(condition, F.array(F.lit(0))))
    return staged.withColumn("_kept", filter_generator).drop("_kept")


def filter_valid_created_time(staged: DataFrame) -> DataFrame:
    """Keep requests with a valid creation timestamp."""
    return filter_without_pushdown(staged, F.col("created_datetime").isNotNull())


def filter_valid_duration(staged: DataFrame) -> DataFrame:
    """Keep requests with valid created and closed timestamps, closed at or after creation."""
    return filter_without_pushdown(staged, F.col("days_to_close").isNotNull())


def filter_valid_coordinates(staged: DataFrame) -> DataFrame:
    """Keep requests with coordinates inside the city bounding box."""
    return filter_without_pushdown(staged, F.col("has_valid_coordinates"))


def normalize_labels(staged: DataFrame, *labels: str) -> DataFrame:
    """Trim the given label columns and replace blank values with UNKNOWN."""
    return staged.withColumns({name: fill_unknown(name) for name in labels})
