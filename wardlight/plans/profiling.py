"""Warehouse profiling: the raw table validation report and the data dictionary."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, TimestampNTZType

from wardlight.operators import profiles
from wardlight.operators.assertions import KEYED_MODELS, REQUIRED_COLUMNS
from wardlight.operators.counting import tagged_union
from wardlight.operators.marts import MARTS
from wardlight.plans.build import ensure_staging
from wardlight.sources.warehouse import Warehouse


def _value_counts_section(
    *labels: str, top: int | None = None
) -> tuple[Callable, Sequence[str]]:
    return partial(profiles.value_counts, labels=labels, top=top), labels


# Validation report sections: section name -> (profile function, key columns).
SECTIONS: dict[str, tuple[Callable[[DataFrame], DataFrame], Sequence[str]]] = {
    "load_raw_append": (profiles.after_load, ()),
    "validate_raw_table": (profiles.validation, ()),
    "profile_schema": (profiles.schema, ("column_name",)),
    "profile_status": _value_counts_section("status"),
    "profile_borough": _value_counts_section("borough"),
    "profile_top_agencies": _value_counts_section("agency", "agency_name", top=20),
    "profile_top_complaints": _value_counts_section("complaint_type", top=25),
    "profile_closure_time": (profiles.closure_time, ()),
    "profile_hourly_volume": (profiles.hourly_volume, ("created_hour",)),
    "profile_duplicate_keys": (profiles.duplicate_keys, ("unique_key",)),
}
_VALUE_TYPES = {
    "number_value": "DOUBLE",
    "time_value": "TIMESTAMP_NTZ",
    "text_value": "STRING",
}


def _value_column(field: StructField) -> str:
    if isinstance(field.dataType, NumericType):
        return "number_value"
    return (
        "time_value" if isinstance(field.dataType, TimestampNTZType) else "text_value"
    )


def _unpivot_profile(profile_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot a profile to one row per key and measure so that all profiles share one schema."""

    def label_expr(field: StructField) -> str:
        is_timestamp = _value_column(field) == "time_value"
        return (
            f"replace(string({field.name}), ' ', 'T')" if is_timestamp else field.name
        )

    def measure_expr(field: StructField) -> str:
        values = (
            f"CAST({field.name if name == _value_column(field) else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in _VALUE_TYPES.items()
        )
        return f"struct('{field.name}' AS measure, {', '.join(values)})"

    first, second, *_ = (
        *(label_expr(profile_df.schema[key]) for key in keys),
        *["string(NULL)"] * 2,
    )
    measures = ", ".join(
        measure_expr(field) for field in profile_df.schema if field.name not in keys
    )
    labels = f"{first} AS label", f"{second} AS second_label"
    return profile_df.selectExpr(*labels, f"inline(array({measures}))")


def store_validation_report(
    warehouse: Warehouse, table: str | None = None, rows_loaded: int | None = None
) -> DataFrame:
    """Run all profiles on one snapshot of a raw table and write them to `<table>_validation`.

    The report also includes `rows_loaded`, the number of rows added by the last load.
    """
    table = table or warehouse.raw_table
    raw_df = warehouse.snapshot(table)
    results = {name: profile_fn(raw_df) for name, (profile_fn, _) in SECTIONS.items()}
    rows_loaded_col = F.lit(rows_loaded).cast("long").alias("rows_loaded")
    results["load_raw_append"] = results["load_raw_append"].select(rows_loaded_col, "*")
    sections = {
        name: _unpivot_profile(results[name], keys)
        for name, (_, keys) in SECTIONS.items()
    }
    report_df = tagged_union(sections, "section").select(
        F.lit(table).alias("table_name"), "*"
    )
    warehouse.write(report_df, f"{table}_validation")
    return warehouse.read(f"{table}_validation")


def _describe_columns(warehouse: Warehouse, model: str, table: str) -> DataFrame:
    df = warehouse.read(table)
    description = warehouse.spark.catalog.getTable(table).description

    def build_entry(field: StructField) -> Column:
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString().upper()).alias("data_type"),
            F.lit(field.name in REQUIRED_COLUMNS[model]).alias("not_null_tested"),
            F.lit(model in KEYED_MODELS and field.name == "unique_key").alias(
                "unique_tested"
            ),
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if({field.name} IS NULL) AS null_count"),
            F.lit(description).cast("string").alias("model_description"),
            F.lit(field.metadata.get("comment"))
            .cast("string")
            .alias("column_description"),
        )

    return df.agg(F.array(*map(build_entry, df.schema)).alias("entries")).select(
        F.inline("entries")
    )


def build_data_dictionary(
    warehouse: Warehouse, raw_table: str | None = None
) -> DataFrame:
    """Return catalog metadata, row counts and null counts for each raw, staging and mart column."""
    tables = {
        "raw": raw_table or warehouse.raw_table,
        "staging": warehouse.staging_view,
    }
    tables |= {name: warehouse.mart_table(name) for name in MARTS}
    ensure_staging(warehouse, raw_table)
    metadata = {
        model: _describe_columns(warehouse, model, tables[model]) for model in tables
    }
    return tagged_union(metadata, "model_name")
