"""Persist each model as a directory of small Parquet tables that are easy to inspect."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.sources.files import escape_glob


def store_table(df: DataFrame, model_dir: str, table_name: str) -> DataFrame:
    """Write or overwrite a model table and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(f"{model_dir}/{table_name}")
    return load_table(df.sparkSession, model_dir, table_name)


def load_table(spark: SparkSession, model_dir: str, table_name: str) -> DataFrame:
    """Read a model table."""
    return spark.read.parquet(escape_glob(f"{model_dir}/{table_name}"))
