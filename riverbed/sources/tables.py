"""Parquet tables addressed by folder and name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


#: A file stream skips new files that are this much older than the newest one seen. Files can land long after
#: they were dated, so none may count as too old.
MAX_FILE_AGE = "36500d"


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table folder or file as a stream, with the table's own schema.

    A file stream needs a directory or glob, so a single ``name.parquet`` file
    is addressed through a glob that matches it alone.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "*")
