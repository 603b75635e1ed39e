"""Readers for the captured-event tables, each with its declared schema.

The tables are Parquet files named after the table under one directory. The
reader selects the declared columns with their declared types, so column
pruning and filters still reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared column names and types."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None):
    """Read one table, a Parquet file or a folder of them, as a stream with its declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A stream takes a single file only by a pattern; this one matches the table alone.
    return reader.parquet(table_path(tables_dir, f"{{{name}}}"))


class Tables:
    """The input tables under one directory, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    @property
    def listener_events(self) -> DataFrame:
        return read_table(self.spark, self.dir, "listener_events")

    @property
    def app_runs(self) -> DataFrame:
        return read_table(self.spark, self.dir, "app_runs")

    @property
    def conf_entries(self) -> DataFrame:
        return read_table(self.spark, self.dir, "conf_entries")

    @property
    def log_file_lines(self) -> DataFrame:
        return read_table(self.spark, self.dir, "log_file_lines")

    @property
    def storage_listing(self) -> DataFrame:
        return read_table(self.spark, self.dir, "storage_listing")
