"""Readers of the Parquet tables a job starts from.

Every reader applies the declared schema instead of trusting the file's, so
column pruning and filters reach the Parquet scan and a drifted file fails fast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cadenza import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed activity log (``staging_events`` rows)."""
    return read_table(spark, data_dir, "event_log", schemas.LOG_SCHEMA)


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed song catalog (``staging_songs`` rows)."""
    return read_table(spark, data_dir, "song_catalog", schemas.CATALOG_SCHEMA)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw JSON Lines log files, one row per physical line."""
    return read_table(spark, data_dir, "log_lines", schemas.RAW_LOG_LINES)


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalog files, one row per file with its whole text."""
    return read_table(spark, data_dir, "song_files", schemas.RAW_SONG_FILES)


def log_jsonpaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSONPath mapping of the log load, one row per staging column."""
    return read_table(spark, data_dir, "log_jsonpaths", schemas.LOG_JSONPATHS)
