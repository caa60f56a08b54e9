"""Readers of raw files under a prefix, at any depth.

``read_lines`` yields one row per physical line with its 1-based number, the
shape the log loader takes; ``read_bodies`` one row per file with its text.
A prefix may end inside a name, as in object stores: ``log/2018`` covers
``log/2018/11/a.json`` and ``log/2018-12.json`` alike, at any depth.
Each file is read whole by one task, which suits many small JSON files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_bodies(spark: SparkSession, prefix: str, pattern: str | None = None) -> DataFrame:
    reader = spark.read.option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    df = reader.text(prefix if prefix.endswith("/") else f"{prefix}*", wholetext=True)
    return df.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("body"))


def read_lines(spark: SparkSession, prefix: str, pattern: str | None = None) -> DataFrame:
    pieces = read_bodies(spark, prefix, pattern).select(
        "file_path", F.split(F.col("body"), r"\r?\n").alias("pieces")
    )
    # A final newline leaves one empty piece after it that is not a line.
    last = F.element_at("pieces", -1)
    lines = pieces.select(
        "file_path",
        F.when((F.size("pieces") > 1) & (last == ""), F.slice("pieces", 1, F.size("pieces") - 1))
        .otherwise(F.col("pieces"))
        .alias("lines"),
    )
    return lines.select("file_path", F.posexplode("lines").alias("pos", "line")).select(
        "file_path", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )
