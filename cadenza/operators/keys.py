"""Surrogate keys that stay unique across appends.

A key is the row's partition number and position
(``monotonically_increasing_id``) plus a start above every stored key; the
warehouse keeps that start as a small per-batch mark, so no load scans the
fact's key column.  No row moves to compute it: there is no global sort and
no single-task window.  A retried task regenerates the same
set of keys for its partition, so keys stay unique after executor loss.  Keys
are increasing but not dense, which the fact table allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_surrogate_key(df: DataFrame, name: str, start: int | Column = 0) -> DataFrame:
    start_col = start if isinstance(start, Column) else F.lit(int(start)).cast("long")
    return df.select((F.monotonically_increasing_id() + start_col).alias(name), "*")
