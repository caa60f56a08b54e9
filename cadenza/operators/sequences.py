"""Ordered scans per key that stay parallel when one key is huge.

A plain ``lag`` over ``Window.partitionBy(user)`` sends all of a user's rows to
one task; with one account holding a third of the log that task holds a third
of the data.  Here the window is partitioned by the key *and* a time bucket
(an hour of ``ts`` by default).  Each bucket's first row then takes its
predecessor from a per-bucket summary: one row per (key, bucket), whose own
window per key has at most as many rows as the span has buckets.  The result
equals the single-window ``lag`` exactly, provided rows are ordered by the
bucketed time column first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def time_bucket(ts_ms: Column | str, width_ms: int = HOUR_MS) -> Column:
    c = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return F.floor(c / F.lit(width_ms)).cast("long")


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    carry: list[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: its value on the previous row.

    Rows are ordered within each key by ``order`` (ascending, a total order);
    ``bucket`` must be non-decreasing in that order.  The first row of a key
    gets NULLs.
    """
    b = "_bucket"
    rows = df.withColumn(b, bucket)
    in_bucket = Window.partitionBy(*keys, b).orderBy(*order)
    rows = rows.withColumn("_pos", F.row_number().over(in_bucket))
    for c in carry:
        rows = rows.withColumn(f"{prefix}{c}", F.lag(c).over(in_bucket))

    last = rows.groupBy(*keys, b).agg(
        F.max_by(F.struct(*carry), F.struct(*order)).alias("_last")
    )
    across = Window.partitionBy(*keys).orderBy(b)
    carried = last.select(*keys, b, F.lag("_last").over(across).alias("_carried"))

    out = rows.join(carried, keys + [b], "left")
    for c in carry:
        out = out.withColumn(
            f"{prefix}{c}",
            F.when(F.col("_pos") == 1, F.col(f"_carried.{c}")).otherwise(F.col(f"{prefix}{c}")),
        )
    return out.drop("_pos", "_carried", b)


def with_running_max(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    bucket: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the largest non-null ``value`` on this or any earlier row.

    Used to carry the start of the current run (or session) forward to every
    row of it, bucket-parallel like ``with_previous``.
    """
    b = "_bucket"
    rows = df.withColumn(b, bucket)
    in_bucket = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn(name, F.max(value).over(in_bucket))

    per_bucket = rows.groupBy(*keys, b).agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*keys, b, F.max("_bmax").over(before).alias("_carried"))

    out = rows.join(carried, keys + [b], "left")
    out = out.withColumn(name, F.greatest(F.col(name), F.col("_carried")))
    return out.drop("_carried", b)
