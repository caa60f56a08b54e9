"""What the corpus operators share: input tables, label samples and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_fields(docs: DataFrame, made: Column, names: list[str]) -> DataFrame:
    """``docs`` with the fields of a struct as columns, in place of columns of the same names in any case."""
    field = unused_name(docs, "made")
    replaced = {n.lower(): n for n in names}
    present = [c.lower() for c in docs.columns]
    kept = [f"{field}.{replaced[c.lower()]}" if c.lower() in replaced else f"`{c}`" for c in docs.columns]
    return docs.withColumn(field, made).select(*kept, *(f"{field}.{n}" for n in names if n.lower() not in present))


def unused_name(docs: DataFrame, name: str) -> str:
    """``name`` with so many underscores before it that no column has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


class TooFewLabels(ValueError):
    """A classifier needs labelled texts of both classes."""


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of ids kept for evaluation: crc32 of the id as text, modulo 3, is 1."""
    third = F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3
    return F.coalesce(third == 1, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_bytes: int
) -> list[tuple[str, int]]:
    """Up to ``per_class`` (text, label) rows of each class, never held-out ones.

    The ids are drawn by hash before any text is read; at most ``2 * per_class``
    of them are broadcast.  Texts over ``max_bytes`` take no part in fitting,
    which bounds what reaches the driver to ``2 * per_class * max_bytes``.
    """
    known = labels.where(F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max(label).alias("_y"))
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    ids = known.where("_y = 0").orderBy(*order).limit(per_class)
    ids = ids.unionByName(known.where("_y = 1").orderBy(*order).limit(per_class))
    rows = (
        docs.select("doc_id", "text")
        .where(F.octet_length("text").between(1, max_bytes))
        .join(F.broadcast(ids), "doc_id")
        .orderBy("_y", *order, "text")
        .select("text", "_y")
    )
    return [(r[0], int(r[1])) for r in rows.collect()]
