"""Exact duplicates, whatever the case of A-Z, found with built-in functions only.

Texts are grouped by a 128-bit content hash and, within it, by the text itself:
the aggregation compares the bytes of texts whose hashes agree, so a collision
makes two groups.  Each task first folds its own copies into one row, so a text
that fills a third of the corpus reaches the shuffle once per task.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.session import stored


def normalised(text: Column) -> Column:
    """The text as it is compared: null as empty, A-Z in lower case and all else as it is."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def exact_duplicates(docs: DataFrame, content_hash=F.md5) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest ``doc_id`` stays; rows without an id
    come last, and of rows that repeat an id and a text one stays.  A null text
    counts as empty, and all empty texts are equal.  ``text_sha256`` is of the
    normalised text.  ``content_hash`` takes a binary column.
    """
    texts = docs.select(F.col("doc_id").alias("doc_id"), normalised(F.col("text")).alias("body"))
    texts = texts.withColumn("hash", content_hash(F.col("body").cast("binary")))
    groups = (
        texts.groupBy("hash", "body")
        .agg(F.count(F.lit(1)).alias("group_size"), F.max("doc_id").alias("keep_id"))
        .where("group_size > 1")
        .select("hash", F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"), "group_size", "keep_id")
    )
    groups = stored(groups, "equal-texts")
    rows = (
        texts.select("doc_id", "hash", F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"))
        .groupBy("doc_id", "hash", "text_sha256")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    rows = stored(rows, "text-hashes")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (
        rows.join(groups, ["hash", "text_sha256"], "left")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .select(
            "doc_id",
            keep.alias("keep_id"),
            F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
            (F.col("doc_id").eqNullSafe(keep) & (F.col("copy") == 1)).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, all columns; ids must be unique."""
    kept = exact_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
