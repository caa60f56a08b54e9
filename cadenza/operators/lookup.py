"""Equi-join of a large fact stream against a lookup table, skew-safe.

The lookup side is broadcast only after its actual size has been measured and
found under the limit.  Of a larger one, the rows of the keys that most facts
ask for are broadcast, so those facts stay where they are; only the others are
shuffled.  Those go without the texts they are joined on: a hash stands for these
once no two keys are found to share one.  Keys among these that still carry an outsized share of the facts are
salted: their fact rows are spread over ``salt_buckets`` sub-keys and their
lookup rows are copied to each, so one hot artist or title never lands in a
single task.  Join results are identical either way: it only changes where a
pair meets.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.session import stored

DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
#: The rows of frequent keys may take this part of what a whole lookup table may take.
FREQUENT_SHARE = 4


def _row_bytes(df: DataFrame) -> Column:
    widths: list[Column] = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            widths.append(F.coalesce(F.octet_length(c), F.lit(0)).cast("long") + F.lit(8))
        else:
            widths.append(F.lit(8))
    return sum(widths[1:], widths[0])


def measured_bytes(df: DataFrame) -> int:
    """Exact payload size of ``df``: UTF-8 bytes of text plus 8 per other value."""
    total = df.select(_row_bytes(df).alias("w")).agg(F.sum("w")).first()[0]
    return int(total or 0)


def _equal_keys(left: DataFrame, right: DataFrame, lkeys: list[str], rkeys: list[str]) -> Column:
    cond = None
    for lk, rk in zip(lkeys, rkeys):
        c = left[lk] == right[rk]
        cond = c if cond is None else cond & c
    return cond


def key_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` per key without NULL; combined before the shuffle, so no hot key gathers in one task."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return df.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("_count"))


def hot_keys(counts: DataFrame, keys: list[str], max_hot: int = 1000, settled: DataFrame | None = None) -> DataFrame:
    """Keys holding more than 1/``max_hot`` of the counted rows (at most ``max_hot``), without ``settled`` ones."""
    total = counts.agg(F.sum("_count")).first()[0] or 0
    threshold = max(1, total // max_hot)
    hot = counts.where(F.col("_count") > F.lit(threshold)).select(*keys)
    if settled is not None:
        hot = hot.join(settled, keys, "left_anti")
    schema = T.StructType([counts.schema[k] for k in keys])
    return counts.sparkSession.createDataFrame(hot.collect(), schema)


def frequent_rows(counts: DataFrame, lookup: DataFrame, fact_keys: list[str], lookup_keys: list[str], limit: int) -> DataFrame | None:
    """The most frequent keys with their lookup rows, as many as ``limit`` bytes hold; None if that is none.

    A key without a lookup row has one of NULLs.  Keys are taken by bands of
    similar frequency, so that only the bands' sizes come to the driver.
    """
    rows = counts.join(lookup, _equal_keys(counts, lookup, fact_keys, lookup_keys), "left")
    rows = rows.withColumn("_band", F.floor(F.log2("_count") * 8))
    sizes = rows.groupBy("_band").agg(F.sum(_row_bytes(rows.drop("_band", "_count"))).alias("size")).orderBy(F.desc("_band")).collect()
    least = None
    for band in sizes:
        limit -= band["size"]
        if limit < 0 or band["_band"] == 0:  # keys of single facts gain nothing
            break
        least = band["_band"]
    return None if least is None else stored(rows.where(F.col("_band") >= least).drop("_band", "_count"), "frequent-keys")


def _hashed(keys: list[str]) -> Column:
    """One number for all ``keys`` of a row, NULL if one of them is."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return F.when(present, F.xxhash64(*keys))


def hashed_rows(counts: DataFrame, lookup: DataFrame, fact_keys: list[str], lookup_keys: list[str], settled: DataFrame | None) -> DataFrame | None:
    """The lookup rows of the counted keys without ``settled`` ones, each with its key's hash as ``_lookup_hash``.

    None if keys share a hash, or if they hold no text, so that a hash would save nothing.
    """
    if not any(isinstance(counts.schema[k].dataType, T.StringType) for k in fact_keys):
        return None
    keys, hashes = counts.agg(F.count(F.lit(1)), F.count_distinct(_hashed(fact_keys))).first()
    if keys != hashes:
        return None
    wanted = counts.select(*fact_keys, _hashed(fact_keys).alias("_lookup_hash"))
    if settled is not None:
        wanted = wanted.join(settled, fact_keys, "left_anti")
    rows = wanted.join(lookup, _equal_keys(wanted, lookup, fact_keys, lookup_keys), "inner")
    return stored(rows.select("_lookup_hash", *lookup.columns), "hashed-keys")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    fact_keys: list[str],
    lookup_keys: list[str],
    how: str = "left",
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    salt_buckets: int = 32,
    max_hot: int = 1000,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` on equal keys; NULL keys match nothing."""
    if measured_bytes(lookup) <= broadcast_bytes:
        return facts.join(F.broadcast(lookup), _equal_keys(facts, lookup, fact_keys, lookup_keys), how)

    # Counted once for all that asks for the counts.
    counts = key_counts(facts, fact_keys).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        frequent = None
        if how in ("left", "inner"):
            frequent = frequent_rows(counts, lookup, fact_keys, lookup_keys, broadcast_bytes // FREQUENT_SHARE)
        settled = None if frequent is None else F.broadcast(frequent.select(*fact_keys))
        hot = hot_keys(counts, fact_keys, max_hot, settled)
        hashed = hashed_rows(counts, lookup, fact_keys, lookup_keys, settled) if how in ("left", "inner") else None
    finally:
        counts.unpersist()

    def shuffled(rows: DataFrame) -> DataFrame:
        if hashed is None:
            return _salted_join(rows, lookup, fact_keys, lookup_keys, how, salt_buckets, hot)
        rows, hot_hashes = rows.withColumn("_hash", _hashed(fact_keys)), hot.select(_hashed(fact_keys).alias("_hash"))
        return _salted_join(rows, hashed, ["_hash"], ["_lookup_hash"], how, salt_buckets, hot_hashes).drop("_hash", "_lookup_hash")

    if frequent is None:
        return shuffled(facts)
    found = frequent if how == "left" else frequent.where(F.col(lookup_keys[0]).isNotNull())
    near = facts.join(F.broadcast(found), fact_keys, "inner")
    far = facts.join(settled, fact_keys, "left_anti")
    return near.unionByName(shuffled(far))


def _salted_join(
    facts: DataFrame, lookup: DataFrame, fact_keys: list[str], lookup_keys: list[str], how: str, salt_buckets: int, hot: DataFrame
) -> DataFrame:
    # At most `max_hot` rows: safe to broadcast.
    hot = F.broadcast(hot.withColumn("_hot", F.lit(True)))
    # The salt is a hash of the whole fact row, so a retried task salts alike.
    salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in facts.columns]), F.lit(salt_buckets))
    salted_facts = (
        facts.join(hot, fact_keys, "left")
        .withColumn("_salt", F.when(F.col("_hot"), salt).otherwise(F.lit(0)))
        .drop("_hot")
    )
    hot_r = hot.select(*[F.col(fk).alias(lk) for fk, lk in zip(fact_keys, lookup_keys)], "_hot")
    salted_lookup = (
        lookup.join(hot_r, lookup_keys, "left")
        .withColumn(
            "_salt",
            F.explode(
                F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(
                    F.array(F.lit(0))
                )
            ),
        )
        .drop("_hot")
        .withColumnRenamed("_salt", "_lsalt")
    )
    cond = _equal_keys(salted_facts, salted_lookup, fact_keys, lookup_keys) & (
        salted_facts["_salt"] == salted_lookup["_lsalt"]
    )
    return salted_facts.join(salted_lookup, cond, how).drop("_salt", "_lsalt")
