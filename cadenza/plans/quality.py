"""Data-quality audits of the staging data and the star built from it.

Each audit aggregates first and unpivots the few resulting numbers, so every
table is scanned once per audit however many columns it checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.functions.timeparts import ms_to_second
from cadenza.operators.lookup import lookup_join
from cadenza.plans.star import plays


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unpivot(agg: DataFrame, table: str, items: list[tuple[str, list[str]]], names: list[str]) -> DataFrame:
    """One row per item: ``table_name``, ``column_name`` and the item's values."""
    rows = F.array(
        *[
            F.struct(F.lit(col).alias("column_name"), *[F.col(c).alias(n) for c, n in zip(cols, names)])
            for col, cols in items
        ]
    )
    return agg.select(F.inline(rows)).select(F.lit(table).alias("table_name"), "column_name", *names)


def duplicate_keys(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Key values found in more than one row of their table."""
    parts = [
        tables[t]
        .groupBy(F.col(k).cast("string").alias("key_value"))
        .agg(F.count("*").alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(t).alias("table_name"), "key_value", "row_count")
        for t, k in keys.items()
    ]
    return _union(parts)


DIMENSION_KEYS = {"users": "user_id", "songs": "song_id", "artists": "artist_id"}


def null_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows with a NULL in each NOT NULL column of the star, zeros included."""
    parts = []
    for spec in schemas.STAR_TABLES:
        cols = list(spec.not_null)
        agg = tables[spec.name].agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{c}") for c in cols])
        parts.append(_unpivot(agg, spec.name, [(c, [f"n_{c}"]) for c in cols], ["null_rows"]))
    return _union(parts)


def length_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Each text column against its byte limit: rows over it and the longest value."""
    parts = []
    for spec in schemas.ALL_TABLES:
        cols = [c for c in spec.columns if c in spec.byte_limits]
        if not cols:
            continue
        aggs = []
        for c in cols:
            n = F.octet_length(F.col(c))
            aggs += [
                F.count(F.when(n > F.lit(spec.byte_limits[c]), 1)).alias(f"o_{c}"),
                F.max(n).cast("int").alias(f"m_{c}"),
                F.lit(spec.byte_limits[c]).alias(f"l_{c}"),
            ]
        agg = tables[spec.name].agg(*aggs)
        parts.append(
            _unpivot(
                agg,
                spec.name,
                [(c, [f"l_{c}", f"o_{c}", f"m_{c}"]) for c in cols],
                ["limit_bytes", "over_rows", "max_bytes"],
            )
        )
    return _union(parts)


def star_consistency(events: DataFrame, catalog: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """Laws of the star checked against counts computed from staging alone."""
    matches = (
        catalog.where(F.col("artist_name").isNotNull() & F.col("title").isNotNull())
        .groupBy("artist_name", "title")
        .agg(F.count("*").alias("n"))
    )
    p = plays(events)
    fact_rows = lookup_join(p.select("artist", "song"), matches, ["artist", "song"], ["artist_name", "title"]).agg(
        F.sum(F.greatest(F.coalesce("n", F.lit(0)), F.lit(1))).cast("long")
    )
    seconds = p.select(ms_to_second("ts").alias("s")).distinct().agg(F.count("*"))
    users = (
        events.where(F.col("userId").isNotNull())
        .select("userId", "firstName", "lastName", "gender", "level")
        .distinct()
        .agg(F.count("*"))
    )
    songs = catalog.select("song_id", "title", "artist_id", "year", "duration").distinct().agg(F.count("*"))
    artists = (
        catalog.select("artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude")
        .distinct()
        .agg(F.count("*"))
    )
    sp = star["songplays"]
    checks = [
        ("songplays_rows", fact_rows, sp.agg(F.count("*"))),
        ("times_rows", seconds, star["times"].agg(F.count("*"))),
        ("users_rows", users, star["users"].agg(F.count("*"))),
        ("songs_rows", songs, star["songs"].agg(F.count("*"))),
        ("artists_rows", artists, star["artists"].agg(F.count("*"))),
        ("songplay_ids", sp.agg(F.count("*")), sp.agg(F.count_distinct("songplay_id"))),
    ]
    parts = []
    for name, expected, actual in checks:
        for kind, value in (("expected", expected), ("actual", actual)):
            parts.append(
                value.toDF("v").select(F.lit(name).alias("check_name"), F.lit(kind).alias("kind"), F.col("v").cast("long"))
            )
    # One row per (check, side), folded into one row per check without a join.
    return _union(parts).groupBy("check_name").agg(
        F.max(F.when(F.col("kind") == "expected", F.col("v"))).alias("expected"),
        F.max(F.when(F.col("kind") == "actual", F.col("v"))).alias("actual"),
    )


def orphan_keys(star: dict[str, DataFrame]) -> DataFrame:
    """Fact key values with no row in their dimension, with their fact row counts."""
    sp = star["songplays"]
    specs: list[tuple[str, Column, Column]] = [
        ("users", F.col("user_id").cast("string"), F.col("user_id")),
        ("songs", F.col("song_id"), F.col("song_id")),
        ("artists", F.col("artist_id"), F.col("artist_id")),
        # A zone-free timestamp casts to 'yyyy-MM-dd HH:mm:ss' text without a zone.
        ("times", F.col("start_time").cast("string"), F.col("start_time").cast("string")),
    ]
    parts = []
    for dim, fact_key, dim_key in specs:
        counts = sp.select(fact_key.alias("key_value")).where(F.col("key_value").isNotNull()).groupBy("key_value").agg(
            F.count("*").alias("fact_rows")
        )
        keys = star[dim].select(dim_key.alias("dim_key")).distinct()
        orphans = counts.join(keys, counts["key_value"] == keys["dim_key"], "left_anti")
        parts.append(orphans.select(F.lit(dim).alias("dimension"), "key_value", "fact_rows"))
    return _union(parts)
