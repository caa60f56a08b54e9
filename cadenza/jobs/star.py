"""Jobs that build the star schema into a warehouse and return what was stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.jobs.common import new_warehouse, staging
from cadenza.plans import star
from cadenza.plans.warehouse import build_star_tables, load_staging


def _build_one(spark: SparkSession, data_dir: str, name: str, rows) -> DataFrame:
    wh = new_warehouse(spark, name)
    wh.append(name, rows, "build")
    return wh.table(name)


def build_songplays_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every play, paired with each matching catalog row, to songplays."""
    events, catalog = staging(spark, data_dir)
    wh = new_warehouse(spark, "songplays")
    wh.append_songplays(star.songplay_rows(events, catalog), "build")
    return wh.table("songplays")


def build_users_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each distinct signed-in profile to users; nulls and long text fail."""
    events, _ = staging(spark, data_dir)
    return _build_one(spark, data_dir, "users", star.build_users(events))


def build_songs_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each distinct song record, duration in whole seconds, to songs."""
    _, catalog = staging(spark, data_dir)
    return _build_one(spark, data_dir, "songs", star.build_songs(catalog))


def build_artists_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each distinct artist attribute set, whole-degree coordinates."""
    _, catalog = staging(spark, data_dir)
    return _build_one(spark, data_dir, "artists", star.build_artists(catalog))


def build_times_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write songplays, then append each distinct play second to times."""
    events, catalog = staging(spark, data_dir)
    wh = new_warehouse(spark, "times")
    wh.append("songplays", star.build_songplays(events, catalog), "build")
    wh.append("times", star.build_times(wh.table("songplays")), "build")
    return wh.table("times")


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the typed tables, build the five star tables in order; row counts."""
    events, catalog = staging(spark, data_dir)
    wh = new_warehouse(spark, "star")
    run = load_staging(wh, events, catalog)
    build_star_tables(wh, run)
    return wh.row_counts(["songplays", "users", "songs", "artists", "times"])


def songplay_key_continuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the fact twice and check that the second batch's keys continue above the first."""
    events, catalog = staging(spark, data_dir)
    wh = new_warehouse(spark, "keys")
    wh.append_songplays(star.songplay_rows(events, catalog), "first")
    wh.append_songplays(star.songplay_rows(events, catalog), "second")
    t = wh.spark.table(wh.qualified("songplays"))
    is_first = F.col("load_batch") == "first"
    is_second = F.col("load_batch") == "second"
    stats = t.agg(
        F.count(F.when(is_first, 1)).alias("stored_rows"),
        F.count(F.when(is_second, 1)).alias("appended_rows"),
        F.max(F.when(is_first, F.col("songplay_id"))).alias("old_max"),
        F.min(F.when(is_second, F.col("songplay_id"))).alias("new_min"),
        F.count("*").alias("n"),
        F.count_distinct("songplay_id").alias("distinct_ids"),
        F.count("songplay_id").alias("non_null"),
    )
    return stats.select(
        "stored_rows",
        "appended_rows",
        ((F.col("distinct_ids") == F.col("n")) & (F.col("non_null") == F.col("n"))).alias("keys_unique"),
        F.coalesce(F.col("new_min") > F.col("old_max"), F.lit(True)).alias("new_above_old"),
    )
