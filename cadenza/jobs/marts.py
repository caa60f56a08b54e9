"""Jobs that build the tables which leave the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.jobs.common import new_warehouse, staging
from cadenza.plans import marts
from cadenza.session import fresh_dir
from cadenza.sources import jsonsongs, tables


def listening_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners and songs by month, level, gender and home area, with all subtotals."""
    return marts.listening_cube(tables.event_log(spark, data_dir))


def build_wide_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one flat table of plays with their account, song and artist, and read it back."""
    wh = new_warehouse(spark, "wide-plays")
    wh.create_side_table("wide_plays", marts.WIDE_PLAYS_DDL)
    wh.replace_side("wide_plays", marts.wide_plays(*staging(spark, data_dir)))
    return wh.side("wide_plays")


def artist_payout_statement(spark: SparkSession, data_dir: str, fee: float = 1.0) -> DataFrame:
    """What each artist gets of each month's subscription fees."""
    return marts.artist_payouts(*staging(spark, data_dir), fee)


def catalog_delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the catalog files would change in the stored catalog; bad files are skipped."""
    delivered = jsonsongs.good_records(jsonsongs.parse_song_files(tables.song_files(spark, data_dir)))
    return marts.catalog_changes(tables.song_catalog(spark, data_dir), delivered)


def release_anonymous_plays(spark: SparkSession, data_dir: str, k: int = 5, location: str | None = None) -> DataFrame:
    """Write a release of the plays in which no listener can be singled out, in a folder of its own, and read it back."""
    location = location or fresh_dir(spark, "released-plays")
    release = marts.anonymous_plays(tables.event_log(spark, data_dir), k)
    release.write.parquet(location)
    return spark.read.schema(release.schema).parquet(location)
