"""Estimate and sampling jobs over the typed log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.plans import estimates as E
from cadenza.sources import tables


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active accounts per UTC day."""
    return E.approx_daily_active_users(tables.event_log(spark, data_dir))


def approx_listeners_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners per played artist name."""
    return E.approx_listeners_per_artist(tables.event_log(spark, data_dir))


def approx_songs_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct (artist, song) pairs played per account."""
    return E.approx_songs_per_user(tables.event_log(spark, data_dir))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of session duration in seconds."""
    return E.approx_session_length_quantiles(tables.event_log(spark, data_dir))


def approx_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most played songs with their play counts."""
    return E.approx_top_songs(tables.event_log(spark, data_dir))


def sampled_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded Bernoulli sample of about one percent of plays."""
    return E.sampled_plays(tables.event_log(spark, data_dir))
