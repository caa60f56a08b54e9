"""Jobs on concurrent listening, catalog links, subscriptions and forecasts over the typed log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.jobs.common import staging
from cadenza.plans import listening
from cadenza.sources import tables


def peak_concurrent_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's most accounts listening at once, and when."""
    return listening.peak_concurrent_listeners(tables.event_log(spark, data_dir))


def shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts on which several sessions play at the same moment."""
    return listening.shared_accounts(tables.event_log(spark, data_dir))


def link_plays_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every played song with its one best catalog song."""
    return listening.link_plays_to_catalog(*staging(spark, data_dir))


def catalog_dormant_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog songs by how long they have gone unplayed."""
    return listening.catalog_dormant_songs(*staging(spark, data_dir))


def monthly_subscriber_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why the number of paying accounts changed each month."""
    return listening.monthly_subscriber_movement(tables.event_log(spark, data_dir))


def account_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of accounts that remains uncancelled, by days since registering."""
    return listening.account_survival_curve(tables.event_log(spark, data_dir))


def session_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that end soon after their first skip-like page, by hour of day."""
    return listening.session_abandonment(tables.event_log(spark, data_dir))


def play_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays by hour of the latest week, and forecasts for it and the next."""
    return listening.play_volume_forecast(tables.event_log(spark, data_dir))
