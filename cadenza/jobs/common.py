"""Shared plumbing of the runnable jobs: inputs and a private warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.plans import star
from cadenza.plans.warehouse import Warehouse
from cadenza.session import fresh_dir
from cadenza.sources import tables


def staging(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The typed log and catalog, used as staging_events and staging_songs."""
    return tables.event_log(spark, data_dir), tables.song_catalog(spark, data_dir)


def star_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The star built lazily from the staging data, for analysis.

    The not-null and length checks guard table writes; an analysis reads the
    rows as built, so a report never fails over a column it does not use.
    """
    events, catalog = staging(spark, data_dir)
    return star.build_star(events, catalog, with_checks=False)


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """An empty warehouse in a fresh folder below the checkpoint root."""
    wh = Warehouse(spark, fresh_dir(spark, label))
    wh.create_tables()
    return wh
