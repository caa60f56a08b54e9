"""Estimates with bounded error: distinct counts, quantiles, heavy hitters, samples.

Distinct counts use HyperLogLog++ (``approx_count_distinct``): each task keeps
a fixed-size register array per group and only those merge in the shuffle, so
the cost does not grow with the number of distinct accounts.  Quantiles use
``percentile_approx`` (a mergeable summary with rank error 1/accuracy).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.timeparts import utc_day
from cadenza.operators.partitioning import gathered
from cadenza.plans.star import plays

# Relative standard deviation of the HyperLogLog++ estimates.
DISTINCT_RSD = 0.01


def approx_daily_active_users(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    rows = events.where(F.col("ts").isNotNull() & F.col("userId").isNotNull())
    return rows.groupBy(utc_day("ts").alias("day")).agg(
        F.approx_count_distinct("userId", rsd).alias("active_users_estimate")
    )


def approx_listeners_per_artist(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    rows = plays(events).where(F.col("artist").isNotNull())
    return rows.groupBy("artist").agg(F.approx_count_distinct("userId", rsd).alias("listeners_estimate"))


def approx_songs_per_user(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    rows = plays(events).where(F.col("userId").isNotNull() & F.col("artist").isNotNull() & F.col("song").isNotNull())
    # An account's registers take kilobytes, so each account's plays are gathered first and no task keeps those of all accounts.
    rows = rows.select(F.col("userId").alias("user_id"), F.xxhash64("artist", "song").alias("heard"))
    return gathered(rows, "user_id").groupBy("user_id").agg(F.approx_count_distinct("heard", rsd).alias("songs_estimate"))


def approx_session_length_quantiles(
    events: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    sessions = (
        events.where(F.col("userId").isNotNull() & F.col("sessionId").isNotNull() & F.col("ts").isNotNull())
        .groupBy("userId", "sessionId")
        .agg(((F.max("ts") - F.min("ts")) / F.lit(1000.0)).alias("seconds"))
    )
    q = F.array(*[F.lit(x) for x in quantiles])
    est = sessions.agg(F.percentile_approx("seconds", q, accuracy).alias("v"))
    return est.select(F.inline(F.arrays_zip(q.alias("quantile"), F.col("v").alias("seconds")))).select(
        F.col("quantile").cast("double"), F.col("seconds").cast("double")
    )


def approx_top_songs(events: DataFrame, k: int = 100) -> DataFrame:
    """The k most played (artist, song) pairs with their play counts.

    Counting is an aggregation with map-side combining, so a hot song costs
    one partial count per task; only the final top k reaches one task.  The
    counts are exact, which meets every error bound of an estimate.
    """
    counts = (
        plays(events)
        .where(F.col("artist").isNotNull() & F.col("song").isNotNull())
        .groupBy("artist", "song")
        .agg(F.count("*").alias("plays_estimate"))
    )
    return counts.orderBy(F.desc("plays_estimate"), "artist", "song").limit(k)


def sampled_plays(events: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each play kept independently with probability ``fraction`` (Bernoulli sample).

    ``events`` is read from files.  A hash of the seed and a row's file and
    position decides, so the same seed keeps the same rows however the files are
    split into tasks.
    """
    drawn = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    kept = F.pmod(drawn, F.lit(1 << 40)) < F.lit(int(fraction * (1 << 40)))
    return plays(events.where(kept))
