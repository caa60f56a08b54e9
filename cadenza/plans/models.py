"""Models over account behaviour: churn and upgrade risk, recommendations, segments.

Features are per-account aggregates computed by Spark (one shuffle by
account, combined map-side); the models are Spark ML estimators, so training
and scoring are distributed.  A label's own rows, and everything after them,
are cut from the features with a per-account cut-off joined back to the log.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.timeparts import ms_to_timestamp, utc_day
from cadenza.operators.lookup import lookup_join
from cadenza.plans.star import PLAY_PAGE
from cadenza.session import ensure_checkpoint_dir, stored

log = logging.getLogger(__name__)

CANCEL_PAGE = "Cancellation Confirmation"
SUBMIT_UPGRADE_PAGE = "Submit Upgrade"

#: Users and songs that meet in one task when songs are recommended, at most on average.
USER_BLOCK, ITEM_BLOCK = 1 << 16, 1 << 18
#: Users whose scores are held at a time, and neighbouring scores that are searched together.
USERS_AT_ONCE, RUN = 32, 256

# Pages whose visit counts describe behaviour: the log's page vocabulary.
BEHAVIOUR_PAGES = (
    "NextSong",
    "Home",
    "Thumbs Up",
    "Thumbs Down",
    "Add to Playlist",
    "Add Friend",
    "Roll Advert",
    "Logout",
    "Settings",
    "Help",
    "About",
    "Upgrade",
    "Downgrade",
    "Error",
    "Save Settings",
)


def rows_before(events: DataFrame, label_page: str) -> tuple[DataFrame, DataFrame]:
    """(labels, visible rows): label 1 for accounts with a ``label_page`` row;
    visible rows are each account's rows strictly before its first such row."""
    signed = events.where(F.col("userId").isNotNull())
    labels = signed.groupBy("userId").agg(
        F.min(F.when(F.col("page") == F.lit(label_page), F.col("ts"))).alias("cutoff"),
        F.max((F.col("page") == F.lit(label_page)).cast("int")).alias("label"),
    )
    cut = labels.select(F.col("userId").alias("c_user"), "cutoff", "label")
    joined = lookup_join(signed, cut, ["userId"], ["c_user"], how="inner")
    visible = joined.where((F.col("label") == 0) | (F.col("ts") < F.col("cutoff"))).drop("c_user", "cutoff", "label")
    return labels.select("userId", F.coalesce("label", F.lit(0)).alias("label")), visible


def behaviour_features(rows: DataFrame) -> DataFrame:
    """Per-account features: page mix, volume, sessions, days, level share, recency."""
    is_play = F.col("page") == F.lit(PLAY_PAGE)
    per_day = rows.groupBy("userId", utc_day("ts").alias("day")).agg(
        *[F.count(F.when(F.col("page") == F.lit(p), 1)).alias(f"p{i}") for i, p in enumerate(BEHAVIOUR_PAGES)],
        F.count("*").alias("events"),
        F.count(F.when(F.col("level") == "paid", 1)).alias("paid_rows"),
        F.sum(F.when(is_play, F.col("length"))).alias("secs"),
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        F.min("registration").alias("reg"),
        F.count_distinct("sessionId").alias("sessions"),
    )
    sums = [F.sum(f"p{i}").alias(f"p{i}") for i in range(len(BEHAVIOUR_PAGES))]
    agg = per_day.groupBy("userId").agg(
        *sums,
        F.sum("events").alias("events"),
        F.sum("paid_rows").alias("paid_rows"),
        F.coalesce(F.sum("secs"), F.lit(0.0)).alias("secs"),
        F.count("day").alias("days"),
        F.sum("sessions").alias("sessions"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min("reg").alias("reg"),
    )
    ev = F.greatest(F.col("events"), F.lit(1))
    cols = [(F.col(f"p{i}") / ev).alias(f"share_{i}") for i in range(len(BEHAVIOUR_PAGES))]
    span_days = F.coalesce((F.col("last") - F.col("first")) / F.lit(86_400_000.0), F.lit(0.0))
    age_days = F.coalesce((F.col("first") - F.col("reg")) / F.lit(86_400_000.0), F.lit(0.0))
    return agg.select(
        "userId",
        *cols,
        F.log1p("events").alias("log_events"),
        F.log1p(F.col("p0")).alias("log_plays"),
        (F.col("paid_rows") / ev).alias("paid_share"),
        F.log1p("days").alias("log_days"),
        F.log1p("sessions").alias("log_sessions"),
        F.log1p(span_days).alias("log_span"),
        F.log1p(F.greatest(age_days, F.lit(0.0))).alias("log_age"),
        (F.col("secs") / F.greatest(F.col("p0"), F.lit(1))).alias("secs_per_play"),
        (F.col("events") / F.greatest(F.col("days"), F.lit(1))).alias("events_per_day"),
    ).na.fill(0.0)


def _classifier(features: list[str]) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    )


def score_accounts(events: DataFrame, label_page: str, holdout_mod: int = 5) -> tuple[DataFrame, float | None]:
    """Scores in [0, 1] for every account, and the held-out ROC area.

    Accounts with ``userId % holdout_mod == 0`` are never trained on; the ROC
    area is measured on them alone.
    """
    labels, visible = rows_before(events, label_page)
    feats = behaviour_features(visible)
    data = labels.join(feats, "userId", "left").na.fill(0.0)
    names = [c for c in data.columns if c not in ("userId", "label")]
    held = F.col("userId") % F.lit(holdout_mod) == 0
    train = data.where(~held)
    model = _classifier(names).fit(train.withColumn("label", F.col("label").cast("double")))
    scored = model.transform(data).select(
        "userId", "label", vector_to_array("probability")[1].alias("score")
    )
    test = scored.where(held).select(F.col("label").cast("double").alias("label"), F.col("score").alias("rawPrediction"))
    auc = None
    if test.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(test)
    log.info("held-out ROC area for %s: %s", label_page, auc)
    return scored, auc


def churn_scores(events: DataFrame) -> tuple[DataFrame, float | None]:
    scored, auc = score_accounts(events, CANCEL_PAGE)
    return scored.select(
        F.col("userId").alias("user_id"), F.col("label").cast("int").alias("churned"), F.col("score").alias("churn_score")
    ), auc


def upgrade_scores(events: DataFrame) -> tuple[DataFrame, float | None]:
    """Upgrade chance of accounts seen on the free level."""
    free = events.where(F.col("userId").isNotNull() & (F.col("level") == "free")).select("userId").distinct()
    scored, auc = score_accounts(events, SUBMIT_UPGRADE_PAGE)
    return scored.join(free, "userId", "left_semi").select(
        F.col("userId").alias("user_id"),
        F.col("label").cast("int").alias("upgraded"),
        F.col("score").alias("upgrade_score"),
    ), auc


def segment_listeners(events: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means segments from play volume, timing, level and variety."""
    plays = events.where((F.col("page") == F.lit(PLAY_PAGE)) & F.col("userId").isNotNull() & F.col("ts").isNotNull())
    t = ms_to_timestamp("ts")
    per_song = plays.groupBy("userId", "artist", "song").agg(
        F.count("*").alias("n"),
        F.count(F.when((F.hour(t) >= 22) | (F.hour(t) < 6), 1)).alias("night"),
        F.count(F.when(F.dayofweek(t).isin(1, 7), 1)).alias("weekend"),
        F.count(F.when(F.col("level") == "paid", 1)).alias("paid"),
    )
    per_user = per_song.groupBy(F.col("userId").alias("user_id")).agg(
        F.sum("n").alias("plays"),
        F.count("*").alias("songs"),
        F.sum("night").alias("night"),
        F.sum("weekend").alias("weekend"),
        F.sum("paid").alias("paid"),
    )
    feats = per_user.select(
        "user_id",
        "plays",
        F.log1p("plays").alias("f_volume"),
        (F.col("night") / F.col("plays")).alias("night_share"),
        (F.col("weekend") / F.col("plays")).alias("weekend_share"),
        (F.col("paid") / F.col("plays")).alias("paid_share"),
        (F.col("songs") / F.col("plays")).alias("variety"),
    )
    cols = ["f_volume", "night_share", "weekend_share", "paid_share", "variety"]
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipe.fit(feats)
    return model.transform(feats).select(
        "user_id", F.col("segment").cast("int"), "plays", "night_share", "weekend_share", "paid_share", "variety"
    )


def recommend_songs(
    songplays: DataFrame, accounts: DataFrame, catalog: DataFrame, n: int = 10, rank: int = 16, seed: int = 11
) -> DataFrame:
    """``n`` catalog songs for each ``user_id`` of ``accounts`` that it has not played, from implicit ALS.

    The model knows only accounts and songs with matched plays.  Where it leaves
    a list short or empty, the most played songs of ``catalog`` that the account
    has not played fill it, with a null score.
    """
    spark = songplays.sparkSession
    ensure_checkpoint_dir(spark)
    counts = (
        songplays.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
        .groupBy("user_id", "song_id")
        .agg(F.count("*").cast("float").alias("plays"))
    )
    counts = stored(counts, "account-songs")
    scored = stored(_model_songs(counts, n, rank, seed), "scored-songs")

    plays = songplays.groupBy("song_id").agg(F.count("*").alias("plays"), F.count("user_id").alias("heard"))
    songs = catalog.select("song_id").dropna().distinct().join(plays, "song_id", "left").fillna(0, ["plays", "heard"])
    songs = stored(songs, "song-plays")
    # Lists that the model leaves short already hold, or exclude as played, every song that any account has heard.
    order = [F.desc("plays"), F.col("song_id")]
    fillers = songs.orderBy(*order).limit(n).union(songs.where("heard = 0").orderBy(*order).limit(n)).distinct()
    short = (
        accounts.select("user_id").dropna().distinct()
        .join(scored.groupBy("user_id").agg(F.count("*").alias("have")), "user_id", "left")
        .fillna(0, ["have"])
        .where(F.col("have") < n)
    )
    known = counts.select("user_id", "song_id").union(scored.select("user_id", "song_id"))
    fresh = short.crossJoin(F.broadcast(fillers)).join(known, ["user_id", "song_id"], "left_anti")
    place = F.col("have") + F.row_number().over(Window.partitionBy("user_id").orderBy(*order))
    filled = fresh.withColumn("rank", place.cast("int")).where(F.col("rank") <= n)
    return scored.unionByName(filled.select("user_id", "rank", "song_id", F.lit(None).cast("double").alias("score")))


def _model_songs(counts: DataFrame, n: int, rank: int, seed: int) -> DataFrame:
    """(user_id, rank, song_id, score): up to ``n`` unplayed songs for each account of ``counts``.

    Song ids get dense integer indices from ``zipWithIndex`` over the
    distinct ids (distributed, no driver-side label list).
    """
    spark = counts.sparkSession
    if counts.isEmpty():
        return spark.createDataFrame([], "user_id int, rank int, song_id string, score double")
    songs = counts.select("song_id").distinct()
    index = spark.createDataFrame(
        songs.rdd.zipWithIndex().map(lambda r: (r[0][0], int(r[1]))), "song_id string, item int"
    ).checkpoint()  # a second evaluation could number the songs otherwise
    ratings = counts.join(index, "song_id")
    als = ALS(
        userCol="user_id",
        itemCol="item",
        ratingCol="plays",
        implicitPrefs=True,
        rank=rank,
        maxIter=10,
        regParam=0.05,
        seed=seed,
        coldStartStrategy="drop",
    )
    model = als.fit(ratings)
    best = best_unplayed(model.userFactors, model.itemFactors, ratings.select(F.col("user_id").alias("id"), "item"), n)
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), "item")
    top = best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return top.join(index, "item").select("user_id", F.col("rank").cast("int"), "song_id", F.col("score").cast("double"))


def best_unplayed(users: DataFrame, items: DataFrame, played: DataFrame, n: int) -> DataFrame:
    """(user_id, item, score): for each user, the ``n`` best items it has not played of every block of items.

    ``users`` and ``items`` hold factors (id, features), ``played`` pairs (id,
    item) of them.  A block of users meets a block of items in one task, which
    leaves out what was played before it ranks.  So no list is longer than
    ``n``, however much a user has played.
    """
    n_items, n_users = items.count(), users.count()
    cores = users.sparkSession.sparkContext.defaultParallelism
    item_blocks = ceil(n_items / ITEM_BLOCK)
    user_blocks = max(ceil(n_users / USER_BLOCK), ceil(3 * cores / item_blocks))

    def block(column: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")

    def each(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    asking = users.select(block("id", user_blocks).alias("u"), each(item_blocks).alias("i"), "id", "features", F.lit(None).cast("int").alias("item"))
    known = played.select(
        block("id", user_blocks).alias("u"), block("item", item_blocks).alias("i"), "id", F.lit(None).cast("array<float>").alias("features"), "item"
    )
    offered = items.select(each(user_blocks).alias("u"), block("id", item_blocks).alias("i"), "id", "features")
    # Few bytes make much work, so their size must not decide on the number of tasks.
    tasks = 2 * user_blocks * item_blocks
    left = asking.unionByName(known).repartition(tasks, "u", "i").groupBy("u", "i")
    right = offered.repartition(tasks, "u", "i").groupBy("u", "i")
    return left.cogroup(right).applyInArrow(_ranked(n), "user_id int, item int, score float")


def _ranked(n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The function that ranks a block of items for a block of users."""

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Ids in ascending order and their factors."""
        ids = table["id"].to_numpy()
        factors = pc.list_flatten(table["features"]).to_numpy().reshape(len(ids), -1)
        order = np.argsort(ids)
        return ids[order], factors[order]

    def rank(users: pa.Table, items: pa.Table) -> pa.Table:
        is_pair = pc.is_valid(users["item"])
        pairs, asking = users.filter(is_pair), users.filter(pc.invert(is_pair))
        found = []
        if len(asking) and len(items):
            ids, wishes = matrix(asking)
            item_ids, offers = matrix(items)
            width = -(-len(item_ids) // RUN) * RUN
            offers = np.pad(offers, ((0, width - len(item_ids)), (0, 0))).T
            row = np.searchsorted(ids, pairs["id"].to_numpy())
            order = np.argsort(row, kind="stable")
            row, column = row[order], np.searchsorted(item_ids, pairs["item"].to_numpy())[order]
            for begin in range(0, len(ids), USERS_AT_ONCE):
                scores = wishes[begin : begin + USERS_AT_ONCE] @ offers
                scores[:, len(item_ids) :] = -np.inf
                a, b = np.searchsorted(row, [begin, begin + USERS_AT_ONCE])
                scores[row[a:b] - begin, column[a:b]] = -np.inf
                who, what = largest(scores, n)
                score = scores[who, what]
                real = score > -np.inf
                found.append((ids[begin + who[real]], item_ids[what[real]], score[real]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        types = (pa.int32(), pa.int32(), pa.float32())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["user_id", "item", "score"])

    return rank


def largest(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``n`` largest values, of equal ones the first; rows are a multiple of ``RUN`` long.

    They lie in the ``n`` runs of columns with the largest maxima, so only those are sorted.
    """
    runs = scores.reshape(len(scores), -1, RUN)
    best = np.sort(np.argsort(-runs.max(axis=2), axis=1, kind="stable")[:, :n], axis=1)
    columns = (best[:, :, None] * RUN + np.arange(RUN)).reshape(len(scores), -1)
    order = np.argsort(-np.take_along_axis(scores, columns, axis=1), axis=1, kind="stable")[:, :n]
    columns = np.take_along_axis(columns, order, axis=1)
    return np.repeat(np.arange(len(scores)), columns.shape[1]), columns.ravel()
