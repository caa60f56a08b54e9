"""Analyses of who listens when, to which songs, and for how long they pay.

Plays are cut at full hours where moments are compared, so every hour is counted
on its own and no task holds an account's or the log's whole time line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.timeparts import epoch
from cadenza.operators.lookup import lookup_join
from cadenza.operators.partitioning import gathered
from cadenza.plans.star import plays

HOUR, DAY, WEEK = 3600, 86_400, 168
CANCELLATION = "Cancellation Confirmation"


def _at(second: Column | str) -> Column:
    """Epoch seconds as a timestamp without zone."""
    return F.timestamp_add("SECOND", F.col(second) if isinstance(second, str) else second, epoch())


def _second() -> Column:
    return F.expr("ts div 1000")


# -- listening at the same moment ------------------------------------------------
def listening_spans(events: DataFrame, keys: list[str]) -> DataFrame:
    """Seconds in which each key listens, as spans (begin, end exclusive) that don't overlap, cut at full hours."""
    length = F.floor("length").cast("long")
    p = plays(events).where(" AND ".join(f"{k} IS NOT NULL" for k in [*keys, "ts", "length"]))
    p = p.select(*keys, _second().alias("begin"), (_second() + length).alias("end")).where("end > begin").distinct()
    hours = F.sequence(F.floor(F.col("begin") / HOUR), F.floor((F.col("end") - 1) / HOUR))
    cut = p.select("*", F.explode(hours).alias("hour")).select(
        *keys, "hour", F.greatest("begin", F.col("hour") * HOUR).alias("begin"), F.least("end", (F.col("hour") + 1) * HOUR).alias("end")
    )
    earlier = Window.partitionBy(*keys, "hour").orderBy("begin", "end")
    reached = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    # A span counts from where the earlier ones end.
    fresh = cut.withColumn("begin", F.greatest("begin", F.coalesce(reached, "begin")))
    return fresh.where("end > begin")


def _levels(spans: DataFrame, keys: list[str]) -> DataFrame:
    """By key and hour, how many spans run from each second ``at`` until the next row's (``until``)."""
    changes = (F.struct(F.col(side).alias("at"), F.lit(by).alias("by")) for side, by in (("begin", 1), ("end", -1)))
    changes = spans.select(*keys, "hour", F.inline(F.array(*changes)))
    steps = changes.groupBy(*keys, "hour", "at").agg(F.sum("by").alias("by"))
    order = Window.partitionBy(*keys, "hour").orderBy("at")
    return steps.select(*keys, "hour", "at", F.lead("at").over(order).alias("until"), F.sum("by").over(order).alias("level")).where("level > 0")


def peak_concurrent_listeners(events: DataFrame) -> DataFrame:
    """Each day's greatest number of accounts listening in one second, and the first such second."""
    levels = _levels(listening_spans(events, ["userId"]), [])
    best = levels.groupBy(_at("at").cast("date").alias("day")).agg(F.max(F.struct("level", (-F.col("at")).alias("before"))).alias("b"))
    return best.select("day", F.col("b.level").alias("peak_listeners"), _at(-F.col("b.before")).alias("peak_at"))


def shared_accounts(events: DataFrame) -> DataFrame:
    """Accounts with plays of several sessions in the same second: how long, since when, and the most sessions at once."""
    shared = _levels(listening_spans(events, ["userId", "sessionId"]), ["userId"]).where("level > 1")
    found = shared.groupBy(F.col("userId").alias("user_id")).agg(
        F.sum(F.col("until") - F.col("at")).alias("shared_seconds"), F.min("at").alias("first"), F.max("level").alias("most_sessions")
    )
    return found.select("user_id", "shared_seconds", _at("first").alias("first_shared_at"), "most_sessions")


# -- plays and the catalog -------------------------------------------------------
#: Seconds of length that one task compares for a title.
LENGTHS = 8


def _alike(text: str) -> Column:
    """Equal for texts that differ in case or in spaces around them."""
    return F.upper(F.trim(text))


def link_plays_to_catalog(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each played (artist, song, length) with the catalog song of alike names whose duration is nearest.

    Equally near ones, and all where the length is unknown, give way to the
    smallest song_id, then artist_id.  Lengths and durations of a title meet in
    slices of time; a slice without the nearest takes it from its neighbours.
    """
    counted = plays(events).groupBy("artist", "song", "length").agg(F.count(F.lit(1)).alias("plays"))
    keys, ids = ["name_key", "title_key"], F.struct("song_id", "artist_id")
    songs = catalog.select(
        _alike("artist_name").alias("name_key"), _alike("title").alias("title_key"),
        F.coalesce(F.col("duration").cast("double"), F.lit(float("inf"))).alias("x"), ids.alias("ids"),
    ).where("name_key IS NOT NULL AND title_key IS NOT NULL")
    songs = songs.groupBy(*keys, "x").agg(F.min("ids").alias("ids"))
    asked = counted.select(_alike("artist").alias("name_key"), _alike("song").alias("title_key"), F.col("length").alias("x"))
    asked = asked.where("name_key IS NOT NULL AND title_key IS NOT NULL AND x IS NOT NULL").distinct()

    slice_ = F.floor(F.least(F.greatest("x", F.lit(-1e12)), F.lit(1e12)) / LENGTHS).alias("slice")
    song = F.when(F.col("ids").isNotNull(), F.struct("x", "ids"))
    both = songs.unionByName(asked, allowMissingColumns=True).select("*", slice_, song.alias("song"))
    inside = Window.partitionBy(*keys, "slice")
    below = F.last("song", ignorenulls=True).over(inside.orderBy(F.col("x"), F.col("ids").isNull()))
    above = F.last("song", ignorenulls=True).over(inside.orderBy(F.desc("x"), F.col("ids").isNull()))
    near = both.select("*", below.alias("below"), above.alias("above")).where("ids IS NULL")
    slices = both.groupBy(*keys, "slice").agg(F.max("song").alias("high"), F.min("song").alias("low"))
    across = Window.partitionBy(*keys)
    lower = F.last("high", ignorenulls=True).over(across.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    upper = F.last("low", ignorenulls=True).over(across.orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.select(*keys, "slice", lower.alias("lower"), upper.alias("upper"))
    found = near.join(slices, [*keys, "slice"]).select(*keys, "x", F.array(F.coalesce("below", "lower"), F.coalesce("above", "upper")).alias("c"))

    def ranked(c: Column) -> Column:
        return F.when(c.isNotNull(), F.struct(F.abs(c["x"] - F.col("x")).alias("far"), c["ids"].alias("ids")))

    best = F.array_min(F.filter(F.transform("c", ranked), lambda c: c.isNotNull()))["ids"]
    found = found.select(*keys, F.col("x").alias("length"), best.alias("ids"))
    unknown = songs.groupBy(*keys).agg(F.min("ids").alias("ids")).select(*keys, F.lit(None).cast("double").alias("length"), "ids")
    found = found.unionByName(unknown).withColumnsRenamed({k: f"found_{k}" for k in [*keys, "length"]})
    named = counted.select("*", _alike("artist").alias("name_key"), _alike("song").alias("title_key"))
    same = (F.col("name_key") == F.col("found_name_key")) & (F.col("title_key") == F.col("found_title_key")) & F.col("length").eqNullSafe(F.col("found_length"))
    return named.join(found, same, "left").select("artist", "song", "length", "plays", "ids.song_id", "ids.artist_id")


def catalog_dormant_songs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every catalog song with its last play, ranked by how long it has gone unplayed.

    The rank adds up counts by hour of the last play, then by second within it.
    """
    last = plays(events).where("ts IS NOT NULL").groupBy("artist", "song").agg(F.max(_second()).alias("last"))
    names = catalog.select("song_id", "title", "artist_name").distinct()
    matched = lookup_join(names, last, ["artist_name", "title"], ["artist", "song"])
    songs = matched.groupBy("song_id").agg(F.min(F.struct("title", "artist_name")).alias("t"), F.max("last").alias("last"))
    seconds = songs.groupBy("last").agg(F.count(F.lit(1)).alias("n")).withColumn("hour", F.floor(F.col("last") / HOUR))
    before = (Window.unboundedPreceding, -1)
    hours = seconds.groupBy("hour").agg(F.sum("n").alias("n"))
    hours = hours.select(F.col("hour").alias("in_hour"), F.coalesce(F.sum("n").over(Window.orderBy(F.asc_nulls_first("hour")).rowsBetween(*before)), F.lit(0)).alias("earlier"))
    within = F.coalesce(F.sum("n").over(Window.partitionBy("hour").orderBy("last").rowsBetween(*before)), F.lit(0))
    ranks = seconds.select(F.col("last").alias("rank_last"), "hour", within.alias("within"))
    ranks = ranks.join(F.broadcast(hours), F.col("hour").eqNullSafe(F.col("in_hour")))  # one row for each hour of the log
    ranks = ranks.select("rank_last", (F.col("earlier") + F.col("within") + 1).alias("dormancy_rank"))
    end = events.agg(F.max(_second()).alias("end"))
    return songs.join(ranks, F.col("last").eqNullSafe(F.col("rank_last"))).crossJoin(F.broadcast(end)).select(
        "song_id", "t.title", "t.artist_name", _at("last").alias("last_played"),
        F.expr(f"(end - last) div {DAY}").cast("int").alias("days_unplayed"), "dormancy_rank",
    )


# -- subscriptions and sessions --------------------------------------------------
def monthly_subscriber_movement(events: DataFrame) -> DataFrame:
    """By month, accounts that pay at its start and end, and why the number changed; months without rows too.

    An account has a row only for months in which it was active; the totals
    carry on from month to month.
    """
    cancelled = F.coalesce(F.col("page") == CANCELLATION, F.lit(False))
    state = F.when(cancelled, 2).when(F.col("level") == "paid", 1).otherwise(0)  # the greater one holds at equal times
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull() & (cancelled | F.col("level").isNotNull()))
    month = F.trunc(_at(F.floor(F.col("ts") / 1000)), "month")
    ends = rows.groupBy("userId", month.alias("month")).agg(F.max(F.struct("ts", state.alias("state")))["state"].alias("now"))
    before = F.lag("now").over(Window.partitionBy("userId").orderBy("month"))
    moves = ends.select("month", "now", before.alias("before"), (F.col("now") == 1).alias("pays"), F.coalesce(before == 1, F.lit(False)).alias("paid"))

    def count(condition: str) -> Column:
        return F.count(F.when(F.expr(condition), 1))

    changes = moves.groupBy("month").agg(
        count("pays AND before IS NULL").alias("new_paying"), count("pays AND NOT paid AND before IS NOT NULL").alias("upgraded"),
        count("paid AND now = 0").alias("downgraded"), count("paid AND now = 2").alias("cancelled"),
    )
    span = changes.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a IS NOT NULL")
    months = span.select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    made = months.join(changes, "month", "left").fillna(0)
    net = F.col("new_paying") + F.col("upgraded") - F.col("downgraded") - F.col("cancelled")
    end = F.sum(net).over(Window.orderBy("month"))  # one row for each month
    return made.withColumn("paying_at_end", end).select(
        F.year("month").alias("year"), F.month("month").alias("month"), (F.col("paying_at_end") - net).alias("paying_at_start"),
        "new_paying", "upgraded", "downgraded", "cancelled", "paying_at_end",
    )


def account_survival_curve(events: DataFrame) -> DataFrame:
    """By full days since registering, accounts under observation, cancellations, and the share that remains uncancelled.

    An account is observed from its first row to its cancellation or the log's
    end, so those that still run count for as long as they are known to
    (the Kaplan-Meier estimate).
    """
    rows = events.where("userId IS NOT NULL AND ts IS NOT NULL")
    accounts = rows.groupBy("userId").agg(
        F.min("registration").alias("since"), F.min("ts").alias("first"), F.min(F.when(F.col("page") == CANCELLATION, F.col("ts"))).alias("gone")
    )
    end = rows.agg(F.max("ts").alias("end"))

    def age(ts: Column) -> Column:
        return F.floor((ts - F.col("since")) / (DAY * 1000)).cast("int")

    spans = accounts.where("since <= first").crossJoin(F.broadcast(end)).select(  # one row
        age(F.col("first")).alias("entry"), age(F.coalesce("gone", "end")).alias("leaving"), F.col("gone").isNotNull().cast("long").alias("gone")
    )
    changes = F.array(
        F.struct(F.col("entry").alias("age"), F.lit(1).alias("by"), F.lit(0).cast("long").alias("gone")),
        F.struct(F.col("leaving").alias("age"), F.lit(0).alias("by"), F.col("gone").alias("gone")),
        F.struct((F.col("leaving") + 1).alias("age"), F.lit(-1).alias("by"), F.lit(0).cast("long").alias("gone")),
    )
    # From here on there is one row for each day of age.
    days = spans.select(F.inline(changes)).groupBy("age").agg(F.sum("by").alias("by"), F.sum("gone").alias("gone"))
    ages = days.agg(F.min("age").alias("a"), F.max("age").alias("b")).where("a IS NOT NULL").select(F.explode(F.expr("sequence(a, b - 1)")).alias("age_days"))
    order = Window.orderBy("age_days")
    every = ages.join(days, F.col("age_days") == F.col("age"), "left").fillna(0, ["by", "gone"])
    risk = every.select("age_days", F.sum("by").over(order).alias("at_risk"), F.col("gone").alias("cancelled"))
    kept = F.when(F.col("at_risk") == 0, 1.0).otherwise(1 - F.col("cancelled") / F.nullif("at_risk", F.lit(0)))
    return risk.withColumn("survival", F.product(kept).over(order))


def session_abandonment(events: DataFrame) -> DataFrame:
    """By hour of day, sessions by their first skip-like page, and how many of them end within two plays after it."""
    # Spread before copies are dropped, since a stored file can hold far more than a task's memory.
    rows = gathered(events.where("sessionId IS NOT NULL AND ts IS NOT NULL"), "userId", "sessionId").distinct().select("userId", "sessionId", "ts", "page")
    skips = rows.where(F.col("page").isin("Thumbs Down", "Logout"))
    skips = skips.groupBy(F.col("userId").alias("skip_user"), F.col("sessionId").alias("skip_session")).agg(F.min("ts").alias("skipped"))
    same = F.col("userId").eqNullSafe(F.col("skip_user")) & (F.col("sessionId") == F.col("skip_session")) & (F.col("ts") > F.col("skipped"))
    sessions = skips.join(plays(rows), same, "left").groupBy("skip_user", "skip_session", "skipped").agg(F.count("page").alias("after"))
    hour = F.hour(_at(F.floor(F.col("skipped") / 1000))).alias("hour")
    out = sessions.groupBy(hour).agg(F.count(F.lit(1)).alias("skip_sessions"), F.count(F.when(F.col("after") <= 2, 1)).alias("abandoned_sessions"))
    return out.withColumn("abandoned_share", F.col("abandoned_sessions") / F.col("skip_sessions"))


# -- forecast --------------------------------------------------------------------
#: Over how many earlier weeks an hour may be averaged.
WEEKS = (1, 2, 3, 4, 6, 8)


def play_volume_forecast(events: DataFrame) -> DataFrame:
    """Plays by hour in the latest week and forecasts for it and the week after.

    An hour is expected to have the mean plays of the same hour in the weeks
    before.  How many weeks is chosen for each forecast by the error it would have
    had in the last known week.  ``forecast_error`` gives the latest week's.
    """
    hour = F.floor(_second() / HOUR).alias("hour")
    counts = plays(events).where("ts IS NOT NULL").groupBy(hour).agg(F.count(F.lit(1)).alias("n"))
    span = counts.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where("last IS NOT NULL")
    end = (F.floor(F.col("last") / 24) + 1) * 24  # of the latest day
    # From here on there is a row for each hour of the log at most.
    hours = span.select(end.alias("end"), F.explode(F.sequence("first", end + WEEK - 1)).alias("hour"))
    hours = hours.join(counts, "hour", "left").select("hour", "end", F.when(F.col("hour") < F.col("end"), F.coalesce("n", F.lit(0))).alias("n"))
    same_hour = Window.partitionBy(F.col("hour") % WEEK).orderBy("hour")
    means = [F.coalesce(F.avg("n").over(same_hour.rowsBetween(-w, -1)), F.lit(0.0)).alias(f"over{w}") for w in WEEKS]
    tried = hours.select("*", F.floor((F.col("hour") - F.col("end")) / WEEK).alias("week"), *means)
    errors = F.array(*(F.struct(F.sum(F.pow(F.col(f"over{w}") - F.col("n"), 2)).alias("e"), F.lit(i).alias("i")) for i, w in enumerate(WEEKS)))
    chosen = tried.where("week BETWEEN -2 AND -1").groupBy((F.col("week") + 1).alias("week")).agg(F.array_min(errors)["i"].alias("pick"))
    out = tried.where("week >= -1").join(chosen, "week", "left")
    forecast = F.element_at(F.array(*(f"over{w}" for w in WEEKS)), F.coalesce("pick", F.lit(0)) + 1)
    every = F.sequence(F.col("end") - WEEK, F.col("end") + WEEK - 1)  # a short log has no rows for all hours
    frame = span.select(end.alias("end")).select(F.explode(every).alias("each"))
    made = frame.join(out.select("hour", "n", forecast.alias("f"), "end"), F.col("each") == F.col("hour"), "left")
    known = F.when(F.col("each") < F.max("end").over(Window.partitionBy()), F.coalesce("n", F.lit(0)))
    return made.select(_at(F.col("each") * HOUR).alias("hour_start"), known.cast("long").alias("plays"), F.coalesce("f", F.lit(0.0)).alias("forecast"))


def forecast_error(forecast: DataFrame) -> float | None:
    """Root of the mean squared error over the hours whose plays are known."""
    return forecast.where("plays IS NOT NULL").agg(F.sqrt(F.avg(F.pow(F.col("forecast") - F.col("plays"), 2)))).first()[0]
