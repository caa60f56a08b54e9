"""Listening-activity analytics over the typed log.

Days, hours and months are those of ``ts`` read as UTC epoch milliseconds.
A play is a log row whose page is exactly ``NextSong``.

Distinct counts are computed in two aggregation levels: first per
(group, account), which collapses a heavy account map-side and spreads the
rest over many tasks, then per group.  That avoids the row-multiplying
``Expand`` Spark uses for several distinct aggregates at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.timeparts import ms_to_timestamp, utc_day, weekday_sunday0
from cadenza.operators.lookup import lookup_join
from cadenza.operators.partitioning import gathered
from cadenza.operators.sequences import time_bucket, with_previous, with_running_max
from cadenza.plans.star import PLAY_PAGE, plays

PAID = "paid"
FREE = "free"
CANCEL_PAGE = "Cancellation Confirmation"
ADVERT_PAGE = "Roll Advert"
UPGRADE_PAGE = "Upgrade"
SUBMIT_UPGRADE_PAGE = "Submit Upgrade"


def _is_play() -> Column:
    return F.col("page") == F.lit(PLAY_PAGE)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Active accounts, paying accounts and plays per UTC day."""
    per_user = (
        events.where(F.col("ts").isNotNull())
        .groupBy(utc_day("ts").alias("day"), "userId")
        .agg(
            F.max(F.col("level") == F.lit(PAID)).alias("paid"),
            _count_if(_is_play()).alias("plays"),
        )
    )
    return per_user.groupBy("day").agg(
        F.count("userId").alias("active_users"),
        _count_if(F.col("userId").isNotNull() & F.col("paid")).alias("paying_users"),
        F.sum("plays").cast("long").alias("plays"),
    )


def monthly_active_users(events: DataFrame) -> DataFrame:
    """Active, paying and first-seen accounts per calendar month."""
    t = ms_to_timestamp("ts")
    timed = events.where(F.col("ts").isNotNull())
    per_user = timed.groupBy(F.year(t).alias("year"), F.month(t).alias("month"), "userId").agg(
        F.max(F.col("level") == F.lit(PAID)).alias("paid")
    )
    active = per_user.groupBy("year", "month").agg(
        F.count("userId").alias("active_users"),
        _count_if(F.col("userId").isNotNull() & F.col("paid")).alias("paying_users"),
    )
    first = (
        timed.where(F.col("userId").isNotNull())
        .groupBy("userId")
        .agg(F.min("ts").alias("first_ts"))
        .select(F.year(ms_to_timestamp("first_ts")).alias("year"), F.month(ms_to_timestamp("first_ts")).alias("month"))
        .groupBy("year", "month")
        .agg(F.count("*").alias("new_users"))
    )
    return active.join(first, ["year", "month"], "left").select(
        "year", "month", "active_users", "paying_users", F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users")
    )


def plays_by_hour_and_weekday(events: DataFrame) -> DataFrame:
    """Plays and listeners per (weekday Sunday 0, hour)."""
    t = ms_to_timestamp("ts")
    per_user = (
        plays(events)
        .where(F.col("ts").isNotNull())
        .groupBy(weekday_sunday0(t).alias("weekday"), F.hour(t).alias("hour"), "userId")
        .agg(F.count("*").alias("plays"))
    )
    return per_user.groupBy("weekday", "hour").agg(
        F.sum("plays").cast("long").alias("plays"), F.count("userId").alias("listeners")
    )


def level_mix_per_month(events: DataFrame) -> DataFrame:
    """Free and paid plays per month and the paid share."""
    t = ms_to_timestamp("ts")
    counted = plays(events).where(F.col("ts").isNotNull() & F.col("level").isin(FREE, PAID))
    out = counted.groupBy(F.year(t).alias("year"), F.month(t).alias("month")).agg(
        _count_if(F.col("level") == FREE).alias("free_plays"),
        _count_if(F.col("level") == PAID).alias("paid_plays"),
    )
    return out.withColumn(
        "paid_share", F.col("paid_plays") / (F.col("free_plays") + F.col("paid_plays"))
    )


def top_n_per_group(counts: DataFrame, group: list[str], order: list[Column], n: int) -> DataFrame:
    """Rank rows within each group and keep ranks 1..n.

    The ``rank <= n`` filter lets Spark apply a per-task group limit before
    the shuffle, so each group ships at most ``n`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(n))


def top_songs_per_month(songplays: DataFrame, n: int = 10) -> DataFrame:
    """The n most played catalog songs of each month of the fact."""
    counts = (
        songplays.where(F.col("song_id").isNotNull() & F.col("start_time").isNotNull())
        .groupBy(F.year("start_time").alias("year"), F.month("start_time").alias("month"), "song_id")
        .agg(F.count("*").alias("plays"))
    )
    ranked = top_n_per_group(counts, ["year", "month"], [F.desc("plays"), F.asc("song_id")], n)
    return ranked.select("year", "month", "rank", "song_id", "plays")


def top_artists_per_location(events: DataFrame, n: int = 3) -> DataFrame:
    """The n most played artist names among listeners of each home location."""
    counts = (
        plays(events)
        .where(F.col("location").isNotNull() & F.col("artist").isNotNull())
        .groupBy("location", "artist")
        .agg(F.count("*").alias("plays"))
    )
    ranked = top_n_per_group(counts, ["location"], [F.desc("plays"), F.asc("artist")], n)
    return ranked.select("location", "rank", "artist", "plays")


def weekly_retention_cohorts(events: DataFrame) -> DataFrame:
    """Accounts by Monday of their first play, and how many play in each later week."""
    day = utc_day("ts")
    # Monday of the week, on dates alone (no time zone involved).
    week = F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)))
    weeks = (
        plays(events)
        .where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
        .select("userId", week.alias("week"))
        .distinct()
    )
    cohort = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    active = (
        weeks.join(cohort, "userId")
        .withColumn("week_offset", (F.datediff("week", "cohort_week") / F.lit(7)).cast("int"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count("*").alias("active_users"))
    )
    return active.join(sizes, "cohort_week").select("cohort_week", "week_offset", "cohort_size", "active_users")


def session_summary(events: DataFrame) -> DataFrame:
    """One row per (userId, sessionId); NULL userId rows form their own row.

    Rows are first combined per (session, song) so the distinct-song count
    becomes a plain count of non-null pairs.
    """
    is_play = _is_play()
    per_song = (
        events.where(F.col("sessionId").isNotNull())
        .select(
            "userId",
            "sessionId",
            "ts",
            F.when(is_play, F.col("artist")).alias("p_artist"),
            F.when(is_play, F.col("song")).alias("p_song"),
            F.when(is_play, F.col("length")).alias("p_length"),
            is_play.alias("is_play"),
        )
        .groupBy("userId", "sessionId", "p_artist", "p_song")
        .agg(
            F.min("ts").alias("start"),
            F.max("ts").alias("end"),
            F.count("*").alias("events"),
            _count_if(F.col("is_play")).alias("plays"),
            F.sum("p_length").alias("listen"),
        )
    )
    out = per_song.groupBy("userId", "sessionId").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("events").cast("long").alias("events"),
        F.sum("plays").cast("long").alias("plays"),
        _count_if(F.col("p_artist").isNotNull() & F.col("p_song").isNotNull() & (F.col("plays") > 0)).alias(
            "distinct_songs"
        ),
        F.coalesce(F.sum("listen"), F.lit(0.0)).alias("listen_seconds"),
    )
    return out.select(
        F.col("userId").alias("user_id"),
        F.col("sessionId").alias("session_id"),
        ms_to_timestamp("start").alias("start_ts"),
        ms_to_timestamp("end").alias("end_ts"),
        "events",
        "plays",
        "distinct_songs",
        "listen_seconds",
    )


def _level_points(events: DataFrame) -> DataFrame:
    """Each account's distinct (ts, level) pairs with the previous pair's level."""
    points = (
        events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull() & F.col("level").isNotNull())
        .select("userId", "ts", "level")
        .distinct()
    )
    return with_previous(points, ["userId"], ["ts", "level"], ["level", "ts"], time_bucket("ts"))


def level_changes(events: DataFrame, before: str, after: str, name: str) -> DataFrame:
    """Moments an account's consecutive (ts, level) pairs go from ``before`` to ``after``."""
    pts = _level_points(events)
    return pts.where((F.col("prev_level") == F.lit(before)) & (F.col("level") == F.lit(after))).select(
        F.col("userId").alias("user_id"), ms_to_timestamp("ts").alias(name)
    )


def free_to_paid_conversions(events: DataFrame) -> DataFrame:
    """Every move of an account from the free to the paid level."""
    return level_changes(events, FREE, PAID, "converted_at")


def paid_to_free_downgrades(events: DataFrame) -> DataFrame:
    """Every move of an account from the paid to the free level."""
    return level_changes(events, PAID, FREE, "downgraded_at")


def users_level_history(events: DataFrame) -> DataFrame:
    """Validity periods, one per run of consecutive equal levels."""
    pts = _level_points(events)
    starts = pts.where(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level"))).select(
        "userId", "level", "ts"
    )
    # Run starts are the level changes: few per account, so one window per
    # account over them is small.
    w = Window.partitionBy("userId").orderBy("ts", "level")
    nxt = F.lead("ts").over(w)
    return starts.select(
        F.col("userId").alias("user_id"),
        "level",
        ms_to_timestamp("ts").alias("valid_from"),
        ms_to_timestamp(nxt).alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def latest_user_level(events: DataFrame) -> DataFrame:
    """Each account's level on its latest row; 'paid' wins a tie, then the greatest text."""
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull() & F.col("level").isNotNull())
    order = F.struct(F.col("ts"), (F.col("level") == F.lit(PAID)), F.col("level"))
    return rows.groupBy("userId").agg(
        F.max_by("level", order).alias("level"), F.max("ts").alias("last")
    ).select(F.col("userId").alias("user_id"), "level", ms_to_timestamp("last").alias("last_seen"))


def churned_users(events: DataFrame) -> DataFrame:
    """Accounts that cancelled: first cancellation, level then, plays before, first seen."""
    signed = events.where(F.col("userId").isNotNull())
    churn = (
        signed.where((F.col("page") == F.lit(CANCEL_PAGE)) & F.col("ts").isNotNull())
        .groupBy("userId")
        .agg(F.min("ts").alias("churn_ts"))
        .withColumnRenamed("userId", "c_user")
    )
    per_user = (
        lookup_join(signed.select("userId", "ts", "level", "page"), churn, ["userId"], ["c_user"], how="inner")
        .groupBy("userId")
        .agg(
            F.max("churn_ts").alias("churn_ts"),
            # Of several levels at that instant 'paid' wins, then the greatest.
            F.coalesce(
                F.max(F.when((F.col("ts") == F.col("churn_ts")) & (F.col("level") == F.lit("paid")), F.col("level"))),
                F.max(F.when(F.col("ts") == F.col("churn_ts"), F.col("level"))),
            ).alias("level_at_churn"),
            _count_if(_is_play() & (F.col("ts") < F.col("churn_ts"))).alias("plays_before"),
            F.min("ts").alias("first_ts"),
        )
    )
    return per_user.select(
        F.col("userId").alias("user_id"),
        ms_to_timestamp("churn_ts").alias("churned_at"),
        "level_at_churn",
        "plays_before",
        ms_to_timestamp("first_ts").alias("first_seen"),
    )


def page_funnel(events: DataFrame) -> DataFrame:
    """Accounts reaching each step: active, played, upgrade page after a play, submitted upgrade."""
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    per_user = rows.groupBy("userId").agg(F.min(F.when(_is_play(), F.col("ts"))).alias("first_play"))
    firsts = per_user.withColumnRenamed("userId", "f_user")
    upgrade_rows = rows.where(F.col("page").isin(UPGRADE_PAGE, SUBMIT_UPGRADE_PAGE)).select("userId", "page", "ts")
    joined = lookup_join(upgrade_rows, firsts, ["userId"], ["f_user"], how="inner")
    first_upgrade = (
        joined.where((F.col("page") == UPGRADE_PAGE) & (F.col("ts") > F.col("first_play")))
        .groupBy("userId")
        .agg(F.min("ts").alias("first_upgrade"))
        .withColumnRenamed("userId", "u_user")
    )
    submitted = (
        lookup_join(
            joined.where(F.col("page") == SUBMIT_UPGRADE_PAGE).select("userId", "ts"),
            first_upgrade,
            ["userId"],
            ["u_user"],
            how="inner",
        )
        .where(F.col("ts") > F.col("first_upgrade"))
        .select("userId")
        .distinct()
    )
    counts = [
        (1, "active", per_user.select(F.count("*").alias("accounts"))),
        (2, "played", per_user.where(F.col("first_play").isNotNull()).select(F.count("*").alias("accounts"))),
        (3, "upgrade_page", first_upgrade.select(F.count("*").alias("accounts"))),
        (4, "upgrade_submitted", submitted.select(F.count("*").alias("accounts"))),
    ]
    out = None
    for step, name, c in counts:
        part = c.select(F.lit(step).alias("step"), F.lit(name).alias("step_name"), "accounts")
        out = part if out is None else out.unionByName(part)
    return out


def error_rate_by_page(events: DataFrame) -> DataFrame:
    """Rows per page and the share with an error status (400 or more)."""
    out = events.groupBy("page").agg(
        F.count("*").alias("rows"), _count_if(F.col("status") >= F.lit(400)).alias("error_rows")
    )
    return out.withColumn("error_share", F.col("error_rows") / F.col("rows"))


def artist_listener_reach(events: DataFrame) -> DataFrame:
    """Plays, distinct listeners and distinct paying listeners per artist name."""
    per_user = (
        plays(events)
        .where(F.col("artist").isNotNull())
        .groupBy("artist", "userId")
        .agg(F.count("*").alias("plays"), F.max(F.col("level") == F.lit(PAID)).alias("paid"))
    )
    return per_user.groupBy("artist").agg(
        F.sum("plays").cast("long").alias("plays"),
        F.count("userId").alias("listeners"),
        _count_if(F.col("userId").isNotNull() & F.col("paid")).alias("paid_listeners"),
    )


def repeat_listens(events: DataFrame) -> DataFrame:
    """(account, artist, song) played more than once, with the play count."""
    return (
        plays(events)
        .where(F.col("userId").isNotNull() & F.col("artist").isNotNull() & F.col("song").isNotNull())
        .groupBy(F.col("userId").alias("user_id"), "artist", "song")
        .agg(F.count("*").alias("plays"))
        .where(F.col("plays") > 1)
    )


def listening_time_per_user(events: DataFrame) -> DataFrame:
    """Plays, seconds listened and distinct play days per account."""
    per_day = (
        plays(events)
        .where(F.col("userId").isNotNull())
        .groupBy("userId", utc_day("ts").alias("day"))
        .agg(F.count("*").alias("plays"), F.sum("length").alias("secs"))
    )
    return per_day.groupBy(F.col("userId").alias("user_id")).agg(
        F.sum("plays").cast("long").alias("plays"),
        F.coalesce(F.sum("secs"), F.lit(0.0)).alias("listen_seconds"),
        F.count("day").alias("distinct_days"),
    )


def plays_per_song(songplays: DataFrame) -> DataFrame:
    """Fact rows, distinct listeners and first and last play per song id."""
    per_user = (
        songplays.where(F.col("song_id").isNotNull())
        .groupBy("song_id", "user_id")
        .agg(F.count("*").alias("plays"), F.min("start_time").alias("first"), F.max("start_time").alias("last"))
    )
    return per_user.groupBy("song_id").agg(
        F.sum("plays").cast("long").alias("plays"),
        F.count("user_id").alias("listeners"),
        F.min("first").alias("first_played"),
        F.max("last").alias("last_played"),
    )


def artist_monthly_trend(events: DataFrame) -> DataFrame:
    """Monthly plays per artist name and the change from the calendar month before."""
    t = ms_to_timestamp("ts")
    monthly = (
        plays(events)
        .where(F.col("artist").isNotNull() & F.col("ts").isNotNull())
        .groupBy("artist", F.year(t).alias("year"), F.month(t).alias("month"))
        .agg(F.count("*").alias("plays"))
        .withColumn("idx", F.col("year") * 12 + F.col("month") - 1)
    )
    prev = monthly.select(
        F.col("artist").alias("p_artist"), (F.col("idx") + 1).alias("p_idx"), F.col("plays").alias("prev_plays")
    )
    joined = monthly.join(
        prev, (monthly["artist"] == prev["p_artist"]) & (monthly["idx"] == prev["p_idx"]), "left"
    )
    return joined.select(
        "artist",
        "year",
        "month",
        "plays",
        F.coalesce("prev_plays", F.lit(0)).cast("long").alias("prev_plays"),
        (F.col("plays") - F.coalesce("prev_plays", F.lit(0))).cast("long").alias("change"),
    )


def ad_exposure_per_account(events: DataFrame) -> DataFrame:
    """Adverts per account, adverts and plays on the free level, plays per free advert."""
    is_ad = F.col("page") == F.lit(ADVERT_PAGE)
    free = F.col("level") == F.lit(FREE)
    out = (
        events.where(F.col("userId").isNotNull())
        .groupBy(F.col("userId").alias("user_id"))
        .agg(
            _count_if(is_ad).alias("adverts"),
            _count_if(is_ad & free).alias("free_adverts"),
            _count_if(_is_play() & free).alias("free_plays"),
        )
        .where(F.col("adverts") > 0)
    )
    return out.withColumn(
        "plays_per_advert",
        F.when(F.col("free_adverts") > 0, F.col("free_plays") / F.col("free_adverts")),
    )


def registration_to_first_play(events: DataFrame) -> DataFrame:
    """Registration time, first play and the hours between, per account."""
    per_user = (
        events.where(F.col("userId").isNotNull())
        .groupBy("userId")
        .agg(
            F.min("registration").alias("reg"),
            F.min(F.when(_is_play(), F.col("ts"))).alias("first_play"),
        )
        .where(F.col("first_play").isNotNull())
    )
    reg_ms = F.col("reg").cast("long")
    return per_user.select(
        F.col("userId").alias("user_id"),
        ms_to_timestamp(reg_ms).alias("registered_at"),
        ms_to_timestamp("first_play").alias("first_play_at"),
        ((F.col("first_play") - reg_ms) / F.lit(3_600_000.0)).alias("hours_to_first_play"),
    )


def user_profile_changes(events: DataFrame) -> DataFrame:
    """Accounts seen under more than one (first name, last name, gender)."""
    profiles = (
        events.where(F.col("userId").isNotNull()).select("userId", "firstName", "lastName", "gender").distinct()
    )
    return (
        profiles.groupBy(F.col("userId").alias("user_id"))
        .agg(F.count("*").alias("profiles"))
        .where(F.col("profiles") > 1)
    )


def listening_streaks(events: DataFrame) -> DataFrame:
    """Longest run of consecutive play days per account (gaps and islands).

    Works on distinct (account, day) pairs, so an account's window holds at
    most one row per calendar day, however many plays it has.
    """
    days = (
        plays(events)
        .where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
        .select("userId", utc_day("ts").alias("day"))
        .distinct()
    )
    w = Window.partitionBy("userId").orderBy("day")
    islands = days.withColumn("grp", F.date_sub("day", F.row_number().over(w)))
    runs = islands.groupBy("userId", "grp").agg(F.count("*").alias("len"), F.min("day").alias("start"))
    best = runs.groupBy("userId").agg(
        F.max_by(F.struct("len", "start"), F.struct(F.col("len"), F.datediff(F.lit("9999-12-31"), F.col("start")))).alias(
            "b"
        )
    )
    return best.select(
        F.col("userId").alias("user_id"),
        F.col("b.len").cast("int").alias("longest_streak"),
        F.col("b.start").alias("streak_start"),
    )


def plays_by_user_agent(events: DataFrame) -> DataFrame:
    """Plays and distinct listeners per client description."""
    per_user = plays(events).groupBy("userAgent", "userId").agg(F.count("*").alias("plays"))
    return per_user.groupBy(F.col("userAgent").alias("user_agent")).agg(
        F.sum("plays").cast("long").alias("plays"), F.count("userId").alias("listeners")
    )


def song_transitions(events: DataFrame) -> DataFrame:
    """Counts of one song directly following another within a session.

    Sessions are short, so the ordering window per (account, session) stays
    small even for the heaviest account.  Rows are spread by session before
    copies are dropped, since a stored file can hold far more than a task's memory.
    """
    rows = (
        gathered(plays(events), "userId", "sessionId")
        .distinct()
        .where(
            F.col("userId").isNotNull()
            & F.col("sessionId").isNotNull()
            & F.col("ts").isNotNull()
            & F.col("artist").isNotNull()
            & F.col("song").isNotNull()
        )
    )
    w = Window.partitionBy("userId", "sessionId").orderBy("ts", "itemInSession", "artist", "song")
    pairs = rows.select(
        F.lag("artist").over(w).alias("from_artist"),
        F.lag("song").over(w).alias("from_song"),
        F.col("artist").alias("to_artist"),
        F.col("song").alias("to_song"),
    ).where(F.col("from_artist").isNotNull())
    return (
        pairs.groupBy("from_artist", "from_song", "to_artist", "to_song")
        .agg(F.count("*").alias("transitions"))
        .where(F.col("transitions") >= 2)
    )


def duplicate_log_events(events: DataFrame) -> DataFrame:
    """Log rows delivered more than once, all columns compared, with their copy count.

    Rows are spread before they are compared, since a stored file can hold far
    more than a task's memory.
    """
    cols = events.columns
    return gathered(events, "userId", "sessionId", "ts").groupBy(*cols).agg(F.count("*").alias("copies")).where(F.col("copies") > 1)


def unmatched_played_titles(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Played (artist, song) spellings without a catalog row, with plays and listeners."""
    keys = catalog.select("artist_name", "title").where(
        F.col("artist_name").isNotNull() & F.col("title").isNotNull()
    ).distinct()
    p = plays(events).select("artist", "song", "userId")
    unmatched = lookup_join(p, keys, ["artist", "song"], ["artist_name", "title"], how="left_anti")
    per_user = unmatched.groupBy("artist", "song", "userId").agg(F.count("*").alias("plays"))
    return per_user.groupBy("artist", "song").agg(
        F.sum("plays").cast("long").alias("plays"), F.count("userId").alias("listeners")
    )


def play_catalog_match_counts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays per number of matching catalog rows (0, 1, several).

    The catalog is first counted per (artist, title), so each play meets one
    lookup row carrying its match count.
    """
    matches = (
        catalog.where(F.col("artist_name").isNotNull() & F.col("title").isNotNull())
        .groupBy("artist_name", "title")
        .agg(F.count("*").alias("n"))
    )
    p = plays(events).select("artist", "song")
    joined = lookup_join(p, matches, ["artist", "song"], ["artist_name", "title"], how="left")
    return joined.groupBy(F.coalesce("n", F.lit(0)).cast("int").alias("match_count")).agg(
        F.count("*").alias("plays")
    )


def catalog_year_distribution(catalog: DataFrame) -> DataFrame:
    """Distinct songs and artists per release decade; year 0 or NULL apart."""
    decade = F.when(F.col("year") > 0, F.col("year") - F.col("year") % 10)
    return catalog.groupBy(decade.alias("decade")).agg(
        F.count_distinct("song_id").alias("songs"), F.count_distinct("artist_id").alias("artists")
    )


def artist_geo_cells(catalog: DataFrame) -> DataFrame:
    """Distinct catalog artists per 10-degree latitude and longitude cell."""
    rows = catalog.where(F.col("artist_latitude").isNotNull() & F.col("artist_longitude").isNotNull())
    return rows.groupBy(
        (F.floor(F.col("artist_latitude") / 10) * 10).cast("int").alias("lat_cell"),
        (F.floor(F.col("artist_longitude") / 10) * 10).cast("int").alias("lon_cell"),
    ).agg(F.count_distinct("artist_id").alias("artists"))


def canonical_artists(catalog: DataFrame) -> DataFrame:
    """One attribute set per artist id: the most frequent, ties broken by completeness then text."""
    loc = F.when(F.col("artist_location") == "", F.lit(None)).otherwise(F.col("artist_location"))
    sets = (
        catalog.where(F.col("artist_id").isNotNull())
        .groupBy(
            "artist_id",
            F.col("artist_name").alias("name"),
            loc.alias("location"),
            F.col("artist_latitude").alias("latitude"),
            F.col("artist_longitude").alias("longitude"),
        )
        .agg(F.count("*").alias("n"))
    )
    filled = sum(
        (F.col(c).isNotNull().cast("int") for c in ("name", "location", "latitude", "longitude")), F.lit(0)
    )
    w = Window.partitionBy("artist_id").orderBy(
        F.desc("n"),
        filled.desc(),
        F.asc_nulls_last("name"),
        F.asc_nulls_last("location"),
        F.asc_nulls_last("latitude"),
        F.asc_nulls_last("longitude"),
    )
    ranked = sets.withColumn("_r", F.row_number().over(w)).withColumn(
        "variants", F.count("*").over(Window.partitionBy("artist_id")).cast("int")
    )
    return ranked.where(F.col("_r") == 1).select("artist_id", "name", "location", "latitude", "longitude", "variants")


def session_windows(events: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """Activity windows per account split by ``gap_ms`` of silence.

    A row opens a window when the previous row of its account is at least
    ``gap_ms`` earlier; each row's window start is the latest opening at or
    before it, carried forward bucket-parallel.
    """
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()).select(
        "userId", "ts", _is_play().alias("is_play")
    )
    with_prev = with_previous(rows, ["userId"], ["ts"], ["ts"], time_bucket("ts"))
    opens = with_prev.withColumn(
        "_open", F.when(F.col("prev_ts").isNull() | (F.col("ts") - F.col("prev_ts") >= F.lit(gap_ms)), F.col("ts"))
    )
    started = with_running_max(opens, ["userId"], ["ts"], "_open", time_bucket("ts"), "window_ts")
    out = started.groupBy("userId", "window_ts").agg(
        F.max("ts").alias("end"), F.count("*").alias("events"), _count_if(F.col("is_play")).alias("plays")
    )
    return out.select(
        F.col("userId").alias("user_id"),
        ms_to_timestamp("window_ts").alias("window_start"),
        ms_to_timestamp("end").alias("window_end"),
        "events",
        "plays",
    )


def artist_retention(events: DataFrame) -> DataFrame:
    """Per artist and month: listeners, and how many play the artist again next month.

    Works on distinct (artist, account, month) triples, so the join that finds
    next-month listeners pairs one row per listener-month, keyed by artist and
    account together (a popular artist's listeners spread over many tasks).
    """
    t = ms_to_timestamp("ts")
    months = (
        plays(events)
        .where(F.col("artist").isNotNull() & F.col("userId").isNotNull() & F.col("ts").isNotNull())
        .select("artist", "userId", (F.year(t) * 12 + F.month(t) - 1).alias("idx"))
        .distinct()
    )
    later = months.select(
        F.col("artist").alias("n_artist"), F.col("userId").alias("n_user"), (F.col("idx") - 1).alias("n_idx")
    )
    flagged = months.join(
        later,
        (months["artist"] == later["n_artist"]) & (months["userId"] == later["n_user"]) & (months["idx"] == later["n_idx"]),
        "left",
    )
    out = flagged.groupBy("artist", "idx").agg(
        F.count("*").alias("listeners"), F.count("n_user").alias("retained")
    )
    return out.select(
        "artist",
        (F.floor(F.col("idx") / 12)).cast("int").alias("year"),
        (F.col("idx") % 12 + 1).cast("int").alias("month"),
        "listeners",
        "retained",
        (F.col("retained") / F.col("listeners")).alias("retention"),
    )


def catalog_coverage(songplays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per month with matched plays: distinct catalog songs played and their share of the catalog."""
    # The catalog size is one number, computed first and used as a literal.
    size = catalog.where(F.col("song_id").isNotNull()).select("song_id").distinct().count()
    played = (
        songplays.where(F.col("song_id").isNotNull() & F.col("start_time").isNotNull())
        .groupBy(F.year("start_time").alias("year"), F.month("start_time").alias("month"))
        .agg(F.count_distinct("song_id").alias("played_songs"))
    )
    return played.select(
        "year",
        "month",
        "played_songs",
        F.lit(size).cast("long").alias("catalog_songs"),
        (F.col("played_songs") / F.lit(size)).alias("coverage"),
    )


# Reference SQL (DuckDB) over the raw tables, one statement per job above.
# `T(ts)` in comments means make_timestamp(ts * 1000): epoch ms as a timestamp.
DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, COUNT(DISTINCT userId) AS active_users,
       COUNT(DISTINCT CASE WHEN level = 'paid' THEN userId END) AS paying_users,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays
FROM event_log WHERE ts IS NOT NULL GROUP BY 1"""

MONTHLY_ACTIVE_USERS_SQL = """
WITH f AS (SELECT userId, min(ts) AS f FROM event_log WHERE ts IS NOT NULL AND userId IS NOT NULL GROUP BY userId),
fm AS (SELECT year(make_timestamp(f * 1000)) AS y, month(make_timestamp(f * 1000)) AS m, COUNT(*) AS n FROM f GROUP BY 1, 2),
am AS (SELECT year(make_timestamp(ts * 1000)) AS y, month(make_timestamp(ts * 1000)) AS m,
              COUNT(DISTINCT userId) AS a, COUNT(DISTINCT CASE WHEN level = 'paid' THEN userId END) AS p
       FROM event_log WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT CAST(am.y AS INTEGER) AS year, CAST(am.m AS INTEGER) AS month, am.a AS active_users, am.p AS paying_users,
       CAST(COALESCE(fm.n, 0) AS BIGINT) AS new_users
FROM am LEFT JOIN fm ON am.y = fm.y AND am.m = fm.m"""

PLAYS_BY_HOUR_AND_WEEKDAY_SQL = """
SELECT CAST(dayofweek(make_timestamp(ts * 1000)) AS INTEGER) AS weekday, CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour,
       COUNT(*) AS plays, COUNT(DISTINCT userId) AS listeners
FROM event_log WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1, 2"""

LEVEL_MIX_PER_MONTH_SQL = """
SELECT CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year, CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month,
       COUNT(*) FILTER (WHERE level = 'free') AS free_plays, COUNT(*) FILTER (WHERE level = 'paid') AS paid_plays,
       (COUNT(*) FILTER (WHERE level = 'paid')) / COUNT(*) AS paid_share
FROM event_log WHERE page = 'NextSong' AND ts IS NOT NULL AND level IN ('free', 'paid') GROUP BY 1, 2"""

TOP_ARTISTS_PER_LOCATION_SQL = """
SELECT location, CAST(rank AS INTEGER) AS rank, artist, plays FROM (
  SELECT location, artist, COUNT(*) AS plays,
         row_number() OVER (PARTITION BY location ORDER BY COUNT(*) DESC, artist) AS rank
  FROM event_log WHERE page = 'NextSong' AND location IS NOT NULL AND artist IS NOT NULL GROUP BY location, artist)
WHERE rank <= 3"""

WEEKLY_RETENTION_COHORTS_SQL = """
WITH w AS (SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
           FROM event_log WHERE page = 'NextSong' AND userId IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT userId, min(week) AS cohort_week FROM w GROUP BY userId),
s AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, s.cohort_size, COUNT(*) AS active_users
FROM w JOIN c USING (userId) JOIN s USING (cohort_week) GROUP BY 1, 2, 3"""

SESSION_SUMMARY_SQL = """
SELECT userId AS user_id, sessionId AS session_id, make_timestamp(min(ts) * 1000) AS start_ts,
       make_timestamp(max(ts) * 1000) AS end_ts, COUNT(*) AS events, COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       COUNT(DISTINCT CASE WHEN page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL THEN (artist, song) END) AS distinct_songs,
       COALESCE(SUM(CASE WHEN page = 'NextSong' THEN length END), 0.0) AS listen_seconds
FROM event_log WHERE sessionId IS NOT NULL GROUP BY userId, sessionId"""

_LEVEL_PAIRS_SQL = """
WITH p AS (SELECT DISTINCT userId, ts, level FROM event_log WHERE userId IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL),
q AS (SELECT userId, ts, level, lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS prev FROM p)"""

FREE_TO_PAID_CONVERSIONS_SQL = _LEVEL_PAIRS_SQL + """
SELECT userId AS user_id, make_timestamp(ts * 1000) AS converted_at FROM q WHERE prev = 'free' AND level = 'paid'"""

PAID_TO_FREE_DOWNGRADES_SQL = _LEVEL_PAIRS_SQL + """
SELECT userId AS user_id, make_timestamp(ts * 1000) AS downgraded_at FROM q WHERE prev = 'paid' AND level = 'free'"""

USERS_LEVEL_HISTORY_SQL = _LEVEL_PAIRS_SQL + """,
r AS (SELECT userId, level, ts, lead(ts) OVER (PARTITION BY userId ORDER BY ts, level) AS nxt
      FROM q WHERE prev IS NULL OR prev <> level)
SELECT userId AS user_id, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(nxt * 1000) AS valid_to, nxt IS NULL AS is_current FROM r"""

LATEST_USER_LEVEL_SQL = """
SELECT userId AS user_id, arg_max(level, (ts, level = 'paid', level)) AS level, make_timestamp(max(ts) * 1000) AS last_seen
FROM event_log WHERE userId IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL GROUP BY userId"""

CHURNED_USERS_SQL = """
WITH c AS (SELECT userId, min(ts) AS cts FROM event_log WHERE userId IS NOT NULL AND ts IS NOT NULL
           AND page = 'Cancellation Confirmation' GROUP BY userId)
SELECT e.userId AS user_id, make_timestamp(c.cts * 1000) AS churned_at,
       max(CASE WHEN e.ts = c.cts THEN e.level END) AS level_at_churn,
       COUNT(*) FILTER (WHERE e.page = 'NextSong' AND e.ts < c.cts) AS plays_before,
       make_timestamp(min(e.ts) * 1000) AS first_seen
FROM event_log e JOIN c ON e.userId = c.userId GROUP BY e.userId, c.cts"""

PAGE_FUNNEL_SQL = """
WITH r AS (SELECT * FROM event_log WHERE userId IS NOT NULL AND ts IS NOT NULL),
u AS (SELECT userId, min(CASE WHEN page = 'NextSong' THEN ts END) AS fp FROM r GROUP BY userId),
up AS (SELECT r.userId, min(r.ts) AS fu FROM r JOIN u USING (userId) WHERE r.page = 'Upgrade' AND r.ts > u.fp GROUP BY r.userId),
sub AS (SELECT DISTINCT r.userId FROM r JOIN up USING (userId) WHERE r.page = 'Submit Upgrade' AND r.ts > up.fu)
SELECT 1 AS step, 'active' AS step_name, (SELECT COUNT(*) FROM u) AS accounts
UNION ALL SELECT 2, 'played', (SELECT COUNT(*) FROM u WHERE fp IS NOT NULL)
UNION ALL SELECT 3, 'upgrade_page', (SELECT COUNT(*) FROM up)
UNION ALL SELECT 4, 'upgrade_submitted', (SELECT COUNT(*) FROM sub)"""

ERROR_RATE_BY_PAGE_SQL = """
SELECT page, COUNT(*) AS rows, COUNT(*) FILTER (WHERE status >= 400) AS error_rows,
       (COUNT(*) FILTER (WHERE status >= 400)) / COUNT(*) AS error_share
FROM event_log GROUP BY page"""

ARTIST_LISTENER_REACH_SQL = """
SELECT artist, COUNT(*) AS plays, COUNT(DISTINCT userId) AS listeners,
       COUNT(DISTINCT CASE WHEN level = 'paid' THEN userId END) AS paid_listeners
FROM event_log WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY artist"""

REPEAT_LISTENS_SQL = """
SELECT userId AS user_id, artist, song, COUNT(*) AS plays FROM event_log
WHERE page = 'NextSong' AND userId IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
GROUP BY userId, artist, song HAVING COUNT(*) > 1"""

LISTENING_TIME_PER_USER_SQL = """
SELECT userId AS user_id, COUNT(*) AS plays, COALESCE(SUM(length), 0.0) AS listen_seconds,
       COUNT(DISTINCT CAST(make_timestamp(ts * 1000) AS DATE)) AS distinct_days
FROM event_log WHERE page = 'NextSong' AND userId IS NOT NULL GROUP BY userId"""

ARTIST_MONTHLY_TREND_SQL = """
WITH m AS (SELECT artist, CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year,
                  CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month, COUNT(*) AS plays
           FROM event_log WHERE page = 'NextSong' AND artist IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.artist, a.year, a.month, a.plays, CAST(COALESCE(b.plays, 0) AS BIGINT) AS prev_plays,
       CAST(a.plays - COALESCE(b.plays, 0) AS BIGINT) AS change
FROM m a LEFT JOIN m b ON a.artist = b.artist AND a.year * 12 + a.month - 1 = b.year * 12 + b.month"""

AD_EXPOSURE_PER_ACCOUNT_SQL = """
SELECT userId AS user_id, COUNT(*) FILTER (WHERE page = 'Roll Advert') AS adverts,
       COUNT(*) FILTER (WHERE page = 'Roll Advert' AND level = 'free') AS free_adverts,
       COUNT(*) FILTER (WHERE page = 'NextSong' AND level = 'free') AS free_plays,
       CASE WHEN COUNT(*) FILTER (WHERE page = 'Roll Advert' AND level = 'free') > 0
            THEN (COUNT(*) FILTER (WHERE page = 'NextSong' AND level = 'free'))
                 / (COUNT(*) FILTER (WHERE page = 'Roll Advert' AND level = 'free')) END AS plays_per_advert
FROM event_log WHERE userId IS NOT NULL GROUP BY userId HAVING COUNT(*) FILTER (WHERE page = 'Roll Advert') > 0"""

REGISTRATION_TO_FIRST_PLAY_SQL = """
WITH u AS (SELECT userId, CAST(trunc(min(registration)) AS BIGINT) AS reg,
                  min(CASE WHEN page = 'NextSong' THEN ts END) AS fp
           FROM event_log WHERE userId IS NOT NULL GROUP BY userId)
SELECT userId AS user_id, make_timestamp(reg * 1000) AS registered_at, make_timestamp(fp * 1000) AS first_play_at,
       (fp - reg) / 3600000.0 AS hours_to_first_play
FROM u WHERE fp IS NOT NULL"""

USER_PROFILE_CHANGES_SQL = """
SELECT userId AS user_id, COUNT(*) AS profiles FROM (
  SELECT DISTINCT userId, firstName, lastName, gender FROM event_log WHERE userId IS NOT NULL)
GROUP BY userId HAVING COUNT(*) > 1"""

LISTENING_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT userId, CAST(make_timestamp(ts * 1000) AS DATE) AS day
           FROM event_log WHERE page = 'NextSong' AND userId IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT userId, day, day - CAST(row_number() OVER (PARTITION BY userId ORDER BY day) AS INTEGER) AS grp FROM d),
r AS (SELECT userId, grp, COUNT(*) AS len, min(day) AS start FROM g GROUP BY userId, grp)
SELECT userId AS user_id, CAST(arg_max(len, (len, -epoch(start))) AS INTEGER) AS longest_streak,
       arg_max(start, (len, -epoch(start))) AS streak_start
FROM r GROUP BY userId"""

PLAYS_BY_USER_AGENT_SQL = """
SELECT userAgent AS user_agent, COUNT(*) AS plays, COUNT(DISTINCT userId) AS listeners
FROM event_log WHERE page = 'NextSong' GROUP BY userAgent"""

SONG_TRANSITIONS_SQL = """
WITH p AS (SELECT DISTINCT * FROM event_log WHERE page = 'NextSong'),
q AS (SELECT lag(artist) OVER w AS from_artist, lag(song) OVER w AS from_song, artist AS to_artist, song AS to_song
      FROM p WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
      WINDOW w AS (PARTITION BY userId, sessionId ORDER BY ts, itemInSession, artist, song))
SELECT from_artist, from_song, to_artist, to_song, COUNT(*) AS transitions FROM q
WHERE from_artist IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING COUNT(*) >= 2"""

DUPLICATE_LOG_EVENTS_SQL = """
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
       registration, sessionId, song, status, ts, userAgent, userId, COUNT(*) AS copies
FROM event_log GROUP BY ALL HAVING COUNT(*) > 1"""

UNMATCHED_PLAYED_TITLES_SQL = """
SELECT e.artist, e.song, COUNT(*) AS plays, COUNT(DISTINCT e.userId) AS listeners
FROM event_log e WHERE e.page = 'NextSong'
  AND NOT EXISTS (SELECT 1 FROM song_catalog s WHERE s.artist_name = e.artist AND s.title = e.song)
GROUP BY e.artist, e.song"""

PLAY_CATALOG_MATCH_COUNTS_SQL = """
WITH m AS (SELECT artist_name, title, COUNT(*) AS n FROM song_catalog GROUP BY 1, 2)
SELECT CAST(COALESCE(m.n, 0) AS INTEGER) AS match_count, COUNT(*) AS plays
FROM event_log e LEFT JOIN m ON e.artist = m.artist_name AND e.song = m.title
WHERE e.page = 'NextSong' GROUP BY 1"""

CATALOG_YEAR_DISTRIBUTION_SQL = """
SELECT CAST(CASE WHEN year > 0 THEN year - year % 10 END AS INTEGER) AS decade,
       COUNT(DISTINCT song_id) AS songs, COUNT(DISTINCT artist_id) AS artists
FROM song_catalog GROUP BY 1"""

ARTIST_GEO_CELLS_SQL = """
SELECT CAST(floor(artist_latitude / 10) * 10 AS INTEGER) AS lat_cell,
       CAST(floor(artist_longitude / 10) * 10 AS INTEGER) AS lon_cell, COUNT(DISTINCT artist_id) AS artists
FROM song_catalog WHERE artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL GROUP BY 1, 2"""

CANONICAL_ARTISTS_SQL = """
WITH s AS (SELECT artist_id, artist_name AS name, NULLIF(artist_location, '') AS location,
                  artist_latitude AS latitude, artist_longitude AS longitude, COUNT(*) AS n
           FROM song_catalog WHERE artist_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5),
r AS (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY n DESC,
         (name IS NOT NULL)::INT + (location IS NOT NULL)::INT + (latitude IS NOT NULL)::INT + (longitude IS NOT NULL)::INT DESC,
         name NULLS LAST, location NULLS LAST, latitude NULLS LAST, longitude NULLS LAST) AS rn,
         CAST(COUNT(*) OVER (PARTITION BY artist_id) AS INTEGER) AS variants FROM s)
SELECT artist_id, name, location, latitude, longitude, variants FROM r WHERE rn = 1"""

STREAM_SESSION_WINDOWS_SQL = """
WITH r AS (SELECT userId, ts, page FROM event_log WHERE userId IS NOT NULL AND ts IS NOT NULL),
o AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY userId ORDER BY ts) IS NULL
                       OR ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) >= 1800000 THEN ts END AS op FROM r),
s AS (SELECT *, max(op) OVER (PARTITION BY userId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS ws FROM o)
SELECT userId AS user_id, make_timestamp(ws * 1000) AS window_start, make_timestamp(max(ts) * 1000) AS window_end,
       COUNT(*) AS events, COUNT(*) FILTER (WHERE page = 'NextSong') AS plays
FROM s GROUP BY userId, ws"""

ARTIST_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT artist, userId, year(make_timestamp(ts * 1000)) * 12 + month(make_timestamp(ts * 1000)) - 1 AS idx
           FROM event_log WHERE page = 'NextSong' AND artist IS NOT NULL AND userId IS NOT NULL AND ts IS NOT NULL)
SELECT a.artist, CAST(a.idx // 12 AS INTEGER) AS year, CAST(a.idx % 12 + 1 AS INTEGER) AS month, COUNT(*) AS listeners,
       COUNT(b.userId) AS retained, COUNT(b.userId) / COUNT(*) AS retention
FROM m a LEFT JOIN m b ON a.artist = b.artist AND a.userId = b.userId AND b.idx = a.idx + 1
GROUP BY a.artist, a.idx"""
