"""Tables that leave the warehouse: for dashboards, analysts, artists, catalog editors and researchers."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.functions.timeparts import ms_to_second, utc_day, weekday_sunday0
from cadenza.operators.lookup import lookup_join
from cadenza.operators.partitioning import gathered
from cadenza.plans.activity import canonical_artists
from cadenza.plans.listening import link_plays_to_catalog
from cadenza.plans.merges import latest_profiles
from cadenza.plans.star import plays
from cadenza.session import stored
from cadenza.sources.jsonsongs import LOADED_SONG_RECORDS_SQL

# -- dashboards ------------------------------------------------------------------
CUBE = ("month", "level", "gender", "location")


def listening_cube(events: DataFrame) -> DataFrame:
    """Plays, listeners, songs and seconds for every combination of month, level, gender and location, with all subtotals.

    All rows of a listener or song lie in one task, which counts it there once
    for each subtotal.  So only counts travel, and not the multiplied rows.
    """
    day = utc_day("ts")
    p = plays(events).withColumn("month", F.year(day) * 12 + F.month(day) - 1)

    def distinct(name: str, rows: DataFrame, *thing: str) -> DataFrame:
        each = gathered(rows, *thing).distinct().select(F.expr("explode(sequence(0L, 15L))").alias("left_out"), *CUBE, *thing)
        kept = (F.when(F.col("left_out").bitwiseAND(8 >> i) == 0, F.col(c)).alias(c) for i, c in enumerate(CUBE))
        return each.select("left_out", *kept, *thing).distinct().groupBy("left_out", *CUBE).agg(F.count(F.lit(1)).alias(name))

    sums = p.groupBy(*CUBE).agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("s"))
    listeners = p.where("userId IS NOT NULL").select(*CUBE, "userId").distinct()
    songs = p.where("artist IS NOT NULL AND song IS NOT NULL").select(*CUBE, "artist", "song")
    parts = sums.cube(*CUBE).agg(F.grouping_id().alias("left_out"), F.sum("n").alias("plays"), F.sum("s").alias("listen_seconds"))
    parts = parts.unionByName(distinct("listeners", listeners, "userId"), allowMissingColumns=True)
    parts = parts.unionByName(distinct("songs", songs, "artist", "song"), allowMissingColumns=True)
    measures = [F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in ("plays", "listeners", "songs", "listen_seconds")]
    used = (F.when(F.col("left_out").bitwiseAND(8 >> i) == 0, F.lit(name)) for i, name in enumerate(CUBE))
    return parts.groupBy("left_out", *CUBE).agg(*measures).select(
        F.concat_ws(",", *used).alias("dims"), F.expr("int(month div 12)").alias("year"), (F.col("month") % 12 + 1).alias("month"),
        "level", "gender", "location", "plays", "listeners", "songs", "listen_seconds",
    )


# -- analysts --------------------------------------------------------------------
WIDE_PLAYS_DDL = (
    "start_time TIMESTAMP_NTZ, hour INT, weekday INT, user_id INT, first_name STRING, last_name STRING, gender STRING, "
    "level STRING, session_id INT, played_artist STRING, played_song STRING, length DOUBLE, song_id STRING, title STRING, "
    "year INT, duration FLOAT, artist_id STRING, artist_name STRING, artist_location STRING"
)


def _length_key() -> Column:
    """A length as text that is equal for equal lengths, also for unknown ones."""
    return F.coalesce((F.col("length") + F.lit(0.0)).cast("string"), F.lit(""))


def with_played_song(rows: DataFrame, songs: DataFrame) -> DataFrame:
    """``rows`` with what ``songs`` holds for their (artist, song, length); it has one row for each."""
    keys = {"artist": "for_artist", "song": "for_song", "length": "for_length"}
    lookup = songs.where("song_id IS NOT NULL").withColumn("length", _length_key()).withColumnsRenamed(keys)
    facts = rows.withColumn("length_key", _length_key())
    return lookup_join(facts, lookup, ["artist", "song", "length_key"], list(keys.values())).drop("length_key", *keys.values())


def catalog_records(catalog: DataFrame) -> DataFrame:
    """For each (song_id, artist_id) its newest record's title, year and duration; then the longest, then the first title."""
    ids = ["song_id", "artist_id"]
    order = F.desc_nulls_last("year"), F.desc_nulls_last("duration"), F.asc_nulls_last("title")
    records = catalog.select(*ids, "title", "year", "duration").distinct()
    return records.withColumn("nth", F.row_number().over(Window.partitionBy(*ids).orderBy(*order))).where("nth = 1").drop("nth")


def wide_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per play with its account's current profile and its best catalog song and artist.

    Catalog data is first gathered for each distinct played song, so every play
    takes part in two joins only, both against tables with one row per key.
    """
    artists = canonical_artists(catalog).select("artist_id", F.col("name").alias("artist_name"), F.col("location").alias("artist_location"))
    songs = link_plays_to_catalog(events, catalog).drop("plays").join(catalog_records(catalog), ["song_id", "artist_id"]).join(artists, "artist_id", "left")
    profiles = latest_profiles(events).select(
        F.col("user_id").cast("int").alias("profile_id"), "first_name", "last_name", F.col("gender").alias("profile_gender")
    )
    p = plays(events).select("ts", "userId", "level", "sessionId", "artist", "song", "length")
    p = lookup_join(with_played_song(p, stored(songs, "played-songs")), stored(profiles, "profiles"), ["userId"], ["profile_id"])
    start = ms_to_second("ts")
    return p.select(
        start.alias("start_time"), F.hour(start).alias("hour"), weekday_sunday0(start).alias("weekday"),
        F.col("userId").alias("user_id"), "first_name", "last_name", F.col("profile_gender").alias("gender"), "level",
        F.col("sessionId").alias("session_id"), F.col("artist").alias("played_artist"), F.col("song").alias("played_song"), "length",
        "song_id", "title", "year", "duration", "artist_id", "artist_name", "artist_location",
    )


# -- artists ---------------------------------------------------------------------
def artist_payouts(events: DataFrame, catalog: DataFrame, fee: float = 1.0) -> DataFrame:
    """Each month's subscription fees, shared among the artists by what each paying account played.

    An account's fee is divided equally among its plays of the month.  Plays
    without a catalog song pay into a row without an artist.  A log row that was
    delivered repeatedly counts once.
    """
    paid = plays(events).where("level = 'paid' AND userId IS NOT NULL AND ts IS NOT NULL").select(*schemas.LOG_COLUMN_NAMES)
    month = F.trunc(utc_day("ts"), "month").alias("month")
    cells = paid.distinct().groupBy(month, "userId", "artist", "song", "length").agg(F.count(F.lit(1)).alias("n"))
    songs = link_plays_to_catalog(paid, catalog).drop("plays")
    shares = with_played_song(stored(cells, "paid-plays"), stored(songs, "played-songs")).groupBy("month", "userId", "artist_id").agg(F.sum("n").alias("n"))
    part = F.lit(float(fee)) * F.col("n") / F.sum("n").over(Window.partitionBy("month", "userId"))  # a row per artist at most
    out = shares.withColumn("part", part).groupBy("month", "artist_id")
    out = out.agg(F.sum("n").alias("plays"), F.count(F.lit(1)).alias("payers"), F.sum("part").alias("payout"))
    return out.select(F.year("month").alias("year"), F.month("month").alias("month"), "artist_id", "plays", "payers", "payout")


# -- catalog editors -------------------------------------------------------------
COMPARED = [c for c in schemas.CATALOG_COLUMN_NAMES if c != "song_id"]


def catalog_changes(catalog: DataFrame, delivered: DataFrame) -> DataFrame:
    """Songs that a delivery adds, lacks or changes, with the columns whose sets of values differ.

    Values meet one by one, so a song id with very many records needs no row
    that holds them all.
    """
    place = F.when(F.col("artist_location") != "", F.col("artist_location"))

    def side(records: DataFrame, name: str) -> DataFrame:
        return records.where("song_id IS NOT NULL").select("song_id", *COMPARED).distinct().withColumns({"artist_location": place, "side": F.lit(name)})

    both = side(catalog, "stored").unionByName(side(delivered, "delivered"))
    values = F.array(*(F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in COMPARED))
    sides = [F.max(F.col("side") == name).alias(name) for name in ("stored", "delivered")]
    found = both.select("song_id", "side", F.inline(values)).groupBy("song_id", "field", "value").agg(*sides)
    differs = F.when(F.col("stored") != F.col("delivered"), F.col("field"))
    songs = found.groupBy("song_id").agg(F.max("stored").alias("stored"), F.max("delivered").alias("delivered"), F.sort_array(F.collect_set(differs)).alias("fields"))
    change = F.when(~F.col("stored"), "added").when(~F.col("delivered"), "missing").when(F.size("fields") > 0, "changed")
    return songs.select("song_id", change.alias("change"), F.when(change == "changed", F.col("fields")).alias("changed_fields")).where("change IS NOT NULL")


# -- researchers -----------------------------------------------------------------
def anonymous_plays(events: DataFrame, k: int = 5) -> DataFrame:
    """Plays by listener, day and song, where every gender and location shown belongs to at least ``k`` listeners.

    A listener's gender or location that its plays disagree on is unknown.  Rare
    combinations lose the location, then the gender; if fewer than ``k`` listeners
    are left with neither, these are not released.  ``listener`` is a hash keyed
    with random bytes that only this call holds: they are no part of the plan's
    text and are written nowhere, so nobody can compute it from an account's id.
    """
    p = plays(events).where("userId IS NOT NULL")

    def agreed(name: str) -> Column:
        same = (F.count(name) == F.count(F.lit(1))) & (F.min(name) == F.max(name))
        return F.when(same, F.min(name)).alias(name)

    listeners = stored(p.groupBy("userId").agg(agreed("gender"), agreed("location")), "listeners")
    # One row for each gender and location, whatever the number of listeners.
    groups = listeners.groupBy("gender", "location").agg(F.count(F.lit(1)).alias("n"))
    groups = groups.select(F.col("gender").alias("of_gender"), F.col("location").alias("of_location"), "n", F.when(F.col("n") >= k, F.col("location")).alias("location"))
    alike = F.sum("n").over(Window.partitionBy("of_gender", F.col("location").isNull()))
    groups = groups.withColumn("gender", F.when(F.col("location").isNotNull() | (alike >= k), F.col("of_gender")))
    neither = F.col("gender").isNull() & F.col("location").isNull()
    groups = groups.withColumn("hidden", F.sum(F.when(neither, F.col("n"))).over(Window.partitionBy())).where(~neither | (F.col("hidden") >= k))
    same = listeners["gender"].eqNullSafe(groups["of_gender"]) & listeners["location"].eqNullSafe(groups["of_location"])
    shown = listeners.join(groups, same).select(F.col("userId").alias("account"), groups["gender"], groups["location"])

    key = events.sparkSession.createDataFrame([(secrets.token_hex(32),)], "key string")
    counted = p.groupBy("userId", utc_day("ts").alias("day"), "artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    named = lookup_join(counted, shown, ["userId"], ["account"], how="inner").crossJoin(F.broadcast(key))  # one row
    listener = F.sha2(F.concat("key", F.lit(":"), F.col("userId").cast("string"), F.lit(":"), "key"), 256)
    out = named.select(listener.alias("listener"), "gender", "location", "day", "artist", "song", "plays")
    # Files and rows in an order that owes nothing to the accounts' ids.
    return out.repartition("listener", "day", "artist", "song").sortWithinPartitions("listener", "day", "artist", "song")


# Reference SQL (DuckDB).
LISTENING_CUBE_SQL = """
WITH p AS (SELECT *, CAST(floor(ts / 86400000.0) AS INTEGER) + DATE '1970-01-01' AS day FROM event_log WHERE page = 'NextSong'),
q AS (SELECT *, year(day) * 100 + month(day) AS ym FROM p)
SELECT concat_ws(',', CASE WHEN GROUPING(ym) = 0 THEN 'month' END, CASE WHEN GROUPING(level) = 0 THEN 'level' END,
                 CASE WHEN GROUPING(gender) = 0 THEN 'gender' END, CASE WHEN GROUPING(location) = 0 THEN 'location' END) AS dims,
       CAST(ym // 100 AS INTEGER) AS year, CAST(ym % 100 AS INTEGER) AS month, level, gender, location, COUNT(*) AS plays,
       COUNT(DISTINCT userId) AS listeners,
       COUNT(DISTINCT (artist, song)) FILTER (WHERE artist IS NOT NULL AND song IS NOT NULL) AS songs,
       COALESCE(SUM(length), 0) AS listen_seconds
FROM q GROUP BY CUBE (ym, level, gender, location) HAVING COUNT(*) > 0"""


def _values(column: str) -> str:
    value = "nullif(artist_location, '')" if column == "artist_location" else f'"{column}"'
    return f"list_sort(list(DISTINCT coalesce('=' || {value}, 'none'))) AS \"{column}\""


_SETS = ", ".join(map(_values, COMPARED))
CATALOG_CHANGES_SQL = f"""
WITH loaded AS ({LOADED_SONG_RECORDS_SQL}),
s AS (SELECT song_id, {_SETS} FROM song_catalog WHERE song_id IS NOT NULL GROUP BY song_id),
d AS (SELECT song_id, {_SETS} FROM loaded WHERE song_id IS NOT NULL GROUP BY song_id),
c AS (SELECT song_id, s.year IS NULL AS added, d.year IS NULL AS missing,
             list_filter([{", ".join(f"CASE WHEN s.{c} <> d.{c} THEN '{c}' END" for c in sorted(COMPARED))}], lambda x: x IS NOT NULL) AS fields
      FROM s FULL JOIN d USING (song_id))
SELECT song_id, CASE WHEN added THEN 'added' WHEN missing THEN 'missing' ELSE 'changed' END AS change,
       CASE WHEN NOT added AND NOT missing THEN fields END AS changed_fields
FROM c WHERE added OR missing OR len(fields) > 0"""
