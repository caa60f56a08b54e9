"""Builders of the star schema: one play fact and four dimensions.

All builders are pure ``DataFrame -> DataFrame`` functions over the two staging
tables; ``cadenza.plans.warehouse`` appends their output to stored tables.

Semantics worth knowing:

* The fact pairs each play with *every* catalog row of equal artist name and
  title (exact text, NULL matches nothing); unmatched plays stay with NULL ids.
  Repeated plays and repeated catalog rows repeat fact rows.
* ``start_time`` is whole seconds: epoch + ``ts div 1000`` seconds, no zone.
* Dimensions are whole-row DISTINCT over the selected columns, so declared keys
  may repeat (a user seen at two levels gives two rows).  DISTINCT comes before
  the decimal casts, so two rows differing only in a fraction both survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.functions import guards
from cadenza.functions.timeparts import ms_to_second, time_parts
from cadenza.operators.keys import with_surrogate_key
from cadenza.operators.lookup import DEFAULT_BROADCAST_BYTES, lookup_join

PLAY_PAGE = "NextSong"


def plays(events: DataFrame) -> DataFrame:
    """Song plays: log rows whose page is exactly ``NextSong``."""
    return events.where(F.col("page") == F.lit(PLAY_PAGE))


def songplay_rows(events: DataFrame, catalog: DataFrame, how: str = "left", broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Fact rows without the surrogate key, in table column order; ``how`` "inner" leaves unmatched plays out."""
    p = plays(events).select(
        "artist", "song", "ts", "userId", "level", "sessionId", "location", "userAgent"
    )
    lookup = catalog.select("artist_name", "title", "song_id", "artist_id")
    joined = lookup_join(p, lookup, ["artist", "song"], ["artist_name", "title"], how=how, broadcast_bytes=broadcast_bytes)
    return joined.select(
        ms_to_second(F.col("ts")).alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def build_songplays(events: DataFrame, catalog: DataFrame, first_key: int = 0) -> DataFrame:
    """The play fact with a surrogate ``songplay_id`` starting at ``first_key``."""
    return with_surrogate_key(songplay_rows(events, catalog), "songplay_id", first_key)


def build_users(events: DataFrame) -> DataFrame:
    """Distinct signed-in profiles from every page, ``user_id`` as decimal text."""
    return (
        events.where(F.col("userId").isNotNull())
        .select("userId", "firstName", "lastName", "gender", "level")
        .distinct()
        .select(
            F.col("userId").cast("string").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
    )


def build_songs(catalog: DataFrame) -> DataFrame:
    """Distinct song records; duration rounded half away from zero to seconds."""
    return (
        catalog.select("song_id", "title", "artist_id", "year", "duration")
        .distinct()
        .select("song_id", "title", "artist_id", "year", F.col("duration").cast(schemas.WHOLE).alias("duration"))
    )


def build_artists(catalog: DataFrame) -> DataFrame:
    """Distinct artist attribute sets; coordinates rounded to whole degrees."""
    return (
        catalog.select("artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude")
        .distinct()
        .select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").cast(schemas.WHOLE).alias("latitude"),
            F.col("artist_longitude").cast(schemas.WHOLE).alias("longitude"),
        )
    )


def build_times(songplays: DataFrame) -> DataFrame:
    """One row per distinct play second with its calendar parts.

    De-duplicates before extracting parts, since the parts depend only on
    ``start_time``.
    """
    return songplays.select("start_time").distinct().select("start_time", *time_parts("start_time"))


def checked(df: DataFrame, spec: schemas.TableSpec) -> DataFrame:
    """``df`` conformed to ``spec`` with its not-null and byte-limit guards."""
    return guards.conform(df, spec, checked=True)


def build_star(events: DataFrame, catalog: DataFrame, with_checks: bool = True) -> dict[str, DataFrame]:
    """Lazy star tables built from the staging data.

    ``songplays`` here carries no surrogate key (reports never read it); use
    ``build_songplays`` when writing the fact.
    """
    fact = songplay_rows(events, catalog)
    star = {
        "songplays": fact,
        "users": build_users(events),
        "songs": build_songs(catalog),
        "artists": build_artists(catalog),
        "times": build_times(fact),
    }
    if with_checks:
        specs = {s.name: s for s in schemas.STAR_TABLES}
        star = {
            name: (df if name == "songplays" else checked(df, specs[name]))
            for name, df in star.items()
        }
    return star


# Reference SQL (DuckDB) for the star built from the staging tables, shared by
# the report checks below.  `staging_events` is event_log and `staging_songs`
# is song_catalog.
STAR_SQL = """
songplays AS (
  SELECT make_timestamp((e.ts // 1000) * 1000000) AS start_time, e.userId AS user_id, e.level,
         s.song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent
  FROM event_log e LEFT JOIN song_catalog s ON e.artist = s.artist_name AND e.song = s.title
  WHERE e.page = 'NextSong'),
users AS (
  SELECT DISTINCT CAST(userId AS VARCHAR) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
  FROM event_log WHERE userId IS NOT NULL),
songs AS (
  SELECT song_id, title, artist_id, year, CAST(duration AS DECIMAL(18,0)) AS duration
  FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)),
artists AS (
  SELECT artist_id, artist_name AS name, artist_location AS location,
         CAST(artist_latitude AS DECIMAL(18,0)) AS latitude, CAST(artist_longitude AS DECIMAL(18,0)) AS longitude
  FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog)),
times AS (
  SELECT start_time, CAST(hour(start_time) AS DECIMAL(18,0)) AS hour, CAST(day(start_time) AS DECIMAL(18,0)) AS day,
         CAST(weekofyear(start_time) AS DECIMAL(18,0)) AS week, CAST(month(start_time) AS DECIMAL(18,0)) AS month,
         CAST(year(start_time) AS DECIMAL(18,0)) AS year, CAST(dayofweek(start_time) AS DECIMAL(18,0)) AS weekday
  FROM (SELECT DISTINCT start_time FROM songplays))
"""

BUILD_USERS_SQL = f"WITH {STAR_SQL} SELECT * FROM users"
BUILD_SONGS_SQL = f"WITH {STAR_SQL} SELECT * FROM songs"
BUILD_ARTISTS_SQL = f"WITH {STAR_SQL} SELECT * FROM artists"
BUILD_TIMES_SQL = f"WITH {STAR_SQL} SELECT * FROM times"
STAR_ROW_COUNTS_SQL = f"""WITH {STAR_SQL}
SELECT 'songplays' AS table_name, COUNT(*) AS row_count FROM songplays
UNION ALL SELECT 'users', COUNT(*) FROM users
UNION ALL SELECT 'songs', COUNT(*) FROM songs
UNION ALL SELECT 'artists', COUNT(*) FROM artists
UNION ALL SELECT 'times', COUNT(*) FROM times"""
KEY_CONTINUATION_SQL = f"""WITH {STAR_SQL}
SELECT COUNT(*) AS stored_rows, COUNT(*) AS appended_rows, true AS keys_unique, true AS new_above_old FROM songplays"""
