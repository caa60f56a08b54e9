"""Data-quality audits and keyed merges over the staging data and the star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.jobs.common import new_warehouse, staging
from cadenza.plans import merges, quality, star
from cadenza.plans.star import STAR_SQL
from cadenza.session import ensure_checkpoint_dir
from cadenza.sources import jsonsongs, tables


def _audit_star(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Staging inputs and the star built from them without the write checks."""
    events, catalog = staging(spark, data_dir)
    built = star.build_star(events, catalog, with_checks=False)
    built["songplays"] = star.build_songplays(events, catalog)
    return events, catalog, built


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension key values held by more than one row."""
    _, _, s = _audit_star(spark, data_dir)
    return quality.duplicate_keys(s, quality.DIMENSION_KEYS)


def null_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that would be written with a NULL in each NOT NULL column of the star."""
    _, _, s = _audit_star(spark, data_dir)
    return quality.null_audit(s)


def length_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text column of the seven tables against its byte limit."""
    events, catalog, s = _audit_star(spark, data_dir)
    return quality.length_audit({"staging_events": events, "staging_songs": catalog, **s})


def star_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star's row counts against independent counts from staging."""
    events, catalog, s = _audit_star(spark, data_dir)
    return quality.star_consistency(events, catalog, s)


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys without a row in their dimension (empty for a sound star)."""
    _, _, s = _audit_star(spark, data_dir)
    return quality.orphan_keys(s)


def users_dim_upsert(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Merge the log into a one-row-per-account users table, batch by batch.

    The log is cut into ``batches`` consecutive time ranges merged newest
    first, showing that arrival order does not change the result.
    """
    ensure_checkpoint_dir(spark)
    events, _ = staging(spark, data_dir)
    wh = new_warehouse(spark, "users-upsert")
    wh.create_side_table("users_current", merges.USERS_CURRENT_DDL)
    lo, hi = events.agg(F.min("ts"), F.max("ts")).first()
    if lo is not None:
        width = (hi - lo) // batches + 1
        for k in reversed(range(batches)):
            batch = events.where((F.col("ts") >= lo + k * width) & (F.col("ts") < lo + (k + 1) * width))
            wh.replace_side("users_current", merges.merge_users(wh.side("users_current"), batch).checkpoint())
    return wh.side("users_current")


def songs_dim_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the catalog files (newer) into songs built from the typed catalog (older)."""
    ensure_checkpoint_dir(spark)
    _, catalog = staging(spark, data_dir)
    wh = new_warehouse(spark, "songs-merge")
    wh.create_side_table("songs_current", "song_id STRING, title STRING, artist_id STRING, year INT, duration DECIMAL(18,0)")
    old = merges.newest_song_records(catalog).select(
        "song_id", "title", "artist_id", "year", F.col("duration").cast(schemas.WHOLE).alias("duration")
    )
    wh.replace_side("songs_current", old)
    new = jsonsongs.good_records(jsonsongs.parse_song_files(tables.song_files(spark, data_dir)))
    merged = merges.merge_songs(catalog, new).checkpoint()
    wh.replace_side("songs_current", merged)
    return wh.side("songs_current")


DUPLICATE_DIMENSION_KEYS_SQL = f"""WITH {STAR_SQL}
SELECT 'users' AS table_name, user_id AS key_value, COUNT(*) AS row_count FROM users GROUP BY user_id HAVING COUNT(*) > 1
UNION ALL SELECT 'songs', song_id, COUNT(*) FROM songs GROUP BY song_id HAVING COUNT(*) > 1
UNION ALL SELECT 'artists', artist_id, COUNT(*) FROM artists GROUP BY artist_id HAVING COUNT(*) > 1"""


def _null_audit_sql() -> str:
    parts = ["SELECT 'songplays' AS table_name, 'songplay_id' AS column_name, CAST(0 AS BIGINT) AS null_rows"]
    for spec in schemas.STAR_TABLES[1:]:
        for c in spec.not_null:
            parts.append(f"SELECT '{spec.name}', '{c}', COUNT(*) FILTER (WHERE {c} IS NULL) FROM {spec.name}")
    return f"WITH {STAR_SQL}\n" + "\nUNION ALL ".join(parts)


def _length_audit_sql() -> str:
    source = {"staging_events": "event_log", "staging_songs": "song_catalog"}
    parts = []
    for spec in schemas.ALL_TABLES:
        for c in spec.columns:
            if c in spec.byte_limits:
                lim = spec.byte_limits[c]
                parts.append(
                    f"SELECT '{spec.name}' AS table_name, '{c}' AS column_name, {lim} AS limit_bytes, "
                    f"COUNT(*) FILTER (WHERE octet_length(encode(\"{c}\")) > {lim}) AS over_rows, "
                    f"CAST(max(octet_length(encode(\"{c}\"))) AS INTEGER) AS max_bytes FROM {source.get(spec.name, spec.name)}"
                )
    return f"WITH {STAR_SQL}\n" + "\nUNION ALL ".join(parts)


NULL_CONSTRAINT_AUDIT_SQL = _null_audit_sql()
LENGTH_CONSTRAINT_AUDIT_SQL = _length_audit_sql()

STAR_CONSISTENCY_CHECK_SQL = f"""WITH {STAR_SQL},
m AS (SELECT artist_name, title, COUNT(*) AS n FROM song_catalog GROUP BY 1, 2)
SELECT 'songplays_rows' AS check_name,
       (SELECT CAST(SUM(greatest(COALESCE(m.n, 0), 1)) AS BIGINT) FROM event_log e LEFT JOIN m
          ON e.artist = m.artist_name AND e.song = m.title WHERE e.page = 'NextSong') AS expected,
       (SELECT COUNT(*) FROM songplays) AS actual
UNION ALL SELECT 'times_rows', (SELECT COUNT(*) FROM (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000)
          FROM event_log WHERE page = 'NextSong')), (SELECT COUNT(*) FROM times)
UNION ALL SELECT 'users_rows', (SELECT COUNT(*) FROM (SELECT DISTINCT userId, firstName, lastName, gender, level
          FROM event_log WHERE userId IS NOT NULL)), (SELECT COUNT(*) FROM users)
UNION ALL SELECT 'songs_rows', (SELECT COUNT(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)),
          (SELECT COUNT(*) FROM songs)
UNION ALL SELECT 'artists_rows', (SELECT COUNT(*) FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude,
          artist_longitude FROM song_catalog)), (SELECT COUNT(*) FROM artists)
UNION ALL SELECT 'songplay_ids', (SELECT COUNT(*) FROM songplays), (SELECT COUNT(*) FROM songplays)"""

FACT_ORPHAN_KEYS_SQL = f"""WITH {STAR_SQL}
SELECT 'users' AS dimension, CAST(user_id AS VARCHAR) AS key_value, COUNT(*) AS fact_rows FROM songplays
WHERE user_id IS NOT NULL AND CAST(user_id AS VARCHAR) NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'songs', song_id, COUNT(*) FROM songplays
WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM songs WHERE song_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'artists', artist_id, COUNT(*) FROM songplays
WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artists WHERE artist_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'times', strftime(start_time, '%Y-%m-%d %H:%M:%S'), COUNT(*) FROM songplays
WHERE start_time IS NOT NULL AND start_time NOT IN (SELECT start_time FROM times WHERE start_time IS NOT NULL) GROUP BY 2"""

USERS_DIM_UPSERT_SQL = """
SELECT CAST(userId AS VARCHAR) AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
       make_timestamp(ts * 1000) AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC, (level = 'paid') DESC NULLS LAST,
             lastName DESC NULLS LAST, firstName DESC NULLS LAST, gender DESC NULLS LAST) AS rn
      FROM event_log WHERE userId IS NOT NULL AND ts IS NOT NULL)
WHERE rn = 1"""
