"""Activity analytics jobs over the typed log (and the fact built from it)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.jobs.common import staging
from cadenza.plans import activity as A
from cadenza.plans import star
from cadenza.plans.star import STAR_SQL
from cadenza.sources import tables


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.event_log(spark, data_dir)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active accounts, paying accounts and plays per UTC day."""
    return A.daily_active_users(_log(spark, data_dir))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active, paying and newly seen accounts per calendar month."""
    return A.monthly_active_users(_log(spark, data_dir))


def plays_by_hour_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly heat map: plays and listeners per (weekday, hour)."""
    return A.plays_by_hour_and_weekday(_log(spark, data_dir))


def level_mix_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free and paid plays per month with the paid share."""
    return A.level_mix_per_month(_log(spark, data_dir))


def top_songs_per_month(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n most played catalog songs of each month of the fact."""
    events, catalog = staging(spark, data_dir)
    return A.top_songs_per_month(star.songplay_rows(events, catalog), n)


def top_artists_per_location(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n most played artists among listeners of each home location."""
    return A.top_artists_per_location(_log(spark, data_dir), n)


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts by week of first play, and how many play in each later week."""
    return A.weekly_retention_cohorts(_log(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, events, plays, distinct songs and listening time per session."""
    return A.session_summary(_log(spark, data_dir))


def free_to_paid_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every move of an account from the free to the paid level."""
    return A.free_to_paid_conversions(_log(spark, data_dir))


def paid_to_free_downgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every move of an account from the paid to the free level."""
    return A.paid_to_free_downgrades(_log(spark, data_dir))


def users_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's level history as validity periods."""
    return A.users_level_history(_log(spark, data_dir))


def latest_user_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's current level: that of its latest log row."""
    return A.latest_user_level(_log(spark, data_dir))


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that cancelled: when, at which level, plays before."""
    return A.churned_users(_log(spark, data_dir))


def page_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts reaching each step from first visit to a submitted upgrade."""
    return A.page_funnel(_log(spark, data_dir))


def error_rate_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and share of error responses per page."""
    return A.error_rate_by_page(_log(spark, data_dir))


def artist_listener_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners and paying listeners per played artist name."""
    return A.artist_listener_reach(_log(spark, data_dir))


def repeat_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs each account played more than once."""
    return A.repeat_listens(_log(spark, data_dir))


def listening_time_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, seconds listened and active days per account."""
    return A.listening_time_per_user(_log(spark, data_dir))


def plays_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows, listeners and first/last play per catalog song."""
    events, catalog = staging(spark, data_dir)
    return A.plays_per_song(star.songplay_rows(events, catalog))


def artist_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly plays per artist name and the change from the month before."""
    return A.artist_monthly_trend(_log(spark, data_dir))


def ad_exposure_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts shown per account, and free plays per free advert."""
    return A.ad_exposure_per_account(_log(spark, data_dir))


def registration_to_first_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from registration to each account's first play."""
    return A.registration_to_first_play(_log(spark, data_dir))


def user_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts seen under more than one (names, gender) profile."""
    return A.user_profile_changes(_log(spark, data_dir))


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's longest run of consecutive play days."""
    return A.listening_streaks(_log(spark, data_dir))


def plays_by_user_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per client description."""
    return A.plays_by_user_agent(_log(spark, data_dir))


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often one song directly follows another within a session."""
    return A.song_transitions(_log(spark, data_dir))


def duplicate_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records delivered more than once, with their copy count."""
    return A.duplicate_log_events(_log(spark, data_dir))


def unmatched_played_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played artist/title spellings without a catalog row, with their reach."""
    events, catalog = staging(spark, data_dir)
    return A.unmatched_played_titles(events, catalog)


def play_catalog_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays by number of matching catalog rows."""
    events, catalog = staging(spark, data_dir)
    return A.play_catalog_match_counts(events, catalog)


def catalog_year_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog songs and artists per release decade."""
    return A.catalog_year_distribution(tables.song_catalog(spark, data_dir))


def artist_geo_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog artists per 10-degree latitude/longitude cell."""
    return A.artist_geo_cells(tables.song_catalog(spark, data_dir))


def canonical_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One attribute set per catalog artist: the most common one."""
    return A.canonical_artists(tables.song_catalog(spark, data_dir))


def artist_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly listeners per artist name and the share who return the next month."""
    return A.artist_retention(_log(spark, data_dir))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the catalog's songs played in each month."""
    events, catalog = staging(spark, data_dir)
    return A.catalog_coverage(star.songplay_rows(events, catalog), catalog)


CATALOG_COVERAGE_SQL = f"""WITH {STAR_SQL}
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month,
       COUNT(DISTINCT song_id) AS played_songs,
       (SELECT COUNT(DISTINCT song_id) FROM song_catalog) AS catalog_songs,
       COUNT(DISTINCT song_id) / (SELECT COUNT(DISTINCT song_id) FROM song_catalog) AS coverage
FROM songplays WHERE song_id IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2"""


TOP_SONGS_PER_MONTH_SQL = f"""WITH {STAR_SQL}
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(rank AS INTEGER) AS rank, song_id, plays FROM (
  SELECT year(start_time) AS year, month(start_time) AS month, song_id, COUNT(*) AS plays,
         row_number() OVER (PARTITION BY year(start_time), month(start_time) ORDER BY COUNT(*) DESC, song_id) AS rank
  FROM songplays WHERE song_id IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2, 3)
WHERE rank <= 10"""

PLAYS_PER_SONG_SQL = f"""WITH {STAR_SQL}
SELECT song_id, COUNT(*) AS plays, COUNT(DISTINCT user_id) AS listeners,
       min(start_time) AS first_played, max(start_time) AS last_played
FROM songplays WHERE song_id IS NOT NULL GROUP BY song_id"""
