"""A hand-worked fixture: eight events and six catalog rows with known results."""

import pytest
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.plans import star


def _events(spark):
    # Invented accounts and songs, made up for the test.
    cols = schemas.LOG_COLUMN_NAMES
    base = dict.fromkeys(cols)

    def ev(**kw):
        row = dict(base)
        row.update(kw)
        return tuple(row[c] for c in cols)

    full = dict(artist="Alpha", auth="Logged In", firstName="Ada", gender="F", itemInSession=0, lastName="Lane",
                length=218.93, level="free", location="Springfield", method="PUT", page="NextSong",
                registration=1540919166796.0, sessionId=10, song="One", status=200, ts=1541105830796,
                userAgent="agent/1.0", userId=1)
    rows = [
        ev(**full),
        ev(artist="Alpha", song="Two", page="NextSong", ts=1541105830999, sessionId=10, userId=1, firstName="Ada",
           lastName="Lane", gender="F", level="paid"),
        ev(artist="alpha", song="One", page="NextSong", ts=1541289600000, sessionId=20, userId=2, firstName="Bo",
           lastName="Reed", gender="M", level="free"),
        ev(page="Home", ts=1541289601000, sessionId=30, level="free"),
        ev(page="Home", ts=1541289602000, sessionId=40, userId=3, firstName="Cy", lastName="Moss", gender="F",
           level="free"),
        ev(artist="Beta", song="Three", page="NextSong", ts=1546300799999, sessionId=50, level="free"),
        ev(**full),
        ev(page="NextSong", ts=1546689600000, sessionId=21, userId=2, firstName="Bo", lastName="Reed", gender="M",
           level="free"),
    ]
    return spark.createDataFrame(rows, schemas.LOG_SCHEMA)


def _catalog(spark):
    rows = [
        (1, "AR1", 35.14968, -90.04892, "Memphis", "Alpha", "SO1", "One", 218.93179, 1999),
        (1, "AR1", 35.14968, -90.04892, "Memphis", "Alpha", "SO2", "Two", 100.25, 0),
        (1, "AR1", None, None, "", "Alpha", "SO3", "Two", 101.75, 2004),
        (1, "AR2", None, None, None, "Beta", "SO4", "Three", 60.0, 2010),
        (1, "AR3", None, None, None, "Gamma", "SO5", "Four", 30.0, 2011),
        (1, "AR3", None, None, None, "Gamma", "SO5", "Four", 30.0, 2011),
    ]
    return spark.createDataFrame(rows, schemas.CATALOG_SCHEMA)


@pytest.fixture(scope="module")
def built(spark):
    return star.build_star(_events(spark), _catalog(spark), with_checks=False)


def _bag(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_fact_pairs_each_play_with_every_match(built):
    got = _bag(built["songplays"], "user_id", "song_id")
    want = sorted([(1, "SO1"), (1, "SO1"), (1, "SO2"), (1, "SO3"), (2, None), (2, None), (None, "SO4")], key=str)
    assert got == want


def test_users_keep_one_row_per_profile_and_level(built):
    got = _bag(built["users"], "user_id", "level")
    assert got == sorted([("1", "free"), ("1", "paid"), ("2", "free"), ("3", "free")], key=str)


def test_songs_round_duration_after_distinct(built):
    got = {r.song_id: int(r.duration) for r in built["songs"].collect()}
    assert got == {"SO1": 219, "SO2": 100, "SO3": 102, "SO4": 60, "SO5": 30}
    assert built["songs"].count() == 5


def test_artists_keep_attribute_sets(built):
    got = _bag(built["artists"].select("artist_id", F.col("latitude").cast("int"), F.col("longitude").cast("int")),
               "artist_id", "latitude", "longitude")
    assert got == sorted([("AR1", 35, -90), ("AR1", None, None), ("AR2", None, None), ("AR3", None, None)], key=str)


def test_time_parts(built):
    got = _bag(built["times"].select(*[F.col(c).cast("int") for c in ("hour", "day", "week", "month", "year", "weekday")]),
               "hour", "day", "week", "month", "year", "weekday")
    want = [(20, 1, 44, 11, 2018, 4), (0, 4, 44, 11, 2018, 0), (23, 31, 1, 12, 2018, 1), (12, 5, 1, 1, 2019, 6)]
    assert got == sorted(want, key=str)
