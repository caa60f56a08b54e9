"""Write-time checks: a violating row fails the job and appends nothing."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.plans import star
from cadenza.plans.warehouse import Warehouse
from cadenza.session import fresh_dir


@pytest.fixture()
def wh(spark):
    w = Warehouse(spark, fresh_dir(spark, "test-wh"))
    w.create_tables()
    return w


def _log(spark, **kw):
    row = dict.fromkeys(schemas.LOG_COLUMN_NAMES)
    row.update(kw)
    return spark.createDataFrame([tuple(row[c] for c in schemas.LOG_COLUMN_NAMES)], schemas.LOG_SCHEMA)


def test_null_name_fails_users_and_appends_nothing(spark, wh):
    # A made-up signed-in row without a first name.
    bad = _log(spark, userId=7, firstName=None, lastName="Moss", level="free", page="Home", ts=1)
    with pytest.raises(PySparkException):
        wh.append("users", star.build_users(bad), "b1")
    assert wh.table("users").count() == 0


def test_over_long_text_fails_songs(spark, wh):
    rows = [(1, "AR1", None, None, None, "A", "SO1", "x" * 300, 1.0, 2000)]
    cat = spark.createDataFrame(rows, schemas.CATALOG_SCHEMA)
    with pytest.raises(PySparkException):
        wh.append("songs", star.build_songs(cat), "b1")
    assert wh.table("songs").count() == 0


def test_bytes_not_characters_are_limited(spark, wh):
    # 129 two-byte characters: 258 bytes, over the 256-byte limit.
    bad = _log(spark, userId=7, firstName="é" * 129, lastName="L", level="free", page="Home", ts=1)
    with pytest.raises(PySparkException):
        wh.append("users", star.build_users(bad), "b1")


def test_null_play_time_fails_times(spark, wh):
    bad = _log(spark, page="NextSong", ts=None, userId=1)
    cat = spark.createDataFrame([], schemas.CATALOG_SCHEMA)
    wh.append("songplays", star.build_songplays(bad, cat), "b1")
    with pytest.raises(PySparkException):
        wh.append("times", star.build_times(wh.table("songplays")), "b1")
    assert wh.table("times").count() == 0


def test_rerun_of_a_batch_replaces_it(spark, wh):
    ok = _log(spark, userId=7, firstName="A", lastName="B", level="free", page="Home", ts=1)
    wh.append("users", star.build_users(ok), "b1")
    wh.append("users", star.build_users(ok), "b1")
    assert wh.table("users").count() == 1
    wh.append("users", star.build_users(ok), "b2")
    assert wh.table("users").count() == 2
    assert wh.table("users").where(F.col("user_id") == "7").count() == 2
