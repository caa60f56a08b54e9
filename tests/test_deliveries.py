"""Loads of raw files into a lasting warehouse, a star kept current, and erasure."""

import json
import os
import subprocess
import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F
from cadenza.jobs.common import new_warehouse
from cadenza.operators import lookup
from cadenza.plans.deliveries import erase_accounts, load_delivery, refresh_star, replace_logs, rows_by_level
from cadenza.plans.warehouse import StopRequested, Warehouse
from cadenza.schemas import LOG_COLUMN_NAMES, STAR_TABLES
from cadenza.session import fresh_dir
from cadenza.sources.jsonrecords import key_path

PATHS = [key_path(n) for n in LOG_COLUMN_NAMES]


def play(user, song, ts=1541121934796, **more):
    # Made-up log records.
    names = {"firstName": f"First{user}", "lastName": f"Last{user}", "location": f"Area{user}"} if user else {}
    return json.dumps({"page": "NextSong", "userId": user, "level": "free", "ts": ts, "song": song, "artist": "N", "sessionId": 3} | names | more)


def song(song_id, title, **more):
    record = {"song_id": song_id, "title": title, "artist_id": "AR1", "artist_name": "N", "year": 2001, "duration": 9.4}
    return json.dumps(record | more)


def log_table(spark, files):
    rows = [(path, n, line) for path, lines in files.items() for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def song_table(spark, files):
    return spark.createDataFrame(list(files.items()), "file_path string, body string")


LOGS = {
    "log/1": [play(7, "A"), play(7, "A"), play(7, "B"), play(None, "C"), "broken", play(8, "A", firstName=None)],
    "log/2": [play(8, "C", level="paid"), play(9, "A", ts=1541121934999), play(9, None), play(7, "B", ts=None), play(9, "D", page="Home")],
    "log/3": [play(7, "A", ts=1541121999000), play(9, "none")],
}
SONGS = {
    "songs/a": song("SO1", "A"), "songs/a2": song("SO2", "A", duration=9.3), "songs/again": song("SO1", "A"),
    "songs/b": song("SO3", "B") + "\n" + song("SO4", "C"), "songs/bad": song("SO5", "A") + "\n" + song("SO6", None), "songs/cut": "{",
}


def star_rows(wh):
    out = {}
    for spec in STAR_TABLES:
        rows = wh.table(spec.name).drop("songplay_id")
        out[spec.name] = Counter(map(tuple, rows.collect()))
    keys = [r[0] for r in wh.table("songplays").select("songplay_id").collect()]
    assert None not in keys and len(keys) == len(set(keys))
    return out


@pytest.fixture(scope="module")
def whole(spark):
    """One load of everything."""
    wh = Warehouse(spark, fresh_dir(spark, "whole"))
    load_delivery(wh, log_table(spark, LOGS), PATHS, song_table(spark, SONGS))
    return star_rows(wh)


def test_loads_set_aside_what_the_star_would_reject(spark, whole):
    wh = Warehouse(spark, fresh_dir(spark, "quarantine"))
    load_delivery(wh, log_table(spark, LOGS), PATHS, song_table(spark, SONGS))
    bad = {(r.file_path, r.line_no): r.reason for r in wh.spark.table(wh.qualified("log_quarantine")).collect()}
    assert set(bad) == {("log/1", 5), ("log/1", 6), ("log/2", 4)} and "name" in bad["log/1", 6]
    assert {r.file_path for r in wh.spark.table(wh.qualified("song_quarantine")).collect()} == {"songs/bad", "songs/cut"}
    assert whole["songplays"].total() == wh.table("songplays").count() == 3 * 2 + 1 + 1 + 1 + 3 + 1 + 3 + 1
    counts = {r.table_name: r.row_count for r in wh.row_counts().collect()}
    with pytest.raises(Exception, match="cannot be read"):
        load_delivery(wh, log_table(spark, LOGS), PATHS, song_table(spark, SONGS).withColumn("body", F.raise_error(F.lit("cannot be read")).cast("string")))
    assert {r.table_name: r.row_count for r in wh.row_counts().collect()} == counts


def test_refreshes_in_any_order_equal_one_build(spark, whole, monkeypatch):
    wh = Warehouse(spark, fresh_dir(spark, "refresh"))

    def refresh(logs, songs):
        refresh_star(wh, log_table(spark, {p: LOGS[p] for p in logs}), PATHS, song_table(spark, {p: SONGS[p] for p in songs}))

    refresh(["log/3", "log/1"], ["songs/a"])
    with monkeypatch.context() as patch:
        patch.setattr(wh, "mark_songplay_keys", stop)
        with pytest.raises(StopRequested):
            refresh(["log/2"], ["songs/again", "songs/cut", "songs/a"])
    refresh(["log/2"], ["songs/again", "songs/cut", "songs/a"])
    refresh(LOGS, SONGS)
    assert star_rows(wh) == whole


def test_refresh_does_not_broadcast_large_tables(spark, whole, monkeypatch):
    measured, limits = lookup.measured_bytes, []
    # Tables of a few rows count as 16 MB, and what is broadcast of them as frequent keys is noted.
    monkeypatch.setattr(lookup, "measured_bytes", lambda df: measured(df) and 16 << 20)
    frequent = lookup.frequent_rows
    monkeypatch.setattr(lookup, "frequent_rows", lambda *args: limits.append(args[-1]) or frequent(*args))
    wh = Warehouse(spark, fresh_dir(spark, "refresh-large"))
    refresh_star(wh, log_table(spark, {"log/1": LOGS["log/1"]}), PATHS, song_table(spark, {"songs/a": SONGS["songs/a"]}))
    refresh_star(wh, log_table(spark, LOGS), PATHS, song_table(spark, SONGS))
    assert star_rows(wh) == whole
    assert len(limits) >= 5 and max(limits) <= 2 << 20


def stop(*_):
    raise StopRequested


def test_redelivered_logs_replace_their_earlier_delivery(spark, whole, monkeypatch):
    wh = Warehouse(spark, fresh_dir(spark, "redelivery"))
    # Made-up faults: an account and a time that no other file has, a line too many, one that is bad only at first.
    wrong = {"log/1": [play(77, "A", ts=5000), *LOGS["log/1"][:2], "worse"], "log/2": LOGS["log/2"], "log/3": [play(9, "none"), "{"]}
    replace_logs(wh, log_table(spark, wrong), PATHS, song_table(spark, {p: SONGS[p] for p in ("songs/a", "songs/b")}))
    replace_logs(wh, log_table(spark, {"log/3": LOGS["log/3"]}), PATHS, song_table(spark, {p: SONGS[p] for p in SONGS if p not in ("songs/a", "songs/b")}))
    assert wh.table("users").where("user_id = '77'").count() == 1
    before = star_rows(wh)
    with monkeypatch.context() as patch:
        patch.setattr(wh, "mark_songplay_keys", stop)
        with pytest.raises(StopRequested):
            replace_logs(wh, log_table(spark, {"log/1": LOGS["log/1"]}), PATHS)
    assert star_rows(wh) == before
    for _ in range(2):
        replace_logs(wh, log_table(spark, {"log/1": LOGS["log/1"]}), PATHS)
        assert star_rows(wh) == whole
    other = Warehouse(spark, fresh_dir(spark, "latest"))
    load_delivery(other, log_table(spark, LOGS), PATHS, song_table(spark, SONGS))
    for name in ("staging_events", "staging_songs", "log_quarantine", "song_quarantine"):
        assert Counter(map(tuple, wh.table(name).collect())) == Counter(map(tuple, other.table(name).collect()))
    assert Counter(rows_by_level(wh).collect()) == Counter(rows_by_level(other).collect())


RELOAD = """
import sys
from pyspark.sql import SparkSession
from cadenza.jobs import loading
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
counts = loading.load_warehouse_from_files(spark, sys.argv[1], "log/2018/11/2018-11-0", "song_data/0", "lasting", sys.argv[2])
print("COUNTS", {r.table_name: r.row_count for r in counts.collect()})
"""


def files_with(folder, text):
    found = []
    for at, _, names in os.walk(folder.removeprefix("file:")):
        for name in names:
            with open(os.path.join(at, name), "rb") as f:
                if text in f.read():
                    found.append(name)
    return found


def test_erasure_leaves_no_copy_and_can_be_stopped(spark, monkeypatch):
    wh = new_warehouse(spark, "erase")
    refresh_star(wh, log_table(spark, LOGS), PATHS, song_table(spark, SONGS))
    refresh_star(wh, log_table(spark, {"log/9": [play(7, "A"), play(7, None, page="Cancellation Confirmation")], "log/x": [play(9, "B")]}), PATHS, song_table(spark, {}))
    plays = Counter(r[0] for r in wh.table("songplays").select("song_id").collect())
    assert files_with(wh.location, b"Last7") and files_with(wh.location, b"Area7")
    mark = wh.mark_songplay_keys
    monkeypatch.setattr(wh, "mark_songplay_keys", stop)
    with pytest.raises(StopRequested):
        erase_accounts(wh)
    assert wh.table("users").where("user_id = '7'").count() == 1
    monkeypatch.setattr(wh, "mark_songplay_keys", mark)
    got = {r.table_name: (r.row_count, r.erased_rows) for r in erase_accounts(wh).collect()}
    assert got["users"] == (2, 1) and got["staging_events"] == (13, 6) and got["songplays"][1] == 3 * 2 + 1 + 3 + 3
    assert {n for _, n in ((r.table_name, r.erased_rows) for r in erase_accounts(wh).collect())} == {0}
    assert not files_with(wh.location, b"Area7") and not [f for f in files_with(wh.location, b"Last7")]
    assert files_with(wh.location, b"Last9")
    assert Counter(r[0] for r in wh.table("songplays").select("song_id").collect()) == plays
    refresh_star(wh, log_table(spark, {"log/y": [play(9, "B")]}), PATHS, song_table(spark, {"songs/none": song("SO9", "none")}))
    fact = wh.table("songplays")
    assert fact.where("song_id = 'SO9'").count() == 1 and fact.select("songplay_id").distinct().count() == fact.count()
