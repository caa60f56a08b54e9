"""Tables for dashboards, analysts, artists, editors and researchers, over stored and odd rows."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from oracle import assert_same_rows

from cadenza.jobs import activity, listening, marts, quality
from cadenza.plans import marts as plans
from cadenza.sources import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def plays(spark, folder):
    return [r for r in tables.event_log(spark, folder).collect() if r.page == "NextSong"]


def links(spark, folder):
    return {(r.artist, r.song, r.length): (r.song_id, r.artist_id) for r in listening.link_plays_to_catalog(spark, folder).collect()}


def day(ts):
    return None if ts is None else (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ts)).date()


def test_cube(spark, folder):
    assert_same_rows(marts.listening_cube(spark, folder), folder, plans.LISTENING_CUBE_SQL)


def test_catalog_changes(spark, folder):
    changes = marts.catalog_delivery_changes(spark, folder)
    assert_same_rows(changes, folder, plans.CATALOG_CHANGES_SQL)


def test_swapped_catalogs_swap_added_and_missing(spark):
    fields = "song_id string, title string, year int, artist_location string"
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in ["song_id", *plans.COMPARED])).drop("title", "year", "artist_location", "song_id")

    def catalog(*rows):
        return spark.createDataFrame(list(rows), fields).unionByName(empty, allowMissingColumns=True)

    old = catalog(("S1", "a", 1, ""), ("S1", "a", 1, None), ("S2", "b", 1, "x"), ("S3", "c", 0, "x"), ("S3", "d", 0, "x"), (None, "e", 0, "x"))
    new = catalog(("S1", "a", 1, None), ("S3", "d", 0, "x"), ("S3", "d", 5, "X"), ("S4", "b", 1, "x"))
    differ = ("changed", ["artist_location", "title", "year"])
    assert {r[0]: (r[1], r[2]) for r in plans.catalog_changes(old, new).collect()} == {"S2": ("missing", None), "S3": differ, "S4": ("added", None)}
    assert {r[0]: (r[1], r[2]) for r in plans.catalog_changes(new, old).collect()} == {"S2": ("added", None), "S3": differ, "S4": ("missing", None)}


def test_wide_plays(spark, folder):
    songs, people = links(spark, folder), {r.user_id: r for r in quality.users_dim_upsert(spark, folder).collect()}
    artists = {r.artist_id: r for r in activity.canonical_artists(spark, folder).collect()}
    records = defaultdict(list)
    for r in tables.song_catalog(spark, folder).collect():
        records[r.song_id, r.artist_id].append(r)
    want = Counter()
    for p in plays(spark, folder):
        start = None if p.ts is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=p.ts // 1000)
        person, ids = people.get(str(p.userId)), songs[p.artist, p.song, p.length]
        best = min(records[ids], key=lambda r: (-r.year, -r.duration, r.title.encode())) if ids[0] else None
        artist = artists.get(ids[1])
        want[(
            start, start and start.hour, start and start.isoweekday() % 7, p.userId, *((person.first_name, person.last_name, person.gender) if person else (None,) * 3),
            p.level, p.sessionId, p.artist, p.song, p.length, ids[0], *((best.title, best.year, best.duration) if best else (None,) * 3),
            ids[1], artist and artist.name, artist and artist.location,
        )] += 1
    assert Counter(map(tuple, marts.build_wide_plays(spark, folder).collect())) == want


def test_payouts(spark, folder):
    songs, accounts = links(spark, folder), defaultdict(list)
    for p in set(plays(spark, folder)):
        if p.level == "paid" and p.userId is not None and p.ts is not None:
            accounts[day(p.ts).year, day(p.ts).month, p.userId].append(songs[p.artist, p.song, p.length][1])
    want = defaultdict(lambda: [0, 0, 0.0])
    for (year, month, _), played in accounts.items():
        for artist, n in Counter(played).items():
            row = want[year, month, artist]
            row[0], row[1], row[2] = row[0] + n, row[1] + 1, row[2] + 2 * n / len(played)
    got = {(r.year, r.month, r.artist_id): [r.plays, r.payers, r.payout] for r in marts.artist_payout_statement(spark, folder, fee=2).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def released(rows, k):
    """By account, the gender and location to show; accounts that stay out are absent."""
    seen = defaultdict(set)
    for p in rows:
        if p.userId is not None:
            seen[p.userId].add((p.gender, p.location))
    shown = {u: [*(next(iter(v)) if len(v) == 1 else None for v in map(set, zip(*s)))] for u, s in seen.items()}
    groups = Counter(map(tuple, shown.values()))
    for who in shown.values():
        if groups[tuple(who)] < k:
            who[1] = None
    groups = Counter(map(tuple, shown.values()))
    for who in shown.values():
        if who[1] is None and groups[tuple(who)] < k:
            who[0] = None
    hidden = sum(who == [None, None] for who in shown.values())
    return {u: tuple(who) for u, who in shown.items() if who != [None, None] or hidden >= k}


@pytest.mark.parametrize("k", [2, 5])
def test_release_singles_nobody_out(spark, folder, k):
    rows = plays(spark, folder)
    shown = released(rows, k)
    want = defaultdict(Counter)
    for p in rows:
        if p.userId in shown:
            want[p.userId][(*shown[p.userId], day(p.ts), p.artist, p.song)] += 1
    releases = []
    for _ in range(2):
        got = defaultdict(Counter)
        for r in marts.release_anonymous_plays(spark, folder, k).collect():
            got[r.listener][(r.gender, r.location, r.day, r.artist, r.song)] += r.plays
        assert Counter(frozenset(c.items()) for c in got.values()) == Counter(frozenset(c.items()) for c in want.values())
        releases.append(set(got))
    assert not releases[0] & releases[1]
