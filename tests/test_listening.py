"""Listening analyses against plain Python versions, over stored tables and odd rows."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from cadenza.jobs import listening as jobs
from cadenza.plans import listening
from cadenza.sources import tables

EPOCH = dt.datetime(1970, 1, 1)


def at(second):
    return EPOCH + dt.timedelta(seconds=second)


@pytest.fixture(scope="module", params=["sf0.001", "odd", "made"])
def log(request, spark, data_root):
    """(event table, its rows, catalog table, its rows)."""
    folder = os.path.join(data_root, "odd" if request.param == "made" else request.param)
    events, catalog = tables.event_log(spark, folder), tables.song_catalog(spark, folder)
    if request.param == "made":
        # Made-up plays: past midnight, side by side, a month without rows; titles that only full upper-casing joins.
        fields = "userId int, sessionId int, ts long, length double, page string, level string, artist string, song string"
        d = 1_541_030_400_000  # midnight
        rows = [
            (1, 1, d - 10_000, 30.9, "NextSong", "free", "Straße", " a "), (1, 2, d - 5000, 10.0, "NextSong", "free", "STRASSE", "A"), (2, 1, d + 1000, 0.5, "NextSong", "paid", "x", None),
            (2, 3, d + 4000, 7200.0, "NextSong", "paid", "straße", "a"), (2, 4, d + 7_204_000, 5.0, "NextSong", "paid", "STRASSE", "A"), (3, 1, d, None, "NextSong", "paid", "Strasse", "A"),
            (3, 1, d + 90 * 86_400_000, 7.0, "Cancellation Confirmation", "paid", None, None), (1, 1, d + 90 * 86_400_000, 7.0, "Logout", "paid", None, None), (1, 1, d + 91 * 86_400_000, 7.0, "NextSong", "free", "STRASSE", "A"),
        ]
        events = events.limit(0).unionByName(spark.createDataFrame(rows, fields), allowMissingColumns=True)
        songs = [("S3", "A1", "strasse", "A", 8.0), ("S2", "A2", "STRASSE", "a", 12.0), ("S1", "A1", "Straße", "a", 7000.0), ("S4", "A1", "Straße", "é", 5.0), ("S9", "A9", "STRASSE", "A", 12.0)]
        songs = spark.createDataFrame(songs, "song_id string, artist_id string, artist_name string, title string, duration float")
        catalog = catalog.limit(0).unionByName(songs, allowMissingColumns=True)
    return events, events.collect(), catalog, catalog.collect()


def plays(rows):
    return [r for r in rows if r.page == "NextSong"]


def seconds(rows, *keys):
    """By second, the distinct values of ``keys`` listening in it."""
    out = defaultdict(set)
    for r in plays(rows):
        if None not in (r.ts, r.length, *(r[k] for k in keys)):
            for s in range(r.ts // 1000, r.ts // 1000 + int(r.length)):
                out[s].add(tuple(r[k] for k in keys))
    return out


def test_peaks(log):
    days = {}
    for s, who in sorted(seconds(log[1], "userId").items()):
        day = at(s).date()
        if len(who) > days.get(day, (0,))[0]:
            days[day] = (len(who), at(s))
    assert {r.day: (r.peak_listeners, r.peak_at) for r in listening.peak_concurrent_listeners(log[0]).collect()} == days


def test_shared_accounts(log):
    want = {}
    for s, who in sorted(seconds(log[1], "userId", "sessionId").items()):
        for user, n in Counter(u for u, _ in who).items():
            if n > 1:
                count, first, most = want.get(user, (0, at(s), 0))
                want[user] = (count + 1, first, max(most, n))
    assert {r.user_id: (r.shared_seconds, r.first_shared_at, r.most_sessions) for r in listening.shared_accounts(log[0]).collect()} == want


def test_links(log):
    events, rows, catalog, songs = log

    def key(*texts):
        return None if None in texts else tuple(t.strip(" ").upper() for t in texts)

    by_key = defaultdict(list)
    for s in songs:
        by_key[key(s.artist_name, s.title)].append(s)
    want = {}
    for p, n in Counter((p.artist, p.song, p.length) for p in plays(rows)).items():
        found = by_key[key(*p[:2])] if key(*p[:2]) else []
        ids = min(((abs(s.duration - p[2]) if p[2] is not None else 0, s.song_id, s.artist_id) for s in found), default=(0, None, None))
        want[p] = (n, *ids[1:])
    assert {(r.artist, r.song, r.length): (r.plays, r.song_id, r.artist_id) for r in listening.link_plays_to_catalog(events, catalog).collect()} == want


def test_dormant_songs(log):
    events, rows, catalog, songs = log
    last = {}
    for p in plays(rows):
        if None not in (p.ts, p.artist, p.song):
            last[p.artist, p.song] = max(last.get((p.artist, p.song), 0), p.ts // 1000)
    by_song = defaultdict(lambda: -1)
    for s in songs:
        by_song[s.song_id] = max(by_song[s.song_id], last.get((s.artist_name, s.title), -1))
    order, end = sorted(by_song.values()), max(r.ts for r in rows if r.ts is not None) // 1000
    first = {v: n for n, v in reversed(list(enumerate(order, 1)))}
    want = {i: (None if v < 0 else at(v), None if v < 0 else (end - v) // 86_400, first[v]) for i, v in by_song.items()}
    got = listening.catalog_dormant_songs(events, catalog).collect()
    assert {r.song_id: (r.last_played, r.days_unplayed, r.dormancy_rank) for r in got} == want and len(got) == len(want)
    assert {(r.song_id, r.title, r.artist_name) for r in got} <= {(s.song_id, s.title, s.artist_name) for s in songs}


def test_subscriber_movement(log):
    accounts = defaultdict(list)
    for r in log[1]:
        cancelled = r.page == "Cancellation Confirmation"
        if r.userId is not None and r.ts is not None and (r.level is not None or cancelled):
            accounts[r.userId].append((r.ts, 2 if cancelled else int(r.level == "paid")))
    times = [at(t // 1000) for rows in accounts.values() for t, _ in rows]
    month, end, want = min(times).replace(day=1, hour=0, minute=0, second=0), max(times), []
    while month <= end:
        after = (month + dt.timedelta(days=32)).replace(day=1)
        a, b = ((m - EPOCH).total_seconds() * 1000 for m in (month, after))
        states = [(max((x for x in rows if x[0] < a), default=(0, None))[1], max((x for x in rows if x[0] < b), default=(0, None))[1]) for rows in accounts.values()]
        c = Counter(states)
        want.append((month.year, month.month, sum(s == 1 for s, _ in states), c[None, 1], c[0, 1] + c[2, 1], c[1, 0], c[1, 2], sum(e == 1 for _, e in states)))
        month = after
    assert sorted(map(tuple, listening.monthly_subscriber_movement(log[0]).collect())) == want


def test_survival(log):
    accounts = defaultdict(list)
    for r in log[1]:
        if r.userId is not None and r.ts is not None:
            accounts[r.userId].append(r)
    end, spans = max(r.ts for rows in accounts.values() for r in rows), []
    for rows in accounts.values():
        since = min((r.registration for r in rows if r.registration is not None), default=None)
        if since is not None and since <= min(r.ts for r in rows):
            gone = min((r.ts for r in rows if r.page == "Cancellation Confirmation"), default=None)
            spans.append((int((min(r.ts for r in rows) - since) // 86_400_000), int(((end if gone is None else gone) - since) // 86_400_000), gone is not None))
    want, share = [], 1.0
    for age in range(min((s[0] for s in spans), default=0), max((s[1] for s in spans), default=-1) + 1):
        risk, gone = sum(a <= age <= b for a, b, _ in spans), sum(b == age and c for _, b, c in spans)
        share *= 1 - gone / risk if risk else 1
        want.append((age, risk, gone, pytest.approx(share)))
    assert sorted(map(tuple, listening.account_survival_curve(log[0]).collect())) == want


def test_abandoned_sessions(log):
    sessions = defaultdict(list)
    for r in set(log[1]):
        if r.sessionId is not None and r.ts is not None:
            sessions[r.userId, r.sessionId].append((r.ts, r.page))
    hours = defaultdict(Counter)
    for rows in sessions.values():
        if skips := [t for t, page in rows if page in ("Thumbs Down", "Logout")]:
            hours[at(min(skips) // 1000).hour][sum(t > min(skips) and page == "NextSong" for t, page in rows) <= 2] += 1
    want = {h: (c.total(), c[True], c[True] / c.total()) for h, c in hours.items()}
    assert {r.hour: (r.skip_sessions, r.abandoned_sessions, r.abandoned_share) for r in listening.session_abandonment(log[0]).collect()} == want


def test_forecast_beats_repeating_the_week_before(spark, data_root):
    for scale in ("sf0.01", "sf0.1"):
        folder = os.path.join(data_root, scale)
        made = jobs.play_volume_forecast(spark, folder)
        rows = sorted(made.collect(), key=lambda r: r.hour_start)
        assert len(rows) == 336 and all(r.forecast >= 0 for r in rows) and [r.plays is None for r in rows] == [False] * 168 + [True] * 168
        start = int((rows[0].hour_start - EPOCH).total_seconds()) // 3600
        counts = Counter(r.ts // 3_600_000 for r in plays(tables.event_log(spark, folder).select("ts", "page").collect()) if r.ts is not None)
        assert [r.plays for r in rows[:168]] == [counts[start + h] for h in range(168)]
        ours = sum((r.forecast - r.plays) ** 2 for r in rows[:168])
        assert ours <= sum((counts[start + h - 168] - counts[start + h]) ** 2 for h in range(168))
        assert listening.forecast_error(made) == pytest.approx((ours / 168) ** 0.5)
        # The tested week plays no part in its own forecast.
        before = tables.event_log(spark, folder).where(f"ts < {start * 3_600_000} OR ts >= {(start + 167) * 3_600_000}")
        again = {r.hour_start: r.forecast for r in listening.play_volume_forecast(before).collect()}
        assert all(again[r.hour_start] == r.forecast for r in rows[:168])


def test_small_and_empty_logs(log):
    empty = log[0].limit(0)
    assert listening.play_volume_forecast(empty).count() == listening.monthly_subscriber_movement(empty).count() == 0
    assert len(listening.play_volume_forecast(log[0]).collect()) == 336
