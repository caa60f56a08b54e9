"""Streams reach the batch answers; estimates stay inside their error bounds."""

from oracle import duck_rows

from cadenza.jobs import estimates
from cadenza.plans import models
from cadenza.sources import tables


def _errors(est, d, sql):
    got = {tuple(r[:-1]): r[-1] for r in est.collect()}
    _, rows = duck_rows(d, sql)
    exact = {tuple(r[:-1]): r[-1] for r in rows}
    assert set(got) == set(exact)
    return [abs(got[k] - v) / max(v, 1) for k, v in exact.items()]


def test_distinct_estimates_within_bounds(spark, sf001):
    e = _errors(estimates.approx_daily_active_users(spark, sf001), sf001,
                "SELECT CAST(make_timestamp(ts * 1000) AS DATE), COUNT(DISTINCT userId) FROM event_log "
                "WHERE ts IS NOT NULL AND userId IS NOT NULL GROUP BY 1")
    assert max(e) <= 0.10 and sum(x <= 0.03 for x in e) >= 0.95 * len(e)
    e = _errors(estimates.approx_listeners_per_artist(spark, sf001), sf001,
                "SELECT artist, COUNT(DISTINCT userId) FROM event_log WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY 1")
    assert max(e) <= 0.15 and sum(x <= 0.05 for x in e) >= 0.95 * len(e)


def test_top_songs_are_exact(spark, sf001):
    top = estimates.approx_top_songs(spark, sf001).collect()
    _, rows = duck_rows(sf001, "SELECT artist, song, COUNT(*) FROM event_log WHERE page = 'NextSong' AND artist IS NOT NULL "
                               "AND song IS NOT NULL GROUP BY 1, 2")
    exact = {(a, s): n for a, s, n in rows}
    assert len(top) == min(100, len(exact))
    assert all(exact[(r.artist, r.song)] == r.plays_estimate for r in top)
    kth = sorted(exact.values(), reverse=True)[len(top) - 1]
    assert min(r.plays_estimate for r in top) >= 0.9 * kth


def test_sample_size_and_determinism(spark, sf001):
    a = estimates.sampled_plays(spark, sf001)
    plays = tables.event_log(spark, sf001).where("page = 'NextSong'").count()
    n = a.count()
    sd = (plays * 0.01 * 0.99) ** 0.5
    assert abs(n - 0.01 * plays) <= 4 * sd
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, estimates.sampled_plays(spark, sf001).collect()), key=repr)


def test_churn_model_beats_chance_on_held_out_accounts(spark, sf001):
    scores, auc = models.churn_scores(tables.event_log(spark, sf001))
    assert auc is not None and auc >= 0.65
    assert scores.where("churn_score < 0 or churn_score > 1").count() == 0


def test_recommendations_reach_accounts_that_the_model_cannot_score(spark):
    # Made-up plays: account 1 has heard all but one of the heard songs, 3 and 4 have no matched play.
    heard = [(1, f"s{i:02d}") for i in range(12)] + [(2, "s03"), (2, "s12"), (3, None), (None, "s20")]
    plays = spark.createDataFrame(heard, "user_id int, song_id string")
    accounts = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 4, None)], "user_id int")
    catalog = spark.createDataFrame([(f"s{i:02d}",) for i in range(30)], "song_id string")
    lists = {}
    for r in models.recommend_songs(plays, accounts, catalog).orderBy("user_id", "rank").collect():
        lists.setdefault(r.user_id, []).append((r.rank, r.song_id))
    assert {u: [k for k, _ in songs] for u, songs in lists.items()} == dict.fromkeys((1, 2, 3, 4), list(range(1, 11)))
    assert [s for _, s in lists[1]] == ["s12", "s20", *(f"s{i}" for i in range(13, 20)), "s21"]
    assert [s for _, s in lists[3]] == [s for _, s in lists[4]] == ["s03", "s00", "s01", "s02", *(f"s{i:02d}" for i in range(4, 10))]
    unheard = models.recommend_songs(plays.limit(0), accounts, catalog)
    assert unheard.count() == 40
