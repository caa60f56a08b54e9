"""Skew-safe operators give the same answers as their plain forms."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cadenza.operators.keys import with_surrogate_key
from cadenza.operators.lookup import frequent_rows, key_counts, lookup_join
from cadenza.operators.sequences import time_bucket, with_previous, with_running_max
from cadenza.plans.warehouse import sorted_by_session
from cadenza.schemas import LOG_COLUMN_NAMES, LOG_SCHEMA


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _skewed(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(50)}"
        rows.append((key if rnd.random() > 0.02 else None, rnd.randrange(0, 50 * 3_600_000), i))
    return spark.createDataFrame(rows, "k string, ts long, v int")


def test_salted_lookup_equals_plain_join(spark):
    facts = _skewed(spark)
    lookup = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)] + [(f"k{i}", i) for i in range(2, 40)], "lk string, x int"
    )
    plain = facts.join(lookup, facts["k"] == lookup["lk"], "left")
    salted = lookup_join(facts, lookup, ["k"], ["lk"], how="left", broadcast_bytes=0, salt_buckets=8, max_hot=20)
    broadcast = lookup_join(facts, lookup, ["k"], ["lk"], how="left")
    assert _bag(salted) == _bag(plain) == _bag(broadcast)
    anti = lookup_join(facts, lookup, ["k"], ["lk"], how="left_anti", broadcast_bytes=0, max_hot=20)
    assert _bag(anti) == _bag(facts.join(lookup, facts["k"] == lookup["lk"], "left_anti"))


def test_log_is_sorted_before_it_is_shuffled(spark):
    # Made-up log rows; seven sessions take turns and some rows have none.
    rows = [tuple(None if n == "sessionId" and i % 9 == 0 else i % 7 if n in ("sessionId", "userId") else None for n in LOG_COLUMN_NAMES) for i in range(500)]
    events = spark.createDataFrame(rows, LOG_SCHEMA)
    got = sorted_by_session(events)
    assert got.columns == events.columns and _bag(got) == _bag(events)
    parts = [[-1 if r.sessionId is None else r.sessionId for r in part] for part in got.rdd.glom().collect()]
    assert sum(parts, []) == sorted(sum(parts, []))
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Sort [sessionId") == 2 and plan.index("Sort [") < plan.index("RepartitionByExpression") < plan.rindex("Sort [")


def test_facts_of_frequent_keys_meet_a_large_lookup_without_a_shuffle(spark):
    facts = _skewed(spark)
    lookup = spark.createDataFrame([("hot", 1), ("hot", 2), (None, 4)] + [(f"k{i}", i) for i in range(2, 400)], "lk string, x int")
    frequent = frequent_rows(key_counts(facts, ["k"]), lookup, ["k"], ["lk"], 70)
    assert _bag(frequent) == [("hot", "hot", 1), ("hot", "hot", 2)]
    # A quarter of 4,000 bytes holds the hot key and some others, but not the whole lookup table.
    for how in ("left", "inner"):
        got = lookup_join(facts, lookup, ["k"], ["lk"], how=how, broadcast_bytes=4000, salt_buckets=8, max_hot=20)
        assert _bag(got) == _bag(facts.join(lookup, facts["k"] == lookup["lk"], how))
        assert "Union" in got._jdf.queryExecution().optimizedPlan().toString()


def test_shuffled_facts_leave_their_text_keys_behind(spark):
    facts = _skewed(spark)
    lookup = spark.createDataFrame([("hot", 1), ("hot", 2), (None, 4)] + [(f"k{i}", i) for i in range(2, 400)], "lk string, x int")
    for how in ("left", "inner"):
        got = lookup_join(facts, lookup, ["k"], ["lk"], how=how, broadcast_bytes=0, salt_buckets=8, max_hot=20)
        assert _bag(got) == _bag(facts.join(lookup, facts["k"] == lookup["lk"], how))
        joins = [line for line in got.select("v", "x")._jdf.queryExecution().optimizedPlan().toString().splitlines() if "_lsalt" in line and "Join" in line]
        assert joins and all("_hash" in line and "(k#" not in line for line in joins)


def test_log_is_shuffled_in_compressed_blocks(spark):
    # Made-up log rows: more than one partition and block, sessions across their bounds, some rows without one.
    ids = spark.range(0, 90_000, numPartitions=3)
    session = F.when(F.col("id") % 11 > 0, (F.col("id") * 7919 % 5000).cast("int"))
    given = {"sessionId": session, "ts": F.col("id"), "userAgent": F.concat(F.lit("agent "), F.col("id") % 5), "length": F.col("id") / 7}
    events = ids.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA.fields])
    got = sorted_by_session(events)
    assert "block" in got._jdf.queryExecution().optimizedPlan().toString()
    assert got.exceptAll(events).isEmpty() and events.exceptAll(got).isEmpty()
    parts = [[-1 if r[0] is None else r[0] for r in part] for part in got.select("sessionId").rdd.glom().collect()]
    assert len([p for p in parts if p]) > 1 and sum(parts, []) == sorted(sum(parts, []))


def test_bucketed_lag_equals_single_window_lag(spark):
    df = _skewed(spark).where(F.col("k").isNotNull())
    w = Window.partitionBy("k").orderBy("ts", "v")
    plain = df.withColumn("prev_v", F.lag("v").over(w)).withColumn("prev_ts", F.lag("ts").over(w))
    got = with_previous(df, ["k"], ["ts", "v"], ["v", "ts"], time_bucket("ts"))
    assert _bag(got.select("k", "ts", "v", "prev_v", "prev_ts")) == _bag(plain.select("k", "ts", "v", "prev_v", "prev_ts"))


def test_bucketed_running_max_equals_single_window(spark):
    df = _skewed(spark).where(F.col("k").isNotNull()).withColumn("m", F.when(F.col("v") % 7 == 0, F.col("ts")))
    w = Window.partitionBy("k").orderBy("ts", "v").rowsBetween(Window.unboundedPreceding, 0)
    plain = df.withColumn("run", F.max("m").over(w))
    got = with_running_max(df, ["k"], ["ts", "v"], "m", time_bucket("ts"), "run")
    assert _bag(got.select("k", "ts", "v", "run")) == _bag(plain.select("k", "ts", "v", "run"))


def test_surrogate_keys_unique_and_above_start(spark):
    df = _skewed(spark).repartition(7)
    keyed = with_surrogate_key(df, "id", 1000)
    stats = keyed.agg(F.count("*"), F.count_distinct("id"), F.min("id")).first()
    assert stats[0] == stats[1] and stats[2] >= 1000


def test_pagerank_matches_linear_solve(spark):
    import numpy as np

    from cadenza.operators.graphs import pagerank

    rnd = random.Random(5)
    edges = {(a, b): rnd.randint(1, 9) for a in range(12) for b in range(a + 1, 12) if rnd.random() < 0.35}
    edges[(0, 1)] = 3
    df = spark.createDataFrame([(a, b, float(w)) for (a, b), w in edges.items()], "src int, dst int, weight double")
    got = {r.node: (r.rank, r.degree) for r in pagerank(df).collect()}
    nodes = sorted({a for e in edges for a in e})
    ix = {v: i for i, v in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for (a, b), x in edges.items():
        w[ix[a], ix[b]] = w[ix[b], ix[a]] = x
    p = w / w.sum(axis=1, keepdims=True)
    want = np.linalg.solve(np.eye(len(nodes)) - 0.85 * p.T, np.full(len(nodes), 0.15 / len(nodes)))
    assert abs(sum(r for r, _ in got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v][0] - want[ix[v]]) < 1e-8
        assert got[v][1] == int((w[ix[v]] > 0).sum())


def test_connected_components_match_union_find(spark):
    from cadenza.operators.graphs import connected_components

    rnd = random.Random(9)
    nodes = list(range(60))
    edges = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(40)]
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {}
    for v in nodes:
        want.setdefault(find(v), []).append(v)
    want = {v: min(members) for members in want.values() for v in members}
    got = connected_components(spark.createDataFrame(edges, "src int, dst int"))
    linked = {v for edge in edges if edge[0] != edge[1] for v in edge}
    assert {r.node: r.component for r in got.collect()} == {v: want[v] for v in linked}


def test_connected_components_follow_long_paths(spark):
    from cadenza.operators.graphs import connected_components

    path = [(i * 7 % 401, (i + 1) * 7 % 401) for i in range(400)]
    got = connected_components(spark.createDataFrame(path, "src int, dst int"))
    assert {(r.node, r.component) for r in got.collect()} == {(v, 0) for v in range(401)}


@pytest.mark.parametrize("block, least", [(1024, 3), (4, 3), (4, 1), (2, 12)])
def test_shared_groups_match_brute_force(spark, monkeypatch, block, least):
    from cadenza.operators import graphs

    monkeypatch.setattr(graphs, "BLOCK", block)

    rnd = random.Random(2)
    links = {(f"u{u}", f"a{rnd.randrange(15)}") for u in range(40) for _ in range(rnd.randrange(1, 9))}
    # One account that listens to everything, as a heavy account would.
    links |= {("heavy", f"a{i}") for i in range(15)}
    rows = [*sorted(links), *sorted(links)[:9], ("u1", None), (None, "a1")]
    df = spark.createDataFrame(rows, "user string, artist string")
    got = {(r.item_a, r.item_b): r.n for r in graphs.cooccurrence(df, "user", "artist", least).collect()}
    by_user = {}
    for u, a in links:
        by_user.setdefault(u, set()).add(a)
    want = {}
    for arts in by_user.values():
        for a in arts:
            for b in arts:
                if a < b:
                    want[(a, b)] = want.get((a, b), 0) + 1
    assert got == {k: v for k, v in want.items() if v >= least}


def test_pairs_of_items_are_counted_where_they_meet(spark):
    from cadenza.operators.graphs import cooccurrence

    df = spark.range(40).selectExpr("id % 8 AS g", "id % 5 AS item")
    plan = cooccurrence(df, "g", "item", 2)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1  # of the memberships; none of the pairs


def test_links_of_crowded_groups_stay_few(spark):
    from cadenza.operators.graphs import cooccurrence_links

    # Two crowds, each sharing three groups, and items that share too few with them.
    rows = [(g, i) for i in range(300) for g in range(3)] + [(g, i) for i in range(300, 500) for g in range(3, 6)]
    rows += [(i % 6, i) for i in range(500, 520)]
    links = cooccurrence_links(spark.createDataFrame(rows, "g int, item int"), "g", "item", 2).collect()
    assert len(links) < 500 * 20
    assert all(r.n == 3 for r in links)
    low = list(range(520))
    for _ in range(520):
        before = list(low)
        for r in links:
            low[r.item_a] = low[r.item_b] = min(low[r.item_a], low[r.item_b])
        if low == before:
            break
    assert low == [0] * 300 + [300] * 200 + list(range(500, 520))


def test_pagerank_computes_its_edges_once(spark):
    from cadenza.operators.graphs import pagerank

    seen = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = [(a, b, 1.0) for a in range(6) for b in range(a)]
    edges = spark.createDataFrame(rows, "src int, dst int, weight double").mapInPandas(watched, "src int, dst int, weight double")
    assert pagerank(edges).count() == 6
    assert seen.value == len(rows)


def test_best_unplayed_songs_match_a_full_ranking(spark, monkeypatch):
    import numpy as np

    from cadenza.plans import models

    monkeypatch.setattr(models, "ITEM_BLOCK", 200)
    rnd = np.random.default_rng(4)
    # Small whole numbers, so that many scores are equal.
    users, items = rnd.integers(-3, 4, (30, 3)), rnd.integers(-3, 4, (700, 3))
    played = {(u, int(i)) for u in range(30) for i in rnd.choice(700, 690 if u == 7 else 5 * u, replace=False)}

    def factors(rows):
        return spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(rows)], "id int, features array<float>")

    found = models.best_unplayed(factors(users), factors(items), spark.createDataFrame(sorted(played), "id int, item int"), 12)
    got = {u: [] for u in range(30)}
    for r in found.collect():
        got[r.user_id].append((-r.score, r.item))
    assert len(found.columns) == 3 and max(map(len, got.values())) <= 12 * 4
    for u in range(30):
        every = sorted((-float(users[u] @ items[i]), i) for i in range(700) if (u, i) not in played)
        assert sorted(got[u])[:12] == every[:12]


def test_parts_of_stored_tables_keep_their_size(spark, monkeypatch, tmp_path):
    from cadenza.operators import partitioning

    spark.range(5000).repartition(1).write.parquet(str(tmp_path / "ids"))
    ids = spark.read.parquet(str(tmp_path / "ids"))
    few = partitioning.gathered(ids, "id").rdd.getNumPartitions()
    monkeypatch.setattr(partitioning, "PART_BYTES", 100)
    assert few == spark.sparkContext.defaultParallelism < partitioning.gathered(ids, "id").rdd.getNumPartitions()


def test_log_rows_are_spread_before_they_are_grouped(spark):
    from cadenza import schemas
    from cadenza.plans import activity, estimates, listening

    events = spark.createDataFrame([], schemas.LOG_SCHEMA)
    for query in (activity.song_transitions, activity.duplicate_log_events, listening.session_abandonment, estimates.approx_songs_per_user):
        plan = query(events)._jdf.queryExecution().executedPlan().toString().splitlines()
        first = next(line for line in reversed(plan) if "Exchange" in line or "Aggregate" in line)
        assert "Exchange" in first, query.__name__


def test_cube_counts_distinct_things_where_they_lie(spark):
    from cadenza import schemas
    from cadenza.plans.marts import listening_cube

    plan = listening_cube(spark.createDataFrame([], schemas.LOG_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # Multiplied rows never travel with what they count.
    assert not [line for line in moves if "left_out" in line and ("userId" in line or "song" in line)]
    assert not [line for line in moves if "spark_grouping_id" in line and ("userId" in line or "song" in line)]
