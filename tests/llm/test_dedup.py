"""Exact, line and near duplicates against plain versions, with odd rows."""

import random

import brute
import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm import queries
from cadenza.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from cadenza.llm.line_dedup import LineShard, drop_repeated_lines, hash_keys, line_index
from cadenza.llm.simhash_dedup import GrayTree, drop_near_duplicates, gray_rank, link_run, near_duplicates, simhash
from cadenza.llm.tables import table

LONG = "A line that Many documents share, long enough to count É"


def odd_texts():
    # Made up for the test: white space of all kinds, case, empty and very long texts.
    return [
        (1, LONG + "\nown"), (2, "  " + LONG.replace("A", "a") + "\t\nshort"), (3, LONG + "\r\n" + LONG), (4, LONG), (5, "x\n" + LONG),
        (6, None), (7, ""), (8, "\n\n"), (9, " " + LONG), (10, "word " * 60_000), (11, "Word " * 60_000), (12, "İstanbul É"), (13, "İSTANBUL É"),
    ]


def pairs(df):
    return [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]


def test_lines_of_odd_texts(documents):
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in drop_repeated_lines(documents(odd_texts())).collect()}
    want = brute.deduplicated_lines(odd_texts())
    assert {i: (n, d, t or "") for i, (n, d, t) in got.items()} == want
    assert want[1][1] == 1 and want[5][1] == 0 and want[9][1] == 0


def test_lines_of_documents(spark, sf001):
    want = brute.deduplicated_lines(pairs(table(spark, sf001, "documents")))
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in queries.line_dedup_report(spark, sf001).collect()}
    assert got == {i: (n, d, brute.sha256(t)) for i, (n, d, t) in want.items()}
    assert sum(d for _, d, _ in want.values()) > 0


def test_lines_without_ids_or_rows(documents):
    rows = [(None, LONG)] * 6 + [(1, "a")]
    assert all(r.n_dropped == 0 for r in drop_repeated_lines(documents(rows)).collect())
    with_id = drop_repeated_lines(documents([*rows, (2, LONG)])).collect()
    assert {(r.doc_id, r.n_dropped) for r in with_id} == {(None, 1), (1, 0), (2, 0)}
    assert drop_repeated_lines(documents([])).count() == 0


def test_line_index_finds_every_key_and_no_other(documents):
    keys = [f"{i} {LONG.lower()}" for i in range(3000)]
    rows = [(d, "\n".join(keys)) for d in range(5)]
    (file,) = line_index(documents(rows))
    shard = LineShard.open(file.removeprefix("file:"))
    known, keepers = shard.keeper(hash_keys(keys))
    assert known.all() and (keepers == 4).all() and (shard.documents == 5).all() and len(shard.documents) == 3000
    assert not shard.keeper(hash_keys([k + "!" for k in keys]))[0].any()


def test_line_index_stays_in_the_shared_folder(spark, documents):
    before = set(spark.sparkContext.listFiles)
    assert sum(r.n_dropped for r in drop_repeated_lines(documents([(d, LONG) for d in range(6)])).collect()) == 5
    assert set(spark.sparkContext.listFiles) == before


def check_equal(docs, **options):
    rows = exact_duplicates(docs, **options).collect()
    want = brute.equal_texts(pairs(docs))
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in rows} == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows) and len(rows) == len(want)


def test_equal_texts(spark, sf001, documents):
    check_equal(documents(odd_texts()))
    check_equal(table(spark, sf001, "documents"))


def test_colliding_hashes_do_not_join_texts(documents):
    check_equal(documents(odd_texts()), content_hash=lambda body: F.substring(F.md5(body), 1, 1))


def test_repeated_rows_leave_one(documents):
    rows = exact_duplicates(documents([(1, "a"), (1, "a"), (1, "a"), (None, "A"), (None, "b"), (None, "b")])).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in rows) == [
        (0, 2, False), (0, 2, True), (1, 4, False), (1, 4, False), (1, 4, False), (1, 4, True)
    ]
    assert exact_duplicates(documents([])).count() == 0
    assert sorted(r.doc_id for r in drop_exact_duplicates(documents([(1, "a"), (2, "A"), (3, None)])).collect()) == [2, 3]


def test_simhash_is_the_bitwise_majority():
    for _, text in odd_texts()[:9] + [(0, "a b c d e f a b c d"), (0, "x"), (0, "A\x0bb\x1cc d E")]:
        assert simhash(text, 4) == brute.simhash(text)


def test_near_duplicates_of_documents(spark, sf001):
    docs = pairs(table(spark, sf001, "documents"))
    codes = {i: brute.simhash(t) for i, t in docs}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.simhash_groups(spark, sf001).collect()}
    want = brute.linked(codes, 4)
    assert got == {i: (f"{codes[i]:016x}", want[i]) for i in codes}
    assert len(set(want.values())) < len(want)


@pytest.mark.parametrize("n", [60, 900])
def test_gray_tree_and_links_miss_nothing(n):
    rnd = random.Random(n)
    centres = [rnd.getrandbits(64) for _ in range(n // 20)]
    flips = lambda: sum(1 << b for b in rnd.sample(range(64), rnd.randrange(5)))
    codes = np.array(sorted({rnd.choice(centres) ^ flips() for _ in range(n)}), np.uint64)
    codes = codes[np.argsort(gray_rank(codes))]
    near = np.bitwise_count(codes[:, None] ^ codes) <= 4
    tree = GrayTree(codes)
    assert all(set(tree.near(c, 4)) == set(np.flatnonzero(row)) for c, row in zip(codes, near))
    links = link_run(codes, 4)
    assert len(links) < len(codes) and all(near[a, b] for a, b in links)
    ids = brute.linked(dict(enumerate(codes.tolist())), 4)
    group = {i: i for i in ids}
    for _ in range(len(codes)):  # labels run along the links until nothing changes
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    assert group == ids


def test_gray_rank_orders_codes_that_differ_in_one_bit():
    codes = np.arange(1 << 10, dtype=np.uint64)
    ordered = codes[np.argsort(gray_rank(codes))]
    assert (np.bitwise_count(ordered[1:] ^ ordered[:-1]) == 1).all()


def test_near_duplicates_of_odd_rows(documents):
    rows = [(5, None), (3, ""), (4, " \n"), (None, ""), (None, "only without id"), (7, "some words here and there"), (7, "some words here and there")]
    got = sorted(((r.doc_id or -1, r.component_id or -1) for r in near_duplicates(documents(rows)).collect()))
    assert got == [(-1, -1), (-1, 3), (3, 3), (4, 3), (5, 3), (7, 7), (7, 7)]
    assert near_duplicates(documents([])).count() == 0
    kept = drop_near_duplicates(documents([(1, "a b c d e"), (2, "a b c d e"), (3, "f g h i j")]))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3] and kept.columns == documents([]).columns
