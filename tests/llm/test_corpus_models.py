"""Classifiers by held-out accuracy, encoders by round trips, and the rest against plain versions."""

import os
import random
import struct
from collections import Counter

import brute
import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from cadenza.llm import pieces, queries, web_archive
from cadenza.llm.source_mixing import mix_sources, with_copies
from cadenza.llm.tables import table
from cadenza.llm.text_quality import fit_quality, score_quality
from cadenza.llm.token_counts import byte_pair_encoding, length_histogram
from cadenza.llm.toxicity import choose_voters, fit_toxicity, label_posterior, score_toxicity
from cadenza.llm.vector_search import nearest
from cadenza.llm.web_archive import LoserTree, merge_runs, payload_digest, read_archives, write_archives


@pytest.mark.parametrize("job, label, least", [(queries.document_quality, "quality", 0.93), (queries.document_toxicity, "toxic", 0.9)])
def test_classifiers_on_held_out_documents(spark, data_root, job, label, least):
    folder = os.path.join(data_root, "sf0.1")
    scored = job(spark, folder).where("held_out").join(table(spark, folder, "labels"), "doc_id")
    right, rows = scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("int")), F.count("*")).first()
    assert rows > 1000 and right > least


def test_classifiers_score_odd_texts(documents):
    rnd = random.Random(4)
    # Made-up texts: calm ones, and ones with an insult or with noise.
    words = ["".join(rnd.choices("aeiou", k=1) + rnd.choices("bdlmnrst", k=1) + rnd.choices("aeiou", k=3)) for _ in range(400)]
    calm = [" ".join(rnd.choices(words, k=60)) for _ in range(60)]
    rude = [" ".join(rnd.choices(words, k=60)) + " idiot" for _ in calm]
    noise = ["".join(rnd.choices("#$%&*|!", k=200)) for _ in range(60)]
    docs = documents([(1, None), (2, ""), (3, "river " * 50_000), (4, noise[0]), (5, calm[0]), (None, rude[0])])
    good = score_quality(docs, fit_quality([(t, 1) for t in calm] + [(t, 0) for t in noise])).collect()
    assert all(0 <= r.quality_score <= 1 for r in good) and good[3].quality_score < 0.5 < good[4].quality_score
    toxic = score_toxicity(docs, fit_toxicity([(t, 0) for t in calm] + [(t, 1) for t in rude])).collect()
    assert all(0 <= r.toxicity <= 1 for r in toxic) and toxic[5].toxicity > 0.5 > toxic[4].toxicity
    with pytest.raises(ValueError):
        fit_toxicity([("a", 0)])


def test_insults_vote_only_with_evidence():
    # Made-up counts: "moron" and "clown" stand mostly in clean texts, "bastard" in none.
    total = Counter({f"w{i}": 5 for i in range(20_000)} | {"idiot": 4, "other": 4, "moron": 40, "clown": 40})
    assert choose_voters(total, Counter(idiot=4, other=4, moron=5, clown=5), 0.1) == ["idiot"]
    assert choose_voters(Counter(a=3), Counter(), 0.1) == []


def test_label_model_recovers_hidden_classes():
    rnd = np.random.default_rng(3)
    hidden = rnd.random(4000) < 0.3
    votes = np.column_stack([rnd.random(4000) < np.where(hidden, a, b) for a, b in [(0.5, 0.01), (0.6, 0.02), (0.4, 0.005), (0.5, 0.03)]])
    votes = np.column_stack([votes, votes[:, 0]])  # a voter that only repeats another
    assert ((label_posterior(votes.astype(float), 0.3) > 0.5) == hidden).mean() > 0.9


def test_mix_meets_targets(spark, data_root):
    for folder in ("sf0.01", "odd"):
        docs = table(spark, os.path.join(data_root, folder), "documents")
        rows = with_copies(docs).select("source", "size", "source_size", "target", "copies").collect()
        sizes, taken, largest = Counter(), Counter(), Counter()
        for r in rows:
            sizes[r.source] += r.size
            taken[r.source] += r.size * r.copies
            largest[r.source] = max(largest[r.source], r.size)
        want = brute.targets(sizes)
        assert len(rows) == docs.count() and all(0 <= r.copies <= 3 for r in rows)
        assert all(abs(r.target - want[r.source]) < 1e-6 * want[r.source] + 1e-6 and r.source_size == sizes[r.source] for r in rows)
        assert all(abs(taken[s] - want[s]) <= largest[s] for s in sizes)
        rates = brute.tilted_rates([(r.source, r.size) for r in rows], want)
        assert all(abs(r.copies - rates[r.source, r.size]) < 1.001 for r in rows)
        # Documents of one source and size have the same rate, and rounding makes up for itself.
        groups = Counter((r.source, r.size) for r in rows)
        given = sum((Counter({(r.source, r.size): r.copies}) for r in rows if groups[r.source, r.size] > 1), Counter())
        assert all(abs(n - groups[g] * rates[g]) < 1.001 for g, n in given.items())
        assert folder == "odd" or len({round(v, 3) for v in rates.values()}) > 100


def test_mix_of_odd_rows(documents):
    rows = [(1, None, None), (2, "", "a"), (None, "x y", "a"), (3, "x y", "a"), (3, "x y", "a"), (4, "z", None)]
    copies = with_copies(documents(rows))
    assert copies.count() == 6 and mix_sources(documents(rows)).columns == documents([]).columns
    assert with_copies(documents([])).count() == 0


def test_nearest_vectors_find_what_brute_force_finds(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    vectors = {r.vec_id: np.array(r.embedding, float) for r in table(spark, folder, "embeddings").collect()}
    ids, data = np.array(list(vectors)), np.array(list(vectors.values()))
    found = {}
    for r in queries.nearest_vectors(spark, folder).orderBy("query_id", "rank").collect():
        assert abs(r.score - vectors[r.query_id] @ vectors[r.vec_id]) < 1e-9
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == {i for i in vectors if i % 20 == 0}
    hits = 0
    for query, got in found.items():
        scores = data @ vectors[query]
        best = [i for i in ids[np.lexsort((ids, -scores))] if i != query][:20]
        hits += len(set(best) & set(got))
    assert hits >= 0.95 * 20 * len(found)


def test_nearest_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 2.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [tuple(r) for r in nearest(df, df.where("vec_id IN (1, 3, 4, 6)"), k=5).orderBy("query_id", "rank").collect()]
    assert got == [(1, 1, 2, 1.0), (1, 2, 3, 0.0), (3, 1, 1, 0.0), (3, 2, 2, 0.0)]
    assert nearest(df.limit(0), df.limit(0)).count() == 0


def _message(*fields) -> bytes:
    """A protocol buffer message of (number, value) fields."""
    out = b""
    for number, value in fields:
        if isinstance(value, float):
            out += bytes([number << 3 | 5]) + struct.pack("<f", value)
        elif isinstance(value, int):
            out += bytes([number << 3, value])
        else:
            out += bytes([number << 3 | 2, len(value)]) + value
    return out


def test_unigram_models_take_the_best_path():
    rnd = random.Random(5)
    words = {"".join(rnd.choices("▁abc", k=1) + rnd.choices("abc", k=rnd.randrange(5))) for _ in range(60)} | {"▁", "a", "b", "c"}
    vocabulary = [_message((1, b"<unk>"), (2, 0.0), (3, 2))]
    vocabulary += [_message((1, w.encode()), (2, -rnd.uniform(1, 9) * len(w) ** 0.5)) for w in sorted(words)]
    model = _message(*((1, p) for p in vocabulary), (2, _message((3, 1))), (3, _message((1, b"identity"))))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["".join(rnd.choices("abc ", k=rnd.randrange(60))) for _ in range(300)]
    total = lambda ids: sum(library.get_score(i) for i in ids)
    for own, theirs in zip(pieces.PieceModel(model).encode(texts), library.encode(texts)):
        # Paths of equal score may differ.
        assert abs(total(own.tolist()) - total(theirs)) < 1e-4 and library.decode(own.tolist()) == library.decode(theirs)


def test_pieces_are_those_of_the_library(spark, sf001, documents):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    odd = documents([(1, None), (2, ""), (3, "  two  spaces\n\t"), (4, "x" * 50_000), (5, "日本語 é 😀\0"), (6, "a▁b"), (6, "a▁b")])
    for docs in (odd, table(spark, sf001, "documents")):
        rows = pieces.decode_pieces(pieces.encode_pieces(docs)).collect()
        assert all(r.piece_ids == library.encode(r.text or "") for r in rows)
        assert all(r.restored == (r.decoded == (r.text or "")) == ("▁" not in (r.text or "")) for r in rows)


def test_context_limits_match_plain_sums(spark, sf001):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        encoder = byte_pair_encoding(f.read())
    lengths = [len(encoder.encode_ordinary(r.text)) for r in table(spark, sf001, "documents").collect()]
    rows = queries.context_limits(spark, sf001).collect()
    assert sorted(r.context_limit for r in rows) == sorted(set(lengths))
    for r in rows:
        within = [n for n in lengths if n <= r.context_limit]
        assert (r.documents_within, r.tokens_within, r.tokens) == (len(within), sum(within), sum(lengths))
        assert r.tokens_truncated == sum(min(n, r.context_limit) for n in lengths)
    assert length_histogram(spark.createDataFrame([(None,)], "n_tokens long")).count() == 0


def test_archives_give_back_every_page(spark):
    # Made-up pages: equal payloads, blank lines inside, no URL, no payload.
    html = ["<p>one</p>", "<p>two</p>\r\n\r\nWARC/1.1\r\n", None, "", "é" * 300_000]
    rows = [(i, f"http://www.site{i % 4}.org/a b?{i % 3}" if i % 7 else None, html[i % 5]) for i in range(100)]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload string").withColumn("captured", F.timestamp_seconds(F.col("page_id") % 5))
    history = merge_runs(read_archives(write_archives(pages))).collect()
    keys = [(r.url_key, r.captured, r.page_id) for r in history]
    assert keys == sorted(keys) and len(keys) == 100
    first = {}
    for i, _, text in rows:
        first.setdefault(text or "", i)
    for r in history:
        body = (rows[r.page_id][2] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(body), payload_digest(body))
        source = first[body.decode()]
        assert (r.record_type, r.refers_to) == (("response", None) if source == r.page_id else ("revisit", source))
    assert merge_runs(read_archives(write_archives(pages.limit(0)))).count() == 0


def test_more_captures_make_more_ranges(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "RANGE_CAPTURES", 10)
    pages = spark.range(400).selectExpr("id AS page_id", "concat('http://a.org/', id) AS url", "timestamp_seconds(0) AS captured", "'x' AS payload")
    rows = merge_runs(read_archives(write_archives(pages))).select("url_key", F.spark_partition_id().alias("task")).collect()
    assert [r.url_key for r in rows] == sorted(f"org,a)/{i}" for i in range(400))
    assert max(Counter(r.task for r in rows).values()) <= 20


@pytest.mark.parametrize("runs", [0, 1, 2, 5, 8, 13])
def test_loser_tree_merges_in_order(runs):
    rnd = random.Random(runs)
    lists = [sorted(rnd.randrange(50) for _ in range(rnd.randrange(20))) for _ in range(runs)]
    assert list(LoserTree([iter(x) for x in lists])) == sorted(v for x in lists for v in x)


def test_pipeline_keeps_columns_and_clean_text(spark, sf001):
    docs = table(spark, sf001, "documents")
    out = corpus_pipeline.run(spark, sf001)
    assert out.columns == [*docs.columns, "piece_ids", "restored", "n_pieces"]
    assert out.where("restored").count() == out.count() > 0.5 * docs.count()
