"""Token alignment, ranked search and personal data against plain versions, with odd rows."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
from brute import UPPER

from cadenza.llm import lexical_search, queries
from cadenza.llm.lexical_search import ranked_search
from cadenza.llm.personal_data import personal_data
from cadenza.llm.tables import table
from cadenza.llm.token_alignment import align_tokens, common_ends, count_links

#: Made up for the test: white space of all kinds, marks that tokenizers treat apart, special tokens as plain text.
ODD_TEXTS = [
    None, "", " ", "a", "  two  spaces ", "tab\tand\r\nline \n\n end\n", "\nfirst", "<|endoftext|> </s> <unk> <s>", "mark ▁ inside",
    "x y 　z​ q\x85r\x1c s", "naïve Ünïcode 漢字かな交じり文 здравствуйте 👩‍👩‍👧 ﬁ", "word " * 3000, "z" * 20_000, "don't we'll 12345,678.9 $$$ #!?",
    "a\x00b", "end with tab\t", "); \r\n}\r",
]


def plain_alignment(texts):
    """What ``count_links`` gives, from whole texts encoded by the two libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    letters = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte = {chr(b): b for b in letters} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in letters)}
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    rows, holders = [], Counter()
    for text in texts:
        a = b = []
        if text:
            a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, second.id_to_piece(i)) for i in second.encode(text)]
            b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
            whole = (" " + text).encode()
            if b"".join(s for _, s in a) != whole or b"".join(s for _, s in b) != whole:
                a = b = []
        ends_a, ends_b = np.cumsum([len(s) for _, s in a]), np.cumsum([len(s) for _, s in b])
        cuts = sorted(set(ends_a.tolist()) & set(ends_b.tolist()))
        groups, of_a, of_b = [], iter(zip(a, ends_a)), iter(zip(b, ends_b))
        for high in cuts:
            sides = []
            for side in (of_a, of_b):
                ids = []
                for (i, _), e in side:
                    ids.append(i)
                    if e == high:
                        break
                sides.append(ids)
            groups.append(tuple(sides))
        links = [(x, y) for left, right in groups for x in left for y in right]
        holders.update(set(links))
        rows.append((len(a), len(b), groups, links))
    highest = defaultdict(int)
    for (x, _), n in holders.items():
        highest[x] = max(highest[x], n)
    return [
        (
            n_a, n_b, len(groups), ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups),
            len(links), sum(holders[p] == highest[p[0]] for p in links), sum(holders[p] for p in links),
        )
        for n_a, n_b, groups, links in rows
    ]


@pytest.mark.parametrize("broadcast_bytes", [32 << 20, 0])
def test_alignment_of_odd_texts(documents, broadcast_bytes):
    texts = [*ODD_TEXTS, "a", "again don't"]
    rows = count_links(align_tokens(documents(list(enumerate(texts)))), broadcast_bytes).collect()
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum) for r in rows}
    assert got == dict(enumerate(plain_alignment(texts)))
    assert rows[0].label == "q" and not {"links", "link_times"} & set(rows[0].asDict())
    assert count_links(align_tokens(documents([]))).count() == 0


def test_alignment_of_documents(spark, sf001):
    docs = sorted((r.doc_id, r.text) for r in table(spark, sf001, "documents").collect())
    want = plain_alignment([t for _, t in docs])
    got = sorted(queries.token_alignment(spark, sf001).collect(), key=lambda r: r.doc_id)
    columns = ("n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum")
    for row, (doc_id, _), w in zip(got, docs, want, strict=True):
        digest = hashlib.sha256(w[3].encode()).hexdigest() if w[3] else ""
        assert (row.doc_id, *(row[c] for c in columns)) == (doc_id, *w[:3], digest, *w[4:])


def test_common_ends_at_any_shift():
    rnd = np.random.default_rng(1)
    for share in (0.02, 0.3, 0.9):
        a, b = (np.append(np.flatnonzero(rnd.random(3000) > share), 3000) for _ in range(2))
        until_a, until_b = common_ends(a, b)
        assert a[until_a - 1].tolist() == b[until_b - 1].tolist() == np.intersect1d(a, b).tolist()


def plain_ranking(docs, items, k):
    """By item, (doc_id, score) of its best documents."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counted = [(i, Counter(term.findall((t or "").translate(UPPER)))) for i, t in docs]
    n_docs = sum(1 for _, c in counted if c)
    total = sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = {}
    for item, text in items:
        wanted = Counter(term.findall((text or "").translate(UPPER)))
        scores = []
        for doc_id, c in counted:
            m = 25 + 75 * c.total() * n_docs // max(total, 1)
            score = 0
            for t, times in wanted.items():
                if c[t]:
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                    score += times * w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scores.append((-score, doc_id))
        out[item] = [(i, -s) for s, i in sorted(scores)[:k]]
    return {i: r for i, r in out.items() if r}


def ranking(df):
    out = defaultdict(list)
    for r in sorted(df.collect(), key=lambda r: (r.item_id, r.rank)):
        out[r.item_id].append((r.doc_id, r.score))
        assert r.rank == len(out[r.item_id])
    return dict(out)


def test_ranking_of_documents(spark, sf001):
    docs, items = (table(spark, sf001, name) for name in ("documents", "benchmark"))
    want = plain_ranking([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()], 10)
    assert ranking(queries.benchmark_sources(spark, sf001)) == want


def test_ranking_of_odd_rows(spark, documents, monkeypatch):
    # Many equal texts, more than one tile of each kind, and a term so frequent in an item that float64 would round.
    tile = lexical_search.Tile(documents=7, terms=3, items=2)
    texts = [None, "", "!!", "Red fish", "blue Fish blue", "É été fish", "word " * 5000, "red, RED; red", "old king"]
    docs = [(n, texts[n % len(texts)]) for n in range(100)]
    items = [(1, "red fish red"), (2, None), (3, "É ÉTÉ"), (4, "nowhere"), (5, "blue " * 500_000 + "fish word"), (6, "old king fish blue word red")]
    table_of_items = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    want = plain_ranking(docs, items, 4)
    assert ranking(ranked_search(documents(docs), table_of_items, 4, tile)) == want and set(want) == {1, 3, 5, 6}
    monkeypatch.setattr(lexical_search, "PASS_BYTES", 1_000_000)
    assert ranking(ranked_search(documents(docs), table_of_items, 4, tile)) == want
    assert ranked_search(documents([]), table_of_items).count() == 0
    assert ranked_search(documents(docs), table_of_items.limit(0)).count() == 0
    rows = ranked_search(documents([(None, "red"), (5, "red"), (None, "red")]), table_of_items.where("item_id = 1"))
    assert [r.doc_id for r in rows.orderBy("rank").collect()] == [5, None, None]


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            right = {
                "email": True,
                "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if right:
                out.append((kind, m.start(), m.end()))
    return out


#: Made up for the test: invented addresses and numbers, well formed, damaged and side by side.
PERSONAL = [
    None, "", "a@b.c_d@e.f@g.hh x..y@z-.co.", "é👩 mail me: some.one+tag@mail.example.com!", "a@b a@b. @b.c a.b@c.d.e.f..g", "1.2.3.4.5.6.7.8 0300.1.1.1 256.1.1.1 001.02.3.255 1.2.3",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 5500005555555559 1 4111111111111111 41111111111111111111", "12 4111111111111111", "4111111111111111 1.2.3.4",
    "+1 (275) 555-5927 +1 (275) 555-5927 170 +12 +1((((( +1-2 +49 30 1234567) +1234567890123456", "9" * 3000, "a" * 3000 + "@", "a.b@c" + ".d" * 30_000, "1 " * 30_000, "+1" + "(" * 3000,
    "me@x.org " * 3000,
]


def test_base_spans(spark, sf001, documents):
    docs = [(r.doc_id, r.text) for r in table(spark, sf001, "documents").collect()]
    for made, rows in ((personal_data(documents(list(enumerate(PERSONAL)))), enumerate(PERSONAL)), (personal_data(table(spark, sf001, "documents")), docs)):
        got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.kind in BASE] for r in made.collect()}
        assert got == {i: plain_spans(t) for i, t in rows}
    assert "label" in personal_data(documents([])).columns and personal_data(documents([])).count() == 0


def test_spans_that_need_a_check_or_a_word_near_them(documents):
    # Made-up numbers; the first account number is the usual example of a valid one.
    texts = ["to GB82 WEST 1234 5698 7654 32 and", "GB82WEST12345698765433", "SSN: 123-45-6789", "part 123-45-6789", "ssn 000-45-6789 ssn 1123-45-6789", "IBAN DE89370400440532013000"]
    rows = personal_data(documents([*enumerate(texts), (0, texts[0])])).collect()
    spans = [(r.doc_id, s.kind, s.value, s.score) for r in rows for s in r.spans if s.kind in ("iban", "ssn")]
    assert sorted(spans) == [
        (0, "iban", "GB82 WEST 1234 5698 7654 32", 0.7), (0, "iban", "GB82 WEST 1234 5698 7654 32", 0.7), (2, "ssn", "123-45-6789", 0.6), (5, "iban", "DE89370400440532013000", 1.0),
    ]


def test_personal_data_report(spark, sf001):
    for r in queries.document_personal_data(spark, sf001).collect():
        spans = [s.split(":") for s in r.spans.split(",") if s]
        base = ",".join(":".join(s) for s in spans if s[0] in BASE)
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert [r[f"n_{k}"] for k in BASE] == [sum(s[0] == k for s in spans) for k in BASE]
