"""Which tokens of two tokenizers cover the same bytes of a text.

The places where tokens of both end cut a text into groups.  For most of a text
tokens stand one to one, so the end positions agree at a constant shift between
the two sequences: stretches of growing length are compared whole and jumped.
Where they disagree, the two sequences advance in turn until they meet again,
which sets a new shift.

No token of either tokenizer reaches over the beginning of a word, so each task
aligns a word once and remembers it.
"""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.tables import with_fields
from cadenza.llm.token_counts import SPLIT_PATTERN
from cadenza.operators.lookup import lookup_join
from cadenza.session import stored

SPACE = "\u2581"
#: White space, controls and marks without width, as ranges of code points.  A word begins with those before it, but only
#: a space or a line end may begin one.
BLANK_RANGES = [(0x00, 0x20), (0x7F, 0xA0), (0x1680,) * 2, (0x180E,) * 2, (0x2000, 0x200F), (0x2028, 0x202F), (0x205F, 0x206F), (0x3000,) * 2, (0xFEFF,) * 2]
BLANK = "".join(f"{chr(a)}-{chr(b)}" for a, b in BLANK_RANGES)
INNER = "\x00-\x09\x0b-\x1f" + BLANK[3:]
WORDS = re.compile(f"[{BLANK}]*(?:[^{BLANK}]++(?:[{INNER}][{BLANK}]*)?)+|[{BLANK}]+")
BLANKS = {chr(c) for a, b in BLANK_RANGES for c in range(a, b + 1)}
#: Words a task remembers; beyond it starts anew.
REMEMBERED = 250_000
#: Texts that a task aligns and hands on at a time.
TEXTS = 256


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each group the number of tokens of either side up to its end; ``a`` and ``b`` are ascending end positions.

    Both must end at the same position.
    """
    plain_a, plain_b, size = a.astype(np.int64).tobytes(), b.astype(np.int64).tobytes(), 8
    list_a, list_b, count = a.tolist(), b.tolist(), len(a)
    runs: list[tuple[int, int, int]] = []  # tokens of either side before a stretch of groups, and how many it has
    i = j = 0
    while i < count:
        width, first = 1, i
        while width:
            end = i + width
            if end <= count and plain_a[size * i : size * end] == plain_b[size * j : size * (j + width)]:
                i, j, width = end, j + width, width * 2
            else:  # beyond the stretch; its rest is shorter than half of what was tried
                width = width // 4 if width > 2 else width - 1
        if i > first:
            runs.append((first, j - i + first, i - first))
        if i < count:  # one side's token ends first: the side behind catches up until both end together
            x, y = list_a[i], list_b[j]
            while x != y:
                if x < y:
                    i += 1
                    x = list_a[i]
                else:
                    j += 1
                    y = list_b[j]
            runs.append((i, j, 1))
            i, j = i + 1, j + 1
    before_a, before_b, groups = np.array(runs, np.int64).reshape(-1, 3).T
    nth = np.arange(1, groups.sum() + 1) - np.repeat(np.cumsum(groups) - groups, groups)
    return nth + np.repeat(before_a, groups), nth + np.repeat(before_b, groups)


def byte_level_encoding(tokenizer: bytes) -> tiktoken.Encoding:
    """The encoder of a byte-level tokenizer file, without its special tokens: their strings are plain text.

    The file's vocabulary must be numbered in order of its merges.
    """
    described = json.loads(tokenizer)
    special = {t["content"] for t in described["added_tokens"]}
    vocabulary = described["model"]["vocab"]
    merges = (m if isinstance(m, str) else " ".join(m) for m in described["model"]["merges"])
    order = [vocabulary[m.replace(" ", "")] for m in merges]
    if order != sorted(order):
        raise ValueError("this tokenizer's ids don't follow its merges")
    # Such files write a byte as the character of its number, or, where that is blank or a control, as one from 256 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class Aligner:
    """Both tokenizers, and for every word they have met its groups, links and counts."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.first = byte_level_encoding(byte_level)
        self.second = p = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = map(p.id_to_piece, range(p.get_piece_size()))
        self.spelled = [bytes([int(n[3:5], 16)]) if p.is_byte(i) else n.replace(SPACE, " ").encode() for i, n in enumerate(names)]
        if any(re.search(rb"[^ ] |\n.|.\n", s) for s in self.spelled):
            raise ValueError("this model has pieces that span words")
        self.bytes_a = np.zeros(self.first.max_token_value + 1, np.int64)
        for token in self.first.token_byte_values():
            self.bytes_a[self.first.encode_single_token(token)] = len(token)
        self.bytes_b = np.array(list(map(len, self.spelled)))
        # How an id is written within its group and at the end of its side.
        self.written = [b"%d%c" % (i, end) for ids, last in ((self.bytes_a, b"|"), (self.bytes_b, b";")) for i in range(len(ids)) for end in b"," + last]
        self.written_bytes = np.array(list(map(len, self.written)))
        #: By word: its groups as text, its links, and the numbers of a's tokens, b's and groups, 40 bits each; None for
        #: a word that b does not spell again.
        self.known: dict[str, tuple[bytes, bytes, int] | None] = {}

    def _pieces(self, words: list[str]) -> list[list[int]]:
        """The ids of each word within a text.  The model puts a space in front of all but nothing, which most words have."""
        ids = self.second.encode([w.removeprefix(" ") for w in words], num_threads=1)
        space = [self.second.piece_to_id(SPACE)]
        return [(i or space) if w[0] == " " else i[1:] for w, i in zip(words, ids)]

    def _spell(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.spelled.__getitem__, ids))

    def learn(self, words: list[str]) -> None:
        """Encode and align words not yet known, all in one row: each begins where both sides ended."""
        # A text's last word may end in white space, which the next word's would join.
        words.sort(key=lambda w: w[-1] in BLANKS)
        pieces = self._pieces(words)
        if self._spell(chain.from_iterable(pieces)) != "".join(words).encode():
            good = [self._spell(ids) == w.encode() for w, ids in zip(words, pieces)]
            self.known.update((w, None) for w, g in zip(words, good) if not g)
            words, pieces = list(compress(words, good)), list(compress(pieces, good))
            if not words:
                return
        joined = sum(w[-1] not in BLANKS for w in words)
        ids = self.first.encode_ordinary("".join(words[:joined]))
        for word in words[joined:]:
            ids += self.first.encode_ordinary(word)
        a, b = np.array(ids), np.array(list(chain.from_iterable(pieces)))

        ends_a = np.cumsum(self.bytes_a[a])
        until_a, until_b = common_ends(ends_a, np.cumsum(self.bytes_b[b]))
        from_a, from_b = np.append(0, until_a[:-1]), np.append(0, until_b[:-1])
        size_a, size_b = until_a - from_a, until_b - from_b
        # Every token of a with every token of b of its group.
        sizes = size_a * size_b
        group, link_ends = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes)
        nth = np.arange(link_ends[-1]) - (link_ends - sizes)[group]
        links = (a[from_a[group] + nth // size_b[group]] << 32 | b[from_b[group] + nth % size_b[group]]).tobytes()
        # In the text of the groups, a's tokens stand before b's.
        codes = np.zeros(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + np.repeat(from_b, size_a)] = 2 * a
        codes[np.arange(len(b)) + np.repeat(until_a, size_b)] = 2 * (b + len(self.bytes_a))
        codes[until_a + from_b - 1] += 1
        codes[until_a + until_b - 1] += 1
        text = b"".join(map(self.written.__getitem__, codes.tolist()))
        text_ends = np.cumsum(self.written_bytes[codes])

        word_ends = np.cumsum([len(w.encode()) for w in words])
        last = np.searchsorted(ends_a[until_a - 1], word_ends)  # each word's last group
        rows = (until_a[last], until_b[last], last + 1, text_ends[until_a[last] + until_b[last] - 1], 8 * link_ends[last])
        n_a = n_b = n_groups = at_text = at_link = 0
        for word, to_a, to_b, groups, end_text, end_link in zip(words, *(r.tolist() for r in rows)):
            counts = to_a - n_a | to_b - n_b << 40 | groups - n_groups << 80
            self.known[word] = text[at_text:end_text], links[at_link:end_link], counts
            n_a, n_b, n_groups, at_text, at_link = to_a, to_b, groups, end_text, end_link

    def align(self, texts: list[str | None]) -> list[tuple[bytes, np.ndarray, np.ndarray, list[int]]]:
        """By text: its groups, distinct links and how often each occurs, and the numbers of tokens of both sides and of groups."""
        split = [WORDS.findall(f" {t}") if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := set(chain.from_iterable(split)).difference(self.known):
            self.learn(list(new))
        out = []
        for words in split:
            parts = list(map(self.known.__getitem__, words))
            if not parts or None in parts:
                parts = [(b"", b"", 0)]
            groups, links, counts = zip(*parts)
            total = sum(counts)
            pairs, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
            out.append((b"".join(groups)[:-1], pairs, times, [total >> shift & (1 << 40) - 1 for shift in (0, 40, 80)]))
        return out


@lru_cache(maxsize=1)
def _shared_aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    """One pair of tokenizers for all tasks of a worker process."""
    return Aligner(byte_level, pieces)


def _file(path: str | None, name: str) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def align_tokens(docs: DataFrame, byte_level_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """``docs`` with ``n_a``, ``n_b``, ``n_groups``, ``groups``, ``links`` and ``link_times``.

    Each whole text, with a space before it, is encoded by a byte-level tokenizer
    (a) and a SentencePiece model (b), without special tokens.  ``groups`` lists
    ids as ``a1,a2|b1;a3|b2,b3``.  Tokens of a and b in one group are linked;
    ``links`` holds each different pair as ``a << 32 | b`` and ``link_times`` how
    often it occurs.  The paths are on the driver and default to
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    Null and empty texts, and those that the tokens don't spell again, have no
    tokens.  Columns of these names are replaced.
    """
    context = docs.sparkSession.sparkContext
    files = context.broadcast((_file(byte_level_file, "byte_bpe_50k.json"), _file(piece_file, "piece_bpe_32k.model")))
    fields = "n_a long, n_b long, n_groups long, groups string, links array<long>, link_times array<int>"

    @F.arrow_udf(fields)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _shared_aligner(*files.value)
        for texts in batches:
            for at in range(0, len(texts), TEXTS):  # each part leaves before the next is aligned
                gc.disable()  # words hold no cycles, and there are millions of them
                groups, links, times, totals = zip(*aligner.align(texts[at : at + TEXTS].to_pylist()))
                gc.enable()
                ends = np.cumsum([0, *map(len, links)], dtype=np.int32)
                columns = [pa.array(c) for c in np.array(totals).T]
                columns += [pa.array(groups, pa.string()), pa.ListArray.from_arrays(ends, np.concatenate(links))]
                columns.append(pa.ListArray.from_arrays(ends, np.concatenate(times).astype(np.int32)))
                yield pa.StructArray.from_arrays(columns, [f.split()[0] for f in fields.split(", ")])
            del texts
            pa.default_memory_pool().release_unused()
        aligner.known.clear()  # idle workers would keep that memory from other jobs

    return with_fields(docs, align(F.col("text")), [f.split()[0] for f in fields.split(", ")])


def count_links(aligned: DataFrame, broadcast_bytes: int = 32 << 20) -> DataFrame:
    """Rows of ``align_tokens`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links`` and ``link_times``.

    A pair's count is the number of rows that hold it linked.  ``n_links`` counts a
    row's links, repeats included, ``count_sum`` adds up their counts, and
    ``n_best`` counts those whose pair has the highest count of all pairs with its
    token a.  Pair counts are broadcast up to ``broadcast_bytes`` and else joined
    with the frequent pairs salted.
    """
    made = ["n_links", "n_best", "count_sum"]
    others = [c for c in aligned.columns if c.lower() not in ("links", "link_times", *made)]
    rows = aligned.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*(F.col(f"`{c}`") for c in others)).alias("doc"), "links", "link_times"
    )
    rows = stored(rows, "token-links")
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    counts = rows.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    counts = stored(counts.withColumn("best", F.col("documents") == F.max("documents").over(same_a)), "link-counts")
    links = rows.select("row", F.inline(F.arrays_zip("links", "link_times"))).withColumnRenamed("links", "link")
    sums = (
        lookup_join(links, counts, ["link"], ["pair"], how="inner", broadcast_bytes=broadcast_bytes)
        .groupBy("row")
        .agg(
            F.sum("link_times").alias("n_links"),
            F.sum(F.when(F.col("best"), F.col("link_times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("documents") * F.col("link_times")).alias("count_sum"),
        )
    )
    filled = (F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in made)
    return rows.select("row", "doc").join(sums, "row", "left").select("doc.*", *filled)
