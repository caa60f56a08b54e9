"""Ranked lexical search: every item of a query set against every document.

A first pass counts, in each document, the terms that items hold.  A second one
turns tiles of documents into a dense matrix of what each term adds to a score
and multiplies it with the matrix of the items' terms.  All scores are whole
numbers; the terms are taken in tiles whose sums stay below 2**53, where float64
is exact, so scores don't depend on how the work is dealt out.  Each task keeps
the best documents of every item only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import stored

#: Bytes of item text that one pass over the documents answers.
PASS_BYTES = 16 << 20
#: No document is given this id; rows without one rank last among equals under it.
NO_ID = (1 << 63) - 1
#: Above any term's share of a score without its weight.
UNIT = 1_000_000
EXACT = 1 << 53
#: ASCII letters in lower case, digits and all bytes of other characters; the rest separates terms.
TERM_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a whole text: runs of ASCII letters, digits and other characters, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


@dataclass(frozen=True)
class Tile:
    """What one multiplication takes at most; its matrices then have 8 MB each."""

    documents: int = 512
    terms: int = 2048
    items: int = 512


@dataclass(frozen=True)
class ItemTerms:
    """How often each item holds each term, ordered by term."""

    term: np.ndarray
    item: np.ndarray
    times: np.ndarray
    weight: np.ndarray
    items: int
    tile: Tile

    def tiles(self) -> Iterator[tuple[int, int, type]]:
        """Ranges of terms whose scores add up exactly, each with the type to multiply in."""
        most = np.zeros(self.items)
        ends = np.searchsorted(self.term, np.arange(len(self.weight) + 1))
        begin = 0
        for t, weight in enumerate(self.weight.tolist()):
            here = slice(ends[t], ends[t + 1])
            adds = self.times[here] * float(weight * UNIT)
            if t > begin and (t - begin == self.tile.terms or (most[self.item[here]] + adds).max(initial=0) >= EXACT):
                yield begin, t, np.float64
                most[:], begin = 0, t
            if adds.max(initial=0) >= EXACT:  # one word repeated very often: whole numbers, without BLAS
                yield t, t + 1, np.int64
                begin = t + 1
            else:
                most[self.item[here]] += adds
        if begin < len(self.weight):
            yield begin, len(self.weight), np.float64

    def matrix(self, begin: int, end: int, first: int, kind: type) -> np.ndarray:
        """Terms ``begin`` to ``end`` by the items from ``first`` on."""
        a, b = np.searchsorted(self.term, [begin, end])
        own = (self.item[a:b] >= first) & (self.item[a:b] < first + self.tile.items)
        out = np.zeros((end - begin, min(self.tile.items, self.items - first)), kind)
        out[self.term[a:b][own] - begin, self.item[a:b][own] - first] = self.times[a:b][own]
        return out


def _merge_best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """By column, the ``k`` highest scores and their ids; the smaller id first among equals."""
    order = np.lexsort((ids, -scores), axis=0)[:k]
    return np.take_along_axis(scores, order, 0), np.take_along_axis(ids, order, 0)


def _count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """id, number of all terms ``n``, and the item terms a document holds with their ``times``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("n long, term array<int>, times array<int>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for texts in batches:
            lengths, found, times = [], [], []
            for text in texts:
                words = terms_of(text.as_py())
                lengths.append(len(words))
                terms, repeats = np.unique([i for i in map(known.get, words) if i is not None], return_counts=True)
                found.append(terms.astype(np.int32))
                times.append(repeats.astype(np.int32))
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            lists = [pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *x])) for x in (found, times)]
            yield pa.StructArray.from_arrays([pa.array(lengths, pa.int64()), *lists], ["n", "term", "times"])

    made = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), count("text").alias("c"))
    return made.select("id", "c.*")


def _best_of_partition(items: ItemTerms, documents: int, terms: int, k: int):
    """The function that scores a partition of counted documents and returns each item's ``k`` best."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((k, items.items), np.int64), np.full((k, items.items), NO_ID)
        tiles = list(items.tiles())
        for batch in batches:
            for at in range(0, len(batch), items.tile.documents):
                part = batch.slice(at, items.tile.documents)
                ids = part["id"].to_numpy()
                row = np.repeat(np.arange(len(part)), part["term"].value_lengths().to_numpy())
                term, times = (part[c].flatten().to_numpy().astype(np.int64) for c in ("term", "times"))
                length = np.array([25 + 75 * n * documents // max(terms, 1) for n in part["n"].to_pylist()])
                impact = items.weight[term] * (1_000_000_000 * times // (1000 * times + 8 * length[row]))
                order = np.argsort(term, kind="stable")
                row, term, impact = row[order], term[order], impact[order]
                for first in range(0, items.items, items.tile.items):
                    total = np.zeros((len(part), min(items.tile.items, items.items - first)), np.int64)
                    for begin, end, kind in tiles:
                        a, b = np.searchsorted(term, [begin, end])
                        used, column = np.unique(term[a:b], return_inverse=True)
                        dense = np.zeros((len(part), len(used)), kind)
                        dense[row[a:b], column] = impact[a:b]
                        total += (dense @ items.matrix(begin, end, first, kind)[used - begin]).astype(np.int64)
                    # Equals of the last place may still come before it by id.
                    item = np.flatnonzero((total >= np.maximum(best[0][-1, first : first + items.tile.items], 1)).any(axis=0))
                    every = np.broadcast_to(ids[:, None], (len(part), len(item)))
                    found = _merge_best(total[:, item], every, k)
                    merged = _merge_best(*(np.vstack([old[:, first + item], new]) for old, new in zip(best, found)), k)
                    best[0][:, first + item], best[1][:, first + item] = merged
        place, item = np.nonzero(best[0] > 0)
        columns = [item.astype(np.int32), best[1][place, item], best[0][place, item]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "id", "score"])

    return score


def _search(docs: DataFrame, items: DataFrame, k: int, tile: Tile) -> DataFrame:
    """``ranked_search`` for items whose text is small enough for one pass."""
    spark = docs.sparkSession
    rows = items.collect()
    vocabulary: dict[bytes, int] = {}
    held = [[vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(r["text"])] for r in rows]
    counted = stored(_count_terms(docs, vocabulary), "item-terms")
    documents, terms = counted.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("term").alias("term")).groupBy("term").count().collect())
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(vocabulary))]
    pairs, times = np.unique(
        np.array([(t, i) for i, ts in enumerate(held) for t in ts], np.int64).reshape(-1, 2), axis=0, return_counts=True
    )
    matrix = ItemTerms(pairs[:, 0], pairs[:, 1], times, np.array(weight, np.int64), len(rows), tile)
    best = counted.mapInArrow(_best_of_partition(matrix, documents, terms, k), "item int, id long, score long")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    doc_id = F.when(F.col("id") < NO_ID, F.col("id")).alias("doc_id")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", doc_id, "score")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10, tile: Tile = Tile()) -> DataFrame:
    """Each item's ``k`` best documents: item_id, rank from 1, doc_id, score.

    A document scores by the item's terms that it holds: more for terms that few
    documents hold and for repeated ones, less in long documents.  With N
    documents that have terms, L terms in all, n in this document, a term that
    occurs tf times here and in df documents adds, in whole numbers,
    ``w * (10**9 * tf // (1000 * tf + 8 * m))`` for each time the item holds it,
    where ``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` and
    ``m = 25 + 75 * n * N // L``.  Documents that score 0 are left out, equal scores go
    by doc_id, rows without an id last.  Null texts have no terms.  Repeated
    documents count and rank each; repeated items are answered once, and items
    that share an id but not a text each have their own ranking.
    """
    items = items.select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    return reduce(DataFrame.unionAll, [_search(docs, items.where(part == p), k, tile) for p in range(passes)])
