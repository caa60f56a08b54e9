"""Near duplicates by SimHash, linked through an index in Gray order.

Fingerprints within ``d`` bits of each other agree on at least one of ``d + 1``
blocks of bits.  Each distinct fingerprint is therefore listed once per block,
rotated so that the block leads, and sorted by Gray rank: equal leading blocks
then stand together and neighbours share most bits.  Over each such run a tree
holds in its upper nodes the bits that all fingerprints below have in common; a
search adds up the differences on the way down and leaves out whole groups as
soon as they exceed ``d``.  A run reports one link for each fingerprint it
attaches, not all pairs, and the links' connected components are the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.graphs import connected_components
from cadenza.session import stored

SEED = 42
BITS = 64
#: Fingerprints that one task links at a time.
TILE = 8192
#: Children of a node of the tree.
FANOUT = 16
#: Runs up to this length are compared directly.
SMALL = 256


def simhash(text: str | None, shingle: int) -> int:
    """64 bits, each set if it is set in over half of the XXH64 hashes of the text's word shingles.

    A-Z count as lower case; words end at ASCII white space.  A text of fewer
    words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(0, len(words) - shingle)
    spans = zip(starts[: last + 1].tolist(), ends[min(shingle, len(words)) - 1 :].tolist())
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in spans]), np.uint8)
    counts = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 8 << 14):  # bounds the unpacked bits of a long text
        counts += np.unpackbits(hashes[part : part + (8 << 14)]).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > last + 1).view(">u8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = 4, into: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of each whole text as a signed long."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(into, fingerprints(F.col("text")))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each 64-bit code in Gray order, where successive codes differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayTree:
    """Shared bits of ever larger groups of codes that are sorted by Gray rank."""

    def __init__(self, codes: np.ndarray):
        ones, zeros = codes, ~codes
        self.levels = []  # from the codes up: pattern and mask of the bits that all below share
        while True:
            self.levels.append((ones, ones | zeros))
            if len(ones) <= FANOUT:
                break
            groups = np.arange(0, len(ones), FANOUT)
            ones, zeros = np.bitwise_and.reduceat(ones, groups), np.bitwise_and.reduceat(zeros, groups)

    def near(self, code: np.uint64, distance: int) -> np.ndarray:
        """Positions of the codes within ``distance`` bits."""
        pattern, mask = self.levels[-1]
        at, known = np.arange(len(pattern)), np.zeros(len(pattern), np.uint64)
        differ = np.zeros(len(pattern), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            pattern, mask = self.levels[level]
            # Only bits that the upper nodes left open are compared here.
            differ = differ + np.bitwise_count((code ^ pattern[at]) & mask[at] & ~known)
            at, differ = at[keep := differ <= distance], differ[keep]
            if level:
                known = np.repeat(mask[at], FANOUT)
                differ = np.repeat(differ, FANOUT)
                at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                real = at < len(self.levels[level - 1][0])
                at, known, differ = at[real], known[real], differ[real]
        return at


def link_run(codes: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect whatever is within ``distance`` bits, one for each code they attach."""
    n = len(codes)
    if n <= SMALL:
        near = np.bitwise_count(codes[:, None] ^ codes) <= distance
        if near.sum() == n:
            return []
    links, waiting = [], np.ones(n, bool)
    places = np.arange(n)
    tree = GrayTree(codes) if n > SMALL else None
    for seed in range(n):
        frontier = [seed] if waiting[seed] else []
        waiting[seed] = False
        while frontier:
            code = frontier.pop()
            if tree is None:
                found = np.flatnonzero(near[code] & waiting)
            else:
                if waiting.sum() * 2 < len(places):  # most codes are attached: go on with the others alone
                    places = np.flatnonzero(waiting)
                    tree = GrayTree(codes[places]) if len(places) else None
                    if tree is None:
                        return links
                found = places[tree.near(codes[code], distance)]
                found = found[waiting[found]]
            waiting[found] = False
            links.extend((code, other) for other in found.tolist())
            frontier.extend(found.tolist())
    return links


def _blocks(distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of ``distance + 1`` blocks that cover all bits."""
    edges = [BITS * i // (distance + 1) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def fingerprint_links(codes: DataFrame, distance: int) -> DataFrame:
    """(src, dst) links of ids; ``codes`` has one (fingerprint, id) row per distinct fingerprint."""
    blocks = _blocks(distance)
    narrow = min(width for _, width in blocks)
    lead = min(narrow, max(1, math.ceil(math.log2(max(2, codes.count() / TILE)))))
    turned = [
        F.struct(F.lit(k).alias("block"), F.shiftleft("fingerprint", a).bitwiseOR(F.shiftrightunsigned("fingerprint", BITS - a) if a else F.lit(0)).alias("code"))
        for k, (a, _) in enumerate(blocks)
    ]
    listed = codes.select("id", F.explode(F.array(*turned)).alias("t")).select(
        "id", "t.block", "t.code", F.shiftrightunsigned("t.code", BITS - lead).alias("lead")
    )
    # A group beyond one tile is cut into parts, and every two parts meet in a tile of their own.
    parts = listed.groupBy("block", "lead").agg(F.ceil(F.count(F.lit(1)) / (2 * TILE)).cast("int").alias("parts"))
    parts = stored(parts, "fingerprint-groups")
    part = F.pmod(F.xxhash64("code"), F.col("parts")).cast("int")
    tiles = (
        listed.join(F.broadcast(parts), ["block", "lead"])  # at most 2 ** narrow rows for each block
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("id", "block", "lead", "code", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
    )
    widths = [width for _, width in blocks]

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        codes = rows["code"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(gray_rank(codes))
        codes, ids = codes[order], rows["id"].to_numpy(np.int64)[order]
        leading = codes >> np.uint64(BITS - widths[int(rows["block"].iloc[0])])
        starts = np.flatnonzero(np.concatenate([[True], leading[1:] != leading[:-1]]))
        found = []
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(codes)]):
            if b - a > 1:
                found.extend((a + i, a + j) for i, j in link_run(codes[a:b], distance))
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pd.DataFrame({"src": ids[pairs[:, 0]], "dst": ids[pairs[:, 1]]})

    return tiles.groupBy("block", "lead", "a", "b").applyInPandas(link, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (signed long), component_id.

    Fingerprints that differ in at most ``distance`` bits link, and
    ``component_id`` is the smallest ``doc_id`` that links reach.  Null and
    empty texts have fingerprint 0 and link like any other.  A row without an id
    joins the group of rows with its own fingerprint; where none has an id, the
    component is null.
    """
    rows = stored(with_fingerprint(docs, shingle).select(F.col("doc_id").cast("long").alias("doc_id"), "fingerprint"), "fingerprints")
    codes = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    links = stored(fingerprint_links(codes.where("id IS NOT NULL"), distance), "fingerprint-links")
    groups = connected_components(links)
    found = codes.join(groups, codes["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return rows.join(stored(found, "fingerprint-components"), "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one row of each group, that of the smallest id; ids must be unique."""
    gone = near_duplicates(docs, shingle, distance).where("doc_id != component_id").select("doc_id")
    return docs.join(stored(gone, "near-copies"), "doc_id", "left_anti").select(*(f"`{c}`" for c in docs.columns))
