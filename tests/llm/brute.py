"""Plain single-machine versions of the corpus operators, to compare results with."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import xxhash

WHITE = " \t\n\x0b\x0c\r"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def deduplicated_lines(docs: list[tuple[int, str | None]], documents: int = 5, length: int = 40) -> dict[int, tuple]:
    """doc_id -> (lines, dropped lines, text left); ids are unique."""
    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[line.strip(WHITE).translate(UPPER)].add(doc_id)
    out = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            key = line.strip(WHITE).translate(UPPER)
            if len(key) < length or len(holders[key]) < documents or max(holders[key]) == doc_id:
                kept.append(line)
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def equal_texts(docs: list[tuple[int, str | None]]) -> dict[int, tuple]:
    """doc_id -> (id that stays, group size, hash of the normalised text)."""
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[(text or "").translate(UPPER)].append(doc_id)
    return {i: (max(ids), len(ids), sha256(text)) for text, ids in groups.items() for i in ids}


def simhash(text: str | None, shingle: int = 4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def linked(codes: dict[int, int], distance: int) -> dict[int, int]:
    """doc_id -> smallest id reachable over fingerprints within ``distance`` bits."""
    parent = {i: i for i in codes}

    def find(i):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    ids = sorted(codes)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if (codes[a] ^ codes[b]).bit_count() <= distance:
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {i: find(i) for i in ids}


def targets(sizes: Counter, weights=(1, 2, 3), most: float = 3) -> dict:
    """Source -> words it should give: shares by weight, with what passes the limit dealt out again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        free = [s for s in names if s not in full]
        share = {s: rest * weight[s] / sum(weight[t] for t in free) for s in free}
        over = {s for s in free if share[s] > most * sizes[s]}
        if not over:
            return share | {s: most * sizes[s] for s in full}
        full |= over


def tilted_rates(documents, targets, cap=3):
    """By (source, size), ``exp(multiplier * size)`` up to ``cap``, with each source's multiplier found by halving."""
    sizes = defaultdict(list)
    for source, size in documents:
        sizes[source].append(size)
    rates = {}
    for source, each in sizes.items():

        def rate(size, at):
            return min(cap, math.exp(min(at * size, 9)))

        low, high = -60.0, 9.0
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if sum(s * rate(s, middle) for s in each) < targets[source] else (low, middle)
        rates |= {(source, s): rate(s, high) for s in each}
    return rates
