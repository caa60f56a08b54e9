"""Dropping lines that repeat across documents, by probing a compact index.

A line's key is the line stripped of white space at both ends with A-Z in
lower case; only its 128-bit hash travels.  The hashes found in enough
documents are split into shards by value.  Each shard becomes a minimal
perfect hash over its hashes with flat arrays beside it: a 64-bit fingerprint,
the number of documents and the document that keeps the line.  A task maps the
shard files where they lie in the shared folder and looks up the lines of its
own documents, so lines are never joined to documents, and memory holds only the
pages in use.  Files in a store cannot be mapped; each executor fetches those
from the store once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.files import local_path, write_whole
from cadenza.llm.tables import with_fields
from cadenza.session import fresh_dir, stored

WHITE = " \t\n\x0b\x0c\r"
#: Hashes a shard holds on average; about 11 MB of arrays.
SHARD_KEYS = 1 << 19
#: Bits for each key still to be placed, on every level of the perfect hash.
SLACK = 2
#: Stands for a line whose documents all lack an id: every one of them keeps it.
NO_KEEPER = np.iinfo(np.int64).min


def line_key(line: str) -> str:
    """The line as it is compared: white space stripped at both ends, A-Z in lower case."""
    line = line.strip(WHITE)
    return line.lower() if line.isascii() else line.encode().lower().decode()


def hash_keys(keys: list[str]) -> np.ndarray:
    """Two 64-bit halves per key: the first finds the slot, the second is the fingerprint."""
    return np.frombuffer(b"".join(xxhash.xxh3_128_digest(k.encode()) for k in keys), "<u8").reshape(-1, 2)


def _mixed(hashes: np.ndarray, level: int) -> np.ndarray:
    """Another 64-bit hash for every level, of both halves, so that no two keys meet on all levels."""
    x = hashes[:, 0] + hashes[:, 1] * np.uint64(2 * level + 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """A minimal perfect hash of distinct 128-bit hashes, about 6 bits a key.

    On each level every key claims a bit; keys alone on their bit stay there and
    the others move on.  A key's slot is the number of set bits before its own.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray, before: np.ndarray):
        self.sizes, self.words, self.before = sizes, words, before

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(hashes):
            size = -(-SLACK * len(hashes) // 64) * 64
            at = (_mixed(hashes, len(sizes)) % np.uint64(size)).astype(np.int64)
            claims = np.bincount(at, minlength=size)
            sizes.append(size)
            levels.append(np.packbits(claims == 1, bitorder="little").view("<u8"))
            hashes = hashes[claims[at] != 1]
        words = np.concatenate([*levels, np.zeros(0, "<u8")])
        ones = np.bitwise_count(words).astype(np.int64)
        return cls(np.array(sizes, np.int64), words, np.cumsum(ones) - ones)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's slot, or -1; a hash that was never indexed may get any slot."""
        out, left, base = np.full(len(hashes), -1, np.int64), np.arange(len(hashes)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = base + (_mixed(hashes[left], level) % np.uint64(size)).astype(np.int64)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            lower = word[hit] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            out[left[hit]] = self.before[at[hit] >> 6] + np.bitwise_count(lower)
            left, base = left[~hit], base + size
        return out


class LineShard:
    """One shard: the perfect hash and, by slot, fingerprints, document counts and keepers."""

    def __init__(self, arrays: list[np.ndarray]):
        self.hash = PerfectHash(*arrays[:3])
        self.fingerprints, self.documents, self.keepers = arrays[3:]

    @staticmethod
    def arrays(hashes: np.ndarray, columns: list[np.ndarray]) -> list[np.ndarray]:
        found = PerfectHash.build(hashes)
        order = np.argsort(found.slots(hashes))
        return [found.sizes, found.words, found.before, *(c[order] for c in columns)]

    @classmethod
    def open(cls, path: str) -> LineShard:
        """The arrays, mapped from the file."""
        arrays = []
        with open(path, "rb") as f:
            while f.tell() < os.path.getsize(path):
                np.lib.format.read_magic(f)
                shape, _, dtype = np.lib.format.read_array_header_1_0(f)
                count = shape[0]
                arrays.append(np.memmap(path, dtype, "r", f.tell(), (count,)) if count else np.zeros(0, dtype))
                f.seek(count * dtype.itemsize, os.SEEK_CUR)
        return cls(arrays)

    def keeper(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For (n, 2) hashes: whether each is indexed, and the document that keeps it."""
        slots = self.hash.slots(hashes)
        known = slots >= 0
        known[known] = self.fingerprints[slots[known]] == hashes[known, 1]
        keepers = np.full(len(hashes), NO_KEEPER)
        keepers[known] = self.keepers[slots[known]]
        return known, keepers


def _long_keys(text: str | None, least: int) -> list[tuple[int, str]]:
    """(line number, key) of the lines whose key has at least ``least`` code points."""
    if not text or len(text) < least:
        return []
    return [(i, k) for i, line in enumerate(text.split("\n")) if len(line) >= least and len(k := line_key(line)) >= least]


def _document_hashes(least: int):
    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, keys = [], []
            for row, text in enumerate(batch["text"]):
                own = {k for _, k in _long_keys(text, least)}
                keys.extend(own)
                ids.extend([row] * len(own))
            both = hash_keys(keys).view(np.int64)
            yield pd.DataFrame({"slot_hash": both[:, 0], "fingerprint": both[:, 1], "doc_id": batch["doc_id"].iloc[ids].array})

    return hashes


def line_index(docs: DataFrame, min_documents: int = 5, min_length: int = 40) -> list[str]:
    """Write the index of lines that at least ``min_documents`` rows of ``docs`` hold; returns its shard files.

    File ``i`` of ``n`` has the hashes whose first half is ``i`` modulo ``n``.
    """
    spark = docs.sparkSession
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        _document_hashes(min_length), "slot_hash long, fingerprint long, doc_id long"
    )
    repeated = (
        lines.groupBy("slot_hash", "fingerprint")
        .agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .fillna(int(NO_KEEPER), ["keeper"])
    )
    repeated = stored(repeated, "repeated-lines")
    shards = max(1, -(-repeated.count() // SHARD_KEYS))
    folder = fresh_dir(spark, "line-index")

    def write_shard(rows: pd.DataFrame) -> pd.DataFrame:
        shard = int(rows["shard"].iloc[0])
        hashes = rows[["slot_hash", "fingerprint"]].to_numpy(np.int64).view(np.uint64)
        columns = [rows[c].to_numpy(np.int64) for c in ("documents", "keeper")]
        arrays = LineShard.arrays(hashes, [hashes[:, 1], *columns])

        def fill(out) -> None:
            for a in arrays:
                np.lib.format.write_array(out, np.ascontiguousarray(a), version=(1, 0))

        return pd.DataFrame({"shard": [shard], "file": [write_whole(folder, f"{os.path.basename(folder)}-{shard}", fill)]})

    by_shard = repeated.withColumn("shard", F.pmod(F.shiftrightunsigned("slot_hash", 1), F.lit(shards)).cast("int"))
    written = {r.shard: r.file for r in by_shard.groupBy("shard").applyInPandas(write_shard, "shard int, file string").collect()}
    return [written.get(i, "") for i in range(shards)]


def drop_repeated_lines(docs: DataFrame, min_documents: int = 5, min_length: int = 40) -> DataFrame:
    """``docs`` without lines that repeat across documents; adds ``n_lines`` and ``n_dropped``.

    Lines end at ``\\n``; a null or empty text is one empty line.  A line whose
    key has ``min_length`` code points or more and stands in ``min_documents``
    rows or more goes everywhere except in the rows with the largest ``doc_id``
    that hold it.  Rows without an id are never the largest unless all are; then
    all keep the line.  Other lines stay as they are, joined by ``\\n``; a text
    that loses every line becomes empty.  Every row counts as a document.
    Columns named ``n_lines`` or ``n_dropped`` are replaced, others pass through.
    """
    files = line_index(docs, min_documents, min_length)
    for file in filter(None, files):
        if local_path(file) is None:
            docs.sparkSession.sparkContext.addFile(file)

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def drop(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        shards = [LineShard.open(local_path(f) or SparkFiles.get(os.path.basename(f))) if f else None for f in files]
        for ids, texts in batches:
            keys = [(row, i, k) for row, text in enumerate(texts) for i, k in _long_keys(text, min_length)]
            hashes = hash_keys([k for _, _, k in keys])
            gone = np.zeros(len(keys), bool)
            own = ids.fillna(NO_KEEPER).to_numpy(np.int64)[[row for row, _, _ in keys]] if keys else np.zeros(0, np.int64)
            shard_of = (hashes[:, 0] >> np.uint64(1)) % np.uint64(len(shards))
            for n, shard in enumerate(shards):
                if shard is not None and len(at := np.flatnonzero(shard_of == n)):
                    known, keepers = shard.keeper(hashes[at])
                    gone[at] = known & (keepers != own[at])
            out = texts.tolist()
            dropped: dict[int, set[int]] = {}
            for j in np.flatnonzero(gone).tolist():
                dropped.setdefault(keys[j][0], set()).add(keys[j][1])
            for row, lines in dropped.items():
                out[row] = "\n".join(x for i, x in enumerate(out[row].split("\n")) if i not in lines)
            yield pd.DataFrame(
                {
                    "text": out,
                    "n_lines": [1 + (t or "").count("\n") for t in texts],
                    "n_dropped": [len(dropped.get(row, ())) for row in range(len(texts))],
                }
            )

    return with_fields(docs, drop(F.col("doc_id").cast("long"), F.col("text")), ["text", "n_lines", "n_dropped"])
