"""Web archives: WARC files written and read in parallel, and an index merged from their runs.

Tasks write records as gzip members of their own, so any record can be read by
file and offset.  A page whose payload an earlier page already has becomes a
revisit record without payload.  Reading a file gives its captures as a run
sorted by URL key and time.  Range partitioning brings the matching stretches of
all runs together, and each partition merges its stretches with a loser tree:
the result is one capture history in global order.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.files import filesystem
from cadenza.session import fresh_dir, stored

#: Compressed bytes after which a task begins a new file.
FILE_BYTES = 256 << 20
READ_BYTES = 1 << 20
#: Captures that one task merges, on average, at most.
RANGE_CAPTURES = 50_000
LEVEL = 4
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = (
    "url_key string, captured string, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, file string, offset long, length long"
)
_CAPTURE_COLUMNS = [c.split()[0] for c in CAPTURE.split(", ")]


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that a site's pages sort together: ``com,example)/path``."""
    try:
        parts = urlsplit(url or "")
        host = re.sub(r"^www\d*\.", "", parts.hostname or "")
    except ValueError:
        return (url or "").lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}".lower()


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int, url: str | None, captured: str, payload: bytes, refers_to: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:x-page:{page_id}>",
        f"WARC-Date: {captured}",
        f"WARC-Target-URI: {re.sub(r'\s', lambda m: f'%{ord(m[0]):02X}', url or '')}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines[2:2] = [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:x-page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Write a record for every row of (page_id, url, captured, payload); returns the files as (file).

    ``payload`` is text, written in UTF-8, null as empty; ``captured`` is a
    timestamp, taken as UTC.  Of equal payloads of at least ``min_bytes`` bytes
    the smallest ``page_id`` becomes the response and the others revisit it;
    smaller ones are all responses.  Page ids must be unique and not null.
    Files that a lost task leaves behind are not in the result.
    """
    folder = fresh_dir(pages.sparkSession, "archive")
    payload = F.coalesce("payload", F.lit(""))
    keyed = pages.select("page_id", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("bytes"))
    keyed = stored(keyed.where(F.col("bytes") >= min_bytes), "payload-digests")
    first = keyed.groupBy("digest", "bytes").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = keyed.join(stored(first, "equal-payloads"), ["digest", "bytes"]).where("page_id != refers_to").select("page_id", "refers_to")
    time = F.date_format(F.coalesce("captured", F.lit(0).cast("timestamp")), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rows = pages.join(stored(revisits, "revisits"), "page_id", "left").select(
        F.col("page_id").cast("long"), "url", time.alias("captured"), payload.alias("payload"), "refers_to"
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = filesystem(folder)
        store.create_dir(path, recursive=True)
        names, out = [], None
        for batch in batches:
            for page_id, url, captured, text, refers_to in zip(*(batch[c] for c in batch.columns)):
                if out is None or out.tell() > FILE_BYTES:
                    if out is not None:
                        out.close()
                    names.append(f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.warc.gz")
                    out = store.open_output_stream(f"{path}/{names[-1]}", compression=None)
                packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
                refers = None if pd.isna(refers_to) else int(refers_to)
                out.write(packer.compress(_record(page_id, url, captured, text.encode(), refers)) + packer.flush())
        if out is not None:
            out.close()
        yield pd.DataFrame({"file": [f"{folder}/{n}" for n in names]}, dtype=object)

    return stored(rows.mapInPandas(write, "file string"), "archive-files")


def read_records(file: str) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """(offset, length, headers, block) of every record of a file, one in memory at a time."""
    store, path = filesystem(file)
    with store.open_input_stream(path, compression=None) as source:
        offset, data = 0, source.read(READ_BYTES)
        while data:
            unpacker, parts, length = zlib.decompressobj(31), [], 0
            while not unpacker.eof:
                if not data:
                    raise ValueError(f"{file}: the record at {offset} is cut off")
                parts.append(unpacker.decompress(data))
                length += len(data) - len(unpacker.unused_data)
                data = unpacker.unused_data if unpacker.eof else source.read(READ_BYTES)
            head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in head.decode().split("\r\n")[1:])
            yield offset, length, headers, rest[: int(headers["Content-Length"])]
            offset += length
            data = data or source.read(READ_BYTES)


def _capture(file: str, offset: int, length: int, headers: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, stated = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(re.search(rb"(?i)\r\ncontent-length: (\d+)", http)[1])
    if kind == "response" and (len(payload) != size or payload_digest(payload) != stated):
        raise ValueError(f"{file}: the payload at {offset} differs from its header")
    number = lambda name: int(headers[name].strip("<>").rpartition(":")[2]) if name in headers else None
    url = headers["WARC-Target-URI"]
    captured = re.sub(r"\D", "", headers["WARC-Date"])
    return url_key(url), captured, number("WARC-Record-ID"), url, kind, number("WARC-Refers-To"), size, stated, file, offset, length


def read_archives(files: DataFrame) -> DataFrame:
    """The captures of all records in the archives named by (file), a sorted run for each file.

    Payloads are checked against their digests; a damaged record fails the job.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch["file"]:
                run = sorted(_capture(file, *record) for record in read_records(file))
                frame = pd.DataFrame(run, columns=_CAPTURE_COLUMNS)
                yield frame.astype({"refers_to": "Int64"}).assign(place=range(len(run)))

    spread = files.repartition(max(1, files.count()), "file")
    return spread.mapInPandas(read, f"{CAPTURE}, place long")


class LoserTree:
    """Merges sorted iterators; each step replays one path of lost matches."""

    def __init__(self, runs: list[Iterator]):
        self.runs = runs
        self.heads = [next(r, None) for r in runs]
        self.losers = [-1] * max(1, len(runs))
        for leaf in range(len(runs)):
            self._play(leaf, building=True)

    def _beats(self, a: int, b: int) -> bool:
        """Whether run ``a`` comes before run ``b``; exhausted runs come last."""
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and (x, a) < (y, b))

    def _play(self, winner: int, building: bool = False) -> None:
        node = (winner + len(self.runs)) // 2
        while node:
            loser = self.losers[node]
            if building and loser < 0:  # the other side has not played yet: wait for it here
                self.losers[node] = winner
                return
            if self._beats(loser, winner):
                self.losers[node], winner = winner, loser
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator:
        while self.runs and (head := self.heads[winner := self.losers[0]]) is not None:
            yield head
            self.heads[winner] = next(self.runs[winner], None)
            self._play(winner)


def merge_runs(captures: DataFrame) -> DataFrame:
    """All captures in global order of URL key, time and page id, merged from the runs of their files."""
    runs = stored(captures, "capture-runs")
    # A task holds its range in memory, so more captures make more ranges; few captures still use all cores.
    parts = max(int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-runs.count() // RANGE_CAPTURES))

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stretches: dict[str, list[pd.DataFrame]] = {}
        for batch in batches:
            for file, rows in batch.groupby("file", sort=False):
                stretches.setdefault(file, []).append(rows)
        if not stretches:
            return
        # A stretch may arrive in pieces; its places put them in the order of the run.
        whole = pd.concat([pd.concat(s).sort_values("place") for _, s in sorted(stretches.items())], ignore_index=True)
        keys = list(zip(whole["url_key"], whole["captured"], whole["page_id"], range(len(whole))))
        edges = [0, *(whole["file"] != whole["file"].shift(-1)).to_numpy().nonzero()[0] + 1]
        tree = LoserTree([iter(keys[a:b]) for a, b in zip(edges, edges[1:])])
        yield whole.iloc[[at for *_, at in tree]][_CAPTURE_COLUMNS]

    return runs.repartitionByRange(parts, "url_key", "captured", "page_id").mapInPandas(merge, CAPTURE)
