"""SentencePiece encoding and decoding in batches of words.

Pieces never reach from one word into the next, so a text is the sequence of its
words' pieces, and each task encodes a word once.  Words of equal length advance
together as rows of an array: hashes of all their substrings up to the longest
piece are looked up among the sorted hashes of the vocabulary, which gives every
place where a piece fits.  For unigram models a Viterbi pass follows: position
by position, the best score over all pieces that end there and the piece that
gave it are kept for all rows at once, and the back pointers spell the words.
Byte-pair models define their result by merges in order of score, which the best
path does not reproduce; there the best adjacent pair of every row is merged
until none is left.
"""

from __future__ import annotations

import gc
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.tables import with_fields

SPACE = "▁"
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
UNIGRAM, BYTE_PAIR = 1, 2
#: Longer words, such as encoded data, are merged one by one.
LONG = 64
#: Characters of the words in one array; its tables then fit a core's cache.
CHARACTERS = 1 << 14
#: Words a task remembers; beyond it starts anew.
REMEMBERED = 150_000
#: Texts that a task encodes and hands on at a time.
TEXTS = 256
#: Bits of a hash below those that lead to its place among the sorted keys.
START_BITS = np.uint64(42)
#: What an unknown character costs below the worst piece.
UNKNOWN_COST = 10.0


def _field(message: bytes, wanted: int) -> int | bytes | None:
    """The last value of a field of a protocol buffer message."""
    at, found = 0, None

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        kind = key & 7
        if kind == 0:
            value: int | bytes = number()
        else:
            size = number() if kind == 2 else {1: 8, 5: 4}[kind]
            value, at = message[at : at + size], at + size
        if key >> 3 == wanted:
            found = value
    return found


def _words(normal: str) -> list[str]:
    """The words of a normalised text, each with the spaces before it."""
    if normal[:1] != SPACE or SPACE * 2 in normal or normal == SPACE:
        return WORDS.findall(normal)
    return normal.replace(SPACE, f"\0{SPACE}").split("\0")[1:] if "\0" not in normal else WORDS.findall(normal)


class PieceModel:
    """Vocabulary and scores of a SentencePiece model, and its encoding and decoding."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        p = self.library
        trainer = _field(model, 2)  # the trainer's settings; their field 3 is the kind of model, unigram if absent
        self.kind = (_field(trainer, 3) if trainer else None) or UNIGRAM
        if self.kind not in (UNIGRAM, BYTE_PAIR):
            raise ValueError("only unigram and byte-pair models have scores to encode by")
        ids = range(p.get_piece_size())
        plain = [i for i in ids if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))]
        self.pieces = {p.id_to_piece(i): i for i in plain}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.pieces):
            raise ValueError("this model has pieces that span words")
        self.bytes = {int(p.id_to_piece(i)[3:5], 16): i for i in ids if p.is_byte(i)}
        self.unknown = p.unk_id()
        self.scores = np.array([p.get_score(i) for i in ids], np.float64)
        self.longest = max(map(len, self.pieces), default=1)
        words = list(self.pieces)
        keys = np.zeros(len(words), np.uint64)
        lengths = np.array([len(w) for w in words])
        for n in np.unique(lengths):
            same = np.flatnonzero(lengths == n)
            *_, whole = self._substrings(self._codes([words[i] for i in same]), n)
            keys[same] = whole[:, 0]
        order = np.argsort(keys)
        self.keys, self.key_ids = keys[order], np.array(list(self.pieces.values()), np.int32)[order]
        if len(np.unique(keys)) != len(keys):
            raise ValueError("two pieces share a hash")
        starts = self.keys >> START_BITS
        firsts, at, sharing = np.unique(starts, return_index=True, return_counts=True)
        self.first = np.full(1 << 22, -1, np.int32)  # where keys with a hash's leading bits begin, if any do
        self.first[firsts], self.sharing = at, int(sharing.max(initial=0))
        self.known: dict[str, bytes] = {}  # the ids of a word, as 32-bit integers

    @staticmethod
    def _codes(words: list[str]) -> np.ndarray:
        """Code points of words of equal length, one row a word."""
        return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), -1).astype(np.uint64)

    @staticmethod
    def _substrings(codes: np.ndarray, longest: int) -> Iterator[np.ndarray]:
        """Hashes of all substrings by row and start, for one character, two, and so on up to ``longest``."""
        out = np.full(codes.shape, 1 << 32, np.uint64)
        for n in range(longest):
            out = (out[:, : codes.shape[1] - n] ^ codes[:, n:]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
            yield out

    def _fits(self, codes: np.ndarray) -> np.ndarray:
        """Ids of the pieces by row, start and length, -1 where the substring is none."""
        rows, length = codes.shape
        longest = min(self.longest, length)
        fits = np.full((rows, length, longest + 1), -1, np.int32)
        for n, hashes in enumerate(self._substrings(codes, longest), 1):
            first = self.first[hashes >> START_BITS]
            row, start = np.nonzero(first >= 0)  # most substrings are no piece and end here
            first, hashes = first[row, start], hashes[row, start]
            for k in range(self.sharing):
                at = np.minimum(first + k, len(self.keys) - 1)
                found = self.keys[at] == hashes
                fits[row[found], start[found], n] = self.key_ids[at[found]]
        return fits

    def _viterbi(self, fits: np.ndarray) -> np.ndarray:
        """Length of the piece that starts at each place of the best path, 0 where none does."""
        rows, length, _ = fits.shape
        unknown = self.scores[list(self.pieces.values())].min() - UNKNOWN_COST
        best = np.full((rows, length + 1), -np.inf)
        best[:, 0] = 0
        back = np.zeros((rows, length + 1), np.int64)
        for end in range(1, length + 1):
            sizes = np.arange(min(fits.shape[2] - 1, end), 0, -1)  # of equal scores the longest piece wins
            ids = fits[:, end - sizes, sizes]
            gain = np.where(ids >= 0, self.scores[ids], -np.inf)
            gain[:, -1] = np.where(ids[:, -1] >= 0, gain[:, -1], unknown)
            total = best[:, end - sizes] + gain
            pick = total.argmax(axis=1)
            best[:, end], back[:, end] = total[np.arange(rows), pick], sizes[pick]
        out, end, row = np.zeros((rows, length), np.int64), np.full(rows, length), np.arange(rows)
        while len(row):
            size = back[row, end]
            end = end - size
            out[row, end] = size
            row, end = row[end > 0], end[end > 0]
        return out

    def _merge(self, fits: np.ndarray) -> np.ndarray:
        """The same for merges: in each row, again and again, the adjacent pair that makes the best piece."""
        rows, length, widest = fits.shape
        scores = np.append(self.scores, -np.inf)  # the last is that of id -1
        # One more place, before the first part and after the last, too wide to join with any.
        sizes, before = np.ones((rows, length + 1), np.int64), np.tile(np.arange(-1, length), (rows, 1))
        sizes[:, length] = widest
        gain = np.full((rows, length + 1), -np.inf)  # by part, what joining it with the next one scores
        if widest > 2:
            gain[:, :length] = scores[fits[:, :, 2]]
        left = np.arange(rows)
        while True:
            pick = gain[left].argmax(axis=1)
            some = gain[left, pick] > -np.inf
            left, pick = left[some], pick[some]
            if not len(left):
                return sizes[:, :length]
            second = pick + sizes[left, pick]
            after = second + sizes[left, second]
            sizes[left, pick], sizes[left, second] = after - pick, 0
            gain[left, second], before[left, after] = -np.inf, pick
            for part, following in ((pick, after), (before[left, pick], pick)):
                joined = sizes[left, part] + sizes[left, following]
                ids = np.where(joined < widest, fits[left, np.minimum(part, length - 1), np.minimum(joined, widest - 1)], -1)
                gain[left, part] = scores[ids]

    def _merge_long(self, word: str) -> list[str]:
        """The parts of one long word by the same merges, with a queue of pairs."""
        parts: list[str] = list(word)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (piece := parts[i] + parts[after[i]]) in self.pieces:
                heapq.heappush(queue, (-self.scores[self.pieces[piece]], i, piece))

        for i in range(len(parts)):
            offer(i)
        while queue:
            _, i, piece = heapq.heappop(queue)
            if parts[i] and after[i] < len(parts) and parts[i] + parts[after[i]] == piece:
                j = after[i]
                parts[i], parts[j], after[i] = piece, "", after[j]
                if after[i] < len(parts):
                    before[after[i]] = i
                offer(i)
                offer(before[i])
        return [p for p in parts if p]

    def _ids(self, parts: Iterable[str]) -> bytes:
        out: list[int] = []
        for part in parts:
            if part in self.pieces:
                out.append(self.pieces[part])
            elif self.bytes:
                out.extend(self.bytes[b] for b in part.encode("utf-8", "replace"))
            else:
                out.append(self.unknown)
        return np.array(out, np.int32).tobytes()

    def learn(self, words: Iterable[str]) -> None:
        """Encode words not yet known, those of equal length together."""
        by_length: dict[int, list[str]] = {}
        for word in words:
            if self.kind == BYTE_PAIR and len(word) > LONG:
                self.known[word] = self._ids(self._merge_long(word))
            else:
                by_length.setdefault(len(word), []).append(word)
        for length, same in by_length.items():
            step = max(1, CHARACTERS // length)
            for a in range(0, len(same), step):
                part = same[a : a + step]
                fits = self._fits(self._codes(part))
                sizes = self._merge(fits) if self.kind == BYTE_PAIR else self._viterbi(fits)
                row, start = np.nonzero(sizes)
                size = sizes[row, start]
                ids = fits[row, start, np.minimum(size, fits.shape[2] - 1)]
                odd = set(row[ids < 0].tolist())  # rows with characters that are no piece
                ends = np.cumsum(np.bincount(row, minlength=len(part))).tolist()
                ids, begin = ids.tobytes(), 0
                for i, (word, end) in enumerate(zip(part, ends)):
                    if i in odd:
                        at = zip(start[begin:end].tolist(), size[begin:end].tolist())
                        self.known[word] = self._ids(word[a : a + n] for a, n in at)
                    else:
                        self.known[word] = ids[4 * begin : 4 * end]
                    begin = end

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        split = [_words(t) for t in self.library.normalize(texts)]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn(set(chain.from_iterable(split)).difference(self.known))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: Iterable[np.ndarray]) -> list[str]:
        """The texts that ids stand for."""
        if not hasattr(self, "spelled"):
            p = self.library
            self.spelled = [p.id_to_piece(i).replace(SPACE, " ").encode() for i in range(p.get_piece_size())]
            for byte, i in self.bytes.items():
                self.spelled[i] = bytes([byte])
            for i in range(p.get_piece_size()):
                if p.is_control(i):
                    self.spelled[i] = b""
            self.spelled[self.unknown] = " ⁇ ".encode()
        out = [b"".join(map(self.spelled.__getitem__, row.tolist())).decode("utf-8", "replace") for row in ids]
        return [t[1:] if t[:1] == " " else t for t in out]  # the space that normalising puts in front


@lru_cache(maxsize=1)
def _shared_model(model: bytes) -> PieceModel:
    """One model for all tasks of a worker process."""
    return PieceModel(model)


def _model_bytes(model_file: str | None) -> bytes:
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_pieces(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``docs`` with ``piece_ids`` of each whole text, those that the SentencePiece library gives, and ``restored``.

    ``restored`` tells whether decoding the ids gives the text again, which only
    fails where the text itself holds the vocabulary's space mark or the model
    normalises characters.  ``model_file`` is a path on the driver and defaults to
    ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.  A null text counts as
    empty and has no ids.  Columns of the two names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(_model_bytes(model_file))

    @F.arrow_udf("piece_ids array<int>, restored boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = _shared_model(model.value)
        for texts in batches:
            for a in range(0, len(texts), TEXTS):  # each part leaves before the next is encoded
                part = [text or "" for text in texts[a : a + TEXTS].to_pylist()]
                gc.disable()  # words and ids hold no cycles, and there are millions of them
                ids = m.encode(part)
                restored = [m.decode([row])[0] == text for text, row in zip(part, ids)]
                gc.enable()
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array(restored)], ["piece_ids", "restored"]
                )
            del texts  # before the next batch arrives
            pa.default_memory_pool().release_unused()
        m.known.clear()  # idle workers would keep that memory from other jobs

    return with_fields(docs, encode(F.col("text")), ["piece_ids", "restored"])


def decode_pieces(encoded: DataFrame, model_file: str | None = None, ids: str = "piece_ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its piece ids stand for; null ids give an empty text."""
    model = encoded.sparkSession.sparkContext.broadcast(_model_bytes(model_file))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m = _shared_model(model.value)
        for rows in batches:
            yield pd.Series([m.decode([np.zeros(0, int) if r is None else r])[0] for r in rows], dtype=object)

    return encoded.withColumn(into, decode(F.col(ids)))
