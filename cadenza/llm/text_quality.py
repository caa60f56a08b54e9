"""Text quality by compression: which of two dictionaries packs a text smaller.

One zstandard dictionary is built from good labelled texts and one from bad
ones.  A text is cut into blocks of equal size, each block is compressed with
both, and the difference of the two sizes over their sum says which class it
resembles.  Blocks keep the dictionaries relevant to the end of a long text,
where a single stream would soon draw on the text itself.  A logistic curve
fitted on labelled texts that built no dictionary turns the measurements into
a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.tables import TooFewLabels

BLOCK_BYTES = 512
DICTIONARY_BYTES = 112 * 1024
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the calibration curve; a few hundred kB."""

    bad: bytes
    good: bytes
    weights: np.ndarray
    centre: np.ndarray
    scale: np.ndarray


def _blocks(data: bytes) -> list[bytes]:
    return [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)] or [b""]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(dictionary)
    shared.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=shared, level=LEVEL, write_content_size=False, write_dict_id=False)


class _Measure:
    """Sizes under both dictionaries, as the features of the calibration."""

    def __init__(self, bad: bytes, good: bytes):
        self.bad, self.good = _compressor(bad), _compressor(good)

    def __call__(self, text: str | None) -> tuple[float, ...]:
        data = (text or "").encode("utf-8", "replace")
        sizes = np.array([(len(self.bad.compress(b)), len(self.good.compress(b)), len(b)) for b in _blocks(data)], float)
        bad, good, plain = sizes.sum(axis=0)
        gains = (sizes[:, 0] - sizes[:, 1]) / (sizes[:, 0] + sizes[:, 1])
        return (bad - good) / (bad + good), gains.min(), gains.max(), np.log((bad + good) / (2 * plain + 32))


def _curve(x: np.ndarray) -> np.ndarray:
    """Features, their squares and products, and a constant."""
    i, j = np.triu_indices(x.shape[1])
    return np.column_stack([np.ones(len(x)), x, x[:, i] * x[:, j]])


def _logistic_fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    penalty[0, 0] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_quality(rows: list[tuple[str, int]], good_share: float | None = None) -> QualityModel:
    """Dictionaries from two thirds of the labelled (text, 0/1) rows, the curve from the rest.

    ``good_share`` is the share of good texts in the corpus, for rows sampled in
    other proportions.  Both classes are needed.
    """
    classes = [[t.encode("utf-8", "replace") for t, y in rows if y == k] for k in (0, 1)]
    if min(map(len, classes)) < 3:
        raise TooFewLabels("fitting needs at least 3 labelled texts of each class")
    dictionaries = []
    for texts in classes:
        pieces = [b for i, t in enumerate(texts) if i % 3 for b in _blocks(t)]
        try:
            dictionaries.append(zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes())
        except zstandard.ZstdError:  # too little text for a trained dictionary: the text itself serves as one
            dictionaries.append(b"\n".join(pieces)[-DICTIONARY_BYTES:].rjust(8))
    measure = _Measure(*dictionaries)
    y = np.array([k for k in (0, 1) for _ in classes[k][::3]], float)
    x = np.array([measure(t.decode("utf-8")) for texts in classes for t in texts[::3]])
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    weights = _logistic_fit(_curve((x - centre) / scale), y)
    if good_share is not None:
        share = min(max(good_share, 1e-3), 1 - 1e-3)
        weights[0] += np.log(share / (1 - share)) - np.log(y.mean() / (1 - y.mean()))
    return QualityModel(*dictionaries, weights, centre, scale)


def score_quality(docs: DataFrame, model: QualityModel | float, text: str = "text", into: str = "quality_score") -> DataFrame:
    """``docs`` with the probability, 0 to 1, that each whole text is good.

    A null text counts as empty; an empty text is scored like any other.
    An existing column named ``into`` is replaced.  A number as ``model`` is every
    text's score, for corpora without labels to fit on.
    """
    if isinstance(model, float):
        return docs.withColumn(into, F.lit(model))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m = shared.value
        measure = _Measure(m.bad, m.good)
        for texts in batches:
            x = np.array([measure(t) for t in texts]).reshape(-1, 4)
            z = _curve((x - m.centre) / m.scale) @ m.weights
            yield pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return docs.withColumn(into, score(F.col(text)))
