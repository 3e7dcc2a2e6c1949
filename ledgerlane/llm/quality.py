"""Score the quality of texts with a factorisation machine.

Features are hashed words and statistics of a text's structure.  Besides a weight,
each feature has a short vector, and two features interact by the product of their
vectors; the sum over all pairs takes linear time, as half of the squared sum less
the sum of squares.  The machine learns from a bounded sample of labelled rows and
scores whole texts in Arrow batches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlane.llm.words import word_hashes

BUCKETS = 1 << 12
_KIND = np.zeros(256, np.int64)
for _code in range(256):
    _c = chr(_code)
    _KIND[_code] = (
        0 if _code >= 128 or _c.islower() else 1 if _c.isupper() else 2 if _c.isdigit() else 3 if _c == " " else 4 if _c == "\n"
        else 5 if _c in ".,;:?'\"-()" else 6 if _c in "!" else 7
    )
KINDS = 8
STATISTICS = KINDS + 6


def features(text: str | None, length: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text; `length` is its recorded length, if known."""
    words = word_hashes(text)
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    kinds = np.bincount(_KIND[data], minlength=KINDS) / max(len(data), 1)
    distinct, counts = np.unique(words, return_counts=True)
    n = max(len(words), 1)
    repeats = float((words[1:] == words[:-1]).sum()) / n
    size = float(length) if length is not None and length == length else len(data)
    statistics = np.concatenate(
        [kinds * 2, [len(distinct) / n, counts.max(initial=0) / n, repeats, np.log1p(len(words)) / 10, np.log1p(max(size, 0.0)) / 15, min(len(data) / n, 40) / 20]]
    )
    buckets, place = np.unique(distinct & np.uint64(BUCKETS - 1), return_inverse=True)
    values = np.log1p(np.bincount(place, counts, len(buckets))) if len(buckets) else np.empty(0)
    values /= max(float(np.sqrt((values**2).sum())), 1e-9)
    return np.concatenate([np.arange(STATISTICS), buckets.astype(np.int64) + STATISTICS]), np.concatenate([statistics, values])


class FactorisationMachine:
    def __init__(self, base: float, weights: np.ndarray, vectors: np.ndarray):
        self.base, self.weights, self.vectors = base, weights, vectors

    def probability(self, numbers: np.ndarray, values: np.ndarray) -> float:
        v = self.vectors[numbers] * values[:, None]
        pairs = 0.5 * float((v.sum(0) ** 2 - (v**2).sum(0)).sum())
        z = self.base + float(self.weights[numbers] @ values) + pairs
        return float(1 / (1 + np.exp(-np.clip(z, -35, 35))))

    def score(self, text: Column, length: Column) -> Column:
        """Probability from 0 to 1 that a text is good; null and empty texts are scored too."""

        @F.pandas_udf("double")
        def probability(texts: pd.Series, lengths: pd.Series) -> pd.Series:
            return pd.Series([self.probability(*features(t, n)) for t, n in zip(texts, lengths, strict=True)], dtype=float)

        return probability(text, length.cast("double"))


def fit_quality(
    labelled: DataFrame, text: str, length: str, label: str, *, sample: int = 8_000, rank: int = 6, epochs: int = 12, seed: int = 5
) -> FactorisationMachine:
    """Learn from at most `sample` labelled rows, drawn by a hash of their texts.

    Rows without a label of 0 or 1 are left out.  Without any row every text scores about 0.5.
    """
    usable = labelled.where(F.col(label).isin(0, 1))
    total = usable.count()
    draw = F.pmod(F.xxhash64(F.lit(seed), text), F.lit(1 << 30))
    drawn = usable.where(draw < min(1.0, 1.2 * sample / max(total, 1)) * (1 << 30))

    @F.pandas_udf("numbers array<int>, amounts array<float>")
    def described(texts: pd.Series, lengths: pd.Series) -> pd.DataFrame:
        found = [features(t, n) for t, n in zip(texts, lengths, strict=True)]
        return pd.DataFrame({"numbers": [x[0].astype(np.int32) for x in found], "amounts": [x[1].astype(np.float32) for x in found]})

    rows = drawn.select(described(F.col(text), F.col(length).cast("double")).alias("f"), F.col(label).alias("y")).limit(sample).collect()
    size = BUCKETS + STATISTICS
    x = np.zeros((len(rows), size), np.float32)
    for i, row in enumerate(rows):
        x[i, row.f.numbers] = row.f.amounts
    return _fit(x, np.array([r.y for r in rows], np.float32), rank, epochs, seed)


def _fit(x: np.ndarray, y: np.ndarray, rank: int, epochs: int, seed: int) -> FactorisationMachine:
    """Logistic loss, small batches, step sizes by Adam."""
    rng = np.random.default_rng(seed)
    order = np.lexsort((x @ rng.random(x.shape[1], np.float32), y))  # the same rows give the same machine
    x, y = x[order], y[order]
    parameters = [np.zeros(1, np.float32), np.zeros(x.shape[1], np.float32), rng.normal(0, 0.05, (x.shape[1], rank)).astype(np.float32)]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in parameters]
    step = 0
    for _ in range(epochs):
        mixed = rng.permutation(len(x))
        for at in range(0, len(x), 128):
            rows = mixed[at : at + 128]
            b, t = x[rows], y[rows]
            base, w, v = parameters
            summed = b @ v
            z = base + b @ w + 0.5 * (summed**2 - (b**2) @ (v**2)).sum(1)
            error = (1 / (1 + np.exp(-np.clip(z, -35, 35))) - t) / len(t)
            slopes = [
                error.sum(keepdims=True),
                b.T @ error + 1e-5 * w,
                b.T @ (error[:, None] * summed) - v * ((b**2).T @ error)[:, None] + 1e-4 * v,
            ]
            step += 1
            for p, m, g in zip(parameters, moments, slopes, strict=True):
                m[0] = 0.9 * m[0] + 0.1 * g
                m[1] = 0.999 * m[1] + 0.001 * g**2
                p -= 0.01 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
    return FactorisationMachine(float(parameters[0][0]), parameters[1], parameters[2])
