"""Byte-level byte-pair encoding and decoding by a file of token ranks.

Texts are split by a pattern, and each piece is merged by itself.  A segment tree
over the piece's byte positions holds the rank of the pair that starts at each; the
smallest value at its top is the leftmost pair of lowest rank, and a merge updates only
the merged part and its neighbours, each in logarithmic time.  Long pieces stay fast.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from ledgerlane.llm.kept import Kept

# The split pattern of the public byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = 1 << 62
FAN = 32
KEPT = 150_000
LONG = 64
BATCH_TOKENS = 1_000_000


def load_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token ranks from a file of base64 tokens and ranks; a vocabulary of fixed size."""
    if "://" in path:
        lines = [r.value for r in spark.read.text(path).collect()]
    else:
        with open(path, encoding="ascii") as f:
            lines = f.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    after, before = list(range(1, n + 2)), list(range(-1, n))
    rank = ranks.get
    # A leaf holds rank * n + position, so the smallest is the leftmost of the lowest rank.
    leaves = [NONE if (r := rank(piece[i : i + 2])) is None else r * n + i for i in range(n - 1)] + [NONE]
    levels = [leaves]
    while len(levels[-1]) > FAN:
        below = levels[-1]
        levels.append([min(below[k : k + FAN]) for k in range(0, len(below), FAN)])
    top, upward = levels[-1], list(zip(levels, levels[1:], strict=False))

    while (low := min(top)) != NONE:
        i = low % n
        gone = after[i]
        end = after[i] = after[gone]
        before[end] = i
        leaves[gone] = NONE
        leaves[i] = NONE if end == n or (r := rank(piece[i : after[end]])) is None else r * n + i
        if (left := before[i]) >= 0:
            leaves[left] = NONE if (r := rank(piece[left:end])) is None else r * n + left
        for at in (gone, i, left) if upward else ():
            for below, above in upward:
                at = max(at, 0) // FAN
                above[at] = min(below[at * FAN : at * FAN + FAN])
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class Codec:
    """Encodes texts and decodes ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.split = regex.compile(pattern).findall
        self.ranks = ranks
        self.pieces = Kept(self._piece, KEPT, LONG)
        self.tokens = {i: token for token, i in ranks.items()}

    def _piece(self, piece: str) -> bytes:
        return array("i", merge(piece.encode("utf-8", "replace"), self.ranks)).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, self.split(text or ""))), np.int32)

    def forget(self) -> None:
        """Give back the memory of what was kept."""
        self.pieces.forget()
        pa.default_memory_pool().release_unused()

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_codecs: dict[str, Codec] = {}


def _codec(shared: Broadcast, name: str) -> Codec:
    """The worker's own codec: pieces that it has merged serve all of its tasks."""
    if name not in _codecs:
        _codecs.clear()
        _codecs[name] = Codec(shared.value)
    return _codecs[name]


class Tokenizer:
    """Encodes and decodes columns; the vocabulary goes to the workers once."""

    def __init__(self, spark: SparkSession, path: str):
        self.shared, self.name = spark.sparkContext.broadcast(load_ranks(spark, path)), path

    def encode(self, rows: DataFrame, text: str, ids: str, decoded: str | None = None) -> DataFrame:
        """Add the token ids of a text as `ids`; a null or empty text has none.

        With `decoded`, also add the bytes that these ids stand for.  Columns of those names
        are replaced, all others stay.  Rows leave in parts of bounded size.
        """
        shared, name = self.shared, self.name
        kept = rows.select(*[c for c in rows.columns if c == text or c not in (ids, decoded)])
        source = kept.withColumnRenamed(text, "_text") if text in (ids, decoded) else kept.withColumn("_text", F.col(text))

        def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            codec = _codec(shared, name)
            try:
                for batch in batches:
                    start, found, size = 0, [], 0
                    for at, value in enumerate(batch.pop("_text"), 1):
                        found.append(codec.encode(value))
                        size += len(found[-1])
                        if size > BATCH_TOKENS or at == len(batch):
                            part = batch.iloc[start:at].assign(**{ids: found})
                            yield part.assign(**{decoded: [codec.decode(x) for x in found]}) if decoded else part
                            start, found, size = at, [], 0
            finally:
                # The worker lives on and serves other operators.
                codec.forget()

        schema = StructType([f for f in source.schema if f.name != "_text"]).add(ids, ArrayType(IntegerType()))
        return source.mapInPandas(encode, schema.add(decoded, BinaryType()) if decoded else schema)

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for; null for null."""
        shared, name = self.shared, self.name

        @F.pandas_udf("binary")
        def decode(batch: pd.Series) -> pd.Series:
            codec = _codec(shared, name)
            return pd.Series([None if x is None else codec.decode(x) for x in batch], dtype=object)

        return decode(ids)
