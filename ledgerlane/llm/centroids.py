"""Clusters around centroids, with exact integer distances found coarse to fine.

Vectors become integers, and each is stored as its Walsh-Hadamard transform: sums and
differences of its components, from the sum of all to the finest differences.  The
transform multiplies every squared distance by the vectors' length, so distances can be
added up coefficient by coefficient.  For each vector, the centroid that is nearest after
the coarse coefficients is measured in full; any other drops out as soon as its part is
strictly farther than that, and those left are measured through the last coefficient.

A round sends the centroids to the tasks and takes back their sums, which Spark adds up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlane.llm.scratch import stored

# Integers of this size or more would give distances beyond 64 bits.
LIMIT = 1 << 27
# Up to this size, the transform's squares fit in 64 bits too.
SMALL = 1 << 21


def sequency_order(size: int) -> np.ndarray:
    """The places of the transform's coefficients by how often their signs change: coarse ones first."""
    signs = transform(np.eye(size, dtype=np.int64))
    return np.argsort((signs[:, 1:] != signs[:, :-1]).sum(1), kind="stable")


def transform(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of every row, in natural order."""
    rows, size = x.shape
    half = 1
    while half < size:
        pairs = x.reshape(rows, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(rows, size)
        half *= 2
    return x


def nearest_centroid(x: np.ndarray, centroids: np.ndarray, step: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """For every row of coefficients, the nearest centroid (ties: the first) and the squared distance between the vectors."""
    rows, size = x.shape
    if max(np.abs(x).max(initial=0), np.abs(centroids).max()) >= SMALL * size:
        x, centroids = x.astype(object), centroids.astype(object)
    part = ((x[:, None, :step] - centroids[None, :, :step]) ** 2).sum(2)
    best = part.argmin(1)
    every = np.arange(rows)
    bar = part[every, best] + ((x[:, step:] - centroids[best, step:]) ** 2).sum(1)
    row, other = np.nonzero(part <= bar[:, None])
    for k in range(step, size, step):
        part[row, other] += ((x[row, k : k + step] - centroids[other, k : k + step]) ** 2).sum(1)
        near = part[row, other] <= bar[row]
        row, other = row[near], other[near]
    # What is left has its whole distance, and none is above the bar; the least one wins, the first of equals.
    whole = np.full(part.shape, bar.max(initial=0) + 1, dtype=part.dtype)
    whole[row, other] = part[row, other]
    best = whole.argmin(1)
    return best, whole[every, best] // size


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _coefficients(rows: DataFrame, key: str, vector: str, size: int, scale: int) -> DataFrame:
    """Usable vectors as `key` and `coefficients`, coarse ones first."""
    unusable = F.exists(F.col(vector).cast("array<double>"), lambda x: x.isNull() | F.isnan(x) | (F.abs(x * scale) >= LIMIT))
    usable = (F.size(vector) == size) & ~unusable
    order = sequency_order(size)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.floor(_matrix(batch.column(1), size) * scale).astype(np.int64)
            flat = pa.array(transform(x)[:, order].ravel())
            offsets = pa.array(np.arange(0, len(flat) + 1, size, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, flat)], ["key", "coefficients"])

    chosen = rows.where(F.coalesce(usable, F.lit(False))).select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    return chosen.mapInArrow(convert, f"key {rows.schema[key].dataType.simpleString()}, coefficients array<long>")


def _sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """For every cluster that isn't empty, its number of vectors and the sums of their coefficients."""
    size = centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0), size)
            near, _ = nearest_centroid(x, centroids)
            found = np.unique(near)
            sums = [x[near == c].sum(0).tolist() for c in found]
            counts = [int((near == c).sum()) for c in found]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(counts, pa.int64()), pa.array(sums, pa.list_(pa.int64()))], ["cluster", "rows", "sums"])

    parts = vectors.select("coefficients").mapInArrow(add, "cluster int, rows long, sums array<long>")
    exact = [F.sum(F.col("sums")[k].cast("decimal(38,0)")).alias(f"s{k}") for k in range(size)]
    return {r[0]: (r[1], [int(s) for s in r[2:]]) for r in parts.groupBy("cluster").agg(F.sum("rows"), *exact).collect()}


def _digest(centroid: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()


def cluster(
    rows: DataFrame, key: str, vector: str, count: int, *, size: int, rounds: int = 10, scale: int = 1024, seed: str = "0"
) -> DataFrame:
    """Return every usable vector's `key`, `cluster`, `distance` (squared), `cluster_inertia`, `inertia` and `centroid_sha256`.

    A component x becomes floor(scale * x).  The first centroids are the vectors whose
    sha256 of `<seed>:<key>` is least; each round moves a centroid to the rounded-down mean of
    its vectors, and one without vectors stays.  Equal distances go to the smaller cluster.

    `size`, a power of two, is the length of the vectors.  Null vectors, other lengths, and
    null, non-finite or huge components (from 2^27 on when scaled) take no part.  With fewer
    vectors than `count` each starts a cluster; without any the result is empty.  Repeated rows
    count each; a null key is kept, and is the last to start a cluster.
    """
    vectors = stored(_coefficients(rows, key, vector, size, scale), "coefficients")
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    starts = vectors.orderBy(first.asc_nulls_last(), "coefficients").limit(count).collect()
    out = f"{key} {rows.schema[key].dataType.simpleString()}, cluster int, distance long"
    if not starts:
        return rows.sparkSession.createDataFrame([], f"{out}, cluster_inertia long, inertia long, centroid_sha256 string")
    order = sequency_order(size)
    back = np.argsort(order)

    def plain(coefficients: list[list[int]]) -> np.ndarray:
        """Vectors, or sums of vectors, from their coefficients: the transform undoes itself but for a factor."""
        return transform(np.array(coefficients, dtype=object)[:, back]) // size

    centroids = plain([r.coefficients for r in starts])
    for _ in range(rounds):
        moved = centroids.copy()
        for c, (n, sums) in _sums(vectors, transform(centroids)[:, order].astype(np.int64)).items():
            moved[c] = plain([sums])[0] // n
        if (moved == centroids).all():
            break
        centroids = moved
    last = transform(centroids)[:, order].astype(np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, distance = nearest_centroid(_matrix(batch.column(1), size), last)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(near, pa.int32()), pa.array(distance.astype(np.int64))], [key, "cluster", "distance"]
            )

    found = stored(vectors.mapInArrow(assign, out), "clusters")
    inertia = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.try_sum("distance")).collect()}
    whole = None if None in inertia.values() else sum(inertia.values())
    whole = whole if whole is not None and whole < 1 << 63 else None

    def by_cluster(values: list) -> Column:
        return F.array(*map(F.lit, values))[F.col("cluster")]

    return found.withColumns(
        {
            "cluster_inertia": by_cluster([inertia.get(c) for c in range(len(centroids))]).cast("long"),
            "inertia": F.lit(whole).cast("long"),
            "centroid_sha256": by_cluster([_digest(c) for c in centroids.tolist()]),
        }
    )
