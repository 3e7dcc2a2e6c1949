"""Approximate nearest neighbours by a neighbour graph and greedy search.

NN-descent builds the graph: neighbours of a vector's neighbours are likely its own.
It starts from near vectors in random partitions of the space; each pass joins every
vector's neighbourhood with the vectors, compares them with each other, and keeps what
improves on a vector's list.  A search starts from the query's own place in the graph and
keeps opening the nearest vectors seen, until the nearest `width` are all open.

Equal vectors are one place in the graph; results name each of them.  A neighbourhood has
a bounded size, so no task depends on how many vectors lie close together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ledgerlane.llm.scratch import stored

PLACES_PER_TASK = 500
EDGE = "node long, other long, distance double"


def _squares(x: np.ndarray) -> np.ndarray:
    """Squared distances between all rows."""
    norms = (x**2).sum(1)
    found = np.maximum(norms[:, None] + norms[None] - 2 * x @ x.T, 0)
    np.fill_diagonal(found, np.inf)
    return found


def _best(edges: DataFrame, degree: int, order: str = "node") -> DataFrame:
    """The nearest edges of every node, each once."""
    once = edges.groupBy("node", "other").agg(F.min("distance").alias("distance"))
    near = Window.partitionBy(order).orderBy("distance", "node", "other")
    return once.withColumn("rank", F.row_number().over(near)).where(F.col("rank") <= degree).drop("rank")


def _first_edges(vectors: DataFrame, count: int, size: int, degree: int, rounds: int) -> DataFrame:
    """Near vectors on the same side of random planes; crowded sides are cut at random.

    Each plane goes through one of the vectors, so that it cuts them wherever they lie.  One
    more round has no planes: there every vector, however far from all others, meets some.
    """
    bits = max(0, int(np.log2(max(count / PLACES_PER_TASK, 1))))
    planes = np.random.default_rng(3).normal(size=(rounds, bits, size))
    through = vectors.orderBy(F.xxhash64("node"), "node").limit(rounds * bits).select("vector").collect() if bits else []
    places = np.array([r.vector for r in through], dtype=float).reshape(rounds, bits, size)
    heights = (planes * places).sum(2)

    @F.pandas_udf("array<long>")
    def sides(batch: pd.Series) -> pd.Series:
        x = np.stack(batch.to_list()).astype(float) if len(batch) else np.empty((0, size))
        codes = [((x @ p.T > h) @ (1 << np.arange(bits))).astype(np.int64) for p, h in zip(planes, heights, strict=True)] if bits else []
        return pd.Series(list(np.stack([*codes, np.zeros(len(x), np.int64)], 1)))

    coded = stored(vectors.select("node", F.posexplode(sides("vector")).alias("round", "side")), "vector-sides")
    crowd = coded.groupBy("round", "side").agg(F.ceil(F.count("*") / (2 * PLACES_PER_TASK)).alias("parts"))
    dealt = coded.join(crowd, ["round", "side"]).withColumn("part", F.pmod(F.xxhash64("node", "round"), "parts"))

    def near(group: pd.DataFrame) -> pd.DataFrame:
        node, found = group["node"].to_numpy(), _squares(np.stack(group["vector"].to_list()))
        k = min(degree // 2, len(node) - 1)
        if k < 1:
            return pd.DataFrame({"node": node[:0], "other": node[:0], "distance": np.empty(0)})
        place = np.argpartition(found, k - 1, axis=1)[:, :k]
        return pd.DataFrame(
            {"node": np.repeat(node, k), "other": node[place].ravel(), "distance": np.take_along_axis(found, place, 1).ravel()}
        )

    groups = dealt.join(vectors, "node").groupBy("round", "side", "part")
    return _best(groups.applyInPandas(near, EDGE), degree)


def _improve(edges: DataFrame, vectors: DataFrame, count: int, degree: int) -> DataFrame:
    """Edges between members of each node's neighbourhood that beat what a member has."""
    back = edges.select(F.col("other").alias("node"), F.col("node").alias("other"), "distance")
    around = _best(edges.union(back), 2 * degree).select("node", "other")
    around = around.union(edges.select("node", F.col("node").alias("other")).distinct())
    worst = edges.groupBy("node").agg(F.when(F.count("*") >= degree, F.max("distance")).otherwise(float("inf")).alias("worst"))
    members = around.join(vectors.join(worst, "node").withColumnRenamed("node", "other"), "other")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node", kind="stable")
        vector = np.stack(group["vector"].to_list())
        other, worst = group["other"].to_numpy(), group["worst"].to_numpy()
        starts = np.flatnonzero(np.r_[True, np.diff(group["node"].to_numpy()) != 0])
        found = []
        for a, b in zip(starts, np.r_[starts[1:], len(group)], strict=True):
            if b - a < 2:
                continue
            distance = _squares(vector[a:b])
            k = min(8, b - a - 1)
            place = np.argpartition(distance, k - 1, axis=1)[:, :k]
            near = np.take_along_axis(distance, place, 1)
            i, j = np.nonzero(near < worst[a:b, None])
            found.append(np.rec.fromarrays([other[a:b][i], other[a:b][place[i, j]], near[i, j]], names="node,other,distance"))
        if not found:
            return pd.DataFrame({"node": other[:0], "other": other[:0], "distance": np.empty(0)})
        return pd.DataFrame(np.concatenate(found)).drop_duplicates(["node", "other"])

    task = F.pmod(F.xxhash64("node"), F.lit(max(1, count // PLACES_PER_TASK)))
    return members.withColumn("task", task).groupBy("task").applyInPandas(lambda g: compare(g.drop(columns="task")), EDGE)


def neighbour_graph(vectors: DataFrame, size: int, *, degree: int = 24, passes: int = 8, settled: float = 0.01) -> DataFrame:
    """Return `node`, `other`, `distance` (squared): each node's `degree` nearest as far as found.

    `vectors` has distinct vectors of length `size` by `node`.  Passes end early when fewer
    than `settled` of all edges change.
    """
    count = vectors.count()
    edges = stored(_first_edges(vectors, count, size, degree, 4), "graph")
    for _ in range(passes):
        better = stored(_best(edges.union(_improve(edges, vectors, count, degree)), degree), "graph")
        changed = better.join(edges, ["node", "other"], "left_anti").count()
        edges = better
        if changed <= settled * count * degree:
            break
    return edges


@F.pandas_udf(DoubleType())
def _distance(a: pd.Series, b: pd.Series) -> pd.Series:
    if not len(a):
        return pd.Series([], dtype=float)
    return pd.Series(np.sqrt(((np.stack(a.to_list()).astype(float) - np.stack(b.to_list())) ** 2).sum(1)))


def search(edges: DataFrame, vectors: DataFrame, asked: DataFrame, *, degree: int, width: int = 400, opened: int = 100) -> DataFrame:
    """Return `query`, `node`, `distance`: the `width` nearest places met from each asked node."""
    back = edges.select(F.col("other").alias("node"), F.col("node").alias("other"), "distance")
    around = _best(edges.union(back), 2 * degree).groupBy("node").agg(F.collect_list("other").alias("others"))
    around = stored(around, "graph-places")
    seekers = stored(asked.join(vectors, "node").select(F.col("node").alias("query"), F.col("vector").alias("sought")), "queries")
    seen = seekers.select("query", F.col("query").alias("node"), F.lit(0.0).alias("distance"), F.lit(False).alias("open"))
    nearest = Window.partitionBy("query").orderBy("distance", "node")
    while True:
        kept = seen.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= width).drop("rank")
        turn = F.row_number().over(Window.partitionBy("query", "open").orderBy("distance", "node"))
        kept = stored(kept.withColumn("opens", ~F.col("open") & (turn <= opened)), "search")
        if not kept.where("opens").limit(1).count():
            return kept.select("query", "node", "distance")
        met = kept.where("opens").join(around, "node").select("query", F.explode("others").alias("node")).distinct()
        met = met.join(kept.select("query", "node"), ["query", "node"], "left_anti").join(vectors, "node").join(seekers, "query")
        new = met.select("query", "node", _distance("vector", "sought").alias("distance"), F.lit(False).alias("open"))
        seen = kept.select("query", "node", "distance", (F.col("open") | F.col("opens")).alias("open")).union(new)


def _usable(vector: Column) -> Column:
    """Not null, not zero, and finite throughout."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(rows: DataFrame, queries: DataFrame, key: str, vector: str, count: int, *, degree: int = 24, width: int = 400) -> DataFrame:
    """Return `query_id`, `rank` (from 1), `key` and `score` (Euclidean distance) of each query's nearest rows.

    `queries` are rows of the table; a query isn't its own neighbour.  Equal distances go by
    key.  Vectors that are null, zero or not finite take no part, nor do those whose length
    isn't the most common one.  Fewer rows than `count` are all returned.
    """
    usable = rows.where(F.col(key).isNotNull() & _usable(F.col(vector))).select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    lengths = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = lengths.size if lengths else 1
    usable = usable.where(F.size("vector") == size)
    placed = usable.select("key", "vector", F.xxhash64("vector").alias("hash"))
    vectors = stored(placed.groupBy("hash", "vector").agg(F.min("key").alias("node")).select("node", "vector", "hash"), "vectors")
    members = stored(placed.join(vectors, ["hash", "vector"]).select("key", "node"), "vector-places")
    vectors = vectors.drop("hash")
    asked = queries.select(F.col(key).alias("key")).distinct().join(members, "key")
    edges = neighbour_graph(vectors, size, degree=degree)
    found = search(edges, vectors, asked.select("node").distinct(), degree=degree, width=max(width, 2 * count))
    # The query itself may be among a place's first members, so one more is kept.
    first = members.withColumn("turn", F.row_number().over(Window.partitionBy("node").orderBy("key"))).where(F.col("turn") <= count + 1)
    near = found.withColumn("turn", F.row_number().over(Window.partitionBy("query").orderBy("distance", "node"))).where(F.col("turn") <= 2 * count)
    named = near.join(first.select("node", F.col("key").alias("found")), "node")
    top = Window.partitionBy("key").orderBy("distance", "found")
    return (
        asked.join(named.withColumnRenamed("node", "place"), F.col("node") == F.col("query"))
        .where("key != found")
        .withColumn("rank", F.row_number().over(top))
        .where(F.col("rank") <= count)
        .select(F.col("key").alias("query_id"), "rank", F.col("found").alias(key), F.col("distance").alias("score"))
    )
