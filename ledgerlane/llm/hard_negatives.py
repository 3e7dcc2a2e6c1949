"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are inner products of whole-number vectors.  Candidates get one more component that
makes them equally long, and a cover tree over these holds, level by level, centres and the
radius that covers everything below.  A centre's score, give or take the anchor's length
times the radius, bounds all scores below it.  A search opens the node with the highest bound
first, for all anchors that may find something in it; nodes whose bounds lie outside an anchor's
window or below what it has found are skipped, and the scores in the leaves are exact.

Candidates are dealt into trees of bounded size by a hash, so no label or crowd of equal
vectors is a task of its own.  All anchors, in blocks, search every tree, and each tree returns
no more than what was asked for.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlane.llm.scratch import stored

TREE_ROWS = 2048
TASK_ROWS = 8 * TREE_ROWS
ANCHORS_PER_TASK = 20_000
LEAF = 32
# The radius shrinks by this factor from level to level.
SHRINK = 0.75
# Vectors as long as this would give scores that doubles can't hold exactly.
LIMIT = 1 << 26
FOUND = "anchor long, turn int, id long, score long"


class Node(NamedTuple):
    """A centre, the radius that covers the node's members, and the nodes below (none in a leaf)."""

    centre: int
    radius: float
    members: np.ndarray
    below: list["Node"]


def cover_tree(x: np.ndarray) -> Node:
    """A cover tree over equally long rows; equal rows share a leaf."""
    distance = np.sqrt(np.maximum((square := (x**2).sum(1))[:, None] + square - 2 * x @ x.T, 0))

    def grow(centre: int, members: np.ndarray) -> Node:
        radius = float(distance[centre, members].max())
        if len(members) <= LEAF or radius == 0:
            return Node(centre, radius, members, [])
        groups, left, own = [], members, centre
        while len(left) and len(groups) * 4 <= len(members):
            near = distance[own, left] <= radius * SHRINK
            groups.append((own, left[near]))
            left = left[~near]
            own = left[0] if len(left) else own
        if len(left):
            # The rows lie too far apart for another level to keep any of them together.
            return Node(centre, radius, members, [])
        return Node(centre, radius, members, [grow(c, group) for c, group in groups])

    return grow(0, np.arange(len(x)))


class Best:
    """For every query the best rows so far, highest score first and ties by id."""

    def __init__(self, count: int, low: np.ndarray):
        self.query, self.score, self.id = np.empty(0, int), np.empty(0), np.empty(0, np.int64)
        self.count, self.bar = count, low.astype(float)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Keep new rows for good only if they are among the best; the bar is what a row must reach."""
        touched = np.zeros(len(self.bar), bool)
        touched[query] = True
        own = touched[self.query]
        query, score, ids = (np.concatenate([a[own], b]) for a, b in ((self.query, query), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        first = np.flatnonzero(np.r_[True, query[1:] != query[:-1]])
        turn = np.arange(len(query)) - np.repeat(first, np.diff(np.r_[first, len(query)]))
        kept, last = turn < self.count, turn == self.count - 1
        self.bar[query[last]] = score[last]
        self.query, self.score, self.id = (
            np.concatenate([a[~own], b[kept]]) for a, b in ((self.query, query), (self.score, score), (self.id, ids))
        )


def search_tree(x: np.ndarray, labels: np.ndarray, ids: np.ndarray, asked: pd.DataFrame, anchors: np.ndarray, same: bool, longest: float, best: Best) -> None:
    """Add what the queries `asked` (id, label, low, high) find in one tree; `same` asks for rows of the same label."""
    extra = np.sqrt(np.maximum(longest**2 - (x**2).sum(1), 0))
    root = cover_tree(np.column_stack([x, extra]))
    own_id, label, high = asked["id"].to_numpy(), asked["label"].to_numpy(), asked["high"].to_numpy()
    length = np.sqrt((anchors**2).sum(1))
    heap, pushed = [], 0

    def push(nodes: list[Node], queries: np.ndarray) -> None:
        """File nodes by the highest bound of any query that may find something there."""
        nonlocal pushed
        scores = anchors[queries] @ x[[n.centre for n in nodes]].T
        # A little more than the radius allows, for rounding.
        reach = np.outer(length[queries], [n.radius + 1e-6 * longest for n in nodes]) + 0.5
        alive = (scores + reach >= best.bar[queries, None]) & (scores - reach <= high[queries, None])
        for k, node in enumerate(nodes):
            if len(own := np.flatnonzero(alive[:, k])):
                bound = (scores + reach)[own, k]
                heapq.heappush(heap, (-float(bound.max()), pushed, node, queries[own], bound))
                pushed += 1

    push([root], np.arange(len(asked)))
    while heap:
        _, _, node, queries, bound = heapq.heappop(heap)
        queries = queries[bound >= best.bar[queries]]
        if node.below and len(queries):
            push(node.below, queries)
            continue
        scores = anchors[queries] @ x[node.members].T
        fits = (scores >= best.bar[queries, None]) & (scores <= high[queries, None])
        fits &= (labels[node.members] == label[queries, None]) == same
        fits &= ids[node.members] != own_id[queries, None]
        q, m = np.nonzero(fits)
        if len(q):
            best.add(queries[q], scores[q, m], ids[node.members[m]])


def _search(candidates: DataFrame, asked: DataFrame, count: int, same: bool, longest: float) -> DataFrame:
    """The best `count` rows for each query (anchor, turn, vector, label, low, high): `anchor`, `turn`, `id`, `score`, `rank`."""
    tasks = max(1, -(-candidates.count() // TASK_ROWS))
    blocks = max(1, -(-asked.count() // ANCHORS_PER_TASK))
    dealt = candidates.withColumn("task", F.pmod(F.xxhash64("id"), F.lit(tasks))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    sent = asked.withColumn("block", F.pmod(F.xxhash64("anchor"), F.lit(blocks)).cast("int")).withColumn(
        "task", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tasks - 1).cast("long")))
    )

    def find(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(queries):
            return pd.DataFrame({"anchor": [], "turn": [], "id": [], "score": []}).astype("int64")
        queries = queries.sort_values(["anchor", "turn"], ignore_index=True)
        vectors, anchors = np.stack(rows["vector"].to_list()).astype(float), np.stack(queries["vector"].to_list()).astype(float)
        labels, ids = rows["label"].to_numpy(), rows["id"].to_numpy()
        best = Best(count, queries["low"].to_numpy())
        asked = queries[["label", "high"]].assign(id=queries["anchor"])
        for start in range(0, len(rows), TREE_ROWS):
            part = slice(start, start + TREE_ROWS)
            search_tree(vectors[part], labels[part], ids[part], asked, anchors, same, longest, best)
        found = queries.loc[best.query, ["anchor", "turn"]]
        return pd.DataFrame({"anchor": found["anchor"].to_numpy(), "turn": found["turn"].to_numpy(), "id": best.id, "score": best.score.astype(np.int64)})

    found = dealt.groupBy("task", "block").cogroup(sent.groupBy("task", "block")).applyInPandas(find, FOUND)
    order = Window.partitionBy("anchor", "turn").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, key: str, vector: str, label: str, *, positives: int = 5, negatives: int = 3, share: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """Return `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.

    A component x becomes floor(scale * x).  An anchor's positives are its `positives` best other
    rows of the same label; for each, the best `negatives` rows of other labels are returned
    whose score lies between `share` percent of the positive's.  Ties go to the smaller key.

    `anchors` are rows of the table, with an integer key.  Rows with a null key, label or vector, with a
    null or non-finite component, or of another length than the most common one take no part,
    nor do vectors from a length of 2^26 on when scaled, whose scores doubles can't hold.  Of rows that
    share a key, the one with the least label and vector is used.  Fewer rows than asked for are all returned.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LIMIT))
    usable = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    usable = usable.select(F.col(key).cast("long").alias("id"), F.xxhash64(label).alias("label"), whole.alias("vector"))
    size = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    empty = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not size or not size[0]:
        return rows.sparkSession.createDataFrame([], empty)
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    fitting = usable.where(F.size("vector") == size[0]).withColumn("square", square).where(F.col("square") < float(LIMIT) ** 2)
    once = fitting.groupBy("id").agg(F.min(F.struct("label", "vector", "square")).alias("row"))
    candidates = stored(once.select("id", "row.label", "row.vector", "row.square"), "candidates")
    longest = float(np.sqrt(candidates.agg(F.max("square")).first()[0] or 0))
    candidates = candidates.drop("square")
    chosen = anchors.select(F.col(key).cast("long").alias("id")).distinct()
    asked = stored(candidates.join(chosen, "id").withColumnRenamed("id", "anchor"), "anchors")
    near = asked.select("*", F.lit(0).alias("turn"), F.lit(-float("inf")).alias("low"), F.lit(float("inf")).alias("high"))
    good = stored(_search(candidates, near, positives, True, longest), "positives").select("anchor", F.col("rank").alias("turn"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    low, high = share
    # Whole-number limits of the window; it is empty below a score of 0.
    windows = good.where("positive_score >= 0").join(asked, "anchor").select(
        "anchor", "turn", "vector", "label",
        F.expr(f"(positive_score * {low} + 99) div 100").cast("double").alias("low"),
        F.expr(f"positive_score * {high} div 100").cast("double").alias("high"),
    )
    bad = _search(candidates, stored(windows, "windows"), negatives, False, longest)
    return good.join(bad, ["anchor", "turn"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
