"""Connected components of a graph given as links, by repeated joins."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.llm.scratch import stored


FOREST_LINKS = 1_000_000


def thinned(links: DataFrame) -> DataFrame:
    """Links `a`, `b` (long) that join the same nodes of a partition as before, without any circle.

    Links are read in parts of bounded size; what is left of one part joins the next.
    """

    def forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        up: dict[int, int] = {}

        def top(x: int) -> int:
            root = x
            while (above := up.get(root, root)) != root:
                root = above
            while x != root:
                up[x], x = root, up[x]
            return root

        for batch in batches:
            for a, b in zip(batch["a"].tolist(), batch["b"].tolist(), strict=True):
                a, b = top(a), top(b)
                if a != b:
                    up[max(a, b)] = min(a, b)
            if len(up) > FOREST_LINKS:
                yield pd.DataFrame({"a": list(up.keys()), "b": list(up.values())})
                up.clear()
        yield pd.DataFrame({"a": list(up.keys()), "b": list(up.values())}, dtype="int64")

    return links.mapInPandas(forest, "a long, b long")


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Return `node` and `component`, the smallest node that it reaches, for every linked node; nodes are integers.

    Links that only close circles go first, in as few parts as their size allows: a part keeps
    up to one link for each node it meets, so many small parts would keep a crowd many times over.
    `links` is read twice, so it should be stored.

    Each pass gives a node the smallest label among its neighbours, then the label of
    that label, so paths shorten by halves.  Passes end when no label changes.
    """
    thin, left = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")), links.count()
    while True:
        before = left
        thin = stored(thinned(thin.repartition(before // FOREST_LINKS + 1)), "links")
        left = thin.count()
        if before < FOREST_LINKS or left > before // 2:
            break
    both = thin.select(F.col("a").alias("node"), F.col("b").alias("other"))
    both = stored(both.union(thin.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("component").alias("near"))
        # A node's old label also learns of the smaller one, which joins whole trees at once.
        better = labels.join(near, "node").where("near < component")
        taught = better.select("node", "near").union(better.select("component", "near")).groupBy("node").agg(F.min("near").alias("near"))
        hooked = labels.join(taught, "node", "left").select("node", F.least("component", "near").alias("component"), F.col("near").isNotNull().alias("moved"))
        above = hooked.select(F.col("node").alias("component"), F.col("component").alias("root"))
        jumped = hooked.join(above, "component", "left").select("node", F.least("component", "root").alias("component"), "moved")
        new = stored(jumped, "labels")
        changed = new.join(labels.withColumnRenamed("component", "old"), "node").where("component != old").limit(1).count()
        labels = new.drop("moved")
        if not changed:
            return labels
