"""Customer segments: k-means over each card's category spend shares.

Each category is one dimension (0 where a card never spent in it),
standardised over cards; dimensions constant over all cards are dropped.
Spark ML's k-means runs until the centres stop moving, so every centre is the
mean of its cards and every card sits at its nearest centre.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.analytics import card_category_shares

SEGMENTS = 5
# Most category dimensions a segmentation accepts; the category texts are a small domain.
MAX_DIMENSIONS = 1_000


def _as_it_is(name: str, rows: DataFrame) -> DataFrame:
    return rows


def share_vectors(silver: DataFrame, keep: Callable[[str, DataFrame], DataFrame] = _as_it_is) -> tuple[DataFrame, list[str]]:
    """One row per card with one share column per category (0 where unused).

    `keep` stores rows under a name and returns them as stored, so that later passes don't find them anew.
    """
    shares = keep("card_category_shares", card_category_shares(silver))
    categories = [r[0] for r in shares.select("category").distinct().orderBy("category").limit(MAX_DIMENSIONS + 1).collect()]
    if len(categories) > MAX_DIMENSIONS:
        raise ValueError(f"more than {MAX_DIMENSIONS} categories; segment on a coarser grouping")
    # Pivot on each category's position: names differing only in case are distinct dimensions.
    position = F.array_position(F.array(*[F.lit(c) for c in categories]), F.col("category")) - 1
    dims = list(range(len(categories)))
    wide = shares.withColumn("_dim", position).groupBy("cc_num").pivot("_dim", dims).agg(F.first("share")).fillna(0.0)
    columns = [f"d{i}" for i in dims]
    renamed = wide.select("cc_num", *[F.col(f"`{i}`").alias(f"d{i}") for i in dims])
    return keep("card_share_vectors", renamed), columns


def segment(silver: DataFrame, k: int = SEGMENTS, seed: int = 11, max_iter: int = 300, keep: Callable[[str, DataFrame], DataFrame] = _as_it_is) -> tuple[DataFrame, KMeansModel, DataFrame]:
    """(cards with segment and distance, fitted model, centroids table)."""
    wide, columns = share_vectors(silver, keep)
    stds = wide.agg(*[F.stddev_pop(c).alias(c) for c in columns]).first().asDict()
    varying = [c for c in columns if (stds[c] or 0.0) > 0.0]
    assembled = VectorAssembler(inputCols=varying, outputCol="raw").transform(wide)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    # Population standard deviation: rescale Spark's sample-based scaling.
    n = scaled.count()
    factor = ((n - 1) / n) ** 0.5 if n > 1 else 1.0
    scaled = scaled.withColumn("x", F.transform(vector_to_array("features"), lambda v: v / F.lit(factor)))
    from pyspark.ml.functions import array_to_vector

    scaled = scaled.withColumn("features", array_to_vector("x"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features", predictionCol="segment").fit(scaled)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    center_array = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centers])
    assigned = model.transform(scaled)
    mine = F.element_at(center_array, F.col("segment") + 1)
    distance = F.sqrt(
        F.aggregate(F.zip_with("x", mine, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)
    )
    cards = assigned.select("cc_num", F.col("segment").cast("int").alias("segment"), distance.alias("distance"))
    centroid_rows = silver.sparkSession.createDataFrame(
        [(i, c) for i, c in enumerate(centers)], "segment int, centroid array<double>"
    )
    return cards, model, centroid_rows
