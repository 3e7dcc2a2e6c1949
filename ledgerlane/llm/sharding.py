"""Cut a corpus into shards that each hold the same mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source; the rank
divided by the source's size spreads every source evenly over [0, 1).  Ordered by
that fraction, any contiguous cut holds each source in its share of the whole, so
equal cuts give shards of equal row counts (at most one apart) and equal mixture.

Both orders are made without gathering a source or the corpus in one task: rows
are counted in ranges of the hash (then of the fraction), the counts' prefix sums
give each range its first position, and only ranges are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SPAN = 1 << 32
LEAST_RANGES = 64


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text (none for null) plus 16 for its record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def _before(part: Window, order: str) -> Column:
    """Rows in the ranges before this one."""
    return F.coalesce(F.sum("n").over(part.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def assign_shards(
    rows: DataFrame, key: str, source: str, shards: int, *, carried: tuple[str, ...] = (), seed: int = 17, rows_per_range: int = 20_000
) -> DataFrame:
    """Return `key`, the `carried` columns, `shard` (from 0) and `slot` (gapless from 0 within the shard) of every row.

    Rows without a key and rows that share one each get a slot of their own; what is to
    stay with them must be carried, as a join by key would lose or multiply them.  A null
    source is a source like any other.  An empty table gives an empty result.
    """
    total = rows.count()
    ranges = max(LEAST_RANGES, -(-total // rows_per_range))
    shuffled = rows.select(
        F.col(key).alias("key"),
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("source"),
        F.struct(F.lit(0).alias("_"), *carried).alias("carried"),
    ).withColumn("draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 32))
    shuffled = shuffled.withColumn("span", F.floor(F.col("draw") * ranges / _SPAN))
    counts = shuffled.groupBy("source", "span").agg(F.count("*").alias("n"))
    source_window = Window.partitionBy("source")
    counts = counts.select(
        "source", "span", _before(source_window, "span").alias("before"), F.sum("n").over(source_window).alias("size")
    )
    in_span = Window.partitionBy("source", "span").orderBy("draw", "key", "carried")
    ranked = shuffled.withColumn("place", F.row_number().over(in_span)).join(counts, ["source", "span"])
    # Each source starts at its own offset, else all one-row sources would fall on one fraction.
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source"), 32) / _SPAN
    spread = ranked.select(
        "key", "source", "draw", "carried", ((F.col("before") + F.col("place") - 1 + offset) / F.col("size")).alias("fraction")
    ).withColumn("cut", F.least(F.floor(F.col("fraction") * ranges), F.lit(ranges - 1)))
    starts = spread.groupBy("cut").agg(F.count("*").alias("n")).select(
        "cut", _before(Window.partitionBy(), "cut").alias("before")
    )
    in_cut = Window.partitionBy("cut").orderBy("fraction", "source", "draw", "key", "carried")
    position = F.col("before") + F.col("place") - 1
    return (
        spread.withColumn("place", F.row_number().over(in_cut))
        .join(starts, "cut")
        .select(F.col("key").alias(key), *[F.col("carried")[c].alias(c) for c in carried], position.cast("long").alias("position"))
        .withColumn("shard", F.expr(f"int(position * {shards} div {max(total, 1)})"))
        .withColumn("slot", F.expr(f"position - (shard * {total}L + {shards - 1}) div {shards}"))
        .drop("position")
    )
