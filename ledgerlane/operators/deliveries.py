"""Compare a delivery with the rows so far, column by column, before it is merged.

Both tables are counted once by column and text.  All figures come from these counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import amount_double

NUMBERS = ("amt", "lat", "long", "city_pop", "unix_time", "merch_lat", "merch_long")
SIDES = ("before", "delivered")


def value_counts(before: DataFrame, delivered: DataFrame) -> DataFrame:
    """How often each column holds each text (null included) in both tables."""
    def cells(table: DataFrame, side: str) -> DataFrame:
        values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in before.columns])
        return table.select(F.inline(values)).withColumns({s: F.lit(int(s == side)) for s in SIDES})

    both = cells(before, "before").unionByName(cells(delivered, "delivered"))
    return both.groupBy("column_name", "value").agg(F.sum("before").alias("before"), F.sum("delivered").alias("delivered"))


def number_counts(counts: DataFrame) -> DataFrame:
    """Counts by number instead of text, in ranges of ascending numbers; `range` names the range.

    Store the result before use, so that the ranges stay as they are.
    """
    numbers = counts.where(F.col("column_name").isin(*NUMBERS)).withColumn("number", amount_double("value")).where("number is not null")
    summed = numbers.groupBy("column_name", "number").agg(F.sum("before").alias("before"), F.sum("delivered").alias("delivered"))
    return summed.repartitionByRange("column_name", "number").withColumn("range", F.spark_partition_id())


def _greatest_gap(numbers: DataFrame) -> DataFrame:
    """Greatest difference, over all numbers x, of the tables' shares of numbers up to x.

    Running counts are taken within each range and carried over from range to range.
    """
    sums = [F.sum(c).alias(f"{c}_in_range") for c in SIDES]
    ranges = numbers.groupBy("column_name", "range").agg(*sums)
    column = Window.partitionBy("column_name")
    lower = column.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "column_name", "range",
        *[F.coalesce(F.sum(f"{c}_in_range").over(lower), F.lit(0)).alias(f"{c}_lower") for c in SIDES],
        *[F.sum(f"{c}_in_range").over(column).alias(f"{c}_all") for c in SIDES],
    )
    up_to = Window.partitionBy("column_name", "range").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    running = numbers.select("column_name", "range", *[F.sum(c).over(up_to).alias(c) for c in SIDES]).join(ranges, ["column_name", "range"])
    shares = [F.try_divide(F.col(c) + F.col(f"{c}_lower"), F.col(f"{c}_all")) for c in SIDES]
    return running.groupBy("column_name").agg(F.max(F.abs(shares[0] - shares[1])).alias("shift"))


def delivery_check(counts: DataFrame, numbers: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: shares of nulls in both tables, new texts, and how far the values have shifted (0 to 1).

    Numbers shift by the greatest gap between their cumulated shares, other texts by half
    the sum of the differences of their shares.  Without values on a side there is no shift.
    """
    null, there = F.col("value").isNull(), F.col("value").isNotNull()
    figures = counts.groupBy("column_name").agg(
        *[F.try_divide(F.sum(F.when(null, F.col(c)).otherwise(0)), F.sum(c)).alias(f"missing_{c}") for c in SIDES],
        F.count_if(there & (F.col("before") == 0)).alias("unseen_values"),
        *[F.sum(F.when(there, F.col(c))).alias(f"{c}_all") for c in SIDES],
    )
    texts = counts.where(there & ~F.col("column_name").isin(*NUMBERS)).join(F.broadcast(figures.select("column_name", "before_all", "delivered_all")), "column_name")
    shares = [F.try_divide(F.col(c), F.col(f"{c}_all")) for c in SIDES]
    moved = texts.groupBy("column_name").agg((F.sum(F.abs(shares[0] - shares[1])) / 2).alias("shift"))
    every = counts.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return every.join(figures, "column_name", "left").join(moved.unionByName(_greatest_gap(numbers)), "column_name", "left").select(
        "column_name", "missing_before", "missing_delivered", F.coalesce("unseen_values", F.lit(0).cast("long")).alias("unseen_values"), "shift"
    )
