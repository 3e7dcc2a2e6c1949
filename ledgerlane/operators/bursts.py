"""Bursts of transactions on one card, the sign of a compromised card.

Three transactions of a card within an hour form a burst, and bursts that share a
transaction are one.  Whether two neighbours belong together depends only on the rows
within an hour of them.  So a card's history is cut into days, each with an hour of its
neighbours' rows at both ends, and no task holds more than a day of one card; what the days
found is then joined where a burst runs past midnight.  Equal times of a card are one row
from the start, so a busy card has at most one row a second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import MONEY, amount_cents_to_sum, is_fraud, money_sum, wallclock

DAY = 86_400


def wall_seconds(time: Column) -> Column:
    """Seconds of a wall-clock time since 1970-01-01 00:00, without any time zone."""
    days = F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")).cast("long")
    return days * DAY + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def card_bursts(rows: DataFrame, card: str = "cc_num", within: int = 3600, least: int = 3) -> DataFrame:
    """One row per burst of unique raw transactions: its span, rows, exact spend and fraud labels.

    `least` transactions (two or more) at most `within` seconds (a day at most) apart form a
    burst.  Rows without a readable time are left out; unreadable amounts count as none.
    """
    if not 0 <= within <= DAY or least < 2:
        raise ValueError("a burst needs two transactions or more within a day")
    timed = rows.select(
        card, wallclock("trans_date_trans_time").alias("time"), amount_cents_to_sum("amt").alias("cents"), is_fraud().cast("long").alias("fraud")
    ).where("time is not null")
    moments = (
        timed.groupBy(card, "time")
        .agg(F.count(F.lit(1)).alias("n"), money_sum("cents").alias("spend"), F.sum("fraud").alias("frauds"))
        .withColumn("at", wall_seconds(F.col("time")))
    )
    days = [F.floor((F.col("at") + shift) / DAY) for shift in (0, -within, within)]
    dealt = moments.withColumn("own_day", days[0]).withColumn("day", F.explode(F.array_distinct(F.array(*days))))
    order = Window.partitionBy(card, "day").orderBy("at")
    counted = dealt.withColumns({"rows": F.sum("n").over(order.rangeBetween(-within, 0)), "before": F.lag("at").over(order)})
    # A moment that ends a full span starts it `within` seconds earlier.  The earliest such span that
    # holds a row decides whether the row is in a burst, and whether the moment before it is too.
    start = F.min(F.when(F.col("rows") >= least, F.col("at") - within)).over(order.rangeBetween(0, within))
    linked = counted.withColumn("start", start).withColumn("joined", F.coalesce(F.col("before") >= F.col("start"), F.lit(False)))
    own = linked.where("start is not null and day = own_day")
    runs = own.withColumn("run", F.sum(F.when(F.col("joined"), 0).otherwise(1)).over(order))
    parts = runs.groupBy(card, "day", "run").agg(
        F.min("time").alias("burst_start"), F.max("time").alias("burst_end"), F.sum("n").alias("n"),
        money_sum("spend").alias("spend"), F.sum("frauds").alias("frauds"), F.bool_and("joined").alias("goes_on"),
    )
    by_card = Window.partitionBy(card).orderBy("burst_start")
    whole = parts.withColumn("burst", F.sum(F.when(F.col("goes_on"), 0).otherwise(1)).over(by_card))
    return (
        whole.groupBy(card, "burst")
        .agg(
            F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("n").alias("transactions"),
            money_sum("spend").try_cast(MONEY).alias("spend"), F.sum("frauds").alias("fraud_transactions"),
        )
        .drop("burst")
    )
