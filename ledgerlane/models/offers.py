"""Merchants that a card may use next, learned from who bought where.

A merchant's score for a card is the share of cards in its cardholder's state that use the
merchant, drawn towards the share among all cards as if `PRIOR` more cards had it: merchants
near home rise, and a state with few cards follows the country.  Merchants are ranked once
for each state.  A card that has used n merchants finds its best `count` new ones among the
first n + count of that ranking, so the work grows with the purchases, not with cards times
merchants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import is_clean, wallclock

PRIOR = 100
NO_STATE = ""


def purchases(rows: DataFrame, until: str) -> DataFrame:
    """Cards, merchants and states of unique, clean transactions before the date `until`."""
    time = wallclock("trans_date_trans_time")
    state = F.upper(F.trim("state"))
    return rows.where(is_clean() & (time < F.lit(until).cast("timestamp_ntz")) & (F.trim("merchant") != "")).select(
        F.col("cc_num").alias("customer_id"),
        F.trim("merchant").alias("merchant"),
        F.when(state.rlike("^[A-Z]{2}$"), state).otherwise(NO_STATE).alias("state"),
    )


def card_profiles(bought: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct card-merchant pairs, and each card's most frequent state and number of merchants."""
    counts = bought.groupBy("customer_id", "merchant", "state").agg(F.count(F.lit(1)).alias("n"))
    states = counts.groupBy("customer_id", "state").agg(F.sum("n").alias("n"))
    home = states.groupBy("customer_id").agg(F.min(F.struct(-F.col("n"), "state")).alias("first")).select("customer_id", "first.state")
    pairs = counts.select("customer_id", "merchant").distinct()
    return pairs, pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("used")).join(home, "customer_id")


def by_shuffle(stored: DataFrame) -> DataFrame:
    """Have a stored table joined by a shuffle: its files are so much smaller than its rows that Spark would broadcast it."""
    return stored.hint("merge")


def rank_merchants(pairs: DataFrame, cards: DataFrame, count: int) -> DataFrame:
    """The trained model: `state`, `rank`, `merchant`, `score`, as deep as the busiest card needs."""
    sizes = {r.state: r.cards for r in cards.groupBy("state").agg(F.count(F.lit(1)).alias("cards")).collect()}
    depth = (cards.agg(F.max("used")).first()[0] or 0) + count
    everyone = max(1, sum(sizes.values()))
    national = pairs.groupBy("merchant").agg(F.count(F.lit(1)).alias("all_users"))
    local = pairs.join(by_shuffle(cards.select("customer_id", "state")), "customer_id").groupBy("state", "merchant").agg(F.count(F.lit(1)).alias("users"))
    # A merchant unknown in a state ranks by its users everywhere, so only the most used ones can matter there.
    top = national.orderBy(F.desc("all_users"), "merchant").limit(depth)
    absent = top.select(F.explode(F.array(*map(F.lit, sizes or [NO_STATE]))).alias("state"), "merchant", F.lit(0).cast("long").alias("users"))
    listed = local.unionByName(absent).groupBy("state", "merchant").agg(F.sum("users").alias("users")).join(national, "merchant")
    size = F.create_map(*[F.lit(x) for pair in (sizes or {NO_STATE: 0}).items() for x in pair])[F.col("state")]
    score = (F.col("users") + F.col("all_users") * PRIOR / everyone) / (size + PRIOR)
    order = Window.partitionBy("state").orderBy(F.desc("score"), "merchant")
    return listed.withColumn("score", score).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= depth).select("state", "rank", "merchant", "score")


def recommend(pairs: DataFrame, cards: DataFrame, ranking: DataFrame, count: int = 10) -> DataFrame:
    """Each card's best `count` merchants that it has not used, or all if there are fewer."""
    asked = cards.select("customer_id", "state", F.explode(F.sequence(F.lit(1), (F.col("used") + count).cast("int"))).alias("rank"))
    new = asked.join(by_shuffle(ranking), ["state", "rank"]).join(by_shuffle(pairs), ["customer_id", "merchant"], "left_anti")
    order = Window.partitionBy("customer_id").orderBy("rank")
    return (
        new.withColumn("recommendation_rank", F.row_number().over(order))
        .where(F.col("recommendation_rank") <= count)
        .select("customer_id", "merchant", "score", "recommendation_rank")
    )
