"""Judge recommendations and fraud alerts on past months, each time knowing only the months before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import is_clean, is_fraud, is_known_label, money_sum
from ..operators.clean import KEY
from ..operators.history import CARD, with_recent_totals


def _month() -> Column:
    return F.trunc("time", "month").alias("month")


def category_months(timed: DataFrame) -> DataFrame:
    """Exact spend of every card, category and month of legitimate transactions."""
    return timed.where(is_clean()).groupBy(CARD, "category", _month()).agg(money_sum("cents").alias("spend"))


def _top_before(spend: DataFrame, owner: str, count: int) -> DataFrame:
    """Per `owner` and month with rows, its `count` categories of most spend in earlier months."""
    months = spend.groupBy(owner).agg(F.collect_set("month").alias("months"))
    first = spend.groupBy(owner, "category").agg(F.min("month").alias("first"))
    later = first.join(months, owner).select(owner, "category", "first", F.explode(F.filter("months", lambda m: m >= F.col("first"))).alias("month"))
    earlier = Window.partitionBy(owner, "category").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    so_far = later.join(spend, [owner, "category", "month"], "left")
    so_far = so_far.withColumn("total", money_sum("spend").over(earlier)).where("month > first")
    order = Window.partitionBy(owner, "month").orderBy(F.col("total").desc_nulls_last(), "category")
    return so_far.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(owner, "month", "rank", "category")


def recommendation_backtest(spend: DataFrame, count: int = 3) -> DataFrame:
    """Per month and rank: cards with a recommendation, those that bought in it, and in the popular category of that rank."""
    everyone = spend.groupBy("category", "month").agg(money_sum("spend").alias("spend")).withColumn("everyone", F.lit(0))
    popular = _top_before(everyone, "everyone", count).select("month", "rank", F.col("category").alias("popular"))
    bought = spend.select(CARD, "month", F.col("category").alias("bought")).groupBy(CARD, "month").agg(F.collect_set("bought").alias("bought"))
    offered = _top_before(spend, CARD, count).join(bought, [CARD, "month"]).join(popular, ["month", "rank"])
    return offered.groupBy("month", F.col("rank").alias("recommendation_rank")).agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_if(F.array_contains("bought", F.col("category"))).alias("hits"),
        F.count_if(F.array_contains("bought", F.col("popular"))).alias("popular_hits"),
    )


def fraud_signs(timed: DataFrame) -> DataFrame:
    """Labelled transactions and their signs: size, category, hour, and what the card did in the hour before."""
    labelled = timed.where(is_known_label())
    counted = with_recent_totals(labelled, labelled, CARD, 3600, {"in_hour": F.lit(1).cast("long")})
    amount = F.coalesce(F.col("cents").cast("double"), F.lit(0.0))
    size = F.concat(F.when(amount < 0, "-").otherwise(""), F.round(F.log2(F.abs(amount) + 1)).cast("int").cast("string"))
    signs = {
        "size": size,
        "category": F.col("category"),
        "size in category": F.concat_ws(" ", size, "category"),
        "hour": F.hour("time").cast("string"),
        "card in last hour": F.least("in_hour", F.lit(4)).cast("string"),
    }
    return counted.select(
        KEY, _month(), is_fraud().cast("long").alias("fraud"), F.array(*[F.concat(F.lit(f"{k}: "), v) for k, v in signs.items()]).alias("signs")
    )


def monthly_models(rows: DataFrame, since: dt.date, prior: float = 100.0) -> DataFrame:
    """A naive Bayes model for each month from `since` on, trained on all earlier months.

    The weight of a sign is the log of how many times more often than usual a transaction
    with it was fraud, as if `prior` more transactions with it had been as usual.
    """
    counts = rows.select("month", "fraud", F.explode("signs").alias("sign")).groupBy("month", "sign").agg(F.count(F.lit(1)).alias("n"), F.sum("fraud").alias("frauds"))
    totals = rows.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.sum("fraud").alias("frauds"))
    judged = totals.where(F.col("month") >= F.lit(since)).agg(F.collect_set("month")).scalar()

    def before(table: DataFrame, *keys: str) -> DataFrame:
        later = table.withColumn("judged", judged).withColumn("later", F.explode("judged")).where("later > month")
        return later.groupBy(F.col("later").alias("month"), *keys).agg(F.sum("n").alias("n"), F.sum("frauds").alias("frauds"))

    usual = before(totals).select("month", (F.col("frauds") / F.col("n")).alias("usual")).where("usual > 0")
    lift = (F.col("frauds") + prior * F.col("usual")) / (F.col("n") + prior) / F.col("usual")
    return before(counts, "sign").join(usual, "month").select("month", "sign", F.log(lift).alias("weight"))


def rank_by_fraud(rows: DataFrame, models: DataFrame, signs: int = 5) -> DataFrame:
    """Each judged row's likelihood of fraud in steps of a hundredth (`level`), and a hash that orders equal ones."""
    scored = rows.select(KEY, "month", "fraud", "signs")
    for i in range(signs):
        one = models.select("month", F.col("sign").alias(f"sign{i}"), F.col("weight").alias(f"weight{i}"))
        scored = scored.withColumn(f"sign{i}", F.col("signs")[i]).join(one, ["month", f"sign{i}"], "left")
    score = sum((F.coalesce(f"weight{i}", F.lit(0.0)) for i in range(signs)), F.lit(0.0))
    return scored.select(KEY, "month", "fraud", F.round(score * 100).cast("int").alias("level"), F.pmod(F.xxhash64(KEY), F.lit(1024)).alias("lot"))


def fraud_backtest(ranked: DataFrame, one_in: int = 100) -> DataFrame:
    """Per month: rows, frauds, alerts (the top `one_in`-th of the ranking, rounded up) and the frauds among them.

    The ranking is counted in small lots, so no task sorts a month's rows; only the lot that
    the last alert falls into is sorted, by transaction id.
    """
    lots = ranked.groupBy("month", "level", "lot").agg(F.count(F.lit(1)).alias("n"), F.sum("fraud").alias("frauds"))
    month = Window.partitionBy("month")
    above = month.orderBy(F.col("level").desc(), "lot").rowsBetween(Window.unboundedPreceding, -1)
    lots = lots.withColumns(
        {"alerts": F.ceil(F.sum("n").over(month) / one_in), "above": F.coalesce(F.sum("n").over(above), F.lit(0))}
    ).withColumn("left", F.col("alerts") - F.col("above"))
    months = lots.groupBy("month").agg(
        F.sum("n").alias("transactions"), F.sum("frauds").alias("fraud_transactions"), F.max("alerts").alias("alerts"),
        F.sum(F.when(F.col("n") <= F.col("left"), F.col("frauds")).otherwise(0)).alias("whole"),
    )
    last = ranked.join(lots.where("left > 0 and n > left").select("month", "level", "lot", "left"), ["month", "level", "lot"])
    last = last.withColumn("place", F.row_number().over(month.orderBy(KEY))).where(F.col("place") <= F.col("left"))
    part = last.groupBy("month").agg(F.sum("fraud").alias("part"))
    return months.join(part, "month", "left").select(
        "month", "transactions", "fraud_transactions", "alerts", (F.col("whole") + F.coalesce("part", F.lit(0))).alias("caught_transactions")
    )
