"""Forecast each category's daily spend from its own weekdays and the time of year.

Daily spend is skewed: a few large purchases make most of some categories' totals.  The
forecast is therefore the median of past days, which keeps absolute errors small, after
the time of year (such as busy Decembers) has been taken out by the number of all
transactions a day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import MONEY, money_sum


def daily_spend(timed: DataFrame) -> DataFrame:
    """Exact spend and number of transactions per category and date."""
    spend = money_sum(F.coalesce("cents", F.lit(0).cast("decimal(38,2)")))
    return timed.groupBy("category", F.to_date("time").alias("transaction_date")).agg(spend.alias("spend"), F.count(F.lit(1)).alias("n"))


def _days(categories: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    return categories.withColumn("transaction_date", F.explode(F.sequence(F.lit(first), F.lit(last))))


def spend_forecast(daily: DataFrame, start: dt.date, end: dt.date, weeks: int = 52) -> DataFrame:
    """Spend and forecast for every category known before `start` and every date from `start` to `end`.

    Learns from the `weeks` before `start` alone.  Days without transactions count as spend
    0.  A month that the learning span doesn't hold gets no seasonal factor.
    """
    past = daily.where(F.col("transaction_date") < F.lit(start))
    categories = past.select("category").distinct()
    since = start - dt.timedelta(weeks=weeks)
    recent = past.where(F.col("transaction_date") >= F.lit(since))
    month = F.month("transaction_date")
    by_month = recent.groupBy(month.alias("month")).agg((F.sum("n") / F.count_distinct("transaction_date")).alias("a_day"))
    usual = by_month.agg(F.avg("a_day")).scalar()
    season = by_month.select("month", (F.col("a_day") / usual).alias("season"))
    learned = (
        _days(categories, since, start - dt.timedelta(days=1))
        .join(recent, ["category", "transaction_date"], "left")
        .withColumn("month", month)
        .join(season, "month")
        .groupBy("category", F.dayofweek("transaction_date").alias("weekday"))
        .agg(F.median(F.when(F.col("n").isNull(), 0.0).otherwise(F.col("spend").cast("double")) / F.col("season")).alias("level"))
    )
    return (
        _days(categories, start, end)
        .withColumns({"month": month, "weekday": F.dayofweek("transaction_date")})
        .join(season, "month", "left")
        .join(learned, ["category", "weekday"], "left")
        .join(daily, ["category", "transaction_date"], "left")
        .select(
            "category", "transaction_date", F.when(F.col("n").isNull(), 0).otherwise(F.col("spend")).try_cast(MONEY).alias("spend"),
            (F.coalesce("level", F.lit(0.0)) * F.coalesce("season", F.lit(1.0))).alias("forecast"),
        )
    )
