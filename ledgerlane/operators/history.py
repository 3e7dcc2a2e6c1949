"""What was known before, and what followed: cards and merchants over time.

One card or merchant can hold a large share of all rows.  So nothing here sorts a whole
history in one task: running totals are taken within days and then carried over from day
to day, and "followed by" is a join on blocks of time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import MONEY, UNKNOWN, amount_cents_to_sum, is_clean, is_fraud, money_sum, wallclock
from .bursts import DAY, wall_seconds
from .clean import KEY

CARD = "cc_num"
EARLIER = (Window.unboundedPreceding, -1)


def timed_transactions(rows: DataFrame) -> DataFrame:
    """Unique raw transactions with a readable time: names filled, amounts in cents, `at` in seconds."""
    time = wallclock("trans_date_trans_time")
    return rows.select(
        KEY, CARD, *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) for c in ("merchant", "category")], "is_fraud",
        time.alias("time"), wall_seconds(time).alias("at"), amount_cents_to_sum("amt").alias("cents"),
    ).where("time is not null")


def with_recent_totals(rows: DataFrame, history: DataFrame, key: str, within: int, totals: dict[str, Column]) -> DataFrame:
    """Add to each row sums over the key's earlier rows up to `within` seconds back, and `last_at`.

    `last_at` is the second of the key's last earlier row, null if there is none; rows of the
    same second aren't earlier.  Every row counts from its own second on and is taken off again
    `within` seconds later, so a running total gives the sums, however long the span.
    `history` holds the same transactions as `rows`, where they are cheap to read again.
    Rows are shuffled once, by key and day; the totals carried over from day to day come to them.
    """
    kept = [c for c in rows.columns if c not in (key, "at")]

    def changes(of: DataFrame, columns: list[str]) -> DataFrame:
        come = F.struct("at", F.col("at").alias("_own"), *columns, *[v.alias(name) for name, v in totals.items()])
        nothing = [F.lit(None).cast(of.schema[c].dataType).alias(c) for c in columns]
        go = F.struct((F.col("at") + within).alias("at"), F.lit(None).cast("long").alias("_own"), *nothing, *[(-v).alias(name) for name, v in totals.items()])
        return of.select(key, F.inline(F.array(come, go))).withColumn("_day", F.floor(F.col("at") / DAY))

    in_day = Window.partitionBy(key, "_day").orderBy("at").rangeBetween(*EARLIER)
    by_day = Window.partitionBy(key).orderBy("_day").rowsBetween(*EARLIER)
    days = changes(history, []).groupBy(key, "_day").agg(F.max("_own").alias("_own"), *[F.try_sum(c).alias(c) for c in totals])
    days = days.select(key, "_day", F.max("_own").over(by_day).alias("_before"), *[F.coalesce(F.try_sum(c).over(by_day), F.lit(0)).alias(f"_{c}") for c in totals])
    running = changes(rows, kept).select(
        key, "_day", "at", "_own", *kept, F.max("_own").over(in_day).alias("_last"), *[F.coalesce(F.try_sum(c).over(in_day), F.lit(0)).alias(c) for c in totals]
    )
    return running.where("_own is not null").join(days, [key, "_day"]).select(
        *rows.columns, F.coalesce("_last", "_before").alias("last_at"), *[(F.col(c) + F.col(f"_{c}")).alias(c) for c in totals]
    )


def fraud_features(timed: DataFrame) -> DataFrame:
    """Per transaction, what was known about its card and merchant just before; rows of the same second aren't earlier.

    Features depend on earlier rows alone, so a model trained on them can't see the future.
    `timed` is read several times, so it should be stored.
    """
    one = F.lit(1).cast("long")
    firsts = timed.groupBy(CARD, "merchant").agg(F.min("at").alias("at")).withColumn("first", F.lit(True))
    rows = timed.select(KEY, CARD, "merchant", "is_fraud", "at", "cents").join(firsts, [CARD, "merchant", "at"], "left")
    spend = F.coalesce("cents", F.lit(0).cast("decimal(38,2)"))
    rows = with_recent_totals(rows, timed, CARD, DAY, {"card_transactions_1d": one, "card_spend_1d": spend}).select(
        KEY, "merchant", "is_fraud", "at", (F.col("at") - F.col("last_at")).alias("seconds_since_last"),
        "card_transactions_1d", F.col("card_spend_1d").try_cast(MONEY).alias("card_spend_1d"),
        F.coalesce("first", F.lit(False)).alias("new_merchant"),
    )
    rows = with_recent_totals(rows, timed, "merchant", 30 * DAY, {"merchant_transactions_30d": one, "merchant_frauds_30d": is_fraud().cast("long")})
    return rows.select(
        KEY, "is_fraud", "seconds_since_last", "card_transactions_1d", "card_spend_1d", "new_merchant", "merchant_transactions_30d", "merchant_frauds_30d"
    )


def uses_before_fraud(timed: DataFrame, within: int = 30 * DAY) -> DataFrame:
    """Per merchant: its legitimate uses, those followed by fraud on the same card within `within` seconds, and their cards.

    Time is cut into blocks as long as `within`.  A use is followed by fraud in time if its
    card's last fraud in the same block, or its first in the next one, is; no other can be.
    """
    block = F.floor(F.col("at") / within)
    frauds = timed.where(is_fraud()).select(
        CARD,
        F.inline(F.array(
            F.struct(block.alias("block"), F.col("at").alias("same"), F.lit(None).cast("long").alias("next")),
            F.struct((block - 1).alias("block"), F.lit(None).cast("long").alias("same"), F.col("at").alias("next")),
        )),
    ).groupBy(CARD, "block").agg(F.max("same").alias("same"), F.min("next").alias("next"))
    followed = F.coalesce(F.col("same") > F.col("at"), F.lit(False)) | F.coalesce(F.col("next") <= F.col("at") + within, F.lit(False))
    uses = timed.where(is_clean()).select(CARD, "merchant", "at", block.alias("block")).join(frauds, [CARD, "block"], "left")
    pairs = uses.groupBy("merchant", CARD).agg(F.count(F.lit(1)).alias("uses"), F.count_if(followed).alias("before"))
    return pairs.groupBy("merchant").agg(
        F.sum("uses").alias("uses"), F.sum("before").alias("uses_before_fraud"), F.count_if(F.col("before") > 0).alias("cards_before_fraud")
    )


def compromised_merchants(uses: DataFrame) -> DataFrame:
    """Add `lift`: how many times more often than anywhere a use at the merchant is followed by fraud."""
    everywhere = uses.agg(F.try_divide(F.sum("uses_before_fraud"), F.sum("uses"))).scalar()
    return uses.withColumn("lift", F.try_divide(F.col("uses_before_fraud") / F.col("uses"), everywhere))


def card_months(timed: DataFrame) -> DataFrame:
    """Spend of every card in every month in which it has rows."""
    month = F.trunc("time", "month").alias("month")
    return timed.groupBy(CARD, month).agg(money_sum(F.coalesce("cents", F.lit(0).cast("decimal(38,2)"))).alias("spend"))


def card_retention(months: DataFrame) -> DataFrame:
    """Per month of first use and later month: how many of these cards are in use, and their spend.

    A month in which no card at all has rows is left out; one in which only the cohort has none counts 0.
    """
    known = months.agg(F.collect_set("month")).scalar()
    cohort = F.min("month").over(Window.partitionBy(CARD)).alias("cohort_month")
    used = months.select(cohort, "month", "spend").groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_cards"), money_sum("spend").alias("spend"))
    cohorts = used.where("month = cohort_month").select("cohort_month", F.col("active_cards").alias("cards"))
    grid = cohorts.withColumn("known", known).select("cohort_month", "cards", F.explode("known").alias("month")).where("month >= cohort_month")
    return grid.join(used, ["cohort_month", "month"], "left").select(
        "cohort_month", "month", "cards", F.coalesce("active_cards", F.lit(0).cast("long")).alias("active_cards"),
        F.when(F.col("active_cards").isNull(), 0).otherwise(F.col("spend")).try_cast(MONEY).alias("spend"),
    )
