"""What a later delivery changes in transactions that were already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import MONEY, amount_cents_to_sum, is_fraud, money_sum, wallclock
from .clean import KEY

FIELDS = ("trans_date_trans_time", "amt", "is_fraud")


def compare_states(before: DataFrame, delivery: DataFrame, key: str = KEY) -> DataFrame:
    """One row per transaction id with its state `before` and `after` the delivery.

    Both inputs hold one row per id; a null id is one id.  `before` is null for an id that
    the delivery adds, and an id that it doesn't name stays as it was.
    """
    state = F.struct(*FIELDS)
    rows = before.select(key, state.alias("old"), F.lit(None).cast(before.select(state.alias("s")).schema["s"].dataType).alias("new"))
    rows = rows.unionByName(delivery.select(key, F.lit(None).cast(rows.schema["old"].dataType).alias("old"), state.alias("new")))
    # Each side has one row at most, so any value that isn't null is the side's own.
    joined = rows.groupBy(key).agg(F.any_value("old", F.lit(True)).alias("before"), F.any_value("new", F.lit(True)).alias("new"))
    return joined.select(key, "before", F.coalesce("new", "before").alias("after"))


def restated_transactions(states: DataFrame, key: str = KEY) -> DataFrame:
    """Transactions whose amount or fraud label the delivery changed, with old and new values as text.

    Amounts are compared as cents, so '12.0' for '12.00' is no change; a value that appears
    or disappears is one.
    """
    amount = ~amount_cents_to_sum("before.amt").eqNullSafe(amount_cents_to_sum("after.amt"))
    label = ~F.col("before.is_fraud").eqNullSafe(F.col("after.is_fraud"))
    return states.where(F.col("before").isNotNull() & (amount | label)).select(
        key,
        F.col("before.amt").alias("old_amt"),
        F.col("after.amt").alias("new_amt"),
        F.col("before.is_fraud").alias("old_is_fraud"),
        F.col("after.is_fraud").alias("new_is_fraud"),
    )


def restatement_report(states: DataFrame) -> DataFrame:
    """Transactions, revenue and fraud of every month before and after the delivery."""

    def side(name: str):
        return F.struct(
            F.trunc(F.to_date(wallclock(f"{name}.trans_date_trans_time")), "month").alias("month"),
            F.lit(name).alias("side"),
            amount_cents_to_sum(f"{name}.amt").alias("cents"),
            is_fraud(f"{name}.is_fraud").alias("fraud"),
            ((F.lit(name) == "after") & F.col("before").isNull()).alias("added"),
        )

    old = F.when(F.col("before").isNotNull(), side("before"))
    rows = states.select(F.explode(F.array_compact(F.array(old, side("after")))).alias("row")).select("row.*")
    is_old, is_new = F.col("side") == "before", F.col("side") == "after"
    return rows.groupBy("month").agg(
        F.count_if(is_old).alias("transactions_before"),
        F.count_if(is_new).alias("transactions_after"),
        money_sum(F.when(is_old, F.col("cents"))).try_cast(MONEY).alias("revenue_before"),
        money_sum(F.when(is_new, F.col("cents"))).try_cast(MONEY).alias("revenue_after"),
        F.count_if(is_old & F.col("fraud")).alias("fraud_before"),
        F.count_if(is_new & F.col("fraud")).alias("fraud_after"),
        F.count_if("added").alias("added_transactions"),
    )
