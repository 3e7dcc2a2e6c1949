"""The six gold datasets and the steps they are built from.

Each function takes silver-shaped rows (one row per transaction id, names
filled, `amt` a double, calendar parts present) and returns the aggregate.
Money is summed in exact cents and converted to the published type at the end;
every group-by combines on the map side, so a hot merchant or card costs no
more than its share of the partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import MONEY, cents_to_sum, double_total, is_clean, is_fraud, money_average, money_sum, percent

TOP_MERCHANTS = 10
TOP_CATEGORIES = 3


def _spend(col: str = "amt"):
    return double_total(col)


def spend_by_category(silver: DataFrame) -> DataFrame:
    """Spend and row count per category, highest spend first; fraud included."""
    return (
        silver.groupBy("category")
        .agg(_spend().alias("total_spend"), F.count(F.lit(1)).alias("transaction_count"))
        .orderBy(F.col("total_spend").desc_nulls_last(), F.col("category").asc_nulls_first())
    )


def fraud_by_state(silver: DataFrame) -> DataFrame:
    """Rows, fraud rows and exact fraud percentage per state, highest rate first."""
    return (
        silver.groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.count_if(is_fraud()).alias("fraud_transactions"),
        )
        .withColumn(
            "fraud_rate_percent",
            percent("fraud_transactions", "total_transactions").cast("double"),
        )
        .orderBy(F.col("fraud_rate_percent").desc_nulls_last(), F.col("state").asc_nulls_first())
    )


def merchant_spend(silver: DataFrame) -> DataFrame:
    return silver.groupBy("merchant").agg(
        _spend().alias("_spend"), F.count(F.lit(1)).alias("transaction_count")
    )


def top_merchants(silver: DataFrame, n: int = TOP_MERCHANTS) -> DataFrame:
    """The `n` merchants with the highest spend; null spend last, ties by name.

    Sort and limit stay adjacent so Spark plans a per-partition top-n
    (TakeOrderedAndProject) instead of a global sort.
    """
    return (
        merchant_spend(silver)
        .orderBy(F.col("_spend").desc_nulls_last(), F.col("merchant").asc_nulls_first())
        .limit(n)
        .select("merchant", F.col("_spend").alias("total_spend"), "transaction_count")
    )


def daily_trend(silver: DataFrame) -> DataFrame:
    """Spend and row count per calendar date, ascending with the null date first."""
    return (
        silver.groupBy("transaction_date")
        .agg(_spend().alias("daily_spend"), F.count(F.lit(1)).alias("transaction_count"))
        .orderBy(F.col("transaction_date").asc_nulls_first())
    )


def non_fraud(silver: DataFrame) -> DataFrame:
    """Rows labelled exactly '0'; null and other labels are dropped."""
    return silver.filter(is_clean())


def customer_category_spend(silver: DataFrame) -> DataFrame:
    """Non-fraud spend and row count per (card, category) pair."""
    return (
        non_fraud(silver)
        .groupBy(F.col("cc_num").alias("customer_id"), "category")
        .agg(_spend().alias("total_spent"), F.count(F.lit(1)).alias("txn_count"))
    )


def category_rank(pairs: DataFrame, limit: int | None = None) -> DataFrame:
    """Number each card's categories 1, 2, 3... by spend descending, ties by category.

    With `limit`, keep ranks up to it; Spark then plans a per-group limit that
    runs partly before the shuffle by card.
    """
    w = Window.partitionBy("customer_id").orderBy(
        F.col("total_spent").desc_nulls_last(), F.col("category").asc_nulls_first()
    )
    ranked = pairs.withColumn("rank", F.row_number().over(w))
    if limit is not None:
        ranked = ranked.filter(F.col("rank") <= limit)
    return ranked


def category_recommendations(silver: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """Each card's top `k` categories by non-fraud spend, ordered by card text then rank."""
    return (
        category_rank(customer_category_spend(silver), k)
        .select("customer_id", "category", "total_spent", "txn_count", "rank")
        .orderBy("customer_id", "rank")
    )


def summary_metrics(silver: DataFrame) -> DataFrame:
    """One row of headline figures; counts are 0 and the rest null on empty input."""
    amount = cents_to_sum("amt")
    fraud = F.count_if(is_fraud())
    rows = F.count(F.lit(1))
    agg = silver.agg(
        rows.alias("total_transactions"),
        F.count_distinct("cc_num").alias("total_customers"),
        F.count_distinct("merchant").alias("total_merchants"),
        F.count_distinct("category").alias("total_categories"),
        money_sum(amount).alias("_revenue"),
        F.count(amount).alias("_amounts"),
        fraud.alias("_fraud"),
    )
    return agg.select(
        "total_transactions",
        "total_customers",
        "total_merchants",
        "total_categories",
        F.col("_revenue").try_cast(MONEY).alias("total_revenue"),
        money_average("_revenue", "_amounts").alias("avg_transaction_value"),
        F.when(F.col("total_transactions") > 0, F.col("_fraud")).alias("total_fraud_cases"),
        percent("_fraud", "total_transactions").alias("overall_fraud_rate_percent"),
    )


def distinct_entities(silver: DataFrame) -> DataFrame:
    """Exact distinct card, merchant and category texts (UNKNOWN counts as one)."""
    return silver.agg(
        F.count_distinct("cc_num").alias("total_customers"),
        F.count_distinct("merchant").alias("total_merchants"),
        F.count_distinct("category").alias("total_categories"),
    )
