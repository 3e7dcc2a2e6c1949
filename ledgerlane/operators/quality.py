"""Data-quality checks on raw transaction rows, before any cleaning.

`rule_counts` reports how many rows break each rule; `quarantine` lists the
rows that break a row-level rule with the names of the rules they break.
Both read the raw text and leave it untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import amount_double, coordinate, is_known_label, wallclock

# Rules judged on a row alone, by name.
ROW_RULES = (
    "null_id",
    "bad_time",
    "bad_amount",
    "bad_label",
    "bad_home_position",
    "bad_merchant_position",
)
# All rules of the report, in report order.
ALL_RULES = (
    "null_id",
    "repeated_id",
    "exact_repeat",
    "bad_time",
    "bad_amount",
    "bad_label",
    "missing_merchant",
    "missing_category",
    "missing_state",
    "bad_home_position",
    "bad_merchant_position",
)


def row_rule_checks(key: str = "rec_id") -> dict[str, Column]:
    """Boolean columns, true where a row breaks the rule."""
    return {
        "null_id": F.col(key).isNull(),
        "bad_time": wallclock("trans_date_trans_time").isNull(),
        "bad_amount": amount_double("amt").isNull(),
        "bad_label": ~is_known_label("is_fraud"),
        "missing_merchant": F.col("merchant").isNull(),
        "missing_category": F.col("category").isNull(),
        "missing_state": F.col("state").isNull(),
        "bad_home_position": coordinate("lat").isNull() | coordinate("long").isNull(),
        "bad_merchant_position": coordinate("merch_lat").isNull() | coordinate("merch_long").isNull(),
    }


def rule_counts(raw: DataFrame, key: str = "rec_id") -> DataFrame:
    """One row per rule: rows breaking it (`failed`) and the table's row count.

    Row rules are conditional counts of one scan.  Each repeat rule is one
    group-by (by the key, and by the whole row) whose groups beyond their
    first row are the repeats; both combine on the map side, and summing the
    group sizes gives the row count again, so no join is needed.
    """
    checks = row_rule_checks(key)
    scan = raw.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(n) for n, c in checks.items()])
    stacked = ", ".join(f"'{n}', cast({n} as bigint)" for n in checks)
    row_rules = scan.selectExpr(f"stack({len(checks)}, {stacked}) as (rule, failed)", "rows")

    def repeats(rule: str, keys: list[str], counted) -> DataFrame:
        groups = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        return groups.agg(
            F.coalesce(F.sum(F.when(counted, F.col("_n") - 1)), F.lit(0)).cast("long").alias("failed"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        ).select(F.lit(rule).alias("rule"), "failed", "rows")

    by_id = repeats("repeated_id", [key], F.col(key).isNotNull())
    by_row = repeats("exact_repeat", raw.columns, F.lit(True))
    return row_rules.unionByName(by_id).unionByName(by_row)


def quarantine(raw: DataFrame, key: str = "rec_id") -> DataFrame:
    """Raw rows breaking at least one row rule, with the sorted names of the rules broken."""
    checks = row_rule_checks(key)
    names = F.array(*[F.when(checks[n], F.lit(n)) for n in ROW_RULES])
    failed = F.array_sort(F.array_compact(names))
    return (
        raw.select(key, "trans_date_trans_time", "cc_num", "amt", "trans_num", "is_fraud", failed.alias("failed_rules"))
        .filter(F.size("failed_rules") > 0)
    )
