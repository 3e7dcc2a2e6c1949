"""Hand-sized inputs with expected values worked out by hand.

All rows below are made up for the tests: the card numbers, merchants and
amounts are invented and chosen to hit one rule each.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from ledgerlane.operators import gold
from ledgerlane.operators.clean import deduplicate

# Made up for the test: eleven raw records, one a verbatim repeat.
GOLDEN_CSV = """,trans_date_trans_time,cc_num,merchant,category,amt,state,lat,long,merch_lat,merch_long,is_fraud
1,2024-01-01 09:00:00,9,m1,food,10.00,AA,0,0,3,4,0
1,2024-01-01 09:00:00,9,m1,food,10.00,AA,0,0,3,4,0
2,2024-01-01 18:30:00,9,m2,fuel,20.00,AA,0,0,0,0,0
3,2024-01-08 12:00:00,9,m1,food,30.00,AA,0,0,3,4,0
4,2024-01-09 00:00:00,9,"m3, inc",travel,40.00,AA,0,0,6,8,0
5,2024-01-10 23:59:59,9,m2,toys,500.00,AA,0,0,0,0,1
6,2024-02-05 08:00:00,9,,,5.00,AA,0,0,,,0
7,2024-01-07 10:00:00,10,m1,food,,BB,0,179,0,-179,0
8,2024-01-07 10:00:00,10,m2,fuel,-2.01,BB,0,0,0,0,0
9,2024-02-29 07:00:00,11,m2,toys,7.00,,0,0,0,0,1
10,2023-12-31 22:00:00,11,m1,food,1.00,,0,0,3,4,
"""

# id -> (day of week, rolling mean, weekday count, calendar-day count, distance)
GOLDEN_SILVER = {
    "1": (2, 10.0, 3, 2, 5.0),
    "2": (2, 15.0, 3, 2, 0.0),
    "3": (2, 20.0, 3, 1, 5.0),
    "4": (3, 25.0, 1, 1, 10.0),
    "5": (4, 120.0, 1, 1, 0.0),
    "6": (2, 119.0, 1, 1, None),
    "7": (1, None, 2, 2, 358.0),
    "8": (1, -2.01, 2, 2, 0.0),
    "9": (5, 4.0, 1, 1, 0.0),
    "10": (1, 1.0, 1, 1, 5.0),
}


def _tuples(df):
    return [tuple(r) for r in df.collect()]


def _silver_rows(spark, rows):
    """Silver-shaped rows from (state, label, amount, merchant, category) tuples."""
    data = [
        Row(transaction_id=str(i), cc_num="c1", state=s, is_fraud=label, amt=a, merchant=m, category=c,
            transaction_date=dt.date(2024, 1, 1))
        for i, (s, label, a, m, c) in enumerate(rows)
    ]
    return spark.createDataFrame(
        data,
        "transaction_id string, cc_num string, state string, is_fraud string, amt double, merchant string, "
        "category string, transaction_date date",
    )


def test_top_ten_cut_keeps_the_smaller_name_on_a_tie(spark):
    names = [f"m{i:02d}" for i in range(11)]
    amounts = [100.0 - i for i in range(9)] + [5.0, 5.0]
    silver = _silver_rows(spark, [("S", "0", a, n, "c") for n, a in zip(names, amounts)])
    top = [r["merchant"] for r in gold.top_merchants(silver).collect()]
    assert len(top) == 10 and "m09" in top and "m10" not in top


def test_odd_labels_count_in_totals_but_are_neither_fraud_nor_clean(spark):
    silver = _silver_rows(spark, [("S", lab, 1.0, "m", "c") for lab in ("true", "1.0", " 1", "0", "1", None)])
    state = gold.fraud_by_state(silver).first()
    assert (state["total_transactions"], state["fraud_transactions"]) == (6, 1)
    assert gold.non_fraud(silver).count() == 1


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, v or "") for v in t))


def test_conflicting_copies_resolve_by_content_under_any_partitioning(spark):
    # Made up for the test: two ids with restated copies and three null ids.
    rows = [
        ("1", "2024-01-01 00:00:00", "9.00", "0"),
        ("1", "2024-01-01 00:00:00", "10.00", "1"),
        ("2", "2024-01-02 00:00:00", "5.00", None),
        ("2", "2024-01-02 00:00:00", "5.00", "0"),
        (None, "2024-01-03 00:00:00", "1.00", "0"),
        (None, None, "2.00", "0"),
        (None, "2024-01-01 00:00:00", "3.00", "0"),
    ]
    df = spark.createDataFrame(rows, "transaction_id string, t string, amt string, is_fraud string")
    want = _sorted_rows(deduplicate(df))
    assert len(want) == 3
    assert ("1", "2024-01-01 00:00:00", "10.00", "1") in want  # '10.00' < '9.00' as text
    assert ("2", "2024-01-02 00:00:00", "5.00", "0") in want  # nulls last
    assert (None, "2024-01-01 00:00:00", "3.00", "0") in want
    for n in (1, 3, 7):
        shuffled = df.repartition(n).orderBy(F.rand(n))
        assert _sorted_rows(deduplicate(shuffled)) == want
    assert _sorted_rows(deduplicate(deduplicate(df))) == want


def test_quality_report_lists_every_rule_once_even_when_empty(spark):
    from ledgerlane.operators.quality import ALL_RULES, rule_counts

    empty = spark.createDataFrame(
        [],
        "rec_id string, trans_date_trans_time string, cc_num string, merchant string, category string, "
        "amt string, state string, lat string, long string, merch_lat string, merch_long string, is_fraud string",
    )
    got = {r["rule"]: (r["failed"], r["rows"]) for r in rule_counts(empty).collect()}
    assert sorted(got) == sorted(ALL_RULES)
    assert set(got.values()) == {(0, 0)}
