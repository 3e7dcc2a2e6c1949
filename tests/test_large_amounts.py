"""Amounts beyond what money columns hold: totals with them are null or a double, never the total of the others."""

import datetime as dt

import pytest

from ledgerlane.operators import gold
from ledgerlane.operators.clean import clean_transactions

COLUMNS = ("rec_id", "trans_date_trans_time", "cc_num", "merchant", "category", "amt", "state", "is_fraud")


@pytest.fixture(scope="module")
def silver(spark):
    amounts = ["10", "1e30", "20", "0.5", "0.25", "7", "3", "1e17", "1.5", "-1e30", "9e307", "1e400"]
    start = dt.datetime(2024, 1, 1)
    rows = [(f"{k:02}", str(start + dt.timedelta(hours=k)), "c", "m", "big" if k == 1 else "odd", a, "NY", "0") for k, a in enumerate(amounts)]
    rows += [("x", "2024-01-01 00:00:00", "d", "n", "small", "1e17", "TX", "0"), ("y", "2024-01-01 00:00:01", "d", "n", "small", "5", "TX", "0")]
    return clean_transactions(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS)))


def test_double_totals_hold_large_amounts(silver):
    found = {r.category: r.total_spend for r in gold.spend_by_category(silver).collect()}
    assert found["big"] == 1e30 and found["small"] == 1e17 + 5 and found["odd"] == pytest.approx(9e307)
    assert [r.merchant for r in gold.top_merchants(silver).collect()] == ["m", "n"]
