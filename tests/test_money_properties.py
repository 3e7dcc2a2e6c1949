"""Exact rounding against Python's decimal arithmetic on many random cases."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlane.functions import amount_cents, half_up_div, money_average, percent

CENT = Decimal("0.01")

cases = st.lists(
    st.tuples(st.integers(min_value=-10**12, max_value=10**12), st.integers(min_value=1, max_value=10**6)),
    min_size=50,
    max_size=300,
)


@settings(max_examples=5, deadline=None)
@given(cases)
def test_money_average_rounds_half_away_from_zero(spark, rows):
    df = spark.createDataFrame([(Decimal(c) / 100, n) for c, n in rows], "total decimal(18,2), n long")
    got = [r[0] for r in df.select(money_average("total", "n")).collect()]
    want = [(Decimal(c) / 100 / n).quantize(CENT, rounding=ROUND_HALF_UP) for c, n in rows]
    assert got == want


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)), min_size=50, max_size=300))
def test_percent_is_exact(spark, rows):
    rows = [(min(p, w), w) for p, w in rows]
    df = spark.createDataFrame(rows, "part long, whole long")
    got = [r[0] for r in df.select(percent("part", "whole")).collect()]
    want = [(Decimal(100 * p) / w).quantize(CENT, rounding=ROUND_HALF_UP) for p, w in rows]
    assert got == want


@settings(max_examples=3, deadline=None)
@given(st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=50, max_size=300), st.integers(0, 6))
def test_amount_text_rounds_exactly(spark, mantissas, scale):
    texts = [str(Decimal(m).scaleb(-scale)) for m in mantissas]
    df = spark.createDataFrame([(t,) for t in texts], "amt string")
    got = [r[0] for r in df.select(amount_cents("amt")).collect()]
    want = [Decimal(t).quantize(CENT, rounding=ROUND_HALF_UP) for t in texts]
    assert got == want


def test_half_up_div_returns_null_for_no_rows(spark):
    df = spark.createDataFrame([(Decimal("5.00"), 0)], "total decimal(18,2), n long")
    assert df.select(half_up_div("total", "n", 2)).first()[0] is None
