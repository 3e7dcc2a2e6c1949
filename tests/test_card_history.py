"""Retention, features, compromised merchants, delivery checks, forecasts and backtests against plain Python over the same rows."""

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import accumulate

import duckdb
import pytest

from ledgerlane import jobs
from support import cents_of, time_of

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, test_data_dir):
    return os.path.join(test_data_dir, request.param)


@pytest.fixture(scope="module")
def rows(spark, folder):
    return [r for r in jobs.unique_raw(spark, folder).collect() if time_of(r)]


def name_of(text):
    return "UNKNOWN" if text is None else text


def month(row):
    return time_of(row).date().replace(day=1)


def test_retention(spark, folder, rows):
    first, active, spend = {}, defaultdict(set), Counter()
    for r in rows:
        first[r.cc_num] = min(month(r), first.get(r.cc_num, month(r)))
    for r in rows:
        active[first[r.cc_num], month(r)].add(r.cc_num)
        spend[first[r.cc_num], month(r)] += cents_of(r.amt) or 0
    cohorts = Counter(first.values())
    expected = {(c, m): (cohorts[c], len(active[c, m]), spend[c, m]) for c in cohorts for m in {month(r) for r in rows} if m >= c}
    assert {(r[0], r[1]): tuple(r[2:]) for r in jobs.card_retention_job(spark, folder).collect()} == expected


def test_features_and_compromised_merchants(spark, folder, rows):
    times = {r.transaction_id: time_of(r) for r in rows}
    cards, merchants = defaultdict(list), defaultdict(list)
    for r in rows:
        cards[r.cc_num].append(r)
        merchants[name_of(r.merchant)].append(r)
    expected, uses = {}, defaultdict(list)
    for r in rows:
        at, name = times[r.transaction_id], name_of(r.merchant)
        before = [x for x in cards[r.cc_num] if times[x.transaction_id] < at]
        day = [x for x in before if at - times[x.transaction_id] <= DAY]
        there = [x for x in merchants[name_of(r.merchant)] if times[x.transaction_id] < at and at - times[x.transaction_id] <= 30 * DAY]
        expected[r.transaction_id] = (
            r.is_fraud, min((int((at - times[x.transaction_id]).total_seconds()) for x in before), default=None), len(day), sum(cents_of(x.amt) or 0 for x in day),
            all(name_of(x.merchant) != name for x in before), len(there), sum(x.is_fraud == "1" for x in there),
        )
        if r.is_fraud == "0":
            uses[name].append((r.cc_num, any(x.is_fraud == "1" and dt.timedelta() < times[x.transaction_id] - at <= 30 * DAY for x in cards[r.cc_num])))
    assert {r[0]: tuple(r[1:]) for r in jobs.fraud_features_job(spark, folder).collect()} == expected
    found = {r.merchant: r for r in jobs.compromised_merchants_job(spark, folder).collect()}
    assert {k: tuple(r[1:4]) for k, r in found.items()} == {k: (len(v), sum(b for _, b in v), len({c for c, b in v if b})) for k, v in uses.items()}
    everywhere = sum(b for v in uses.values() for _, b in v) / sum(map(len, uses.values()))
    for k, v in uses.items():
        assert found[k].lift == (pytest.approx(sum(b for _, b in v) / len(v) / everywhere) if everywhere else None)


def test_delivery_check(spark, folder):
    tables = [jobs.read_table(spark, folder, name).toPandas() for name in (jobs.CARD_TXNS, jobs.TXN_UPDATES)]
    found = {r.column_name: r for r in jobs.delivery_check_job(spark, folder).collect()}
    assert list(tables[0].columns) == sorted(found, key=list(tables[0].columns).index)
    for c, row in found.items():
        old, new = (t[c] for t in tables)
        assert (row.missing_before, row.missing_delivered) == pytest.approx((old.isna().mean(), new.isna().mean()))
        assert row.unseen_values == len(set(new.dropna()) - set(old.dropna()))
        sides = [Counter(t.dropna()) for t in (old, new)]
        if c in ("amt", "lat", "long", "city_pop", "unix_time", "merch_lat", "merch_long"):
            read = "try_cast(trim(v, ' \t\r\n') as double)"
            keep = r"regexp_full_match(trim(v, ' \t\r\n'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
            sides = []
            for values in (old, new):
                texts = duckdb.from_df(values.dropna().to_frame("v"))
                sides.append(Counter(x for (x,) in texts.filter(keep).project(read).fetchall() if x is not None))
        all_ = [sum(s.values()) for s in sides]
        if not all(all_):
            assert row.shift is None
            continue
        gaps = [sides[0][x] / all_[0] - sides[1][x] / all_[1] for x in sorted({*sides[0], *sides[1]})]
        if c in ("amt", "lat", "long", "city_pop", "unix_time", "merch_lat", "merch_long"):
            shift = max(map(abs, accumulate(gaps)))
        else:
            shift = sum(map(abs, gaps)) / 2
        assert row.shift == pytest.approx(shift, abs=1e-9), c


def test_recommendation_backtest(spark, folder, rows):
    clean = [r for r in rows if r.is_fraud == "0"]
    def top(part):
        sums = {}
        for r in part:
            c = cents_of(r.amt)
            sums[name_of(r.category)] = sums.get(name_of(r.category)) if c is None else (sums.get(name_of(r.category)) or 0) + c
        return sorted(sums, key=lambda k: (sums[k] is None, -(sums[k] or 0), k.encode()))[:3]

    cards, expected = defaultdict(list), defaultdict(lambda: [0, 0, 0])
    for r in clean:
        cards[r.cc_num].append(r)
    for m in {month(r) for r in clean}:
        popular = top(r for r in clean if month(r) < m)
        for own in cards.values():
            bought = {name_of(r.category) for r in own if month(r) == m}
            for i, category in enumerate(top(r for r in own if month(r) < m) if bought else []):
                counts = expected[m, i + 1]
                counts[0] += 1
                counts[1] += category in bought
                counts[2] += popular[i] in bought
    assert {(r[0], r[1]): list(r[2:]) for r in jobs.recommendation_backtest_job(spark, folder).collect()} == expected


def test_fraud_backtest_counts(spark, folder, rows):
    labelled = [r for r in rows if r.is_fraud in ("0", "1") and month(r) >= dt.date(2023, 7, 1)]
    sizes, frauds = Counter(map(month, labelled)), Counter(month(r) for r in labelled if r.is_fraud == "1")
    found = jobs.fraud_backtest_job(spark, folder).collect()
    assert {r.month: tuple(r[1:4]) for r in found} == {m: (n, frauds[m], -(-n // 100)) for m, n in sizes.items()}
    assert all(0 <= r.caught_transactions <= min(r.alerts, r.fraud_transactions) for r in found)


def test_backtest_and_forecast_beat_plain_guesses(spark, test_data_dir):
    found = jobs.fraud_backtest_job(spark, os.path.join(test_data_dir, "sf0.1")).collect()
    expected = sum(r.alerts * r.fraud_transactions / r.transactions for r in found)
    assert expected >= 2 and sum(r.caught_transactions for r in found) >= 5 * expected
    folder, start = os.path.join(test_data_dir, "sf0.01"), dt.date(2024, 10, 1)
    spent = Counter()
    for r in jobs.unique_raw(spark, folder).collect():
        if time_of(r):
            spent[name_of(r.category), time_of(r).date()] += cents_of(r.amt) or 0
    rows = jobs.spend_forecast_job(spark, folder).collect()
    assert {(r.category, r.transaction_date): r.spend for r in rows} == {
        (c, start + i * DAY): spent[c, start + i * DAY] for c in {c for c, d in spent if d < start} for i in range(92)
    }
    repeated = sum(abs(r.spend - spent[r.category, start - (7 - (r.transaction_date - start).days % 7) * DAY]) for r in rows)
    assert sum(abs(float(r.spend) - r.forecast) for r in rows) <= 0.9 * float(repeated)
