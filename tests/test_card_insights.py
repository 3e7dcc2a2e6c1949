"""Bursts, merchant names and drift, restatements, tokens and offers against plain Python over the same rows."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerlane import jobs
from ledgerlane.models import offers
from ledgerlane.operators.bursts import card_bursts
from ledgerlane.operators.sharing import shareable_transactions
from support import cents_of, time_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, test_data_dir):
    return os.path.join(test_data_dir, request.param)


def total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def plain_bursts(rows, within=3600, least=3):
    """Sets of transactions that some window of an hour holds, merged while they share one."""
    cards = defaultdict(list)
    for r in rows:
        if time_of(r):
            cards[r.cc_num].append(r)
    found = []
    for card, own in cards.items():
        own.sort(key=time_of)
        groups = []
        for i, r in enumerate(own):
            span = {k for k in range(i, len(own)) if (time_of(own[k]) - time_of(r)).total_seconds() <= within}
            if len(span) >= least:
                for g in [g for g in groups if g & span]:
                    span |= g
                    groups.remove(g)
                groups.append(span)
        for g in groups:
            part = [own[k] for k in sorted(g)]
            found.append((card, time_of(part[0]), time_of(part[-1]), len(part), total(cents_of(r.amt) for r in part), sum(r.is_fraud == "1" for r in part)))
    return Counter(found)


def test_bursts_equal_the_definition(spark, folder):
    rows = jobs.unique_raw(spark, folder).collect()
    assert Counter(map(tuple, jobs.card_velocity_alerts_job(spark, folder).collect())) == plain_bursts(rows)


def test_bursts_of_busy_cards_run_past_midnight_without_overlap(spark):
    draw = random.Random(3)
    start = dt.datetime(2024, 2, 28, 21)
    times = [(f"c{k % 3}", start + dt.timedelta(seconds=draw.randrange(0, 90_000 * (1 + k % 3), 60))) for k in range(400)]
    times += [("c1", start)] * 3 + [("day", start + dt.timedelta(minutes=29 * k)) for k in range(200)]
    rows = spark.createDataFrame([(c, str(t), "1.00", str(k % 2)) for k, (c, t) in enumerate(times)], "cc_num string, trans_date_trans_time string, amt string, is_fraud string")
    found = card_bursts(rows).collect()
    assert Counter(map(tuple, found)) == plain_bursts(rows.collect())
    assert [r.transactions for r in found if r.cc_num == "day"] == [200]
    for a in found:
        assert not any(a.cc_num == b.cc_num and a.burst_start < b.burst_start <= a.burst_end for b in found)
    assert card_bursts(rows.limit(0)).count() == 0


def test_spellings_share_one_standard_name(spark, folder):
    def tidy(name):
        return " ".join(name.split())

    rows = [r.merchant for r in jobs.unique_raw(spark, folder).collect() if r.merchant and tidy(r.merchant)]
    names, found = Counter(map(tidy, rows)), jobs.merchant_directory_job(spark, folder).collect()
    assert {r.merchant: r.transactions for r in found} == Counter(rows)
    for r in found:
        same = [(-n, name) for name, n in names.items() if name.lower() == tidy(r.merchant).lower()]
        assert r.standard_name == min(same)[1]


def test_drift_equals_month_by_month_comparison(spark, folder):
    counts, spend = Counter(), defaultdict(Decimal)
    for r in jobs.unique_raw(spark, folder).collect():
        if t := time_of(r):
            key = (r.merchant if r.merchant is not None else "UNKNOWN", t.date().replace(day=1), r.category if r.category is not None else "UNKNOWN")
            counts[key] += 1
            spend[key] += cents_of(r.amt) or 0
    months = Counter()
    for (m, month, _), n in counts.items():
        months[m, month] += n
    expected = {}
    for m, month in months:
        last = (month - dt.timedelta(days=1)).replace(day=1)
        for c in {k[2] for k in counts if k[0] == m and k[1] in (month, last)}:
            now, then = (m, month, c), (m, last, c)
            share = counts[now] / months[m, month]
            changed = (spend[now] - spend[then], share - counts[then] / months[m, last]) if (m, last) in months else (None, None)
            expected[now] = (counts[now], spend[now], share, *changed)
    found = {(r.merchant, r.month, r.category): tuple(r)[3:] for r in jobs.merchant_category_drift_job(spark, folder).collect()}
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values), key


def test_restatements_explain_every_month(spark, folder):
    before = {r.transaction_id: r for r in jobs.unique_raw(spark, folder).collect()}
    delivery = {r.transaction_id: r for r in jobs.unique_raw(spark, folder, jobs.TXN_UPDATES).collect()}
    after = {**before, **delivery}

    def month(r):
        return time_of(r).date().replace(day=1) if time_of(r) else None

    found = {r.month: tuple(r)[1:] for r in jobs.restatement_report_job(spark, folder).collect()}
    assert found.keys() == {month(r) for r in [*before.values(), *after.values()]}
    for m, values in found.items():
        old, new = ([r for r in side.values() if month(r) == m] for side in (before, after))
        frauds = [sum(r.is_fraud == "1" for r in side) for side in (old, new)]
        added = sum(r.transaction_id not in before for r in new)
        assert values == (len(old), len(new), total(cents_of(r.amt) for r in old), total(cents_of(r.amt) for r in new), *frauds, added)
    changed = {r.transaction_id: tuple(r)[1:] for r in jobs.store(spark).read("restated_transactions").collect()}
    assert changed == {
        k: (before[k].amt, r.amt, before[k].is_fraud, r.is_fraud)
        for k, r in delivery.items()
        if k in before and (cents_of(before[k].amt) != cents_of(r.amt) or before[k].is_fraud != r.is_fraud)
    }


# Made up for these tests; they guard nothing.
SECRET, OTHER = b"first made-up secret", b"second made-up secret"


def test_tokens_depend_on_card_and_secret_alone(spark, folder, capfd):
    rows = jobs.unique_raw(spark, folder)
    found = shareable_transactions(rows, SECRET)
    assert found.columns == ["transaction_id", "trans_date_trans_time", "card_token", "merchant", "category", "amt", "state", "is_fraud"]
    cards = {r.transaction_id: r.cc_num for r in rows.collect()}
    tokens = {r.transaction_id: r.card_token for r in found.collect()}
    assert tokens == {r.transaction_id: r.card_token for r in shareable_transactions(rows.repartition(3), SECRET).collect()}
    assert len({(cards[k], t) for k, t in tokens.items()}) == len(set(cards.values())) == len(set(tokens.values()))
    others = {r.card_token for r in shareable_transactions(rows, OTHER).collect()}
    assert not others & set(tokens.values())
    found.explain("extended")
    assert SECRET.decode() not in capfd.readouterr().out + found._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        shareable_transactions(rows, b"short")


def test_null_and_empty_cards_have_tokens_of_their_own(spark):
    columns = "transaction_id, trans_date_trans_time, merchant, category, amt, state, is_fraud".split(", ")
    rows = spark.createDataFrame([(None, *"1234567"), ("", *"1234567"), (" ", *"1234567")], ", ".join(f"{c} string" for c in ["cc_num", *columns]))
    tokens = [r.card_token for r in shareable_transactions(rows, SECRET).collect()]
    assert len(set(tokens)) == 3 and all(tokens)


def test_offers_are_new_and_hit_more_often_than_chance(spark, sf001):
    found = defaultdict(list)
    for r in jobs.merchant_recommendations_job(spark, sf001).orderBy("customer_id", "recommendation_rank").collect():
        found[r.customer_id].append(r)
    used, later = defaultdict(set), defaultdict(set)
    for r in jobs.unique_raw(spark, sf001).collect():
        if r.is_fraud == "0" and time_of(r) and (r.merchant or "").strip(" "):
            (used if time_of(r) < dt.datetime(2024, 10, 1) else later)[r.cc_num].add(r.merchant.strip(" "))
    every = set().union(*used.values())
    hits = chance = 0
    assert found.keys() == used.keys()
    for card, own in used.items():
        offered = [r.merchant for r in found[card]]
        assert [r.recommendation_rank for r in found[card]] == list(range(1, min(10, len(every - own)) + 1))
        assert len(set(offered)) == len(offered) and set(offered) <= every - own
        assert all(a.score >= b.score for a, b in zip(found[card], found[card][1:]))
        hits += len(set(offered) & later[card])
        chance += len(offered) * len(later[card] & every - own) / max(1, len(every - own))
    assert hits >= 2 * chance > 0


def test_offers_are_the_best_of_all_unused_merchants(spark):
    draw = random.Random(4)
    bought = [(f"c{c}", f"m{int(draw.paretovariate(0.6)) % 60}", draw.choice(["NY", "TX", ""])) for c in range(60) for _ in range(draw.choice([2, 9, 60]))]
    pairs, cards = offers.card_profiles(spark.createDataFrame(bought, "customer_id string, merchant string, state string"))
    found = offers.recommend(pairs, cards, offers.rank_merchants(pairs, cards, 5), 5).collect()
    users, home = defaultdict(set), {r.customer_id: r.state for r in cards.collect()}
    for c, m, _ in bought:
        users[m].add(c)
    size = Counter(home.values())
    for card, state in home.items():
        score = {m: (sum(home[c] == state for c in u) + len(u) * offers.PRIOR / len(home)) / (size[state] + offers.PRIOR) for m, u in users.items() if card not in u}
        best = sorted(score.values(), reverse=True)[:5]
        assert [r.score for r in sorted(found, key=lambda r: r.recommendation_rank) if r.customer_id == card] == pytest.approx(best)
