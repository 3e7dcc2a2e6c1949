"""Jobs without exact SQL: approximate counts against brute force, exports read back."""

import json
import os

import pytest

from ledgerlane import jobs


@pytest.fixture(scope="module")
def clean_rows(spark, sf001):
    return jobs.clean(spark, sf001).cache()


def test_approx_distinct_counts_within_five_percent(spark, sf001, clean_rows):
    est = jobs.approx_distinct_entities_job(spark, sf001).first()
    exact = {
        "total_customers": clean_rows.select("cc_num").dropna().distinct().count(),
        "total_merchants": clean_rows.select("merchant").dropna().distinct().count(),
        "total_categories": clean_rows.select("category").dropna().distinct().count(),
    }
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v, (k, est[k], v)


def test_approx_daily_active_cards(spark, sf001, clean_rows):
    est = {r["transaction_date"]: (r["active_cards"], r["transactions"]) for r in jobs.approx_daily_active_cards_job(spark, sf001).collect()}
    exact = {}
    for r in clean_rows.select("transaction_date", "cc_num").collect():
        cards, n = exact.get(r[0], (set(), 0))
        if r[1] is not None:
            cards.add(r[1])
        exact[r[0]] = (cards, n + 1)
    assert set(est) == set(exact)
    for d, (cards, n) in exact.items():
        assert est[d][1] == n
        assert abs(est[d][0] - len(cards)) <= 0.05 * len(cards), d


def test_approx_percentiles_have_bounded_rank_error(spark, sf001, clean_rows):
    amounts = {}
    for r in clean_rows.select("category", "amt").collect():
        if r[1] is not None:
            amounts.setdefault(r[0], []).append(r[1])
    for row in jobs.approx_amount_percentiles_job(spark, sf001).collect():
        values = sorted(amounts.get(row["category"], []))
        assert row["amounts"] == len(values)
        if not values:
            assert row["p50"] is None
            continue
        n = len(values)
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (row["category"], q, got)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (row["category"], q)


def test_json_exports_read_back(spark, sf001):
    written = {r["export"]: r for r in jobs.json_export_job(spark, sf001).collect()}
    assert set(written) == {
        "customer_recommendations", "category_analytics", "fraud_analytics",
        "daily_trends", "top_merchants", "summary_metrics",
    }
    assert written["customer_recommendations"]["records"] == 100
    assert written["daily_trends"]["records"] == 100
    assert written["top_merchants"]["records"] == 10
    assert written["summary_metrics"]["records"] == 1

    def lines(name):
        path = written[name]["path"].replace("file:", "")
        out = []
        for f in sorted(os.listdir(path)):
            if f.startswith("part-"):
                with open(os.path.join(path, f), encoding="utf-8") as fh:
                    out += [json.loads(x) for x in fh if x.strip()]
        return out

    days = [r["transaction_date"] for r in lines("daily_trends")]
    assert days[0] is None and days[1:] == sorted(days[1:])
    assert all(d is None or len(d) == 10 for d in days)
    recs = lines("customer_recommendations")
    assert [(r["customer_id"], r["rank"]) for r in recs] == sorted((r["customer_id"], r["rank"]) for r in recs)
    assert set(lines("summary_metrics")[0]) == {
        "total_transactions", "total_customers", "total_merchants", "total_categories",
        "total_revenue", "avg_transaction_value", "total_fraud_cases", "overall_fraud_rate_percent",
    }
    states = lines("fraud_analytics")
    assert any(s["state"] is None for s in states) and all("state" in s for s in states)


def test_views_answer_sql(spark, sf001):
    counts = {r["view"]: r["rows"] for r in jobs.publish_views_job(spark, sf001).collect()}
    assert counts["summary_metrics"] == 1 and counts["top_merchants"] == 10
    bands = {r[0] for r in spark.sql("SELECT DISTINCT risk_category FROM fraud_analytics").collect()}
    assert bands <= {"High Risk", "Medium Risk", "Low Risk"}
    top = spark.sql("SELECT max(recommendation_rank) FROM customer_recommendations").first()[0]
    assert top == 3
    other = spark.newSession()
    assert other.sql("SELECT count(*) FROM global_temp.summary_metrics").first()[0] == 1


def test_stream_scores_are_probabilities(spark, sf001):
    scores = jobs.fraud_stream_scoring_job(spark, sf001)
    assert {"txn_id", "fraud_score"} <= set(scores.columns)
    lo, hi = scores.selectExpr("min(fraud_score)", "max(fraud_score)").first()
    assert 0.0 <= lo <= hi <= 1.0
