"""Each batch job equals its reference SQL, run by DuckDB over the same tables."""

import os

import pytest
from support import duck, duck_rows, same_multiset, spark_rows

from ledgerlane import jobs
from ledgerlane.reference_sql import reference_queries

JOBS = {
    "deduplicate": jobs.deduplicate_job,
    "fill_unknowns": jobs.fill_unknowns_job,
    "cast_amount": jobs.cast_amount_job,
    "calendar_features": jobs.calendar_features_job,
    "rolling_average": jobs.rolling_average_job,
    "weekday_count": jobs.weekday_count_job,
    "merchant_distance": jobs.merchant_distance_job,
    "daily_card_count": jobs.daily_card_count_job,
    "non_fraud_filter": jobs.non_fraud_filter_job,
    "distinct_entities": jobs.distinct_entities_job,
    "customer_category_spend": jobs.customer_category_spend_job,
    "category_rank": jobs.category_rank_job,
    "export_row_cap": jobs.export_row_cap_job,
    "gold_spend_by_category": jobs.gold_spend_by_category_job,
    "gold_fraud_by_state": jobs.gold_fraud_by_state_job,
    "gold_top_merchants": jobs.gold_top_merchants_job,
    "gold_daily_trend": jobs.gold_daily_trend_job,
    "gold_category_recommendations": jobs.gold_category_recommendations_job,
    "gold_summary_metrics": jobs.gold_summary_metrics_job,
    "report_categories": jobs.report_categories_job,
    "report_fraud_risk": jobs.report_fraud_risk_job,
    "report_daily_trends": jobs.report_daily_trends_job,
    "report_top_merchants": jobs.report_top_merchants_job,
    "report_recommendations": jobs.report_recommendations_job,
    "report_summary": jobs.report_summary_job,
    "monthly_spend_by_category": jobs.monthly_spend_by_category_job,
    "top_merchants_per_category": jobs.top_merchants_per_category_job,
    "card_summary": jobs.card_summary_job,
    "state_daily_trend": jobs.state_daily_trend_job,
    "weekday_hour_counts": jobs.weekday_hour_counts_job,
    "card_category_shares": jobs.card_category_shares_job,
    "merchant_summary": jobs.merchant_summary_job,
    "state_category_spend": jobs.state_category_spend_job,
    "daily_fraud_trend": jobs.daily_fraud_trend_job,
    "fraud_by_category": jobs.fraud_by_category_job,
    "fraud_by_hour": jobs.fraud_by_hour_job,
    "dq_rule_counts": jobs.dq_rule_counts_job,
    "dq_quarantine": jobs.dq_quarantine_job,
    "upsert_updates": jobs.upsert_updates_job,
    "late_row_recompute": jobs.late_row_recompute_job,
    "update_refresh": jobs.update_refresh_job,
    "silver_partitioned_write": jobs.silver_partitioned_write_job,
    "materialize_layers": jobs.materialize_layers_job,
    "publish_views": jobs.publish_views_job,
    "stream_ingest": jobs.stream_ingest_job,
    "stream_dedup": jobs.stream_dedup_job,
    "stream_daily_totals": jobs.stream_daily_totals_job,
    "stream_spend_by_category": jobs.stream_spend_by_category_job,
    "stream_merchant_windows": jobs.stream_merchant_windows_job,
    "stream_card_daily_counts": jobs.stream_card_daily_counts_job,
    "stream_top_merchants": jobs.stream_top_merchants_job,
    "stream_summary_metrics": jobs.stream_summary_metrics_job,
    "stream_rolling_average": jobs.stream_rolling_average_job,
}

SCALES = ("sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_job_matches_reference(spark, test_data_dir, name, scale):
    data_dir = os.path.join(test_data_dir, scale)
    if name not in JOBS:
        pytest.skip("checked by its own test")
    cols, got = spark_rows(JOBS[name](spark, data_dir))
    ref_cols, want = duck_rows(duck(data_dir), reference_queries()[name])
    assert cols == ref_cols
    ok, diff = same_multiset(got, want)
    assert ok, diff
