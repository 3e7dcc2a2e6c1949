"""Splitting hot cards into day buckets gives the same features as whole-card windows."""

import os

import pytest
from support import same_multiset, spark_rows

from ledgerlane import jobs

COLUMNS = ["transaction_id", "rolling_avg_amt_5", "txn_count_per_day", "txn_count_calendar_day"]


def test_jobs_split_busy_cards_too(spark, sf0001):
    low = jobs.batch.BatchSettings(busy_min_rows=10, busy_bucket_rows=5)
    found = jobs._card_windows(spark, sf0001, low, daily="txn_count_calendar_day").select(*COLUMNS)
    assert jobs.store(spark).read("busy_cards").count() > 3
    ok, diff = same_multiset(spark_rows(found)[1], spark_rows(jobs._card_windows(spark, sf0001, daily="txn_count_calendar_day").select(*COLUMNS))[1])
    assert ok, diff
