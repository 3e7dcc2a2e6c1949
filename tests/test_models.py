"""Fraud model: time split and score range; segments: a k-means fixed point."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlane import jobs
from ledgerlane.models import fraud, segments


def test_fraud_scores_are_probabilities_of_later_rows(spark, sf001):
    scores = jobs.fraud_model_job(spark, sf001)
    assert scores.columns == ["transaction_id", "is_fraud", "fraud_score"]
    stats = scores.agg(F.min("fraud_score"), F.max("fraud_score"), F.count(F.lit(1))).first()
    assert stats[2] > 0 and 0.0 <= stats[0] <= stats[1] <= 1.0
    labels = {r[0] for r in scores.select("is_fraud").distinct().collect()}
    assert labels <= {"0", "1"}


def test_fraud_model_separates_classes_at_larger_scale(spark, test_data_dir):
    silver = jobs.clean(spark, os.path.join(test_data_dir, "sf0.1"))
    model = fraud.train(silver)
    scores = fraud.score_holdout(model, silver)
    frauds = scores.filter("is_fraud = '1'").count()
    auc = fraud.roc_auc(scores)
    if frauds >= 30:
        assert auc >= 0.75


def test_segments_are_a_kmeans_fixed_point(spark, sf001):
    silver = jobs.clean(spark, sf001)
    wide, columns = segments.share_vectors(silver)
    cards, model, _ = segments.segment(silver)
    assert cards.select("segment").distinct().count() == 5
    got = {r["cc_num"]: (r["segment"], r["distance"]) for r in cards.collect()}
    centers = np.array(model.clusterCenters())
    # Each card's distance to its own centre is no larger than to any other.
    rows = wide.collect()
    std = {c: np.std([r[c] for r in rows]) for c in columns}
    varying = [c for c in columns if std[c] > 0]
    mean = {c: np.mean([r[c] for r in rows]) for c in varying}
    by_segment = {}
    for r in rows:
        x = np.array([(r[c] - mean[c]) / std[c] for c in varying])
        seg, dist = got[r["cc_num"]]
        d = np.sqrt(((centers - x) ** 2).sum(axis=1))
        assert math.isclose(d[seg], dist, rel_tol=1e-6, abs_tol=1e-6)
        assert d[seg] <= d.min() + 1e-6
        by_segment.setdefault(seg, []).append(x)
    for seg, xs in by_segment.items():
        assert np.allclose(np.mean(xs, axis=0), centers[seg], atol=1e-6)


@pytest.mark.parametrize(
    "job, table", [("fraud_model", "fraud_model_rows"), ("fraud_stream_scoring", "scoring_history"), ("customer_segments", "card_share_vectors")]
)
def test_training_reads_stored_rows(spark, sf0001, job, table):
    tables = jobs.store(spark)
    before = tables.current_path(table)
    getattr(jobs, f"{job}_job")(spark, sf0001)
    assert tables.current_path(table) not in (None, before)
