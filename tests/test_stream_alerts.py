"""Stream alerts over stops and restarts, against plain Python over the same messages."""

import os

from pyspark.sql import functions as F
from ledgerlane.models.fraud import exceeded_by
from ledgerlane.streaming.alerts import fraud_alerts


def by_amount(messages):
    return messages.withColumn("fraud_score", F.coalesce(F.abs("amount") / 1000, F.lit(0.0)))


def test_the_threshold_is_the_least_that_few_exceed(spark):
    for values in ([0.5] * 300, [k / 997 for k in range(997)], [0.1 + 1e-13 * k for k in range(500)] + [0.0] * 9, [1.0]):
        scores = spark.createDataFrame([(v,) for v in values], "s double")
        expected = min(v for v in values if sum(x > v for x in values) <= 0.01 * len(values))
        assert exceeded_by(scores, "s", 0.01) == expected
    assert exceeded_by(scores.limit(0), "s", 0.01) == 1.0
