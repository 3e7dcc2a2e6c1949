"""Physical plans keep the properties the jobs rely on at scale."""

import os
import re
import uuid

import pyarrow.parquet as pq
import pytest

from ledgerlane import jobs
from ledgerlane.operators import gold, history
from ledgerlane.operators.clean import deduplicate, name_key

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _raw(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "card_txns.parquet"))


@pytest.mark.parametrize(
    "build",
    [
        gold.spend_by_category,
        gold.fraud_by_state,
        gold.top_merchants,
        gold.daily_trend,
        gold.category_recommendations,
        gold.summary_metrics,
    ],
)
def test_batch_plans_stay_in_the_jvm(spark, sf001, build):
    text = plan(build(jobs.clean(spark, sf001)))
    assert not any(node in text for node in PYTHON_NODES)


def test_fraud_features_move_the_rows_once_per_key(spark, sf001):
    timed = jobs.timed_transactions(spark, sf001)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(history.fraud_features(timed))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # First uses: 3; per key: the rows, and 3 for its daily totals.
    assert text.count("Exchange hashpartitioning") == 11


@pytest.mark.parametrize("layout", [{}, {"partition_by": ["part"]}, {"bucket_by": ("id", 2)}])
def test_stored_tables_are_compressed_well(spark, layout):
    rows = spark.range(100).selectExpr("id", "id % 2 as part")
    stored = jobs.store(spark).write(f"compressed_{uuid.uuid4().hex}", rows, **layout)
    codecs = {pq.read_metadata(f.removeprefix("file:")).row_group(0).column(0).compression for f in stored.inputFiles()}
    assert codecs == {"ZSTD"}


def test_dedup_limits_groups_before_the_shuffle(spark, sf001):
    text = plan(deduplicate(name_key(_raw(spark, sf001))))
    limits = [m.start() for m in re.finditer("WindowGroupLimit", text)]
    exchange = text.find("Exchange hashpartitioning")
    assert len(limits) == 2 and limits[0] < exchange < limits[1]


def test_top_ten_is_a_top_n_not_a_global_sort(spark, sf001):
    text = plan(gold.top_merchants(jobs.clean(spark, sf001)))
    assert "TakeOrderedAndProject" in text and "rangepartitioning" not in text


def test_recommendations_cut_ranks_per_card_before_ranking(spark, sf001):
    text = plan(gold.category_recommendations(jobs.clean(spark, sf001)))
    assert "WindowGroupLimit" in text


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_delivery_merge_does_not_shuffle_the_stored_table(spark, sf001):
    from ledgerlane.plans import batch

    tables = jobs.store(spark)
    batch.seed_current(tables, jobs.bronze_from_table(spark, sf001))
    current = tables.read(batch.CURRENT)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Large deliveries cannot be broadcast; plan the merge as if they could not.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(batch.merge_delivery(current, jobs.bronze_from_table(spark, sf001, "txn_updates")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    join = text[text.index("SortMergeJoin [transaction_id"):]
    stored_side = join[: join.index("ledgerlane_current_transactions")]
    assert "Exchange" not in stored_side


def _tree(node):
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _tree(children.apply(i))


def test_recommendations_broadcast_no_stored_table(spark, sf001):
    from ledgerlane.models import offers

    tables = jobs.store(spark)
    jobs.merchant_recommendations_job(spark, sf001)
    text = plan(offers.recommend(*[tables.read(n) for n in ("card_merchants", "card_profiles", "merchant_ranking")]))
    assert "SortMergeJoin" in text and "Broadcast" not in text
