"""Published views show what their gold tables hold when they are queried."""

import os

from ledgerlane import jobs
from ledgerlane.plans import batch
from ledgerlane.sources.tables import TableStore


def test_old_views_show_rewritten_gold(spark, test_data_dir, tmp_path):
    tables = TableStore(spark, str(tmp_path))
    rows = jobs.clean(spark, os.path.join(test_data_dir, "odd"))
    few = rows.where("category = 'fuel' and amt is not null")
    for name, build in batch.GOLD.items():
        batch.write_gold(tables, name, build(few))
    batch.publish_views(spark, tables)
    other = spark.newSession()
    assert [r.category for r in spark.table("category_analytics").collect()] == ["fuel"]
    assert other.table("global_temp.summary_metrics").first().total_transactions == few.count()
    for name, build in batch.GOLD.items():
        batch.write_gold(tables, name, build(rows))
    assert spark.table("category_analytics").count() == rows.select("category").distinct().count() > 1
    assert other.table("global_temp.summary_metrics").first().total_transactions == rows.count()
