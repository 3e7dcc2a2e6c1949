"""The batch plan: raw rows -> bronze -> silver -> six gold tables -> views and JSON exports.

Each layer is written once and the next layer reads the stored table, so the
expensive steps (de-duplication and the per-card windows) run once per refresh
however many datasets read silver.  All outputs are replaced atomically
through `TableStore`, so an interrupted run leaves the previous outputs
readable and a rerun replaces them.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import gold, reports
from ..operators.clean import KEY, deduplicate, fill_unknowns, name_key
from ..operators.features import busy_cards
from ..operators.silver import build_silver
from ..functions import amount_double, wallclock
from ..sources.tables import TableStore

BRONZE = "bronze_transactions"
SILVER = "silver_transactions"
CURRENT = "current_transactions"
GOLD = {
    "gold_spend_by_category": gold.spend_by_category,
    "gold_fraud_by_state": gold.fraud_by_state,
    "gold_top_merchants": gold.top_merchants,
    "gold_daily_transaction_trend": gold.daily_trend,
    "gold_customer_category_recommendations": gold.category_recommendations,
    "gold_summary_metrics": gold.summary_metrics,
}
# Published view name -> (gold table it reads, statement that shapes it).
VIEWS = {
    "category_analytics": ("gold_spend_by_category", reports.CATEGORIES),
    "fraud_analytics": ("gold_fraud_by_state", reports.FRAUD_RISK),
    "daily_trends": ("gold_daily_transaction_trend", reports.DAILY_TRENDS),
    "top_merchants": ("gold_top_merchants", reports.TOP_MERCHANTS),
    "customer_recommendations": ("gold_customer_category_recommendations", reports.RECOMMENDATIONS),
    "summary_metrics": ("gold_summary_metrics", reports.SUMMARY),
}
# Export name -> (gold table, sort order as (column, descending), capped).
EXPORTS = {
    "customer_recommendations": ("gold_customer_category_recommendations", [("customer_id", False), ("rank", False)], True),
    "category_analytics": ("gold_spend_by_category", [("total_spend", True), ("category", False)], False),
    "fraud_analytics": ("gold_fraud_by_state", [("fraud_rate_percent", True), ("state", False)], False),
    "daily_trends": ("gold_daily_transaction_trend", [("transaction_date", False)], True),
    "top_merchants": ("gold_top_merchants", [("total_spend", True), ("merchant", False)], False),
    "summary_metrics": ("gold_summary_metrics", [], False),
}
SILVER_PARTITIONS = ["transaction_year", "transaction_month"]


@dataclass
class BatchSettings:
    """Knobs of a refresh; defaults suit a large cluster."""

    processed_at: _dt.datetime | None = None
    busy_min_rows: int = 2_000_000
    busy_bucket_rows: int = 2_000_000
    export_cap: int = 100
    partition_silver: bool = True


def _sorted(df: DataFrame, order: list[tuple[str, bool]]) -> DataFrame:
    cols = [F.col(c).desc_nulls_last() if d else F.col(c).asc_nulls_first() for c, d in order]
    return df.orderBy(*cols) if cols else df


def ready_for_windows(
    tables: TableStore, rows: DataFrame, settings: BatchSettings, unique: bool = False
) -> tuple[DataFrame, DataFrame | None, bool]:
    """Raw rows, the cards to split, and whether the rows hold one row per id.

    Split windows read their rows several times, so where there is a card to split, the unique
    rows are stored first.
    """
    timed = rows.select("cc_num", wallclock("trans_date_trans_time").alias("event_time"))
    busy = busy_cards(timed, min_rows=settings.busy_min_rows, target_rows=settings.busy_bucket_rows)
    if busy.isEmpty():
        return rows, None, unique
    once = rows if unique else tables.write("unique_transactions", rows.transform(name_key).transform(deduplicate))
    return once, tables.write("busy_cards", busy), True


def refresh_silver(tables: TableStore, settings: BatchSettings, source: str = BRONZE) -> DataFrame:
    """Rebuild silver from a stored table (bronze, or merged current rows) and store it.

    Silver is stored partitioned by year and month, so monthly reads prune to
    their month; the returned rows keep silver's column order.
    """
    rows, busy, unique = ready_for_windows(tables, tables.read(source), settings, source == CURRENT)
    silver = build_silver(rows, settings.processed_at, busy, unique=unique)
    parts = SILVER_PARTITIONS if settings.partition_silver else None
    return tables.write(SILVER, silver, partition_by=parts).select(*silver.columns)


def name_gold(tables: TableStore, name: str) -> DataFrame:
    """Let `global_temp.<name>` stand for the table as it is stored now, for every session of the application."""
    stored = tables.read(name)
    stored.createOrReplaceGlobalTempView(name)
    return stored


def write_gold(tables: TableStore, name: str, rows: DataFrame) -> DataFrame:
    """Store a gold dataset; views that were published before show the new rows from now on."""
    tables.write(name, rows)
    return name_gold(tables, name)


def refresh_gold(tables: TableStore) -> dict[str, DataFrame]:
    silver = tables.read(SILVER)
    return {name: write_gold(tables, name, build(silver)) for name, build in GOLD.items()}


def materialize_layers(spark: SparkSession, bronze: DataFrame, tables: TableStore, settings: BatchSettings) -> DataFrame:
    """Store bronze, silver and the six gold tables; return each stored table's row count."""
    tables.write(BRONZE, bronze)
    refresh_silver(tables, settings)
    refresh_gold(tables)
    return layer_counts(tables)


def layer_counts(tables: TableStore) -> DataFrame:
    names = [BRONZE, SILVER, *GOLD]
    counts = [tables.read(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("dataset"), "rows") for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def publish_view(spark: SparkSession, tables: TableStore, view: str) -> DataFrame:
    """Register a reporting view in the session and in `global_temp`, where other sessions find it too.

    The view stores nothing: it reads its gold dataset by name, as it is when the view is queried.
    """
    source, statement = VIEWS[view]
    name_gold(tables, source)
    text = statement.format(gold=f"global_temp.{source}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {text}")
    spark.sql(f"CREATE OR REPLACE GLOBAL TEMPORARY VIEW {view} AS {text}")
    return spark.table(view)


def publish_views(spark: SparkSession, tables: TableStore) -> DataFrame:
    """Register the six reporting views over the stored gold tables; return their row counts."""
    counts = []
    for view in VIEWS:
        rows = publish_view(spark, tables, view).agg(F.count(F.lit(1)).alias("rows"))
        counts.append(rows.select(F.lit(view).alias("view"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def export_json(spark: SparkSession, tables: TableStore, exports: TableStore, cap: int | None = 100) -> DataFrame:
    """Write each export as a JSON Lines folder; return records written and folder per export.

    Capped exports keep the first `cap` rows in the dataset's own order; the
    cut is a top-n over a total order, so it never depends on partitioning.
    Null fields are written as null and dates as yyyy-MM-dd.
    """
    results = []
    for name, (source, order, capped) in EXPORTS.items():
        df = _sorted(tables.read(source), order)
        if capped and cap is not None:
            df = df.limit(cap)
        written = exports.write_files(
            name, df, "json", {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}
        )
        results.append(
            spark.read.text(written).agg(F.count(F.lit(1)).alias("records"))
            .select(F.lit(name).alias("export"), "records", F.lit(written).alias("path"))
        )
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def run_batch(spark: SparkSession, bronze: DataFrame, tables: TableStore, exports: TableStore, settings: BatchSettings) -> DataFrame:
    """Whole batch: layers, views and exports; returns the stored summary row."""
    materialize_layers(spark, bronze, tables, settings)
    publish_views(spark, tables)
    export_json(spark, tables, exports, settings.export_cap)
    return tables.read("gold_summary_metrics")


# Later deliveries -------------------------------------------------------------


def typed_current(rows: DataFrame) -> DataFrame:
    """One row per id, names filled and `amt` a double: the stored current-transactions shape."""
    return rows.transform(fill_unknowns).withColumn("amt", amount_double("amt"))


# Buckets of the stored current-transactions table; size so a bucket holds about a gigabyte.
CURRENT_BUCKETS = 64


def unique_by_bucket(rows: DataFrame, key: str = KEY, buckets: int = CURRENT_BUCKETS) -> DataFrame:
    """One row per id, hash-partitioned into `buckets` by id, ready for a bucketed write."""
    return rows.transform(name_key, key).repartition(buckets, key).transform(deduplicate, key)


def merge_delivery(current: DataFrame, delivery: DataFrame, key: str = KEY, buckets: int = CURRENT_BUCKETS) -> DataFrame:
    """Rows of `delivery` replace rows of `current` with the same id; new ids are added.

    The delivery is reduced to one row per id (a null id is one key).
    Nothing is deleted, and merging the same delivery again changes nothing.
    When `current` is stored bucketed by id, the anti join reads it already
    co-partitioned and only the delivery is shuffled.  Null ids never meet
    under SQL equality, so the null-id row is resolved on its own.
    """
    upd = unique_by_bucket(delivery, key, buckets)
    cur = current.transform(name_key, key)
    known = F.col(key).isNotNull()
    kept = cur.filter(known).join(upd.filter(known).select(key), key, "left_anti")
    null_update = upd.filter(~known).select(F.col(key).alias("_k")).limit(1)
    kept_null = cur.filter(~known).join(null_update, cur[key].eqNullSafe(F.col("_k")), "left_anti")
    return upd.unionByName(kept).unionByName(kept_null)


def seed_current(tables: TableStore, rows: DataFrame, key: str = KEY, buckets: int = CURRENT_BUCKETS) -> DataFrame:
    """Store the first current-transactions table: one row per id, bucketed by id."""
    return tables.write(CURRENT, unique_by_bucket(rows, key, buckets), bucket_by=(key, buckets))


def upsert(tables: TableStore, delivery: DataFrame, key: str = KEY, buckets: int = CURRENT_BUCKETS) -> DataFrame:
    """Merge `delivery` into the stored current-transactions table and store the result."""
    merged = merge_delivery(tables.read(CURRENT), delivery, key, buckets)
    return tables.write(CURRENT, merged, bucket_by=(key, buckets))


def refresh_after_delivery(
    spark: SparkSession,
    tables: TableStore,
    exports: TableStore,
    delivery: DataFrame,
    settings: BatchSettings,
) -> DataFrame:
    """Merge a delivery into current rows, rebuild silver, gold, views and exports.

    Returns the new headline figures.  Window features are recomputed over
    all merged rows, so a late or restated row also corrects the rolling
    averages of the rows after it.
    """
    upsert(tables, delivery)
    refresh_silver(tables, settings, source=CURRENT)
    refresh_gold(tables)
    publish_views(spark, tables)
    export_json(spark, tables, exports, settings.export_cap)
    return tables.read("gold_summary_metrics")
