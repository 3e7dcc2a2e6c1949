"""Runnable jobs over a folder of Parquet tables, one per published dataset.

Every job takes a session and the folder that holds `card_txns.parquet`
(and, for the update and stream jobs, `txn_updates.parquet` and
`auth_stream.parquet`) and returns the resulting DataFrame.  Jobs whose
dataset is a stored table write it under the shared folder first and return
the stored rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import amount_double, coordinate, wallclock
from .models import backtests, forecast, fraud, offers, segments
from .operators import analytics, bursts, deliveries, gold, history, merchants, quality, restatements, sharing
from .operators.clean import clean_transactions, deduplicate, fill_unknowns, name_key
from .operators.features import card_window_features, merchant_distance
from .plans import batch
from .session import work_path
from .sources.csv import with_lineage
from .sources.tables import TableStore, new_version
from .streaming import alerts, auth

CARD_TXNS = "card_txns"
TXN_UPDATES = "txn_updates"
AUTH_STREAM = "auth_stream"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CARD_TXNS)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated, UNKNOWN-filled, typed transactions: the row set of every gold dataset."""
    return clean_transactions(raw_transactions(spark, data_dir))


def store(spark: SparkSession) -> TableStore:
    return TableStore(spark, work_path(spark, "tables"))


# Cleaning steps -------------------------------------------------------------


def deduplicate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_transactions(spark, data_dir).transform(name_key).transform(deduplicate)


def fill_unknowns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_transactions(spark, data_dir).transform(fill_unknowns)


def cast_amount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_transactions(spark, data_dir)
    amt = amount_double("amt")
    return raw.select("rec_id", F.col("amt").alias("amt_text"), amt.alias("amt"), amt.isNotNull().alias("amount_valid"))


def calendar_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_transactions(spark, data_dir)
    t = wallclock("trans_date_trans_time")
    return raw.select(
        "rec_id",
        "trans_date_trans_time",
        F.to_date(t).alias("transaction_date"),
        F.hour(t).alias("transaction_hour"),
        F.dayofweek(t).alias("transaction_dayofweek"),
        F.month(t).alias("transaction_month"),
        F.year(t).alias("transaction_year"),
    )


def merchant_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_transactions(spark, data_dir).transform(merchant_distance).select(
        "rec_id", "distance_cardholder_merchant"
    )


def _card_windows(spark: SparkSession, data_dir: str, settings: batch.BatchSettings | None = None, **features) -> DataFrame:
    """Unique, typed transactions with per-card window features; busy cards are split by time."""
    raw = raw_transactions(spark, data_dir)
    rows, busy, unique = batch.ready_for_windows(store(spark), raw, settings or batch.BatchSettings())
    return card_window_features(clean_transactions(rows, unique=unique), busy=busy, **features)


def rolling_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _card_windows(spark, data_dir, weekday=None).select("transaction_id", "cc_num", "rolling_avg_amt_5")


def weekday_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _card_windows(spark, data_dir, rolling=None).select(
        "transaction_id", "cc_num", "transaction_year", "transaction_month", "transaction_dayofweek", "txn_count_per_day"
    )


def daily_card_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _card_windows(spark, data_dir, rolling=None, weekday=None, daily="txn_count_calendar_day")
    return rows.select("transaction_id", "cc_num", "transaction_date", "txn_count_calendar_day")


def non_fraud_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_transactions(spark, data_dir).transform(name_key).transform(deduplicate).transform(fill_unknowns)
    return gold.non_fraud(raw).select("transaction_id", "cc_num", "category", "amt", "is_fraud")


def distinct_entities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.distinct_entities(clean(spark, data_dir))


def customer_category_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = gold.customer_category_spend(clean(spark, data_dir))
    return pairs.withColumn("total_spent", F.col("total_spent").cast("double"))


def category_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = gold.category_rank(gold.customer_category_spend(clean(spark, data_dir)))
    return ranked.withColumn("total_spent", F.col("total_spent").cast("double")).select(
        "customer_id", "category", "total_spent", "txn_count", "rank"
    )


def export_row_cap_job(spark: SparkSession, data_dir: str, cap: int = 100) -> DataFrame:
    return gold.category_recommendations(clean(spark, data_dir)).limit(cap)


# Gold datasets, stored ------------------------------------------------------

GOLD_BUILDERS = batch.GOLD

# Sort order of each gold dataset as (column, descending); stored Parquet keeps no row order.
GOLD_ORDER = {
    "gold_spend_by_category": [("total_spend", True), ("category", False)],
    "gold_fraud_by_state": [("fraud_rate_percent", True), ("state", False)],
    "gold_top_merchants": [("total_spend", True), ("merchant", False)],
    "gold_daily_transaction_trend": [("transaction_date", False)],
    "gold_customer_category_recommendations": [("customer_id", False), ("rank", False)],
    "gold_summary_metrics": [],
}


def ordered_gold(name: str, df: DataFrame) -> DataFrame:
    order = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_first() for c, desc in GOLD_ORDER[name]]
    return df.orderBy(*order) if order else df


def _stored_gold(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    built = GOLD_BUILDERS[name](clean(spark, data_dir))
    return ordered_gold(name, batch.write_gold(store(spark), name, built))


def gold_spend_by_category_job(spark, data_dir):
    return _stored_gold(spark, data_dir, "gold_spend_by_category")


def gold_fraud_by_state_job(spark, data_dir):
    return _stored_gold(spark, data_dir, "gold_fraud_by_state")


def gold_top_merchants_job(spark, data_dir):
    return _stored_gold(spark, data_dir, "gold_top_merchants")


def gold_daily_trend_job(spark, data_dir):
    return _stored_gold(spark, data_dir, "gold_daily_transaction_trend")


def gold_category_recommendations_job(spark, data_dir):
    return _stored_gold(spark, data_dir, "gold_customer_category_recommendations")


def gold_summary_metrics_job(spark, data_dir):
    return _stored_gold(spark, data_dir, "gold_summary_metrics")


# Reporting views over stored gold -----------------------------------------

def _report(spark: SparkSession, data_dir: str, view: str) -> DataFrame:
    source, _ = batch.VIEWS[view]
    tables = store(spark)
    tables.write(source, GOLD_BUILDERS[source](clean(spark, data_dir)))
    return batch.publish_view(spark, tables, view)


def report_categories_job(spark, data_dir):
    return _report(spark, data_dir, "category_analytics")


def report_fraud_risk_job(spark, data_dir):
    return _report(spark, data_dir, "fraud_analytics")


def report_daily_trends_job(spark, data_dir):
    return _report(spark, data_dir, "daily_trends")


def report_top_merchants_job(spark, data_dir):
    return _report(spark, data_dir, "top_merchants")


def report_recommendations_job(spark, data_dir):
    return _report(spark, data_dir, "customer_recommendations")


def report_summary_job(spark, data_dir):
    return _report(spark, data_dir, "summary_metrics")


# Further analytics ----------------------------------------------------------


def _analytic(op):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return op(clean(spark, data_dir))

    job.__name__ = f"{op.__name__}_job"
    job.__doc__ = op.__doc__
    return job


monthly_spend_by_category_job = _analytic(analytics.monthly_spend_by_category)
top_merchants_per_category_job = _analytic(analytics.top_merchants_per_category)
card_summary_job = _analytic(analytics.card_summary)
state_daily_trend_job = _analytic(analytics.state_daily_trend)
weekday_hour_counts_job = _analytic(analytics.weekday_hour_counts)
card_category_shares_job = _analytic(analytics.card_category_shares)
merchant_summary_job = _analytic(analytics.merchant_summary)
state_category_spend_job = _analytic(analytics.state_category_spend)
daily_fraud_trend_job = _analytic(analytics.daily_fraud_trend)
fraud_by_category_job = _analytic(analytics.fraud_by_category)
fraud_by_hour_job = _analytic(analytics.fraud_by_hour)
approx_distinct_entities_job = _analytic(analytics.approx_distinct_entities)
approx_daily_active_cards_job = _analytic(analytics.approx_daily_active_cards)
approx_amount_percentiles_job = _analytic(analytics.approx_amount_percentiles)


def unique_raw(spark: SparkSession, data_dir: str, name: str = CARD_TXNS) -> DataFrame:
    """One raw row per transaction id, every column still text."""
    return read_table(spark, data_dir, name).transform(name_key).transform(deduplicate)


def card_velocity_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of three or more transactions on one card within an hour."""
    return bursts.card_bursts(unique_raw(spark, data_dir))


def merchant_directory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the standard name of every spelling of a merchant."""
    return store(spark).write("merchant_directory", merchants.merchant_directory(unique_raw(spark, data_dir)))


def merchant_category_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each merchant's spend and category mix change from month to month."""
    return merchants.category_drift(unique_raw(spark, data_dir))


def restatement_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the transactions that the delivery restates, and report every month before and after it."""
    tables = store(spark)
    states = restatements.compare_states(unique_raw(spark, data_dir), unique_raw(spark, data_dir, TXN_UPDATES))
    stored = tables.write("transaction_states", states)
    tables.write("restated_transactions", restatements.restated_transactions(stored))
    return restatements.restatement_report(stored)


def shareable_transactions_job(spark: SparkSession, data_dir: str, secret: bytes) -> DataFrame:
    """Store and return the transactions with tokens, made with the caller's secret, for card numbers."""
    return store(spark).write("shareable_transactions", sharing.shareable_transactions(unique_raw(spark, data_dir), secret))


def merchant_recommendations_job(spark: SparkSession, data_dir: str, until: str = "2024-10-01", count: int = 10) -> DataFrame:
    """Store the merchant ranking learned before `until`, and store and return each card's new merchants."""
    tables = store(spark)
    pairs, cards = offers.card_profiles(tables.write("card_purchases", offers.purchases(unique_raw(spark, data_dir), until)))
    pairs, cards = tables.write("card_merchants", pairs), tables.write("card_profiles", cards)
    ranking = tables.write("merchant_ranking", offers.rank_merchants(pairs, cards, count))
    return tables.write("merchant_recommendations", offers.recommend(pairs, cards, ranking, count))


# Looking back, and ahead ---------------------------------------------------


def timed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique transactions with a readable time, stored, as the jobs below read them several times."""
    return store(spark).write("timed_transactions", history.timed_transactions(unique_raw(spark, data_dir)))


def card_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the cards first used in a month are used in later ones, and what they spend."""
    months = history.card_months(history.timed_transactions(unique_raw(spark, data_dir)))
    return history.card_retention(store(spark).write("card_months", months))


def compromised_merchants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants by how often fraud follows the use of a card there within 30 days."""
    uses = history.uses_before_fraud(timed_transactions(spark, data_dir))
    return history.compromised_merchants(store(spark).write("merchant_uses", uses))


def fraud_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return what was known about card and merchant just before each transaction."""
    return store(spark).write("fraud_features", history.fraud_features(timed_transactions(spark, data_dir)))


def delivery_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the delivery's columns with those of the transactions so far."""
    before, tables = raw_transactions(spark, data_dir), store(spark)
    counts = tables.write("delivery_values", deliveries.value_counts(before, read_table(spark, data_dir, TXN_UPDATES)))
    numbers = tables.write("delivery_numbers", deliveries.number_counts(counts))
    return deliveries.delivery_check(counts, numbers, before.columns)


def spend_forecast_job(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2024, 10, 1), end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Forecast each category's daily spend from `start` to `end` from what came before, beside the actual spend."""
    daily = forecast.daily_spend(history.timed_transactions(unique_raw(spark, data_dir)))
    return forecast.spend_forecast(store(spark).write("category_days", daily), start, end)


def recommendation_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether cards go on to buy in their recommended categories, against the popular ones."""
    spend = backtests.category_months(history.timed_transactions(unique_raw(spark, data_dir)))
    return backtests.recommendation_backtest(store(spark).write("card_category_months", spend))


def fraud_backtest_job(spark: SparkSession, data_dir: str, since: dt.date = dt.date(2023, 7, 1)) -> DataFrame:
    """Frauds that each month's alerts would have caught with a model of the months before."""
    tables = store(spark)
    rows = tables.write("fraud_signs", backtests.fraud_signs(timed_transactions(spark, data_dir)))
    models = tables.write("monthly_fraud_models", backtests.monthly_models(rows, since))
    judged = rows.where(F.col("month") >= F.lit(since))
    return backtests.fraud_backtest(tables.write("ranked_by_fraud", backtests.rank_by_fraud(judged, models)))


# Data quality -------------------------------------------------------------


def dq_rule_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    report = quality.rule_counts(raw_transactions(spark, data_dir))
    return store(spark).write("dq_rule_counts", report)


def dq_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = quality.quarantine(raw_transactions(spark, data_dir))
    return store(spark).write("dq_quarantine", rows)


# Layered batch ------------------------------------------------------------------


def exports_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, work_path(spark, "exports"))


def bronze_from_table(spark: SparkSession, data_dir: str, name: str = CARD_TXNS) -> DataFrame:
    """Bronze rows from a delivered Parquet table, with its file as the source."""
    return with_lineage(read_table(spark, data_dir, name))


def silver_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = store(spark)
    tables.write(batch.BRONZE, bronze_from_table(spark, data_dir))
    return batch.refresh_silver(tables, batch.BatchSettings())


def silver_partitioned_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored (year, month) partition, its silver rows, counted from the stored files."""
    tables = store(spark)
    tables.write(batch.BRONZE, bronze_from_table(spark, data_dir))
    batch.refresh_silver(tables, batch.BatchSettings(partition_silver=True))
    return (
        tables.read(batch.SILVER)
        .groupBy("transaction_year", "transaction_month")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.col("transaction_year").cast("int").alias("transaction_year"),
            F.col("transaction_month").cast("int").alias("transaction_month"),
            "rows",
        )
    )


def materialize_layers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.materialize_layers(spark, bronze_from_table(spark, data_dir), store(spark), batch.BatchSettings())


def publish_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = store(spark)
    tables.write(batch.BRONZE, bronze_from_table(spark, data_dir))
    batch.refresh_silver(tables, batch.BatchSettings())
    batch.refresh_gold(tables)
    return batch.publish_views(spark, tables)


def json_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = store(spark)
    tables.write(batch.BRONZE, bronze_from_table(spark, data_dir))
    batch.refresh_silver(tables, batch.BatchSettings())
    batch.refresh_gold(tables)
    return batch.export_json(spark, tables, exports_store(spark))


def _seed_current(spark: SparkSession, data_dir: str) -> TableStore:
    tables = store(spark)
    batch.seed_current(tables, bronze_from_table(spark, data_dir))
    return tables


def upsert_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _seed_current(spark, data_dir)
    merged = batch.upsert(tables, bronze_from_table(spark, data_dir, TXN_UPDATES))
    columns = [c for c in merged.columns if c not in ("ingestion_timestamp", "source_file")]
    return batch.typed_current(merged.select(*columns))


def late_row_recompute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _seed_current(spark, data_dir)
    batch.upsert(tables, bronze_from_table(spark, data_dir, TXN_UPDATES))
    silver = batch.refresh_silver(tables, batch.BatchSettings(), source=batch.CURRENT)
    return silver.select("transaction_id", "cc_num", "rolling_avg_amt_5", "txn_count_per_day")


def update_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _seed_current(spark, data_dir)
    delivery = bronze_from_table(spark, data_dir, TXN_UPDATES)
    return batch.refresh_after_delivery(spark, tables, exports_store(spark), delivery, batch.BatchSettings())


# Authorization stream -------------------------------------------------------------


def bus_path(data_dir: str) -> str:
    """The bus files of a data folder, as a glob the streaming file source accepts."""
    return f"{data_dir.rstrip('/')}/{AUTH_STREAM}*.parquet"


# Layout of stream outputs and checkpoints; a new value starts fresh state
# instead of resuming state written in an older, incompatible layout.
STREAM_LAYOUT = "layout-4"


def stream_root(spark: SparkSession, job: str, source: str) -> str:
    """Output and checkpoint folder of a stream job, stable for a given source."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return work_path(spark, "streams", STREAM_LAYOUT, job, digest)


def _stream_job(op, job: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        source = bus_path(data_dir)
        return op(spark, source, stream_root(spark, job, source))

    run.__name__ = f"stream_{job}_job"
    run.__doc__ = op.__doc__
    return run


stream_ingest_job = _stream_job(auth.ingest, "ingest")
stream_dedup_job = _stream_job(auth.deduplicated, "dedup")
stream_daily_totals_job = _stream_job(auth.daily_totals, "daily_totals")
stream_spend_by_category_job = _stream_job(auth.spend_by_category, "spend_by_category")
stream_merchant_windows_job = _stream_job(auth.merchant_windows, "merchant_windows")
stream_card_daily_counts_job = _stream_job(auth.card_daily_counts, "card_daily_counts")
stream_summary_metrics_job = _stream_job(auth.summary_metrics, "summary_metrics")
stream_top_merchants_job = _stream_job(auth.top_merchants, "top_merchants")
stream_rolling_average_job = _stream_job(auth.rolling_average, "rolling_average")


# Models -----------------------------------------------------------------------------


def fraud_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled rows before the cut-off, store the model, store and return holdout scores."""
    tables = store(spark)
    rows = tables.write("fraud_model_rows", fraud.feature_rows(clean(spark, data_dir)))
    model = fraud.fit(rows)
    model.write().save(work_path(spark, "models", "fraud", new_version()))
    return tables.write("fraud_holdout_scores", fraud.score_rows(model, rows))


def customer_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = store(spark)
    cards, _, centroids = segments.segment(clean(spark, data_dir), keep=tables.write)
    tables.write("segment_centroids", centroids)
    return tables.write("customer_segments", cards)


def card_homes(transactions: DataFrame) -> DataFrame:
    """Each card's home position, which messages don't carry."""
    return transactions.groupBy("cc_num").agg(
        F.min(F.struct(coordinate("lat").alias("lat"), coordinate("long").alias("long"))).alias("home")
    )


def score_messages(model, homes: DataFrame, messages: DataFrame) -> DataFrame:
    """Add `fraud_score` to authorization messages, by the features of the message alone."""
    distance = F.sqrt(
        (F.col("home.lat") - F.col("merch_lat")) ** 2 + (F.col("home.long") - F.col("merch_long")) ** 2
    )
    timed = messages.join(homes, "cc_num", "left").withColumn("event_wallclock", F.col("event_time").cast("timestamp_ntz"))
    feats = fraud.row_features(timed, "amount", "event_wallclock", "category", distance).withColumn("weight", F.lit(1.0))
    scored = model.transform(feats)
    return scored.select(*messages.columns, fraud.fraud_score(scored).alias("fraud_score"))


def fraud_stream_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score live authorizations with a model trained on labelled card transactions.

    Messages carry no cardholder home, so the stream is joined with each
    card's home position from the transactions (a stream-static join,
    shuffled by card) and the model uses row features only.
    """
    tables, source = store(spark), bus_path(data_dir)
    rows = tables.write("scoring_history", fraud.feature_rows(clean(spark, data_dir), False, ("cc_num", "lat", "long")))
    homes = tables.write("scoring_homes", card_homes(rows))
    model = fraud.fit(rows, with_history=False)
    root = stream_root(spark, "fraud_scoring", source)
    parsed = auth.parse_messages(auth.read_bus(spark, source)).filter("valid")
    out = score_messages(model, homes, parsed).select(
        "bus_partition", "msg_offset", "txn_id", "cc_num", "event_time", "fraud_score"
    )
    auth.run_until_caught_up(out.writeStream.format("parquet").option("path", f"{root}/scores"), f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/scores")


def stream_fraud_alerts_job(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Raise an alert for every authorization that scores higher than all but `share` of the labelled history.

    The model is trained anew and stored on every run; alerts raised before stay as they are.
    """
    tables, source = store(spark), bus_path(data_dir)
    root = stream_root(spark, "fraud_alerts", source)
    known = fraud.labelled(fraud.feature_rows(clean(spark, data_dir), False, ("cc_num", "lat", "long")))
    history = tables.write("labelled_history", known)
    homes = tables.write("card_homes", card_homes(history))
    model = fraud.fit(history, cutoff=None, with_history=False)
    model.write().save(work_path(spark, "models", "fraud_alerts", new_version()))
    rows = model.transform(history.withColumn("weight", F.lit(1.0)))
    scores = tables.write("history_scores", rows.select(fraud.fraud_score(rows).alias("fraud_score")))
    threshold = fraud.exceeded_by(scores, "fraud_score", share)
    return alerts.fraud_alerts(spark, source, root, lambda messages: score_messages(model, homes, messages), threshold)
