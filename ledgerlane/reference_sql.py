"""Reference SQL for the batch datasets, written for DuckDB over the raw tables.

Each constant states what one job returns, independently of the Spark code,
so tests can run both and compare.  The raw tables are visible under their
own names (`card_txns`, `txn_updates`).  Money is exact: amounts are read as
decimals and rounded half away from zero to cents, and ratios are rounded
half up with integer arithmetic.
"""

from __future__ import annotations

# --- reading raw text -------------------------------------------------------

_TRIM = r"regexp_replace({x}, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')"
_NUMBER = r"'^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'"
_DECIMAL = r"'^[+-]?(\d+\.?\d*|\.\d+)$'"
_WALLCLOCK = r"'^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$'"


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


def amount_sql(x: str) -> str:
    t = _trim(x)
    return (
        f"CASE WHEN regexp_matches({t}, {_NUMBER}) AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def cents_sql(x: str) -> str:
    t = _trim(x)
    return f"round(CASE WHEN regexp_matches({t}, {_NUMBER}) THEN TRY_CAST({t} AS DECIMAL(38,12)) END, 2)"


def coordinate_sql(x: str) -> str:
    t = _trim(x)
    return f"CASE WHEN regexp_matches({t}, {_DECIMAL}) THEN TRY_CAST({t} AS DOUBLE) END"


def time_sql(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, {_WALLCLOCK}) THEN TRY_CAST({x} AS TIMESTAMP) END"


def percent_sql(part: str, whole: str) -> str:
    return f"CAST(((20000 * ({part}) + ({whole})) // (2 * ({whole}))) * 0.01 AS DECIMAL(5,2))"


def money_avg_sql(total: str, count: str) -> str:
    return (
        f"CAST(sign({total}) * ((CAST(abs({total}) * 200 AS HUGEINT) + ({count})) // (2 * ({count}))) "
        f"* 0.01 AS DECIMAL(18,2))"
    )


RAW_COLUMNS = (
    "rec_id, trans_date_trans_time, cc_num, merchant, category, amt, city, state, zip, lat, long, "
    "city_pop, trans_num, unix_time, merch_lat, merch_long, is_fraud"
)
_ORDER_ALL = ", ".join(f"{c.strip()} ASC NULLS LAST" for c in RAW_COLUMNS.split(",")[1:])


def unique_rows_sql(table: str) -> str:
    """One row per rec_id of `table`: the least by all columns as text, nulls last."""
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY rec_id ORDER BY {_ORDER_ALL}) AS rn FROM {table}) WHERE rn = 1"
    )


def silver_rows_sql(unique_rows: str) -> str:
    """Typed, UNKNOWN-filled rows with calendar parts, from a one-row-per-id relation."""
    return f"""
    SELECT rec_id AS transaction_id, trans_date_trans_time, cc_num,
           coalesce(merchant, 'UNKNOWN') AS merchant, coalesce(category, 'UNKNOWN') AS category,
           {amount_sql('amt')} AS amt, {cents_sql('amt')} AS cents, amt AS amt_text,
           city, state, zip, lat, long, city_pop, trans_num, unix_time, merch_lat, merch_long, is_fraud,
           {time_sql('trans_date_trans_time')} AS event_time
    FROM ({unique_rows})"""


CALENDAR = """
    CAST(event_time AS DATE) AS transaction_date,
    CAST(hour(event_time) AS INT) AS transaction_hour,
    CAST(dayofweek(event_time) + 1 AS INT) AS transaction_dayofweek,
    CAST(month(event_time) AS INT) AS transaction_month,
    CAST(year(event_time) AS INT) AS transaction_year"""

SILVER_CTE = f"""
WITH typed AS ({silver_rows_sql(unique_rows_sql('card_txns'))}),
silver AS (SELECT *, {CALENDAR} FROM typed)
"""

# --- cleaning steps ---------------------------------------------------------

DEDUPLICATED_TRANSACTIONS = f"""
SELECT rec_id AS transaction_id, * EXCLUDE (rec_id) FROM ({unique_rows_sql('card_txns')})
"""

FILLED_NAMES = f"""
SELECT rec_id, trans_date_trans_time, cc_num, coalesce(merchant, 'UNKNOWN') AS merchant,
       coalesce(category, 'UNKNOWN') AS category, amt, city, state, zip, lat, long, city_pop,
       trans_num, unix_time, merch_lat, merch_long, is_fraud
FROM card_txns
"""

AMOUNT_READINGS = f"""
SELECT rec_id, amt AS amt_text, {amount_sql('amt')} AS amt, ({amount_sql('amt')}) IS NOT NULL AS amount_valid
FROM card_txns
"""

CALENDAR_PARTS = f"""
SELECT rec_id, trans_date_trans_time, {CALENDAR}
FROM (SELECT *, {time_sql('trans_date_trans_time')} AS event_time FROM card_txns)
"""

MERCHANT_DISTANCES = f"""
SELECT rec_id, sqrt(pow({coordinate_sql('lat')} - {coordinate_sql('merch_lat')}, 2)
                  + pow({coordinate_sql('long')} - {coordinate_sql('merch_long')}, 2)) AS distance_cardholder_merchant
FROM card_txns
"""

_ROLLING = """
CAST(SUM(CAST(amt AS DECIMAL(38,12))) OVER w AS DOUBLE) / NULLIF(COUNT(amt) OVER w, 0)"""
_ROLLING_WINDOW = """
WINDOW w AS (PARTITION BY cc_num ORDER BY event_time ASC NULLS FIRST, transaction_id ASC NULLS FIRST
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

ROLLING_AVERAGES = SILVER_CTE + f"""
SELECT transaction_id, cc_num, {_ROLLING} AS rolling_avg_amt_5 FROM silver {_ROLLING_WINDOW}
"""

WEEKDAY_COUNTS = SILVER_CTE + """
SELECT transaction_id, cc_num, transaction_year, transaction_month, transaction_dayofweek,
       COUNT(transaction_id) OVER (PARTITION BY cc_num, transaction_year, transaction_month,
                                   transaction_dayofweek) AS txn_count_per_day
FROM silver
"""

DAILY_CARD_COUNTS = SILVER_CTE + """
SELECT transaction_id, cc_num, transaction_date,
       COUNT(transaction_id) OVER (PARTITION BY cc_num, transaction_date) AS txn_count_calendar_day
FROM silver
"""

NON_FRAUD_ROWS = SILVER_CTE + """
SELECT transaction_id, cc_num, category, amt_text AS amt, is_fraud FROM silver WHERE is_fraud = '0'
"""

DISTINCT_ENTITIES = SILVER_CTE + """
SELECT COUNT(DISTINCT cc_num) AS total_customers, COUNT(DISTINCT merchant) AS total_merchants,
       COUNT(DISTINCT category) AS total_categories FROM silver
"""

CARD_CATEGORY_SPEND = SILVER_CTE + """
SELECT cc_num AS customer_id, category, CAST(SUM(cents) AS DOUBLE) AS total_spent, COUNT(*) AS txn_count
FROM silver WHERE is_fraud = '0' GROUP BY cc_num, category
"""

_RANKED = SILVER_CTE + """,
pairs AS (SELECT cc_num AS customer_id, category, SUM(cents) AS spent, COUNT(*) AS txn_count
          FROM silver WHERE is_fraud = '0' GROUP BY cc_num, category),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY customer_id
                  ORDER BY spent DESC NULLS LAST, category ASC NULLS FIRST) AS INT) AS rank FROM pairs)
"""

CATEGORY_RANKS = _RANKED + """
SELECT customer_id, category, CAST(spent AS DOUBLE) AS total_spent, txn_count, rank FROM ranked
"""

CATEGORY_RECOMMENDATIONS = _RANKED + """
SELECT customer_id, category, CAST(spent AS DOUBLE) AS total_spent, txn_count, rank FROM ranked
WHERE rank <= 3 ORDER BY customer_id, rank
"""

FIRST_100_RECOMMENDATIONS = CATEGORY_RECOMMENDATIONS.strip() + "\nLIMIT 100\n"

# --- gold -------------------------------------------------------------------

SPEND_BY_CATEGORY = SILVER_CTE + """
SELECT category, CAST(SUM(cents) AS DOUBLE) AS total_spend, COUNT(*) AS transaction_count
FROM silver GROUP BY category ORDER BY total_spend DESC NULLS LAST, category ASC NULLS FIRST
"""

FRAUD_BY_STATE = SILVER_CTE + f"""
SELECT state, COUNT(*) AS total_transactions, COUNT(*) FILTER (WHERE is_fraud = '1') AS fraud_transactions,
       CAST({percent_sql("COUNT(*) FILTER (WHERE is_fraud = '1')", "COUNT(*)")} AS DOUBLE) AS fraud_rate_percent
FROM silver GROUP BY state ORDER BY fraud_rate_percent DESC NULLS LAST, state ASC NULLS FIRST
"""

TOP_TEN_MERCHANTS = SILVER_CTE + """
SELECT merchant, CAST(SUM(cents) AS DOUBLE) AS total_spend, COUNT(*) AS transaction_count
FROM silver GROUP BY merchant ORDER BY SUM(cents) DESC NULLS LAST, merchant ASC NULLS FIRST LIMIT 10
"""

DAILY_TREND = SILVER_CTE + """
SELECT transaction_date, CAST(SUM(cents) AS DOUBLE) AS daily_spend, COUNT(*) AS transaction_count
FROM silver GROUP BY transaction_date ORDER BY transaction_date ASC NULLS FIRST
"""

SUMMARY_METRICS = SILVER_CTE + f"""
SELECT COUNT(*) AS total_transactions, COUNT(DISTINCT cc_num) AS total_customers,
       COUNT(DISTINCT merchant) AS total_merchants, COUNT(DISTINCT category) AS total_categories,
       CAST(SUM(cents) AS DECIMAL(18,2)) AS total_revenue,
       {money_avg_sql('SUM(cents)', 'COUNT(cents)')} AS avg_transaction_value,
       CASE WHEN COUNT(*) > 0 THEN COUNT(*) FILTER (WHERE is_fraud = '1') END AS total_fraud_cases,
       {percent_sql("COUNT(*) FILTER (WHERE is_fraud = '1')", "COUNT(*)")} AS overall_fraud_rate_percent
FROM silver
"""

# --- reporting views ----------------------------------------------------------

CATEGORY_REPORT = SILVER_CTE + f"""
SELECT category, CAST(SUM(cents) AS DECIMAL(18,2)) AS total_spend, COUNT(*) AS transaction_count,
       {money_avg_sql('SUM(cents)', 'COUNT(*)')} AS avg_transaction_value
FROM silver GROUP BY category ORDER BY total_spend DESC NULLS LAST, category ASC NULLS FIRST
"""

FRAUD_RISK_REPORT = SILVER_CTE + f""",
rates AS (SELECT state, COUNT(*) AS total_transactions,
                 COUNT(*) FILTER (WHERE is_fraud = '1') AS fraud_transactions,
                 {percent_sql("COUNT(*) FILTER (WHERE is_fraud = '1')", "COUNT(*)")} AS fraud_rate_percent
          FROM silver GROUP BY state)
SELECT *, CASE WHEN fraud_rate_percent > 1.0 THEN 'High Risk'
               WHEN fraud_rate_percent > 0.5 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_category
FROM rates ORDER BY fraud_rate_percent DESC NULLS LAST, state ASC NULLS FIRST
"""

DAILY_REPORT = SILVER_CTE + f"""
SELECT transaction_date, CAST(year(transaction_date) AS INT) AS year, CAST(month(transaction_date) AS INT) AS month,
       CAST(day(transaction_date) AS INT) AS day, CAST(dayofweek(transaction_date) + 1 AS INT) AS day_of_week,
       CAST(SUM(cents) AS DECIMAL(18,2)) AS daily_spend, COUNT(*) AS transaction_count,
       {money_avg_sql('SUM(cents)', 'COUNT(*)')} AS avg_transaction_value
FROM silver GROUP BY transaction_date ORDER BY transaction_date ASC NULLS FIRST
"""

MERCHANT_REPORT = SILVER_CTE + f"""
SELECT merchant, CAST(SUM(cents) AS DECIMAL(18,2)) AS total_spend, COUNT(*) AS transaction_count,
       {money_avg_sql('SUM(cents)', 'COUNT(*)')} AS avg_transaction_value
FROM silver GROUP BY merchant ORDER BY SUM(cents) DESC NULLS LAST, merchant ASC NULLS FIRST LIMIT 10
"""

RECOMMENDATION_REPORT = _RANKED + """
SELECT customer_id, category, CAST(spent AS DECIMAL(18,2)) AS total_spent, txn_count,
       rank AS recommendation_rank
FROM ranked WHERE rank <= 3 ORDER BY customer_id, rank
"""

# --- further analytics ----------------------------------------------------------

MONTHLY_CATEGORY_SPEND = SILVER_CTE + """
SELECT transaction_year, transaction_month, category, CAST(SUM(cents) AS DECIMAL(18,2)) AS spend,
       COUNT(*) AS transactions
FROM silver GROUP BY ALL
"""

TOP_MERCHANTS_PER_CATEGORY = SILVER_CTE + """,
pairs AS (SELECT category, merchant, SUM(cents) AS spent, COUNT(*) AS transactions FROM silver GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY spent DESC NULLS LAST,
                  merchant ASC NULLS FIRST) AS INT) AS rank FROM pairs)
SELECT category, rank, merchant, CAST(spent AS DECIMAL(18,2)) AS spend, transactions FROM ranked WHERE rank <= 3
"""

CARD_PROFILES = SILVER_CTE + """
SELECT cc_num, COUNT(*) AS transactions, CAST(SUM(cents) AS DECIMAL(18,2)) AS spend,
       MIN(event_time) AS first_time, MAX(event_time) AS last_time,
       COUNT(*) FILTER (WHERE is_fraud = '1') AS fraud_transactions,
       COUNT(DISTINCT merchant) AS distinct_merchants, COUNT(DISTINCT category) AS distinct_categories
FROM silver GROUP BY cc_num
"""

STATE_DAILY_SPEND = SILVER_CTE + """
SELECT state, transaction_date, CAST(SUM(cents) AS DECIMAL(18,2)) AS spend, COUNT(*) AS transactions
FROM silver GROUP BY ALL
"""

WEEKDAY_HOUR_PROFILE = SILVER_CTE + """
SELECT transaction_dayofweek AS day_of_week, transaction_hour, COUNT(*) AS transactions,
       CAST(SUM(cents) AS DECIMAL(18,2)) AS spend
FROM silver GROUP BY ALL
"""

CARD_CATEGORY_SHARES = SILVER_CTE + """,
pairs AS (SELECT cc_num, category, SUM(CAST(amt AS DECIMAL(38,12))) AS spent FROM silver WHERE amt > 0 GROUP BY ALL)
SELECT cc_num, category, CAST(spent AS DOUBLE) AS spend,
       CAST(spent AS DOUBLE) / CAST(SUM(spent) OVER (PARTITION BY cc_num) AS DOUBLE) AS share
FROM pairs
"""

MERCHANT_PROFILES = SILVER_CTE + f"""
SELECT merchant, COUNT(*) AS transactions, CAST(SUM(cents) AS DECIMAL(18,2)) AS spend,
       {money_avg_sql('SUM(cents)', 'COUNT(*)')} AS avg_transaction_value,
       COUNT(DISTINCT cc_num) AS distinct_cards,
       COUNT(*) FILTER (WHERE is_fraud = '1') AS fraud_transactions,
       {percent_sql("COUNT(*) FILTER (WHERE is_fraud = '1')", "COUNT(*)")} AS fraud_rate_percent
FROM silver GROUP BY merchant
"""

STATE_CATEGORY_SPEND = SILVER_CTE + """
SELECT state, category, CAST(SUM(cents) AS DECIMAL(18,2)) AS spend, COUNT(*) AS transactions
FROM silver GROUP BY ALL
"""


def _fraud_rates(key: str) -> str:
    return f"""
SELECT {key}, COUNT(*) AS transactions, COUNT(*) FILTER (WHERE is_fraud = '1') AS fraud_transactions,
       {percent_sql("COUNT(*) FILTER (WHERE is_fraud = '1')", "COUNT(*)")} AS fraud_rate_percent
FROM silver GROUP BY {key}"""


DAILY_FRAUD_RATES = SILVER_CTE + _fraud_rates("transaction_date") + " ORDER BY transaction_date NULLS FIRST\n"
HOURLY_FRAUD_RATES = SILVER_CTE + _fraud_rates("transaction_hour") + "\n"
CATEGORY_FRAUD_RATES = SILVER_CTE + f"""
SELECT *, CASE WHEN fraud_rate_percent > 1.0 THEN 'High Risk'
               WHEN fraud_rate_percent > 0.5 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_category
FROM ({_fraud_rates("category")}) ORDER BY fraud_rate_percent DESC NULLS LAST, category ASC NULLS FIRST
"""

# --- data quality -----------------------------------------------------------------

_ROW_RULES = {
    "null_id": "rec_id IS NULL",
    "bad_time": f"({time_sql('trans_date_trans_time')}) IS NULL",
    "bad_amount": f"({amount_sql('amt')}) IS NULL",
    "bad_label": "is_fraud IS NULL OR is_fraud NOT IN ('0', '1')",
    "bad_home_position": f"({coordinate_sql('lat')}) IS NULL OR ({coordinate_sql('long')}) IS NULL",
    "bad_merchant_position": f"({coordinate_sql('merch_lat')}) IS NULL OR ({coordinate_sql('merch_long')}) IS NULL",
}
_MISSING = {
    "missing_merchant": "merchant IS NULL",
    "missing_category": "category IS NULL",
    "missing_state": "state IS NULL",
}

QUALITY_RULE_COUNTS = f"""
WITH n AS (SELECT COUNT(*) AS rows FROM card_txns),
ids AS (SELECT COALESCE(SUM(c - 1), 0) AS failed FROM (SELECT COUNT(*) AS c FROM card_txns
        WHERE rec_id IS NOT NULL GROUP BY rec_id)),
copies AS (SELECT COALESCE(SUM(c - 1), 0) AS failed FROM (SELECT COUNT(*) AS c FROM card_txns
        GROUP BY {RAW_COLUMNS})),
rules AS (
  {" UNION ALL ".join(f"SELECT '{k}' AS rule, COUNT(*) FILTER (WHERE {v}) AS failed FROM card_txns"
                      for k, v in {**_ROW_RULES, **_MISSING}.items())}
  UNION ALL SELECT 'repeated_id', failed FROM ids
  UNION ALL SELECT 'exact_repeat', failed FROM copies)
SELECT rule, CAST(failed AS BIGINT) AS failed, rows FROM rules, n
"""

QUARANTINED_ROWS = f"""
SELECT rec_id, trans_date_trans_time, cc_num, amt, trans_num, is_fraud,
       list_sort(list_filter([{", ".join(f"CASE WHEN {v} THEN '{k}' END" for k, v in _ROW_RULES.items())}],
                             lambda x: x IS NOT NULL)) AS failed_rules
FROM card_txns
WHERE {" OR ".join(f"({v})" for v in _ROW_RULES.values())}
"""


# --- later deliveries and stored layers ------------------------------------------

MERGED_ROWS = f"""
SELECT * FROM ({unique_rows_sql('txn_updates')})
UNION ALL
SELECT * FROM ({unique_rows_sql('card_txns')}) cur
WHERE NOT EXISTS (SELECT 1 FROM txn_updates u WHERE u.rec_id IS NOT DISTINCT FROM cur.rec_id)
"""

MERGED_SILVER_CTE = f"""
WITH typed AS ({silver_rows_sql(MERGED_ROWS)}),
silver AS (SELECT *, {CALENDAR} FROM typed)
"""

MERGED_TRANSACTIONS = MERGED_SILVER_CTE + """
SELECT transaction_id, trans_date_trans_time, cc_num, merchant, category, amt, city, state, zip, lat, long,
       city_pop, trans_num, unix_time, merch_lat, merch_long, is_fraud
FROM silver
"""

MERGED_FEATURES = MERGED_SILVER_CTE + f"""
SELECT transaction_id, cc_num, {_ROLLING} AS rolling_avg_amt_5,
       COUNT(transaction_id) OVER (PARTITION BY cc_num, transaction_year, transaction_month,
                                   transaction_dayofweek) AS txn_count_per_day
FROM silver {_ROLLING_WINDOW}
"""

MERGED_SUMMARY = MERGED_SILVER_CTE + SUMMARY_METRICS[len(SILVER_CTE):]

SILVER_MONTH_PARTITIONS = SILVER_CTE + """
SELECT transaction_year, transaction_month, COUNT(*) AS rows FROM silver GROUP BY ALL
"""

LAYER_ROW_COUNTS = SILVER_CTE + """,
pairs AS (SELECT cc_num, category FROM silver WHERE is_fraud = '0' GROUP BY ALL)
SELECT 'bronze_transactions' AS dataset, (SELECT COUNT(*) FROM card_txns) AS rows
UNION ALL SELECT 'silver_transactions', COUNT(*) FROM silver
UNION ALL SELECT 'gold_spend_by_category', COUNT(DISTINCT category) + 0 FROM silver
UNION ALL SELECT 'gold_fraud_by_state', COUNT(*) FROM (SELECT state FROM silver GROUP BY state)
UNION ALL SELECT 'gold_top_merchants', LEAST(10, COUNT(*)) FROM (SELECT merchant FROM silver GROUP BY merchant)
UNION ALL SELECT 'gold_daily_transaction_trend', COUNT(*) FROM (SELECT transaction_date FROM silver GROUP BY 1)
UNION ALL SELECT 'gold_customer_category_recommendations', COALESCE(SUM(LEAST(3, n)), 0)
          FROM (SELECT cc_num, COUNT(*) AS n FROM pairs GROUP BY cc_num)
UNION ALL SELECT 'gold_summary_metrics', 1
"""

VIEW_ROW_COUNTS = SILVER_CTE + """,
pairs AS (SELECT cc_num, category FROM silver WHERE is_fraud = '0' GROUP BY ALL)
SELECT 'category_analytics' AS view, COUNT(*) AS rows FROM (SELECT category FROM silver GROUP BY 1)
UNION ALL SELECT 'fraud_analytics', COUNT(*) FROM (SELECT state FROM silver GROUP BY state)
UNION ALL SELECT 'daily_trends', COUNT(*) FROM (SELECT transaction_date FROM silver GROUP BY 1)
UNION ALL SELECT 'top_merchants', LEAST(10, COUNT(*)) FROM (SELECT merchant FROM silver GROUP BY merchant)
UNION ALL SELECT 'customer_recommendations', COALESCE(SUM(LEAST(3, n)), 0)
          FROM (SELECT cc_num, COUNT(*) AS n FROM pairs GROUP BY cc_num)
UNION ALL SELECT 'summary_metrics', 1
"""


# --- authorization stream, final results -----------------------------------------

_EVENT_TEXT = "json_extract_string(payload, '$.event_time')"
BUS_CTE = rf"""
WITH msgs AS (
  SELECT bus_partition, msg_offset, arrived_at AT TIME ZONE 'UTC' AS arrived_at, payload,
         CASE WHEN json_valid(payload) THEN payload END AS p
  FROM auth_stream),
parsed AS (
  SELECT bus_partition, msg_offset, arrived_at, payload,
         json_extract_string(p, '$.txn_id') AS txn_id,
         CASE WHEN regexp_matches(json_extract_string(p, '$.event_time'), '^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}\.\d{{3}}Z$')
              THEN TRY_CAST(replace(replace(json_extract_string(p, '$.event_time'), 'T', ' '), 'Z', '') AS TIMESTAMP) END AS event_time,
         json_extract_string(p, '$.cc_num') AS cc_num,
         json_extract_string(p, '$.merchant') AS merchant,
         json_extract_string(p, '$.category') AS category,
         CASE WHEN json_type(p, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract_string(p, '$.amount') AS DECIMAL(38,2)) END AS amount_cents,
         CASE WHEN json_type(p, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract_string(p, '$.amount') AS DOUBLE) END AS amount,
         json_extract_string(p, '$.currency') AS currency,
         json_extract_string(p, '$.entry_mode') AS entry_mode,
         TRY_CAST(json_extract(p, '$.merch_lat') AS DOUBLE) AS merch_lat,
         TRY_CAST(json_extract(p, '$.merch_long') AS DOUBLE) AS merch_long,
         coalesce(json_type(p) = 'OBJECT', false) AS is_object
  FROM msgs),
valid AS (SELECT * FROM parsed WHERE is_object AND txn_id IS NOT NULL AND txn_id <> '' AND event_time IS NOT NULL),
firsts AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY txn_id
           ORDER BY arrived_at, bus_partition, msg_offset) AS rn FROM valid) WHERE rn = 1),
counted AS (SELECT *, coalesce(merchant, 'UNKNOWN') AS merchant_name, coalesce(category, 'UNKNOWN') AS category_name
            FROM firsts WHERE arrived_at <= event_time + INTERVAL 24 HOUR)
"""

STREAM_BRONZE = BUS_CTE + """
SELECT bus_partition, msg_offset, arrived_at, txn_id, event_time, cc_num, merchant, category, amount, currency,
       entry_mode, merch_lat, merch_long FROM valid
"""

STREAM_FIRST_COPIES = BUS_CTE + """
SELECT txn_id, event_time, cc_num, amount, arrived_at, bus_partition, msg_offset FROM firsts
"""

STREAM_DAILY_TOTALS = BUS_CTE + """
SELECT CAST(event_time AS DATE) AS event_date, CAST(SUM(amount_cents) AS DECIMAL(18,2)) AS spend,
       COUNT(*) AS transactions FROM counted GROUP BY 1
"""

STREAM_CATEGORY_TOTALS = BUS_CTE + """
SELECT category_name AS category, CAST(SUM(amount_cents) AS DECIMAL(18,2)) AS spend, COUNT(*) AS transactions
FROM counted GROUP BY 1
"""

STREAM_MERCHANT_WINDOWS = BUS_CTE + """
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
       merchant_name AS merchant, COUNT(*) AS transactions, CAST(SUM(amount_cents) AS DECIMAL(18,2)) AS spend
FROM counted GROUP BY 1, 2, 3
"""

STREAM_CARD_DAILY_COUNTS = BUS_CTE + """
SELECT cc_num, CAST(event_time AS DATE) AS event_date, COUNT(*) AS transactions,
       CAST(SUM(amount_cents) AS DECIMAL(18,2)) AS spend FROM counted GROUP BY 1, 2
"""

STREAM_TOP_MERCHANTS = BUS_CTE + """
SELECT merchant_name AS merchant, CAST(SUM(amount_cents) AS DECIMAL(18,2)) AS spend, COUNT(*) AS transactions
FROM counted GROUP BY 1 ORDER BY SUM(amount_cents) DESC NULLS LAST, merchant ASC NULLS FIRST LIMIT 10
"""

STREAM_SUMMARY = BUS_CTE + """
SELECT (SELECT COUNT(*) FROM parsed) - (SELECT COUNT(*) FROM valid) AS invalid_messages,
       (SELECT COUNT(*) FROM valid) - (SELECT COUNT(*) FROM firsts) AS duplicate_messages,
       (SELECT COUNT(*) FROM firsts) - (SELECT COUNT(*) FROM counted) AS late_messages,
       COUNT(*) AS transactions, COUNT(DISTINCT cc_num) AS distinct_cards, COUNT(DISTINCT merchant) AS distinct_merchants,
       CAST(SUM(amount_cents) AS DECIMAL(18,2)) AS total_amount
FROM counted
"""

STREAM_ROLLING_AVERAGES = BUS_CTE + """
SELECT txn_id, cc_num, event_time,
       CAST(SUM(CAST(amount AS DECIMAL(38,12))) OVER w AS DOUBLE) / NULLIF(COUNT(amount) OVER w, 0) AS rolling_avg_amount
FROM counted
WINDOW w AS (PARTITION BY cc_num ORDER BY event_time ASC NULLS FIRST, txn_id ASC NULLS FIRST
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


def reference_queries() -> dict[str, str]:
    """Reference SQL by the name of the job it states."""
    return {
        "deduplicate": DEDUPLICATED_TRANSACTIONS,
        "fill_unknowns": FILLED_NAMES,
        "cast_amount": AMOUNT_READINGS,
        "calendar_features": CALENDAR_PARTS,
        "rolling_average": ROLLING_AVERAGES,
        "weekday_count": WEEKDAY_COUNTS,
        "merchant_distance": MERCHANT_DISTANCES,
        "daily_card_count": DAILY_CARD_COUNTS,
        "non_fraud_filter": NON_FRAUD_ROWS,
        "distinct_entities": DISTINCT_ENTITIES,
        "customer_category_spend": CARD_CATEGORY_SPEND,
        "category_rank": CATEGORY_RANKS,
        "export_row_cap": FIRST_100_RECOMMENDATIONS,
        "gold_spend_by_category": SPEND_BY_CATEGORY,
        "gold_fraud_by_state": FRAUD_BY_STATE,
        "gold_top_merchants": TOP_TEN_MERCHANTS,
        "gold_daily_trend": DAILY_TREND,
        "gold_category_recommendations": CATEGORY_RECOMMENDATIONS,
        "gold_summary_metrics": SUMMARY_METRICS,
        "report_categories": CATEGORY_REPORT,
        "report_fraud_risk": FRAUD_RISK_REPORT,
        "report_daily_trends": DAILY_REPORT,
        "report_top_merchants": MERCHANT_REPORT,
        "report_recommendations": RECOMMENDATION_REPORT,
        "report_summary": SUMMARY_METRICS,
        "monthly_spend_by_category": MONTHLY_CATEGORY_SPEND,
        "top_merchants_per_category": TOP_MERCHANTS_PER_CATEGORY,
        "card_summary": CARD_PROFILES,
        "state_daily_trend": STATE_DAILY_SPEND,
        "weekday_hour_counts": WEEKDAY_HOUR_PROFILE,
        "card_category_shares": CARD_CATEGORY_SHARES,
        "merchant_summary": MERCHANT_PROFILES,
        "state_category_spend": STATE_CATEGORY_SPEND,
        "daily_fraud_trend": DAILY_FRAUD_RATES,
        "fraud_by_category": CATEGORY_FRAUD_RATES,
        "fraud_by_hour": HOURLY_FRAUD_RATES,
        "dq_rule_counts": QUALITY_RULE_COUNTS,
        "dq_quarantine": QUARANTINED_ROWS,
        "upsert_updates": MERGED_TRANSACTIONS,
        "late_row_recompute": MERGED_FEATURES,
        "update_refresh": MERGED_SUMMARY,
        "silver_partitioned_write": SILVER_MONTH_PARTITIONS,
        "materialize_layers": LAYER_ROW_COUNTS,
        "publish_views": VIEW_ROW_COUNTS,
        "stream_ingest": STREAM_BRONZE,
        "stream_dedup": STREAM_FIRST_COPIES,
        "stream_daily_totals": STREAM_DAILY_TOTALS,
        "stream_spend_by_category": STREAM_CATEGORY_TOTALS,
        "stream_merchant_windows": STREAM_MERCHANT_WINDOWS,
        "stream_card_daily_counts": STREAM_CARD_DAILY_COUNTS,
        "stream_top_merchants": STREAM_TOP_MERCHANTS,
        "stream_summary_metrics": STREAM_SUMMARY,
        "stream_rolling_average": STREAM_ROLLING_AVERAGES,
    }
