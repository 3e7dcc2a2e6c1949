"""Cleaning steps that turn raw transaction text into the silver row set.

* `name_key` renames the first column of a raw export to `transaction_id`.
* `deduplicate` keeps one row per key, chosen by content so the survivor is the
  same under any partitioning or file order.
* `fill_unknowns` replaces missing merchant and category names.
* `with_typed_columns` reads amount and time text into typed columns.

All of them are plain DataFrame transforms and compose with `DataFrame.transform`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import UNKNOWN, amount_double, wallclock

KEY = "transaction_id"
# Columns a raw transaction export must carry besides its first (key) column.
REQUIRED_COLUMNS = (
    "trans_date_trans_time",
    "cc_num",
    "merchant",
    "category",
    "amt",
    "state",
    "lat",
    "long",
    "merch_lat",
    "merch_long",
    "is_fraud",
)


def name_key(df: DataFrame, key: str = KEY) -> DataFrame:
    """Rename the first column, whatever its header, to `key`."""
    first = df.columns[0]
    return df if first == key else df.withColumnRenamed(first, key)


def deduplicate(df: DataFrame, key: str = KEY, order: Sequence[str] | None = None) -> DataFrame:
    """One row per `key` value; rows with a null key collapse into one row.

    Among rows sharing a key the survivor is the least by `order` (default:
    every column in table order), each column compared ascending with nulls
    last; strings compare by code point.  The choice depends only on the row
    contents, so reruns, reshuffles and splits of the input give the same
    result, and applying it twice changes nothing.

    A first-row filter over a window is planned by Spark as a per-group limit
    that also runs before the shuffle by key, so each map task sends at most
    one row per key: even a key held by a large share of the rows (the null
    key, say) reaches its reducer as one row per map task.
    """
    order = [c for c in (order or df.columns) if c != key]
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_first", F.row_number().over(w)).filter(F.col("_first") == 1).drop("_first")


def fill_unknowns(df: DataFrame, columns: Sequence[str] = ("merchant", "category")) -> DataFrame:
    """Null names become the text UNKNOWN; blanks and other text stay as they are."""
    return df.fillna({c: UNKNOWN for c in columns})


def with_typed_columns(df: DataFrame) -> DataFrame:
    """Replace `amt` with a double and add the wall-clock time and its calendar parts.

    `event_time` (timestamp_ntz) is a working column for ordering and date
    parts; the other new columns follow the silver layout.
    """
    t = wallclock("trans_date_trans_time")
    return df.withColumns(
        {
            "amt": amount_double("amt"),
            "event_time": t,
        }
    ).withColumns(
        {
            "transaction_date": F.to_date("event_time"),
            "transaction_hour": F.hour("event_time"),
            "transaction_dayofweek": F.dayofweek("event_time"),
            "transaction_month": F.month("event_time"),
            "transaction_year": F.year("event_time"),
        }
    )


def clean_transactions(raw: DataFrame, key: str = KEY, unique: bool = False) -> DataFrame:
    """Raw export rows -> one typed row per transaction id, names filled.

    This is the row set every gold dataset is computed from: de-duplicated,
    UNKNOWN-filled, with `amt` as a double and calendar parts derived from the
    wall-clock time.  `unique` says the rows already hold one row per id,
    which saves the shuffle of the de-duplication.
    """
    named = raw.transform(name_key, key)
    if not unique:
        named = named.transform(deduplicate, key)
    return (
        named.transform(fill_unknowns)
        .transform(with_typed_columns)
    )


def check_required(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Fail before any write when a required column is missing from the header."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"raw transactions lack required columns: {', '.join(missing)}")
    return df
