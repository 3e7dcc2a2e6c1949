"""Helpers shared by the tests: result normalisation and DuckDB access."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import duckdb

TABLES = ("card_txns", "txn_updates", "auth_stream")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat() if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def same_multiset(a: list[tuple], b: list[tuple]) -> tuple[bool, str]:
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return True, ""
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return False, f"only in first: {only_a}\nonly in second: {only_b}"


def time_of(row):
    text = row.trans_date_trans_time
    try:
        return dt.datetime.strptime((text or "").replace("T", " "), "%Y-%m-%d %H:%M:%S") if len(text or "") == 19 else None
    except ValueError:
        return None


def cents_of(text):
    try:
        value = Decimal((text or "").strip(" \t\r\n")) if "_" not in (text or "") else None
        return value.quantize(Decimal("0.01"), ROUND_HALF_UP) if value is not None and value.is_finite() else None
    except ArithmeticError:
        return None
