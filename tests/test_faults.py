"""Faulty deliveries and clocks; all rows here are made up."""

import datetime as dt
import json

import pytest

from ledgerlane.functions.parse import amount_cents, cents


def message(offset, txn, event, arrived, amount=10.0):
    payload = {"txn_id": txn, "event_time": event.strftime("%Y-%m-%dT%H:%M:%S.000Z"), "cc_num": "1", "merchant": "m", "category": "c", "amount": amount}
    return (offset, 0, arrived, "1", json.dumps(payload))


def test_amounts_too_large_for_money_are_left_out(spark):
    rows = spark.createDataFrame([("1e30", 1e30), ("2.005", 2.005)], "text string, amount double")
    found = rows.select(amount_cents("text").alias("a"), cents("amount").alias("b")).collect()
    assert [(r.a, r.b) for r in found][0] == (None, None)
    assert str(found[1].a) == str(found[1].b) == "2.01"
