"""Transactions for readers who must not learn card numbers or where cardholders live."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .clean import KEY

SHARED = ("merchant", "category", "amt", "state", "is_fraud")
LEAST_SECRET = 16


def card_token(card: Column, secret: bytes) -> Column:
    """A keyed digest (HMAC-SHA256) of a card number's exact text.

    Card numbers are few enough to try them all, so a plain digest would give them away; the
    secret prevents that.  It goes to the workers inside the function, not as a value of the
    query, so no plan or log shows it.  A null number has a token of its own.
    """
    if len(secret) < LEAST_SECRET:
        raise ValueError(f"the secret needs at least {LEAST_SECRET} bytes")

    @F.pandas_udf("string")
    def token(cards: pd.Series) -> pd.Series:
        return cards.map(lambda c: hmac.digest(secret, b"" if c is None else b"=" + c.encode("utf-8"), "sha256").hex())

    return token(card)


def shareable_transactions(rows: DataFrame, secret: bytes, card: str = "cc_num", key: str = KEY) -> DataFrame:
    """Unique raw transactions with tokens for card numbers, and only the columns that may be shared."""
    return rows.select(key, "trans_date_trans_time", card_token(F.col(card), secret).alias("card_token"), *SHARED)
