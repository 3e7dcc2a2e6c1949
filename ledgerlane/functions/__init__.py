"""Typed readings of raw transaction text and exact money arithmetic."""

from .money import double_total, half_up_div, money_average, money_sum, percent
from .parse import (
    CLEAN_LABEL,
    FRAUD_LABEL,
    MONEY,
    RATE,
    UNKNOWN,
    amount_cents,
    amount_cents_to_sum,
    amount_double,
    cents,
    cents_to_sum,
    coordinate,
    is_clean,
    is_fraud,
    is_known_label,
    stripped,
    wallclock,
)

__all__ = [
    "CLEAN_LABEL",
    "FRAUD_LABEL",
    "MONEY",
    "RATE",
    "UNKNOWN",
    "amount_cents",
    "amount_cents_to_sum",
    "amount_double",
    "cents",
    "cents_to_sum",
    "coordinate",
    "double_total",
    "half_up_div",
    "is_clean",
    "is_fraud",
    "is_known_label",
    "money_average",
    "money_sum",
    "percent",
    "stripped",
    "wallclock",
]
