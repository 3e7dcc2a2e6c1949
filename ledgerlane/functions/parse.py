"""Column expressions that read the raw text fields of a card transaction.

Every raw field arrives as text.  These helpers turn that text into typed
values with built-in Spark expressions only, so they stay inside whole-stage
code generation and behave the same whether ANSI mode is on or off: text that
cannot be read becomes null instead of failing the job.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A wall-clock time exactly as the export writes it; a 'T' may replace the space.
WALLCLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
# A plain or exponent decimal number, sign optional.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# A plain decimal number without exponent, as coordinates are written.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)$"
# White space stripped around numeric text before it is read.
_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"

# Decimal type used to read amounts exactly before rounding to cents.
EXACT_AMOUNT = "decimal(38,12)"
# An amount of 10^26 or more doesn't fit that type.  In sums it counts as this much, so that a money total
# that holds it doesn't fit either and is null, rather than the total of the others.
TOO_LARGE = Decimal(10) ** 35
MONEY = "decimal(18,2)"
RATE = "decimal(5,2)"

FRAUD_LABEL = "1"
CLEAN_LABEL = "0"
UNKNOWN = "UNKNOWN"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(c: str | Column) -> Column:
    """Text with leading and trailing white space removed."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def amount_double(c: str | Column) -> Column:
    """Amount text as a double: a trimmed decimal or exponent number, else null.

    NaN, Infinity, thousands separators, currency signs and numbers too large
    for a double all give null.
    """
    text = stripped(c)
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def amount_cents(c: str | Column) -> Column:
    """Amount text as decimal(38,2), rounded half away from zero to cents.

    The text is read as an exact decimal first, so '0.145' rounds to 0.15 and
    no binary floating-point error enters a money total.  Amounts from 10^26 on are null.
    """
    return _rounded(_number(c))


def amount_cents_to_sum(c: str | Column) -> Column:
    """`amount_cents` for totals: amounts from 10^26 on, but not unreadable ones, count as `TOO_LARGE`."""
    return _to_sum(_number(c))


def cents(amount: str | Column) -> Column:
    """A double amount rounded half away from zero to cents, as decimal(38,2).

    Spark converts a double to a decimal through its shortest decimal form,
    so an amount read from '0.145' becomes 0.15 here, as it would from the text.
    Amounts from 10^26 on are null.
    """
    return _rounded(_col(amount))


def cents_to_sum(amount: str | Column) -> Column:
    """`cents` for totals: amounts from 10^26 on count as `TOO_LARGE`."""
    return _to_sum(_col(amount))


def _number(c: str | Column) -> Column:
    """Amount text if it is a number that a double can hold."""
    return F.when(amount_double(c).isNotNull(), stripped(c))


def _rounded(number: Column) -> Column:
    return F.round(number.try_cast(EXACT_AMOUNT), 2).cast("decimal(38,2)")


def _to_sum(number: Column) -> Column:
    return F.when(number.isNotNull(), F.coalesce(_rounded(number), F.lit(TOO_LARGE).cast("decimal(38,2)")))


def coordinate(c: str | Column) -> Column:
    """Coordinate text as a double: a trimmed plain decimal number, else null."""
    text = stripped(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def wallclock(c: str | Column) -> Column:
    """Wall-clock time text as timestamp_ntz; impossible dates and other text give null.

    The value carries no time zone, so the session zone and daylight-saving
    gaps never shift it: '2024-03-10 02:30:00' keeps hour 2.
    """
    text = _col(c)
    return F.when(text.rlike(WALLCLOCK_PATTERN), text.try_cast("timestamp_ntz"))


def is_fraud(label: str | Column = "is_fraud") -> Column:
    """True only for the label text exactly '1'; null and other text are not fraud."""
    return F.coalesce(_col(label) == F.lit(FRAUD_LABEL), F.lit(False))


def is_clean(label: str | Column = "is_fraud") -> Column:
    """True only for the label text exactly '0'; this is not the complement of is_fraud."""
    return F.coalesce(_col(label) == F.lit(CLEAN_LABEL), F.lit(False))


def is_known_label(label: str | Column = "is_fraud") -> Column:
    return is_fraud(label) | is_clean(label)
