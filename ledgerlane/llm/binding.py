"""Name a value inside a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once a row, also where `body` uses it inside a lambda.

    An expression inside a lambda is otherwise computed again for every array element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
