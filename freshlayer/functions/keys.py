"""Key expressions: NULL parts, the concatenated key and NULL-safe differences."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_null(key) -> Column:
    """True where any key part is NULL (such keys never match in a merge)."""
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])


def concatenated_key(key) -> Column:
    """Key parts joined without a separator; NULL when any part is NULL.

    This is the documented control-query key.  It can collide: ``('1','23','x')``
    and ``('12','3','x')`` give the same text.
    """
    return F.concat(*[F.col(k) for k in key])


def differs(left: Column, right: Column) -> Column:
    """True when two values differ, NULL equal to NULL."""
    return ~left.eqNullSafe(right)
