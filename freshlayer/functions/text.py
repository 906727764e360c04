"""Text and time expressions shared by the loaders and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from freshlayer.spec import NULL_TOKENS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c, tokens=NULL_TOKENS) -> Column:
    """NULL where the value equals one of the reader's missing-value tokens.

    Matching is exact: case-sensitive and untrimmed, so ``' NA'`` and ``'na'`` stay.
    """
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def missing(c) -> Column:
    """NULL or the empty string; a value made of spaces is not missing."""
    c = _col(c)
    return c.isNull() | (c == "")


def load_day(c="fecha_copia") -> Column:
    """UTC calendar day of a timestamp (the session zone is pinned to UTC)."""
    return F.to_date(_col(c))


def delivery_day(c="delivery") -> Column:
    """The ``YYYY/MM/DD`` date embedded in a delivery name such as ``drop/2021/04/06/x.csv``."""
    text = F.regexp_extract(_col(c), r"(\d{4}/\d{2}/\d{2})", 1)
    return F.try_to_timestamp(text, F.lit("yyyy/MM/dd")).cast("date")
