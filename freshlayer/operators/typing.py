"""Strict typing of the history's number columns.

The history stores ``pos`` and ``qual`` as delivered text.  Typing them is strict:
one bad number anywhere in the history -- superseded or not -- fails the job.  The
check is an explicit aggregate over the whole input rather than a side effect of a
cast, so it cannot be pruned away or skipped by the plan (a cast evaluated after a
rank filter, or a ``count()`` that never reads the column, would miss it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshlayer.functions.numbers import bad_value, typed_value
from freshlayer.spec import VARIANT_CALLS, TableSpec


class BadNumberError(ValueError):
    """Raised when number text in a typed column fails the number check."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        detail = ", ".join(f"{c}: {n} bad value(s)" for c, n in counts.items() if n)
        super().__init__(f"number check failed ({detail})")
        self.column = next(c for c, n in counts.items() if n)


def with_typed_columns(df: DataFrame, spec: TableSpec = VARIANT_CALLS) -> DataFrame:
    """Replace each typed column's text by its value under the strict rule."""
    return df.withColumns({c: typed_value(c, t) for c, t in spec.typed.items()})


def number_failures(df: DataFrame, spec: TableSpec = VARIANT_CALLS) -> dict[str, int]:
    """Count, per typed column, the values that fail the check (one aggregate)."""
    row = df.agg(
        *[F.count_if(bad_value(c, t)).alias(c) for c, t in spec.typed.items()]
    ).first()
    return {c: int(row[c]) for c in spec.typed}


def assert_numbers(df: DataFrame, spec: TableSpec = VARIANT_CALLS) -> None:
    """Fail with :class:`BadNumberError` if any typed column holds a bad number."""
    counts = number_failures(df, spec)
    if any(counts.values()):
        raise BadNumberError(counts)


def strict_type_cast(df: DataFrame, spec: TableSpec = VARIANT_CALLS) -> DataFrame:
    """Check every row's numbers, then return the rows with typed columns."""
    assert_numbers(df, spec)
    return with_typed_columns(df, spec)
