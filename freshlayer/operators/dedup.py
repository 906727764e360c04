"""Latest row per business key and the reports built on the same ranking.

The newest row of a key is the one with the latest version (NULL versions last).
Rows of one load share a single load time, so ties are routine; they are broken by
the remaining columns in table order, each descending on typed values with NULLs
last, then by any lineage columns.  The order is total over distinct rows, so the
result does not depend on input order or partitioning, and applying it again
changes nothing.

Plan shape: ``row_number() <= 1`` over a window partitioned by the key lets Spark
insert a partial ``WindowGroupLimit`` before the shuffle, so every map task forwards
at most one row per key.  A key holding a third of all rows therefore costs one row
per map task in the exchange, not a third of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshlayer.functions.numbers import typed_value
from freshlayer.spec import VARIANT_CALLS, TableSpec

_RANK = "__rank"
_ID = "__row_id"


def newest_first(df: DataFrame, spec: TableSpec = VARIANT_CALLS, text: bool = False) -> list[Column]:
    """Sort order that puts a key's winning row first.

    With ``text=True`` the typed columns still hold delivered text: they are
    compared on their strict values, and the text itself breaks any remaining tie
    so that the choice between copies such as ``' 12'`` and ``'12'`` is fixed.
    """
    cols = [spec.version] + list(spec.tie_break_columns)
    order = [
        typed_value(c, spec.typed[c]) if text and c in spec.typed else F.col(c)
        for c in cols
    ]
    order += [F.col(c) for c in spec.lineage if c in df.columns]
    if text:
        order += [F.col(c) for c in spec.typed]
    return [o.desc_nulls_last() for o in order]


def ranked(df: DataFrame, spec: TableSpec = VARIANT_CALLS, text: bool = False) -> DataFrame:
    """Add ``__rank``: 1 for each key's winner, 2, 3, ... for the rows it supersedes."""
    w = Window.partitionBy(*spec.key).orderBy(*newest_first(df, spec, text))
    return df.withColumn(_RANK, F.row_number().over(w))


def latest_per_key(df: DataFrame, spec: TableSpec = VARIANT_CALLS, text: bool = False) -> DataFrame:
    """One row per distinct key (NULL parts group together): the newest one."""
    return ranked(df, spec, text).where(F.col(_RANK) == 1).drop(_RANK)


def superseded(df: DataFrame, spec: TableSpec = VARIANT_CALLS, text: bool = True) -> DataFrame:
    """Every row except one winner per key, as a multiset (``n - 1`` copies of a
    winner that occurs ``n`` times remain).

    Each row gets an id; the winner's id per key comes from an aggregate (the max of
    the sort order, combined map-side, so a hot key is reduced before the shuffle),
    and the winners are removed by an anti-join on the id, which spreads evenly.
    No key's rows are gathered into one task.
    """
    order = [o for o in _order_values(df, spec, text)]
    with_id = df.withColumn(_ID, F.monotonically_increasing_id())
    best = F.max(F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], F.col(_ID).alias("id")))
    winners = with_id.groupBy(*spec.key).agg(best.alias("b")).select(F.col("b.id").alias(_ID))
    return with_id.join(winners, _ID, "left_anti").drop(_ID)


def _order_values(df: DataFrame, spec: TableSpec, text: bool) -> list[Column]:
    """The sort values of :func:`newest_first`, without their direction.

    ``max`` over a struct of them picks the same winner: structs compare field by
    field with NULL lowest, which is "descending, NULLs last" for a maximum.
    """
    cols = [spec.version] + list(spec.tie_break_columns)
    order = [
        typed_value(c, spec.typed[c]) if text and c in spec.typed else F.col(c)
        for c in cols
    ]
    order += [F.col(c) for c in spec.lineage if c in df.columns]
    if text:
        order += [F.col(c) for c in spec.typed]
    return order
