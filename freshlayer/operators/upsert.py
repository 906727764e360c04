"""Keyed upsert of a source into a target, the merge that maintains the current state.

Semantics: a target row matches a source row when every key part is equal and
non-NULL (plain ``=``).  A matched target row is replaced wholesale by the source
row -- NULLs included, there is no per-column coalesce and no "only if newer"
test.  Unmatched source rows are inserted; unmatched target rows are kept.
Nothing is deleted.  Source rows with a NULL key part never match, so they are
inserted again on every merge.

Plan shape: the source and the target are unioned and one window per key tells
whether the key has a source row; target rows of such keys are dropped.  That is a
single pass over the source -- which usually is the deduplicated history, the most
expensive input of the job -- and one shuffle on the key for both sides.  An
anti-join would read the source twice (once for its rows, once for its keys).
No side is broadcast: both grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshlayer.functions.keys import any_null, differs
from freshlayer.spec import VARIANT_CALLS, TableSpec


_SIDE = "__from_source"
_HAS = "__key_has_source"
_COUNT = "__source_rows"


DUPLICATE_SOURCE_KEY = "merge source holds a key more than once"


def keyed_upsert(
    target: DataFrame,
    source: DataFrame,
    spec: TableSpec = VARIANT_CALLS,
    check_unique: bool = True,
) -> DataFrame:
    """Replace matched target rows by source rows, insert new keys, keep the rest.

    With ``check_unique`` a non-NULL key held by two source rows fails the job when
    it runs; the check rides on the same window, so it costs no extra pass.
    """
    cols = list(spec.state_columns)
    both = source.select(*cols, F.lit(1).alias(_SIDE)).unionByName(
        target.select(*cols, F.lit(0).alias(_SIDE))
    )
    per_key = Window.partitionBy(*spec.key)
    keep = (F.col(_SIDE) == 1) | any_null(spec.key) | (F.col(_HAS) == 0)
    marked = both.withColumn(_HAS, F.max(_SIDE).over(per_key))
    if check_unique:
        dup = (F.col(_SIDE) == 1) & ~any_null(spec.key) & (F.col(_COUNT) > 1)
        guard = F.when(dup, F.raise_error(F.lit(DUPLICATE_SOURCE_KEY)))
        marked = marked.withColumn(_COUNT, F.sum(_SIDE).over(per_key))
        keep = keep & guard.isNull()
    return marked.where(keep).select(*cols)


def upsert_effects(target: DataFrame, source: DataFrame, spec: TableSpec = VARIANT_CALLS) -> DataFrame:
    """One row: how a merge splits into updated, inserted and kept rows.

    ``changed`` counts updated rows where any column but the key and the lineage (which
    a merge restamps on every row) differs from the target's, NULL equal to NULL.
    One full outer join on the key gives all four counts.
    """
    cols = spec.non_key_columns
    t = target.select(*spec.key, *[F.col(c).alias(f"t_{c}") for c in cols],
                      F.lit(True).alias("in_t"))
    s = source.select(*spec.key, *[F.col(c).alias(f"s_{c}") for c in cols],
                      F.lit(True).alias("in_s"))
    joined = t.alias("t").join(
        s.alias("s"), [F.col(f"t.{k}") == F.col(f"s.{k}") for k in spec.key], "full_outer"
    )
    changed = None
    for c in cols:
        d = differs(F.col(f"t_{c}"), F.col(f"s_{c}"))
        changed = d if changed is None else (changed | d)
    both = F.col("in_t") & F.col("in_s")
    # A source key is unique, so a matched source row is identified by its key even
    # when several target rows (repeated keys) match it.
    src_key = F.struct(*[F.col(f"s.{k}") for k in spec.key])
    return joined.agg(
        F.count_distinct(F.when(both, src_key)).alias("updated"),
        F.count_if(F.col("in_s") & F.col("in_t").isNull()).alias("inserted"),
        F.count_if(F.col("in_t") & F.col("in_s").isNull()).alias("kept"),
        F.count_distinct(F.when(both & changed, src_key)).alias("changed"),
    )
