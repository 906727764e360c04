"""A mixture of sources at target shares, by weighted fair queueing.

Every document queues behind the others of its source, in shuffled order.  Its virtual
finish time is the number of words that its source has queued up to its end, over the
words that the source is to give.  Sorted by that time, the documents of all sources are
woven into one sequence in which each source keeps its share from beginning to end; the
mixture is what lies before the total budget.  A source that is to give more than it has
queues its documents again.

A document that is long beside its source's target enters in pieces, so that no source
has to wait for it.  Only ids and word counts are sorted, never texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshlayer.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# A source hands in its documents in pieces of at most this part of its target.
PIECE = 0.001


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most_copies: int) -> DataFrame:
    """``source, place, source_size, target`` for each source of ``sized`` (``source``, ``size``).

    Sources take the ``weights`` in turn, in order of their names, null last.  Together
    they are to give ``share`` times all words, each in proportion to its weight but at
    most ``most_copies`` times what it has; what that leaves open the others share.
    """
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1  # a row for each source
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights) + 1)
    sources = stored(sums.withColumn("place", place).withColumn("weight", weight), "sources")
    most = F.col("source_size") * most_copies
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = -1.0, most <= 0
    while True:
        fixed, open_weight = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight or (new := (budget - (fixed or 0)) / open_weight) <= level:
            break
        level, full = new, most <= F.col("weight") * new
    return sources.select("source", "place", "source_size", F.when(full, most).otherwise(F.col("weight") * level).cast("double").alias("target"))


def running_sum(rows: DataFrame, value: str, position: Column, order: list[str], name: str, group: Sequence[str] = ()) -> DataFrame:
    """``rows`` with the sum of ``value`` up to and with each row, in ``order`` within its ``group``.

    ``position`` is a number from 0 to below 1 that rises with ``order``.  It deals each
    group out over as many ranges as a range has rows, about, so no task gets a whole group.
    """
    ranges = max(1, round(rows.count() ** 0.5))
    cell = [*group, "_range"]
    rows = rows.withColumn("_range", F.least(F.floor(position * ranges), F.lit(ranges - 1)))
    totals = rows.groupBy(*cell).agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*cell, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*cell).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumn("_sum", F.sum(value).over(within)).join(totals, cell)
    return summed.withColumn(name, F.col("_before") + F.col("_sum")).drop("_range", "_sum", "_before")


def queue(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_copies: int = 2, seed: int = 0) -> DataFrame:
    """All pieces of all documents in the order in which they are due, and what of each is taken.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are left aside.  The
    result has ``row`` (a number for each row of ``docs``), ``doc_id``, ``source``, ``size``
    (words of the text), ``source_size``, ``target``, ``copy`` (from 0), ``first_word`` and
    ``words`` (the piece), ``position`` (words due before it) and ``taken``: its words that
    lie within the budget.

    A null or empty text has no words and gives one empty piece.  Null is a source like any
    other.  Rows that repeat a ``doc_id`` count as documents of their own; ties in the
    shuffled order are broken by id and size.  The same documents give the same mixture,
    however they are partitioned.  An empty table gives an empty result.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size"))
    sized = stored(sized.withColumn("row", F.monotonically_increasing_id()), "document-sizes")
    targets = stored(source_targets(sized, weights, share, most_copies), "source-targets")
    known = sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    shuffled = known.withColumn("_draw", F.xxhash64(F.lit(seed), "doc_id"))
    part = F.col("_draw") / 2.0**64 + 0.5
    queued = running_sum(shuffled, "size", part, ["_draw", "doc_id", "size", "row"], "_end", ["place"])

    piece = F.greatest(F.lit(1), F.floor(F.col("target") * PIECE))
    copies = F.when(F.col("target") > F.col("source_size"), F.ceil(F.col("target") / F.col("source_size"))).otherwise(1)
    pieces = queued.withColumn("copy", F.explode(F.sequence(F.lit(0), copies.cast("int") - 1))).withColumn(
        "first_word", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), piece))
    )
    pieces = pieces.withColumn("words", F.least(piece, F.col("size") - F.col("first_word")))
    ahead = F.col("copy") * F.col("source_size") + F.col("_end") - F.col("size") + F.col("first_word") + F.col("words")
    pieces = pieces.withColumn("_finish", F.coalesce(F.try_divide(ahead, F.col("target")), F.lit(0.0)))
    pieces = stored(pieces.drop("_draw", "_end"), "pieces")

    order = ["_finish", "place", "copy", "doc_id", "first_word", "row"]
    due = running_sum(pieces, "words", F.col("_finish") / (1 + F.col("_finish")), order, "_due")
    budget = int(targets.agg(F.sum("target")).first()[0] or 0)
    position = F.col("_due") - F.col("words")
    taken = F.greatest(F.lit(0), F.least(F.col("words"), F.lit(budget) - position))
    return due.select(
        "row", "doc_id", "source", "size", "source_size", "target", "copy", "first_word", "words",
        position.alias("position"), taken.cast("long").alias("taken"),
    )


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixture itself, in order: which words of which document come next (see ``queue``)."""
    return queue(docs, **settings).where("taken > 0").orderBy("position")


def shares(pieces: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for each row of the documents in ``pieces``."""
    per_row = pieces.groupBy("row", "doc_id", "size", "source_size", "target").agg(F.sum("taken").alias("taken"))
    return per_row.drop("row")
