"""Filters that keep rows from travelling, and those too large for every task: there, rows
travel to the filter of their shard."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FLAGS = 1 << 20  # whole numbers in a filter of keys, 64 bits each


def split_by_key(rows: DataFrame, key: Column, found: DataFrame, found_key: Column) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose key may be among those of ``found``, and the rows whose key is not.

    Every task gets a bit for each hash of a key, in ``FLAGS`` rows at most, so that only the
    first rows need to travel to a join.  With very many keys more rows are among them."""
    names = rows.columns
    bits, flag = F.lit(FLAGS * 64), F.expr("shiftleft(1L, cast(_place % 64 as int))")
    flags = (
        found.select(F.pmod(found_key, bits).alias("_place")).groupBy(F.expr("_place div 64").alias("_group"))
        .agg(F.bit_or(flag).alias("_flags"))
    )
    met = rows.withColumn("_place", F.pmod(key, bits)).withColumn("_group", F.expr("_place div 64")).join(F.broadcast(flags), "_group", "left")
    maybe = F.coalesce(F.col("_flags").bitwiseAND(flag) != 0, F.lit(False))
    return met.where(maybe).select(*[f"`{c}`" for c in names]), met.where(~maybe).select(*[f"`{c}`" for c in names])


def screened(rows: DataFrame, filters: DataFrame, shards: int, load: Callable, test: Callable) -> DataFrame:
    """The ``rows`` that the filters of their shard may hold, without the column ``shard``.

    ``filters`` has ``shard`` and ``filter`` (bytes that ``load`` reads), several for a shard
    or none.  ``test`` takes a list of loaded filters and a batch of rows and says which stay.

    A shard's rows are spread over several copies of its filters, about one for each
    shuffle partition, so that a row repeated throughout the corpus does not fill one task.
    A task holds one shard's filters at a time and streams the rows past them.
    """
    names = [c for c in rows.columns if c != "shard"]
    copies = max(8, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards)
    asked = rows.withColumn("copy", F.pmod(F.xxhash64(*names), F.lit(copies)).cast("int"))
    sent = filters.select("shard", "filter", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"))
    place = ["shard", "copy"]
    together = (
        asked.unionByName(sent, allowMissingColumns=True).repartition(*place)
        .sortWithinPartitions(*place, F.col("filter").isNull())  # filters come before rows
    )

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, []
        for batch in batches:
            group = batch.column("shard").to_numpy().astype(np.int64) * copies + batch.column("copy").to_numpy()
            cuts = np.flatnonzero(np.diff(group)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(group)]):
                if a == b:
                    continue
                if group[a] != at:
                    at, held = group[a], []
                part = batch.slice(a, b - a)
                n_filters = len(part) - part.column("filter").null_count
                held += [load(f) for f in part.column("filter").slice(0, n_filters).to_pylist()]
                part = part.slice(n_filters).select(names)
                if held and len(part):
                    yield part.filter(pa.array(test(held, part)))

    return together.mapInArrow(ask, StructType([rows.schema[c] for c in names]))
