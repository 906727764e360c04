"""Packing of tokenised documents into as few training sequences as possible.

The packing depends on lengths only, and there are at most as many lengths as tokens
in a sequence.  So the corpus is reduced to a histogram of lengths, however large it
is.  The *minimum bin slack* method plans the sequences on it: with the longest piece
left, a subset-sum table kept in the bits of one integer finds the fullest combination
of the lengths available; it is used as often as they last and removed.  The pieces
then find their places by their rank among those of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshlayer.llm.storage import stored, with_counts
from freshlayer.llm.word_tokens import read_tokenizer, split_texts, word_tokens

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
# Pieces of one length that are ranked together.
RANKED = 50_000


def token_pieces(docs: DataFrame, tokenizer: str | None, capacity: int, end_id: int, keep_ids: bool = False) -> DataFrame:
    """Each document's ids, ``end_id`` behind them, in pieces of ``capacity``; ``ids`` on demand."""
    description = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    end, size = np.uint32(end_id).tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with word_tokens(description.value) as known:
            for batch in batches:
                row = 0
                for group in split_texts(batch.column(1)):
                    known.learn(set().union(*group))
                    rows, piece, length, crc, ids = [], [], [], [], []
                    for words in group:
                        data = b"".join(map(known.ids.__getitem__, words)) + end
                        for k in range(0, len(data), size):
                            part = data[k : k + size]
                            rows.append(row)
                            piece.append(k // size)
                            length.append(len(part) // 4)
                            crc.append(zlib.crc32(part))
                            if keep_ids:
                                ids.append(np.frombuffer(part, "<u4").astype(np.int32))
                        row += 1
                    piece = np.array(piece, np.int32)
                    columns = {
                        "doc_id": batch.column(0).take(pa.array(rows, pa.int64())), "piece": piece, "start": piece.astype(np.int64) * capacity,
                        "length": np.array(length, np.int64), "ids_crc32": np.array(crc, np.int64),
                    }
                    yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(ids, pa.list_(pa.int32()))} if keep_ids else {}))

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE + ", ids array<int>" * keep_ids)


def fullest(counts: dict[int, int], space: int) -> dict[int, int]:
    """The lengths, each at most as often as ``counts`` has it, whose sum comes closest to ``space``.

    Bit s of ``sums`` says that the lengths seen so far can add up to s."""
    sums, steps, all_bits = 1, [], (1 << (space + 1)) - 1
    for length in sorted((x for x in counts if x <= space), reverse=True):
        left, many = min(counts[length], space // length), 1
        while left and not sums >> space:
            many = min(many, left)  # copies in groups of 1, 2, 4 ...: any number is a sum of groups
            steps.append((length, many, sums))
            sums |= (sums << (length * many)) & all_bits
            left, many = left - many, many * 2
        if sums >> space:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, many, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + many
            total -= length * many
    return chosen


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where pieces go: for each length, ``(length, rank, each, times, sequence, offset)``.

    From that rank on, ``each`` pieces of the length lie one after the other from
    ``offset`` on, in each of ``times`` sequences from ``sequence`` on."""
    left, used, out, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        first = max(left)
        rest = {k: n - (k == first) for k, n in left.items() if n > (k == first)}
        chosen = fullest(rest, capacity - first)
        chosen[first] = chosen.get(first, 0) + 1
        times, offset = min(left[k] // m for k, m in chosen.items()), 0
        for length, each in sorted(chosen.items(), reverse=True):
            out.append((length, used[length], each, times, sequence, offset))
            offset += length * each
            used[length] += each * times
            left[length] -= each * times
            if not left[length]:
                del left[length]
        sequence += times
    return out


def _ranked(pieces: DataFrame) -> DataFrame:
    """``pieces`` with their rank, from 0, among those of equal length.

    A length may belong to a third of all pieces, so pieces are ranked in shares of
    about ``RANKED``, and the sizes of the shares before are added."""
    shares = max(1, pieces.count() // RANKED)
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shares)))
    sizes = shared.groupBy("length", "share").agg(F.count("*").alias("size"))
    before = sizes.select("length", "share", (F.sum("size").over(Window.partitionBy("length").orderBy("share")) - F.col("size")).alias("before"))
    place = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32"))
    return shared.withColumn("place", place).join(before, ["length", "share"]).withColumn(
        "rank", F.col("before") + F.col("place") - 1
    ).drop("share", "place", "before")


def pack(docs: DataFrame, capacity: int = 4096, end_id: int = 1, tokenizer: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    A document is its ids and ``end_id``; only one longer than a sequence is cut, into
    full pieces and a rest.  Returns a row for each piece: ``doc_id, piece, start,
    length, ids_crc32`` (start: the document's ids before it), ``sequence_id`` and
    ``offset`` (its place there; sequences have no gaps), and ``ids`` if asked for.  A
    null or empty text is ``end_id`` alone.  Repeated rows and ids are packed like any
    other.  ``tokenizer``: a file of the tokenizers library, one that drops white
    space; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id, keep_ids), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row for each length
    places = plan(counts, capacity)
    sent = docs.sparkSession.sparkContext.broadcast(np.array(sorted(places), np.int64).reshape(-1, 6))
    ranked = _ranked(pieces).select(*pieces.columns, "rank")

    names = pieces.columns

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            first, last = np.searchsorted(table[:, 0], length), np.searchsorted(table[:, 0], length, "right")
            row = np.zeros(len(length), np.int64)
            for key in np.unique(length).tolist():
                own = np.flatnonzero(length == key)
                a, b = first[own[0]], last[own[0]]
                row[own] = a + np.searchsorted(table[a:b, 1], rank[own], "right") - 1
            each, begin = table[row, 2], rank - table[row, 1]
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in names} | {
                "sequence_id": table[row, 4] + begin // np.maximum(each, 1), "offset": table[row, 5] + begin % np.maximum(each, 1) * length
            })

    return ranked.mapInArrow(put, with_counts(pieces.schema, "sequence_id", "offset"))
