"""Removal of passages that occur more than once in a corpus.

A window is a fixed number of consecutive words.  A word goes if any window over it
has the same words as a window that starts elsewhere, in the same or another text.

1. Every window picks an anchor: the short run of words in it with the smallest
   hash.  Equal windows pick equal anchors, so a window occurs at most as often as
   its anchor, and neighbouring windows mostly share one, which leaves about one
   anchor for a dozen windows.
2. Each task counts its anchors in a count-min sketch; the sketches are added up.
   The sum overestimates an anchor's occurrences, and so those of its windows; it
   never underestimates.
3. A second pass keeps only the windows whose anchors the sketch takes for repeated
   and groups them exactly.

The sketch grows with the corpus, in shards that each count their own anchors.  Few of its
cells count two or more, so its shards are laid on top of each other until a quarter of the
cells do, and every task gets the result.  Where even that is too large, anchors travel to
their shard, and the texts that hold repeated ones learn which.  Texts without any stay where
they are, there and when the words are removed: only a text that may lose words is shuffled.

Windows that share an anchor travel as one row.  Rows with the same windows are
counted before the shuffle, and only where one anchor has different rows are their
windows compared one by one, so a passage that a third of all texts holds is spread
over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshlayer.llm.shards import screened, split_by_key
from freshlayer.llm.storage import fresh_name, sliced, stored, with_counts, without
from freshlayer.llm.words import chain, mix, runs, word_hashes

ANCHOR_WORDS = 12
CELLS = 1 << 20  # cells in a row of a shard's sketch
ROWS = 2  # hash functions of the sketch
FULL = 4  # one in so many cells may count two or more where shards share them
GATHERED = 1 << 19  # anchors that a task counts before it passes the counts on
_POSITION = np.uint64((1 << 28) - 1)


def _text_key() -> Column:
    """One hash for a text's id and content."""
    return F.xxhash64("doc", "twin")


class Anchored:
    """The windows of a column of texts, grouped by the anchor that they picked.

    ``anchor``: its hash; ``text``: the text's number; ``begin``, ``size``: the first
    window's place in ``windows`` and the number of windows; ``word``: the first
    window's place in its text; ``offset``: the anchor's place in the first window."""

    def __init__(self, texts: pa.Array, n: int):
        hashes, first = word_hashes(texts)
        k = min(ANCHOR_WORDS, n)
        grams, self.windows = runs(hashes, k), runs(hashes, n)
        if not len(self.windows):  # without a window there is nothing to anchor
            grams = grams[:0]
        if len(hashes) > int(_POSITION):
            raise ValueError("more than 268 million words in one batch of texts")
        least = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
        size, wide = 1, n - k + 1
        while size * 2 <= wide:
            least = np.minimum(least[: len(least) - size], least[size:])
            size *= 2
        if size < wide:
            least = np.minimum(least[: len(least) - wide + size], least[wide - size :])
        at = (least & _POSITION).astype(np.int64)
        counts = np.diff(first)
        text = np.repeat(np.arange(len(counts), dtype=np.int64), np.maximum(counts - n + 1, 0))
        begins = np.cumsum(np.maximum(counts - n + 1, 0)) - np.maximum(counts - n + 1, 0)
        whole = np.arange(len(text)) - begins[text] + first[:-1][text]  # windows within one text
        new = np.ones(len(whole), bool)
        new[1:] = (at[whole[1:]] != at[whole[:-1]]) | (text[1:] != text[:-1])
        heads = np.flatnonzero(new)
        self.begin, self.text = whole[heads], text[heads]
        self.size = np.diff(np.append(heads, len(whole)))
        self.offset = at[self.begin] - self.begin
        self.word = self.begin - first[:-1][self.text]
        self.anchor = grams[at[self.begin]]
        self.n_words = counts


def _shards(anchors: np.ndarray, shards: int) -> np.ndarray:
    return (mix(anchors) & np.uint64(shards - 1)).astype(np.int64)


def _cells(anchors: np.ndarray, row: int) -> np.ndarray:
    """Each anchor's cell in a row of its shard's sketch, counted through all rows."""
    return (mix(anchors + np.uint64(row + 1)) & np.uint64(CELLS - 1)).astype(np.int64) + row * CELLS


def _repeated(bits: np.ndarray, shard: np.ndarray | int, anchors: np.ndarray) -> np.ndarray:
    """Which anchors every row of their shard's sketch counts two or more times."""
    again = np.ones(len(anchors), bool)
    for row in range(ROWS):
        cell = _cells(anchors, row)
        again &= (bits[shard, cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1
    return again


def _sketch_shards(texts: DataFrame) -> int:
    """Shards of the sketch: about six cells in a row for each anchor of the corpus."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1
    while shards * CELLS < total // 10:
        shards *= 2
    return shards


def repeated_cells(texts: DataFrame, n: int, shards: int) -> DataFrame:
    """``shard, filter, repeated``: for each shard, a bit for each cell that counts two or more,
    and how many do."""
    width = ROWS * CELLS

    def counted(anchors: list[np.ndarray]) -> pa.RecordBatch:
        found = np.concatenate(anchors)
        shard = _shards(found, shards)
        cell, times = np.unique(np.concatenate([shard * width + _cells(found, row) for row in range(ROWS)]), return_counts=True)
        cut = np.flatnonzero(np.diff(cell // width, prepend=-1, append=-1)) if len(cell) else []
        packed = ((cell % width) * 2 + (times > 1)).astype("<u4")
        return pa.RecordBatch.from_pydict({
            "shard": pa.array([int(cell[a] // width) for a in cut[:-1]], pa.int32()),
            "filter": pa.array([packed[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary()),
        })

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in sliced(batches):
            held.append(Anchored(batch.column(0), n).anchor)
            if sum(map(len, held)) >= GATHERED:
                yield counted(held)
                held = []
        if held:
            yield counted(held)

    def bits(shard: int, total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "shard": pa.array([shard], pa.int32()), "filter": pa.array([np.packbits(total > 1).tobytes()], pa.binary()),
            "repeated": pa.array([np.count_nonzero(total > 1)], pa.int64()),
        })

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, total = None, np.zeros(width, np.uint8)
        for batch in batches:
            for shard, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                if shard != at:
                    if at is not None:
                        yield bits(at, total)
                    at, total = shard, np.zeros(width, np.uint8)
                packed = np.frombuffer(counts.as_buffer(), "<u4")
                cell = packed >> 1
                total[cell] = np.minimum(total[cell] + 1 + (packed & 1), 2)
        if at is not None:
            yield bits(at, total)

    schema = "shard int, filter binary"
    counts = texts.mapInArrow(count, schema).repartition("shard").sortWithinPartitions("shard")
    return counts.mapInArrow(add, schema + ", repeated long")


def _shared_shards(sketch: DataFrame, shards: int) -> int:
    """The fewest shards that hold all repeated cells of a sketch without being too full."""
    repeated = sketch.agg(F.sum("repeated")).first()[0] or 0
    fewest = 1
    while fewest < shards and fewest * CELLS * ROWS < repeated * FULL:
        fewest *= 2
    return fewest


def _in_every_task(sketch: DataFrame, shards: int) -> np.ndarray:
    """The bits of a sketch, by shard; if it has more shards, those with the same last bits share one."""

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}  # altogether no more than every task gets
        for batch in batches:
            for shard, found in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = np.frombuffer(found.as_buffer(), np.uint8)
                held[shard] = held[shard] | found if shard in held else found.copy()
        for shard, found in held.items():
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "filter": pa.array([found.tobytes()], pa.binary())})

    laid = sketch.select((F.col("shard") % shards).alias("shard"), "filter").repartition("shard").mapInArrow(lay, "shard int, filter binary")
    bits = np.zeros((shards, ROWS * CELLS // 8), np.uint8)
    for shard, found in laid.collect():  # as many bytes as every task gets, whatever the corpus holds
        bits[shard] = np.frombuffer(found, np.uint8)
    return bits


def _marked(texts: DataFrame, n: int, sketch: DataFrame, shards: int) -> DataFrame:
    """``texts`` that hold anchors which may be repeated, and ``words``: where the groups of
    windows of these anchors begin."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = Anchored(batch.column(1), n)
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array(_shards(found.anchor, shards), pa.int32()),
                "key": batch.column(0).take(pa.array(found.text)),
                "word": pa.array(found.word, pa.int32()),
                "anchor": pa.array(found.anchor.view(np.int64)),
            })

    def test(filters: list[np.ndarray], rows: pa.RecordBatch) -> np.ndarray:
        return _repeated(filters[0], 0, rows.column("anchor").to_numpy().view(np.uint64))

    asked = texts.select(_text_key().alias("key"), "text").mapInArrow(anchors, "shard int, key long, word int, anchor long")
    again = screened(asked, sketch, shards, lambda f: np.frombuffer(f, np.uint8)[None], test)
    # Texts that share a key also share these words: some windows more are compared.
    words = stored(again.groupBy("key").agg(F.collect_set("word").alias("words")), "repeated-anchors")
    holding, _ = split_by_key(texts, _text_key(), words, F.col("key"))
    return holding.withColumn("key", _text_key()).join(words, "key").select("doc", "twin", "text", "words")


CANDIDATES = "doc long, twin long, word int, size int, offset int, anchor long, content long, windows array<long>"


def _candidates(texts: DataFrame, n: int, shards: int, bits=None) -> DataFrame:
    """Groups of windows whose anchor may occur again, by the sketch's ``bits`` or, without
    them, by the ``words`` that come with the texts."""

    def listed(found: Anchored, words: pa.ListArray) -> np.ndarray:
        text = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy())
        return np.isin(found.text << 32 | found.word, text << 32 | words.flatten().to_numpy())

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = Anchored(batch.column(2), n)
            if bits is None:
                again = listed(found, batch.column(3))
            else:
                again = _repeated(bits.value, _shards(found.anchor, shards), found.anchor)
            begin, size = found.begin[again], found.size[again]
            ends = np.cumsum(size)
            place = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - size, size)
            windows = found.windows[np.repeat(begin, size) + place]
            # What the group holds: its windows and their places around the anchor.
            spread = mix(windows + np.repeat(found.offset[again], size).astype(np.uint64) - place.astype(np.uint64))
            content = np.add.reduceat(spread, ends - size) if len(ends) else np.empty(0, np.uint64)
            yield pa.RecordBatch.from_pydict({
                "doc": batch.column(0).take(pa.array(found.text[again])),
                "twin": batch.column(1).take(pa.array(found.text[again])),
                "word": pa.array(found.word[again], pa.int32()),
                "size": pa.array(size, pa.int32()),
                "offset": pa.array(found.offset[again], pa.int32()),
                "anchor": pa.array(found.anchor[again].view(np.int64)),
                "content": pa.array(chain(content, size.astype(np.uint64)).view(np.int64)),
                "windows": pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(windows.view(np.int64))),
            })

    return texts.mapInArrow(keep, CANDIDATES)


def repeated_windows(texts: DataFrame, n: int, most_cells: int) -> DataFrame:
    """``doc, twin, runs``: the windows of each text that occur elsewhere too, as
    ``(word, size)``: so many windows, the first of which starts at that word."""
    spark = texts.sparkSession
    shards = _sketch_shards(texts)
    sketch = stored(repeated_cells(texts.select("text"), n, shards), "sketch")
    shared = _shared_shards(sketch, shards)
    if shared * CELLS <= most_cells:
        bits = spark.sparkContext.broadcast(_in_every_task(sketch, shared))
        groups = stored(_candidates(texts, n, shared, bits), "windows")
    else:
        groups = stored(_candidates(_marked(texts, n, sketch, shards), n, shards), "windows")
    same = ["anchor", "content"]
    kinds = stored(
        groups.groupBy(*same).agg(F.count("*").alias("times"), F.first("offset").alias("offset"), F.first("windows").alias("windows")),
        "kinds",
    )
    # One kind of group for an anchor: all its windows repeat, or none does.
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor")
    single = kinds.where("times > 1").select(*same, F.lit(None).cast("array<int>").alias("places"))
    each = stored(
        kinds.join(mixed, "anchor").select(
            *same, "times", "offset", F.posexplode("windows").alias("place", "window")
        ).withColumn("offset", F.expr("offset - place")),
        "compared",
    )
    key = ["anchor", "offset", "window"]
    often = each.groupBy(*key).agg(F.sum("times").alias("total")).where("total > 1").select(*key)
    partly = each.where("times = 1").join(often, key).groupBy(*same).agg(F.collect_list("place").alias("places"))
    found = groups.select("doc", "twin", "word", "size", *same).join(single.unionByName(partly), same)
    whole = F.array(F.struct("word", "size"))
    some = F.transform("places", lambda x: F.struct((F.col("word") + x).alias("word"), F.lit(1).alias("size")))
    runs_ = F.when(F.col("places").isNull(), whole).otherwise(some)
    return found.select("doc", "twin", runs_.alias("runs")).groupBy("doc", "twin").agg(
        F.flatten(F.collect_list("runs")).alias("runs")
    )


def remove_repeated_passages(docs: DataFrame, n: int = 35, most_cells: int = 1 << 28) -> DataFrame:
    """``docs`` with the text rid of every passage of ``n`` or more words that is found
    elsewhere too.

    Returns all columns of ``docs`` and ``n_words`` (before) and ``n_removed``, which
    replace columns of those names.  A text from which words went is the words kept,
    joined by single spaces; other texts stay as they are, null too.  Words are runs
    of anything but ASCII white space.  Rows are texts of their own even where they
    repeat an id or have none: a repeated row loses all its windows.  A sketch whose repeated
    cells fit into ``most_cells`` in a row is sent to every task (a quarter of a byte for a
    cell); a larger one stays in shards, with the same result.
    """
    docs = without(docs, "n_words", "n_removed")
    runs_name = fresh_name(docs, "runs")
    # Texts are told apart by id and content, as ids may repeat or be missing.
    doc, twin = F.coalesce(docs["doc_id"], F.lit(0)).alias("doc"), F.xxhash64(docs["text"]).alias("twin")
    windows = stored(repeated_windows(docs.select(doc, twin, "text"), n, most_cells), "repeated-windows")
    keyed = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), doc, twin)
    losing, whole = split_by_key(keyed, _text_key(), windows, _text_key())
    none = F.lit(None).cast(windows.schema["runs"].dataType).alias("runs")
    joined = losing.join(windows, ["doc", "twin"], "left").select("row", "runs").unionByName(whole.select("row", none))
    joined = joined.select("row.*", F.col("runs").alias(runs_name))

    names = docs.columns

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, words, removed = batch.column("text").to_pylist(), [], []
            for i, found in enumerate(batch.column(runs_name).to_pylist()):
                parts = (texts[i] or "").encode().split()
                gone = np.zeros(len(parts) + 1, np.int32)
                for x in found or ():
                    gone[x["word"]] += 1
                    gone[x["word"] + x["size"] + n - 1] -= 1
                left = np.flatnonzero(np.cumsum(gone[:-1]) == 0)
                words.append(len(parts))
                removed.append(len(parts) - len(left))
                if found:
                    texts[i] = b" ".join([parts[k] for k in left.tolist()]).decode()
            columns = {c: batch.column(c) for c in names} | {"text": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_pydict(columns | {"n_words": pa.array(words, pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    schema = with_counts(docs.schema, "n_words", "n_removed")
    return joined.mapInArrow(rewrite, schema)
