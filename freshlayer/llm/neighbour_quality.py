"""Document quality by the votes of similar labelled documents.

A text becomes a vector of counts: of its words (hashed, which catches the function
words of prose), of the words' shapes (capitals, digits, punctuation) and of words
that repeat the one before.  The counts of a bounded sample of labelled documents are
reduced to a few latent dimensions by a truncated singular value decomposition.  Every
task gets the sample's latent vectors, which have a fixed size, and compares each of
its documents with all of them in blocks of exact cosine products; the labels of the
nearest ones, weighted by similarity, give the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from freshlayer.llm.storage import sliced, without
from freshlayer.llm.words import FOLDED, byte_values, hash_spans, text_bytes, word_spans

WORDS, SHAPES = 2048, 2046
FEATURES = WORDS + SHAPES + 2


def _shape_classes() -> np.ndarray:
    """Letters of any script are one class, capitals and digits one each; other bytes stay."""
    classes = np.arange(256)
    classes[ord("a") : ord("z") + 1] = ord("a")
    classes[ord("A") : ord("Z") + 1] = ord("A")
    classes[ord("0") : ord("9") + 1] = ord("0")
    classes[128:] = ord("a")
    return classes


_SHAPE = byte_values(_shape_classes())


def features(texts: pa.Array) -> np.ndarray:
    """A row of damped counts for each text; all zero without words."""
    data, at = text_bytes(texts)
    start, end, first = word_spans(data, at)
    word, shape = hash_spans(data, start, end, FOLDED), hash_spans(data, start, end, _SHAPE)
    again = np.zeros(len(word), bool)
    again[1:] = word[1:] == word[:-1]
    word, shape = (word % np.uint64(WORDS)).astype(np.int64), (shape % np.uint64(SHAPES)).astype(np.int64) + WORDS
    out = np.empty((len(texts), FEATURES), np.float32)
    for i, (a, b) in enumerate(zip(first.tolist(), first[1:].tolist())):
        out[i] = np.bincount(word[a:b], minlength=FEATURES) + np.bincount(shape[a:b], minlength=FEATURES)
        out[i, -2:] = again[a:b].sum(), (b - a) - again[a:b].sum()
    return np.sqrt(out)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class NeighbourModel:
    """Labelled latent vectors, and how to make such vectors of texts."""

    weight: np.ndarray  # of each feature
    basis: np.ndarray  # features x latent dimensions
    vectors: np.ndarray  # one unit vector for each labelled text
    labels: np.ndarray
    neighbours: int
    sharpness: float

    def latent(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(counts * self.weight) @ self.basis)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """The neighbours' labels, each weighted by a power of its similarity; texts
        without features get the share of label 1."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        out = np.full(len(counts), self.labels.mean())
        for at in range(0, len(counts), 500):
            block = counts[at : at + 500]
            near = self.latent(block) @ self.vectors.T
            best = np.argpartition(-near, min(self.neighbours, near.shape[1] - 1), axis=1)[:, : self.neighbours]
            weight = np.maximum(np.take_along_axis(near, best, 1), 0) ** self.sharpness
            total = weight.sum(1)
            known = (total > 0) & (block.sum(1) > 0)
            out[at : at + 500][known] = ((weight * self.labels[best]).sum(1) / np.maximum(total, 1e-30))[known]
        return np.clip(out, 0, 1)


def fit(counts: np.ndarray, labels: np.ndarray, dimensions: int = 64, neighbours: int = 15, sharpness: float = 8) -> NeighbourModel:
    """A model of labelled feature rows; the decomposition is a randomised one with a fixed seed."""
    held = (counts > 0).sum(0)
    weight = (np.log((1 + len(counts)) / (1 + held)) + 0.3).astype(np.float32)
    rows = _unit(counts * weight)
    dimensions = min(dimensions, *rows.shape)
    basis = np.random.default_rng(0).standard_normal((rows.shape[1], dimensions)).astype(np.float32)
    for _ in range(6):
        basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
    return NeighbourModel(weight, basis, _unit(rows @ basis), labels.astype(np.float32), neighbours, sharpness)


def fit_on(docs: DataFrame, labels: DataFrame, most_labelled: int = 4000) -> NeighbourModel:
    """Fit a model on the texts of ``docs`` (``doc_id``, ``text``) that ``labels``
    (``doc_id``, ``label``: 0 or 1) names.

    At most ``most_labelled`` labels are used, chosen by a hash of their ids, so only
    that many texts leave the table; labels that are null or neither 0 nor 1, and
    documents without a text, are left out.  If nothing is left, every score is 0.5."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 200):
            rows = [r.tobytes() for r in features(batch.column(0)).astype(np.float16)]
            yield pa.RecordBatch.from_pydict({"counts": pa.array(rows, pa.binary()), "label": batch.column(1)})

    sample = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")
    rows = texts.mapInArrow(count, "counts binary, label int").collect()
    if not rows:
        return NeighbourModel(np.ones(FEATURES), np.zeros((FEATURES, 1)), np.zeros((0, 1)), np.zeros(0), 1, 1)
    rows.sort(key=lambda r: (r["counts"], r["label"]))  # the same model however the rows arrive
    counts = np.stack([np.frombuffer(r["counts"], np.float16) for r in rows]).astype(np.float32)
    return fit(counts, np.array([r["label"] for r in rows]))


def score_quality(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """``docs`` with ``score``: 0 to 1, higher where label 1 is likelier.

    Every text is scored as a whole and by nothing but its text.  Texts without words,
    null ones too, get the share of label 1 in the sample.  A column named ``score``
    is replaced."""
    docs = without(docs, "score")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 500):
            found = sent.value.scores(features(batch.column("text")))
            columns = {c: batch.column(c) for c in names}
            yield pa.RecordBatch.from_pydict(columns | {"score": pa.array(found, pa.float64())})

    return docs.mapInArrow(score, StructType(docs.schema.fields + [StructField("score", DoubleType())]))
