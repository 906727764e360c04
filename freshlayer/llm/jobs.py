"""Named jobs: each applies one operator to a whole table of a folder.

A job takes ``(spark, folder)``, the folder holding ``documents``, ``pages``,
``embeddings`` and ``labels``, and returns a row for each input row (or each piece or
rank) with ids, counts and digests, so results can be compared without moving texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlayer.llm.impact_search import build_index, search
from freshlayer.llm.line_index import remove_repeated_lines
from freshlayer.llm.minhash_dedup import near_duplicates
from freshlayer.llm.neighbour_quality import fit_on, score_quality
from freshlayer.llm.pair_index_bpe import encode_and_decode
from freshlayer.llm.passage_dedup import remove_repeated_passages
from freshlayer.llm.sequence_packing import pack
from freshlayer.llm.source_mixing import queue, shares
from freshlayer.llm.storage import read_table, stored
from freshlayer.llm.token_attribution import line_lengths, section_tokens
from freshlayer.llm.vector_dedup import near_duplicate_vectors
from freshlayer.llm.warc_archive import read_archives, resolved, write_archives
from freshlayer.llm.whitening import fit, whole_numbers
from freshlayer.session import fresh_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _digest(text: str) -> F.Column:
    """SHA-256 of a text's UTF-8 bytes in lower-case hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document when lines of 40 characters or more that five or
    more documents hold stay only in the one with the largest id."""
    cleaned = remove_repeated_lines(_documents(spark, folder), min_docs=5, min_chars=40)
    return cleaned.select("doc_id", "n_lines", "n_dropped", _digest("text").alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learnt from two thirds of the labelled ones."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    docs = _documents(spark, folder)
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, fit_on(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are 80 % the same."""
    return near_duplicates(_documents(spark, folder), words=2, threshold_pct=80)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more found elsewhere too."""
    cleaned = remove_repeated_passages(_documents(spark, folder), n=35)
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(words), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return pack(_documents(spark, folder), capacity=4096, end_id=1)


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each line of each document has when the document is encoded as a whole."""
    docs = _documents(spark, folder).withColumn("lines", line_lengths("text"))
    return section_tokens(docs, "lines", rule="begin")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The records of WARC archives written of all pages, each payload stored once."""
    path = fresh_dir(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), path)
    return resolved(read_archives(spark, path))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label linked by a cosine of 0.98 or more."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"), threshold=0.98)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token ids and what they decode to, as digests."""
    return encode_and_decode(_documents(spark, folder)).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products with every hundredth embedding, among all others."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return search(stored(build_index(vectors), "impact-index"), vectors.where("vec_id % 100 = 0"), k=10)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding on the 16 widest principal axes, in standard deviations from the mean."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", whole_numbers("embedding").alias("x"))
    vectors = stored(vectors.where("x is not null"), "whole-vectors")
    learnt = fit(vectors, components=16)
    if learnt is None or not len(learnt.roots):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(r / learnt.total)) for r in learnt.roots])
    rows = learnt.apply(vectors).select("vec_id", "deviation", F.posexplode("whitened").alias("axis", "whitened"))
    return rows.select(
        "vec_id", (F.col("axis") + 1).alias("component"), F.lit(learnt.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "axis").alias("explained"), F.lit(learnt.error).alias("identity_error"),
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mixture of half as many words again as there are.

    Sources weigh 5, 2 and 1 in turn; none gives its words more than twice."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return shares(queue(docs, weights=(5, 2, 1), share=1.5, most_copies=2))
