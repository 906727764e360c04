"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``: the documents that the stage before left
and the folder of the raw tables (the quality labels come from there).  All but the
last return documents again.  ``run`` writes every stage's result to the cluster's
shared folder and reads it back, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlayer.llm.line_index import remove_repeated_lines
from freshlayer.llm.minhash_dedup import without_near_duplicates
from freshlayer.llm.neighbour_quality import fit_on, score_quality
from freshlayer.llm.passage_dedup import remove_repeated_passages
from freshlayer.llm.sequence_packing import pack
from freshlayer.llm.storage import read_table, stored


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that resemble labelled good ones more than bad ones."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, fit_on(docs, labels)).where("score >= 0.5").select(docs.columns)


def unique_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without lines that many others hold too."""
    return remove_repeated_lines(docs).select(docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, 80 % the same)."""
    return without_near_duplicates(docs)


def unique_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without passages found elsewhere too."""
    return remove_repeated_passages(docs).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, and its token ids."""
    return pack(docs, keep_ids=True)


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", unique_lines),
    ("near-duplicate removal", one_of_near_duplicates),
    ("passage dedup", unique_passages),
    ("sequence packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` of ``folder``; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
