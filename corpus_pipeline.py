"""Prepares a corpus of documents for language-model training.

Each stage takes the documents that the one before it kept. The stages remove
texts in no known language, exact copies, near copies and texts that hold
benchmark passages, and then tokenize what remains.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrank.llm.decontamination import find_benchmark_passages
from logrank.llm.exact_dedup import group_exact_copies
from logrank.llm.language_id import identify_language, train_language_model
from logrank.llm.near_dedup import group_near_copies
from logrank.llm.pieces import encode_and_decode
from logrank.llm.queries import PIECE_MODEL, tokenizer_file
from logrank.operators.joins import join_small
from logrank.session import new_run_folder, state_root
from logrank.sources.tables import read_table

# Removed rows that are broadcast at most; more are joined by a shuffle.
MAX_BROADCAST_ROWS = 1_000_000

# The column that tells rows apart, since document ids may repeat or be missing.
ROW = "_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with row numbers that stay the same however often they are read."""
    if ROW in docs.columns:
        return docs
    state_root(docs.sparkSession)
    return docs.withColumn(ROW, F.monotonically_increasing_id()).checkpoint()


def _without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    return join_small(docs, removed.select(ROW).checkpoint(), ROW, "left_anti",
                      MAX_BROADCAST_ROWS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes texts without letters and texts unlike every language of the labels.

    Also numbers the rows. Writing the result fixes the numbers for later stages.
    """
    model = train_language_model(docs)
    found = docs.withColumn(ROW, F.monotonically_increasing_id()).withColumn(
        "_found", identify_language(F.col("text"), model, spark))
    return found.filter("NOT _found.rejected").drop("_found")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each group of equal texts, the one with the smallest id."""
    docs = _numbered(docs)
    copies = group_exact_copies(docs.withColumn("_key", F.struct("doc_id", ROW)), "_key")
    return _without(docs, copies.filter("NOT kept").select(f"_key.{ROW}"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each group of near copies, the one with the smallest id.

    Texts are compared by five-word shingles.
    """
    docs = _numbered(docs)
    others = (group_near_copies(docs, ROW, shingle_words=5).filter("NOT kept")
              .select(ROW, F.col("component_id").alias("group")).checkpoint())
    firsts = others.select(F.col("group").alias(ROW), "group").distinct()
    members = join_small(docs.select("doc_id", ROW), others.union(firsts).checkpoint(), ROW,
                         "inner", MAX_BROADCAST_ROWS).checkpoint()
    kept = members.groupBy("group").agg(F.min(F.struct("doc_id", ROW))[ROW].alias(ROW))
    return _without(docs, members.join(kept.select(ROW), ROW, "left_anti"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes rows that hold a passage of a benchmark item."""
    docs = _numbered(docs)
    found = find_benchmark_passages(docs, read_table(spark, folder, "benchmark"), ROW)
    return _without(docs, found.filter("contaminated"))


def add_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds each text's SentencePiece ids, and whether they decode to the same text."""
    found = encode_and_decode(F.col("text"), tokenizer_file(PIECE_MODEL))
    return docs.withColumn("_found", found).withColumns({
        "piece_ids": F.col("_found.piece_ids"),
        "decodes": F.col("_found.decoded") == F.col("text"),
    }).drop("_found", ROW)


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", add_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``, writing each one's result before the next."""
    docs, out = read_table(spark, folder, "documents"), new_run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = os.path.join(out, str(k))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
