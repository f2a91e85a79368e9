"""The corpus operators applied to whole tables of a data folder.

Each function reads ``documents``, ``pages`` or ``benchmark`` below ``folder``
and returns one row per document or page, with digests in place of long values.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logrank.llm.decontamination import find_benchmark_passages
from logrank.llm.exact_dedup import group_exact_copies
from logrank.llm.hard_negatives import mine_hard_negatives
from logrank.llm.language_id import identify_language, train_language_model
from logrank.llm.near_dedup import group_near_copies
from logrank.llm.nearest import nearest_neighbours
from logrank.llm.packed_tokens import read_packed, write_packed
from logrank.llm.personal_data import KINDS, find_personal_data, train_tagger
from logrank.llm.pieces import encode_and_decode
from logrank.llm.sampling import held_out
from logrank.llm.toxicity import toxicity_score, train_toxicity
from logrank.llm.vectors import finite
from logrank.llm.web_archives import read_archives, write_archives
from logrank.llm.whitening import covariance, fit_whitening, whiten
from logrank.session import new_run_folder
from logrank.sources.tables import read_table

PIECE_MODEL, WORD_MODEL = "piece_bpe_32k.model", "word_bpe_49k.json"
END_ID = 1


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """File ``name`` of the tokenizer folder, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes ``pages`` as WARC archives and lists the records read back from them."""
    packages = write_archives(read_table(spark, folder, "pages"), new_run_folder(spark, "archives"))
    return read_archives(packages).select("page_id", "payload_bytes", "payload_digest",
                                          "record_type", "refers_to")


def piece_round_trip(spark: SparkSession, folder: str,
                     tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", encode_and_decode(
        F.col("text"), tokenizer_file(PIECE_MODEL, tokenizers)).alias("found"))
    return docs.select("doc_id", (F.length("found.piece_ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("found.piece_ids", 256).alias("ids_sha256"),
                       F.sha2("found.decoded", 256).alias("decoded_sha256"))


def packed_corpus(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Writes the corpus as packed token files and lists the documents read back from them."""
    files = write_packed(read_table(spark, folder, "documents"), new_run_folder(spark, "tokens"),
                         tokenizer_file(WORD_MODEL, tokenizers), END_ID)
    return read_packed(files).select("doc_id", "start", "n_tokens",
                                     F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text each document holds, and the items it comes from."""
    found = find_benchmark_passages(read_table(spark, folder, "documents"),
                                    read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        "contaminated")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts each document belongs to, and the document it keeps."""
    return group_exact_copies(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.filter(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"),
                        identify_language(F.col("text"), model, spark).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    model = train_toxicity(docs, labels.filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"),
                         toxicity_score(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened components of every embedding, one row each, with measures of the fit.

    Embeddings are rounded down to 64ths first. ``deviation`` is an embedding's exact
    distance from the mean, squared and scaled; it is null where 64 bits can't hold it.
    """
    rows = read_table(spark, folder, "embeddings").filter(finite(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
        .alias("x"))
    model = fit_whitening(rows, "x")
    white = whiten(rows, "x", model)
    kept = len(model.variances)
    error = np.abs(covariance(white, "whitened").matrix - np.eye(kept)).max(initial=0)
    sums = F.lit([int(s) for s in model.fitted.sums]).cast("array<long>")
    apart = F.zip_with("x", sums, lambda x, s: F.try_subtract(
        F.try_multiply(x, F.lit(model.fitted.count)), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"),
                            lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return (white.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened"))
            .select("vec_id", (F.col("pos") + 1).alias("component"),
                    F.lit(model.fitted.count).cast("long").alias("n"), "deviation",
                    F.col("col").alias("whitened"), F.get(explained, F.col("pos")).alias("explained"),
                    F.lit(float(error)).alias("identity_error")))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, in 256ths rounded down.

    The label of every seventh row is moved on by one, as a test of wrong labels.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, folder, "embeddings").filter(finite(F.col("embedding"))).select(
        "vec_id", label.alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return mine_hard_negatives(rows, F.col("vec_id") % 50 == 0)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings nearest to every fiftieth one."""
    rows = read_table(spark, folder, "embeddings")
    return nearest_neighbours(rows, rows.filter("vec_id % 50 = 0"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates each document belongs to, and the one it keeps."""
    return group_near_copies(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and positions of the standard forms, and
    all positions, with those that the trained tagger adds."""
    docs = read_table(spark, folder, "documents")
    tagger = train_tagger(docs)
    found = docs.select("doc_id", find_personal_data(F.col("text"), tagger, spark).alias("found"))
    standard, every = F.col("found.standard"), F.concat("found.standard", "found.added")

    def number(kind: str) -> Column:
        return F.size(F.filter(standard, lambda s: s["kind"] == kind)).cast("long").alias(
            f"n_{kind}")

    def listed(spans: Column) -> Column:
        by_kind = F.array_sort(F.transform(spans, lambda s: F.struct(
            F.array_position(F.lit(list(KINDS)), s["kind"]).alias("order"), s["start"], s["end"],
            s["kind"])))
        return F.array_join(F.transform(by_kind, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(number, KINDS),
                        F.sha2(listed(standard), 256).alias("base_sha256"),
                        listed(every).alias("spans"))
