"""Exact duplicate documents, found by sorting their normalised text.

The normalised texts are range-partitioned by sampled splitters and sorted
within each partition by Spark's external sort, so equal texts lie next to
each other and neighbouring rows are compared in full. A text that occurs very
often, or is long and occurs often, is split into runs by document id, so that
no task holds a whole hot group; the runs of one text are then reunited by its SHA-256 digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logrank.operators.joins import join_small
from logrank.session import state_root

OTHER_SPACES = ("\t", "\n", "\x0b", "\x0c", "\r")

# Copies of one text that are sorted as one run, by number and by total size. There are
# at most (rows / RUN_ROWS) + (bytes of all texts / RUN_BYTES) texts that need more runs.
RUN_ROWS = 5_000
RUN_BYTES = 64 << 20

START_CHARS = 32

# Hot texts broadcast at most; beyond this the joins on them shuffle.
MAX_BROADCAST_ROWS = 200_000


def normalised_text(text: Column) -> Column:
    """``text`` with each run of ASCII white space made one space; null is empty."""
    spaced = F.coalesce(text, F.lit(""))
    for char in OTHER_SPACES:
        spaced = F.replace(spaced, F.lit(char), F.lit(" "))
    # The expression is only run on texts that need it.
    return (F.when(F.contains(spaced, F.lit("  ")), F.regexp_replace(spaced, "  +", " "))
            .otherwise(spaced))


def group_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       run_rows: int = RUN_ROWS, run_bytes: int = RUN_BYTES) -> DataFrame:
    """The group of equal texts each document belongs to.

    Returns one row per input row: the id, ``keep_id`` (smallest id of the
    group), ``group_size``, ``kept`` and ``text_sha256`` (of the normalised
    text). A null text equals an empty one. Null ids sort first, so a null id
    would be the one kept. Of rows repeated with the same id, all count
    towards the size and all are ``kept``. Other columns are not read.
    """
    state_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), normalised_text(F.col(text_col)).alias("norm"))
    runs = F.ceil(F.greatest(F.col("n") / run_rows, F.col("bytes") / run_bytes))
    hot = (texts.groupBy(F.xxhash64("norm").alias("mark"))
           .agg(F.count("*").alias("n"), F.sum(F.octet_length("norm")).alias("bytes"))
           .select("mark", F.least("n", runs).alias("runs")).filter("runs > 1")
           .checkpoint())
    spread = join_small(texts.withColumn("mark", F.xxhash64("norm")), hot, "mark", "left",
                        MAX_BROADCAST_ROWS)
    # The splitters are sampled from the texts' beginnings and hashes, which are short.
    spread = spread.select(
        "id", "norm", "mark", F.left("norm", F.lit(START_CHARS)).alias("start"), F.col("runs").isNotNull().alias("split"),
        F.coalesce(F.pmod(F.xxhash64("id"), F.col("runs")), F.lit(0)).alias("run"))
    neighbours = Window.partitionBy("start", "mark", "run", "norm").orderBy(F.col("id").asc_nulls_first())
    whole_run = neighbours.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = (spread.repartitionByRange("start", "mark", "run")
            .select("id", "split",
                    F.first("id").over(whole_run).alias("run_keep"),
                    F.count(F.lit(1)).over(whole_run).alias("run_size"),
                    (F.row_number().over(neighbours) == 1).alias("head"),
                    F.sha2(F.col("norm"), 256).alias("text_sha256"))
            .checkpoint())
    reunited = (runs.filter("split AND head").groupBy("text_sha256")
                .agg(F.min(F.struct(F.col("run_keep").isNotNull(), "run_keep"))["run_keep"]
                     .alias("hot_keep"),
                     F.sum("run_size").alias("hot_size"))
                .checkpoint())
    copies = join_small(runs, reunited, "text_sha256", "left", MAX_BROADCAST_ROWS)
    keep = F.when(F.col("split"), F.col("hot_keep")).otherwise(F.col("run_keep"))
    return copies.select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.when(F.col("split"), F.col("hot_size")).otherwise(F.col("run_size")).alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        "text_sha256")
