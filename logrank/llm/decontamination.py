"""Benchmark passages that occur word for word in documents.

A set-similarity join with prefix filtering, for full containment: a document
can hold a window of benchmark words only if it holds the window's rarest
word. Only those words are joined. Each hit is then bounded by its position
(the whole window must fit into the document) and compared word by word. Where
the join has to shuffle, it moves places of words only, and the texts are
fetched for the windows that may lie there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrank.operators.joins import row_count_at_most
from logrank.session import state_root

# Letters A-Z are folded to lower case, and every ASCII character that is
# neither letter nor digit separates words.
UPPER = "".join(map(chr, range(0x41, 0x5B)))
SEPARATORS = "".join(chr(c) for c in range(0x80) if not chr(c).isalnum())

WINDOW_WORDS = 10

# Benchmark windows that are broadcast at most; more are joined by a shuffle.
MAX_BROADCAST_WINDOWS = 300_000


def words_of(text: Column) -> Column:
    """The words of ``text``; null has none.

    One character map folds letters and separators at once, which leaves a
    split at single spaces.
    """
    spaced = F.translate(F.coalesce(text, F.lit("")), UPPER + SEPARATORS,
                         UPPER.lower() + " " * len(SEPARATORS))
    return F.array_remove(F.split(spaced, " "), "")


def benchmark_windows(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text",
                      window_words: int = WINDOW_WORDS) -> DataFrame:
    """Every distinct window of ``window_words`` consecutive words of the items.

    Columns ``window`` (words) and ``items`` (ids of the items that hold it).
    An item with fewer words, but not none, is one window.
    """
    words = benchmark.select(F.col(item_col).alias("item"),
                             words_of(F.col(text_col)).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    return (words.select("item", "words", F.explode(starts).alias("start"))
            .groupBy(F.slice("words", F.col("start"), F.lit(window_words)).alias("window"))
            .agg(F.collect_set("item").alias("items")))


def _covered(spans: Column) -> Column:
    """Number of positions inside any of the sorted (start, end) ``spans``."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    return F.aggregate(
        spans, zero,
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["end"]).alias("end"),
            (acc["total"] + F.greatest(s["end"] - F.greatest(acc["end"], s["start"]), F.lit(0)))
            .alias("total")),
        lambda acc: acc["total"]).cast("long")


def _occurrences_in_place(texts: DataFrame, anchors: DataFrame, window_words: int) -> DataFrame:
    """Where windows occur in the texts (``row``, ``id``, ``words``), found by tasks that
    hold all ``anchors``.

    Columns ``row``, ``id``, ``n`` (words of the text), ``hit``, ``span`` and ``items``. Each
    text also has a row without a hit.
    """
    reach = window_words - 1
    first = F.greatest(F.col("pos") - reach, F.lit(0))
    places = (texts.select("row", "id", "words", F.posexplode_outer("words").alias("pos", "word"))
              .select("row", "id", "pos", "word", F.size("words").alias("n"),
                      F.slice("words", first + 1, F.lit(2 * reach + 1)).alias("around")))
    start = F.col("pos") - F.col("offset")
    end = start + F.size("window")
    same = F.slice("around", start - first + 1, F.size("window")) == F.col("window")
    hit = F.when((start >= 0) & (end <= F.col("n")), same)
    # The first position of every document passes, so that each gets its row.
    return (places.join(F.broadcast(anchors), "word", "left")
            .select("row", "id", "n", "pos", F.coalesce(hit, F.lit(False)).alias("hit"),
                    F.struct(start.alias("start"), end.alias("end")).alias("span"), "items")
            .filter("hit OR pos = 0 OR pos IS NULL"))


def _occurrences_by_shuffle(texts: DataFrame, anchors: DataFrame, window_words: int) -> DataFrame:
    """The same for any number of ``anchors``.

    Words are shuffled with their place and hashes of the words next to them, which
    rule out nearly all places but the right ones.
    """
    texts = texts.checkpoint()  # fixes the row numbers

    def beside(words: str, at: str, step: int) -> Column:
        return F.xxhash64(F.get(words, F.col(at) + step))

    places = (texts.select("row", "words", F.posexplode("words").alias("pos", "word"))
              .select("row", F.size("words").alias("n"), "pos", "word",
                      beside("words", "pos", -1).alias("before"),
                      beside("words", "pos", 1).alias("after")))
    last = F.size("window") - 1
    start = F.col("pos") - F.col("offset")
    fits = ((start >= 0) & (start + last < F.col("n"))
            & ((F.col("offset") == 0) | (beside("window", "offset", -1) == F.col("before")))
            & ((F.col("offset") == last) | (beside("window", "offset", 1) == F.col("after"))))
    maybe = (places.join(anchors, "word").filter(fits)
             .select("row", "n", start.alias("start"), "window", "items"))
    hits = (maybe.join(texts.select("row", "id", "words"), "row")
            .filter(F.slice("words", F.col("start") + 1, F.size("window")) == F.col("window"))
            .select("row", "id", "n", F.lit(True).alias("hit"),
                    F.struct("start", (F.col("start") + F.size("window")).alias("end")).alias("span"),
                    "items"))
    return texts.select("row", "id", F.size("words").alias("n"), F.lit(False).alias("hit")).unionByName(
        hits, allowMissingColumns=True)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                            text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text",
                            window_words: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document is benchmark text, and of which items.

    Returns one row per input row: the id, ``n_words``, ``n_hit`` (words inside
    an occurrence of a benchmark window), ``items`` (sorted ids, as strings, of
    the items found) and ``contaminated``. Null and empty texts have no words
    and no hits; so do all documents when the benchmark is empty. Items with a
    null id hit words but are not listed. Other columns are not read.
    """
    state_root(docs.sparkSession)
    windows = benchmark_windows(benchmark, item_col, item_text_col, window_words).checkpoint()
    small = row_count_at_most(windows, MAX_BROADCAST_WINDOWS)
    hint = F.broadcast if small else (lambda side: side)
    # The row number keeps rows apart that share an id.
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        words_of(F.col(text_col)).alias("words"))

    in_windows = windows.select(F.explode("window").alias("word")).distinct()
    counts = (texts.select(F.explode_outer("words").alias("word"))
              .join(hint(in_windows), "word", "left_semi")
              .groupBy("word").count())
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "offset", "word"))
    anchors = (windows.select("window", "items", F.posexplode("window").alias("offset", "word"))
               .join(counts, "word", "left")
               .groupBy("window").agg(rarest.alias("rare"), F.first("items").alias("items"))
               .select(F.col("rare.word").alias("word"), F.col("rare.offset").alias("offset"),
                       "window", "items")
               .checkpoint())

    find = _occurrences_in_place if small else _occurrences_by_shuffle
    rows = find(texts, anchors, window_words)
    found = rows.groupBy("row", "id").agg(
        F.first("n").cast("long").alias("n_words"),
        _covered(F.sort_array(F.collect_set(F.when(F.col("hit"), F.col("span"))))).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(
            F.when(F.col("hit"), F.col("items")))).cast("array<string>"))).alias("items"))
    return found.select(F.col("id").alias(id_col), "n_words", "n_hit", "items",
                        (F.col("n_hit") > 0).alias("contaminated"))
