"""Near-duplicate documents by tensored MinHash banding and full verification.

Each document's set of word shingles is min-hashed into two collections of a
few half keys each. Every pair of a left and a right half key is the key of
one hash table, so 2 x 12 half keys serve 144 tables, and two documents with a
Jaccard similarity of 0.8 meet in at least one of them with a probability
above 0.9996. Half keys that no other document has are dropped before pairs
are formed.

Documents that meet are compared on their full sets. A bucket never lists all
its pairs: its members are first compared with one central member, then with
another one, and what has grown together by then needs no more comparing. For
members of a bucket that are still apart, an exact prefix join finds the links
that remain: similar sets must share one of their rarest shingles, at places
that leave room for enough others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrank.llm.components import connected_components
from logrank.llm.parts import in_parts
from logrank.operators.joins import join_small
from logrank.session import state_root

SHINGLE_WORDS = 4
SIMILARITY_PERCENT = 80

HALF_KEYS = 12  # in each collection
KEY_HASHES = 3  # min-hashes in a half key
MIX = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.random.default_rng(7).integers(
    0, 1 << 63, 2 * HALF_KEYS * KEY_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
HASHED_AT_ONCE = 4096  # shingles

# Rows of component tables and lists of pairs broadcast at most; more are joined by a shuffle.
MAX_BROADCAST_ROWS = 500_000


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles, A-Z folded to lower case.

    ASCII white space separates words. A text with fewer words is one shingle;
    one without words has none.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, parts)), "<u8")
    length = min(words, len(hashes))
    if not length:
        return np.empty(0, np.uint64)
    total = np.full(len(hashes) - length + 1, length, np.uint64)
    for k in range(length):
        total = _mixed(total + hashes[k:len(hashes) - length + 1 + k])
    return np.unique(total)


def half_keys(hashes: np.ndarray) -> np.ndarray:
    """The half keys of a set: ``HALF_KEYS`` for the left side, then as many for the right."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), HASHED_AT_ONCE):
        part = hashes[at:at + HASHED_AT_ONCE, None] * FACTORS
        np.minimum(least, part.min(axis=0), out=least)
    keys = np.arange(2 * HALF_KEYS, dtype=np.uint64)
    for column in least.reshape(2 * HALF_KEYS, KEY_HASHES).T:
        keys = _mixed(keys + column)
    return keys


def _signatures(words: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            rows = []
            for doc_id, text in zip(batch["id"], batch["text"]):
                found = shingles(text, words)
                keys = half_keys(found).view(np.int64) if len(found) else np.empty(0, np.int64)
                rows.append((doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()), keys))
            yield pd.DataFrame(rows, columns=["id", "n", "mark", "keys"])
    return sign


def _sets(words: int):
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in in_parts(batches):
            yield pd.DataFrame({"node": part["node"], "items": [
                shingles(text, words).view(np.int64) for text in part["text"]]})
    return gather


def _shared_keys(nodes: DataFrame) -> DataFrame:
    """For each node, those of its left and right half keys that other nodes have too."""
    each = nodes.select("node", F.posexplode("keys").alias("at", "key"))
    common = each.groupBy("key").count().filter("count > 1").select("key")
    left = F.col("at") < HALF_KEYS
    return each.join(common, "key").groupBy("node").agg(
        F.collect_list(F.when(left, F.col("key"))).alias("left_keys"),
        F.collect_list(F.when(~left, F.col("key"))).alias("right_keys"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("items").alias("a_items"))
    right = sets.select(F.col("node").alias("b"), F.col("items").alias("b_items"))
    common = F.size(F.array_intersect("a_items", "b_items"))
    union = F.size("a_items") + F.size("b_items") - common
    return (join_small(left, pairs, "a", "inner", MAX_BROADCAST_ROWS).join(right, "b")
            .filter(100 * common >= percent * union).select("a_group", "b_group"))


def _rare_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Every pair of ``members`` (``node``, ``component``, ``items``) of different
    components that can be similar enough, judged by their rarest items.

    In sets ordered by rarity, the first common item of a similar pair comes
    early: what follows it in either set must suffice for the overlap. Items
    that one member alone has come first, so a member with many is out.
    """
    each = members.select("node", F.explode("items").alias("item"))
    common = each.groupBy("item").count().filter("count > 1")
    ranked = each.join(common, "item").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("count", "item"))).alias("ranked"))
    sizes = members.select("node", "component", F.size("items").alias("n"))
    own = F.col("n") - F.size("ranked")  # items that no other member has
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100).cast("int") + 1
    early = (ranked.join(sizes, "node")
             .select("node", "component", "n", own.alias("own"),
                     F.posexplode(F.slice("ranked", F.lit(1), F.greatest(prefix - own, F.lit(0))))
                     .alias("at", "found"))
             .select("node", "component", "n", F.col("found.item").alias("item"),
                     (F.col("n") - F.col("own") - F.col("at")).alias("rest")).checkpoint())
    # Members of an item's largest component are compared with the others only.
    largest = (early.groupBy("item", "component").count().groupBy("item")
               .agg(F.max(F.struct("count", "component"))["component"].alias("main"),
                    F.count("*").alias("components")).filter("components > 1"))
    others = early.join(largest, "item").filter("component != main").select(
        "item", F.col("node").alias("a"), F.col("component").alias("a_group"),
        F.col("n").alias("a_n"), F.col("rest").alias("a_rest"))
    total = F.col("a_n") + F.col("n")
    enough = (100 + percent) * F.least("a_rest", "rest") >= percent * total
    return (others.join(early, "item").filter((F.col("a_group") != F.col("component")) & enough)
            .select("a", F.col("node").alias("b"), "a_group", F.col("component").alias("b_group"))
            .distinct())


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``node``, ``component`` and more) after joining what ``links`` connect."""
    found = connected_components(links.select(F.col("a_group").alias("a"),
                                              F.col("b_group").alias("b")))
    merged = join_small(groups, found.select(F.col("node").alias("component"),
                                             F.col("component").alias("into")),
                        "component", "left", MAX_BROADCAST_ROWS)
    return merged.withColumn("component", F.coalesce("into", "component")).drop("into").checkpoint()


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = SHINGLE_WORDS,
                      percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The group of near duplicates each document belongs to.

    Documents are linked when their shingle sets have at least ``percent`` of
    their union in common; groups are what such links connect. Returns one row
    per input row: the id, ``n_shingles``, ``component_id`` (smallest id of the
    group) and ``kept`` (true for that one). Texts without words and null texts
    have no shingles and are linked with nothing. Ids must be integers and not
    null; rows that share an id and text share their group. Other columns are
    not read.
    """
    state_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = texts.mapInPandas(_signatures(shingle_words),
                               "id long, n int, mark binary, keys array<long>").checkpoint()

    # Documents with the same set are one node, named by the smallest id.
    nodes = signed.filter("n > 0").groupBy("mark").agg(
        F.min("id").alias("node"), F.first("n").alias("n"), F.first("keys").alias("keys"))
    nodes = nodes.checkpoint()
    tables = F.flatten(F.transform("left_keys", lambda x: F.transform(
        "right_keys", lambda y: F.xxhash64(x, y))))
    met = _shared_keys(nodes).select("node", F.explode(tables).alias("bucket"))
    sizes = met.groupBy("bucket").count().filter("count > 1")
    met = met.join(sizes, "bucket").checkpoint()

    # The more often a document meets others, the more central it is among its copies.
    central = met.groupBy("node").agg(F.sum("count").alias("weight")).join(
        nodes.select("node", "n"), "node").checkpoint()
    sets = (texts.join(central.select(F.col("node").alias("id")), "id")
            .select(F.col("id").alias("node"), "text").dropDuplicates(["node"])
            .mapInPandas(_sets(shingle_words), "node long, items array<long>").checkpoint())
    groups = central.withColumn("component", F.col("node"))

    def members_of(groups: DataFrame) -> DataFrame:
        return join_small(met.select("bucket", "node"), groups, "node", "inner", MAX_BROADCAST_ROWS)

    for rank in (F.col("weight"), F.xxhash64("node")):
        members = members_of(groups)
        hubs = members.groupBy("bucket").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.max(F.struct(rank.alias("rank"), "node", "component", "n")).alias("hub"))
        hubs = hubs.filter("low != high").select(
            "bucket", F.col("hub.node").alias("b"), F.col("hub.component").alias("b_group"),
            F.col("hub.n").alias("b_n"))
        near = 100 * F.least("n", "b_n") >= percent * F.greatest("n", "b_n")
        pairs = (members.join(hubs, "bucket").filter(near & (F.col("component") != F.col("b_group")))
                 .select(F.col("node").alias("a"), "b", F.col("component").alias("a_group"),
                         "b_group").distinct().checkpoint())
        groups = _merged(groups, _similar(pairs, sets, percent))

    members = members_of(groups)
    mixed = members.groupBy("bucket").agg(F.min("component").alias("low"),
                                          F.max("component").alias("high")).filter("low != high")
    apart = members.join(mixed, "bucket", "left_semi").select("node", "component").distinct()
    apart = join_small(sets, apart.checkpoint(), "node", "inner", MAX_BROADCAST_ROWS)
    pairs = _rare_pairs(apart, percent).checkpoint()
    groups = _merged(groups, _similar(pairs, sets, percent))

    by_set = nodes.join(groups.select("node", "component"), "node", "left").select(
        "mark", F.coalesce("component", "node").alias("component"))
    found = signed.join(by_set, "mark", "left").withColumn(
        "component_id", F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")))
    return found.select(F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"),
                        "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
