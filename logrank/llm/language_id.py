"""Language identification with Kneser-Ney character models.

Each language has an interpolated Kneser-Ney model of character trigrams. The
models share sorted arrays of n-gram hashes with one log-probability per
language, so one search scores a character in all of them. A text gets the
language with the lowest cross-entropy per character. It is rejected where
that is far above what labelled texts show that the models were not fitted to.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from logrank.llm.parts import in_parts
from logrank.llm.sampling import sample_per_class

UNKNOWN = "und"
DOCS_PER_LANGUAGE = 2_000  # training texts of each language, about
SCORED_CHARS = 1 << 19  # characters scored at once
MIN_LETTERS = 40  # shorter texts are never rejected: their cross-entropy varies too much
CALIBRATION_PARTS = 5  # one in so many training texts sets the limits instead of the models
# Accepted distance from a language's median cross-entropy, as a multiple of the one that
# 99.9% of the calibration texts keep to.
TOLERANCE = 2
DISCOUNT = 0.75
MIX = np.uint64(0x9E3779B97F4A7C15)
GAP = 32  # stands for everything that is no letter


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """The lower-case letter of every code point; ``GAP`` for what is no letter."""
    table = np.full(sys.maxunicode + 1, GAP, np.uint32)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def letters(text: str) -> np.ndarray:
    return letter_table()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]


def grams(chars: np.ndarray) -> np.ndarray:
    """The trigram that ends at each character, 21 bits per character.

    The characters before the text are gaps. Positions of a gap after another
    gap are not scored and come out as 0.
    """
    chars = np.concatenate([np.full(2, GAP, np.uint64), chars.astype(np.uint64)])
    first, second, third = chars[:-2], chars[1:-1], chars[2:]
    packed = (first << np.uint64(42)) | (second << np.uint64(21)) | third
    packed[(second == GAP) & (third == GAP)] = 0
    return packed


class HashTable:
    """Values by hashed key, in arrays sorted by hash; values have a row per key."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashed = keys * MIX  # odd factor: no two keys share a hash
        order = np.argsort(hashed)
        self.hashes, self.values = hashed[order], values[order].astype(np.float32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each key, and whether it is there."""
        hashed = keys * MIX
        at = np.minimum(np.searchsorted(self.hashes, hashed), len(self.hashes) - 1)
        return at, self.hashes[at] == hashed

    def get(self, keys: np.ndarray, default: np.ndarray) -> np.ndarray:
        at, found = self.find(keys)
        return np.where(found[:, None], self.values[at], default)


def _log_shares(keys: np.ndarray, counts: np.ndarray, context: np.ndarray,
                lower: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Interpolated probabilities of ``keys`` in one language: discounted counts within
    their ``context`` plus the freed mass times ``lower``. Also returns each context and
    its freed share."""
    contexts, at = np.unique(context, return_inverse=True)
    total = np.bincount(at, counts)
    kinds = np.bincount(at, counts > 0)
    free = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
    share = np.maximum(counts - DISCOUNT, 0) / np.maximum(total[at], 1)
    return share + free[at] * lower, contexts, free


@dataclass
class LanguageModel:
    languages: list[str]
    trigrams: HashTable  # log p(c | ab)
    pair_free: HashTable  # log share that context ab leaves to p(c | b)
    bigrams: HashTable  # log p(c | b)
    char_free: HashTable  # log share that context b leaves to p(c)
    chars: HashTable  # log p(c)
    unseen: float  # log probability of a character that no training text has
    limits: np.ndarray  # highest accepted cross-entropy per language

    def log_probability(self, keys: np.ndarray) -> np.ndarray:
        """Log-probability of each trigram's last character: a column per language."""
        at, found = self.trigrams.find(keys)
        scores = self.trigrams.values[at]
        if not found.all():
            low = np.uint64((1 << 21) - 1)
            rest = keys[~found]
            pair, last = rest & np.uint64((1 << 42) - 1), rest & low
            single = (self.char_free.get(pair >> np.uint64(21), np.float32(0))
                      + self.chars.get(last, np.float32(self.unseen)))
            scores[~found] = (self.pair_free.get(rest >> np.uint64(21), np.float32(0))
                              + self.bigrams.get(pair, single))
        return scores

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy of each text in each language, and its number of letters."""
        total = np.zeros((len(texts), len(self.languages)))
        scored, n_letters = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        batch, owner, held = [], [], 0
        for k, text in enumerate(texts):
            chars = letters(text)
            n_letters[k] = np.count_nonzero(chars != GAP)
            keys = grams(chars)
            keys = keys[keys != 0]
            for start in range(0, len(keys), SCORED_CHARS):
                batch.append(keys[start:start + SCORED_CHARS])
                owner.append(k)
                held += len(batch[-1])
                if held >= SCORED_CHARS:
                    self._add(batch, owner, total, scored)
                    batch, owner, held = [], [], 0
        if held:
            self._add(batch, owner, total, scored)
        return -total / np.maximum(scored, 1)[:, None], n_letters

    def _add(self, batch: list, owner: list, total: np.ndarray, scored: np.ndarray) -> None:
        sizes = np.array([len(keys) for keys in batch])
        scores = self.log_probability(np.concatenate(batch))
        sums = np.add.reduceat(scores, np.cumsum(sizes) - sizes, axis=0, dtype=np.float64)
        np.add.at(total, owner, sums)
        np.add.at(scored, owner, sizes)

    def predict(self, texts: list[str]) -> pd.DataFrame:
        """Language, confidence and rejection of each text."""
        entropy, n_letters = self.entropies(texts)
        best = entropy.argmin(axis=1)
        # Confidence grows with the text, up to a hundred characters.
        odds = np.exp((entropy.min(axis=1)[:, None] - entropy) * np.clip(n_letters, 1, 100)[:, None])
        none = n_letters == 0
        over = entropy.min(axis=1) > self.limits[best]
        return pd.DataFrame({
            "lang_pred": np.where(none, UNKNOWN, np.array(self.languages, object)[best]),
            "score": np.where(none, 0.0, 1 / odds.sum(axis=1)),
            "rejected": none | (over & (n_letters >= MIN_LETTERS))})


def fit_counts(languages: list[str], keys: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """The models from trigram counts: a row per key, a column per language."""
    low, pair_mask = np.uint64((1 << 21) - 1), np.uint64((1 << 42) - 1)
    # Continuation counts: in how many contexts a bigram or character was seen.
    pairs, in_pairs = np.unique(keys & pair_mask, return_inverse=True)
    chars, in_chars = np.unique(pairs & low, return_inverse=True)
    tri, two, one, free_two, free_one = [], [], [], [], []
    for column in counts.T:
        seen_pairs = np.bincount(in_pairs, column > 0, len(pairs))
        seen_chars = np.bincount(in_chars, seen_pairs > 0, len(chars))
        p1, _, _ = _log_shares(chars, seen_chars, np.zeros(len(chars)), 1 / (len(chars) + 1))
        p2, singles, free1 = _log_shares(pairs, seen_pairs, pairs >> np.uint64(21), p1[in_chars])
        p3, contexts, free2 = _log_shares(keys, column, keys >> np.uint64(21), p2[in_pairs])
        for into, value in ((tri, p3), (two, p2), (one, p1), (free_two, free2), (free_one, free1)):
            into.append(np.log(value))
    return LanguageModel(
        languages, HashTable(keys, np.stack(tri, 1)), HashTable(contexts, np.stack(free_two, 1)),
        HashTable(pairs, np.stack(two, 1)), HashTable(singles, np.stack(free_one, 1)),
        HashTable(chars, np.stack(one, 1)), -np.log(len(chars) + 1) - 5,
        np.full(len(languages), np.inf))


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         lang_col: str = "lang",
                         docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel | None:
    """Fits the models on about ``docs_per_language`` labelled texts of each language.

    Rows without text or language are skipped. Trigrams are counted on the
    executors; the driver gets one row per trigram and language of the sample,
    and one number per calibration text. Returns None when no labelled text
    has a letter.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           F.col(lang_col).alias("lang")).filter("text IS NOT NULL")
    sample = sample_per_class(labelled, "lang", "id", docs_per_language).select(
        "lang", "text", (F.pmod(F.xxhash64(F.lit("calibrate"), "id"), F.lit(CALIBRATION_PARTS)) == 0)
        .alias("spared")).checkpoint()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            for lang, texts in batch.groupby("lang")["text"]:
                keys, n = np.unique(np.concatenate([grams(letters(t)) for t in texts]),
                                    return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": keys.astype(np.int64), "n": n})

    def counts(texts: DataFrame) -> pd.DataFrame:
        return (texts.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
                .filter("gram != 0").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())

    counted = counts(sample.filter("NOT spared"))
    if counted.empty:  # a handful of texts, none of which can be spared
        counted = counts(sample)
    if counted.empty:
        return None
    table = counted.pivot_table(index="gram", columns="lang", values="n", fill_value=0)
    model = fit_counts(list(table.columns), table.index.to_numpy(np.uint64), table.to_numpy(float))

    def surprise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            entropy, n_letters = model.entropies(list(batch["text"]))
            yield pd.DataFrame({"lang": batch["lang"], "entropy": entropy.min(axis=1)})[
                n_letters >= MIN_LETTERS]

    usual = (sample.filter("spared").select("lang", "text")
             .mapInPandas(surprise, "lang string, entropy double").toPandas())
    model.limits = acceptance_limits(usual, model.languages)
    return model


def acceptance_limits(usual: pd.DataFrame, languages: list[str]) -> np.ndarray:
    """The highest accepted cross-entropy per language, from calibration texts (``lang``,
    ``entropy``). A language without any accepts every text."""
    if usual.empty:
        return np.full(len(languages), np.inf)
    by_lang = usual.groupby("lang")["entropy"]
    # Outliers are rare, so all languages together show how far they go.
    reach = (usual["entropy"] - by_lang.transform("median")).quantile(0.999)
    return by_lang.median().reindex(languages, fill_value=np.inf).to_numpy() + TOLERANCE * reach


def identify_language(text: Column, model: LanguageModel | None, session) -> Column:
    """Struct of ``lang_pred``, ``score`` (0 to 1) and ``rejected`` for each text.

    A null text or one without a letter is ``und``, has score 0 and is rejected.
    Without a model every text is ``und`` with score 0, and those with letters
    are not rejected: there is no language to compare them with.
    """
    if model is None:
        no_letters = ~F.coalesce(text, F.lit("")).rlike(r"\p{L}")
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                        no_letters.alias("rejected"))
    shared = session.sparkContext.broadcast(model)

    @pandas_udf("lang_pred string, score double, rejected boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in in_parts(batches):
            yield shared.value.predict(list(texts))

    return identify(F.coalesce(text, F.lit("")))
