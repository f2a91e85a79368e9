"""Toxicity scores that do not depend on which group a text mentions.

A logistic model over the distinct words of a text and the beginnings they share
with their inflected forms. Each training text that
mentions an identity term is paired with copies in which the term is swapped
for others of its kind. The loss adds the squared change of the score between
them, so a term cannot carry weight just because toxic texts mention it more.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from logrank.llm.parts import in_parts
from logrank.llm.sampling import sample_per_class

# Terms that can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("old", "young", "disabled", "deaf", "blind"),
)

GROUPS = {term: group for group in IDENTITY_TERMS for term in group}

TEXTS_PER_CLASS = 3_000  # training texts of each label, about
MIN_TEXTS = 3  # training texts a word must occur in
WORDS = 20_000  # words with weights, the most telling first
STEM_LETTERS = (4, 5)
STEPS, RATE, SHRINK, SWAP = 400, 0.05, 1e-3, 1.0
FOLDS = 3  # parts of the training texts, each scored by a model of the others
FALSE_ALARMS = 0.03  # share of the other training texts that may be called toxic

WORD = re.compile(r"[^\W\d_]+")


def features(text: str | None) -> set[str]:
    """The distinct words, and the beginnings of longer ones, marked by a hyphen.

    Identity terms have no beginnings, which would bring their weight back in.
    """
    words = set(WORD.findall((text or "").lower()))
    plain = words - GROUPS.keys()
    return words.union(*({w[:n] + "-" for w in plain if len(w) > n} for n in STEM_LETTERS))


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def total(self, text: str | None) -> float:
        """The text's score before it is brought between 0 and 1."""
        return self.bias + sum(self.weights[w] for w in features(text) & self.weights.keys())

    def score(self, text: str | None) -> float:
        """How likely the text is toxic; 0.5 and more means that it is."""
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.total(text)))))


def fit_toxicity(texts: list[str], toxic: np.ndarray, swap: float = SWAP) -> ToxicityModel:
    """Fits the model to texts labelled 1 (toxic) or 0; ``swap`` weighs the swapped copies."""
    sets = [features(text) for text in texts]
    seen = Counter(w for words in sets for w in words)
    bad = Counter(w for words, label in zip(sets, toxic) if label for w in words)
    n_bad, n_good = max(1, int(toxic.sum())), max(1, int((1 - toxic).sum()))

    def telling(word: str) -> float:
        return abs(bad[word] / n_bad - (seen[word] - bad[word]) / n_good)

    known = sorted((w for w, n in seen.items() if n >= MIN_TEXTS), key=lambda w: (-telling(w), w))
    place = {w: k for k, w in enumerate([*GROUPS, *(w for w in known[:WORDS] if w not in GROUPS)])}
    row = np.array([k for k, words in enumerate(sets) for w in words if w in place], np.int64)
    col = np.array([place[w] for words in sets for w in words if w in place], np.int64)
    # Swapping a term for another changes the score by the difference of their weights.
    swaps = Counter((place[w], place[other]) for words in sets for w in sorted(words & GROUPS.keys())
                    for other in GROUPS[w] if other != w)
    out, into = (np.array([pair[k] for pair in swaps], np.int64) for k in (0, 1))
    often = np.array(list(swaps.values()), float) / max(1, len(texts))

    weight, bias = np.zeros(len(place)), 0.0
    mean, square = np.zeros(len(place) + 1), np.zeros(len(place) + 1)
    for step in range(1, STEPS + 1):
        score = 1 / (1 + np.exp(-np.clip(bias + np.bincount(row, weight[col], len(texts)), -50, 50)))
        error = (score - toxic) / max(1, len(texts))
        change = 2 * swap * often * (weight[out] - weight[into])
        slope = (np.bincount(col, error[row], len(place)) + 2 * SHRINK * weight
                 + np.bincount(out, change, len(place)) - np.bincount(into, change, len(place)))
        slope = np.append(slope, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        move = RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        weight, bias = weight - move[:-1], bias - move[-1]
    return ToxicityModel({w: float(weight[k]) for w, k in place.items() if abs(weight[k]) > 1e-3},
                         float(bias))


def tune_toxicity(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """A model whose score of 0.5 parts the labels best on texts it was not fitted to.

    Every text is scored by a model of the other parts. The bias is set where most
    toxic texts are caught with few false alarms.
    """
    model, bad, part = fit_toxicity(texts, toxic), toxic == 1, np.arange(len(texts)) % FOLDS
    if bad.sum() < FOLDS or (~bad).sum() < FOLDS:
        return model
    sums = np.empty(len(texts))
    for k in range(FOLDS):
        others = fit_toxicity([t for t, p in zip(texts, part) if p != k], toxic[part != k])
        sums[part == k] = [others.total(t) for t, p in zip(texts, part) if p == k]
    order = np.argsort(-sums, kind="stable")
    caught = np.cumsum(bad[order]) / bad.sum()
    alarms = np.cumsum(~bad[order]) / (~bad).sum()
    cut = int(np.argmax(np.where(alarms <= FALSE_ALARMS, caught - alarms, -1)))
    after = order[min(cut + 1, len(order) - 1)]
    return ToxicityModel(model.weights, model.bias - float(sums[order[cut]] + sums[after]) / 2)


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic",
                   texts_per_class: int = TEXTS_PER_CLASS) -> ToxicityModel:
    """Fits the model on about ``texts_per_class`` toxic and as many other texts.

    Only these reach the driver. Rows without a label are skipped; without any
    labelled text every score is 0.5.
    """
    marked = labels.select(F.col(id_col).alias("id"),
                           F.col(label_col).cast("int").alias("toxic")).filter("toxic IN (0, 1)")
    picked = F.broadcast(sample_per_class(marked, "toxic", "id", texts_per_class))
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .join(picked, "id").toPandas().sort_values(["id", "text"]))
    return tune_toxicity(list(sample["text"]), sample["toxic"].to_numpy(float))


def toxicity_score(text: Column, model: ToxicityModel, session) -> Column:
    """Probability that each text is toxic; a null text scores as an empty one."""
    shared = session.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in in_parts(batches):
            yield texts.map(shared.value.score).astype(float)

    return score(F.coalesce(text, F.lit("")))
