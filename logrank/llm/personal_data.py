"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find the standard forms. A character tagger, trained on the spans
they label and on rewritten forms of them, adds what they miss. It reads
overlapping windows over the whole text. Where they overlap their scores are
averaged, and one decoding runs over each stretch of windows that touch, so a
span is never cut at a window's edge.

Every kind has a digit or an @ sign. A window without either can hold no part
of a span and is tagged as plain text without running the network.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from logrank.llm.char_tagger import PAD, CharTagger
from logrank.llm.parts import in_parts
from logrank.session import state_root

KINDS = ("email", "ip", "card", "phone")
WINDOW, MIDDLE = 96, 48  # characters read, and those of them that are tagged
EDGE = (WINDOW - MIDDLE) // 2
DECODED_WINDOWS = 2048  # windows decoded at once

REWRITTEN = 0.4  # share of the training spans that take another form

SAMPLED_DOCS = 20_000  # documents searched for training examples, about
TRAINING_WINDOWS = 4_000

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ANCHOR = re.compile(r"[0-9@]")

Span = tuple[int, int, str]  # start, end (exclusive), kind


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """True when the check digit at the end is right."""
    doubled = (int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def small_parts(address: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
               for p in address.split("."))


def _emails(text: str) -> Iterator[Span]:
    """From each @ outwards, which takes linear time on any text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            done = domain.end()
            yield start, done, "email"
        at = text.find("@", max(done, at + 1))


def standard_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind's standard form, by kind, then start.

    IP parts are at most 255; cards have 13 to 19 digits and a right check
    digit; phone numbers have 9 to 15 digits. What fails is dropped.
    """
    if not ANCHOR.search(text):
        return []
    spans = list(_emails(text))
    spans += [(*m.span(), "ip") for m in IP.finditer(text) if small_parts(m[0])]
    for m in CARD.finditer(text):
        digits = digits_of(m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append((*m.span(), "card"))
    spans += [(*m.span(), "phone") for m in PHONE.finditer(text)
              if 9 <= len(digits_of(m[0])) <= 15]
    return spans


def plausible(text: str, start: int, end: int, kind: str) -> bool:
    """Whether a tagged span can be what its tag says, whatever its form."""
    span, digits = text[start:end], digits_of(text[start:end])
    if text[start - 1:start].isalnum() or text[end:end + 1].isalnum():
        return False  # part of a longer token
    if kind == "email":
        return bool(re.fullmatch(r"[^\s@]+ ?@ ?[^\s@]+\.[^\s@]+", span))
    if any(c.isalpha() for c in span):
        return False
    if kind == "ip":
        address = span.replace(" ", "")
        return bool(IP.fullmatch(address)) and small_parts(address)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15 and len(digits) < len(span)  # grouped like a phone number


def char_codes(text: str) -> np.ndarray:
    """ASCII characters as they are, other letters as 128, the rest as 129."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if text.isascii():
        return codes.astype(np.uint8)
    other = np.where((codes >= 0xC0) & (codes < 0x2000), 128, 129)
    return np.where(codes < 128, codes, other).astype(np.uint8)


def windows_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The windows of ``text`` that hold a digit or @, a row each, and their numbers."""
    codes = char_codes(text)
    count = -(-len(codes) // MIDDLE)
    padded = np.full(count * MIDDLE + 2 * EDGE, PAD, np.uint8)
    padded[EDGE:EDGE + len(codes)] = codes
    anchors = np.flatnonzero(((padded >= 48) & (padded <= 57)) | (padded == 64))
    # An anchor lies in the windows whose starts are up to WINDOW before it.
    near = np.concatenate([anchors // MIDDLE - k for k in range(WINDOW // MIDDLE)])
    numbers = np.unique(near[(near >= 0) & (near < count)])
    return padded[numbers[:, None] * MIDDLE + np.arange(WINDOW)], numbers


def stretches(numbers: np.ndarray) -> list[tuple[int, int]]:
    """First and last-but-one place of each run of consecutive window numbers."""
    cuts = np.flatnonzero(np.diff(numbers) > 1) + 1
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(numbers)])) if len(numbers) else []


def joined_tags(scores: np.ndarray, runs: list[tuple[int, int]], tagger: CharTagger) -> list[np.ndarray]:
    """The tags of every run of windows (a place in ``scores`` each), decoded as one sequence.

    Runs of similar length are decoded together, the shorter ones padded at the end.
    """
    sizes = np.array([1 << (end - start - 1).bit_length() for start, end in runs], np.int64)
    found: list[np.ndarray] = [np.empty(0)] * len(runs)
    for size in np.unique(sizes):
        places = np.flatnonzero(sizes == size)
        at_once = max(1, DECODED_WINDOWS // int(size))
        for at in range(0, len(places), at_once):
            part = places[at:at + at_once]
            total = np.zeros((size * MIDDLE + 2 * EDGE, len(part), tagger.tags), np.float32)
            seen = np.zeros(total.shape[:2], np.float32)
            for k, place in enumerate(part):
                for window, row in enumerate(range(*runs[place])):
                    total[window * MIDDLE:window * MIDDLE + WINDOW, k] += scores[row]
                    seen[window * MIDDLE:window * MIDDLE + WINDOW, k] += 1
            tags = tagger.best_tags(total / np.maximum(seen, 1)[:, :, None])
            for k, place in enumerate(part):
                found[place] = tags[k, :int(seen[:, k].astype(bool).sum())]
    return found


def tagged_spans(texts: list[str], tagger: CharTagger) -> list[list[Span]]:
    """Spans the tagger finds in each text."""
    parts = [windows_of(text) for text in texts]
    rows = np.concatenate([windows for windows, _ in parts]) if parts else np.empty((0, WINDOW))
    if not len(rows):
        return [[] for _ in texts]
    scores = np.concatenate([tagger.scores(rows[at:at + DECODED_WINDOWS].T).transpose(1, 0, 2)
                             for at in range(0, len(rows), DECODED_WINDOWS)])
    runs, owners, at = [], [], 0
    for k, (_, numbers) in enumerate(parts):
        for start, end in stretches(numbers):
            runs.append((at + start, at + end))
            owners.append((k, int(numbers[start]) * MIDDLE - EDGE))
        at += len(numbers)
    found: list[list[Span]] = [[] for _ in texts]
    for (k, begin), tags in zip(owners, joined_tags(scores, runs, tagger)):
        text = texts[k]
        edges = np.flatnonzero(np.diff(tags, prepend=0, append=0)).tolist()
        for start, end in zip(edges, edges[1:]):
            low, high = max(0, begin + start), min(begin + end, len(text))
            if tags[start] and low < high:
                inner = text[low:high].strip(" \n\t,;:.")
                low += text[low:high].find(inner) if inner else 0
                found[k].append((low, low + len(inner), KINDS[tags[start] - 1]))
    return found


def all_spans(texts: list[str], tagger: CharTagger | None) -> list[tuple[list[Span], list[Span]]]:
    """Per text, the standard spans and those that the tagger adds beside them."""
    standard = [standard_spans(text) for text in texts]
    tagged = tagged_spans(texts, tagger) if tagger else [[] for _ in texts]
    result = []
    for text, known, more in zip(texts, standard, tagged):
        added = [(start, end, kind) for start, end, kind in more
                 if end > start and plausible(text, start, end, kind)
                 and not any(start < e and s < end for s, e, _ in known)]
        result.append((known, added))
    return result


def rewritten(span: str, kind: str) -> str:
    """The same datum in a form that the patterns do not know."""
    if kind == "phone":  # without its country code
        return re.sub(r"^\+[0-9]{1,3}[ .-]+", "", span)
    if kind == "card":  # grouped by dots
        digits = digits_of(span)
        return ".".join(digits[k:k + 4] for k in range(0, len(digits), 4))
    return span.replace("@", " @ ") if kind == "email" else span.replace(".", " . ")


def training_windows(snippets: list[str], seed: int = 1,
                     share: float = REWRITTEN) -> tuple[np.ndarray, np.ndarray]:
    """Windows and tags from short texts, labelled by the standard forms.

    A ``share`` of the spans is rewritten, to teach the tagger forms that the patterns
    do not know.
    """
    draw, windows, tags = np.random.default_rng(seed), [], []
    for text in snippets:
        parts, marks, at = [], [], 0
        for start, end, kind in sorted(standard_spans(text)):
            if start < at:  # inside a span of another kind
                continue
            span = text[start:end]
            if draw.random() < share:
                span = rewritten(span, kind)
            parts += [text[at:start], span]
            marks += [np.zeros(start - at, np.int8), np.full(len(span), KINDS.index(kind) + 1, np.int8)]
            at = end
        labels = np.concatenate([*marks, np.zeros(len(text) - at, np.int8)])
        text = "".join([*parts, text[at:]])
        rows, numbers = windows_of(text)
        padded = np.zeros(-(-len(text) // MIDDLE) * MIDDLE + 2 * EDGE, np.int8)
        padded[EDGE:EDGE + len(text)] = labels
        windows.append(rows)
        tags.append(padded[numbers[:, None] * MIDDLE + np.arange(WINDOW)])
    if not windows:
        return np.empty((0, WINDOW), np.uint8), np.empty((0, WINDOW), np.int8)
    return np.concatenate(windows), np.concatenate(tags)


def train_tagger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 sampled_docs: int = SAMPLED_DOCS,
                 max_windows: int = TRAINING_WINDOWS) -> CharTagger | None:
    """Trains the tagger on at most ``max_windows`` windows from about ``sampled_docs``
    documents. None when they hold no digit or @ sign."""
    state_root(docs.sparkSession)
    share = sampled_docs / max(1, docs.count())
    place = F.pmod(F.xxhash64(F.lit("tagger"), F.col(id_col)), F.lit(1_000_000)) / 1_000_000

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pieces = []
            for text in batch["text"]:
                done = 0
                for m in ANCHOR.finditer(text):
                    if m.start() >= done:
                        start = text.rfind(" ", 0, max(0, m.start() - EDGE)) + 1
                        done = max(start, m.start() - WINDOW) + 2 * WINDOW
                        pieces.append(text[done - 2 * WINDOW:done])
            yield pd.DataFrame({"piece": pieces, "marked": [bool(standard_spans(p)) for p in pieces]
                                }).astype({"piece": str, "marked": bool})

    pieces = (docs.filter((place < share) & F.col(text_col).rlike("[0-9@]"))
              .select(F.col(text_col).alias("text"))
              .mapInPandas(surroundings, "piece string, marked boolean").distinct().checkpoint())

    def some(marked: bool) -> list[str]:
        rows = pieces.filter(F.col("marked") == marked).orderBy(F.xxhash64("piece"), "piece")
        return [row.piece for row in rows.limit(max_windows // 4).collect()]

    # Most digits belong to no span, so both sorts of surroundings are taken alike.
    windows, tags = training_windows(some(True) * 2 + some(False))
    if not len(windows):
        return None
    tagger = CharTagger(len(KINDS) + 1)
    tagger.fit(windows[:max_windows], tags[:max_windows])
    return tagger


def find_personal_data(text: Column, tagger: CharTagger | None, session) -> Column:
    """Two lists of spans (``start``, ``end``, ``kind``) for each text: ``standard`` and
    ``added``. Positions count code points. A null text has none."""
    shared = session.sparkContext.broadcast(tagger)
    spans = "array<struct<start: int, end: int, kind: string>>"

    @pandas_udf(f"standard {spans}, added {spans}")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        def named(found: list[Span]) -> list[dict]:
            return [dict(zip(("start", "end", "kind"), span)) for span in found]

        for texts in in_parts(batches):
            yield pd.DataFrame([(named(known), named(more))
                                for known, more in all_spans(list(texts), shared.value)],
                               columns=["standard", "added"])

    return find(F.coalesce(text, F.lit("")))
