"""SentencePiece BPE encoding and decoding of whole documents.

Encoding is linear in the text. An automaton finds every piece that ends at a
position. Exactly one of them is the last token of the prefix that ends there:
the one that is compatible with the last token of the prefix before it, which
means that merging the two pieces' characters gives the same two pieces back.
The table of last tokens is filled from left to right, and the ids are read
from it backwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, StringType
from sentencepiece import SentencePieceProcessor

from logrank.llm.parts import in_parts
from logrank.llm.word_cache import WordCache

SPACE = "▁"  # how the vocabulary writes a space

MAX_WORDS, MAX_PAIRS = 125_000, 200_000  # words and compatibility tests kept in memory


class PrefixTableEncoder:
    """Encodes text as the SentencePiece library does with the same BPE model."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self.bos, self.eos = model.bos_id(), model.eos_id()
        self.ids: dict[str, int] = {}
        self.score: dict[str, float] = {}
        for i in range(model.get_piece_size()):
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
                self.ids[model.id_to_piece(i)] = i
                self.score[model.id_to_piece(i)] = model.get_score(i)
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        self.edges: dict[str, tuple[list, list]] = {}
        for piece in self.ids:
            self.edges[piece] = edges = ([], [])
            if self.merge(piece, edges) == [piece]:  # the others never come out of a merge
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.known: dict[tuple[str, str], bool] = {}
        # Text is cut before spaces and around line ends when no piece crosses such a cut.
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece[:-1] or "\n" in piece[1:]
               for piece in self.ids):
            self.words = re.compile(r"(?s).+")
        else:
            self.words = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        self.cache = WordCache(self._encode_word, MAX_WORDS)

    def merge(self, text: str, edges: tuple[list, list] = ()) -> list[str]:
        """Byte-pair merging by its definition: the best pair first, from the left.

        ``edges`` gets the first and the last part, with the score of the merge
        that made it, each time that one changes.
        """
        parts, score = list(text), np.inf
        while True:
            for edge, part in zip(edges, (parts[0], parts[-1])):
                if not edge or edge[-1][1] != part:
                    edge.append((score, part))
            pairs = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            score = max(pairs, default=-np.inf)
            if score == -np.inf:
                return parts
            at = pairs.index(score)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, left: str, right: str) -> bool:
        """True when merging the two pieces' characters gives the two pieces.

        That is so unless, at some moment, the parts that meet between them
        form a better pair than the next merge at either side.
        """
        if right[0] == SPACE:  # runs of spaces share one score, so only merging tells
            return self.merge(left + right) == [left, right]
        ends, starts = self.edges[left][1], self.edges[right][0]
        i = j = 0
        while True:
            across = self.score.get(ends[i][1] + starts[j][1], -np.inf)
            at_left = ends[i + 1][0] if i + 1 < len(ends) else -np.inf
            at_right = starts[j + 1][0] if j + 1 < len(starts) else -np.inf
            if across > at_left and across >= at_right:
                return False
            if at_left == at_right == -np.inf:
                return True
            if at_left >= at_right:
                i += 1
            else:
                j += 1

    def _encode_word(self, word: str) -> bytes:
        # last[0] is empty; None stands after a character outside the vocabulary, which
        # never merges.
        last: list[str | None] = [""] + [None] * len(word)
        for end, piece in self.automaton.iter(word):
            if last[end + 1] is None:  # at most one piece fits
                before = last[end + 1 - len(piece)]
                if before:
                    fits = self.known.get((before, piece))
                    if fits is None:
                        if len(self.known) >= MAX_PAIRS:
                            self.known.clear()
                        fits = self.known[before, piece] = self.fits(before, piece)
                    if not fits:
                        continue
                elif before is None and word[end - len(piece)] in self.ids:
                    continue
                last[end + 1] = piece
        ids: list[int] = []
        at = len(word)
        while at:
            piece = last[at]
            if not piece:
                at -= 1
                ids.extend(self.bytes[b] for b in reversed(word[at].encode()))
            else:
                at -= len(piece)
                ids.append(self.ids[piece])
        return np.array(ids[::-1], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, with begin and end ids, as little-endian 32-bit integers."""
        words = self.words.findall((SPACE + text).replace(" ", SPACE)) if text else []
        ends = np.array([self.bos, self.eos], "<u4").tobytes()
        return ends[:4] + b"".join(map(self.cache.__getitem__, words)) + ends[4:]


@lru_cache(maxsize=2)
def _encoder(model_file: str) -> PrefixTableEncoder:
    return PrefixTableEncoder(model_file)


@lru_cache(maxsize=2)
def _decoder(model_file: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


def encode_pieces(text: Column, model_file: str) -> Column:
    """Token ids of ``text`` as binary, four bytes each; null is an empty text.

    Every text gets the begin and end ids; an empty one has only these.
    """

    @pandas_udf(BinaryType())
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in in_parts(batches):
            yield texts.map(_encoder(model_file).encode)

    return encode(F.coalesce(text, F.lit("")))


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text of binary token ids; null ids give an empty text."""

    @pandas_udf(StringType())
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = _decoder(model_file)
        for batch in in_parts(batches):
            yield batch.map(lambda ids: model.decode(np.frombuffer(ids, "<u4").tolist()))

    return decode(F.coalesce(ids, F.lit(b"")))


def encode_and_decode(text: Column, model_file: str) -> Column:
    """``piece_ids`` as :func:`encode_pieces` gives them, and ``decoded``, their text.

    One function does both, so an executor needs Python workers for one only.
    """

    @pandas_udf("piece_ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode, model = _encoder(model_file).encode, _decoder(model_file)
        for texts in in_parts(batches):
            ids = [encode(text) for text in texts]
            decoded = [model.decode(np.frombuffer(found, "<u4").tolist()) for found in ids]
            yield pd.DataFrame({"piece_ids": ids, "decoded": decoded})

    return both(F.coalesce(text, F.lit("")))


def tokenize(docs: DataFrame, model_file: str, text_col: str = "text",
             ids_col: str = "piece_ids") -> DataFrame:
    """``docs`` with the token ids of its texts; a column named ``ids_col`` is replaced."""
    return docs.withColumn(ids_col, encode_pieces(F.col(text_col), model_file))
