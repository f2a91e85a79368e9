"""Token ids of a corpus in bit-packed binary files with random access.

A file holds the ids of consecutive documents, each id in as many bits as the
vocabulary needs. Layout, little-endian throughout:

* blocks of ``BLOCK_IDS`` ids, packed from the lowest bit up; the last may be shorter
* the documents' end positions in the file, 64 bits each
* the blocks' byte offsets, 64 bits each, and the end of the last block
* a trailer: documents, ids, blocks (64 bits each), bits per id (32 bits), ``TPK1``

The block offsets lead straight to the block of any id, and numpy unpacks
whole blocks at once.
"""

from __future__ import annotations

import string
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from logrank.llm.files import locate, new_file, one_per_task
from logrank.llm.parts import in_parts
from logrank.llm.word_cache import WordCache
from logrank.session import state_root

BLOCK_IDS = 1 << 16  # a multiple of 8, so that every block ends on a byte
TRAILER = struct.Struct("<QQQI4s")
MAGIC = b"TPK1"
READ_IDS = 1 << 21  # ids unpacked at once when a whole file is read
LATIN_END = 0x250  # first code point after the Latin letters
MARKS = string.punctuation.translate({ord("'"): None, ord("<"): None})


def bits_for(vocabulary: int) -> int:
    """Bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, from the lowest bit up."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1,
                         bitorder="little")[:, :bits]
    return np.packbits(each.reshape(-1), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The ``count`` ids that :func:`pack` wrote."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype("<u4")
    each = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little")
    whole = np.zeros((count, 32), np.uint8)
    whole[:, :bits] = each.reshape(count, bits)
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").reshape(-1)


class PackedFile:
    """Reads ranges of ids from one file."""

    def __init__(self, uri: str):
        system, path = locate(uri)
        self.file = system.open_input_file(path)
        size = self.file.size()
        docs, self.ids, blocks, self.bits, magic = TRAILER.unpack(
            self.file.read_at(TRAILER.size, size - TRAILER.size))
        if magic != MAGIC:
            raise ValueError(f"not a packed token file: {uri}")
        tables = self.file.read_at(8 * (docs + blocks + 1),
                                   size - TRAILER.size - 8 * (docs + blocks + 1))
        self.ends = np.frombuffer(tables, "<u8", docs).astype(np.int64)
        self.offsets = np.frombuffer(tables, "<u8", blocks + 1, 8 * docs).astype(np.int64)

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from position ``start`` up to ``stop``."""
        if start >= stop:
            return np.empty(0, "<u4")
        first, last = start // BLOCK_IDS, (stop - 1) // BLOCK_IDS + 1
        data = self.file.read_at(int(self.offsets[last] - self.offsets[first]),
                                 int(self.offsets[first]))
        count = min(last * BLOCK_IDS, self.ids) - first * BLOCK_IDS
        return unpack(data, self.bits, count)[start - first * BLOCK_IDS:stop - first * BLOCK_IDS]

    def documents(self) -> Iterator[tuple[int, np.ndarray]]:
        """Each document's start and ids, read a few million ids at a time."""
        done = 0
        while done < len(self.ends):
            start = int(self.ends[done - 1]) if done else 0
            upto = max(done + 1, int(np.searchsorted(self.ends, start + READ_IDS, "right")))
            ids = self.read(start, int(self.ends[upto - 1]))
            at = start
            for end in self.ends[done:upto]:
                yield at, ids[at - start:end - start]
                at = int(end)
            done = upto


class PackedWriter:
    """Appends documents to one file; memory holds at most a block and the end positions."""

    def __init__(self, folder: str, bits: int):
        self.bits = bits
        system, path, self.uri = new_file(folder, ".tokens")
        self.file = system.open_output_stream(path)
        self.waiting: list[bytes] = []
        self.held = self.ids = 0
        self.ends: list[int] = []
        self.offsets = [0]

    def add(self, ids: bytes) -> None:
        """Appends one document's ids, given as little-endian 32-bit integers."""
        self.waiting.append(ids)
        self.held += len(ids) // 4
        self.ids += len(ids) // 4
        self.ends.append(self.ids)
        if self.held >= BLOCK_IDS:
            self._flush(self.held // BLOCK_IDS * BLOCK_IDS)

    def _flush(self, count: int) -> None:
        held = np.frombuffer(b"".join(self.waiting), "<u4")
        for at in range(0, count, BLOCK_IDS):
            data = pack(held[at:min(at + BLOCK_IDS, count)], self.bits)
            self.file.write(data)
            self.offsets.append(self.offsets[-1] + len(data))
        self.waiting, self.held = [held[count:].tobytes()], self.held - count

    def close(self) -> None:
        if self.held:
            self._flush(self.held)
        self.file.write(np.array(self.ends, "<u8").tobytes())
        self.file.write(np.array(self.offsets, "<u8").tobytes())
        self.file.write(TRAILER.pack(len(self.ends), self.ids, len(self.offsets) - 1, self.bits,
                                     MAGIC))
        self.file.close()


class WordTokenizer:
    """Encodes text with a tokenizer that drops white space, word by word."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.size = self.tokenizer.get_vocab_size()
        self.cache = WordCache(self._encode_word)
        # How the vocabulary writes the letters that words may be merged from directly.
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {code: spell(chr(code))[0][0] for code in range(LATIN_END)
                        if chr(code).isalpha() and self._is_plain(chr(code), spell(chr(code))[0][0])}

    def _merge(self, spelt: str) -> list[int]:
        return [token.id for token in self.tokenizer.model.tokenize(spelt)]

    def _is_plain(self, letter: str, spelt: str) -> bool:
        """Whether the tokenizer takes a letter as it is, also inside a word."""
        return all(self._merge(a + spelt + b) == self.tokenizer.encode(
            a + letter + b, add_special_tokens=False).ids for a, b in (("", ""), ("a", "n")))

    def _encode_word(self, word: str) -> bytes:
        if not word:
            return b""
        # Merging alone takes a third of the time of the whole tokenizer.
        if word.isascii() and word.isalpha() and word.islower():
            return array("I", self._merge(word)).tobytes()
        if self.letters.keys() >= set(map(ord, word)):
            return array("I", self._merge(word.translate(self.letters))).tobytes()
        # Words that differ in case, or by marks at the end, share their work.
        lower = word.lower()
        if lower != word and self.letters.keys() >= set(map(ord, lower)):
            return self.cache[lower]
        head = word.rstrip(MARKS)
        if head != word and head[-1:].isalpha() and "<" not in head:  # no special token
            return self.cache[head] + self.cache[word[len(head):]]
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit integers."""
        return b"".join(map(self.cache.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_file: str) -> WordTokenizer:
    return WordTokenizer(tokenizer_file)


def write_packed(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes ``docs`` and writes their ids below ``folder`` in order of the id column.

    The tokenizer must lower-case text and drop white space. Each document is
    followed by ``end_id``; null and empty texts have only that. Null ids come
    first, rows that share an id follow each other in order of their text.

    Returns the list of files, one row each and in order: ``part``, ``uri``,
    ``doc_ids``, ``start`` (ids in all files before it) and ``n_tokens``. Only
    files on this list count: a task that is run again writes a new file.
    """
    state_root(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, writer, ids = _tokenizer(tokenizer_file), None, []
        for batch in in_parts(batches):
            if writer is None:
                writer = PackedWriter(folder, bits_for(max(tokenizer.size, end_id + 1)))
            for doc_id, text in zip(batch["id"], batch["text"]):
                writer.add(tokenizer.encode(text or "") + end)
                ids.append(None if pd.isna(doc_id) else int(doc_id))
        if writer is not None:
            writer.close()
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "uri": [writer.uri],
                                "doc_ids": [ids], "n_tokens": [writer.ids]})

    files = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
             .repartitionByRange(F.col("id").asc_nulls_first())
             .sortWithinPartitions(F.col("id").asc_nulls_first(), "text")
             .mapInPandas(write, "part int, uri string, doc_ids array<long>, n_tokens long")
             .checkpoint())
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))
                          .cast("long").alias("start"))
    return files.join(starts, "part").select("part", "uri", "doc_ids", "start", "n_tokens")


def read_packed(files: DataFrame) -> DataFrame:
    """The documents of the listed files: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, doc_ids, base in zip(batch["uri"], batch["doc_ids"], batch["start"]):
                rows: list[tuple] = []
                held = 0
                for doc_id, (start, ids) in zip(doc_ids, PackedFile(uri).documents()):
                    rows.append((doc_id, base + start, len(ids), ids.tobytes()))
                    held += len(ids)
                    if held >= READ_IDS:
                        yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids"])
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids"])

    return (one_per_task(files, "part").select("uri", "doc_ids", "start")
            .mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary"))
