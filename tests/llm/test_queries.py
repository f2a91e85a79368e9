"""The table-level corpus functions against plain versions of what they return."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import tempfile
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from logrank.llm import queries
from logrank.llm.personal_data import standard_spans
from tests.llm.test_corpus import ODD, WORDS, made_up_texts

PASSAGE = " ".join(random.Random(20).choices(WORDS, k=40))
HTMLS = [None, "", "<p>é</p>", "<p>ü</p>", "<p>é</p>"]


def made_up_corpus() -> dict[int, tuple[str | None, str | None]]:
    """Text and language by id. Ids have gaps; some texts hold invented personal data."""
    draw = random.Random(21)
    texts = made_up_texts(22, 80) + ODD + [
        f"Start {PASSAGE.upper()} end", "call +1 (555) 555-0100 or a.b@c.example.org, 10.0.0.300",
        "4111 1111 1111 1111 at 10.0.0.3"]
    return {3 * k + 1: (text, draw.choice(["aa", "aa", None])) for k, text in enumerate(texts)}


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def corpus() -> dict:
    return made_up_corpus()


@pytest.fixture(scope="module")
def folder(spark, corpus) -> str:
    out = tempfile.mkdtemp(prefix="logrank-test-")

    def write(name: str, rows: list[tuple], schema: str) -> None:
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(
            os.path.join(out, f"{name}.parquet"))

    write("documents", [(k, text, lang, "web", len(text or "")) for k, (text, lang) in corpus.items()],
          "doc_id long, text string, lang string, source string, n_chars long")
    write("benchmark", [("i1", PASSAGE), ("i2", "not there"), ("i3", None)], "item_id string, text string")
    write("labels", [(k, 1, int(k % 2)) for k in corpus], "doc_id long, quality int, toxic int")
    write("pages", [(k + 5, f"http://a.test/{k}", html) for k, html in enumerate(HTMLS)],
          "page_id long, url string, html string")
    return out


def rows_of(df, *columns: str) -> list[tuple]:
    return sorted(tuple(row) for row in df.select(*columns).collect())


def test_archived_pages(spark, folder):
    expected = []
    for k, html in enumerate(HTMLS):
        body, first = (html or "").encode(), [h or "" for h in HTMLS].index(html or "")
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        expected.append((k + 5, len(body), digest, *(
            ("response", None) if first == k else ("revisit", first + 5))))
    assert rows_of(queries.archived_pages(spark, folder), "page_id", "payload_bytes", "payload_digest",
                   "record_type", "refers_to") == expected


def test_token_digests(spark, folder, corpus):
    pieces = SentencePieceProcessor(model_file=queries.tokenizer_file(queries.PIECE_MODEL))
    words = Tokenizer.from_file(queries.tokenizer_file(queries.WORD_MODEL))
    by_piece, packed, start = [], [], 0
    for k, (text, _) in corpus.items():
        ids = pieces.encode(text or "", add_bos=True, add_eos=True)
        by_piece.append((k, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(pieces.decode(ids))))
        ids = words.encode(text or "", add_special_tokens=False).ids + [1]
        packed.append((k, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert rows_of(queries.piece_round_trip(spark, folder), "doc_id", "n_tokens", "ids_sha256",
                   "decoded_sha256") == by_piece
    assert rows_of(queries.packed_corpus(spark, folder), "doc_id", "start", "n_tokens",
                   "ids_crc32") == packed


def test_copies_and_leaks(spark, folder, corpus):
    plain = {k: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for k, (text, _) in corpus.items()}
    copies = {k: [other for other in plain if plain[other] == plain[k]] for k in plain}
    assert rows_of(queries.exact_copies(spark, folder), "doc_id", "keep_id", "group_size", "kept",
                   "text_sha256") == [(k, same[0], len(same), k == same[0], sha(plain[k]))
                                      for k, same in copies.items()]
    leaks = {row.doc_id: row for row in queries.benchmark_leaks(spark, folder).collect()}
    assert leaks.keys() == corpus.keys()
    for k, (text, _) in corpus.items():
        hit = 40 if text and PASSAGE.upper() in text else 0
        assert (leaks[k].n_hit, leaks[k].n_items, leaks[k].items_sha256, leaks[k].contaminated) == (
            hit, int(hit > 0), sha("i1" if hit else ""), hit > 0)


def test_personal_data_digests(spark, folder, corpus):
    expected = []
    for k, (text, _) in corpus.items():
        spans = sorted((queries.KINDS.index(kind), start, end)
                       for start, end, kind in standard_spans(text or ""))
        kinds = [kind for kind, _, _ in spans]
        expected.append((k, *(kinds.count(n) for n in range(len(queries.KINDS))), sha(
            ",".join(f"{queries.KINDS[kind]}:{start}:{end}" for kind, start, end in spans))))
    assert rows_of(queries.personal_data(spark, folder), "doc_id", "n_email", "n_ip", "n_card",
                   "n_phone", "base_sha256") == expected
    assert sum(sum(row[1:5]) for row in expected) >= 4


def test_predictions_cover_every_document(spark, folder, corpus):
    apart = [(k, zlib.crc32(str(k).encode()) % 5 == 0) for k in corpus]
    languages = queries.document_languages(spark, folder)
    assert rows_of(languages, "doc_id", "held_out") == apart
    lettered = {k: any(c.isalpha() for c in text or "") for k, (text, _) in corpus.items()}
    assert dict(rows_of(languages, "doc_id", "lang_pred")) == {
        k: "aa" if lettered[k] else "und" for k in corpus}
    scored = queries.document_toxicity(spark, folder)
    assert rows_of(scored, "doc_id", "held_out") == apart
    assert all(0 <= score <= 1 and predicted == (score >= 0.5)
               for score, predicted in rows_of(scored, "score", "predicted"))


def test_pipeline_keeps_clean_documents(spark):
    """Copies, a leaked passage and texts without letters go; everything else stays."""
    out, draw = tempfile.mkdtemp(prefix="logrank-test-"), random.Random(23)
    clean = [" ".join(draw.choices(WORDS, k=80)) for _ in range(30)]
    texts = clean + [clean[0].replace(" ", "\n"), clean[1] + " more", f"so {PASSAGE} it is", "12 !", "", None]
    spark.createDataFrame([(k, t, "aa", "web", 1) for k, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(os.path.join(out, "documents.parquet"))
    spark.createDataFrame([("i1", PASSAGE)], "item_id string, text string").write.parquet(
        os.path.join(out, "benchmark.parquet"))
    done = corpus_pipeline.run(spark, out)
    assert done.columns == ["doc_id", "text", "lang", "source", "n_chars", "piece_ids", "decodes"]
    assert rows_of(done, "doc_id", "text", "decodes") == [(k, t, True) for k, t in enumerate(clean)]
