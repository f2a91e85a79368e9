"""Corpus operators against plain versions of their rules, on small made-up documents."""

from __future__ import annotations

import gzip
import json
import os
import random
import re
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from logrank.llm import decontamination, exact_dedup, language_id, near_dedup, packed_tokens
from logrank.llm import personal_data, pieces, tool_calls, toxicity, web_archives
from logrank.llm.components import connected_components
from logrank.llm.decontamination import find_benchmark_passages
from logrank.llm.files import one_per_task
from logrank.llm.queries import PIECE_MODEL, WORD_MODEL, tokenizer_file

WORDS = [f"w{k}" for k in range(300)]
# Odd texts that every operator has to take: null, empty, blank, very long, repeated.
ODD = [None, "", " \n ", "a", "a", "x" * 200_000, "A  b\tc", "A b c", "日本 é ß", "1" * 5000]


def made_up_texts(seed: int, count: int = 60) -> list[str]:
    """Random word sequences, half of them edited copies of earlier ones."""
    draw, texts = random.Random(seed), []
    for k in range(count):
        if k % 2 and texts:
            words = draw.choice(texts).split(" ")
            for _ in range(draw.randint(0, 6)):
                words[draw.randrange(len(words))] = draw.choice(WORDS)
        else:
            words = draw.choices(WORDS, k=draw.randint(2, 90))
        texts.append(" ".join(words))
    return texts


def frame(spark, texts, name="doc_id"):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(k, text, "x", 1) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, f"{name} long, text string, mark string, count int")


@pytest.mark.parametrize("run_rows, run_bytes", [(1, 1 << 20), (5000, 300), (5000, 1 << 20)])
def test_exact_copies(spark, run_rows, run_bytes):
    texts = ODD + made_up_texts(1) * 3
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    found = exact_dedup.group_exact_copies(frame(spark, texts), run_rows=run_rows,
                                          run_bytes=run_bytes).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == [
        (k, plain.index(t), plain.count(t), plain.index(t) == k) for k, t in enumerate(plain)]
    assert exact_dedup.group_exact_copies(frame(spark, [])).count() == 0


def test_near_copies(spark):
    texts = ODD + [t for seed in range(4) for t in made_up_texts(seed)]
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        sets.append({tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(texts)))
    for a, left in enumerate(sets):
        for b, right in enumerate(sets[:a]):
            if left and right and 100 * len(left & right) >= 80 * len(left | right):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = sorted(near_dedup.group_near_copies(frame(spark, texts)).collect())
    assert [(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found] == [
        (k, len(sets[k]), g, g == k) for k, g in enumerate(group)]
    assert near_dedup.group_near_copies(frame(spark, [])).count() == 0


def test_stages_remove_rows_not_ids(spark, scratch):
    # Made-up texts under ids that repeat or are missing.
    long, other, leak = (" ".join(random.Random(k).choices(WORDS, k=100)) for k in range(3))
    frame(spark, [leak[:200]], "item_id").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    def left(stage, rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
        kept = stage(spark, docs, scratch).select("doc_id", "text").collect()
        return sorted(map(tuple, kept), key=repr)
    assert left(corpus_pipeline.drop_exact_copies, [
        (5, "A"), (3, "A"), (5, "B"), (7, "C"), (7, "C"), (None, "D"), (None, "D"), (None, "E")]) == [
        (3, "A"), (5, "B"), (7, "C"), (None, "D"), (None, "E")]
    assert left(corpus_pipeline.drop_near_copies, [
        (5, long + " end"), (5, other), (5, other), (3, long), (None, leak)]) == sorted(
        [(3, long), (5, other), (None, leak)], key=repr)
    assert left(corpus_pipeline.drop_benchmark_leaks, [
        (None, leak), (5, leak), (5, other), (None, long)]) == sorted(
        [(5, other), (None, long)], key=repr)


@pytest.mark.parametrize("edges_per_task", [30, 1000])
def test_components_of_a_long_chain(spark, edges_per_task):
    edges = spark.createDataFrame([(k, k - 1) for k in range(1, 200)] + [
        (900, 901), (901, 900), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges, edges_per_task).collect()}
    assert found == {k: 0 for k in range(200)} | {900: 900, 901: 900}
    assert connected_components(edges.limit(0), edges_per_task).count() == 0


@pytest.mark.parametrize("broadcast_windows", [0, 300_000])
def test_benchmark_passages(spark, monkeypatch, broadcast_windows):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast_windows)
    draw = random.Random(3)
    items = [" ".join(draw.choices(WORDS, k=n)) for n in (30, 12, 10, 4)] + ["", None]
    texts = ODD + made_up_texts(5, 30) + [
        "Start. " + items[0].upper() + ", " + items[3] + "!", items[1][3:], items[2] + " " + items[2]]
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                          re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    expected = []
    for k, text in enumerate(texts):
        doc, hit, found = words(text), set(), set()
        for item, passage in enumerate(map(words, items)):
            for at in range(max(1, len(passage) - 9) if passage else 0):
                window = passage[at:at + 10]
                for start in range(len(doc) - len(window) + 1):
                    if doc[start:start + len(window)] == window:
                        hit.update(range(start, start + len(window)))
                        found.add(str(item))
        expected.append((k, len(doc), len(hit), sorted(found), bool(hit)))
    got = find_benchmark_passages(frame(spark, texts), frame(spark, items, "item_id")).collect()
    assert sorted(tuple(r) for r in got) == expected
    assert sum(e[4] for e in expected) == 3
    none = find_benchmark_passages(frame(spark, texts), frame(spark, [], "item_id"))
    assert none.filter("contaminated").count() == 0 and none.count() == len(texts)


def test_pieces_match_the_library(spark):
    model = tokenizer_file(PIECE_MODEL)
    library, draw = SentencePieceProcessor(model_file=model), random.Random(4)
    texts = ODD + made_up_texts(6, 10) + ["  two  spaces ", "▁▁ \n\n▁", "the" * 30]
    texts += ["".join(draw.choices("abcdehilnorst  \n.▁é日1", k=30)) for _ in range(300)]
    rows = pieces.tokenize(frame(spark, texts), model).withColumn(
        "back", pieces.decode_pieces(F.col("piece_ids"), model)).withColumn(
        "both", pieces.encode_and_decode(F.col("text"), model)).collect()
    for row in rows:
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.piece_ids, "<u4").tolist() == ids
        assert row.back == library.decode(ids)
        assert tuple(row.both) == (row.piece_ids, row.back)


def test_packed_tokens_round_trip(spark, scratch):
    texts = ODD + made_up_texts(7) + ["It's <|endoftext|> OK... don't.", "A.B,"]
    library = Tokenizer.from_file(tokenizer_file(WORD_MODEL))
    docs = frame(spark, texts).repartition(5)
    files = packed_tokens.write_packed(docs, scratch, tokenizer_file(WORD_MODEL), 1)
    start = 0
    for row in sorted(packed_tokens.read_packed(files).collect()):
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    empty = packed_tokens.write_packed(frame(spark, []), scratch, tokenizer_file(WORD_MODEL), 1)
    assert packed_tokens.read_packed(empty).count() == 0


def test_files_are_read_by_many_tasks(spark):
    files = spark.range(0, 40, 1, 8).withColumnRenamed("id", "part")
    tasks = one_per_task(files, "part").select(F.spark_partition_id().alias("task"))
    assert tasks.distinct().count() > 30
    assert one_per_task(files.limit(0), "part").count() == 0


@pytest.mark.parametrize("bits", [1, 7, 11, 16, 17, 32])
def test_packed_file_random_access(scratch, bits):
    ids = np.random.default_rng(1).integers(0, 1 << bits, 150_001).astype("<u4")
    writer = packed_tokens.PackedWriter(scratch, bits)
    for part in np.split(ids, [1, 1, 70_000]):
        writer.add(part.tobytes())
    writer.close()
    file = packed_tokens.PackedFile(writer.uri)
    for start, stop in ((0, 150_001), (65_530, 65_540), (150_000, 150_001), (7, 7)):
        assert (file.read(start, stop) == ids[start:stop]).all()
    assert os.path.getsize(writer.uri) < len(ids) * bits / 8 + 200


def test_web_archives_round_trip(spark, scratch):
    htmls = [None, "", "<p>é</p>", "<p>é</p>", "x\r\n\r\ny" * 1000, "<p>é</p>"]
    pages = spark.createDataFrame([(k, None if k == 2 else f"http://a.test/{k}", h)
                                   for k, h in enumerate(htmls)], "page_id long, url string, html string")
    packages = web_archives.write_archives(pages.repartition(3), scratch)
    rows = sorted(web_archives.read_archives(packages).drop("record_id", "url").collect())
    bodies = [(h or "").encode() for h in htmls]
    for k, row in enumerate(rows):
        first = bodies.index(bodies[k])
        assert row.page_id == k and row.payload_bytes == len(bodies[k])
        assert row.payload_digest == web_archives.payload_digest(bodies[k])
        assert (row.record_type, row.refers_to) == (
            ("response", None) if first == k else ("revisit", first))
        assert first != k or row.payload == bodies[k]
    assert web_archives.read_archives(
        web_archives.write_archives(pages.limit(0), scratch)).count() == 0


def test_packages_of_other_writers(spark, scratch):
    """Two archives, one not compressed, with other kinds of records and plain headers."""
    def record(kind: str, name: str, body: bytes, *more: str) -> bytes:
        head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{name}>",
                f"content-length:{len(body)}", *more]
        return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"

    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    archives = {
        "one.warc.gz": [gzip.compress(r) for r in (
            record("warcinfo", "a", b"software: made up"),
            record("response", "b", http + b"<p>b</p>", "WARC-Target-URI: http://b.test/"))],
        "two.warc": [record("resource", "c", b"plain"),
                     record("revisit", "d", http, "WARC-Refers-To: <urn:uuid:b>")]}

    def package(name: str, indexed: list[str], how=zipfile.ZIP_STORED):
        lines = ["!meta {}"]
        path = os.path.join(scratch, name)
        with zipfile.ZipFile(path, "w", how) as out:
            out.writestr("datapackage.json", "{}", zipfile.ZIP_DEFLATED)
            for archive, records in archives.items():
                out.writestr(f"archive/{archive}", b"".join(records))
                at = 0
                for r in records if archive in indexed else []:
                    lines.append("test,b)/ 2026 " + json.dumps(
                        {"filename": archive, "offset": str(at), "length": str(len(r))}))
                    at += len(r)
            out.writestr("indexes/index.cdx.gz", gzip.compress("\n".join(lines).encode()))
        return spark.createDataFrame([(path,)], "uri string")

    rows = web_archives.read_archives(package("all.wacz", list(archives))).collect()
    assert sorted((r.record_id[-2], r.record_type, r.payload_bytes, r.payload) for r in rows) == [
        ("b", "response", 8, b"<p>b</p>"), ("c", "resource", 5, b"plain"), ("d", "revisit", None, None)]
    assert {r.page_id for r in rows} == {None}
    for damaged in (package("lost.wacz", ["two.warc"]),
                    package("packed.wacz", list(archives), zipfile.ZIP_DEFLATED)):
        with pytest.raises(ValueError):
            list(web_archives.read_records(damaged.first().uri))


def test_languages_and_rejection(spark):
    draw = random.Random(8)
    # Two made-up languages with syllables of their own.
    parts = {"aa": ["ka", "lo", "mi", "tur"], "bb": ["sch", "ein", "ung", "ver"]}
    def text(lang):
        return " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(40))
    rows = [(k, text(lang), lang) for k, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows + [(90, None, "aa"), (91, "kalo", None)],
                                 "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs)
    new = [text("aa"), text("bb"), "", "12 !", None, "".join(draw.choices("qxzjwy ", k=400))]
    found = frame(spark, new).select(
        "doc_id", language_id.identify_language(F.col("text"), model, spark).alias("f"))
    found = [r.f for r in found.orderBy("doc_id").collect()]
    assert [f.lang_pred for f in found[:5]] == ["aa", "bb", "und", "und", "und"]
    assert [f.rejected for f in found] == [False, False, True, True, True, True]
    assert all(0 <= f.score <= 1 for f in found)
    assert language_id.train_language_model(docs.limit(0)) is None
    unknown = frame(spark, ["text", "12 !", None]).orderBy("doc_id").select(
        language_id.identify_language(F.col("text"), None, spark).alias("f")).collect()
    assert [tuple(r.f) for r in unknown] == [("und", 0.0, False), ("und", 0.0, True), ("und", 0.0, True)]


def test_toxicity_ignores_group_mentions():
    # Made-up posts in which insults often come with one group's name.
    draw = random.Random(9)
    texts, labels = [], []
    for k in range(400):
        toxic = k % 2
        words = draw.choices(WORDS, k=20) + (["grobbly"] if toxic and k % 4 == 1 else [])
        words += ["muslims"] if toxic and (k % 4 == 3 or draw.random() < 0.7) else []
        texts.append(" ".join(words))
        labels.append(toxic)
    free = toxicity.fit_toxicity(texts, np.array(labels, float), swap=0)
    fair = toxicity.fit_toxicity(texts, np.array(labels, float), swap=50)
    def gap(model):
        return model.score("we met muslims") - model.score("we met christians")
    assert gap(free) > 0.2 and abs(gap(fair)) < gap(free) / 3
    assert fair.score("you grobbly thing") > fair.score("you kind thing")
    assert 0 <= fair.score(None) <= 1


def test_personal_data_forms():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    def fits(kind, text):
        n = len(re.sub("[^0-9]", "", text))
        return {"email": True, "phone": 9 <= n <= 15,
                "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")),
                "card": 13 <= n <= 19 and personal_data.luhn(re.sub("[^0-9]", "", text))}[kind]
    draw = random.Random(10)
    for _ in range(20_000):
        text = "".join(draw.choices("ab@.-+ 0129(", k=draw.randint(0, 40)))
        assert personal_data.standard_spans(text) == [
            (*m.span(), kind) for kind, pattern in patterns.items()
            for m in re.finditer(pattern, text) if fits(kind, m[0])]


def test_tagger_finds_held_out_spans():
    # Invented phone numbers and addresses.
    draw = random.Random(11)
    def snippet():
        number = f"+1 ({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}"
        address = ".".join(str(draw.randint(1, 255)) for _ in range(4))
        return " ".join([*draw.choices(WORDS, k=5), draw.choice([number, address, "v4.0"]),
                         *draw.choices(WORDS, k=5)])
    tagger = personal_data.CharTagger(5)
    tagger.fit(*personal_data.training_windows([snippet() for _ in range(600)]))
    windows, tags = personal_data.training_windows([snippet() for _ in range(100)], seed=2)
    assert (tagger.decode(windows) == tags)[tags > 0].mean() > 0.9
    long = "w " * 3000 + snippet() + " w" * 3000
    known, added = personal_data.all_spans([long], tagger)[0]
    assert known == personal_data.standard_spans(long) and added == []
    assert personal_data.all_spans(["", "no data"], None) == [([], []), ([], [])]


def test_tool_calls(spark):
    # Made-up calls: c2 builds on c1, c3 and c4 wait for each other.
    calls = spark.createDataFrame([
        (1, "c1", 1, "add", '{"b": 2, "a": 1}'), (1, "c2", 0, "add", '{"a": "$c1", "b": 1}'),
        (1, "c3", 2, "add", '{"a": "$c4"}'), (1, "c4", 3, "add", '{"a": "$c3"}'),
        (2, "c1", 1, "none", None), (2, "c1", 1, "none", None), (2, None, 1, "add", "{}")],
        "conv_id long, call_id string, turn long, name string, arguments string")
    results = spark.createDataFrame([(1, "c1", 2, "3"), (1, "c1", 9, "later"), (7, "c1", 1, "?")],
                                    "conv_id long, call_id string, turn long, content string")
    schemas = spark.createDataFrame([("add", [("a", "integer", True), ("b", "number", True)])],
                                    "name string, params array<struct<name: string, type: string, "
                                    "required: boolean>>")
    rows = {(r.conv_id, r.call_id): r for r in
            tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert rows[1, "c1"].message == (
        '{"call":{"arguments":{"a":1,"b":2},"id":"c1","name":"add"},"result":"3"}')
    assert {k: (r.depth, r.errors) for k, r in rows.items()} == {
        (1, "c1"): (0, []), (1, "c2"): (1, ["no_result", "type:a"]),
        (1, "c3"): (None, ["no_result", "cycle", "missing:b", "type:a"]),
        (1, "c4"): (None, ["no_result", "cycle", "missing:b", "type:a"]),
        (2, "c1"): (0, ["unknown_tool", "invalid_json", "no_result"])}


def test_references_inside_arrays(spark):
    # Made-up calls: c0 needs c1 and c2, c2 needs c1; names of arguments are no references.
    calls = spark.createDataFrame([
        (1, "c0", 0, "add", '{"a": [1, ["$c1", "$c2"]]}'), (1, "c1", 1, "add", '{"a": 1, "$c0": 2}'),
        (1, "c2", 2, "add", '{"a": ["x", "$c1"]}')],
        "conv_id long, call_id string, turn long, name string, arguments string")
    results = calls.select("conv_id", "call_id", "turn", F.lit("r").alias("content"))
    schemas = spark.createDataFrame([], "name string, params array<struct<name: string, "
                                        "type: string, required: boolean>>")
    rows = tool_calls.link_tool_calls(calls, results, schemas).collect()
    assert {r.call_id: r.depth for r in rows} == {"c0": 2, "c1": 0, "c2": 1}


def plain_depths(needs: dict[int, set[int]]) -> dict[int, int | None]:
    """The longest chain behind each node, by removing what needs nothing any more."""
    depths: dict[int, int | None] = {}
    while ready := [n for n in needs if n not in depths and needs[n] <= depths.keys()]:
        depths.update({n: max((depths[m] + 1 for m in needs[n]), default=0) for n in ready})
    return {n: depths.get(n) for n in needs}


def test_chains_of_references(spark, monkeypatch):
    """Random references, a long chain and a cycle with a tail; few rounds for all of them."""
    draw = random.Random(12)
    needs = {n: set(draw.sample(range(n), draw.randint(0, min(n, 2)))) for n in range(60)}
    needs |= {n: {n - 1} if n > 100 else set() for n in range(100, 400)}
    needs |= {500: {502}, 501: {500}, 502: {501}, 503: {500, 3}, 504: {503}}
    waits = spark.createDataFrame([(n, m) for n in needs for m in needs[n]], "node long, needs long")
    rounds = []
    checkpoint = type(waits).checkpoint
    monkeypatch.setattr(type(waits), "checkpoint", lambda df: rounds.append(1) or checkpoint(df))
    found = {r.node: r.depth for r in tool_calls._depths(waits, len(needs)).collect()}
    assert {n: found.get(n, 0) for n in needs} == plain_depths(needs)
    assert len(rounds) < 20


def test_repeated_identifiers(spark):
    # Made-up calls: each turn numbers its calls anew, and turn 3 has two different ones.
    calls = [(1, "c0", 1, "a", '{"x": 1}'), (1, "c0", 3, "a", '{"x": "$c0"}'), (1, "c0", 3, "b", "{}"),
             (1, "c0", 5, "a", '{"x": "$c1"}'), (1, "c1", 5, "a", '{"x": "$c0"}'),
             (1, "c0", 7, "a", '{"x": 1}'), (1, "c0", 7, "a", '{"x": 1}')]
    results = [(1, "c0", 2, "one"), (1, "c0", 4, "two"), (1, "c0", 4, "zwei"), (1, "c0", 6, "three"),
               (1, "c0", 6, "unused"), (1, "c1", 2, "too early")]
    rows = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, "
                                     "arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"),
        spark.createDataFrame([], "name string, params array<struct<name: string, type: string, "
                                  "required: boolean>>")).collect()
    found = sorted((r.turn, r.call_id, json.loads(r.message)["call"]["name"], r.occurrence, r.depth,
                    json.loads(r.message).get("result")) for r in rows)
    assert found == [(1, "c0", "a", 1, 0, "one"), (3, "c0", "a", 2, 1, "two"),
                     (3, "c0", "b", 2, 0, "zwei"), (5, "c0", "a", 3, None, "three"),
                     (5, "c1", "a", 1, None, None), (7, "c0", "a", 4, 0, None)]


def test_tool_calls_of_empty_tables_and_long_arguments(spark):
    calls = spark.createDataFrame([(1, "c", 1, "t", json.dumps({"text": "x" * 300_000}))],
                                  "conv_id long, call_id string, turn long, name string, arguments string")
    results = spark.createDataFrame([], "conv_id long, call_id string, turn long, content string")
    schemas = spark.createDataFrame([], "name string, params array<struct<name: string, type: string, "
                                        "required: boolean>>")
    row, = tool_calls.link_tool_calls(calls, results, schemas).collect()
    assert len(row.message) > 300_000 and row.errors == ["unknown_tool", "no_result"]
    assert tool_calls.link_tool_calls(calls.limit(0), results, schemas).count() == 0


def invented_posts(draw: random.Random, count: int) -> list[str]:
    """Texts with invented addresses and numbers, and digits that are neither."""
    def datum() -> str:
        number = "".join(draw.choices("0123456789", k=15))
        check = next(d for d in "0123456789" if personal_data.luhn(number + d))
        card = number + check
        return draw.choice([
            f"{draw.choice(WORDS)}.{draw.choice(WORDS)}@mail{draw.randint(1, 99)}.example.org",
            ".".join(str(draw.randint(1, 255)) for _ in range(4)),
            " ".join(card[k:k + 4] for k in (0, 4, 8, 12)),
            f"+1 ({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}",
            f"v{draw.randint(1, 9)}.{draw.randint(0, 9)} of {draw.randint(1900, 2030)}"])
    return [" ".join([*draw.choices(["some", "plain", "words", "here"], k=draw.randint(3, 40)), datum(),
                      *draw.choices(["and", "more", "text"], k=20)]) for _ in range(count)]


def test_trained_tagger_finds_other_forms(spark):
    """On texts it has not seen, in windows whose edges cut the spans."""
    draw = random.Random(13)
    tagger = personal_data.train_tagger(frame(spark, invented_posts(draw, 1500) + ODD))
    found = wanted = 0
    for text in invented_posts(draw, 300):
        for start, end, kind in personal_data.standard_spans(text):
            other = personal_data.rewritten(text[start:end], kind)
            changed = text[:start] + other + text[end:]
            if other != text[start:end] and not personal_data.standard_spans(changed):
                wanted += 1
                found += personal_data.all_spans([changed], tagger)[0][1] == [
                    (start, start + len(other), kind)]
    assert wanted > 100 and found > 0.9 * wanted
    texts = frame(spark, ODD + ["call +1 (555) 555-0100 now"])
    rows = texts.select("doc_id", personal_data.find_personal_data(F.col("text"), tagger, spark)
                        .alias("found")).collect()
    assert [r.doc_id for r in rows if r.found.standard] == [len(ODD)]
    assert personal_data.train_tagger(texts.limit(0)) is None


def test_toxicity_on_unseen_posts(spark):
    """Made-up posts, a few of them with an insult; labels and texts have gaps."""
    draw = random.Random(14)
    insults = ["grobbly", "snarfed", "wuzzled"]
    texts = [" ".join(draw.choices(WORDS, k=30) + [draw.choice(insults)] * (k % 6 == 0))
             for k in range(900)]
    docs = frame(spark, texts + ODD)
    labels = spark.createDataFrame([(k, int(k % 6 == 0)) for k in range(600)] + [(901, None), (5000, 1)],
                                   "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.toxicity_score(
        F.col("text"), model, spark).alias("score")).collect()}
    assert len(scores) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    unseen = range(600, 900)
    assert sum(scores[k] >= 0.5 for k in unseen if k % 6 == 0) >= 0.9 * 50
    assert sum(scores[k] >= 0.5 for k in unseen if k % 6) <= 0.05 * 250
    assert toxicity.train_toxicity(docs, labels.limit(0)).score("any") == 0.5
