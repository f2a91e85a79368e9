"""Web pages in WARC archives packed into ZIP files, written and read in place.

A package holds archives below ``archive/``, where each record can be a gzip
stream of its own, and indexes below ``indexes/``, with the archive, offset and
length of each record. All are stored without further compression. A reader
finds the members through the ZIP directory and reads records by their byte
range; nothing is extracted. Packages written here have one archive and one
index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrank.llm.files import locate, new_file, one_per_task
from logrank.operators.joins import join_small
from logrank.session import state_root

ARCHIVES, INDEXES = "archive/", "indexes/"
ARCHIVE_NAME, INDEX_NAME = "pages.warc.gz", "pages.cdx"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"
OWN_ID = re.compile(r"<urn:page:(-?[0-9]+)>")
READ_BYTES = 4 << 20  # neighbouring records that are read at once

# Repeated payloads that are broadcast at most; more are joined by a shuffle.
MAX_BROADCAST_ROWS = 500_000

GZIP = b"\x1f\x8b"
END, END64, LOCATOR64 = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07"
ENTRY = struct.Struct("<4s6H3I5H2I")  # central directory entry, without its variable part


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id, url: str | None, payload: bytes, first_id) -> bytes:
    """One record: a response with its payload, or a revisit of ``first_id``.

    A revisit repeats the HTTP header, whose Content-Length is the payload's.
    """
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = first_id != page_id
    body = http if revisit else http + payload
    target = " ".join((url or "").split()) or f"urn:page:{page_id}"
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: {RECORD_ID.format(page_id)}", f"WARC-Target-URI: {target}",
            "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if revisit:
        head += [f"WARC-Refers-To: {RECORD_ID.format(first_id)}",
                 f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record, header names in lower case.

    A record that holds no HTTP message has no HTTP headers.
    """
    def fields(block: bytes) -> dict[str, str]:
        lines = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
        return {name.strip().lower(): value.strip() for name, _, value in lines}

    head, _, rest = record.partition(b"\r\n\r\n")
    warc = fields(head)
    body = rest[:int(warc["content-length"])]
    if not body.startswith(b"HTTP/"):
        return warc, {}, body
    http, _, payload = body.partition(b"\r\n\r\n")
    return warc, fields(http), payload


def stored_members(file) -> dict[str, tuple[int, int]]:
    """Offset and size of each stored member of the ZIP ``file``, from its directory.

    Follows the ZIP64 records where sizes or offsets outgrow 32 bits. Fails if an
    archive or index is compressed, since it can't be read by range then.
    """
    size = file.size()
    tail_at = max(0, size - 65_557)  # the longest comment and what stands before it
    tail = file.read_at(size - tail_at, tail_at)
    at = tail.rfind(END)
    if at < 0:
        raise ValueError("not a ZIP file")
    count, length, start = struct.unpack_from("<HII", tail, at + 10)
    if 0xFFFFFFFF in (length, start) or count == 0xFFFF:
        if tail[at - 20:at - 16] != LOCATOR64:
            raise ValueError("ZIP64 locator missing")
        record = file.read_at(56, struct.unpack_from("<Q", tail, at - 12)[0])
        if record[:4] != END64:
            raise ValueError("ZIP64 directory missing")
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, members, at = file.read_at(length, start), {}, 0
    for _ in range(count):
        (_, _, _, _, method, _, _, _, packed, unpacked, n_name, n_extra, n_comment, _, _, _,
         offset) = ENTRY.unpack_from(directory, at)
        at += ENTRY.size
        name = directory[at:at + n_name].decode()
        extra = directory[at + n_name:at + n_name + n_extra]
        at += n_name + n_extra + n_comment
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # holds the values that do not fit, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                unpacked = next(wide) if unpacked == 0xFFFFFFFF else unpacked
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + n:]
        if method == zipfile.ZIP_STORED:
            n_name, n_extra = struct.unpack("<HH", file.read_at(4, offset + 26))
            members[name] = (offset + 30 + n_name + n_extra, packed)
        elif name.startswith((ARCHIVES, INDEXES)):
            raise ValueError(f"compressed member {name}")
    return members


def indexed_ranges(file, members: dict[str, tuple[int, int]]) -> dict[str, list[tuple[int, int]]]:
    """Offset and length of the records of each archive, in order, from all indexes.

    Each line of an index ends in a JSON object; lines without one are headings.
    Fails if an archive is in no index, or an index names one that is missing.
    """
    ranges: dict[str, set[tuple[int, int]]] = {}
    for name, (at, size) in members.items():
        if name.startswith(INDEXES) and name.endswith((".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")):
            block = file.read_at(size, at)
            lines = (gzip.decompress(block) if name.endswith(".gz") else block).decode()
            for line in lines.split("\n"):
                if "{" in line and not line.startswith("!"):
                    entry = json.loads(line[line.index("{"):])
                    ranges.setdefault(ARCHIVES + entry["filename"], set()).add(
                        (int(entry["offset"]), int(entry["length"])))
    archives = {name for name, (_, size) in members.items() if name.startswith(ARCHIVES) and size}
    if archives != ranges.keys():
        raise ValueError(f"archives and indexes differ in {sorted(archives ^ ranges.keys())}")
    return {name: sorted(found) for name, found in ranges.items()}


def read_records(uri: str) -> Iterator[bytes]:
    """The records of all archives in one package, by the byte ranges in its indexes."""
    system, path = locate(uri)
    with system.open_input_file(path) as file:
        members = stored_members(file)
        for name, ranges in indexed_ranges(file, members).items():
            base, _ = members[name]
            block, held = b"", 0  # bytes read ahead, and where they begin
            for k, (offset, length) in enumerate(ranges):
                if offset + length > held + len(block):
                    end = offset + length
                    for next_offset, next_length in ranges[k + 1:]:
                        if next_offset != end or end - offset >= READ_BYTES:
                            break
                        end += next_length
                    block, held = file.read_at(end - offset, base + offset), offset
                record = block[offset - held:offset - held + length]
                yield gzip.decompress(record) if record[:2] == GZIP else record


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_revisit_bytes: int = 0) -> DataFrame:
    """Writes one WARC record per page into packages below ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest id is the response and the others revisit it. Null
    payloads are empty; rows that repeat the smallest id are responses too.
    Ids must not be null.

    Returns the list of packages (``uri``). Only those count: a task that is
    run again writes a new file.
    """
    state_root(pages.sparkSession)
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    repeated = (rows.filter(F.length("payload") >= min_revisit_bytes)
                .groupBy("sha1").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
                .filter("n > 1").select("sha1", "first_id").checkpoint())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        package = None
        for batch in batches:
            if package is None:
                system, path, uri = new_file(folder, ".wacz")
                out = system.open_output_stream(path)
                package = zipfile.ZipFile(out, "w", zipfile.ZIP_STORED, allowZip64=True)
                archive = package.open(ARCHIVES + ARCHIVE_NAME, "w", force_zip64=True)
                index, at = [], 0
            for page_id, url, data, first in zip(batch["id"], batch["url"], batch["payload"],
                                                 batch["first_id"]):
                record = gzip.compress(warc_record(page_id, url, bytes(data), first), 1, mtime=0)
                archive.write(record)
                index.append(json.dumps({"id": int(page_id), "filename": ARCHIVE_NAME,
                                         "offset": at, "length": len(record)}))
                at += len(record)
        if package is not None:
            archive.close()
            package.writestr(INDEXES + INDEX_NAME, "\n".join(index))
            package.close()
            out.close()
            yield pd.DataFrame({"uri": [uri]})

    marked = join_small(rows, repeated, "sha1", "left", MAX_BROADCAST_ROWS)
    return (marked.select("id", "url", "payload",
                          F.when(F.length("payload") >= min_revisit_bytes,
                                 F.coalesce("first_id", "id")).otherwise(F.col("id"))
                          .alias("first_id"))
            .mapInPandas(write, "uri string").checkpoint())


def read_archives(packages: DataFrame) -> DataFrame:
    """The responses, resources and revisits in the listed packages.

    Columns: ``record_id``, ``page_id`` (null for records not written by
    ``write_archives``), ``url``, ``record_type``, ``payload_bytes`` and
    ``payload_digest`` of the full payload, ``refers_to`` (the response's
    ``page_id``, for revisits) and ``payload`` (null for revisits). A payload
    that does not match its SHA-1 digest fails the job. A revisit that does not
    state the length or digest of its payload has null there. Payloads are
    returned as transferred.
    """
    columns = ["record_id", "page_id", "url", "record_type", "payload_bytes", "payload_digest",
               "refers_to", "payload"]

    def page(record_id: str | None) -> int | None:
        own = OWN_ID.fullmatch(record_id or "")
        return int(own[1]) if own else None

    def row(record: bytes) -> tuple | None:
        warc, http, payload = parse_record(record)
        kind, name = warc["warc-type"], warc["warc-record-id"]
        stated = warc.get("warc-payload-digest", "")
        digest = stated.removeprefix("sha1:") if stated.startswith("sha1:") else None
        if kind == "revisit":
            length = http.get("content-length")
            return (name, page(name), warc.get("warc-target-uri"), kind,
                    int(length) if length else None, digest, page(warc.get("warc-refers-to")), None)
        if kind not in ("response", "resource"):
            return None
        found = payload_digest(payload)
        if digest not in (None, found):
            raise ValueError(f"damaged record {name}")
        return (name, page(name), warc.get("warc-target-uri"), kind, len(payload), found, None, payload)

    def table(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=columns).astype(
            {"page_id": "Int64", "payload_bytes": "Int64", "refers_to": "Int64"})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri in batch["uri"]:
                rows: list[tuple] = []
                for record in read_records(uri):
                    found = row(record)
                    rows += [found] if found else []
                    if len(rows) == 500:
                        yield table(rows)
                        rows = []
                yield table(rows)

    return one_per_task(packages, "uri").mapInPandas(
        read, "record_id string, page_id long, url string, record_type string, payload_bytes long, "
              "payload_digest string, refers_to long, payload binary")
