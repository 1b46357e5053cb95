"""Web archives (WARC) as zstandard files: one frame per record, with a shared dictionary.

An archive starts with a skippable frame that holds the dictionary its records are
compressed with.  Spark's own text writer and file reader move the bytes, so archives
can lie in any storage that Spark reaches: each record's frame is a line, and the line
separator is an empty skippable frame, which readers of such files pass over.
"""

from __future__ import annotations

import re
from base64 import b32decode, b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from zstandard import ZstdCompressionDict, ZstdCompressor, ZstdDecompressor, ZstdError, train_dictionary

DICTIONARY_FRAME, ZSTD_FRAME = ((n).to_bytes(4, "little") for n in (0x184D2A5D, 0xFD2FB528))
SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
EMPTY_FRAME = SKIPPABLE_FRAMES[0].to_bytes(4, "little") + bytes(4)
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_BYTES = 64_000_000  # payloads in an archive, before compression
SAMPLE_PAGES, SAMPLE_PAGE_BYTES, DICTIONARY_BYTES = 500, 50_000, 32_768
SALTS = 16
CHUNK = 1 << 14


def _head(first: str, fields: dict[str, str | int | None]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]).encode()


def make_record(page_id: int | None, url: str | None, payload: bytes, response_id: int | None, date: str) -> bytes:
    """A response with its payload or, if ``response_id`` is given, a revisit of that page, which has the same payload."""
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html", "Content-Length": len(payload)})
    block = http + payload if response_id is None else http
    fields = {
        "WARC-Type": "response" if response_id is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Refers-To": None if response_id is None else f"<urn:page:{response_id}>",
        "WARC-Profile": None if response_id is None else SAME_PAYLOAD,
        "WARC-Payload-Digest": "sha1:" + b32encode(sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _head("WARC/1.1", fields) + block + b"\r\n\r\n"


def learn_dictionary(pages: DataFrame, n_pages: int) -> bytes:
    """A zstandard dictionary of what pages have in common; empty if there are too few to learn from.

    It only makes archives smaller, so about :data:`SAMPLE_PAGES` of the ``n_pages``
    pages do, each of at most :data:`SAMPLE_PAGE_BYTES`.
    """
    chosen = F.pmod(F.xxhash64("page_id"), F.lit(1 + n_pages // SAMPLE_PAGES)) == 0
    some = pages.where(chosen & F.octet_length("payload").between(1, SAMPLE_PAGE_BYTES)).select("payload").limit(2 * SAMPLE_PAGES)
    try:
        return train_dictionary(DICTIONARY_BYTES, [bytes(r.payload) for r in some.collect()], k=256, d=8).as_bytes()
    except ZstdError:
        return b""


def write_archives(pages: DataFrame, path: str, same_from: int = 1000, date: str | None = None) -> None:
    """Write a record for every page to archives in the new folder ``path``.

    ``pages`` has an integer ``page_id``, ``url`` and ``html``; other columns are
    ignored.  A NULL html is an empty payload.  Of pages with the same payload of at
    least ``same_from`` bytes, the one with the largest ``page_id`` is a response and
    the others are revisits of it; all other pages are responses.  Repeated rows give
    repeated records.  ``date`` is when the pages were fetched, by default now.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload"))
    n_pages, total = pages.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("payload")), F.lit(0))).first()
    dictionary = learn_dictionary(pages, n_pages)

    # Salted, as a third of all pages can have one payload.
    pages = pages.select("*", F.sha1("payload").alias("digest"), F.pmod(F.hash("page_id"), F.lit(SALTS)).alias("salt"))
    shared = pages.where(F.octet_length("payload") >= same_from).groupBy("digest").agg(F.max("page_id").alias("largest"), F.count("*").alias("copies"))
    shared = shared.where("copies > 1").select("digest", "largest", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    pages = pages.repartition(1 + total // ARCHIVE_BYTES, "digest", "salt").join(shared, ["digest", "salt"], "left")
    is_revisit = F.coalesce(F.col("page_id") < F.col("largest"), F.lit(True))
    pages = pages.select("page_id", "url", "payload", F.when(is_revisit, F.col("largest")).alias("response_id"))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = ZstdCompressor(dict_data=ZstdCompressionDict(dictionary)) if dictionary else ZstdCompressor()
        first = [DICTIONARY_FRAME + len(dictionary).to_bytes(4, "little") + dictionary] if dictionary else []
        for batch in batches:
            rows = zip(*batch.columns, strict=True)
            made = [packer.compress(make_record(*(v.as_py() for v in row), date)) for row in rows]
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(first + made, pa.binary())], ["frame"])
                first = []

    lines = pages.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
    lines.write.option("lineSep", EMPTY_FRAME.decode()).text(path)


def archive_frames(content: bytes) -> Iterator[tuple[int, bytes]]:
    """Start and decompressed content of each record's frame."""
    at, view, reader = 0, memoryview(content), ZstdDecompressor()
    while at < len(view):
        number, size = (int.from_bytes(view[i : i + 4], "little") for i in (at, at + 4))
        if number in SKIPPABLE_FRAMES:
            if at + 8 + size > len(view):
                raise ValueError(f"byte {at}: the frame is cut short")
            if at == 0 and view[:4] == DICTIONARY_FRAME:
                dictionary = bytes(view[8 : 8 + size])
                if dictionary[:4] == ZSTD_FRAME:
                    dictionary = ZstdDecompressor().decompressobj().decompress(dictionary)
                reader = ZstdDecompressor(dict_data=ZstdCompressionDict(dictionary))
            at += 8 + size
            continue
        start, frame, parts = at, reader.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError(f"byte {start}: the frame is cut short")
            try:
                parts.append(frame.decompress(view[at : at + CHUNK]))
            except ZstdError as error:
                raise ValueError(f"byte {start}: {error}") from error
            at = min(at + CHUNK, len(view)) - len(frame.unused_data)
        yield start, b"".join(parts)


def _fields(head: bytes, version: bytes) -> dict[str, str]:
    first, *lines = head.split(b"\r\n")
    if not first.startswith(version) or not all(b":" in line for line in lines):
        raise ValueError(f"not a {version.decode()} header")
    pairs = (line.decode("utf-8", "replace").split(":", 1) for line in lines)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def read_record(data: bytes) -> tuple[dict[str, str], int | None, str | None, bytes | None]:
    """Header fields, payload length, payload digest (SHA-1 in hex) and payload of a record.

    A revisit has no payload; length and digest are those it had when fetched.
    Raises ValueError if the header, a length or the digest is wrong.
    """
    head, _, block = data.partition(b"\r\n\r\n")
    fields = _fields(head, b"WARC/1.")
    if not {"warc-type", "warc-record-id", "warc-date", "content-length"} <= fields.keys():
        raise ValueError("a required header field is missing")
    if block[-4:] != b"\r\n\r\n" or fields["content-length"] != str(len(block) - 4):
        raise ValueError(f"the block has {len(block) - 4} bytes, not {fields['content-length']}")
    kind, digest = fields["warc-type"], fields.get("warc-payload-digest", "")
    given = b32decode(digest[5:]).hex() if re.fullmatch("sha1:[A-Z2-7]{32}", digest) else None
    if kind not in ("response", "revisit") or not fields.get("content-type", "").startswith("application/http"):
        return fields, None, given, None
    head, _, payload = block[:-4].partition(b"\r\n\r\n")
    http = _fields(head, b"HTTP/")
    if kind == "revisit":
        return fields, int(http["content-length"]) if http.get("content-length", "").isdecimal() else None, given, None
    found = sha1(payload).hexdigest()
    if given not in (None, found):
        raise ValueError("the payload doesn't have the digest in the header")
    return fields, len(payload), found, payload


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in a folder, checked.

    Returns ``path``, ``record_type``, ``record_id``, ``refers_to``, ``url``,
    ``payload_bytes``, ``payload_digest`` (SHA-1 in hex) and, unless ``payloads`` is
    false, ``payload``; what a record doesn't have is NULL.  A damaged record ends the
    job with an error that names its archive and place.  A task holds a whole
    compressed archive in memory, and Spark can't read one of 2 GB or more.
    """
    names = ("warc-type", "warc-record-id", "warc-refers-to", "warc-target-uri")
    columns = {"path": pa.string(), "record_type": pa.string(), "record_id": pa.string(), "refers_to": pa.string(), "url": pa.string()}
    columns |= {"payload_bytes": pa.int64(), "payload_digest": pa.string()} | ({"payload": pa.binary()} if payloads else {})

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), columns.values(), strict=True)], [*columns])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(*batch.columns, strict=True):
                rows, size = [], 0
                for at, data in archive_frames(content.as_py()):
                    try:
                        fields, *about = read_record(data)
                    except ValueError as error:
                        raise ValueError(f"{archive}, byte {at}: {error}") from error
                    rows.append((archive.as_py(), *map(fields.get, names), *about[: len(columns) - 5]))
                    size += len(data) if payloads else 0
                    if size > ARCHIVE_BYTES // 4:
                        yield to_batch(rows)
                        rows, size = [], 0
                if rows:
                    yield to_batch(rows)

    kinds = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(records, ", ".join(f"{n} {kinds[k]}" for n, k in columns.items()))


def page_number(record_id: str) -> Column:
    """The page id in a column of record ids that :func:`write_archives` made."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
