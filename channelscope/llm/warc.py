"""WARC archives: writing pages, and a reader that salvages damaged files.

The reader takes plain and gzip archives.  Where a record fails a check (version
line, headers, length, closing blank lines, gzip checksum, payload digest), it
searches for the next version line or gzip member that starts a sound record,
goes on from there, and reports the bytes between as a quarantined gap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32decode
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.llm.storage import new_folder, read_table, stored

# Archives are read whole, one per task at a time; this keeps new ones small.
RECORDS_PER_ARCHIVE = 20_000

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_CLOSING = b"\r\n\r\n"
# Bytes of a gzip member unpacked at once.
_PIECE = 1 << 16

RECORD_SCHEMA = (
    "archive string, offset long, length long, gap_reason string, record_id string, record_type string, "
    "target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32: each five hex digits give four characters."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, html) to new WARC files in the folder ``path``.

    Of pages with equal html the one with the largest page_id is written in full,
    the others as revisits of it; if several share that id, each is written in
    full.  Null html is an empty payload; such pages revisit each other as well.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), base32_sha1(payload).alias("digest"))
    copies = stored(
        pages.groupBy(F.col("digest").alias("_digest"))
        .agg(F.max("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1").drop("n"),
        "copied-payloads",
    )
    pages = pages.join(copies, F.col("digest") == F.col("_digest"), "left")
    revisit = F.coalesce(F.col("first_id") != F.col("page_id"), F.col("first_id").isNotNull())

    def urn(page_id: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    block = F.when(revisit, "").otherwise(F.concat(F.lit(_HTTP_HEAD), F.col("html")))
    record = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", urn("page_id")),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        # A line break in a URL would end the header.
        header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "%0A")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, header("WARC-Refers-To", urn("first_id"))),
        F.when(revisit, header("WARC-Profile", F.lit(_REVISIT_PROFILE))),
        F.when(revisit, header("X-Payload-Length", F.octet_length("html").cast("string"))),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit(""),
        block,
    )
    (
        pages.select(record.alias("value")).write
        .option("lineSep", _CLOSING.decode())
        .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE)
        .text(path)
    )


class BadRecord(ValueError):
    """Why a record failed its checks."""


def _same_digest(payload: bytes, stated: str) -> bool:
    """Whether ``stated`` is the SHA-1 of ``payload``, in base32 or hex of any case."""
    try:
        digest = bytes.fromhex(stated) if len(stated) == 40 else b32decode(stated, casefold=True)
    except ValueError:
        return False
    return digest == hashlib.sha1(payload).digest()


def _plain_record(data: bytes, start: int) -> tuple[dict, int]:
    """The record at ``start`` and where it ends."""
    if not _VERSION.match(data, start):
        raise BadRecord("no version line")
    head_end = data.find(_CLOSING, start)
    if head_end < 0:
        raise BadRecord("headers don't end")
    headers = {}
    for line in data[start:head_end].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            raise BadRecord("not a header line")
        headers[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    size = headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,15}", size):
        raise BadRecord("no content length")
    body = head_end + len(_CLOSING)
    end = body + int(size)
    if data[end:end + len(_CLOSING)] != _CLOSING:
        raise BadRecord("content doesn't end where it should")
    payload = data[body:end]
    if "application/http" in headers.get("content-type", ""):
        payload = payload.partition(_CLOSING)[2]
    digest = headers.get("warc-payload-digest", "")
    is_revisit = headers.get("warc-type") == "revisit"
    if digest.startswith("sha1:") and not is_revisit and not _same_digest(payload, digest[5:]):
        raise BadRecord("payload differs from its digest")
    known = headers.get("x-payload-length", "")
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "payload_digest": digest.removeprefix("sha1:") or None,
        "payload_bytes": int(known) if is_revisit and known.isdigit() else len(payload),
        "payload": payload,
    }, end + len(_CLOSING)


def _member(data: bytes, start: int) -> tuple[bytes, int]:
    """Content of the gzip member at ``start`` and where the member ends."""
    unpacker, parts, at = zlib.decompressobj(wbits=31), [], start
    while not unpacker.eof:
        if at >= len(data):
            raise BadRecord("gzip member doesn't end")
        # In pieces: what follows the member is copied at its end.
        try:
            parts.append(unpacker.decompress(data[at:at + _PIECE]))
        except zlib.error as problem:
            raise BadRecord(f"gzip: {problem}") from None
        at = min(at + _PIECE, len(data))
    return b"".join(parts), at - len(unpacker.unused_data)


def _records(data: bytes, start: int) -> tuple[list[dict], int]:
    """The plain record at ``start``, or all rows of the gzip member there, and where
    it ends.  Rows of a member have its offset and length."""
    if data[start:start + 2] != b"\x1f\x8b":
        record, end = _plain_record(data, start)
        return [record], end
    content, end = _member(data, start)
    if content[:2] == b"\x1f\x8b":
        raise BadRecord("gzip inside gzip")
    rows = list(salvage(content))
    if not any("record_id" in row for row in rows):
        raise BadRecord(rows[0]["gap_reason"] if rows else "gzip member is empty")
    return rows, end


def salvage(data: bytes) -> Iterator[dict]:
    """Every sound record of an archive and every gap between them, in order.

    A gzip member may hold several records; damage between them is a gap of its own.
    """
    at = bad_from = 0
    reason = None
    while at < len(data):
        try:
            rows, end = _records(data, at)
        except BadRecord as problem:
            reason = reason or str(problem)
            next_start = _START.search(data, at + 1)
            at = next_start.start() if next_start else len(data)
            continue
        if reason:
            yield {"offset": bad_from, "length": at - bad_from, "gap_reason": reason}
        for row in rows:
            yield {**row, "offset": at, "length": end - at}
        at = bad_from = end
        reason = None
    if reason:
        yield {"offset": bad_from, "length": at - bad_from, "gap_reason": reason}


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records and gaps of all archives in a folder.

    A gap has a ``gap_reason`` and no record columns.  Without ``with_payload``
    payloads are checked but not returned.  An empty archive has neither.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for archive, data in zip(batch["path"], batch["content"]):
                rows = []
                for row in salvage(data):
                    if not with_payload:
                        row.pop("payload", None)
                    rows.append({"archive": archive, **row})
                yield pd.DataFrame(rows, columns=columns, dtype=object)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(read, RECORD_SCHEMA)


def page_archive_records(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, then read the archives back: one row per page."""
    path = new_folder(spark, "archives")
    write_archives(read_table(spark, root, "pages"), path)

    def page(urn: str) -> Column:
        return F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return read_archives(spark, path, with_payload=False).where("gap_reason is null").select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )
