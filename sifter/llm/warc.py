"""Web archives (WARC): writing pages without storing a payload twice, and reading damaged archives.

An archive is a row of gzip members, each with one record.  The first page with
a payload is written as a *response*; every other page with the same payload
*revisits* it and holds the HTTP headers only.

The reader checks each member's CRC and each record's version line, headers,
length and digest.  After a failed check it searches for the next gzip member or
version line that begins a valid record and goes on there.  What it skipped is
listed as a gap, so nothing is lost unseen.  Archives without compression, and
those with many records in a member, are read as well.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sifter.llm import tables
from sifter.session import run_folder

#: Bytes after which an archive is closed.  One task holds a whole archive in memory.
ARCHIVE_BYTES = 64_000_000
#: Payload bytes that a reading task hands on at a time.
BYTES_AT_ONCE = 8_000_000
INFLATED_AT_ONCE = 16_384

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

START = re.compile(rb"\x1f\x8b\x08|WARC/\d")
START_INFLATED = re.compile(rb"WARC/\d")
VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r\n")
PADDING = re.compile(rb"[\0\r\n]*")
NOT_IN_HEADERS = re.compile(r"[\x00-\x20\x7f]")

READ_SCHEMA = (
    "archive string, begin long, end long, problem string, record_type string, record_id string, refers_to string, "
    "target_uri string, payload_digest string, payload_bytes long, payload binary"
)
COLUMNS = [column.split()[0] for column in READ_SCHEMA.split(", ")]


class Damage(Exception):
    """A record that fails a check."""


def digest(data: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return b32encode(sha1(data).digest()).decode()


def member(headers: dict[str, str], block: bytes) -> bytes:
    """A record as a gzip member of its own."""
    lines = [f"{name}: {value}\r\n" for name, value in headers.items()]
    head = f"WARC/1.1\r\n{''.join(lines)}WARC-Block-Digest: sha1:{digest(block)}\r\nContent-Length: {len(block)}\r\n\r\n"
    zipper = zlib.compressobj(wbits=31)
    return zipper.compress(head.encode() + block + b"\r\n\r\n") + zipper.flush()


def page_member(
    record_id: str, url: str | None, date: str, payload_digest: str, size: int, payload: bytes = b"", revisits: str | None = None
) -> bytes:
    """A page's response, or its revisit of the record with the id ``revisits``, without the payload."""
    headers = {
        "WARC-Type": "revisit" if revisits else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
    }
    if url is not None:
        headers["WARC-Target-URI"] = NOT_IN_HEADERS.sub(lambda c: f"%{ord(c[0]):02X}", url)
    if revisits:
        headers |= {"WARC-Refers-To": revisits, "WARC-Profile": REVISIT_PROFILE}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    return member(headers, http.encode() + payload)


def page_record(page_id: Column) -> Column:
    """The record id of a page; one without an id has no number."""
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def page_of(record_id: Column) -> Column:
    """The page_id in a record id."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def page_responses(pages: DataFrame, least_bytes: int, date: str) -> DataFrame:
    """Each page's response, and ``revisits``: the record with its payload, null if that is its own.

    Pages share a payload if its SHA-256 is the same.  However many do, they are
    spread over tasks by page_id; one row for each payload and spread is gathered.
    Payloads are compressed before they move.
    """
    spreads = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), page_record(F.col("page_id")).alias("record_id"), "url",
        html.alias("html"), F.sha2(html, 256).alias("content"), F.pmod(F.xxhash64("page_id"), F.lit(spreads)).alias("spread"),
    )
    spread_first = rows.groupBy("content", "spread").agg(F.min("page_id").alias("least"))
    first = spread_first.groupBy("content").agg(F.min("least").alias("first_id"))
    known = spread_first.join(first, "content").select("content", "spread", "first_id")

    def respond(record_ids: pd.Series, urls: pd.Series, texts: pd.Series) -> pd.DataFrame:
        found = []
        for record_id, url, text in zip(record_ids, urls, texts, strict=True):
            payload = text.encode()
            own = digest(payload)
            found.append((own, len(payload), page_member(record_id, url, date, own, len(payload), payload)))
        return pd.DataFrame(found, columns=["payload_digest", "size", "member"])

    responses = F.pandas_udf(respond, "payload_digest string, size long, member binary")
    answered = rows.withColumn("response", responses("record_id", "url", "html")).drop("html")
    # Rows that repeat an id and a payload: one of them is stored.
    repeat = F.row_number().over(Window.partitionBy("content", "spread", "page_id").orderBy("url"))
    own = F.col("page_id").eqNullSafe(F.col("first_id")) & (F.col("repeat") == 1) | (F.col("response.size") < least_bytes)
    # Dealt once, for the numbers of repeated rows and for the join.
    return answered.repartition("content", "spread").withColumn("repeat", repeat).join(known, ["content", "spread"]).select(
        "record_id", "url", "response.*", F.when(~own, page_record(F.col("first_id"))).alias("revisits")
    )


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write every page (page_id, url, html) to archives in the new folder ``path``.

    Null html is an empty payload and a null url is left out.  Payloads of less
    than ``least_bytes`` are stored every time.  A page without an id gets a
    record id without a number and is stored only if no page with an id has its
    payload.  An empty table makes no archive.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for rows in batches:
            for row in rows.itertuples():
                held.append(
                    page_member(row.record_id, row.url, date, row.payload_digest, row.size, revisits=row.revisits)
                    if row.revisits else row.member
                )
                size += len(held[-1])
                if size >= archive_bytes:
                    yield pd.DataFrame({"archive": [b"".join(held)]})
                    held, size = [], 0
        if held:
            yield pd.DataFrame({"archive": [b"".join(held)]})

    # One archive is one file.  The writer ends it with a separator; readers skip zero bytes after a member.
    archive = page_responses(pages, least_bytes, date).mapInPandas(archives, "archive binary")
    archive.select(F.col("archive").cast("string")).write.options(lineSep="\0", maxRecordsPerFile=1).text(path)


def inflated(data: memoryview, at: int) -> tuple[bytes, int]:
    """What the gzip member at ``at`` holds, and where it ends."""
    unzip, parts = zlib.decompressobj(31), []
    while not unzip.eof:
        piece = data[at : at + INFLATED_AT_ONCE]
        if not piece:
            raise Damage("a gzip member is cut off")
        try:
            parts.append(unzip.decompress(piece))
        except zlib.error as error:
            raise Damage("a gzip member is damaged") from error
        at += len(piece)
    return b"".join(parts), at - len(unzip.unused_data)


def parsed(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, by lower-case name, and block of the record at ``at``, and where it ends."""
    version = VERSION_LINE.match(data, at)
    head_end = data.find(b"\r\n\r\n", at)
    if not version or head_end < 0:
        raise Damage("no version line and headers")
    headers = {}
    for line in data[version.end() : head_end].decode("utf-8", "replace").split("\r\n"):
        name, _, value = line.partition(":")
        headers[name.strip().lower()] = value.strip()
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise Damage("no length")
    begin = head_end + 4
    end = begin + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        raise Damage("the block does not end where its length says")
    block = data[begin:end]
    kind, _, value = headers.get("warc-block-digest", "").partition(":")
    if kind.lower() == "sha1" and value.upper() != digest(block):
        raise Damage("the block does not match its digest")
    return headers, block, end + 4


def salvaged(data: bytes, start: re.Pattern = START) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes]]:
    """All that ``data`` holds, in order: begin, end, problem, headers, block.

    A gap has a problem and no headers.  Records and gaps within a gzip member
    have the member's begin and end.
    """
    view, at, gap, problem = memoryview(data), PADDING.match(data).end(), None, None
    while at < len(data):
        try:
            if data[at] == 0x1F and start is START:
                content, end = inflated(view, at)
                found = [(at, end, *inner[2:]) for inner in salvaged(content, START_INFLATED)]
            else:
                headers, block, end = parsed(data, at)
                found = [(at, end, None, headers, block)]
        except Damage as failed:
            if gap is None:
                gap, problem = at, str(failed)
            following = start.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield gap, at, problem, {}, b""
            gap = None
        yield from found
        at = PADDING.match(data, end).end()
    if gap is not None:
        yield gap, len(data), problem, {}, b""


def described(headers: dict[str, str], block: bytes) -> tuple:
    """Type, ids, address, and digest, size and bytes of the payload of a record."""
    payload, size = block, len(block)
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if headers.get("warc-type") == "revisit":
            stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
            size = int(stated[1]) if stated else None
    stated = headers.get("warc-payload-digest", "").rpartition(":")[2].upper()
    names = ("warc-type", "warc-record-id", "warc-refers-to", "warc-target-uri")
    return *(headers.get(name) for name in names), stated or digest(payload), size, payload


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record and every gap of the archives in a folder.

    Returns archive (its path), begin and end (byte range in the archive),
    problem (null for records), record_type, record_id, refers_to, target_uri,
    payload_digest (bare base32), payload_bytes and, if asked for, payload.  A
    revisit has the digest and size of the payload that it refers to, and no
    payload of its own.  Text that looks like a record inside a damaged record
    without compression is read as one.
    """
    schema, names = (READ_SCHEMA, COLUMNS) if with_payload else (READ_SCHEMA.removesuffix(", payload binary"), COLUMNS[:-1])

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def table(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})

        for files in batches:
            for archive, content in zip(files["path"], files["content"], strict=True):
                rows, size = [], 0
                for begin, end, problem, headers, block in salvaged(content):
                    row = (archive, begin, end, problem, *(described(headers, block) if headers else [None] * 7))
                    rows.append(row[: len(names)])
                    size += len(block)
                    if size >= BYTES_AT_ONCE:
                        yield table(rows)
                        rows, size = [], 0
                yield table(rows)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(records, schema)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to archives and list their records as read back."""
    path = f"{run_folder(spark, 'warc')}/archives"
    write_archives(tables.read(spark, sf_dir, "pages"), path)
    return read_archives(spark, path, with_payload=False).where("problem IS NULL").select(
        page_of(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_of(F.col("refers_to")).alias("refers_to"),
    )
