"""Web archives: exact round trips, and what is saved from damaged ones."""

from __future__ import annotations

import gzip
import os
from base64 import b32encode
from collections import defaultdict
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from sifter.llm import warc
from sifter.session import run_folder

# Made-up pages; the last column clashes with a name that the writer uses.
PAGES = [(i, f"http://a.example/{i}", f"<p>page {i % 7} é" * (i % 7 + 1), "x") for i in range(60)]
PAGES += [
    (100, None, None, None), (101, "http://b.example/ with\r\nbreak: x", "", None), (3_000_000_000, "", "\r\n\r\nWARC/1.0\r\n", None),
    (2**60 + 1, "http://c.example", "wide", None), (2**60 + 3, "http://c.example", "wide", None),
    (-5, "http://d.example", "x" * 300_000, None), (None, "http://e.example", "no id", None), (None, None, None, None),
    PAGES[3], PAGES[3], PAGES[5],
]
SCHEMA = "page_id long, url string, html string, content string"


def number(record_id: str | None) -> int | None:
    text = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(text) if text else None


@pytest.mark.parametrize("archive_bytes", [2000, 10**8])
def test_pages_come_back_and_each_payload_is_stored_once(spark, archive_bytes):
    path = f"{run_folder(spark, 'test')}/archives"
    warc.write_archives(spark.createDataFrame(PAGES, SCHEMA), path, archive_bytes=archive_bytes)
    rows = warc.read_archives(spark, path).collect()
    assert {r["problem"] for r in rows} == {None}
    by_payload = defaultdict(list)
    for page_id, _, html, _ in PAGES:
        by_payload[(html or "").encode()].append(page_id)
    want = []
    for payload, ids in by_payload.items():
        name, first = b32encode(sha1(payload).digest()).decode(), min((i for i in ids if i is not None), default=None)
        ids.remove(first)
        want += [(first, name, len(payload), "response", None, payload)]
        want += [(i, name, len(payload), "revisit", first, b"") for i in ids]
    got = [
        (number(r["record_id"]), r["payload_digest"], r["payload_bytes"], r["record_type"], number(r["refers_to"]), bytes(r["payload"]))
        for r in rows
    ]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_small_payloads_are_stored_every_time(spark):
    path = f"{run_folder(spark, 'test')}/archives"
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    warc.write_archives(pages, path, least_bytes=3)
    found = warc.read_archives(spark, path, with_payload=False).collect()
    assert {number(r["record_id"]): number(r["refers_to"]) for r in found} == {1: None, 2: None, 3: None, 4: 3}


def test_archives_are_plain_gzip_and_an_empty_table_makes_none(spark):
    path = f"{run_folder(spark, 'test')}/archives"
    warc.write_archives(spark.createDataFrame(PAGES[:4], SCHEMA).coalesce(1), path)
    texts = [gzip.open(os.path.join(path.removeprefix("file:"), name)).read() for name in os.listdir(path.removeprefix("file:")) if name.startswith("part")]
    assert sum(text.count(b"WARC/1.1\r\n") for text in texts) == 4
    empty = f"{run_folder(spark, 'test')}/archives"
    warc.write_archives(spark.createDataFrame([], SCHEMA), empty)
    assert warc.read_archives(spark, empty).count() == 0


def members(n: int) -> list[bytes]:
    payloads = [f"page {i} ".encode() * 50 for i in range(n)]
    return [
        warc.page_member(f"<urn:page:{i}>", "http://a.example", "2020-01-01T00:00:00Z", warc.digest(own), len(own), own)
        for i, own in enumerate(payloads)
    ]


def read(data: bytes) -> tuple[list[int], list[tuple[int, int]]]:
    """Page ids and gaps that are found in an archive."""
    found = list(warc.salvaged(data))
    assert all(bool(problem) != bool(headers) for _, _, problem, headers, _ in found)
    return [number(h["warc-record-id"]) for *_, h, _ in found if h], [(b, e) for b, e, problem, *_ in found if problem]


@pytest.mark.parametrize("zipped", [True, False])
def test_records_after_damage_are_saved(zipped):
    # Deliberately corrupted archives: a byte changed, a piece lost, the end cut off, noise put in.
    parts = members(6) if zipped else [gzip.decompress(part) for part in members(6)]
    data, begin = b"".join(parts), sum(map(len, parts[:2]))
    end, middle = begin + len(parts[2]), begin + len(parts[2]) // 2
    assert read(data) == ([0, 1, 2, 3, 4, 5], [])
    for changed in (begin, middle):
        broken = data[:changed] + bytes([data[changed] ^ 0x55]) + data[changed + 1 :]
        assert read(broken) == ([0, 1, 3, 4, 5], [(begin, end)])
    assert read(data[:middle] + data[middle + 9 :]) == ([0, 1, 3, 4, 5], [(begin, end - 9)])
    assert read(data[:-20]) == ([0, 1, 2, 3, 4], [(len(data) - len(parts[5]), len(data) - 20)])
    noise = b"noise \x1f\x8b\x08 WARC/1"
    assert read(data[:begin] + noise + data[begin:]) == ([0, 1, 2, 3, 4, 5], [(begin, begin + len(noise))])
    assert read(b"\0\0" + data + b"\r\n\0") == ([0, 1, 2, 3, 4, 5], [])
    assert read(b"no archive at all") == ([], [(0, 17)])


def test_a_damaged_record_within_a_member_costs_that_record():
    parts = [gzip.decompress(part) for part in members(3)]
    parts[1] = parts[1].replace(b"page 1 ", b"page_1 ", 1)  # made-up damage
    data = gzip.compress(b"".join(parts))
    assert read(data) == ([0, 2], [(0, len(data))])


def test_gaps_are_listed_beside_the_records(spark):
    folder = run_folder(spark, "test").removeprefix("file:")
    os.makedirs(folder)
    parts = members(3)
    with open(f"{folder}/one.warc.gz", "wb") as file:
        file.write(parts[0] + parts[1][:-5] + parts[2])
    rows = warc.read_archives(spark, folder).orderBy("begin").select("archive", "begin", "end", F.isnull("problem").alias("fine")).collect()
    size = len(parts[0])
    assert [(r["begin"], r["end"], r["fine"]) for r in rows] == [
        (0, size, True), (size, size + len(parts[1]) - 5, False), (size + len(parts[1]) - 5, size + len(parts[1]) - 5 + len(parts[2]), True)
    ]
    assert rows[0]["archive"].endswith("one.warc.gz")
