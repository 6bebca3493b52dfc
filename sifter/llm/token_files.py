"""Token ids of a corpus as compressed binary segments, in document order.

A file set is a folder of Parquet files that hold one row per segment:

* ``part``, ``segment``: place of the segment; parts follow each other, and so
  do the segments of a part;
* ``doc_ids``, ``lengths``: its documents and the number of ids of each;
* ``sizes``, ``checksums``: bytes and CRC-32 of each block of coded ids;
* ``payload``: the blocks, one after the other, coded by ``range_coder``.

Documents are never split between segments, so each segment can be read alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sifter.llm import range_coder, tables
from sifter.llm.tokenizing import ID, in_portions, text_encoder, tokenizer_file
from sifter.session import run_folder

END_ID = 1
#: Ids after which a segment is closed.
IDS_PER_SEGMENT = 2048 * range_coder.BLOCK

SEGMENT = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("sizes", pa.list_(pa.int32())), ("checksums", pa.list_(pa.int64())), ("payload", pa.binary()),
])
SEGMENT_SCHEMA = (
    "part int, segment int, doc_ids array<long>, lengths array<long>, "
    "sizes array<int>, checksums array<long>, payload binary"
)


def segment_row(part: int, segment: int, doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> dict:
    """One segment with all its documents."""
    blocks = range_coder.encode(ids)
    return {
        "part": part, "segment": segment, "doc_ids": doc_ids, "lengths": lengths, "sizes": [len(b) for b in blocks],
        "checksums": [zlib.crc32(b) for b in blocks], "payload": b"".join(blocks),
    }


def in_lists(ids: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Ids in a row as lists of the given lengths."""
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype(np.int32), pa.array(ids.view(np.int32)))


def checksums(ids: np.ndarray, lengths: np.ndarray) -> list[int]:
    """CRC-32 of each document's ids as little-endian 32-bit numbers."""
    data, ends = memoryview(ids.astype(ID, copy=False)).cast("B"), np.cumsum(lengths) * ID.itemsize
    return [zlib.crc32(data[end - ID.itemsize * size : end]) for end, size in zip(ends.tolist(), lengths.tolist(), strict=True)]


def segment_ids(lengths: np.ndarray, sizes: np.ndarray, checksums: np.ndarray, payload: bytes) -> np.ndarray:
    """All ids of a segment; a block that was damaged raises an error."""
    ends = np.cumsum(sizes)
    blocks = [payload[end - size : end] for end, size in zip(ends, sizes, strict=True)]
    for block, checksum in zip(blocks, checksums, strict=True):
        if zlib.crc32(block) != checksum:
            raise ValueError("a block of token ids does not match its checksum")
    return range_coder.decode(blocks, int(np.sum(lengths)))


def write_token_files(
    documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, ids_per_segment: int = IDS_PER_SEGMENT
) -> None:
    """Write the ids of all documents (doc_id, text; null text is empty) in ascending order of doc_id.

    ``end_id`` follows each document.  Null ids come first; rows that share an
    id are ordered by text.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, segment = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids, lengths, ids, size = [], [], [], 0
        for rows in (own for batch in batches for own in in_portions(batch, "text")):
            new_ids, sizes = encoder.encode(rows["text"])
            new_ids, sizes = np.insert(new_ids, np.cumsum(sizes), end_id), sizes + 1
            ends, new_docs, start = np.append(0, np.cumsum(sizes)), rows["doc_id"].to_pylist(), 0
            while start < len(new_docs):
                # Up to the document that fills the segment.
                stop = int(np.searchsorted(ends, ends[start] + ids_per_segment - size))
                stop = min(stop, len(new_docs))
                doc_ids += new_docs[start:stop]
                lengths += sizes[start:stop].tolist()
                ids.append(new_ids[ends[start] : ends[stop]])
                size += len(ids[-1])
                if size >= ids_per_segment:
                    row = segment_row(part, segment, doc_ids, lengths, np.concatenate(ids))
                    yield pa.RecordBatch.from_pylist([row], SEGMENT)
                    segment, doc_ids, lengths, ids, size = segment + 1, [], [], [], 0
                start = stop
        if doc_ids:
            yield pa.RecordBatch.from_pylist([segment_row(part, segment, doc_ids, lengths, np.concatenate(ids))], SEGMENT)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), tables.whole_text().alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every document of a file set: doc_id, start, n_tokens, ids_crc32 and, if asked for, its ids.

    ``start`` is the number of ids of all documents before it.
    """
    files = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    sizes = tables.stored(files.select("part", "segment", total.alias("n")), "token_files")
    earlier_part = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier_part), F.lit(0)).alias("before_part")
    )
    earlier = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.join(parts, "part").select(
        "part", "segment", (F.col("before_part") + F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("before")
    )

    def documents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i] for name in batch.schema.names}
                lengths, sizes, sums = (row[name].values.to_numpy() for name in ("lengths", "sizes", "checksums"))
                ids = segment_ids(lengths, sizes, sums, row["payload"].as_py())
                found = {
                    "part": np.full(len(lengths), row["part"].as_py(), np.int32),
                    "segment": np.full(len(lengths), row["segment"].as_py(), np.int32),
                    "doc_id": row["doc_ids"].values, "within": np.cumsum(lengths) - lengths, "n_tokens": lengths,
                    "ids_crc32": checksums(ids, lengths),
                }
                yield pa.RecordBatch.from_pydict(found | {"ids": in_lists(ids, lengths)} if with_ids else found)

    schema = "part int, segment int, doc_id long, within long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return files.mapInArrow(documents_of, schema).join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids
    )


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and list them as read back."""
    path = f"{run_folder(spark, 'token_files')}/ids"
    write_token_files(tables.read(spark, sf_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, path, with_ids=False)
