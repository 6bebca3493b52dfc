"""Exact copies: a filter over an immutable snapshot screens the digests of a new batch.

A snapshot of the corpus keeps one row per distinct text (its *buckets*) and,
beside them, static binary fuse filters over 64-bit fingerprints: about nine
bits per text, built once as the snapshot never changes.  The texts of a new
batch are first grouped among themselves.  Those that the filters have never
seen are new; the others may be known and are compared with the exact buckets
by the SHA-256 and length of their bytes.  Texts themselves are never shuffled.

Snapshots can be saved: ``add_new_documents`` screens a batch with the filters
of all earlier ones and adds its new texts as another snapshot.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm import tables

#: Distinct texts behind one filter.  Filters are built and asked one at a time.
TEXTS_PER_FILTER = 8192

FILTER_SCHEMA = "part int, seed long, segment int, segments int, cells binary"


def scrambled(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit mix of unsigned keys and a seed."""
    h = keys + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def cells_of(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three cells in consecutive segments for each key, and its 8-bit check value."""
    h = scrambled(keys, seed)
    first = ((h >> np.uint64(32)) * np.uint64(segments * segment)) >> np.uint64(32)
    low = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((h >> np.uint64(16)) & low)
    third = (first + np.uint64(2 * segment)) ^ (h & low)
    check = (scrambled(h, 1) & np.uint64(255)).astype(np.uint8)
    return np.stack([first, second, third]).astype(np.int64), check


def build_filter(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """A binary fuse filter over distinct unsigned 64-bit keys: seed, segment length, segments, cells.

    Keys that alone own a cell are taken off, again and again, until none is
    left; then cells are filled in reverse, so that the three cells of a key
    XOR to its check value.  A new seed is tried if some keys can't be taken off.
    """
    n = max(len(keys), 2)
    segment = 2 ** int(np.log(n) / np.log(3.33) + 2.25)
    room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
    segments = max(1, int(np.ceil(room / segment)) - 2)
    size = (segments + 2) * segment
    for seed in range(1, 1000):
        cells, check = cells_of(keys, seed, segment, segments)
        left, taken = np.arange(len(keys)), []
        while left.size:
            users = np.bincount(cells[:, left].ravel(), minlength=size)
            alone = users[cells[:, left]] == 1
            free = alone.any(axis=0)
            if not free.any():
                break
            taken.append((left[free], alone.argmax(axis=0)[free]))
            left = left[~free]
        if not left.size:
            table = np.zeros(size, np.uint8)
            for who, own in reversed(taken):
                mine = cells[:, who]
                table[mine[own, np.arange(len(who))]] = check[who] ^ np.bitwise_xor.reduce(table[mine])
            return seed, segment, segments, table.tobytes()
    raise ValueError("no seed gives a filter; the keys are not distinct")


def may_hold(keys: np.ndarray, seed: int, segment: int, segments: int, cells: bytes) -> np.ndarray:
    """False for keys that the filter surely lacks."""
    at, check = cells_of(keys, seed, segment, segments)
    return np.bitwise_xor.reduce(np.frombuffer(cells, np.uint8)[at]) == check


def filter_part(parts: int) -> Column:
    """The filter that a fingerprint belongs to."""
    return F.pmod(F.shiftright("fingerprint", 20), F.lit(parts)).cast("int")


def snapshot_filters(buckets: DataFrame, parts: int) -> DataFrame:
    """Filters over the fingerprints of a snapshot's distinct texts, one row per part."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.unique(rows["fingerprint"].to_numpy(np.int64).view(np.uint64))
        built = build_filter(keys)
        return pd.DataFrame([(int(rows["part"].iloc[0]), *built)], columns=["part", "seed", "segment", "segments", "cells"])

    keyed = buckets.select("fingerprint", filter_part(parts).alias("part"))
    return keyed.groupBy("part").applyInPandas(build, FILTER_SCHEMA)


def screen(groups: DataFrame, filters: DataFrame, parts: int, shares: int) -> DataFrame:
    """Add ``known``: false for texts that the snapshot surely lacks.

    The texts of a part are asked in ``shares``, each with a copy of the part's filter.
    """

    def ask(rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        keys = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
        known = np.zeros(len(rows), bool)
        for f in own.itertuples():
            known |= may_hold(keys, f.seed, f.segment, f.segments, f.cells)
        return rows.drop(columns=["part", "share"]).assign(known=known)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in groups.schema) + ", known boolean"
    share = F.pmod(F.xxhash64("fingerprint"), F.lit(shares)).cast("int")
    keyed = groups.withColumns({"part": filter_part(parts), "share": share})
    copied = filters.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    return keyed.groupBy("part", "share").cogroup(copied.groupBy("part", "share")).applyInPandas(ask, schema)


def digests(documents: DataFrame, incoming: Column) -> DataFrame:
    """What stands for each text: id, SHA-256, byte length, fingerprint, and which batch it is in."""
    text = tables.whole_text()
    return documents.select(
        "doc_id",
        F.unhex(F.sha2(text, 256)).alias("sha256"),
        F.octet_length(text).alias("n_bytes"),
        F.xxhash64(text).alias("fingerprint"),
        F.coalesce(incoming, F.lit(True)).alias("incoming"),
    )


def grouped(rows: DataFrame) -> DataFrame:
    """One row per distinct text, with its number of documents and largest id."""
    return rows.groupBy("sha256", "n_bytes", "fingerprint").agg(
        F.count("*").alias("documents"), F.max("doc_id").alias("last_id")
    )


def copy_groups(rows: DataFrame, texts_per_filter: int = TEXTS_PER_FILTER) -> DataFrame:
    """Groups of equal texts over the snapshot and the incoming batch of ``digests``.

    Returns one row per distinct text: sha256, n_bytes, group_size and keep_id,
    the largest id of the group.
    """
    text = ["sha256", "n_bytes"]
    buckets = grouped(rows.where(~F.col("incoming")))
    batch = grouped(rows.where("incoming"))
    sizes = rows.agg(F.count_if(~F.col("incoming")).alias("held"), F.count_if("incoming").alias("incoming")).first()
    parts = max(1, -(-sizes["held"] // texts_per_filter))
    # A batch may be far larger than the snapshot.
    shares = max(1, -(-sizes["incoming"] // (parts * texts_per_filter)))
    screened = tables.stored(screen(batch, snapshot_filters(buckets, parts), parts, shares), "exact_copies")
    seen = screened.where("known").select(
        *text, F.col("documents").alias("more"), F.col("last_id").alias("later_id")
    )
    size = (F.coalesce("documents", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("group_size")
    checked = buckets.join(seen, text, "full").select(*text, size, F.greatest("last_id", "later_id").alias("keep_id"))
    new = screened.where("not known").select(*text, F.col("documents"), F.col("last_id"))
    return checked.union(new)


def find_copies(documents: DataFrame, incoming: Column, texts_per_filter: int = TEXTS_PER_FILTER) -> DataFrame:
    """Mark exact copies among ``documents``, part of which (``incoming``) is a new batch.

    Texts are equal if their bytes are; null counts as empty.  The largest
    ``doc_id`` of a group stays.  Returns one row per document: doc_id,
    keep_id, group_size, kept, text_sha256 (lower-case hex).  Rows that repeat
    both id and text are copies of each other, and one of them is kept.  A null
    id is kept only if its whole group has none.
    """
    text = ["sha256", "n_bytes"]
    rows = tables.stored(digests(documents, incoming), "exact_copies")
    same = rows.groupBy(*text, "doc_id").count()
    return (
        same.join(copy_groups(rows, texts_per_filter), text)
        .select("*", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("repeat"))
        .select(
            "doc_id",
            "keep_id",
            F.col("group_size").cast("long").alias("group_size"),
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
            F.lower(F.hex("sha256")).alias("text_sha256"),
        )
    )


def newer_half(documents: DataFrame) -> Column:
    """True for ids in the upper half of the id range: the batch that came last."""
    ends = documents.agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).first()
    return F.col("doc_id") > ((ends["least"] or 0) + (ends["most"] or 0)) // 2


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact copies among all documents; the older half of the ids is the snapshot."""
    documents = tables.read(spark, sf_dir, "documents")
    return find_copies(documents, newer_half(documents))


def save_snapshot(buckets: DataFrame, path: str, texts_per_filter: int = TEXTS_PER_FILTER) -> None:
    """Add distinct texts, as from ``grouped``, and filters over them to the saved snapshots at ``path``.

    The filters come last: without them a snapshot doesn't count, so a run that
    was stopped can be run again.
    """
    name = f"snapshot=s-{uuid.uuid4().hex}"
    buckets.write.parquet(f"{path}/buckets/{name}")
    saved = buckets.sparkSession.read.schema(buckets.schema).parquet(f"{path}/buckets/{name}")
    parts = max(1, -(-saved.count() // texts_per_filter))
    snapshot_filters(saved, parts).withColumn("parts", F.lit(parts)).write.parquet(f"{path}/filters/{name}")


def unseen(batch: DataFrame, path: str, texts_per_filter: int = TEXTS_PER_FILTER) -> DataFrame:
    """The texts of ``batch``, as from ``grouped``, that no saved snapshot at ``path`` has."""
    spark = batch.sparkSession
    try:
        filters = spark.read.schema(f"{FILTER_SCHEMA}, parts int, snapshot string").parquet(f"{path}/filters")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return batch
    buckets = spark.read.schema("sha256 binary, n_bytes int, snapshot string").parquet(f"{path}/buckets")
    for snapshot, parts in filters.select("snapshot", "parts").distinct().collect():  # a row per snapshot
        shares = max(1, -(-batch.count() // (parts * texts_per_filter)))
        own = F.col("snapshot") == snapshot
        screened = tables.stored(screen(batch, filters.where(own).drop("parts", "snapshot"), parts, shares), "exact_copies")
        new = screened.where("known").join(buckets.where(own), ["sha256", "n_bytes"], "left_anti")
        batch = tables.stored(screened.where("not known").unionByName(new).drop("known"), "exact_copies")
    return batch


def add_new_documents(documents: DataFrame, path: str, texts_per_filter: int = TEXTS_PER_FILTER) -> DataFrame:
    """One document of each text that no earlier batch had, with the columns of ``documents``.

    ``path`` holds the texts of earlier batches as saved snapshots; the new ones
    are added to it.  Every batch costs a pass over the digests of later ones, so
    many small batches are better saved together.
    """
    batch = grouped(digests(documents, F.lit(True)))
    new = tables.stored(unseen(tables.stored(batch, "exact_copies"), path, texts_per_filter), "exact_copies")
    save_snapshot(new, path, texts_per_filter)
    return rows_of(documents, new.select(F.lower(F.hex("sha256")).alias("text_sha256"), F.col("last_id").alias("doc_id")))


def without_copies(documents: DataFrame) -> DataFrame:
    """The documents that stay, with the columns of ``documents``: one of each distinct text."""
    return rows_of(documents, find_copies(documents, newer_half(documents)).where("kept"))


def rows_of(documents: DataFrame, kept: DataFrame) -> DataFrame:
    """One row of ``documents`` for each text_sha256 and doc_id in ``kept``."""
    row_key = F.concat_ws(":", "text_sha256", "doc_id")
    rows = documents.select(
        F.struct("*").alias("document"), "doc_id", F.sha2(tables.whole_text(), 256).alias("text_sha256")
    )
    return (
        rows.withColumn("row_key", row_key)
        .join(kept.select(row_key.alias("row_key")), "row_key", "left_semi")
        .dropDuplicates(["row_key"])
        .select("document.*")
    )
