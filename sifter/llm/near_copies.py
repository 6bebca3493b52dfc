"""Near copies: documents whose multisets of five-word shingles overlap by 0.8 or more.

1. Every distinct text gets a weighted MinHash signature.  Its places are cut
   into bands, and texts that agree in a whole band share a *bucket*.
2. In each bucket the text that shares most buckets with others is the *hub*:
   in a family of copies, that is the one closest to all.  Every text is
   compared with the hubs of its buckets, so a bucket of n texts costs n
   comparisons however many copies it holds.
3. Verified links join texts into classes.  What is left to find are links
   between classes that share a bucket.  All shingles get one order, rare ones
   first.  Two texts that overlap by 0.8 share a shingle among the first fifth of
   each, and from where they first meet enough must be left of both.  A shingle
   that only one class has can't be shared with another.  So texts with much of
   their own are compared with none, however many others they resemble.

Only small rows are shuffled for 1 and 2; shingles are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm import tables, tokenizing
from sifter.llm.bag_minhash import PLACES, scrambled, shingles, signatures
from sifter.llm.components import connected_components

SIMILARITY = 0.8
PLACES_PER_BAND = 5
BANDS = PLACES // PLACES_PER_BAND
#: Of 100 one-bit samples of two signatures, 10 differ on average at a similarity
#: of 0.8, with a standard deviation of 3, and 50 for unrelated texts.
MOST_DIFFERING_BITS = 24
BYTES_AT_ONCE = 500_000
#: More than rounding can change in a number of shingles.
ROUNDING = 1e-6

SIGNED = "bands array<long>, sketch_1 long, sketch_2 long"


def in_portions(texts: pa.Array) -> Iterator[list[str]]:
    """Texts in order, cut into lists of bounded length in bytes; a longer text stands alone."""
    for part in tokenizing.in_portions(pa.RecordBatch.from_arrays([texts], ["text"]), "text", BYTES_AT_ONCE):
        yield part["text"].to_pylist()


def in_lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Numbers in a row as lists of the given sizes."""
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), pa.array(values.view(np.int64)))


def bands_and_sketch(texts: list[str]) -> pa.StructArray:
    """Band keys and one bit of each place of the signatures; no bands for texts without words."""
    places, sizes = signatures(texts)
    mixed = scrambled(places.view(np.uint32).astype(np.uint64) + np.arange(PLACES, dtype=np.uint64))
    keys = scrambled(mixed.reshape(len(texts), BANDS, PLACES_PER_BAND).sum(axis=2, dtype=np.uint64))
    bits = (mixed & np.uint64(1)) << (np.arange(PLACES, dtype=np.uint64) % np.uint64(PLACES // 2))
    halves = bits.reshape(len(texts), 2, PLACES // 2).sum(axis=2, dtype=np.uint64).view(np.int64)
    held = sizes > 0
    bands = in_lists(keys[held].reshape(-1), BANDS * held)
    return pa.StructArray.from_arrays([bands, pa.array(halves[:, 0]), pa.array(halves[:, 1])], ["bands", "sketch_1", "sketch_2"])


def sign(texts: pa.Array) -> pa.Array:
    """Bands and sketches of a column of texts."""
    return pa.concat_arrays([bands_and_sketch(own) for own in in_portions(texts)] or [bands_and_sketch([])])


def numbered_shingles(texts: pa.Array) -> pa.Array:
    """Each text's shingles as distinct numbers: the n-th occurrence of one differs from the others.

    So the overlap of two multisets is the overlap of two sets of numbers.
    """
    found = [in_lists(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for own in in_portions(texts):
        text, shingle = shingles(own)
        order = np.lexsort((shingle, text))
        text, shingle = text[order], shingle[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
        place = np.arange(len(text))
        occurrence = place - np.maximum.accumulate(np.where(new, place, 0))
        numbers = scrambled(shingle + occurrence.astype(np.uint64))
        found.append(in_lists(numbers, np.bincount(text, minlength=len(own))))
    return pa.concat_arrays(found)


def differing_bits(left: str, right: str) -> Column:
    """Bits in which two sketches differ."""
    return sum(
        F.bit_count(F.col(f"{left}.sketch_{i}").bitwiseXOR(F.col(f"{right}.sketch_{i}"))) for i in (1, 2)
    )


def bucket_members(signed: DataFrame) -> DataFrame:
    """One row per text and bucket that it shares with another text."""
    members = signed.select("node", "sketch_1", "sketch_2", F.explode("bands").alias("band_key"))
    members = members.withColumn("bucket", F.col("band_key")).drop("band_key")
    shared = members.groupBy("bucket").count().where("count > 1")
    return members.join(shared, "bucket")


def bucket_hubs(members: DataFrame) -> DataFrame:
    """The text of each bucket that meets the most other texts in all its buckets."""
    meets = members.groupBy("node").agg(F.sum("count").alias("meets"))
    best = F.max(F.struct("meets", "node", "sketch_1", "sketch_2"))
    return members.join(meets, "node").groupBy("bucket").agg(best.alias("hub")).select("bucket", "hub.*").drop("meets")


def alike(pairs: DataFrame, contents: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingles overlap enough; ``contents`` has node and shingles."""
    left = contents.select(F.col("node").alias("a"), F.col("shingles").alias("own"))
    right = contents.select(F.col("node").alias("b"), F.col("shingles").alias("other"))
    common = F.size(F.array_intersect("own", "other"))
    either = F.size("own") + F.size("other") - common
    return pairs.join(left, "a").join(right, "b").where(common >= F.lit(similarity) * either).select("a", "b")


def first_shingles(held: DataFrame, similarity: float) -> DataFrame:
    """The shingles by which texts of different classes can find each other.

    ``held`` has node, component and shingles.  Returns node, shingle, size (of
    the text) and rest: how many of its shingles come after this one.
    """
    spreads = int(held.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    each = held.select(
        "node", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"),
        F.pmod("node", F.lit(spreads)).alias("spread"),
    )
    # A shingle that very many texts have is counted, and handed back, in one row per spread.
    spread_use = each.groupBy("shingle", "spread").agg(
        F.count("*").alias("texts"), F.min("component").alias("least"), F.max("component").alias("most")
    )
    use = spread_use.groupBy("shingle").agg(
        F.sum("texts").alias("texts"), F.min("least").alias("least"), F.max("most").alias("most")
    )
    shared = spread_use.select("shingle", "spread").join(use.where("least < most").select("shingle", "texts"), "shingle")
    ordered = each.join(shared, ["shingle", "spread"]).groupBy("node", "size").agg(
        F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("shared")  # of one text
    )
    # The text's own shingles come first in the order.
    own = F.col("size") - F.size("shared")
    usable = F.col("size") - F.ceil(F.col("size") * similarity - ROUNDING) + 1 - own
    return (
        ordered.withColumns({"own": own, "usable": usable.cast("int")})
        .where("usable > 0")
        .select("node", "size", "own", F.posexplode(F.slice("shared", F.lit(1), F.col("usable"))).alias("place", "found"))
        .select("node", "size", "found.shingle", (F.col("size") - F.col("own") - F.col("place") - 1).alias("rest"))
    )


def pairs_between_classes(held: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of texts of different classes whose shingles may overlap enough; none that do is left out."""
    firsts = first_shingles(held, similarity).join(held.select("node", "component", "sketch_1", "sketch_2"), "node")
    least_common = (F.col("m.size") + F.col("h.size")) * (similarity / (1 + similarity)) - ROUNDING
    may_overlap = (
        (F.col("m.shingle") == F.col("h.shingle")) & (F.col("m.node") < F.col("h.node"))
        & (F.col("m.component") != F.col("h.component"))
        & (F.least("m.size", "h.size") >= F.greatest("m.size", "h.size") * similarity - ROUNDING)
        & (F.least("m.rest", "h.rest") + 1 >= least_common)
        & (differing_bits("m", "h") <= MOST_DIFFERING_BITS)
    )
    return firsts.alias("m").join(firsts.alias("h"), may_overlap).select(
        F.col("m.node").alias("a"), F.col("h.node").alias("b")
    ).distinct()


def text_classes(texts: DataFrame, signed: DataFrame, similarity: float, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Classes of distinct texts (node, component); texts without near copies are left out."""
    members = keep(bucket_members(signed))
    hubs = keep(bucket_hubs(members))
    close = differing_bits("m", "h") <= MOST_DIFFERING_BITS
    to_hub = (F.col("m.bucket") == F.col("h.bucket")) & (F.col("m.node") != F.col("h.node")) & close
    pairs = members.alias("m").join(hubs.alias("h"), to_hub).select(F.col("m.node").alias("a"), F.col("h.node").alias("b"))
    shingled = F.arrow_udf(numbered_shingles, "array<long>")
    contents = keep(
        texts.join(members.select("node").distinct(), "node").dropDuplicates(["node"]).select(
            "node", shingled("text").alias("shingles")
        )
    )
    links = keep(alike(pairs.distinct(), contents, similarity))
    classes = keep(connected_components(links, keep))

    placed = keep(
        members.join(classes, "node", "left").select(
            "node", "bucket", "sketch_1", "sketch_2", F.coalesce("component", "node").alias("component")
        )
    )
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    open_still = placed.join(mixed, "bucket", "left_semi").drop("bucket").distinct()
    held = keep(contents.join(open_still, "node"))
    found = alike(keep(pairs_between_classes(held, similarity)), contents, similarity)
    return connected_components(
        found.union(classes.select(F.col("node").alias("a"), F.col("component").alias("b"))), keep
    )


def find_near_copies(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Classes of near copies, exact copies included.

    Returns one row per document: doc_id, node (a hash of its text), class_id
    (the smallest doc_id of its class), class_size, and kept: true for the
    document that stands for the class.  Classes are closed: a copy of a copy
    belongs to the class.  Null counts as the empty text.  A text of less than
    five words is one shingle; texts without words are copies only if equal.
    """
    with tables.scratch(documents.sparkSession, "near_copies") as keep:
        texts = documents.select("doc_id", tables.whole_text().alias("text")).withColumn("node", F.xxhash64("text"))
        rows = keep(texts.withColumn("signed", F.arrow_udf(sign, SIGNED)("text")).select("doc_id", "node", "signed.*"))
        distinct = rows.dropDuplicates(["node"]).drop("doc_id")
        classes = text_classes(texts.select("node", "text"), distinct, similarity, keep)
        placed = tables.stored(
            rows.select("doc_id", "node").join(classes, "node", "left").select(
                "doc_id", "node", F.coalesce("component", "node").alias("component")
            ),
            "near_copies",
        )
    # Rows that repeat an id and a text are told apart by their number.
    sizes = placed.groupBy("component").agg(
        F.min(F.struct("doc_id", "node")).alias("first"), F.count("*").alias("class_size")
    )
    same = placed.groupBy("component", "node", "doc_id").count()
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("node") == F.col("first.node"))
    return (
        same.join(sizes, "component")
        .select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("count"))).alias("repeat"))
        .select(
            "doc_id", "node", F.col("first.doc_id").alias("class_id"), "class_size",
            (is_first & (F.col("repeat") == 1)).alias("kept"),
        )
    )


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return find_near_copies(tables.read(spark, sf_dir, "documents")).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def without_near_copies(documents: DataFrame) -> DataFrame:
    """One document of each class, with the columns of ``documents``."""
    kept = find_near_copies(documents).where("kept")
    row_key = F.concat_ws(":", "node", "doc_id").alias("row_key")
    rows = documents.select(F.struct("*").alias("document"), "doc_id", F.xxhash64(tables.whole_text()).alias("node"))
    return (
        rows.select("document", row_key)
        .join(kept.select(row_key), "row_key", "left_semi")
        .dropDuplicates(["row_key"])
        .select("document.*")
    )
