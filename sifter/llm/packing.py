"""Pack tokenised documents into sequences of fixed capacity by length patterns.

Only the histogram of piece lengths decides how lengths go together, and it has
at most as many entries as a sequence has tokens.  Patterns of up to three
lengths that fill a sequence exactly are enumerated, and non-negative least
squares fits how often to repeat each, so that together they use up the
histogram.  The counts are rounded; what remains is packed by best fit, longest
first.  Each piece then finds its place by its rank among pieces of its length.

Ranks are given while pieces are written: a task counts its own, and only these
counts are summed up over tasks.  Up to MOST_COUNTS of them are sent to all
executors, and no piece has to move.  Beyond that, pieces and counts are joined
by a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sifter.llm import tables
from sifter.llm.tokenizing import ID, in_portions, text_encoder, tokenizer_file

CAPACITY = 2048
END_ID = 0
FITTING_STEPS = 150
#: Counts of some 100 bytes each, in memory.
MOST_COUNTS = 2_000_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, part int, rank long"


def patterns_of(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All patterns of one to three of the given lengths that sum to ``capacity``; 0 fills unused places."""
    there = np.zeros(capacity + 1, bool)
    there[lengths] = True
    there[0] = True
    first = np.flatnonzero(there)
    found = []
    for longest in first[first > 0]:
        middle = first[(first <= longest) & (first >= capacity - longest - first)]
        last = capacity - longest - middle
        fits = (last >= 0) & (last <= middle)
        middle, last = middle[fits], last[fits]
        own = there[last]
        found.append(np.stack([np.full(own.sum(), longest), middle[own], last[own]], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = FITTING_STEPS) -> np.ndarray:
    """Non-negative least squares: repeats of each pattern so that the lengths used come near ``counts``.

    Multiplicative steps keep the repeats non-negative.  They converge to the
    least-squares solution and need only sums over patterns.
    """

    def used(repeats: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(patterns[:, i], repeats, minlength=len(counts)) for i in range(3))
        total[0] = 0.0
        return total

    def over_patterns(values: np.ndarray) -> np.ndarray:
        return values[patterns[:, 0]] + values[patterns[:, 1]] + values[patterns[:, 2]]

    wanted = counts.astype(float)
    wanted[0] = 0.0
    # Every length weighs as its spread, so that rare lengths are met as closely as common ones.
    weight = 1.0 / np.maximum(wanted, 1.0)
    aim = over_patterns(weight * wanted)
    repeats = np.full(len(patterns), wanted.sum() / max(len(patterns), 1) / 3)
    for _ in range(steps):
        repeats *= aim / np.maximum(over_patterns(weight * used(repeats)), 1e-12)
    return repeats


def rounded(patterns: np.ndarray, repeats: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whole repeats that never use more of a length than there is.

    Fractions carry over from each pattern to the next, a similar one, so sums
    are kept.  Then patterns that overdraw a length are reduced in turn.
    """
    whole = np.diff(np.floor(np.cumsum(repeats) + 0.5), prepend=0.0).astype(np.int64)
    left = counts.astype(np.int64).copy()
    for i in np.flatnonzero(whole):
        own, times = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
        whole[i] = min(whole[i], int((left[own] // times).min()))
        left[own] -= times * whole[i]
    return whole


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first, for whole histogram entries at a time: (lengths, repeats)."""
    open_by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for room in sorted(r for r in open_by_room if r >= length):
            while left and open_by_room[room]:
                held, times = open_by_room[room].pop()
                # A group takes as many of this length as its room has places for.
                each = min(room // length, left)
                filled = min(times, left // each)
                if filled < times:
                    open_by_room[room].append((held, times - filled))
                open_by_room[room - each * length].append(((*held, *(length,) * each), filled))
                left -= each * filled
            if not left:
                break
        each = capacity // length
        if left >= each:
            open_by_room[capacity - each * length].append(((length,) * each, left // each))
        if left % each:
            open_by_room[capacity - left % each * length].append(((length,) * (left % each), 1))
    return [group for groups in open_by_room.values() for group in groups]


@dataclass(frozen=True)
class Plan:
    """Places for pieces numbered by length and then by rank within it.

    Run ``i`` starts at piece number ``first_piece[i]``: its pieces go to
    sequences from ``sequence[i]`` on, one in each, at ``offset[i]``.
    """

    first_piece: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece number."""
        run = np.searchsorted(self.first_piece, numbers, side="right") - 1
        return self.sequence[run] + numbers - self.first_piece[run], self.offset[run]


def plan_packing(counts: np.ndarray, capacity: int = CAPACITY) -> Plan:
    """Decide which lengths share sequences; ``counts[n]`` pieces have length ``n``."""
    patterns = patterns_of(np.flatnonzero(counts), capacity)
    repeats = rounded(patterns, fit_repeats(patterns, counts), counts)
    used = repeats > 0
    left = counts.astype(np.int64).copy()
    for i in range(3):
        left -= np.bincount(patterns[used, i], repeats[used], minlength=len(counts)).astype(np.int64)
    left[0] = 0
    groups = [(tuple(p[p > 0].tolist()), int(n)) for p, n in zip(patterns[used], repeats[used], strict=True)]
    groups += best_fit(left, capacity)
    length, sequence, offset, times = [], [], [], []
    sequences = 0
    for lengths, n in groups:
        at = 0
        for own in lengths:
            length.append(own)
            sequence.append(sequences)
            offset.append(at)
            times.append(n)
            at += own
        sequences += n
    order = np.argsort(np.array(length, np.int64), kind="stable")
    sequence, offset, times = (np.array(x, np.int64)[order] for x in (sequence, offset, times))
    return Plan(np.cumsum(times) - times, sequence, offset, sequences)


def ranks(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The rank of each piece among those of its length; ``seen`` counts the ones before and is updated."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=len(seen))
    found = np.empty(len(lengths), np.int64)
    found[order] = np.arange(len(lengths)) - np.repeat(np.cumsum(counts) - counts, counts)
    found += seen[lengths]
    seen += counts
    return found


def tokenised_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut each document's ids, with the end id after them, into pieces of at most ``capacity``.

    ``ids`` holds them as little-endian unsigned 32-bit numbers.
    ``rank`` numbers the pieces of each length within a task, ``part``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = text_encoder(tokenizer), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for rows in (own for batch in batches for own in in_portions(batch, "text")):
            ids, sizes = encoder.encode(rows["text"])
            ids, sizes = np.insert(ids, np.cumsum(sizes), END_ID), sizes + 1
            pieces = -(-sizes // capacity)
            document = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(sizes[document] - start, capacity)
            data, ends = ids.astype(ID, copy=False).tobytes(), np.cumsum(length) * ID.itemsize
            held = [data[end - size : end] for end, size in zip(ends.tolist(), (length * ID.itemsize).tolist(), strict=True)]
            columns = {
                "doc_id": rows["doc_id"].take(pa.array(document)), "piece": piece.astype(np.int32), "start": start,
                "length": length, "ids": pa.array(held, pa.binary()),
                "part": np.full(len(piece), part, np.int32), "rank": ranks(length, seen),
            }
            yield pa.RecordBatch.from_pydict(columns)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), tables.whole_text().alias("text"))
    return texts.mapInArrow(cut, PIECE_SCHEMA)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    ``part`` and ``rank`` must number the pieces of each length, as written by
    ``tokenised_pieces``; other columns pass through.  The places in a sequence
    follow each other without gaps from 0.
    """
    counted = tables.stored(pieces.groupBy("length", "part").count(), "packing")
    histogram = counted.groupBy("length").agg(F.sum("count").alias("count")).toPandas()  # at most ``capacity`` rows
    counts = np.zeros(capacity + 1, np.int64)
    counts[histogram["length"]] = histogram["count"]
    plan = pieces.sparkSession.sparkContext.broadcast(plan_packing(counts, capacity))
    before_length = np.cumsum(counts) - counts
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    if counted.count() <= MOST_COUNTS:
        starts = F.broadcast(starts)

    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.value.place(before_length[length.to_numpy()] + number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = F.pandas_udf(place, "sequence_id long, offset long")("length", F.col("before") + F.col("rank"))
    kept = [name for name in pieces.columns if name not in ("part", "rank")]
    return pieces.join(starts, ["length", "part"]).withColumn("place", placed).select(*kept, "place.sequence_id", "place.offset")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents (doc_id, text; null text is empty) into as few sequences as possible.

    Returns one row per piece: doc_id, piece, start (ids of its document before
    it), length, ids (little-endian unsigned 32-bit numbers), sequence_id and offset.
    Only documents longer than a sequence are cut.
    """
    return pack(tables.stored(tokenised_pieces(documents, tokenizer, capacity), "packing"), capacity)


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in packed training sequences of 2048, with a digest of what lies there."""
    packed = pack_documents(tables.read(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
