"""Exact and near copies against brute force."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
from corpora import no_documents, odd_documents
from pyspark.sql import functions as F

from sifter.llm import exact_copies, near_copies, tables
from sifter.llm.bag_minhash import signatures
from sifter.llm.components import connected_components
from sifter.session import run_folder


def test_a_filter_holds_its_keys_and_few_others():
    draw = np.random.default_rng(1)
    for n in (0, 1, 2, 10, 5000):
        keys = np.unique(draw.integers(0, 2**63, n).astype(np.uint64))
        built = exact_copies.build_filter(keys)
        assert exact_copies.may_hold(keys, *built).all()
        assert exact_copies.may_hold(draw.integers(0, 2**63, 20_000).astype(np.uint64), *built).mean() < 0.01


def test_exact_copies_equal_grouping_by_text(spark):
    documents = odd_documents(spark)
    rows = [(r["doc_id"], r["text"] or "") for r in documents.collect()]
    sizes = Counter(text for _, text in rows)
    last = {text: max((i for i, t in rows if t == text and i is not None), default=None) for text in sizes}
    want = Counter((i, last[t], sizes[t], hashlib.sha256(t.encode()).hexdigest()) for i, t in rows)
    for incoming in (F.col("doc_id") > 50, F.lit(True), F.lit(False)):
        found = exact_copies.find_copies(documents, incoming, texts_per_filter=16).collect()
        assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == want
        assert sorted(r["text_sha256"] for r in found if r["kept"]) == sorted({w[3] for w in want})


def test_one_row_of_each_text_stays(spark):
    documents = odd_documents(spark)
    kept = exact_copies.without_copies(documents)
    assert kept.columns == documents.columns
    texts = [r["text"] or "" for r in kept.collect()]
    assert sorted(texts) == sorted({r["text"] or "" for r in documents.collect()})


def test_saved_snapshots_screen_later_batches(spark):
    documents = odd_documents(spark)
    path = f"{run_folder(spark, 'test')}/snapshots"
    seen: set[str] = set()
    for turn, batch in enumerate(("doc_id < 40", "doc_id >= 20 OR doc_id IS NULL", "true")):
        rows = documents.where(batch)
        found = exact_copies.add_new_documents(rows, path, texts_per_filter=16)
        assert found.columns == documents.columns
        texts = [r["text"] or "" for r in found.collect()]
        assert sorted(texts) == sorted({r["text"] or "" for r in rows.collect()} - seen)
        seen |= set(texts)
        # What a run leaves that was stopped before its filters were written.
        exact_copies.grouped(exact_copies.digests(documents, F.lit(True))).write.parquet(f"{path}/buckets/snapshot=s-{turn}")
    assert exact_copies.add_new_documents(no_documents(spark), path).count() == 0


def overlap(a: str, b: str) -> float:
    def counted(text: str) -> Counter:
        words = text.lower().split()
        return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()

    x, y = counted(a), counted(b)
    return sum((x & y).values()) / max(sum((x | y).values()), 1)


def test_signatures_estimate_the_multiset_overlap():
    draw = np.random.default_rng(5)
    pairs = []
    for _ in range(300):
        words = [f"w{i}" for i in draw.integers(0, 3000, draw.integers(20, 200))] + ["a b c d e f"] * draw.integers(0, 6)
        other = list(words) + ["a b c d e f"] * draw.integers(0, 4)
        other[draw.integers(len(other))] = "changed"
        pairs.append((" ".join(words), " ".join(other)))
    left, right = (signatures([p[i] for p in pairs])[0] for i in (0, 1))
    error = (left == right).mean(axis=1) - [overlap(a, b) for a, b in pairs]
    assert abs(error.mean()) < 0.01 and np.abs(error).max() < 0.2


def test_components_follow_long_paths(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), lambda df: tables.stored(df, "test")).collect()
    assert {(r["node"], r["component"]) for r in found} == {(i, 0) for i in range(41)} | {(i, 100) for i in (100, 101, 102)}
    assert len(found) == 44


def classes_of_all_pairs(texts: set[str]) -> dict[str, str]:
    """The class of each text, found by comparing every pair."""

    def counted(text: str) -> Counter:
        words = text.lower().split()
        return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()

    bags = {t: counted(t) for t in sorted(texts)}
    group = {t: t for t in texts}
    for (a, x), (b, y) in itertools.combinations(bags.items(), 2):
        common = sum((x & y).values())
        if common and common >= 0.8 * (x.total() + y.total() - common) and group[a] != group[b]:
            old, new = group[a], group[b]
            group = {t: new if g == old else g for t, g in group.items()}
    return group


def family(passage: int, texts: int, seed: int) -> list[str]:
    """Made-up texts that share a passage, each with changes of its own; overlaps spread from 0.3 to 1."""
    draw = random.Random(seed)
    words = [f"p{seed}x{i}" for i in range(passage)]
    found = []
    for n in range(texts):
        own, share = list(words), draw.choice([0.0, 0.01, 0.02, 0.03, 0.05])
        for i in range(passage):
            if draw.random() < share:
                own[i] = f"v{draw.randrange(400)}"
        kind = draw.random()
        if kind < 0.3:
            own += [f"t{n}x{i}" for i in range(draw.randrange(passage // 2))]
        elif kind < 0.6:
            own = own[draw.randrange(passage // 4) :]
        found.append(" ".join(own))
    return found


def test_near_copies_equal_comparing_all_pairs(spark):
    documents = odd_documents(spark)
    members = [(1000 + i, t, "s1", None, None) for i, t in enumerate(family(120, 300, 1) + family(40, 100, 2))]
    for rows in (documents, documents.union(spark.createDataFrame(members, documents.schema))):
        group = classes_of_all_pairs({r["text"] or "" for r in rows.collect()})
        check_classes(rows, group)


def check_classes(documents, group):
    rows = near_copies.find_near_copies(documents).join(
        documents.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("node"), F.coalesce("text", F.lit("")).alias("t")).distinct(),
        "node",
    ).collect()
    assert len(rows) == documents.count()
    assert sum(r["kept"] for r in rows) == len(set(group.values()))
    found = {}
    for r in rows:
        found.setdefault(group[r["t"]], set()).add((r["class_id"], r["class_size"]))
    assert all(len(classes) == 1 for classes in found.values())
    kept = near_copies.without_near_copies(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(group.values()))


def test_texts_with_much_of_their_own_are_compared_with_none(spark):
    # A passage in 400 texts, each with a quarter of its own words: all overlap by 0.6, none by 0.8.
    rows = [(n, n, list(range(300)) + list(range(1000 * n + 1000, 1000 * n + 1100)), 0, 0) for n in range(400)]
    rows += [(1000, 1000, list(range(300)), 0, 0), (1001, 1001, [*range(290), -1], 0, 0)]
    held = spark.createDataFrame(rows, "node long, component long, shingles array<long>, sketch_1 long, sketch_2 long")
    assert [tuple(r) for r in near_copies.pairs_between_classes(held, 0.8).collect()] == [(1000, 1001)]


def test_empty_tables_have_no_copies(spark):
    empty = no_documents(spark)
    assert exact_copies.without_copies(empty).count() == 0
    assert near_copies.without_near_copies(empty).count() == 0


def test_first_load_is_not_screened_in_one_task(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(exact_copies.tables, "stored", lambda df, job: kept.append(df) or df)
    documents = spark.range(2000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        exact_copies.find_copies(documents, F.lit(True), texts_per_filter=100)
        sizes = [row["count"] for row in kept[-1].groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) == 2000
    assert max(sizes) < 1000
