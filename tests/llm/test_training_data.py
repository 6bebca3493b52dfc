"""Classifiers on held-out labels; packing, token files and the pipeline on odd rows."""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
import pytest
from corpora import no_documents, odd_documents
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sifter.llm import packing, quality, tables, token_files, toxicity
from sifter.llm.tokenizing import tokenizer_file
from sifter.session import run_folder

PATH = tokenizer_file("word_bpe_49k.json")


@pytest.mark.parametrize(
    ("job", "label", "least"), [(quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.9)]
)
def test_scores_fit_labels_that_were_not_learned(spark, sf001, job, label, least):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).select("doc_id", label)
    found = job(spark, sf001)
    assert found.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    held_out = found.where("held_out").join(labels, "doc_id").toPandas()
    assert (held_out["predicted"] == held_out[label]).mean() >= least


def test_learned_words_do_not_depend_on_how_examples_are_spread(spark):
    # Made-up texts: "window" is as common in other examples as in toxic ones, "grumble" is not.
    rows = [("window grumble", 1)] * 20 + [("window", 0)] * 20 + [("nothing", 0)] * 60
    together = spark.createDataFrame(rows, "text string, label int").coalesce(1)
    apart = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), "text string, label int")
    learned = toxicity.learn_beginnings(together)
    assert "grumble" in learned and "window" not in learned
    assert toxicity.learn_beginnings(apart) == learned


def test_classifiers_without_examples_score_every_text(spark):
    documents = odd_documents(spark)
    labels = spark.createDataFrame([(None, 1, None), (5, 1, 1), (5000, 0, 0)], "doc_id long, quality int, toxic int")
    model = quality.fit_quality(documents, labels)
    assert documents.select(quality.quality_score(model, tables.whole_text()).alias("s")).where("s IS NULL").count() == 0
    clean = toxicity.without_toxic(documents, labels.where("doc_id IS NULL"))
    assert clean.columns == documents.columns and clean.count() == documents.count()
    assert toxicity.without_toxic(no_documents(spark), labels).count() == 0


def expected_ids(documents, end: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(PATH)
    rows = [(r["doc_id"], tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) for r in documents.collect()]
    return [(i, [*ids, end]) for i, ids in rows]


@pytest.mark.parametrize("most_counts", [0, packing.MOST_COUNTS])
def test_packed_pieces_hold_all_ids_without_gaps(spark, monkeypatch, most_counts):
    monkeypatch.setattr(packing, "MOST_COUNTS", most_counts)
    documents = odd_documents(spark)
    rows = packing.pack_documents(documents, PATH, capacity=256).toPandas()
    wanted = sorted(
        (-1 if i is None else i, n // 256, ids[n : n + 256]) for i, ids in expected_ids(documents, 0) for n in range(0, len(ids), 256)
    )
    got = sorted((int(i), int(p), np.frombuffer(x, "<u4").tolist()) for i, p, x in zip(rows["doc_id"].fillna(-1), rows["piece"], rows["ids"], strict=True))
    assert got == wanted
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        ends = own["length"].cumsum()
        assert own["offset"].tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= 256
    assert rows["sequence_id"].nunique() <= 1.02 * rows["length"].sum() / 256 + 1
    assert packing.pack_documents(no_documents(spark), PATH).count() == 0


def test_packing_digests_tell_what_lies_in_the_sequences(spark, sf0001, monkeypatch):
    pack = packing.pack
    whole = packing.document_packing(spark, sf0001).select("doc_id", "piece", "ids_crc32").toPandas()
    pieces = packing.pack_documents(tables.read(spark, sf0001, "documents"), PATH).toPandas()
    wanted = {(r.doc_id, r.piece): zlib.crc32(r.ids) for r in pieces.itertuples()}
    assert {(r.doc_id, r.piece): r.ids_crc32 for r in whole.itertuples()} == wanted
    # Made-up damage: every packed piece holds the same byte.
    monkeypatch.setattr(packing, "pack", lambda *a: pack(*a).withColumn("ids", F.lit(b"\x07")))
    damaged = packing.document_packing(spark, sf0001).select("ids_crc32").distinct().collect()
    assert [r["ids_crc32"] for r in damaged] == [zlib.crc32(b"\x07")]


def test_large_ids_stay_exact_beside_a_null_one(spark):
    documents = spark.createDataFrame([(2**60 + 1, "one"), (None, "two"), (2**60 + 3, "three")], "doc_id long, text string").coalesce(1)
    path = f"{run_folder(spark, 'test')}/{uuid.uuid4().hex}"
    token_files.write_token_files(documents, path, PATH)
    for found in (packing.pack_documents(documents, PATH), token_files.read_token_files(spark, path)):
        assert {r["doc_id"] for r in found.collect()} == {2**60 + 1, None, 2**60 + 3}


def test_patterns_come_near_the_fewest_sequences():
    draw = np.random.default_rng(4)
    lengths = np.clip(draw.lognormal(5.5, 1.2, 40_000).astype(int), 1, 1024)
    counts = np.bincount(lengths, minlength=1025)
    plan = packing.plan_packing(counts, 1024)
    sequence, offset = plan.place(np.arange(counts.sum()))
    length = np.repeat(np.arange(1025), counts)
    assert np.bincount(sequence, length).max() <= 1024 and (offset + length).max() <= 1024
    assert plan.sequences <= 1.005 * lengths.sum() / 1024 + 1


def test_token_files_give_back_every_document_in_order(spark):
    documents = odd_documents(spark)
    path = f"{run_folder(spark, 'test')}/{uuid.uuid4().hex}"
    token_files.write_token_files(documents, path, PATH, ids_per_segment=3000)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    wanted = sorted(expected_ids(documents, 1), key=lambda row: (row[0] is not None, row[0] or 0))
    assert [(r["doc_id"], r["ids"]) for r in rows] == wanted
    start = 0
    for row in rows:
        assert (row["start"], row["n_tokens"]) == (start, len(row["ids"]))
        assert row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4").tobytes())
        start += len(row["ids"])


def test_a_damaged_block_is_noticed():
    row = token_files.segment_row(0, 0, [1], [50], np.arange(50, dtype="<u4"))
    lengths, sizes, checksums, payload = (row[name] for name in ("lengths", "sizes", "checksums", "payload"))
    assert token_files.segment_ids(lengths, sizes, checksums, payload).tolist() == list(range(50))
    with pytest.raises(ValueError, match="checksum"):
        token_files.segment_ids(lengths, sizes, checksums, payload[:-1] + bytes([payload[-1] ^ 1]))


def test_every_stage_of_the_pipeline_takes_odd_documents(spark, sf0001):
    import corpus_pipeline

    documents = odd_documents(spark).withColumn("lang", F.lit("en"))
    kept = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = tables.stored(stage(spark, kept, sf0001), f"test/{name}")
        assert kept.columns == documents.columns and kept.count() > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, sf0001)
    assert packed.where("piece = 0").count() == kept.count()
