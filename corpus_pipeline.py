"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept and returns those
that it keeps, with the columns of ``documents``; the last returns packed
sequences of token ids.  Every stage is written as Parquet and read again, so a
failed run costs one stage and not all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sifter.llm import exact_copies, near_copies, packing, source_mixing, tables, toxicity
from sifter.llm.tokenizing import tokenizer_file


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model, learned from the labelled ones, rejects."""
    return toxicity.without_toxic(docs, tables.read(spark, sf_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each distinct text: the one with the largest doc_id."""
    return exact_copies.without_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_copies.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents until the sources have their target shares of all words."""
    return source_mixing.repeat_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, with their places in sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_copies", remove_copies),
    ("near_copies", remove_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), f"pipeline/{name}")
    return docs
