"""Small corpora with odd rows, made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# Two columns clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, score double, kept string"


def odd_documents(spark: SparkSession, n: int = 60, seed: int = 3) -> DataFrame:
    """Documents with null and empty fields, repeats, near copies, one long text and extra columns."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randint(6, 120))) for _ in range(n)]
    rows = [(i, t, f"s{i % 4}", 0.5, "x") for i, t in enumerate(texts)]
    rows += [(100 + i, texts[i], "s1", None, None) for i in range(8)]
    rows += [(200 + i, texts[i] + " tail", "s2", None, None) for i in range(8, 16) if len(texts[i]) > 300]
    rows += [(300, None, None, None, None), (301, "", "s0", None, None), (302, " \n ", "s0", None, None)]
    rows += [(303, "two words", "s3", None, None), (304, "two words", "s3", None, None)]
    rows += [(305, " ".join(draw.choices(words, k=30_000)), "s3", None, None)]
    rows += [rows[0], rows[0], (None, "without an id at all here", "s0", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
