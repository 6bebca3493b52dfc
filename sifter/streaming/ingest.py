"""Streaming ingest: the batch cleaning rules applied to files as they arrive.

Each row is judged on its own, so the stream's result over all files equals
the batch job's result over the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sifter.plans.comments import clean_train, train_rejects
from sifter.plans.heart import clean_study
from sifter.sources.tables import COMMENT_TRAIN_COLUMNS, HEART_COLUMNS, stream_table
from sifter.streaming.runner import start


def clean_heart_stream(
    spark: SparkSession,
    source: str,
    output_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append cleaned heart-study rows to a Parquet table (file sink, exactly once)."""
    clean = clean_study(stream_table(spark, source, HEART_COLUMNS, files_per_trigger))
    writer = clean.writeStream.format("parquet").outputMode("append").option("path", output_path)
    return start(writer, checkpoint, available_now)


def validate_comments_stream(
    spark: SparkSession,
    source: str,
    clean_path: str,
    quarantine_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Split arriving labelled comments into clean rows and a quarantine.

    Each output is a stream of its own with a Parquet file sink, which commits
    every micro-batch exactly once.
    """
    raw = stream_table(spark, source, COMMENT_TRAIN_COLUMNS, files_per_trigger)
    queries = []
    for name, rows, path in (
        ("clean", clean_train(raw), clean_path), ("quarantine", train_rejects(raw), quarantine_path)
    ):
        writer = rows.writeStream.format("parquet").outputMode("append").option("path", path)
        queries.append(start(writer, f"{checkpoint}/{name}", available_now))
    return queries
