"""Streaming scoring with models fitted once on a batch table."""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sifter.operators.upsert import write_load
from sifter.plans import census
from sifter.plans.comments import TextModels, complete_rows, one_score_per_id
from sifter.sources.tables import CENSUS_COLUMNS, COMMENT_TEST_COLUMNS, stream_table
from sifter.streaming.runner import start


def score_comments_stream(
    spark: SparkSession,
    models: TextModels,
    source: str,
    output_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Score arriving comments; each micro-batch adds its rows to the keyed table ``output_path``.

    A later micro-batch wins an id, and a replayed one adds the same rows again,
    which changes nothing.  Read with ``sifter.operators.upsert.read_current``.
    """
    complete = complete_rows(stream_table(spark, source, COMMENT_TEST_COLUMNS, files_per_trigger))

    def add_scores(batch: DataFrame, batch_id: int) -> None:
        write_load(one_score_per_id(models, batch), output_path, batch_id)

    return start(complete.writeStream.foreachBatch(add_scores), checkpoint, available_now)


def census_accuracy_stream(
    spark: SparkSession,
    coding: census.Coding,
    model: Model,
    source: str,
    output_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running (rows, correct, accuracy) of ``model`` on arriving census records.

    The counts are a global streaming aggregation whose state lives in the
    checkpoint; each micro-batch adds its one row to ``output_path`` as a load.
    """
    raw = stream_table(spark, source, CENSUS_COLUMNS, files_per_trigger)
    scored = model.transform(coding.apply(census.clean_records(raw)))
    hit = F.when(F.col("label") == F.col("prediction"), 1).otherwise(0)
    counts = scored.agg(F.count(F.lit(1)).alias("rows"), F.sum(hit).cast("bigint").alias("correct"))

    def add_totals(batch: DataFrame, batch_id: int) -> None:
        totals = batch.select("rows", "correct", (F.col("correct") / F.col("rows")).alias("accuracy"))
        write_load(totals, output_path, batch_id)

    return start(counts.writeStream.outputMode("complete").foreachBatch(add_totals), checkpoint, available_now)
