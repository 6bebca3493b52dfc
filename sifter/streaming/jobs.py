"""The streaming jobs bound to a folder of tables.

Each watches one table's file as its source, drains what has arrived, and
returns the sink's table.  Outputs and checkpoints go to a fresh run folder
under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sifter.operators.models import fitted, logistic
from sifter.operators.upsert import read_current
from sifter.plans import census
from sifter.plans.comments import clean_train, read_train, saved_or_fitted
from sifter.session import run_folder
from sifter.sources.tables import table_path
from sifter.streaming.ingest import clean_heart_stream, validate_comments_stream
from sifter.streaming.runner import drain
from sifter.streaming.scoring import census_accuracy_stream, score_comments_stream

CONTENT_COLUMNS = [
    "id", "comment_text", "toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate",
]


def heart_cohort_stream_ingest(spark: SparkSession, tables: str) -> DataFrame:
    out = run_folder(spark, "heart_stream")
    drain(clean_heart_stream(spark, table_path(tables, "heart_cohort"), f"{out}/clean", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/clean")


def comment_label_stream_ingest(spark: SparkSession, tables: str) -> DataFrame:
    out = run_folder(spark, "comment_stream_ingest")
    for query in validate_comments_stream(
        spark, table_path(tables, "comment_train"), f"{out}/clean", f"{out}/quarantine", f"{out}/checkpoint"
    ):
        drain(query)
    return spark.read.parquet(f"{out}/clean").select(*CONTENT_COLUMNS)


def comment_score_stream(spark: SparkSession, tables: str) -> DataFrame:
    out = run_folder(spark, "comment_stream_scores")
    train = clean_train(read_train(spark, table_path(tables, "comment_train")))
    # A restarted job finds the models saved and doesn't fit them again.
    models = saved_or_fitted(f"{out}/models", train)
    drain(
        score_comments_stream(spark, models, table_path(tables, "comment_test"), f"{out}/scores", f"{out}/checkpoint")
    )
    return read_current(spark, f"{out}/scores", ["id"])


def census_test_stream_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    out = run_folder(spark, "census_stream_accuracy")
    with census.prepared(*census.clean_pair(spark, tables)) as (coding, train, _):
        model = fitted(logistic("label", reg=0.0), train)
    drain(
        census_accuracy_stream(
            spark, coding, model, table_path(tables, "census_test"), f"{out}/totals", f"{out}/checkpoint"
        )
    )
    return read_current(spark, f"{out}/totals", [])
