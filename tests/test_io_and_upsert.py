"""CSV round trips, keyed upserts and streaming restarts on built rows."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sifter.operators.upsert import compact, read_current, write_load
from sifter.plans import comments, heart
from sifter.sources.csv import csv_scan, csv_scan_directory, write_csv
from sifter.sources.tables import COMMENT_TEST_COLUMNS, COMMENT_TRAIN_COLUMNS, HEART_COLUMNS, string_schema
from sifter.streaming.ingest import clean_heart_stream, validate_comments_stream
from sifter.streaming.runner import drain
from sifter.streaming.scoring import score_comments_stream

# Made-up comments with awkward text: quotes, line breaks, tabs, padding, nulls.
ODD_COMMENTS = [
    ("1", 'say "hi", ok', "0", "0", "0", "0", "0", "0"),
    ("2", "one\ntwo, more", "1", "0", "1", "0", "0", "0"),
    ("3", "  padded\t\r\n ", " 1", "0", "0", "0", "0", "0"),
    ("4", None, "0", "0", "0", "0", "0", "0"),
    ("5", "", "1.0", "0", "0", "0", "0", None),
    (None, "orphan fragment", "x", None, None, None, None, None),
    ("6", "naïve café 日本 😀", "0", "1", "0", "0", "1", "0"),
]


def _folder() -> str:
    return tempfile.mkdtemp(prefix="sifter-test-")


def test_csv_round_trip_multiline(spark):
    df = spark.createDataFrame(ODD_COMMENTS, string_schema(COMMENT_TRAIN_COLUMNS))
    path = os.path.join(_folder(), "c.csv")
    write_csv(df, path)
    back = csv_scan(spark, path, COMMENT_TRAIN_COLUMNS, multiline=True)
    want = sorted([tuple(None if v == "" else v for v in r) for r in ODD_COMMENTS], key=repr)
    assert sorted([tuple(r) for r in back.collect()], key=repr) == want


def test_csv_default_parsing_splits_records(spark):
    df = spark.createDataFrame(ODD_COMMENTS[:2], string_schema(COMMENT_TRAIN_COLUMNS))
    path = os.path.join(_folder(), "c.csv")
    write_csv(df.coalesce(1), path)
    assert csv_scan(spark, path, COMMENT_TRAIN_COLUMNS).count() == 3


def test_csv_directory_of_files(spark):
    df = spark.range(100).select(F.format_string(" %d", "id").alias("a"), F.lit(" x ").alias("b"))
    folder = os.path.join(_folder(), "d")
    write_csv(df.repartition(3), folder)
    back = csv_scan_directory(spark, folder, ["a", "b"])
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_csv_with_another_header_is_refused(spark):
    path = os.path.join(_folder(), "c.csv")
    write_csv(spark.createDataFrame([("1", "2")], "a string, b string"), path)
    with pytest.raises(Exception, match="header"):
        csv_scan(spark, path, ["b", "a"]).collect()


def test_the_highest_load_wins_in_any_order(spark):
    path = os.path.join(_folder(), "t")
    first = spark.createDataFrame([("a", 1), ("b", 1)], "id string, v int")
    second = spark.createDataFrame([("b", 2), ("c", 2)], "id string, v int")
    want = [("a", 1), ("b", 2), ("c", 2)]
    for rows, load in ((second, 2), (first, 1), (first, 1), (second, 2)):
        write_load(rows, path, load)
    assert sorted(tuple(r) for r in read_current(spark, path, ["id"]).collect()) == want
    compact(spark, path, f"{path}-compact", ["id"], load=2)
    assert sorted(tuple(r) for r in read_current(spark, f"{path}-compact", ["id"]).collect()) == want


def _write_parts(folder: str, columns: list[str], rows: list[tuple], parts: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        chunk = rows[i::parts]
        table = pa.table({c: pa.array([r[j] for r in chunk], pa.string()) for j, c in enumerate(columns)})
        pq.write_table(table, os.path.join(folder, f"part-{i}.parquet"))


def test_heart_stream_resumes_without_loss_or_repeats(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/heart_cohort.parquet").select(*HEART_COLUMNS).collect()]
    base = _folder()
    source, out, ck = f"{base}/in", f"{base}/out", f"{base}/ck"
    _write_parts(source, HEART_COLUMNS, rows[: len(rows) // 2], 2)
    drain(clean_heart_stream(spark, source, out, ck, files_per_trigger=1))
    # More files arrive; the restarted stream picks up only those.
    os.makedirs(source, exist_ok=True)
    rest = rows[len(rows) // 2 :]
    for i in range(2):
        chunk = rest[i::2]
        table = pa.table({c: pa.array([r[j] for r in chunk], pa.string()) for j, c in enumerate(HEART_COLUMNS)})
        pq.write_table(table, os.path.join(source, f"late-{i}.parquet"))
    drain(clean_heart_stream(spark, source, out, ck, files_per_trigger=1))
    drain(clean_heart_stream(spark, source, out, ck))
    streamed = spark.read.parquet(out)
    batch = heart.clean_study(heart.read_heart(spark, f"{sf001}/heart_cohort.parquet"))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_comment_stream_ingest_equals_batch(spark):
    base = _folder()
    _write_parts(f"{base}/in", COMMENT_TRAIN_COLUMNS, ODD_COMMENTS * 2, 3)
    for query in validate_comments_stream(
        spark, f"{base}/in", f"{base}/clean", f"{base}/q", f"{base}/ck", files_per_trigger=1
    ):
        drain(query)
    clean, quarantine = spark.read.parquet(f"{base}/clean"), spark.read.parquet(f"{base}/q")
    raw = spark.createDataFrame(ODD_COMMENTS * 2, string_schema(COMMENT_TRAIN_COLUMNS))
    assert sorted(map(tuple, clean.collect())) == sorted(map(tuple, comments.clean_train(raw).collect()))
    reasons = sorted(r.reason for r in quarantine.collect())
    assert reasons == sorted(["missing_field", "bad_label", "bad_label", "bad_label"] * 2)


def test_scoring_stream_restarts_with_saved_models(spark, sf0001):
    base = _folder()
    train = comments.clean_train(comments.read_train(spark, f"{sf0001}/comment_train.parquet"))
    tests = [tuple(r) for r in comments.read_test(spark, f"{sf0001}/comment_test.parquet").collect()]
    for part in range(2):
        _write_parts(f"{base}/in/{part}", COMMENT_TEST_COLUMNS, tests[part::2], 2)
        models = comments.saved_or_fitted(f"{base}/models", train, ["toxic"])
        drain(score_comments_stream(spark, models, f"{base}/in/*", f"{base}/scores", f"{base}/ck", files_per_trigger=1))
    streamed = {r["id"]: r["toxic"] for r in read_current(spark, f"{base}/scores", ["id"]).collect()}
    complete = comments.complete_rows(comments.read_test(spark, f"{sf0001}/comment_test.parquet"))
    batch = models.score(complete, ["id"]).collect()
    assert streamed.keys() == {r["id"] for r in batch}
    assert all(any(r["toxic"] == streamed[i] for r in batch if r["id"] == i) for i in streamed)
