"""Each job that SQL can state is compared with the DuckDB SQL written for it.

Runs on the sf0.01 tables and on the small tables full of nulls, repeats and
repeated keys.
"""

from __future__ import annotations

import pytest

from row_comparison import assert_same_rows, duck

from sifter.plans import census, census_sql, comments, comments_sql, heart, heart_sql
from sifter.streaming import jobs as streams

CASES = [
    ("comment_label_ingest", comments.label_ingest, comments_sql.VALID_COMMENTS_SQL),
    ("comment_label_rejects", comments.label_rejects_table, comments_sql.COMMENT_REJECTS_SQL),
    ("comment_test_ingest", comments.test_ingest, comments_sql.COMPLETE_TEST_COMMENTS_SQL),
    ("comment_test_rejects", comments.test_rejects_table, comments_sql.TEST_COMMENT_REJECTS_SQL),
    ("comment_label_prevalence", comments.label_prevalence, comments_sql.LABEL_PREVALENCE_SQL),
    ("comment_id_conflicts", comments.id_conflicts, comments_sql.ID_CONFLICTS_SQL),
    ("comment_tokenize", comments.tokenize_test, comments_sql.TEST_TOKENS_SQL),
    ("comment_token_doc_freq", comments.token_doc_freq, comments_sql.TOKEN_DOC_FREQ_SQL),
    ("heart_cohort_ingest", heart.cohort_ingest, heart_sql.HEART_CLEAN_SQL),
    ("heart_missing_profile", heart.missing_profile, heart_sql.HEART_MISSING_PROFILE_SQL),
    ("heart_completeness_by_order", heart.completeness_by_order, heart_sql.HEART_COMPLETENESS_SQL),
    ("heart_split_counts", heart.split_counts, heart_sql.HEART_SPLIT_COUNTS_SQL),
    ("census_ingest", census.census_ingest, census_sql.CENSUS_CLEAN_SQL),
    ("census_numeric_parse_audit", census.numeric_parse_audit, census_sql.CENSUS_PARSE_AUDIT_SQL),
    ("census_band_prevalence", census.band_prevalence, census_sql.CENSUS_BAND_PREVALENCE_SQL),
    ("census_category_dictionary", census.category_dictionary_table, census_sql.CENSUS_DICTIONARY_SQL),
    ("census_unseen_categories", census.unseen_categories, census_sql.CENSUS_UNSEEN_SQL),
    ("census_dictionary_drift", census.dictionary_drift, census_sql.CENSUS_DRIFT_SQL),
    ("census_majority_baseline", census.majority_baseline, census_sql.CENSUS_MAJORITY_SQL),
    ("census_indexed_features", census.indexed_features, census_sql.CENSUS_INDEXED_FEATURES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_sf001(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_streaming_ingest_equals_batch_sql(spark, sf001):
    con = duck(sf001)
    assert_same_rows(streams.heart_cohort_stream_ingest(spark, sf001), con, heart_sql.HEART_CLEAN_SQL)
    assert_same_rows(streams.comment_label_stream_ingest(spark, sf001), con, comments_sql.VALID_COMMENTS_SQL)
