"""DuckDB SQL stating what the comment jobs return, for tests of those jobs."""

from __future__ import annotations

from sifter.plans.sql_text import tokens

_LABELS = ["toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate"]
_VALID = " AND ".join(
    [f"coalesce({c} IN ('0', '1'), false)" for c in _LABELS] + ["id IS NOT NULL", "comment_text IS NOT NULL"]
)
_LABELS_OK = " AND ".join(f"coalesce({c} IN ('0', '1'), false)" for c in _LABELS)

VALID_COMMENTS_SQL = f"""
SELECT id, comment_text, {", ".join(f"CAST({c} AS FLOAT) AS {c}" for c in _LABELS)}
FROM comment_train WHERE {_VALID}
"""

COMMENT_REJECTS_SQL = f"""
SELECT id, comment_text, {", ".join(_LABELS)},
       CASE WHEN NOT ({_LABELS_OK}) THEN 'bad_label' ELSE 'missing_field' END AS reason
FROM comment_train WHERE NOT ({_VALID})
"""

COMPLETE_TEST_COMMENTS_SQL = """
SELECT id, comment_text FROM comment_test WHERE id IS NOT NULL AND comment_text IS NOT NULL
"""

TEST_COMMENT_REJECTS_SQL = """
SELECT id, comment_text, CASE WHEN id IS NULL THEN 'missing_id' ELSE 'missing_text' END AS reason
FROM comment_test WHERE id IS NULL OR comment_text IS NULL
"""

LABEL_PREVALENCE_SQL = f"""
WITH valid AS (SELECT * FROM comment_train WHERE {_VALID}),
counts AS (
  SELECT {" UNION ALL SELECT ".join(f"'{c}' AS label, count(*) AS rows, count(*) FILTER (WHERE {c} = '1') AS positives FROM valid" for c in _LABELS)}
)
SELECT label, rows, positives, CAST(positives AS DOUBLE) / nullif(rows, 0) AS share FROM counts
"""

ID_CONFLICTS_SQL = f"""
WITH valid AS (SELECT * FROM comment_train WHERE {_VALID})
SELECT id, count(*) AS occurrences,
       count(DISTINCT ({", ".join(["comment_text", *_LABELS])})) AS versions,
       count(DISTINCT ({", ".join(["comment_text", *_LABELS])})) > 1 AS conflicting
FROM valid GROUP BY id HAVING count(*) > 1
"""

TEST_TOKENS_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT id, comment_text FROM comment_test WHERE id IS NOT NULL AND comment_text IS NOT NULL
), tok AS (SELECT id, {tokens("comment_text")} AS tokens FROM pairs)
SELECT id, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS position, unnest(tokens) AS token FROM tok
"""

TOKEN_DOC_FREQ_SQL = f"""
WITH valid AS (SELECT * FROM comment_train WHERE {_VALID}),
per_doc AS (SELECT unnest(list_distinct({tokens("comment_text")})) AS token, toxic = '1' AS hit FROM valid)
SELECT token, count(*) AS df, count(*) FILTER (WHERE hit) AS positives FROM per_doc GROUP BY token
"""
