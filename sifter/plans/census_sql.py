"""DuckDB SQL stating what the census jobs return, for tests of those jobs."""

from __future__ import annotations

from sifter.plans.sql_text import WS, as_float, good_float, is_number

_COLUMNS = [
    "age", "workclass", "fnlwgt", "education", "educationnum", "maritalstatus", "occupation",
    "relationship", "race", "sex", "capitalgain", "capitalloss", "hoursperweek",
    "nativecountry", "class",
]
_NUMERIC = ["age", "educationnum", "capitalgain", "capitalloss", "hoursperweek"]
_CATEGORICAL = ["workclass", "maritalstatus", "occupation", "relationship", "race", "sex", "nativecountry"]
_AUDITED = ["age", "fnlwgt", "educationnum", "capitalgain", "capitalloss", "hoursperweek"]
_CODED = [*_CATEGORICAL, "band"]

_BAND = f"regexp_replace(regexp_replace(class, '^{WS}+|{WS}+$', '', 'g'), '\\.$', '')"
_CLEAN_WHERE = " AND ".join([f"{c} IS NOT NULL" for c in _COLUMNS] + [good_float(c) for c in _NUMERIC])


def _clean(table: str, split: str) -> str:
    return f"""SELECT '{split}' AS split, {", ".join(f"{as_float(c)} AS {c}" for c in _NUMERIC)},
       {", ".join(_CATEGORICAL)}, {_BAND} AS band, class
FROM {table} WHERE {_CLEAN_WHERE}"""


_CLEAN_BOTH = f"({_clean('census_train', 'train')} UNION ALL {_clean('census_test', 'test')})"

CENSUS_CLEAN_SQL = f"""
SELECT split, {", ".join(_NUMERIC)}, {", ".join(_CATEGORICAL)}, band FROM {_CLEAN_BOTH}
"""

CENSUS_PARSE_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {is_number(c)}) AS unparsable
FROM {t}"""
    for t in ("census_train", "census_test")
    for c in _AUDITED
)

CENSUS_BAND_PREVALENCE_SQL = f"""
SELECT CASE split WHEN 'train' THEN 'census_train' ELSE 'census_test' END AS table_name, band,
       count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM {_CLEAN_BOTH} GROUP BY split, band
"""


def _stacked(source: str, cols: list[str]) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM {source}" for c in cols)


def _dictionary(source: str, cols: list[str]) -> str:
    return f"""SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS INTEGER) AS code,
       count(*) AS rows
FROM ({_stacked(source, cols)}) GROUP BY column_name, value"""


_TRAIN = f"(SELECT * FROM {_CLEAN_BOTH} WHERE split = 'train')"
_TEST = f"(SELECT * FROM {_CLEAN_BOTH} WHERE split = 'test')"

CENSUS_DICTIONARY_SQL = _dictionary(_TRAIN, _CODED)

CENSUS_UNSEEN_SQL = f"""
SELECT t.column_name, t.value, t.rows AS test_rows
FROM ({_dictionary(_TEST, _CODED)}) t
ANTI JOIN ({_dictionary(_TRAIN, _CODED)}) r ON t.column_name = r.column_name AND t.value = r.value
"""

CENSUS_DRIFT_SQL = f"""
SELECT coalesce(a.column_name, b.column_name) AS column_name, coalesce(a.value, b.value) AS value,
       a.code AS train_code, b.code AS test_code
FROM ({_dictionary(_TRAIN, [*_CATEGORICAL, 'class'])}) a
FULL OUTER JOIN ({_dictionary(_TEST, [*_CATEGORICAL, 'class'])}) b
  ON a.column_name = b.column_name AND a.value = b.value
WHERE a.code IS DISTINCT FROM b.code
"""

CENSUS_MAJORITY_SQL = f"""
WITH top AS (
  SELECT band FROM {_TRAIN} GROUP BY band ORDER BY count(*) DESC, band LIMIT 1
)
SELECT s.split, (SELECT band FROM top) AS majority_band, count(c.split) AS rows,
       avg(CASE WHEN c.band = (SELECT band FROM top) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM (VALUES ('train'), ('test')) s(split) LEFT JOIN {_CLEAN_BOTH} c ON c.split = s.split
GROUP BY s.split
"""

_DICT = f"({_dictionary(_TRAIN, _CODED)})"
_SIZES = f"(SELECT column_name, count(*) AS size FROM {_DICT} GROUP BY column_name)"


def _code(col: str) -> str:
    return (
        f"CAST(coalesce((SELECT d.code FROM {_DICT} d WHERE d.column_name = '{col}' AND d.value = c.{col}),"
        f" (SELECT s.size FROM {_SIZES} s WHERE s.column_name = '{col}')) AS FLOAT)"
    )


CENSUS_INDEXED_FEATURES_SQL = f"""
SELECT c.split, {", ".join(f"c.{n}" for n in _NUMERIC)},
       {", ".join(f"{_code(col)} AS {col}_index" for col in _CATEGORICAL)},
       {_code('band')} AS label
FROM {_CLEAN_BOTH} c
"""
