"""DuckDB SQL stating what the heart-study jobs return, for tests of those jobs."""

from __future__ import annotations

from sifter.plans.sql_text import as_float, draw, good_float, is_number

_COLUMNS = [
    "male", "age", "education", "currentSmoker", "cigsPerDay", "BPMeds", "prevalentStroke",
    "prevalentHyp", "diabetes", "totChol", "sysBP", "diaBP", "BMI", "heartRate", "glucose",
    "TenYearCHD",
]
_KEPT = [c for c in _COLUMNS if c != "education"]
_CLEAN_WHERE = " AND ".join(good_float(c) for c in _KEPT)
_SPLIT_KEY = "concat_ws('|', " + ", ".join(f"coalesce({c}, '')" for c in _COLUMNS) + ")"
HEART_SPLIT_DRAW = draw("split", _SPLIT_KEY)

HEART_CLEAN_SQL = f"""
SELECT {", ".join(f"{as_float(c)} AS {'label' if c == 'TenYearCHD' else c}" for c in _KEPT)}
FROM heart_cohort WHERE {_CLEAN_WHERE}
"""

HEART_CLEAN_WITH_DRAW_SQL = f"""
SELECT {", ".join(f"{as_float(c)} AS {'label' if c == 'TenYearCHD' else c}" for c in _KEPT)},
       {HEART_SPLIT_DRAW} AS draw
FROM heart_cohort WHERE {_CLEAN_WHERE}
"""

HEART_MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(*) FILTER (WHERE {c} = 'NA') AS sentinels,
       count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> 'NA' AND NOT {is_number(c)}) AS unparsable
FROM heart_cohort"""
    for c in _COLUMNS
)

_PRESENT = {c: f"({c} IS NOT NULL AND {c} <> 'NA')" for c in _COLUMNS}
HEART_COMPLETENESS_SQL = f"""
SELECT 'drop_column_first' AS order_name,
       count(*) FILTER (WHERE {" AND ".join(_PRESENT[c] for c in _KEPT)}) AS rows,
       count(*) - rows AS lost FROM heart_cohort
UNION ALL
SELECT 'drop_rows_first', count(*) FILTER (WHERE {" AND ".join(_PRESENT[c] for c in _COLUMNS)}) AS rows,
       count(*) - rows FROM heart_cohort
"""

HEART_SPLIT_COUNTS_SQL = f"""
SELECT CASE WHEN draw < 0.8 THEN 'train' ELSE 'test' END AS split, count(*) AS rows,
       count(*) FILTER (WHERE label = 1) AS positives
FROM ({HEART_CLEAN_WITH_DRAW_SQL}) GROUP BY 1
"""
