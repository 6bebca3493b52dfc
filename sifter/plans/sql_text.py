"""Shared DuckDB SQL fragments for the statements of what the jobs return."""

from __future__ import annotations

# ASCII white space as a regular-expression class, and a number as the jobs
# define it (surrounding white space allowed).
WS = "[ \\t\\n\\v\\f\\r]"
NUMBER = (
    f"^{WS}*(?:[+-]?(?:[0-9]+(?:\\.[0-9]*)?)(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|NaN){WS}*$"
)


def is_number(col: str) -> str:
    return f"coalesce(regexp_matches({col}, '{NUMBER}'), false)"


def as_float(col: str) -> str:
    return f"TRY_CAST(regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g') AS FLOAT)"


def good_float(col: str) -> str:
    return f"({is_number(col)} AND NOT isnan({as_float(col)}))"


def draw(salt: str, key_sql: str) -> str:
    return f"(CAST('0x' || substr(md5('{salt}:' || {key_sql}), 1, 8) AS BIGINT) / 4294967296e0)"


def tokens(col: str) -> str:
    """Lower-cased tokens split at each ASCII white-space character, trailing empties dropped."""
    return (
        f"CASE WHEN regexp_matches({col}, '^{WS}+$') THEN []::VARCHAR[] "
        f"ELSE string_split_regex(regexp_replace(lower({col}), '{WS}+$', ''), '{WS}') END"
    )
