"""Row validation, quarantine and type cleaning.

All operators are projections and filters, so Catalyst fuses them into the
scan's code-generated stage; label filters written as ``IN`` reach the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sifter.functions.parsing import null_if_sentinel, parse_float


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def labels_valid(labels: list[str], allowed: tuple[str, ...] = ("0", "1")) -> Column:
    """True when every label is exactly one of ``allowed`` (no trimming, case matters)."""
    return _all([F.coalesce(F.col(c).isin(*allowed), F.lit(False)) for c in labels])


def fields_present(cols: list[str]) -> Column:
    return _all([F.col(c).isNotNull() for c in cols])


def filter_valid_labels(
    df: DataFrame,
    labels: list[str],
    allowed: tuple[str, ...] = ("0", "1"),
    required: tuple[str, ...] = (),
) -> DataFrame:
    """Rows whose labels are all exactly an allowed string and whose required fields are set.

    Written as plain ``IN`` tests (a null fails them), so they reach the scan as
    pushed filters.
    """
    in_allowed = _all([F.col(c).isin(*allowed) for c in labels])
    return df.where(in_allowed & fields_present(list(required)))


def label_rejects(
    df: DataFrame,
    labels: list[str],
    allowed: tuple[str, ...] = ("0", "1"),
    required: tuple[str, ...] = (),
) -> DataFrame:
    """The complement of ``filter_valid_labels`` with a ``reason``.

    ``bad_label`` when any label is null or not allowed, else ``missing_field``.
    """
    ok_labels = labels_valid(labels, allowed)
    ok = ok_labels & fields_present(list(required))
    reason = F.when(~ok_labels, F.lit("bad_label")).otherwise(F.lit("missing_field"))
    return df.where(~ok).withColumn("reason", reason)


def sentinel_to_null(df: DataFrame, sentinel: str, cols: list[str]) -> DataFrame:
    """Turn exact, case-sensitive ``sentinel`` values of ``cols`` into null."""
    return df.withColumns({c: null_if_sentinel(c, sentinel) for c in cols})


def parse_complete_rows(df: DataFrame, numeric: list[str], complete: list[str]) -> DataFrame:
    """Rows without null in ``complete``, whose ``numeric`` text columns are all numbers.

    Numbers become 32-bit floats in place.  NaN counts as missing.
    """
    parsed = df.dropna(subset=complete).withColumns({c: parse_float(c, keep_nan=False) for c in numeric})
    return parsed.dropna(subset=numeric)


def require_columns(df: DataFrame, cols: list[str]) -> None:
    """Raise an error that names the columns a table lacks."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"the table has no column {', '.join(missing)}; it has {', '.join(df.columns)}")
