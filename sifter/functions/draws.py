"""Reproducible uniform draws from a key.

``uniform_draw(salt, key)`` reads the first 8 hex digits of
``md5(salt || ':' || key)`` as an unsigned integer over 2^32, a number in [0, 1)
that depends only on the key.  Splits built on it are disjoint, exhaustive and
the same however the data is partitioned, and exact repeats of a key always
land on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_draw(salt: str, key: Column) -> Column:
    """The draw as a whole number below 2^32."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def uniform_draw(salt: str, key: Column) -> Column:
    return whole_draw(salt, key) / F.lit(4294967296.0)


def joined_key(columns: list[str], sep: str = "|") -> Column:
    """The raw values of ``columns`` joined by ``sep``, null as empty."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
