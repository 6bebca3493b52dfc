"""Parsing raw text values into numbers.

A value is a number when, after trimming surrounding ASCII white space, it is
an optional sign, digits with an optional fraction and an optional exponent, or
``NaN`` or ``Infinity``.  So ``' 39'`` and ``'1e3'`` parse while ``'na'``,
``'?'``, ``'26,4'`` and ``'1f'`` do not.  Everything is a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters: space, tab, line feed, vertical tab,
# form feed and carriage return.
ASCII_SPACE = "[ \\t\\n\\x0B\\f\\r]"

NUMBER_PATTERN = (
    "^(?:[+-]?[0-9]+(?:\\.[0-9]*)?(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|NaN)$"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same characters as a plain string, for TRIM.
ASCII_SPACE_CHARS = " \t\n\x0b\f\r"


def trim_space(c: str | Column) -> Column:
    """Remove surrounding ASCII white space."""
    return F.trim(_col(c), F.lit(ASCII_SPACE_CHARS))


def parse_float(c: str | Column, dtype: str = "float", keep_nan: bool = True) -> Column:
    """The value as a 32-bit float (or ``dtype``); null when it is not a number.

    With ``keep_nan=False`` a NaN also becomes null, so a cleaning filter needs
    a single null test per column.
    """
    trimmed = trim_space(c)
    parsed = F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast(dtype))
    return parsed if keep_nan else F.nanvl(parsed, F.lit(None).cast(dtype))


def null_if_sentinel(c: str | Column, sentinel: str = "NA") -> Column:
    """Null where the value is exactly ``sentinel`` (case-sensitive), else the value."""
    c = _col(c)
    return F.when(c != F.lit(sentinel), c)
