"""Tokenising comment text.

``tokenize`` lower-cases with Spark's locale-independent Unicode mapping and
splits at every single ASCII white-space character.  Empty tokens between
separators (and a leading one) are kept; trailing empty tokens are dropped, so
an all-blank text has no tokens and an empty text has one empty token.  This is
the same split the MLlib ``Tokenizer`` makes, written as a JVM expression so it
stays inside whole-stage code generation and tolerates null text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sifter.functions.parsing import ASCII_SPACE, ASCII_SPACE_CHARS

#: Width of the hashed feature space.
NUM_FEATURES = 262144


def tokenize(text: str | Column) -> Column:
    """Lower-cased tokens of ``text``; null for null text."""
    text = F.col(text) if isinstance(text, str) else text
    stripped = F.rtrim(F.lower(text), F.lit(ASCII_SPACE_CHARS))
    return (
        F.when(text.isNull(), F.lit(None))
        .when((F.length(text) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, ASCII_SPACE))
    )
