"""Space tokenising with the rules of Java's ``String.split(" ")``.

The delimiter is the single space character. Leading and inner empty tokens
are kept and trailing ones are dropped, so an empty string gives one empty
token and a string of only spaces gives none. Tabs and punctuation stay inside
tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(text: Column) -> Column:
    """Array of tokens of ``text`` split on single spaces, trailing empties dropped.

    ``rtrim`` removes only trailing spaces, which are exactly what produces the
    trailing empty tokens. A non-empty string of only spaces yields an empty
    array; ``""`` yields ``[""]``.
    """
    trimmed = F.rtrim(text)
    return F.when(
        (trimmed == F.lit("")) & (text != F.lit("")), F.array().cast("array<string>")
    ).otherwise(F.split(trimmed, " ", -1))


def is_blank(text: Column) -> Column:
    """True for an empty string or one made only of white space."""
    return text.rlike(r"^\s*\z")


def lower_full(text: Column) -> Column:
    """Unicode default full lower-casing (final sigma and dotted capital I
    included), as done by the JVM's ``String.toLowerCase``."""
    return F.lower(text)
