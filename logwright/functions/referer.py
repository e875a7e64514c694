"""Host of a referring URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def referer_host(referer: Column) -> Column:
    """Text after the first ``://`` up to the next ``/``, ``?``, ``#`` or ``:``,
    ASCII lower-cased; null when the referer has no ``://`` (``-``, empty)."""
    host = F.regexp_extract(referer, r"://([^/?#:]*)", 1)
    return F.when(F.instr(referer, "://") > 0, ascii_lower(host))
