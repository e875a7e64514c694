"""Row key of a visit: ``<day>_<CRC-32 of referer+url+ip+ua>``.

The CRC (IEEE) is taken over the UTF-8 bytes of the four parts concatenated
without separators, a null part written as ``null``, and printed as an
unsigned decimal without padding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def visit_crc(referer: Column, url: Column, ip: Column, ua: Column) -> Column:
    parts = [F.coalesce(c, F.lit("null")) for c in (referer, url, ip, ua)]
    return F.crc32(F.concat(*parts).cast("binary"))


def row_key(day: Column, referer: Column, url: Column, ip: Column, ua: Column) -> Column:
    return F.concat(day, F.lit("_"), visit_crc(referer, url, ip, ua).cast("string"))
