"""IPv4 text to number and back.

An address is a sortable number ``a*2^24 + b*2^16 + c*2^8 + d`` in
``[0, 2^32)``. Anything other than four dot-separated groups of one to three
ASCII digits, each at most 255, has no number (IPv6, ``256.1.1.1``,
``1.2.3``, signs, spaces).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DOTTED_QUAD = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"
MAX_IPV4 = 4294967295


def ip_to_number(ip: Column) -> Column:
    """Dotted IPv4 text to a bigint, or null when it is not a valid address."""
    parts = F.split(ip, r"\.", -1)
    octets = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    return F.when(ip.rlike(DOTTED_QUAD) & in_range, number)


def number_to_ip(num: Column) -> Column:
    """Bigint in ``[0, 2^32)`` to dotted form without leading zeros; else null."""
    parts = [
        F.shiftright(num, 24),
        F.shiftright(num, 16).bitwiseAND(255),
        F.shiftright(num, 8).bitwiseAND(255),
        num.bitwiseAND(255),
    ]
    dotted = F.concat_ws(".", *[p.cast("string") for p in parts])
    return F.when((num >= 0) & (num <= MAX_IPV4), dotted)
