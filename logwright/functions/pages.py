"""Page id of a URL: the digits after the first ``topicId=`` that is followed
by at least one ASCII digit, anywhere in the URL (also inside another
parameter's value), case-sensitive, leading zeros kept. No match gives ""."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

PAGE_PARAM = "topicId"


def page_id(url: Column, param: str = PAGE_PARAM) -> Column:
    pattern = re.escape(param) + "=([0-9]+)"
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
