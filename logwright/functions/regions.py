"""Split a free-text location into country, province and city.

The first matching rule wins ("through X" keeps the text up to and including
the first X, and gives null when there is no X or X is the first remaining
character):

1. address null or blank: all null
2. location null, empty, ``局域网`` (LAN), or starting with ``CZ88`` once
   trimmed: 中国, 上海市, null
3. first ``省`` (province) after the first character: 中国, text through 省,
   the rest through ``市`` (city)
4. one character long: all null
5. starts with 内蒙: 中国, 内蒙古自治区, skip 3 characters then through 市
6. starts with 广西, 西藏, 宁夏 or 新疆: 中国, that prefix, skip 2 then through 市
7. starts with 上海, 北京, 重庆 or 天津: 中国, prefix + 市, skip 3 then through ``区``
8. starts with 香港 or 澳门: 中国, prefix + 特别行政区, null
9. anything else (a foreign country, the miss marker): location, null, null
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CHINA = "中国"
LAN = "局域网"
DEFAULT_PROVINCE = "上海市"
INNER_MONGOLIA_PREFIX = "内蒙"
INNER_MONGOLIA = "内蒙古自治区"
AUTONOMOUS_REGIONS = ["广西", "西藏", "宁夏", "新疆"]
MUNICIPALITIES = ["上海", "北京", "重庆", "天津"]
SPECIAL_REGIONS = ["香港", "澳门"]
PROVINCE_MARK = "省"
CITY_MARK = "市"
DISTRICT_MARK = "区"
MUNICIPALITY_SUFFIX = "市"
SPECIAL_REGION_SUFFIX = "特别行政区"


def _through(rest: Column, mark: str) -> Column:
    """Prefix of ``rest`` up to and including the first ``mark``; null when
    ``mark`` is absent or the first character."""
    pos = F.instr(rest, mark)
    return F.when(pos > 1, rest.substr(F.lit(1), pos))


def _skip(text: Column, n: int) -> Column:
    return text.substr(F.lit(n + 1), F.lit(1 << 30))


def region(ip: Column, location: Column) -> Column:
    """Struct ``(country, province, city)`` for an address and its location."""
    loc = location
    blank_ip = ip.isNull() | ip.rlike(r"^[\x00-\x20]*\z")
    default = (
        loc.isNull() | (loc == F.lit("")) | (loc == F.lit(LAN)) | loc.rlike(r"^[\x00-\x20]*CZ88")
    )
    prov_pos = F.instr(loc, PROVINCE_MARK)
    prefix2 = loc.substr(1, 2)
    null = F.lit(None).cast("string")

    def s(country, province, city):
        return F.struct(
            country.alias("country"), province.alias("province"), city.alias("city")
        )

    china = F.lit(CHINA)
    return (
        F.when(blank_ip, s(null, null, null))
        .when(default, s(china, F.lit(DEFAULT_PROVINCE), null))
        .when(
            prov_pos > 1,
            s(
                china,
                loc.substr(F.lit(1), prov_pos),
                _through(loc.substr(prov_pos + 1, F.lit(1 << 30)), CITY_MARK),
            ),
        )
        .when(F.length(loc) == 1, s(null, null, null))
        .when(
            prefix2 == F.lit(INNER_MONGOLIA_PREFIX),
            s(china, F.lit(INNER_MONGOLIA), _through(_skip(loc, 3), CITY_MARK)),
        )
        .when(
            prefix2.isin(AUTONOMOUS_REGIONS),
            s(china, prefix2, _through(_skip(loc, 2), CITY_MARK)),
        )
        .when(
            prefix2.isin(MUNICIPALITIES),
            s(
                china,
                F.concat(prefix2, F.lit(MUNICIPALITY_SUFFIX)),
                _through(_skip(loc, 3), DISTRICT_MARK),
            ),
        )
        .when(
            prefix2.isin(SPECIAL_REGIONS),
            s(china, F.concat(prefix2, F.lit(SPECIAL_REGION_SUFFIX)), null),
        )
        .otherwise(s(loc, null, null))
    )
