"""Browser and operating system of a user-agent string.

Rules are tried in order and the first match wins, because one agent string
often names several browsers (an Edge agent also says Chrome and Safari).
All tests are case-sensitive substrings except the crawler test, which looks
for ``bot``, ``spider`` or ``crawl`` in the lower-cased agent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"
ROBOT = "Robot"

# (label, substrings) in priority order, after the crawler test.
BROWSER_RULES = [
    ("Sogou Explorer", ["MetaSr"]),
    ("Edge", ["Edg/", "Edge/"]),
    ("Opera", ["OPR/", "Opera"]),
    ("Firefox", ["Firefox/"]),
    ("Chrome", ["Chrome/"]),
    ("Safari", ["Safari/"]),
    ("IE", ["MSIE", "Trident/"]),
    ("Library", ["CFNetwork", "Go-http-client", "curl"]),
]
ROBOT_WORDS = ["bot", "spider", "crawl"]

OS_RULES = [
    ("Windows", ["Windows"]),
    ("Android", ["Android"]),
    ("iOS", ["iPhone", "iPad"]),
    ("macOS", ["Mac OS X"]),
    ("Darwin", ["Darwin"]),
    ("Linux", ["Linux"]),
]

# Version patterns; group 1 is the version. Versions are informative only.
BROWSER_VERSION_PATTERNS = {
    "Sogou Explorer": r"MetaSr ([0-9][0-9.]*)",
    "Edge": r"Edge?/([0-9][0-9.]*)",
    "Opera": r"(?:OPR|Opera)/([0-9][0-9.]*)",
    "Firefox": r"Firefox/([0-9][0-9.]*)",
    "Chrome": r"Chrome/([0-9][0-9.]*)",
    "Safari": r"Version/([0-9][0-9.]*)",
    "IE": r"(?:MSIE |rv:)([0-9][0-9.]*)",
    "Library": r"(?:CFNetwork|Go-http-client|curl)/([0-9][0-9.]*)",
    "Robot": r"(?i)(?:bot|spider|crawl)[A-Za-z]*/([0-9][0-9.]*)",
}
OS_VERSION_PATTERNS = {
    "Windows": r"Windows NT ([0-9][0-9.]*)",
    "Android": r"Android ([0-9][0-9.]*)",
    "iOS": r"OS ([0-9][0-9_]*) like Mac OS X",
    "macOS": r"Mac OS X ([0-9][0-9_.]*)",
    "Darwin": r"Darwin/([0-9][0-9.]*)",
}


def _any(ua: Column, needles) -> Column:
    cond = ua.contains(needles[0])
    for n in needles[1:]:
        cond = cond | ua.contains(n)
    return cond


def browser_name(ua: Column) -> Column:
    lowered = F.lower(ua)
    expr = F.when(_any(lowered, ROBOT_WORDS), F.lit(ROBOT))
    for label, needles in BROWSER_RULES:
        expr = expr.when(_any(ua, needles), F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN))


def os_name(ua: Column) -> Column:
    expr = None
    for label, needles in OS_RULES:
        cond = _any(ua, needles)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN))


def _raw_version(ua: Column, name: Column, patterns: dict[str, str]) -> Column:
    """The version text matched for ``name``'s pattern ("" when none)."""
    expr = None
    for label, pattern in patterns.items():
        v = F.regexp_extract(ua, pattern, 1)
        expr = F.when(name == label, v) if expr is None else expr.when(name == label, v)
    return expr


def raw_browser_version(ua: Column, name: Column) -> Column:
    return _raw_version(ua, name, BROWSER_VERSION_PATTERNS)


def raw_os_version(ua: Column, name: Column) -> Column:
    return _raw_version(ua, name, OS_VERSION_PATTERNS)


def clean_version(raw: Column) -> Column:
    """Null for no version; underscores (``10_15_7``) become dots."""
    return F.translate(F.nullif(raw, F.lit("")), "_", ".")


def browser_version(ua: Column, name: Column) -> Column:
    return clean_version(raw_browser_version(ua, name))


def os_version(ua: Column, name: Column) -> Column:
    return clean_version(raw_os_version(ua, name))
