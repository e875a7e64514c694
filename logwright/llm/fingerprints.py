"""Document fingerprints by winnowing, in Spark's own functions.

Every run of ``GRAM`` words is hashed by rolling: the hash of a run is made of
those of its two halves. Of every ``WINDOW`` neighbouring runs the one with the
lowest hash is chosen, the rightmost of equals, and kept with its position. Two
texts that share ``GRAM + WINDOW - 1`` words in a row therefore share a chosen
hash, and one run is seldom chosen by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 2  # words, a power of two
WINDOW = 4  # neighbouring runs, a power of two; small, so that short texts have several hashes too
PLACE_BITS = 30  # of a chosen run hold its position, which no text exceeds; the others hold its hash
_PLACES = (1 << PLACE_BITS) - 1


def _shifted(values: str, by: int) -> Column:
    return F.slice(values, F.lit(by + 1), F.greatest(F.size(values) - by, F.lit(0)))


def with_winnowed(docs: DataFrame, text: str, out: str) -> DataFrame:
    """``docs`` with column ``out``: the chosen runs of column ``text`` in the
    order of the text, each a long that holds hash and position.

    Words are runs of characters other than white space. A text with fewer than
    ``GRAM`` words has one run, all its words. Null and empty texts, and texts
    of white space, have none.
    """
    hashed = F.transform(F.filter(F.split(text, r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    docs = docs.withColumn(out, F.coalesce(hashed, F.array().cast("array<bigint>")))
    docs = docs.withColumn(f"{out}_size", F.greatest(F.size(out) - (GRAM - 1), F.least(F.size(out), F.lit(1))))
    by = 1
    while by < GRAM:
        pair = lambda a, b: F.xxhash64(a, b)
        docs = docs.withColumn(out, F.zip_with(out, _shifted(out, by), pair))
        by *= 2
    # The place counts down, so that of equal hashes the rightmost is lowest.
    placed = F.transform(F.slice(out, F.lit(1), F.col(f"{out}_size")), lambda h, i: F.shiftleft(F.shiftright(h, PLACE_BITS), PLACE_BITS).bitwiseOR(_PLACES - i))
    docs = docs.withColumn(out, placed)
    by = 1
    while by < WINDOW:
        docs = docs.withColumn(out, F.zip_with(out, _shifted(out, by), lambda a, b: F.least(a, b)))
        by *= 2
    # Windows that reach over the end of the text count only in a text shorter than one.
    whole = F.slice(out, F.lit(1), F.greatest(F.col(f"{out}_size") - (WINDOW - 1), F.least(F.col(f"{out}_size"), F.lit(1))))
    return docs.withColumn(out, F.array_distinct(whole)).drop(f"{out}_size")


def hashes(chosen: str) -> Column:
    """The distinct hashes of chosen runs."""
    return F.array_distinct(F.transform(chosen, lambda x: F.shiftright(x, PLACE_BITS)))


def as_text(chosen: str) -> Column:
    """Chosen runs as ``position:hash`` pairs, separated by spaces."""
    return F.array_join(
        F.transform(chosen, lambda x: F.concat(_PLACES - x.bitwiseAND(_PLACES), F.lit(":"), F.hex(F.shiftrightunsigned(x, PLACE_BITS)))), " "
    )


def likeness(one: str, other: str) -> Column:
    """The share of all distinct hashes that two texts have in common; 1 for
    two texts without any."""
    shared = F.size(F.array_intersect(one, other))
    union = F.size(one) + F.size(other) - shared
    return F.when(union == 0, 1.0).otherwise(shared / union)


def fingerprint(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with column ``fingerprint``, which replaces one of that name.
    Equal texts have equal fingerprints."""
    marked = with_winnowed(docs.drop("fingerprint"), text_column, "_chosen")
    return marked.withColumn("fingerprint", as_text("_chosen")).drop("_chosen")


def compare_versions(versions: DataFrame) -> DataFrame:
    """How alike each text is to its edited version and to the next text.

    ``versions`` has ``doc_id``, ``text``, ``edited`` and ``next_text``. Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints,
    ``near_edited`` and ``near_next``. Null texts count as empty; rows are
    neither joined nor dropped.
    """
    out = versions.select("doc_id", *(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "edited", "next_text")))
    out = out.select("*", F.char_length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    for column, chosen in (("text", "own"), ("edited", "changed"), ("next_text", "following")):
        out = with_winnowed(out, column, chosen).drop(column)
    out = out.select(
        "doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"), as_text("changed").alias("edited_fingerprint"),
        *(hashes(c).alias(c) for c in ("own", "changed", "following")),
    )
    return out.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("own", "changed").alias("near_edited"), likeness("own", "following").alias("near_next"),
    )
