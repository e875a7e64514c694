"""IPv4 range table operations and the address-to-location range join.

The range table has ``begin_ip, end_ip, location, area`` with inclusive,
disjoint bounds. A lookup finds the range containing an address. Spark plans a
bare ``BETWEEN`` join as a nested loop, so each range is exploded over the
``2^16``-address buckets it touches and the join runs on the bucket as an
equi-key with ``BETWEEN`` as a residual condition. Disjoint ranges add at most
65,536 bucket rows in total, so the exploded table stays small and is
broadcast behind an explicit row-count check; above the limit the join
shuffles distinct addresses instead of log rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwright import config
from logwright.functions import on_columns
from logwright.functions.ipaddr import MAX_IPV4, ip_to_number, number_to_ip
from logwright.functions.regions import region

UNKNOWN_LOCATION = "未知国家"
UNKNOWN_AREA = "未知地区"
CZ88_PART = " CZ88.NET"


def _bucket(bound: str, bits: int):
    """The bucket of a bound, which counts as the nearest IPv4 address."""
    return F.shiftright(F.least(F.greatest(F.col(bound), F.lit(0)), F.lit(MAX_IPV4)), bits)


def range_buckets(ranges: DataFrame, bits: int = config.RANGE_BUCKET_BITS) -> DataFrame:
    """Ranges with one row per bucket (``address >> bits``) they touch.

    Bounds are clamped to the IPv4 space so a bad row cannot explode; inverted
    ranges produce no bucket and so never match.
    """
    return ranges.where(F.col("begin_ip") <= F.col("end_ip")).select(
        F.explode(F.sequence(_bucket("begin_ip", bits), _bucket("end_ip", bits))).alias("_bucket"),
        F.col("begin_ip").alias("_begin"),
        F.col("end_ip").alias("_end"),
        F.col("location").alias("_location"),
        F.col("area").alias("_area"),
    )


def _aligned_blocks(ranges: DataFrame) -> DataFrame:
    """Ranges with the fewest aligned blocks of 2^level addresses that make
    each of them up: one row per block, at most two per level."""
    edges = F.expr(
        "transform(sequence(0, 32), k -> struct(k as level,"
        " shiftright(_low + shiftleft(1L, k) - 1, k) as first, shiftright(_high + 1, k) as behind))"
    )
    levels = ranges.select("*", F.inline(edges)).where("first < behind")
    # An odd first block has no partner within the range, nor has the one before an odd end.
    single = F.expr("filter(array(if(first % 2 = 1, first, null), if(behind % 2 = 1, behind - 1, null)), b -> b is not null)")
    return levels.select(*ranges.columns, "level", F.explode(single).alias("block"))


def overlapping_pairs(ranges: DataFrame) -> DataFrame:
    """Every unordered pair of distinct ranges sharing an address, once.

    For a pair ordered by (begin, end) the second range starts inside the
    first. The first is cut into aligned blocks, and the second is keyed by the
    33 blocks that hold its begin, so an equi-join meets only pairs that do
    overlap, however many ranges lie close together.
    """
    r = ranges.select("begin_ip", "end_ip").where(F.col("begin_ip") <= F.col("end_ip"))
    a = _aligned_blocks(r.select(
        F.col("begin_ip").alias("a_begin"), F.col("end_ip").alias("a_end"),
        _bucket("begin_ip", 0).alias("_low"), _bucket("end_ip", 0).alias("_high"),
    ))
    b = r.select(
        F.col("begin_ip").alias("b_begin"), F.col("end_ip").alias("b_end"), _bucket("begin_ip", 0).alias("_low"),
        F.explode(F.sequence(F.lit(0), F.lit(32))).alias("level"),
    ).withColumn("block", F.expr("shiftright(_low, level)")).drop("_low")
    first_after = (F.col("a_begin") < F.col("b_begin")) | (
        (F.col("a_begin") == F.col("b_begin")) & (F.col("a_end") < F.col("b_end"))
    )
    distinct_bounds = (
        a.join(b, ["level", "block"])
        .where(
            (F.col("b_begin") >= F.col("a_begin"))
            & (F.col("b_begin") <= F.col("a_end"))
            & first_after
        )
        .select("a_begin", "a_end", "b_begin", "b_end")
    )
    # Rows with identical bounds overlap each other: n copies make n(n-1)/2 pairs.
    same_bounds = (
        r.groupBy("begin_ip", "end_ip")
        .count()
        .where(F.col("count") > 1)
        .select(
            F.col("begin_ip").alias("a_begin"),
            F.col("end_ip").alias("a_end"),
            F.col("begin_ip").alias("b_begin"),
            F.col("end_ip").alias("b_end"),
            F.explode(
                F.sequence(F.lit(1).cast("bigint"), (F.col("count") * (F.col("count") - 1) / 2).cast("bigint"))
            ).alias("_k"),
        )
        .drop("_k")
    )
    return distinct_bounds.unionByName(same_bounds)


def range_problems(ranges: DataFrame) -> DataFrame:
    """Problems that make a range table unfit for lookups.

    ``inverted`` (begin > end) and ``out_of_bounds`` (a bound outside the IPv4
    space) name one range; ``overlap`` names each unordered pair of ranges
    sharing an address, smaller begin first (ties: smaller end first).
    """
    null_long = F.lit(None).cast("bigint")
    inverted = ranges.where(F.col("begin_ip") > F.col("end_ip")).select(
        F.lit("inverted").alias("problem"), "begin_ip", null_long.alias("other_begin_ip")
    )
    out = ranges.where(
        (F.col("begin_ip") < 0)
        | (F.col("begin_ip") > MAX_IPV4)
        | (F.col("end_ip") < 0)
        | (F.col("end_ip") > MAX_IPV4)
    ).select(F.lit("out_of_bounds").alias("problem"), "begin_ip", null_long.alias("other_begin_ip"))
    overlap = overlapping_pairs(ranges).select(
        F.lit("overlap").alias("problem"),
        F.col("a_begin").alias("begin_ip"),
        F.col("b_begin").alias("other_begin_ip"),
    )
    return inverted.unionByName(out).unionByName(overlap)


def assert_disjoint(ranges: DataFrame) -> None:
    """Raise ValueError when two ranges share an address (a lookup would
    multiply rows). Runs one small job over the dimension table."""
    _checked_stats(ranges, config.RANGE_BUCKET_BITS)


# Validation results per range table: (plan hash, files with size and mtime).
_VALIDATED: dict[tuple, int] = {}


def _input_signature(df: DataFrame):
    """Identity of a file-based table's content, or None when it has no files."""
    files = df.inputFiles()
    if not files:
        return None
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    sig = []
    for f in sorted(files):
        path = jvm.org.apache.hadoop.fs.Path(f)
        st = path.getFileSystem(conf).getFileStatus(path)
        sig.append((f, st.getLen(), st.getModificationTime()))
    return (df.semanticHash(), tuple(sig))


def _checked_stats(ranges: DataFrame, bits: int) -> int:
    """Check that ``ranges`` is disjoint and return its bucket row count.

    Both come from one job. The answer is remembered for a file-based table
    whose files are unchanged, so repeated lookups in one session validate a
    static dimension table once.
    """
    sig = _input_signature(ranges)
    key = (sig, bits) if sig is not None else None
    if key is not None and key in _VALIDATED:
        return _VALIDATED[key]
    valid = ranges.where(F.col("begin_ip") <= F.col("end_ip"))
    span = _bucket("end_ip", bits) - _bucket("begin_ip", bits) + 1
    spans = valid.select(F.lit("buckets").alias("what"), span.alias("n"))
    # Existence is enough: one pair fails the check, however many there are.
    overlaps = overlapping_pairs(ranges).limit(1).select(
        F.lit("overlaps").alias("what"), F.lit(1).cast("bigint").alias("n")
    )
    totals = {
        r["what"]: r["n"]
        for r in spans.unionByName(overlaps).groupBy("what").agg(F.sum("n").alias("n")).collect()
    }
    if totals.get("overlaps"):
        raise ValueError("ip range table has overlapping ranges; run range_problems() for details")
    n = int(totals.get("buckets") or 0)
    if key is not None:
        _VALIDATED[key] = n
    return n


def lookup_table(ranges: DataFrame) -> DataFrame:
    return ranges.select("begin_ip", "end_ip", "location", "area")


def geolocate(
    df: DataFrame,
    ranges: DataFrame,
    ip_col: str = "ip",
    *,
    check: bool = True,
    bits: int = config.RANGE_BUCKET_BITS,
    broadcast_max_rows: int = config.RANGE_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Add ``location`` and ``area`` of the range containing ``ip_col``.

    Rows are kept when no range matches or the address is not valid IPv4;
    they get 未知国家 / 未知地区 ("unknown country / area"). With ``check``
    the range table is first verified to be disjoint.
    """
    ranges = lookup_table(ranges)
    if check:
        n_dim = _checked_stats(ranges, bits)
    else:
        n_dim = range_buckets(ranges, bits).count()
    dim = range_buckets(ranges, bits)
    return _attach(df, dim, ip_col, bits, n_dim <= broadcast_max_rows)


def _attach(df: DataFrame, dim: DataFrame, ip_col: str, bits: int, small: bool) -> DataFrame:
    """The lookup, alike for batches and streams. A small range table is sent
    to every task. Otherwise both sides are shuffled by bucket, and each bucket
    is spread over ``RANGE_SALTS`` keys, since one client can send much of a log."""
    salts = 1 if small else config.RANGE_SALTS
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(salts)).cast("int") if salts > 1 else F.lit(0)
    num = on_columns(ip_to_number, ip_col)
    keyed = df.select("*", num.alias("_ipnum")).select("*", F.shiftright("_ipnum", bits).alias("_key"), salt.alias("_part"))
    dim = F.broadcast(dim) if small else dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    same = (keyed["_key"] == dim["_bucket"]) & (keyed["_ipnum"] >= dim["_begin"]) & (keyed["_ipnum"] <= dim["_end"])
    joined = keyed.join(dim, same if small else same & (keyed["_part"] == dim["_salt"]), "left")
    hit = dim["_begin"].isNotNull()
    return joined.select(
        *[keyed[c] for c in df.columns],
        F.when(hit, dim["_location"]).otherwise(F.lit(UNKNOWN_LOCATION)).alias("location"),
        F.when(hit, dim["_area"]).otherwise(F.lit(UNKNOWN_AREA)).alias("area"),
    )


def with_region(df: DataFrame, ip_col: str = "ip", location_col: str = "location") -> DataFrame:
    """Add ``country, province, city`` split from the address's location."""
    r = on_columns(region, ip_col, location_col)
    staged = df.select("*", r.alias("_r"))
    return staged.select(
        *df.columns, F.col("_r.country").alias("country"), F.col("_r.province").alias("province"),
        F.col("_r.city").alias("city"),
    )


def with_ip_number(df: DataFrame, column: str = "ip", out: str = "num") -> DataFrame:
    """Add the sortable 32-bit number of dotted address ``column`` (null if invalid)."""
    return df.withColumn(out, on_columns(ip_to_number, column))


def with_ip_string(df: DataFrame, column: str = "num", out: str = "ip") -> DataFrame:
    """Add the dotted form of address number ``column``; the inverse of ``with_ip_number``."""
    return df.withColumn(out, number_to_ip(F.col(column)))


def with_address(df: DataFrame, location_col: str = "location", area_col: str = "area", out: str = "address") -> DataFrame:
    """Add a one-line address: location and area joined by a space and
    trimmed, a part equal to `` CZ88.NET`` counting as empty."""
    return df.withColumn(out, postal_address(F.col(location_col), F.col(area_col)))


def with_dotted_bounds(ranges: DataFrame) -> DataFrame:
    return ranges.withColumn("begin_dotted", number_to_ip(F.col("begin_ip"))).withColumn(
        "end_dotted", number_to_ip(F.col("end_ip"))
    )


def search_ip_ranges(ranges: DataFrame, text: str) -> DataFrame:
    """Ranges whose location or area contains ``text`` (literal, case-sensitive),
    with dotted bounds."""
    hit = F.instr(F.col("location"), text) > 0
    hit = hit | (F.instr(F.col("area"), text) > 0)
    if text == "":
        hit = F.lit(True)
    return with_dotted_bounds(ranges.where(F.coalesce(hit, F.lit(False)))).select(
        "begin_ip", "end_ip", "begin_dotted", "end_dotted", "location", "area"
    )


def range_end_ips(ranges: DataFrame) -> DataFrame:
    """The last address of every range, as a number and in dotted form."""
    return ranges.select("end_ip", number_to_ip(F.col("end_ip")).alias("ip"))


def dotted_round_trip(ranges: DataFrame) -> DataFrame:
    """Both bounds in dotted form, and whether they convert back exactly."""
    d = with_dotted_bounds(ranges)
    ok = (ip_to_number(F.col("begin_dotted")) == F.col("begin_ip")) & (
        ip_to_number(F.col("end_dotted")) == F.col("end_ip")
    )
    return d.select("begin_ip", "begin_dotted", "end_dotted", F.coalesce(ok, F.lit(False)).alias("round_trip_ok"))


def postal_address(location, area):
    """``location + " " + area`` trimmed of spaces, a part equal to
    `` CZ88.NET`` (with its leading space) counting as empty."""
    def part(c):
        return F.when(c == F.lit(CZ88_PART), F.lit("")).otherwise(F.coalesce(c, F.lit("")))

    return F.trim(F.concat(part(location), F.lit(" "), part(area)))


def range_addresses(ranges: DataFrame) -> DataFrame:
    return with_address(ranges).select("begin_ip", "address")


def coalesce_ranges(ranges: DataFrame) -> DataFrame:
    """Merge runs of touching ranges (end + 1 == next begin) that have the same
    location and area, exactly as strings; gaps never merge.

    Within one (location, area) group, disjoint ranges sorted by begin touch
    only their neighbour, so a gaps-and-islands pass per group finds each run.
    The window is partitioned by the group, never global.
    """
    g = Window.partitionBy("location", "area").orderBy("begin_ip", "end_ip")
    starts = ranges.withColumn(
        "_new",
        F.when(F.lag("end_ip").over(g) + 1 == F.col("begin_ip"), F.lit(0)).otherwise(F.lit(1)),
    )
    runs = starts.withColumn(
        "_run", F.sum("_new").over(g.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return runs.groupBy("location", "area", "_run").agg(
        F.min("begin_ip").alias("begin_ip"),
        F.max("end_ip").alias("end_ip"),
        F.count(F.lit(1)).alias("n_ranges"),
    ).select("begin_ip", "end_ip", "location", "area", "n_ranges")
