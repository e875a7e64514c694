"""Session-level settings shared by the jobs.

Jobs that must materialise data (day tables, stream sinks, staging copies)
write below the shared folder that the cluster names in
``spark.checkpoint.dir``. The folder is read from the session. When it is unset,
a local session uses a folder below its SQL warehouse, and a cluster is an
error, since its executors may not share that folder.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Exploded /16 buckets of a range table are broadcast only up to this many
# rows (about 60 bytes each); larger tables are shuffled.
RANGE_BROADCAST_MAX_ROWS = 2_000_000

# Keys over which the log rows of one bucket are spread when they are shuffled.
RANGE_SALTS = 16

# Bits of an IPv4 number dropped to form the equi-join bucket of the range join.
RANGE_BUCKET_BITS = 16

DAY_PATTERN = re.compile(r"[0-9]{8}")


def check_day(day: str) -> str:
    """Return ``day`` if it is exactly eight digits, else raise ValueError.

    Days end up in paths (``day=<day>``), so they are checked before use.
    """
    if not isinstance(day, str) or not DAY_PATTERN.fullmatch(day):
        raise ValueError(f"day must be eight digits (yyyyMMdd), got {day!r}")
    return day


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialised intermediate data."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not re.match(r"local($|\[)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder, unique to this run of ``job``, below the shared folder."""
    return f"{checkpoint_root(spark)}/logwright/{job}-{uuid.uuid4().hex[:12]}"
