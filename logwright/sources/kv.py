"""Key/value counter sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def publish_counters(
    df: DataFrame, client_factory: Callable[[], object] | None = None, target: str | None = None
) -> None:
    """Set each ``(key, value)`` counter to its absolute value.

    With ``client_factory`` every partition opens one client (anything with
    ``set(key, value)``; ``close()`` is called if present) and closes it when
    done, also on failure. With ``target`` the counters are written as
    Parquet instead. Absolute values make a repeated publish harmless.
    """
    if client_factory is not None:
        def write_partition(rows):
            client = client_factory()
            try:
                for row in rows:
                    client.set(row["key"], row["value"])
            finally:
                close = getattr(client, "close", None)
                if close is not None:
                    close()

        df.foreachPartition(write_partition)
    if target is not None:
        df.write.mode("overwrite").parquet(target)
