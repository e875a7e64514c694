"""logwright: web-log and order-stream analytics on Spark.

The library turns raw web-server access logs, simple ``ip method url`` logs,
free text and JSON order messages into tables and reports. Every job is a
plain function from DataFrame to DataFrame (or a thin job wrapper that reads
input tables from a folder and writes its outputs), built from Spark's own
expressions so that Catalyst can prune columns, push filters into the Parquet
scan and keep the work inside whole-stage code generation.

Sub-packages:

* ``functions``  column expressions (IPv4 numbers, regions, user agents,
  page ids, local times, row keys, tokens, order JSON)
* ``operators``  DataFrame transforms (parsing, range lookup, visit
  de-duplication, cells, top-k, order totals, sketches)
* ``sources``    readers and writers (input tables, text, tab-separated
  output, the day-partitioned visit table)
* ``streaming``  Structured Streaming jobs with checkpointed state
* ``plans``      end-to-end jobs, each a function of ``(spark, data_dir)``
"""

__version__ = "0.1.0"
