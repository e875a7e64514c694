"""Structured Streaming jobs.

Running totals live in Spark's checkpointed state and are published as
absolute values, so a restart or a replayed micro-batch never double-counts.
Row outputs (enriched lines, rejects) go to file sinks, which commit each
micro-batch exactly once through their metadata log.
"""
