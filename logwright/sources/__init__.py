"""Readers and writers: input tables, text lines, tab-separated output and the
day-partitioned visit table."""
