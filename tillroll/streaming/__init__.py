"""Structured Streaming jobs that read order line files from a landing directory.

Lines can arrive months late and none may be dropped, so no job uses a watermark. Running totals are kept in
Spark's state store, one entry per key. Jobs that need line-level history store it in date-partitioned tables
instead, and each micro-batch reads only the partitions it can affect.
"""
