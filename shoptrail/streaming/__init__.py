"""Streaming jobs that incrementally update serving tables.

A late row must update its event-time day or minute however late it arrives, so a watermark could
never evict state. Most jobs therefore keep running totals only in the date-partitioned serving
tables, not in Spark's state store, and each micro-batch rewrites only the affected partitions.

Every job takes ``(spark, data_dir, setup)``; see :class:`shoptrail.streaming.runner.StreamConfig`.
"""
