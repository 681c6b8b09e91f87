"""Structured Streaming forms of the jobs.

Sources are file streams of click files or of Kafka-shaped topic records
(or a real Kafka subscription). Every query runs with a checkpoint, so a
stop and restart continues where it left off: file sinks are exactly-once by
their commit log, and ``foreachBatch`` sinks write per-batch partitions that a
retried batch overwrites.
"""
