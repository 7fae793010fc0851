"""Structured Streaming jobs that incrementally process new files in the input directories.

Rows may arrive days late and none may be dropped, so watermarks cannot be used to evict state. State is
instead stored in tables, partitioned by date or by a hash bucket of the key. Each micro-batch reads and
overwrites only the partitions that it affects.
"""
