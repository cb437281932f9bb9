"""Structured Streaming jobs over the landing directories.

Readings can arrive days late and must not be dropped, so no watermark can be used to evict operator state.
The jobs therefore keep their state in time-partitioned tables: a micro-batch reads only the affected
partitions, appends new keys, and rewrites only the directories that contain updated keys.
Every step is idempotent, so a micro-batch can be replayed safely.
"""
