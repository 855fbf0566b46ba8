"""Structured Streaming jobs that update tables incrementally.

Late data and corrections are accepted with unbounded delay, so a watermark could never evict rows
from a state store. Jobs that update their output therefore keep their state in time-partitioned
tables, and each micro-batch reads back only the minutes it affects. Every write is an upsert, so
replaying a batch after a failure is idempotent.
"""
