"""Tables maintained incrementally with Structured Streaming.

A backfill may deliver readings that are months old, so no stream uses a watermark. Per-reading state is stored in
time-partitioned tables, and each micro-batch reads and rewrites only the affected periods.
"""
