"""Structured Streaming jobs over arriving launch records and corrections.

Sources are file streams over Parquet folders; every query keeps its progress and
state in a checkpoint location, so a restart resumes after the last committed
micro-batch. Sinks are idempotent per micro-batch (a retried batch replaces what
its earlier attempt wrote), which makes the end-to-end result exactly-once.
"""
