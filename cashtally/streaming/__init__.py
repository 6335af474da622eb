"""Structured Streaming jobs that incrementally update output tables as source files arrive.

Rows can arrive days late and financial records must not be dropped, so no job uses a watermark.
Small aggregates are kept in Spark's state store. State that grows with the input is kept in
date-partitioned tables, and each micro-batch reads only the partitions it affects. A job restarted
with the same output directory resumes from its checkpoint, and batch replays are idempotent.
"""
