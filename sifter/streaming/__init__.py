"""Structured Streaming jobs: ingest and scoring of files as they arrive.

Every job keeps its progress in a checkpoint folder, so a restart after a stop
resumes where the last committed micro-batch ended.  Sinks are exactly-once:
the Parquet file sink, writes keyed by batch id that a replay overwrites, or
keyed upserts that a replay repeats without change.
"""
