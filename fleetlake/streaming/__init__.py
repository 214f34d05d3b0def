"""Structured Streaming versions of the incremental jobs.

Each job reads raw files as they arrive, keeps its progress and state in a
checkpoint folder, and writes through an exactly-once sink, so a job that is
stopped and restarted neither loses nor repeats a row.
"""
