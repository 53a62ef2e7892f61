"""Structured Streaming jobs that incrementally update a table as input files arrive.

Each job processes all new files and returns its table. Rerun it with the same output directory to
resume, or pass ``pace=Pace(interval="1 minute")`` to keep it running. Late rows are never dropped,
and each row is counted exactly once across restarts.
"""
