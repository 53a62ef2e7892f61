"""Batch jobs, grouped by domain.

A job takes ``(spark, input_dir)`` and returns a DataFrame. Jobs that write tables, models or files
also take ``output_dir``; if omitted, outputs are kept in scratch space until the application ends.
IDs and strings are always matched exactly, and duplicate rows are all counted.
"""
