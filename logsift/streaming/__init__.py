"""Structured Streaming jobs over access lines arriving as files.

The shipper lands delivered lines as Parquet files (the ``access_lines``
schema) in a folder; ``read_line_stream`` reads that folder as an unbounded
stream, oldest files first.  Every job keeps its progress and state in a
checkpoint folder, so it can be stopped and restarted without losing or
repeating a line.
"""
