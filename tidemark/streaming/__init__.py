"""Structured Streaming forms of the jobs.

Streams read new files of a folder (Parquet click feeds, text logs) or a
topic, declare event time from ``ts_ms`` with a watermark, and write with a
checkpoint so a restarted query resumes without losing or repeating rows.
"""
