"""tidemark: clickstream analytics on Spark DataFrames and Structured Streaming.

The library turns click feeds, raw click logs, payment records and user
action streams into windowed page-view and visitor metrics, top-N rankings,
running per-user aggregates, interval and window joins, payment
reconciliation, behaviour-pattern detection, watermark audits and late-data
reports, and delivers results to files and external stores.

Layout:

* ``sources``   -- table, text, CSV-line and message-topic readers.
* ``functions`` -- column expressions (Java-compatible split, UTF-16 length,
  JVM string hash, event rendering, exact integer means).
* ``operators`` -- DataFrame -> DataFrame operators (windows, ranking,
  running aggregates, joins, lateness, timers, layout, user hooks).
* ``plans``     -- the named jobs: each binds operators to the click tables
  and takes ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming forms of the jobs.
* ``sinks``     -- CSV, text, JDBC, key-value, search-index and batched
  delivery writers.
"""

__all__ = ["session"]
