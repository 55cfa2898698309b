"""Named jobs over the click warehouse.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and returns its result. Where a job's
result can be stated in SQL, a constant named ``<JOB>_SQL`` beside it holds
an independent DuckDB query over the same tables (registered as views under
their table names); the tests compare both.
"""
