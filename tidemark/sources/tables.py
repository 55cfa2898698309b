"""Named Parquet tables of the click warehouse.

A data folder holds one Parquet file or folder per table, named
``<table>.parquet``. Columns are selected by the callers, so Catalyst prunes
the scan to what each job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed click feed: seq, user_name, url, ts_ms, arrived_at."""
    return read_table(spark, data_dir, "click_events")


def click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw click log lines with their file name."""
    return read_table(spark, data_dir, "click_log")


def app_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_payments")


def provider_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "provider_payments")


def user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_actions")


def action_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "action_rules")


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")
