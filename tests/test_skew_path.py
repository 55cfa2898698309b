"""Jobs built on the chunked prefix scan stay exact when hot keys are split.

The session setting shrinks the chunk size so that the busiest users (and
the whole-table prefixes) are cut into many chunks even at test size.
"""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from tidemark.operators.prefix import ROWS_PER_CHUNK_CONF
from tidemark.plans import journeys, joins, lateness, layout, running, text, windows

CHUNKED_JOBS = [
    (running, "running_user_count"), (running, "running_max"), (running, "running_max_by"),
    (running, "running_user_profile"), (running, "count_changelog"),
    (running, "most_active_user"), (running, "moving_avg_rows"), (running, "every_nth_average"),
    (windows, "count_window"), (windows, "session_user_count"),
    (lateness, "watermark_bounded"), (lateness, "watermark_monotonic"),
    (lateness, "late_data_url_count"), (lateness, "late_rows"), (lateness, "timer_window_count"),
    (lateness, "url_count_updates"), (running, "block_average"),
    (journeys, "order_last_click"), (journeys, "page_flow"),
    (joins, "behavior_pattern_match"), (text, "streaming_word_count"),
]


@pytest.fixture()
def small_chunks(spark):
    spark.conf.set(ROWS_PER_CHUNK_CONF, "150")
    yield
    spark.conf.unset(ROWS_PER_CHUNK_CONF)


@pytest.mark.parametrize("module,job", CHUNKED_JOBS, ids=[j for _, j in CHUNKED_JOBS])
def test_chunked_job_matches_sql(spark, data_root, small_chunks, module, job):
    data_dir = f"{data_root}/sf0.001"
    df = getattr(module, job)(spark, data_dir)
    assert_same(df, duck(data_dir), getattr(module, f"{job.upper()}_SQL"))


def test_rebalance_is_even_with_chunks(spark, data_root, small_chunks):
    df = layout.rebalance_rows(spark, f"{data_root}/sf0.001", 4)
    from pyspark.sql import functions as F
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id().alias("p"), "part")
             .count().collect()]
    assert df.rdd.getNumPartitions() == 4
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 1
    assert all(r["p"] == r["part"] for r in df.select(
        F.spark_partition_id().alias("p"), "part").distinct().collect())


@pytest.mark.parametrize("partitions", [1, 3])
def test_results_do_not_depend_on_partition_count(spark, data_root, small_chunks, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        data_dir = f"{data_root}/sf0.001"
        con = duck(data_dir)
        for module, job in [(running, "most_active_user"), (lateness, "late_data_url_count"),
                            (windows, "session_user_count"), (text, "streaming_word_count")]:
            df = getattr(module, job)(spark, data_dir)
            assert_same(df, con, getattr(module, f"{job.upper()}_SQL"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
