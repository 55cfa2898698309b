"""Large tables: the work of one task stays bounded, and large outputs compress well."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.operators import journeys, layout, timers, windows
from tidemark.operators.prefix import ROWS_PER_CHUNK_CONF


def test_sessions_use_more_tasks_for_more_clicks(spark):
    clicks = spark.range(2_000).selectExpr("concat('user', id % 500) AS user_name", "id * 1500 AS ts_ms")
    sessions = windows.session_user_count(clicks, 2_000, rows_per_chunk=100)
    assert sessions.rdd.getNumPartitions() >= 20
    assert sessions.selectExpr("sum(cnt)").first()[0] == 2_000


def test_users_with_the_same_tick_times_stand_side_by_side(spark):
    # By name, users of the three phases alternate.
    clicks = [(f"user{i:02d}", i, i % 3 * 1_000) for i in range(30)] + [("user00", 99, 40_000)]
    rows = timers.periodic_pv(spark.createDataFrame(clicks, "user_name string, seq long, ts_ms long")).collect()
    assert len(rows) == 10 * 4 + 20 * 3
    phases = [row.tick_ms % 10_000 for row in rows]
    assert phases == sorted(phases)


def _moved(df, metric: str = "shuffleBytesWritten") -> int:
    """Runs ``df`` and returns what its exchanges wrote."""
    df.collect()
    nodes, total = [df._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().get(metric).get().value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def test_rows_move_to_their_partition_in_little_space(spark):
    clicks = spark.range(0, 100_000, 1, 4).selectExpr(
        "id * 30011 + hash(id) % 9973 AS seq", "concat('visitor_', pmod(hash(id), 3000)) AS user_name",
        "concat('./prod?id=', pmod(hash(id, 1), 500)) AS url")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        placed = layout.place_by(clicks, 4, F.pmod(F.col("seq"), F.lit(4)))
        assert _moved(placed) < 16 * 100_000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_placed_rows_keep_their_values_and_types(spark):
    rows = spark.range(0, 60, 1, 3).selectExpr(
        "id", "if(id % 7 = 0, null, concat('é', id % 5)) AS text", "if(id % 2 = 0, null, array('a', null, text)) AS texts",
        "map('k', id) AS pairs", "struct(id AS x, named_struct('y', text) AS z) AS nested", "cast(text AS binary) AS raw",
        "timestamp_millis(id) AS at", "cast(id AS decimal(20, 3)) AS price", "date_from_unix_date(id) AS day",
        "if(id = 3, double('nan'), id / 7) AS share", "null AS nothing")
    rule = F.when(F.col("id") != 5, F.col("id") % 3 + 1)
    placed = layout.place_by(rows, 5, rule)
    assert placed.schema == rows.withColumn("part", rule.cast("int")).schema
    assert [len(part) for part in placed.rdd.glom().collect()] == [1, 20, 20, 19, 0]
    want = {r.id: str(r) for r in rows.withColumn("part", rule.cast("int")).collect()}
    assert {r.id: str(r) for r in placed.collect()} == want
    assert layout.place_by(rows.limit(0), 5, rule).collect() == []
    months = layout.place_by(rows.selectExpr("id", "interval 2 month AS due"), 5, rule)
    assert [len(part) for part in months.select("id").rdd.glom().collect()] == [1, 20, 20, 19, 0]


def test_page_flow_finds_busy_users_without_moving_all_clicks(spark):
    clicks = spark.range(0, 20_000, 1, 4).selectExpr(
        "id AS seq", "concat('user', id % 50) AS user_name", "concat('./p', id % 7) AS url", "id * 10 AS ts_ms")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set(ROWS_PER_CHUNK_CONF, "1000")
    try:
        # Once to drop copies, once to put each user's clicks in order.
        assert _moved(journeys.page_flow(clicks), "shuffleRecordsWritten") < 2.5 * 20_000
    finally:
        spark.conf.unset(ROWS_PER_CHUNK_CONF)
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_periodic_page_views_deal_out_each_click_once(spark):
    clicks = spark.range(0, 20_000, 1, 4).selectExpr(
        "id AS seq", "concat('user', id % 50) AS user_name", "id * 10 AS ts_ms")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    # As with more users than fit a broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert _moved(timers.periodic_pv(clicks), "shuffleRecordsWritten") < 1.5 * 20_000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
