"""Small inputs with known results."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.functions import java_split, jvm_string_hash, render_millis, utf16_length
from tidemark.operators import (
    joins, journeys, lateness, layout, ranking, running, timers, transforms, udfs, windows, wordcount,
)
from tidemark.sources import click_log

CLICK_SCHEMA = "seq long, user_name string, url string, ts_ms long"

# Invented visitors of a bus company's pages.
TEN = [("ines", "/maps", 400), ("tomo", "/fares?zone=3", 1900), ("ines", "/stops", 4700),
       ("ruth", "/maps", 5200), ("ines", "/maps", 9999), ("tomo", "/maps", 10000),
       ("ines", "/fares?zone=3&day=2", 10400), ("tomo", "/stops", 14800), ("ines", "/maps", 15100),
       ("ines", "/stops", 21000)]

# Clicks that arrive out of event-time order.
UNORDERED = [("ruth", "/stops", 700), ("tomo", "/maps", 600), ("tomo", "/maps", 900),
             ("ines", "/fares", 850), ("ruth", "/news", 500), ("ruth", "/maps", 1200),
             ("tomo", "/stops", 800)]


def clicks_of(spark, rows):
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)], CLICK_SCHEMA)


@pytest.fixture(scope="module")
def ten(spark):
    return clicks_of(spark, TEN)


@pytest.fixture(scope="module")
def unordered(spark):
    return clicks_of(spark, UNORDERED)


def by_user_end(df, value="cnt"):
    out = {}
    for r in df.collect():
        out.setdefault(r["user_name"], {})[r["window_end_ms"] // 1000] = r[value]
    return out


def test_word_counts(spark):
    lines = spark.createDataFrame([(0, "f", "tea milk tea"), (1, "f", "milk"), (2, "g", "rye tea")],
                                  "line_id long, file_name string, line string")
    counts = {r["word"]: r["cnt"] for r in wordcount.batch_word_count(lines).collect()}
    assert counts == {"tea": 3, "milk": 2, "rye": 1}
    trace = wordcount.running_word_count(lines).where(F.col("word") == "tea").orderBy("line_id", "pos")
    assert [r["cnt"] for r in trace.collect()] == [1, 2, 3]
    assert wordcount.running_word_count(lines).count() == 6


def test_user_counts_and_windows(ten):
    assert {r["user_name"]: r["cnt"] for r in running.user_click_count(ten).collect()} == \
        {"ines": 6, "tomo": 3, "ruth": 1}
    assert by_user_end(windows.tumbling_user_count(ten)) == {
        "ines": {10: 3, 20: 2, 30: 1}, "tomo": {10: 1, 20: 2}, "ruth": {10: 1}}
    assert by_user_end(windows.sliding_user_count(ten, 10_000, 5_000)) == {
        "ines": {5: 2, 10: 3, 15: 2, 20: 2, 25: 2, 30: 1}, "tomo": {5: 1, 10: 1, 15: 2, 20: 2},
        "ruth": {10: 1, 15: 1}}
    assert by_user_end(windows.cumulating_user_count(ten, 10_000, 5_000)) == {
        "ines": {5: 2, 10: 3, 15: 1, 20: 2, 25: 1, 30: 1}, "tomo": {5: 1, 10: 1, 15: 2, 20: 2},
        "ruth": {10: 1}}


def test_windowed_traffic(ten):
    views = {(r["url"], r["window_start_ms"]): r["cnt"] for r in windows.url_view_count(ten).collect()}
    assert views == {("/maps", 0): 3, ("/fares?zone=3", 0): 1, ("/stops", 0): 1, ("/maps", 10000): 2,
                     ("/fares?zone=3&day=2", 10000): 1, ("/stops", 10000): 1, ("/stops", 20000): 1}
    visitors = {r["window_start_ms"]: r["uv"] for r in windows.window_uv(ten).collect()}
    assert visitors == {0: 3, 10000: 2, 20000: 1}


def test_moving_average_hash_and_weighted_mean(spark, ten):
    per_user = {}
    for r in running.moving_avg_rows(ten).orderBy("seq").collect():
        per_user.setdefault(r["user_name"], []).append(r["avg_ts_ms"])
    assert per_user == {"ines": [400, 2550, 5033, 6374, 10049, 14124], "tomo": [1900, 5950, 8900],
                        "ruth": [5200]}
    hashes = {r["user_name"]: r["h"] for r in ten.select(
        "user_name", jvm_string_hash("user_name").alias("h")).distinct().collect()}

    def expected(name):
        total = 0
        for ch in name:
            total = (31 * total + ord(ch)) & 0xFFFFFFFF
        return total - (1 << 32) if total >> 31 else total

    assert hashes == {name: expected(name) for name in ["ines", "tomo", "ruth"]}
    sql_hashes = udfs.user_hash(spark, ten).select("user_name", "user_hash").distinct().collect()
    assert {r["user_name"]: r["user_hash"] for r in sql_hashes} == hashes
    means = {r["user_name"]: r["avg_ts_ms"] for r in running.weighted_average(ten).collect()}
    assert means == {"ines": 10266, "tomo": 8900, "ruth": 5200}


def test_averages_so_far_and_per_block(ten):
    so_far = [(r["seq"], r["n_clicks"], r["avg_ts_ms"]) for r in
              running.every_nth_average(ten, 2).orderBy("seq").collect()]
    # ines: 2, 4 and 6 clicks; tomo: 2 clicks.
    assert so_far == [(3, 2, 2550), (6, 2, 5950), (7, 4, 6374), (10, 6, 10266)]
    blocks = [(r["seq"], r["user_name"], r["block"], r["avg_ts_ms"]) for r in
              running.block_average(ten, 2).orderBy("seq").collect()]
    assert blocks == [(3, "ines", 1, 2550), (6, "tomo", 1, 5950), (7, "ines", 2, 10199),
                      (10, "ines", 3, 18050)]


def test_rankings(ten):
    top = [(r["user_name"], r["cnt"], r["row_num"]) for r in
           ranking.top_users(ten, 2).orderBy("row_num").collect()]
    assert top == [("ines", 6, 1), ("tomo", 3, 2)]
    wtop = sorted((r["window_end_ms"], r["row_num"], r["user_name"], r["cnt"])
                  for r in ranking.window_top_users(ten, 10_000, 2).collect())
    assert wtop == [(10000, 1, "ines", 3), (10000, 2, "ruth", 1), (20000, 1, "ines", 2),
                    (20000, 2, "tomo", 2), (30000, 1, "ines", 1)]
    values = sorted((r["window_end_ms"], r["rank"], r["value"])
                    for r in ranking.window_top2_values(ten).collect())
    assert values == [(10000, 1, 3), (10000, 2, 1), (20000, 1, 2), (20000, 2, 2), (30000, 1, 1)]
    hooked = sorted((r["window_end_ms"], r["rank"], r["value"]) for r in ranking.window_top2_values(
        ten, table_agg=ranking.top2_table_aggregate).collect())
    assert hooked == values


def test_split_url(spark, ten):
    rows = udfs.split_url(ten).collect()
    assert len(rows) == 12
    pieces = sorted((r["pos"], r["word"], r["length"]) for r in rows if r["seq"] == 7)
    assert pieces == [(0, "/fares", 6), (1, "zone=3&day=2", 12)]


def test_running_leaders_and_maxima(unordered):
    leaders = [(r["leader"], r["leader_cnt"]) for r in
               running.most_active_user(unordered).orderBy("seq").collect()]
    assert leaders == [("ruth", 1), ("tomo", 1), ("tomo", 2), ("tomo", 2), ("ruth", 2), ("ruth", 3),
                       ("tomo", 3)]
    last_max = running.running_max(unordered).where("seq = 7").first()
    assert (last_max["url"], last_max["max_ts_ms"]) == ("/maps", 900)
    last_by = running.running_max_by(unordered).where("seq = 7").first()
    assert (last_by["url"], last_by["ts_ms"], last_by["best_seq"]) == ("/maps", 900, 3)
    assert running.running_max_by(unordered).where("seq = 5").first()["best_seq"] == 1


def test_row_fan_outs(unordered):
    first3 = unordered.where("seq <= 3")
    assert transforms.flatten_fields(first3).count() == 9
    assert transforms.conditional_flatten(first3, "ruth", "tomo").count() == 7
    fan = transforms.process_fan_out(first3, "ruth", "tomo").orderBy("seq", "pos").collect()
    assert len(fan) == 8
    assert fan[0]["value"] == "ruth clicks /stops"
    assert fan[1]["value"] == "Event{user='ruth', url='/stops', timestamp=1970-01-01 00:00:00.7}"
    lengths = [r["url_length"] for r in udfs.partition_enrich(first3).orderBy("seq").collect()]
    assert lengths == [6, 5, 5]


def test_window_join_and_cogroup(spark):
    left = spark.createDataFrame([("p", "n1", 100), ("q", "n2", 4999), ("q", "n3", 5000),
                                  ("p", "n4", 7300)], "user_name string, order_id string, ts_ms long")
    right = spark.createDataFrame([(1, "p", 4000), (2, "p", 0), (3, "q", 4999), (4, "q", 9999),
                                   (5, "r", 100)], "seq long, user_name string, ts_ms long")
    pairs = sorted((r["order_id"], r["click_seq"]) for r in joins.window_join(left, right, 5_000).collect())
    assert pairs == [("n1", 1), ("n1", 2), ("n2", 3), ("n3", 4)]
    groups = {(r["user_name"], r["window_start_ms"]): (r["order_ids"], r["click_seqs"]) for r in
              joins.window_cogroup(left, right, 5_000).collect()}
    assert groups == {("p", 0): (["n1"], [1, 2]), ("q", 0): (["n2"], [3]), ("q", 5000): (["n3"], [4]),
                      ("p", 5000): (["n4"], []), ("r", 0): ([], [5])}


def test_interval_join_bounds(spark):
    orders = spark.createDataFrame([("k1", "ines", 12000), ("k2", "tomo", 12000), ("k3", None, 12000)],
                                   "order_id string, user_name string, ts_ms long")
    times = [("ines", 7000), ("ines", 6999), ("ines", 22000), ("ines", 22001), ("ines", 12000),
             ("tomo", 30000), (None, 12000)]
    clicks = clicks_of(spark, [(user, "/maps", t) for user, t in times])
    pairs = sorted((r["order_id"], r["click_ts_ms"]) for r in
                   joins.interval_join(orders, clicks, -5_000, 10_000).collect())
    assert pairs == [("k1", 7000), ("k1", 12000), ("k1", 22000)]


def test_history_join_and_reconcile(spark):
    app_schema = "order_id string, origin string, ts_ms long"
    prov_schema = "order_id string, origin string, status string, ts_ms long"
    app = spark.createDataFrame([("h1", "app", 10), ("h1", "app", 20), ("h2", "app", 30)], app_schema)
    prov = spark.createDataFrame([("h1", "bank", "success", t) for t in (5, 15, 900)]
                                 + [("h3", "bank", "success", 10)], prov_schema)
    assert joins.history_join(app, prov).count() == 6
    app2 = spark.createDataFrame([(o, "app", t) for o, t in [
        ("r1", 100), ("r1", 9000), ("r2", 50), ("r3", 400), ("r4", 5000)]], app_schema)
    prov2 = spark.createDataFrame([(o, "bank", "success", t) for o, t in [
        ("r1", 5100), ("r3", 5401), ("r4", 4999), ("r5", 7)]], prov_schema)
    out = sorted((r["order_id"], r["outcome"]) for r in
                 joins.reconcile_payments(app2, prov2, 5_000, 0).collect())
    # r1 is answered just in time, r3 one millisecond late, r4 one too early.
    assert out == [("r1", "matched"), ("r2", "provider_missing"), ("r3", "app_missing"),
                   ("r3", "provider_missing"), ("r4", "app_missing"), ("r4", "provider_missing"),
                   ("r5", "app_missing")]


def test_behavior_pattern_rule_change(spark):
    actions = spark.createDataFrame(
        [(1, "v1", "browse", 10), (2, "v2", "browse", 20), (3, "v1", "reserve", 30),
         (4, "v2", "reserve", 120), (5, "v1", "cancel", 130), (6, "v2", None, 140),
         (7, None, "cancel", 150), (8, "v2", "cancel", 160)],
        "seq long, user_id string, action string, ts_ms long")
    rules = spark.createDataFrame([(7, "browse", "reserve", 0), (9, "reserve", "cancel", 100)],
                                  "rule_id long, action1 string, action2 string, valid_from_ms long")
    got = sorted((r["user_id"], r["rule_id"], r["prev_seq"], r["seq"]) for r in
                 joins.behavior_pattern_match(actions, rules).collect())
    assert got == [("v1", 7, 1, 3), ("v1", 9, 3, 5)]


def test_last_click_before_an_order(spark):
    clicks = clicks_of(spark, [("a", "/old", 1000), ("a", "/new", 5000), ("a", "/copy", 5000),
                               ("a", "/after", 5001), (None, "/nobody", 10), ("b", None, 20)])
    orders = spark.createDataFrame(
        [("o1", "a", 5000), ("o1", "a", 5000), ("o2", "a", 4999), ("o3", "a", 999), ("o4", None, 9000),
         ("o5", "b", 10**9)], "order_id string, user_name string, ts_ms long")
    got = sorted((r["order_id"], r["click_seq"], r["click_ts_ms"], r["url"])
                 for r in journeys.order_last_click(orders, clicks).collect())
    assert got == [("o1", 2, 5000, "/new"), ("o1", 2, 5000, "/new"), ("o2", 1, 1000, "/old"),
                   ("o3", None, None, None), ("o4", None, None, None), ("o5", 6, 20, None)]


def test_page_flow_counts_redelivered_clicks_once(spark):
    clicks = clicks_of(spark, [("a", "/x", 1), ("a", "/y", 5), ("a", "/x", 1), ("a", "/y", 9),
                               ("b", "/y", 3), ("b", "/x", 2), ("b", None, 4), (None, "/x", 5),
                               ("c", "", 7)])
    got = {(r["from_url"], r["to_url"]): r["moves"] for r in journeys.page_flow(clicks).collect()}
    assert got == {("/x", "/y"): 2, ("/y", "/y"): 1}


def test_page_flow_drops_copies_among_clicks_of_the_same_time(spark):
    clicks = clicks_of(spark, [("a", "/x", 1), ("a", "/y", 1), ("a", "/x", 1), ("a", "/z", 2)])
    twice = clicks.union(clicks)
    got = {(r["from_url"], r["to_url"]): r["moves"] for r in journeys.page_flow(twice).collect()}
    assert got == {("/x", "/y"): 1, ("/y", "/z"): 1}
    assert journeys.page_flow(clicks.limit(0)).collect() == []


def test_click_copies_and_union_watermark(spark):
    log = spark.createDataFrame([("a", "/x", 9000), ("a", "/x", 9000), (None, "", 1)],
                                "user_name string, url string, ts_ms long")
    feed = clicks_of(spark, [("a", "/x", 9000), (None, None, 1), ("A", "/x", 9000)])
    merged = {(r["user_name"], r["url"], r["ts_ms"]): (r["log_copies"], r["feed_copies"])
              for r in transforms.merge_click_copies(log, feed).collect()}
    assert merged == {("a", "/x", 9000): (2, 1), (None, "", 1): (1, 0), (None, None, 1): (0, 1),
                      ("A", "/x", 9000): (0, 1)}
    assert tuple(transforms.merged_watermark(log, feed).first()) == (6999, 3999, 3999)
    assert tuple(transforms.merged_watermark(log, feed.limit(0)).first()) == (6999, None, None)


def test_partition_by_rule(spark):
    df = spark.createDataFrame([(v,) for v in range(10, 17)], "v int")
    placed = layout.place_by(df, 4, F.pmod(F.col("v"), F.lit(3)))
    parts = placed.rdd.glom().map(lambda rows: sorted(r["v"] for r in rows)).collect()
    assert parts == [[12, 15], [10, 13, 16], [11, 14], []]


def test_event_time_followups(spark):
    clicks = clicks_of(spark, [("a", "/x", 500), ("a", "/y", 10499), ("a", "/x", 10500),
                               ("b", "/x", 500), ("b", "/x", 500)])
    out = timers.event_time_followup(clicks, 10_000)
    follow = sorted(r["at_ms"] for r in out.where("kind = 'followup'").collect())
    assert follow == [10500, 10500, 20499, 20500]
    assert out.where("kind = 'arrival'").count() == 5


LATE = [(1, 1000), (2, 11999), (3, 9000), (4, 12000), (5, 8000), (6, 71999), (7, 7000),
        (8, 72000), (9, 6000)]


def test_late_data_tags_and_counts(spark):
    clicks = spark.createDataFrame([(s, "u", "./home", t) for s, t in LATE], CLICK_SCHEMA)
    tagged = lateness.tag_lateness(clicks, 10_000, 2_000, 60_000)
    tags = [r["tag"] for r in tagged.orderBy("seq").collect()]
    assert tags == ["on_time"] * 4 + ["late", "on_time", "late", "on_time", "too_late"]
    counts = {r["window_start_ms"]: r["cnt"] for r in lateness.late_data_url_count(tagged).collect()}
    assert counts == {0: 4, 10000: 2, 70000: 2}
    late = lateness.late_rows(tagged).collect()
    assert [(r["seq"], r["window_end_ms"], r["watermark_ms"]) for r in late] == [(9, 10000, 70000)]
    frags = sorted((r["window_start_ms"], r["fragment"], r["cnt"]) for r in
                   lateness.timer_window_count(clicks, 10_000, 0).collect())
    # Without delay, 9000 arrives after 11999 and reopens its window.
    assert frags == [(0, 0, 1), (0, 3, 1), (0, 5, 1), (0, 7, 1), (0, 9, 1), (10000, 0, 2),
                     (70000, 0, 2)]


def test_count_updates(spark):
    clicks = spark.createDataFrame([(s, "u", "/a", t) for s, t in LATE], CLICK_SCHEMA)
    got = sorted(((r["window_start_ms"], r["late_seq"] or 0, r["cnt"]) for r in lateness.url_count_updates(
        lateness.tag_lateness(clicks, 10_000, 2_000, 60_000)).collect()))
    # Two timely clicks, then one correction for each of the late clicks 5 and 7.
    assert got == [(0, 0, 2), (0, 5, 3), (0, 7, 4), (10000, 0, 2), (70000, 0, 2)]


def test_watermark_audit(spark):
    clicks = spark.createDataFrame([(s, "u", "./home", t) for s, t in LATE], CLICK_SCHEMA)
    audit = {r["seq"]: (r["watermark_ms"], r["is_late"]) for r in
             lateness.watermark_audit(clicks, 2_000).collect()}
    assert audit[1] == (None, False)
    assert audit[3] == (9998, True)
    assert audit[4] == (9998, False)


def test_java_split_and_lengths(spark):
    df = spark.createDataFrame([("a b  ",), ("",), ("   ",), (" a",), (None,), ("x😀",)], "s string")
    rows = df.select(java_split("s", " ").alias("w"), utf16_length("s").alias("n")).collect()
    assert [r["w"] for r in rows] == [["a", "b"], [""], [], ["", "a"], None, ["x😀"]]
    assert [r["n"] for r in rows] == [5, 0, 3, 2, None, 3]


def test_render_millis(spark):
    df = spark.createDataFrame([(1000,), (1030,), (1714975201535,), (1714975201500,)], "t long")
    got = [r[0] for r in df.select(render_millis("t")).collect()]
    assert got == ["1970-01-01 00:00:01.0", "1970-01-01 00:00:01.03",
                   "2024-05-06 06:00:01.535", "2024-05-06 06:00:01.5"]


def test_click_line_parsing(spark):
    # Made-up log lines, including deliberately malformed ones.
    lines = spark.createDataFrame(
        [("Ana, ./tea, 31", "f"), ("Ugo,./rye,42,extra", "f"), ("user_name, url, ts_ms", "f"),
         ("", "f"), ("   ", "f"), ("Al, ./x, 12a", "f"), ("Al, ./x", "f"), (" , ./y, +7\r", "f"),
         ("Cy, ./z, 99999999999999999999", "f"), ("Dee, ./q, -5,", "f")],
        "line string, file_name string")
    clicks, rejects = click_log.split_parsed(click_log.parse_click_lines(lines), ["file_name"])
    got = sorted((r["user_name"], r["url"], r["ts_ms"]) for r in clicks.collect())
    assert got == [("", "./y", 7), ("Ana", "./tea", 31), ("Dee", "./q", -5), ("Ugo", "./rye", 42)]
    assert rejects.count() == 6
    table = click_log.click_csv_table(lines).collect()
    assert len(table) == 8
    header = [r for r in table if r["user_name"] == "user_name"][0]
    assert header["ts_ms"] is None
    assert [r for r in table if r["url"] == "./y"][0]["user_name"] is None


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], CLICK_SCHEMA + ", arrived_at timestamp")
    assert running.running_user_count(empty).count() == 0
    assert ranking.sliding_top_urls(empty).count() == 0
    assert lateness.watermark_audit(empty, 2_000).count() == 0
    assert windows.session_user_count(empty).count() == 0
    assert timers.periodic_pv(empty).count() == 0


def test_periodic_page_views_count_copies_and_clicks_without_user(spark):
    clicks = clicks_of(spark, [("a", "/x", 5_000), ("a", "/x", 5_000), ("a", None, 1_000), ("a", "/y", 15_001),
                               (None, "/x", 0), (None, "/x", 10_000), ("", "/x", 9_000), ("late", "/x", 26_000)])
    want = {("a", 15_000): 3, ("a", 25_000): 4, (None, 10_000): 2, (None, 20_000): 2, ("", 19_000): 1}
    for rows, times in [(clicks, 1), (clicks.union(clicks), 2)]:
        got = [((r["user_name"], r["tick_ms"]), r["pv"]) for r in timers.periodic_pv(rows).collect()]
        assert len(got) == len(want) and dict(got) == {tick: pv * times for tick, pv in want.items()}


def test_ties_and_few_keys(spark):
    clicks = clicks_of(spark, [("u1", "./b", 1000), ("u2", "./a", 2000), ("u3", "./c", 3000),
                               ("u4", None, 3500)])
    top = sorted((r["window_start_ms"], r["rank"], r["url"]) for r in
                 ranking.sliding_top_urls(clicks, 10_000, 5_000, 2).collect())
    # All URLs tie at one view: the smallest URLs win; null URLs never rank.
    assert top == [(-5000, 1, "./a"), (-5000, 2, "./b"), (0, 1, "./a"), (0, 2, "./b")]
    one = clicks_of(spark, [("u1", "./b", 1000)])
    assert ranking.sliding_top_urls(one, 10_000, 5_000, 2).count() == 2
    users = ranking.top_users(clicks_of(spark, [(None, "./x", 1), ("b", "./x", 2), ("a", "./y", 3)]), 2)
    assert [(r["user_name"], r["row_num"]) for r in users.orderBy("row_num").collect()] == \
        [("a", 1), ("b", 2)]


def test_zero_weight_gives_null(spark):
    clicks = clicks_of(spark, [("u", "./x", 1000), ("u", "./x", 3000), ("v", "./x", 5000)])
    w = F.when(F.col("user_name") == "u", F.lit(0)).otherwise(F.lit(2))
    out = {r["user_name"]: r["avg_ts_ms"] for r in running.weighted_average(clicks, w).collect()}
    assert out == {"u": None, "v": 5000}


def test_sessions_merge_at_exact_gap(spark):
    clicks = clicks_of(spark, [("u", "./x", 1000), ("u", "./x", 3000), ("u", "./x", 5001),
                               (None, "./x", 1000), (None, "./x", 2500)])
    got = sorted((r["user_name"] or "", r["session_start_ms"], r["session_end_ms"], r["cnt"])
                 for r in windows.session_user_count(clicks, 2_000).collect())
    assert got == [("", 1000, 4500, 2), ("u", 1000, 5000, 2), ("u", 5001, 7001, 1)]


def test_window_apply_hook_equals_native(spark, ten):
    hooked = windows.window_apply(ten, "url", 10_000, windows.distinct_visitors_fn,
                                  windows.WINDOW_APPLY_SCHEMA)
    native = windows.window_distinct_visitors(ten, "url", 10_000)
    assert Counter(map(tuple, hooked.collect())) == Counter(map(tuple, native.collect()))
