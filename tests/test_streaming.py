"""Stream forms give the batch results when the table is replayed in slices."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.streams import read_slices, run_to_end, scratch, write_slices
from tidemark.operators import ranking, running, windows
from tidemark.sources.tables import click_events
from tidemark.streaming import running as srunning
from tidemark.streaming import windows as swindows

# A row far past the data that closes every open window at the end of a replay.
SENTINEL_TS = 4_102_444_800_000


@pytest.fixture(scope="module")
def clicks(spark, data_root):
    return click_events(spark, f"{data_root}/sf0.001").select("seq", "user_name", "url", "ts_ms")


def _with_sentinel(spark, clicks, path, slices):
    write_slices(clicks, path, "seq", slices)
    sentinel = spark.createDataFrame([(2**62, "sentinel", "./sentinel", SENTINEL_TS)], clicks.schema)
    sentinel.coalesce(1).write.parquet(f"{path}/slice-{slices:05d}")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("slices", [2, 9])
def test_url_view_count_stream_equals_batch(spark, clicks, slices):
    # Different micro-batch boundaries give the same closed-window counts.
    src, out = scratch(), scratch()
    _with_sentinel(spark, clicks, src, slices)
    q = swindows.start_url_view_count(read_slices(spark, src, clicks.schema), f"{out}/data",
                                      f"{out}/ckpt", 10_000, delay="1 hour", available_now=True)
    run_to_end(q)
    got = spark.read.parquet(f"{out}/data").where(~F.col("url").eqNullSafe("./sentinel"))
    want = windows.url_view_count(clicks)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_sliding_top_urls_stream_equals_batch(spark, clicks):
    src, out = scratch(), scratch()
    _with_sentinel(spark, clicks, src, 5)
    q = swindows.start_sliding_top_urls(read_slices(spark, src, clicks.schema), f"{out}/data",
                                        f"{out}/ckpt", delay="1 hour", available_now=True)
    run_to_end(q)
    got = (spark.read.parquet(f"{out}/data").where(~F.col("url").eqNullSafe("./sentinel"))
           .select("window_start_ms", "window_end_ms", "rank", "url", "cnt"))
    want = ranking.sliding_top_urls(clicks)
    assert _rows(got) == _rows(want)


def test_running_profile_stream_survives_restart(spark, clicks):
    src, out = scratch(), scratch()
    first = clicks.where(F.col("seq") < clicks.agg(F.expr("percentile_approx(seq, 0.5)")).first()[0])
    rest = clicks.subtract(first)
    write_slices(first, src, "seq", 3)

    def run():
        stream = srunning.running_profile(read_slices(spark, src, clicks.schema))
        q = (stream.writeStream.format("parquet").option("path", f"{out}/data")
             .option("checkpointLocation", f"{out}/ckpt").trigger(availableNow=True).start())
        run_to_end(q)

    run()
    write_slices(rest, src, "seq", 3, start=3)
    run()
    profile = spark.read.parquet(f"{out}/data")
    assert profile.count() == clicks.count()
    want_profile = running.running_user_profile(clicks)
    assert _rows(srunning.running_user_profile(profile).select(*want_profile.columns)) == \
        _rows(want_profile)
    want_nth = running.every_nth_average(clicks, 5)
    assert _rows(srunning.every_nth_average(profile, 5).select(*want_nth.columns)) == _rows(want_nth)
    for batch_fn, stream_fn in [(running.running_max, srunning.running_max),
                                (running.running_max_by, srunning.running_max_by),
                                (running.running_user_count, srunning.running_user_count)]:
        want = batch_fn(clicks)
        assert _rows(stream_fn(profile).select(*want.columns)) == _rows(want)
    want_log = running.count_changelog(clicks)
    assert _rows(srunning.count_changelog(profile).select(*want_log.columns)) == _rows(want_log)


LATE = [(1, 1000), (2, 11999), (3, 9000), (4, 12000), (5, 8000), (6, 71999), (7, 7000),
        (8, 72000), (9, 6000)]


def test_late_rows_tagged_per_batch(spark):
    from tidemark.streaming import lateness as slateness
    src, out = scratch(), scratch()
    schema = "seq long, user_name string, url string, ts_ms long"
    for seq, ts in LATE:
        spark.createDataFrame([(seq, "u", "./home", ts)], schema).coalesce(1).write.parquet(
            f"{src}/slice-{seq:05d}")
    q = slateness.start_late_data_url_count(
        read_slices(spark, src, schema), f"{out}/counts", f"{out}/late", f"{out}/ckpt",
        available_now=True)
    run_to_end(q)
    counts = {r["window_start_ms"]: r["cnt"] for r in
              slateness.final_counts(spark, f"{out}/counts", f"{out}/ckpt").collect()}
    assert counts == {0: 4, 10000: 2, 70000: 2}
    late = [(r["seq"], r["watermark_ms"]) for r in spark.read.parquet(f"{out}/late").collect()]
    assert late == [(9, 70000)]
    # One click per micro-batch: the stream publishes what the batch job lists.
    from tidemark.operators import lateness
    want = lateness.url_count_updates(lateness.tag_lateness(
        spark.createDataFrame([(s, "u", "./home", t) for s, t in LATE], schema)))
    got = slateness.count_updates(spark, f"{out}/counts", f"{out}/ckpt")
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_short_delay_accounts_for_every_log_line(spark, data_root):
    from tidemark.sources.tables import click_log
    from tidemark.streaming import ingest
    from tidemark.streaming.lateness import open_counts
    src, out = scratch(), scratch()
    log = click_log(spark, f"{data_root}/sf0.001").select("line", "file_name")
    # Lines reach the stream in no order of time.
    for i, part in enumerate(log.randomSplit([1.0] * 5, seed=3)):
        part.coalesce(1).write.parquet(f"{src}/slice-{i:05d}")
    run_to_end(ingest.start_log_url_view_count(
        read_slices(spark, src, log.schema), f"{out}/counts", f"{out}/late", f"{out}/rejects",
        f"{out}/ckpt", delay_ms=2_000, available_now=True))
    counts = spark.read.parquet(f"{out}/counts").drop("batch").unionByName(
        open_counts(spark, f"{out}/ckpt").drop("late_seq"))
    assert counts.count() == counts.select("url", "window_start_ms").distinct().count()
    counted = counts.agg(F.sum("cnt")).first()[0]
    late, rejects = (spark.read.parquet(f"{out}/{t}").count() for t in ["late", "rejects"])
    assert late > 0 and counted + late + rejects == log.count()


def test_ingest_and_log_counts_stream(spark, data_root):
    from tidemark.plans import text as ptext
    from tidemark.sources.tables import click_log
    from tidemark.sources.text import read_text, write_lines_by_file
    from tidemark.streaming import ingest
    data_dir = f"{data_root}/sf0.001"
    src, out = scratch(), scratch()
    write_lines_by_file(click_log(spark, data_dir), f"{src}/lines")
    lines = read_text(spark, f"{src}/lines", streaming=True, schema="value string, file_name string",
                      max_files_per_trigger=1)
    run_to_end(ingest.start_click_log_ingest(lines, f"{out}/clicks", f"{out}/rejects",
                                             f"{out}/ckpt", available_now=True))
    got = spark.read.parquet(f"{out}/clicks").select("user_name", "url", "ts_ms", "file_name")
    assert _rows(got) == _rows(ptext.click_log_ingest(spark, data_dir))
    total = spark.read.parquet(f"{out}/rejects").count() + got.count()
    assert total == click_log(spark, data_dir).count()


def test_word_count_stream_final_counts(spark, data_root):
    from tidemark.operators import wordcount
    from tidemark.sources.tables import text_lines
    from tidemark.streaming import ingest
    lines = text_lines(spark, f"{data_root}/sf0.001")
    src, out = scratch(), scratch()
    write_slices(lines, src, "line_id", 4)
    stream = read_slices(spark, src, lines.schema)
    run_to_end(ingest.start_word_count(stream, f"{out}/data", f"{out}/ckpt", available_now=True))
    got = ingest.latest_word_counts(spark, f"{out}/data")
    assert _rows(got) == _rows(wordcount.batch_word_count(lines))


def test_pattern_stream_picks_up_new_rules(spark):
    from tidemark.streaming import patterns
    src, out, rules_dir = scratch(), scratch(), scratch()
    schema = "seq long, user_id string, action string, ts_ms long"
    rule_schema = "rule_id long, action1 string, action2 string, valid_from_ms long"
    spark.createDataFrame([(1, "browse", "reserve", 0)], rule_schema).write.parquet(f"{rules_dir}/r1")
    spark.createDataFrame([(1, "v1", "browse", 10), (2, "v1", "reserve", 30),
                           (3, "v2", "browse", 40)], schema).coalesce(1).write.parquet(f"{src}/s1")

    def run():
        def rules():
            return spark.read.option("recursiveFileLookup", "true").parquet(rules_dir)

        q = patterns.start_pattern_match(read_slices(spark, src, schema), rules, f"{out}/m",
                                         f"{out}/ckpt", available_now=True)
        run_to_end(q)

    run()
    # A new rule arrives while the job runs, then v2's next action.
    spark.createDataFrame([(2, "browse", "cancel", 45)], rule_schema).write.parquet(f"{rules_dir}/r2")
    spark.createDataFrame([(4, "v2", "cancel", 60)], schema).coalesce(1).write.parquet(f"{src}/s2")
    run()
    got = sorted((r["user_id"], r["rule_id"], r["prev_seq"], r["seq"])
                 for r in spark.read.parquet(f"{out}/m").collect())
    assert got == [("v1", 1, 1, 2), ("v2", 2, 3, 4)]


def _feed(spark, rows, schema, path):
    """Write rows as one file per row, in order, for one-row micro-batches."""
    for i, r in enumerate(rows):
        spark.createDataFrame([r], schema).coalesce(1).write.parquet(f"{path}/slice-{i:05d}")


def test_stream_interval_join(spark):
    from tidemark.streaming import joins as sjoins
    o_src, c_src, out = scratch(), scratch(), scratch()
    o_schema = "order_id string, user_name string, ts_ms long"
    _feed(spark, [("k1", "ines", 12000), ("k2", "tomo", 61000)], o_schema, o_src)
    _feed(spark, [(1, "ines", "/maps", 7000), (2, "ines", "/maps", 6999), (3, "ines", "/maps", 22000),
                  (4, "ines", "/maps", 22001), (5, "tomo", "/maps", 61000)],
          "seq long, user_name string, url string, ts_ms long", c_src)
    joined = sjoins.interval_join(read_slices(spark, o_src, o_schema),
                                  read_slices(spark, c_src, "seq long, user_name string, url string, ts_ms long"),
                                  delay="1 minute")
    q = (joined.writeStream.format("parquet").option("path", f"{out}/d")
         .option("checkpointLocation", f"{out}/c").trigger(availableNow=True).start())
    run_to_end(q)
    got = sorted((r["order_id"], r["click_ts_ms"]) for r in spark.read.parquet(f"{out}/d").collect())
    assert got == [("k1", 7000), ("k1", 22000), ("k2", 61000)]


def test_stream_event_time_followups(spark):
    from tidemark.streaming import timers as stimers
    src, out = scratch(), scratch()
    schema = "seq long, user_name string, url string, ts_ms long"
    _feed(spark, [(1, "a", "/x", 500), (2, "a", "/y", 10499), (3, "b", "/x", 10500), (4, "end", "./x", SENTINEL_TS)], schema, src)
    q = (stimers.event_time_followup(read_slices(spark, src, schema), 10_000,
                                     watermark_delay="0 seconds")
         .writeStream.format("parquet").option("path", f"{out}/d")
         .option("checkpointLocation", f"{out}/c").trigger(availableNow=True).start())
    run_to_end(q)
    rows = spark.read.parquet(f"{out}/d").collect()
    follow = sorted(r["at_ms"] for r in rows if r["kind"] == "followup")
    assert follow == [10500, 20499, 20500]
    assert sum(1 for r in rows if r["kind"] == "arrival") == 4


def test_stream_periodic_pv_equals_batch(spark, clicks):
    from tidemark.operators import timers
    from tidemark.streaming import timers as stimers
    src, out = scratch(), scratch()
    horizon = clicks.agg(F.max("ts_ms")).first()[0]
    write_slices(clicks, src, "seq", 4)
    # A row that moves the watermark exactly to the horizon at the end of the replay.
    end = spark.createDataFrame([(2**62, "end-of-input", "./x", horizon + 3_600_000)], clicks.schema)
    end.coalesce(1).write.parquet(f"{src}/slice-99999")
    q = (stimers.periodic_pv(read_slices(spark, src, clicks.schema), 10_000, watermark_delay="1 hour")
         .writeStream.format("parquet").option("path", f"{out}/d")
         .option("checkpointLocation", f"{out}/c").trigger(availableNow=True).start())
    run_to_end(q)
    got = spark.read.parquet(f"{out}/d").where(~F.col("user_name").eqNullSafe("end-of-input"))
    want = timers.periodic_pv(clicks, 10_000)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_stream_expiring_last_event(spark, data_root):
    from tidemark.operators import timers
    from tidemark.streaming import expiry
    table = click_events(spark, f"{data_root}/sf0.001")
    src, out = scratch(), scratch()
    write_slices(table, src, "seq", 4)
    q = (expiry.last_event_changes(read_slices(spark, src, table.schema), 3_600_000,
                                   arrival_delay="0 seconds")
         .writeStream.format("parquet").option("path", f"{out}/d")
         .option("checkpointLocation", f"{out}/c").trigger(availableNow=True).start())
    run_to_end(q)
    got = expiry.current_entries(spark.read.parquet(f"{out}/d"))
    want = timers.expiring_last_event(table)
    got_users = {r["user_name"] for r in got.collect()}
    want_rows = {r["user_name"]: r["seq"] for r in want.collect()}
    # Entries idle for more than the ttl are deleted; the live ones are the batch result.
    assert got_users == set(want_rows)
    assert {r["user_name"]: r["seq"] for r in got.collect()} == want_rows


def _replay(spark, clicks, build):
    src, out = scratch(), scratch()
    _with_sentinel(spark, clicks, src, 4)
    q = (build(read_slices(spark, src, clicks.schema)).writeStream.outputMode("append")
         .format("parquet").option("path", f"{out}/d").option("checkpointLocation", f"{out}/c")
         .trigger(availableNow=True).start())
    run_to_end(q)
    return spark.read.parquet(f"{out}/d")


def test_stream_window_family_equals_batch(spark, clicks):
    got = _replay(spark, clicks, lambda s: swindows.windowed_counts(s, ["user_name"], 10_000, 5_000, delay="1 hour"))
    got = got.where(~F.col("user_name").eqNullSafe("sentinel"))
    want = windows.sliding_user_count(clicks, 10_000, 5_000)
    assert _rows(got.select(*want.columns)) == _rows(want)

    got = _replay(spark, clicks, lambda s: swindows.session_counts(s, 2_000, delay="1 hour"))
    got = got.where(~F.col("user_name").eqNullSafe("sentinel"))
    want = windows.session_user_count(clicks, 2_000)
    assert _rows(got.select(*want.columns)) == _rows(want)

    got = _replay(spark, clicks, lambda s: swindows.window_avg_timestamp(s, 10_000, delay="1 hour"))
    got = got.where(~F.col("user_name").eqNullSafe("sentinel"))
    want = windows.window_avg_timestamp(clicks, 10_000)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_stream_distinct_visitors_equals_batch(spark, clicks):
    got = _replay(spark, clicks, lambda s: swindows.window_uv(s, 10_000, 2_000, delay="1 hour"))
    got = got.where(F.col("window_start_ms") < SENTINEL_TS - 20_000)
    want = windows.sliding_pv_per_uv(clicks, 10_000, 2_000)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_stream_history_join_and_exports(spark, data_root):
    from tests.test_sinks import RecordingClient, calls
    from tidemark.operators import joins
    from tidemark.sinks import files, stores
    from tidemark.sources.tables import app_payments, provider_payments
    from tidemark.streaming import joins as sjoins
    data_dir = f"{data_root}/sf0.001"
    app, prov = app_payments(spark, data_dir), provider_payments(spark, data_dir)
    a_src, p_src, out = scratch(), scratch(), scratch()
    write_slices(app, a_src, "ts_ms", 3)
    write_slices(prov, p_src, "ts_ms", 3)
    joined = sjoins.history_join(read_slices(spark, a_src, app.schema),
                                 read_slices(spark, p_src, prov.schema))
    q = (joined.writeStream.format("parquet").option("path", f"{out}/d")
         .option("checkpointLocation", f"{out}/c").trigger(availableNow=True).start())
    run_to_end(q)
    want = joins.history_join(app, prov)
    assert _rows(spark.read.parquet(f"{out}/d").select(*want.columns)) == _rows(want)

    table = click_events(spark, data_dir)
    c_src, rec = scratch(), scratch()
    write_slices(table, c_src, "seq", 3)
    run_to_end(stores.start_hash_export(read_slices(spark, c_src, table.schema),
                                        lambda: RecordingClient(rec), f"{out}/hc", available_now=True))
    state = {}
    for op in calls(rec):
        if op[0] == "hset":
            state[op[2]] = op[3]
        else:
            state.pop(op[2], None)
    want = {r["user_name"]: r["url"] for r in stores.latest_url_per_user(table).collect()
            if r["url"] is not None}
    assert state == want

    run_to_end(files.stream_csv_table(read_slices(spark, c_src, table.schema).where(
        F.col("user_name") == "kiosk-lobby-3").select("url", "user_name"), f"{out}/csv",
        f"{out}/cc", "url string, user_name string", available_now=True))
    back = files.read_csv_table(spark, f"{out}/csv", "url string, user_name string")
    want_rows = table.where(F.col("user_name") == "kiosk-lobby-3").select("url", "user_name")
    assert _rows(back) == _rows(want_rows)


def test_stream_union_and_top_users(spark, data_root, clicks):
    from tidemark.operators import transforms
    from tidemark.plans import text as ptext
    from tidemark.sources.tables import click_log
    from tidemark.streaming import ranking as sranking
    from tidemark.streaming import union as sunion
    from tidemark.sources import click_log as click_log_mod
    data_dir = f"{data_root}/sf0.001"
    logs = click_log(spark, data_dir)
    l_src, c_src, out = scratch(), scratch(), scratch()
    # Two micro-batches per input: the second batch runs under the watermark
    # that the first one set.
    log_halves = [logs.where(F.pmod(F.xxhash64("line"), F.lit(2)) == i) for i in (0, 1)]
    mid = clicks.agg(F.expr("percentile_approx(seq, 0.5)")).first()[0]
    click_halves = [clicks.where(F.col("seq") <= mid), clicks.where(F.col("seq") > mid)]
    for i in (0, 1):
        log_halves[i].coalesce(1).write.parquet(f"{l_src}/slice-{i:05d}")
        click_halves[i].coalesce(1).write.parquet(f"{c_src}/slice-{i:05d}")
    merged = sunion.union_streams(read_slices(spark, l_src, logs.schema),
                                  read_slices(spark, c_src, clicks.schema))
    q = (merged.writeStream.format("parquet").option("path", f"{out}/u")
         .option("checkpointLocation", f"{out}/uc").trigger(availableNow=True).start())
    run_to_end(q)
    want = ptext.union_streams(spark, data_dir)
    assert _rows(spark.read.parquet(f"{out}/u").select(*want.columns)) == _rows(want)
    first_logs, _ = click_log_mod.split_parsed(click_log_mod.parse_click_lines(log_halves[0]), [])
    expected = transforms.merged_watermark(first_logs, click_halves[0]).first()["watermark_ms"]
    # Spark's watermark is max - delay; the reported form subtracts one more millisecond.
    assert sunion.reported_watermark_ms(q) - 1 == expected

    q = sranking.start_top_users(read_slices(spark, c_src, clicks.schema), f"{out}/t",
                                 f"{out}/tc", 2, available_now=True)
    run_to_end(q)
    got = spark.read.parquet(f"{out}/t")
    last = got.agg(F.max("batch")).first()[0]
    want = ranking.top_users(clicks, 2)
    assert _rows(got.where(F.col("batch") == last).select(*want.columns)) == _rows(want)


def test_stream_count_window_leader_and_fragments(spark, clicks):
    from tidemark.operators import lateness
    from tidemark.streaming import lateness as slateness
    src, out = scratch(), scratch()
    write_slices(clicks, src, "seq", 3)
    profile = srunning.running_profile(read_slices(spark, src, clicks.schema))
    q = (profile.writeStream.format("parquet").option("path", f"{out}/p")
         .option("checkpointLocation", f"{out}/pc").trigger(availableNow=True).start())
    run_to_end(q)
    want = windows.count_window(clicks, 10, 2)
    got = srunning.count_window(spark.read.parquet(f"{out}/p"), 10, 2)
    assert _rows(got.select(*want.columns)) == _rows(want)

    run_to_end(srunning.start_most_active_user(read_slices(spark, src, clicks.schema), f"{out}/m",
                                               f"{out}/mc", available_now=True))
    leaders = spark.read.parquet(f"{out}/m")
    last = leaders.where(F.col("batch") == leaders.agg(F.max("batch")).first()[0]).first()
    final = running.most_active_user(clicks).orderBy(F.desc("seq")).first()
    assert (last["leader"], last["leader_cnt"]) == (final["leader"], final["leader_cnt"])

    # One row per micro-batch, so the stream's watermark equals the batch audit's.
    rows = [(s, "u", "./home", t) for s, t in LATE]
    lsrc = scratch()
    for seq, _, _, ts in rows:
        spark.createDataFrame([(seq, "u", "./home", ts)], clicks.schema).coalesce(1).write.parquet(
            f"{lsrc}/slice-{seq:05d}")
    run_to_end(slateness.start_timer_window_count(read_slices(spark, lsrc, clicks.schema),
                                                  f"{out}/f", f"{out}/fc", available_now=True))
    got = slateness.final_fragments(spark, f"{out}/f", f"{out}/fc")
    want = lateness.timer_window_count(spark.createDataFrame(rows, clicks.schema), 10_000, 0)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_stream_moving_average_equals_batch(spark, clicks):
    src, out = scratch(), scratch()
    _with_sentinel(spark, clicks, src, 4)
    q = (srunning.moving_avg_rows(read_slices(spark, src, clicks.schema), 3, delay="1 hour")
         .writeStream.format("parquet").option("path", f"{out}/d")
         .option("checkpointLocation", f"{out}/c").trigger(availableNow=True).start())
    run_to_end(q)
    got = spark.read.parquet(f"{out}/d").where(~F.col("user_name").eqNullSafe("sentinel"))
    want = running.moving_avg_rows(clicks, 3)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_stream_processing_time_followups(spark):
    import time
    from tidemark.streaming import timers as stimers
    src, out = scratch(), scratch()
    schema = "seq long, user_name string, url string, ts_ms long"
    _feed(spark, [(1, "a", "/x", 77), (2, "b", "/y", 66)], schema, src)
    q = (stimers.processing_time_followup(read_slices(spark, src, schema), 1_000)
         .writeStream.format("parquet").option("path", f"{out}/d")
         .option("checkpointLocation", f"{out}/c").trigger(processingTime="500 milliseconds").start())
    deadline = time.time() + 60
    while time.time() < deadline:
        time.sleep(1)
        try:
            rows = spark.read.parquet(f"{out}/d").collect()
        except Exception:
            continue
        if sum(1 for r in rows if r["kind"] == "followup") == 2:
            break
    q.stop()
    rows = spark.read.parquet(f"{out}/d").collect()
    arrivals = {r["user_name"]: r["at_ms"] for r in rows if r["kind"] == "arrival"}
    follow = {r["user_name"]: r["at_ms"] for r in rows if r["kind"] == "followup"}
    assert set(arrivals) == {"a", "b"}
    # Each follow-up is due one delay after its arrival on the processing clock.
    assert follow == {u: t + 1_000 for u, t in arrivals.items()}


def test_stream_log_counts_and_index_export(spark, data_root):
    from tests.test_sinks import RecordingClient, calls
    from tidemark.plans import text as ptext
    from tidemark.sinks import stores
    from tidemark.sources.tables import click_log
    from tidemark.sources.text import read_text, write_lines_by_file
    from tidemark.streaming import ingest
    data_dir = f"{data_root}/sf0.001"
    src, out = scratch(), scratch()
    write_lines_by_file(click_log(spark, data_dir), f"{src}/lines")
    # A last file far ahead in time closes every window.
    end = spark.createDataFrame([("end, ./end, 4102444800000", "zz-end")], "line string, file_name string")
    end.write.mode("append").partitionBy("file_name").text(f"{src}/lines")
    lines = read_text(spark, f"{src}/lines", streaming=True, schema="value string, file_name string")
    run_to_end(ingest.start_log_url_view_count(
        lines, f"{out}/counts", f"{out}/late", f"{out}/rejects", f"{out}/ckpt", delay_ms=3_600_000,
        available_now=True))
    got = spark.read.parquet(f"{out}/counts").where(F.col("url") != "./end")
    want = ptext.log_url_view_count(spark, data_dir)
    assert _rows(got.select(*want.columns)) == _rows(want)

    table = click_events(spark, data_dir)
    c_src, rec = scratch(), scratch()
    write_slices(table, c_src, "seq", 2)
    run_to_end(stores.start_index_export(read_slices(spark, c_src, table.schema),
                                         lambda: RecordingClient(rec), f"{out}/ic", available_now=True))
    sent = {d[0]: d[1] for c in calls(rec) for d in c[2]}
    want = {r["doc_id"]: r["body"] for r in stores.click_documents(table).collect()}
    assert sent == want


def test_stream_ingest_resumes_without_loss_or_repeats(spark, data_root):
    from tidemark.plans import text as ptext
    from tidemark.sources.tables import click_log
    from tidemark.sources.text import read_text, write_lines_by_file
    from tidemark.streaming import ingest
    data_dir = f"{data_root}/sf0.001"
    logs = click_log(spark, data_dir)
    files = sorted(r[0] for r in logs.select("file_name").distinct().collect())
    half = len(files) // 2
    src, out = scratch(), scratch()

    def run():
        lines = read_text(spark, f"{src}/lines", streaming=True,
                          schema="value string, file_name string", max_files_per_trigger=1)
        run_to_end(ingest.start_click_log_ingest(lines, f"{out}/clicks", f"{out}/rejects",
                                                 f"{out}/ckpt", available_now=True))

    write_lines_by_file(logs.where(F.col("file_name").isin(files[:half])), f"{src}/lines")
    run()
    # The job stops; more files land; it resumes from its checkpoint.
    (logs.where(F.col("file_name").isin(files[half:])).select("line", "file_name")
     .write.mode("append").partitionBy("file_name").option("lineSep", "\n").text(f"{src}/lines"))
    run()
    got = spark.read.parquet(f"{out}/clicks").select("user_name", "url", "ts_ms", "file_name")
    assert _rows(got) == _rows(ptext.click_log_ingest(spark, data_dir))
    assert got.count() + spark.read.parquet(f"{out}/rejects").count() == logs.count()


def test_stream_window_top_users_equals_batch(spark, clicks):
    src, out = scratch(), scratch()
    _with_sentinel(spark, clicks, src, 4)
    run_to_end(swindows.start_window_top_users(read_slices(spark, src, clicks.schema), f"{out}/d",
                                               f"{out}/c", delay="1 hour", available_now=True))
    got = spark.read.parquet(f"{out}/d").where(~F.col("user_name").eqNullSafe("sentinel"))
    want = ranking.window_top_users(clicks, 10_000, 2)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_stream_cumulating_counts_equal_batch(spark, clicks):
    got = _replay(spark, clicks, lambda s: swindows.cumulating_counts(s, 10_000, 5_000, delay="1 hour"))
    got = got.where(~F.col("user_name").eqNullSafe("sentinel"))
    want = windows.cumulating_user_count(clicks, 10_000, 5_000)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_stream_window_traffic_summary_equals_batch(spark, clicks):
    src, out = scratch(), scratch()
    _with_sentinel(spark, clicks, src, 4)
    run_to_end(swindows.start_window_traffic_summary(
        read_slices(spark, src, clicks.schema), f"{out}/d", f"{out}/c", 10_000, delay="1 hour",
        available_now=True))
    got = spark.read.parquet(f"{out}/d").where(F.col("window_start_ms") < SENTINEL_TS - 10_000)
    want = windows.window_traffic_summary(clicks, 10_000)
    assert _rows(got.select(*want.columns)) == _rows(want)
