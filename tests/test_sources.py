"""Readers: text files (batch and stream), CSV click files, topic records."""

from __future__ import annotations

from collections import Counter


from tests.streams import run_to_end, scratch
from tidemark.sources import click_log, text, topics
from tidemark.sources.tables import click_log as click_log_table


def test_text_scan_batch_and_stream(spark, data_root):
    lines = click_log_table(spark, f"{data_root}/sf0.001")
    src, out = scratch(), scratch()
    text.write_lines_by_file(lines, f"{src}/logs")
    batch = text.text_scan(spark, f"{src}/logs")
    want = Counter(map(tuple, lines.select("line", "file_name").collect()))
    assert Counter(map(tuple, batch.collect())) == want
    stream = text.text_scan(spark, f"{src}/logs", streaming=True)
    q = (stream.writeStream.format("parquet").option("path", f"{out}/d")
         .option("checkpointLocation", f"{out}/c").trigger(availableNow=True).start())
    run_to_end(q)
    got = spark.read.parquet(f"{out}/d").select("line", "file_name")
    assert Counter(map(tuple, got.collect())) == want


def test_click_csv_files_as_named_table(spark):
    src = scratch()
    # Made-up click file lines, as a collector writes them.
    rows = ["Ana, ./tea, 31", "Ugo,./rye,42", "", "Al, ./x, 12a", "Cy, , 5"]
    spark.createDataFrame([(r,) for r in rows], "value string").coalesce(1).write.text(f"{src}/f")
    table = click_log.read_click_csv(spark, f"{src}/f", table_name="click_files")
    assert table.schema.simpleString() == "struct<user_name:string,url:string,ts_ms:bigint>"
    got = sorted(map(tuple, spark.table("click_files").collect()), key=str)
    assert got == sorted([("Ana", "./tea", 31), ("Ugo", "./rye", 42), ("Al", "./x", None),
                          ("Cy", None, 5)], key=str)
    stream = click_log.read_click_csv(spark, f"{src}/f", streaming=True)
    assert stream.isStreaming and stream.columns == ["user_name", "url", "ts_ms"]


def test_topic_records_to_messages(spark):
    # Made-up topic records: binary values, as the Kafka source delivers them.
    raw = spark.createDataFrame([(bytearray(b"Ana, ./tea, 86400031"),), (bytearray(b"bad line"),),
                                 (bytearray("Zoë, ./q?x=😀, 1030".encode()),)], "value binary")
    values = topics.message_values(raw)
    assert [r[0] for r in values.collect()][1] == "bad line"
    rendered = [r[0] for r in topics.render_click_messages(values).collect()]
    assert rendered == ["Event{user='Ana', url='./tea', timestamp=1970-01-02 00:00:00.031}",
                        "Event{user='Zoë', url='./q?x=😀', timestamp=1970-01-01 00:00:01.03}"]
