"""Physical output layout: even spreading and rule-based placement.

Both produce a ``part`` column and a frame whose physical partition ``p``
holds exactly the rows with ``part == p`` (``repartitionById`` places rows by
an integer expression rather than by its hash).

A few partitions hold the whole table, so one task reads a large share of it.
Rows therefore move in compressed column blocks, which take about a third of
the space of single rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.prefix import count_of, prefix_scan

# A task packs its rows whenever it holds this many bytes of them.
PACK_BYTES = 32 << 20


def _is_text(kind: pa.DataType) -> bool:
    return pa.types.is_string(kind) or pa.types.is_large_string(kind)


def _block(rows: pa.Table) -> bytes:
    """The rows as a compressed Arrow stream that holds each repeated text once."""
    columns = [c.dictionary_encode() if _is_text(c.type) else c for c in rows.columns]
    coded = pa.Table.from_arrays(columns, names=rows.column_names)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, coded.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(coded)
    return sink.getvalue().to_pybytes()


def _blocks(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One block for each value of ``part``, its rows in their old order."""
    rows = pa.Table.from_batches(batches)
    rows = rows.take(pc.sort_indices(rows["part"])).combine_chunks()
    runs = pc.run_end_encode(rows["part"].combine_chunks())
    ends = runs.run_ends.to_pylist()
    blocks = [_block(rows.slice(start, end - start)) for start, end in zip([0, *ends], ends)]
    return pa.RecordBatch.from_arrays([runs.values, pa.array(blocks, pa.binary())], names=["part", "block"])


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.nbytes
        if size >= PACK_BYTES:
            yield _blocks(held)
            held, size = [], 0
    if held:
        yield _blocks(held)


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.column("block"):
            for rows in pa.ipc.open_stream(block.as_buffer()):
                columns = [c.dictionary_decode() if pa.types.is_dictionary(c.type) else c for c in rows.columns]
                yield pa.RecordBatch.from_arrays(columns, names=rows.schema.names)


def place_by(df: DataFrame, n: int, part: Column) -> DataFrame:
    """Put each row in partition ``part`` (0 <= part < n); keeps ``part`` as a column."""
    placed = df.withColumn("part", part.cast("int"))
    packed = placed.mapInArrow(_pack, "part int, block binary")
    try:
        return packed.repartitionById(n, F.col("part")).mapInArrow(_unpack, placed.schema)
    except PySparkNotImplementedError:  # a type without an Arrow form, such as intervals of months
        return placed.repartitionById(n, F.col("part"))


def partition_by_rule(df: DataFrame, n: int = 4, rule: Column | None = None) -> DataFrame:
    """Place rows by a caller's integer rule; default ``pmod(ts_ms, 2)``.

    Exactly ``n`` partitions exist afterwards, including empty ones.
    """
    rule = F.pmod(F.col("ts_ms"), F.lit(2)) if rule is None else rule
    return place_by(df.select("seq", "ts_ms"), n, rule)


def rebalance_rows(df: DataFrame, n: int = 4, order_col: str = "seq") -> DataFrame:
    """Spread rows over ``n`` partitions whose sizes differ by at most one.

    Each row gets its global position in ``order_col`` order from a
    distributed prefix count and goes to partition ``position mod n``, so a
    hot user cannot enlarge any partition. (``repartition(n)`` is only
    balanced per input partition.)
    """
    numbered = prefix_scan(df, [], [order_col], {"_pos": count_of("*")})
    dealt = numbered.withColumn("part", F.pmod(F.col("_pos") - 1, F.lit(n))).drop("_pos")
    return place_by(dealt, n, F.col("part"))
