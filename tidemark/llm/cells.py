"""Comparison of the rows that share a cell, with cells of any size.

A cell above ``block_rows`` rows is cut into blocks, and every pair of blocks
is compared by a task of its own, so that no task gets a whole large cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_in_cells(rows: DataFrame, row_id: str, block_rows: int,
                     compare: Callable[[pa.Table, int], pa.RecordBatch | None],
                     schema: str) -> DataFrame:
    """Apply ``compare`` to every pair of blocks of every ``cell``.

    ``compare(rows, n)`` gets the rows of one block (``n`` equals their
    number: compare them with each other) or of two (compare the first ``n``
    with the rest), and returns a batch of ``schema`` or None.
    """
    large = (rows.groupBy("cell").count().where(F.col("count") > block_rows)
             .select("cell", F.ceil(F.col("count") / block_rows).cast("long").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1).cast("long"))
    dealt = (rows.join(large, "cell", "left").withColumn("blocks", blocks)
             .withColumn("block", F.pmod(F.xxhash64(row_id), "blocks"))
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("pair", F.least("block", "with") * F.col("blocks") + F.greatest("block", "with"))
             .withColumn("second", F.col("block") > F.col("with"))
             .drop("blocks", "block", "with"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _runs(batches):
            n = group.num_rows - int(np.count_nonzero(group["second"].to_numpy()))
            if 0 < n and (found := compare(group, n)) is not None:
                yield found

    return (dealt.repartition("cell", "pair").sortWithinPartitions("cell", "pair", "second")
            .mapInArrow(run, schema))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of two or more neighbouring rows with the same cell and pair."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table]).combine_chunks()
        starts = _starts(table)
        for start, stop in zip(starts[:-1], starts[1:]):
            if stop - start > 1:
                yield table.slice(start, stop - start)
        held = table.slice(starts[-1]) if len(starts) else None
    if held is not None and held.num_rows > 1:
        yield held


def _starts(table: pa.Table) -> np.ndarray:
    if not table.num_rows:
        return np.zeros(0, dtype=np.int64)
    cell, pair = table["cell"].to_numpy(), table["pair"].to_numpy()
    return np.r_[0, np.flatnonzero((cell[1:] != cell[:-1]) | (pair[1:] != pair[:-1])) + 1]


def smallest_linked(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Per row, the smallest id that the links ``left[k]``-``right[k]`` connect it with."""
    label = ids.copy()
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        if np.array_equal(new, label):
            return label
        label = new
