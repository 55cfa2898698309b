"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Unit vectors are projected on many random directions. Close vectors fall near
each other on every direction, others on few. Vectors are sorted into cells by
groups of directions; in a cell, a pair collides on a direction when one lies
in the window around the other. Pairs that collide often enough are verified by
their cosine. A window on one direction alone would hold a third of all
vectors, so candidates come from whole groups of directions. Equal vectors are
one vector with a number of copies in all of this.

The number of groups and the least count follow from the chosen recall for a
pair exactly at the threshold; closer pairs are found more surely.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tidemark.llm.cells import compare_in_cells, smallest_linked
from tidemark.llm.components import connected_components
from tidemark.operators.skew import spread_heavy_keys

_CELL_WIDTH = 2.0
_COUNTED = 24
_EXPECTED_CELL_ROWS = 200


def _same_cell(distance: float) -> float:
    """Chance that two projections at normal distance ``distance`` share a randomly placed cell."""
    normal = NormalDist(0, distance)
    inside = 2 * normal.cdf(_CELL_WIDTH) - 1
    mean = 2 * distance * (1 - math.exp(-_CELL_WIDTH**2 / (2 * distance**2))) / math.sqrt(2 * math.pi)
    return inside - mean / _CELL_WIDTH


@dataclass(frozen=True)
class Plan:
    """Parameters of one search, the same in every task."""

    threshold: float
    directions: int
    groups: int
    window: float
    least_count: int

    @staticmethod
    def fit(n: int, threshold: float, recall: float) -> Plan:
        distance = max(math.sqrt(2 - 2 * threshold), 1e-3)
        missed = (1 - recall) / 2
        ratio = max(n, 1) / _EXPECTED_CELL_ROWS
        directions = max(2, round(math.log(max(ratio, 1)) / -math.log(_same_cell(math.sqrt(2)))))
        groups = math.ceil(math.log(missed) / math.log(1 - _same_cell(distance) ** directions))
        window = 2.5 * distance
        hit = 2 * NormalDist(0, distance).cdf(window) - 1
        count, lost = 0, 0.0
        while lost <= missed:  # chance that a pair at the threshold collides `count` times or less
            lost += math.comb(_COUNTED, count) * hit**count * (1 - hit) ** (_COUNTED - count)
            count += 1
        return Plan(threshold, directions, groups, window, count - 1)

    def projector(self, dimension: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        random = np.random.default_rng(dimension)
        n = self.directions * self.groups
        return (random.standard_normal((dimension, n)), random.random(n) * _CELL_WIDTH,
                random.standard_normal((dimension, _COUNTED)))

    def cells(self, unit: np.ndarray) -> np.ndarray:
        """The cell of every vector in every group of directions."""
        axes, shift, _ = self.projector(unit.shape[1])
        steps = np.floor((unit @ axes + shift) / _CELL_WIDTH).astype(np.int64).view(np.uint64)
        steps = steps.reshape(len(unit), self.groups, self.directions)
        out = np.full((len(unit), self.groups), unit.shape[1], dtype=np.uint64)
        out = out * np.uint64(1009) + np.arange(self.groups, dtype=np.uint64)
        for k in range(self.directions):
            out = (out ^ (out >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + steps[:, :, k]
        return out.view(np.int64)


def _unit(values: np.ndarray) -> np.ndarray | None:
    """The vector at length 1 in double precision, or None if it has no direction."""
    vector = values.astype(np.float64)
    largest = np.abs(vector).max(initial=0.0)
    if not np.isfinite(largest) or largest == 0:
        return None
    vector = vector / largest
    return vector / np.linalg.norm(vector)


def _pack(dtype: str):
    """Rows of (vec_id, key, vector): a digest and the bytes of the vector; null if it can't have links."""
    def packed(values: pa.ListScalar) -> bytes | None:
        if not values.is_valid or values.values.null_count or not len(values.values):
            return None
        raw = values.values.to_numpy(zero_copy_only=False)
        return None if _unit(raw) is None else raw.astype(dtype).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [packed(values) for values in batch["embedding"]]
            keys = [None if v is None else hashlib.sha256(v).digest()[:16] for v in found]
            yield pa.record_batch({"vec_id": batch["vec_id"].cast(pa.int64()), "key": pa.array(keys, pa.binary()),
                                   "vector": pa.array(found, pa.binary())})
    return run


def _place(plan: Plan, dtype: str):
    """Rows of (vec_id, copies, cell, vector): one for each group of directions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_length: dict[int, list[int]] = {}
            for row, vector in enumerate(batch["vector"]):
                by_length.setdefault(len(vector.as_py()), []).append(row)
            for found in by_length.values():
                for i in range(0, len(found), 1000):
                    part = batch.take(pa.array(found[i:i + 1000]))
                    cells = plan.cells(np.stack([_unit(np.frombuffer(v.as_py(), dtype)) for v in part["vector"]]))
                    for group in cells.T:
                        yield pa.record_batch({"vec_id": part["vec_id"], "copies": part["copies"],
                                               "cell": pa.array(np.ascontiguousarray(group)), "vector": part["vector"]})
    return run


def _compare(plan: Plan, dtype: str):
    def run(rows: pa.Table, n: int) -> pa.RecordBatch | None:
        ids, cell = rows["vec_id"].to_numpy(), rows["cell"][0].as_py()
        unit = np.stack([_unit(np.frombuffer(v.as_py(), dtype)) for v in rows["vector"]])
        points = (unit @ plan.projector(unit.shape[1])[2]).astype(np.float32)
        within = n == len(ids)
        left, right = [], []
        for i in range(0, n, 256):
            stop, first = min(i + 256, n), i if within else n
            count = np.zeros((stop - i, len(ids) - first), dtype=np.int8)
            for k in range(_COUNTED):
                count += np.abs(points[i:stop, k, None] - points[None, first:, k]) <= plan.window
            a, b = np.nonzero(count >= plan.least_count)
            a, b = a + i, b + first
            keep = a < b
            a, b = a[keep], b[keep]
            for j in range(0, len(a), 1 << 16):
                x, y = a[j:j + (1 << 16)], b[j:j + (1 << 16)]
                near = np.einsum("ij,ij->i", unit[x], unit[y]) >= plan.threshold
                left.append(x[near])
                right.append(y[near])
        left, right = np.concatenate(left or [[]]).astype(int), np.concatenate(right or [[]]).astype(int)
        if not len(left):
            return None
        # A pair counts in the first cell that holds both.
        cells = plan.cells(unit)
        number = int(np.flatnonzero(cells[left[0]] == cell)[0])
        earlier = np.zeros(len(left), dtype=bool)
        for k in range(number):
            earlier |= cells[left, k] == cells[right, k]
        left, right = left[~earlier], right[~earlier]
        links, copies = np.zeros(len(ids), dtype=np.int64), rows["copies"].to_numpy()
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        label = smallest_linked(ids, left, right)
        some = links > 0
        return pa.record_batch({"a": pa.array(ids[some]), "b": pa.array(label[some]),
                                "n": pa.array(links[some])})
    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.9995,
                 block_rows: int = 1024) -> DataFrame:
    """Link vectors by cosine: ``vec_id, n_links, component_id, kept``.

    One row per row of ``vectors`` (``vec_id, embedding``; vec_id unique).
    ``n_links`` counts the other vectors at cosine ``threshold`` or more,
    ``component_id`` is the smallest vec_id reachable over links, and ``kept``
    marks that vector. Each link is found with a chance of at least
    ``recall``; none is below the threshold. Vectors that are null, empty or
    zero, or hold a null or non-finite component, have no links, nor do
    vectors of different lengths. An empty table gives an empty result.
    """
    element = vectors.schema["embedding"].dataType.elementType
    dtype = "<f8" if isinstance(element, DoubleType) else "<f4"
    packed = vectors.select("vec_id", "embedding").mapInArrow(_pack(dtype), "vec_id long, key binary, vector binary")
    distinct = (packed.where(F.col("key").isNotNull()).groupBy("key", "vector")
                .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")).checkpoint())
    plan = Plan.fit(distinct.count(), threshold, recall)
    placed = distinct.select("vec_id", "copies", "vector").mapInArrow(
        _place(plan, dtype), "vec_id long, copies long, cell long, vector binary")
    found = compare_in_cells(placed, "vec_id", block_rows, _compare(plan, dtype),
                             "a long, b long, n long").checkpoint()
    links = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n"))
    components = connected_components(found).withColumnRenamed("id", "vec_id")
    groups = (distinct.select("key", "vec_id", "copies").join(links, "vec_id", "left")
              .join(components, "vec_id", "left")
              .select("key", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                      F.coalesce("component_id", "vec_id").alias("component_id")))
    slim = packed.select("vec_id", "key")
    members, groups, keys = spread_heavy_keys(slim.where(F.col("key").isNotNull()), groups, ["key"],
                                              "vec_id", "component_id")
    alone = slim.where(F.col("key").isNull()).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                     F.col("vec_id").alias("component_id"))
    return (members.join(groups, keys).select("vec_id", "n_links", "component_id").unionByName(alone)
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
