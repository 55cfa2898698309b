"""Whitening of embeddings: uncorrelated components of variance 1, strongest first.

1. Each partition folds its vectors into a spectrum: the eigenvalues and
   eigenvectors of their scatter around their mean. It grows by centred
   rank-one updates, whose new eigenvalues are the roots of the secular
   equation; directions that an update doesn't touch are deflated. Vectors
   arrive in batches, and a batch with more vectors than dimensions is first
   written as one vector per dimension with the same scatter, which saves most
   updates and changes nothing else.
2. Spectra are merged in rounds. The second one's eigenpairs and the
   difference of the means are rank-one updates of the first.
3. A Rayleigh-Ritz step over all vectors removes what rounding has left: the
   exact covariance in the basis found so far is small and nearly diagonal.

Vectors are whole numbers, as quantised embeddings are, so that counts, sums
and deviations are exact whatever the offset of the values.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_dir

_FAN_IN = 16
_STEPS = 60
_SPECTRUM = "n long, sums array<long>, values array<double>, basis array<double>"


@dataclass
class Spectrum:
    """Number and sums of vectors, and the eigenpairs of their scatter (ascending, in columns)."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @staticmethod
    def empty(size: int) -> Spectrum:
        return Spectrum(0, np.zeros(size, dtype=np.int64), np.zeros(size), np.eye(size))

    def add(self, rows: np.ndarray) -> None:
        """Take in vectors of whole numbers, the rows of a matrix."""
        n, sums = len(rows), rows.sum(axis=0)
        self._join(n, sums, np.linalg.qr((n * rows - sums) / n, mode="r"))

    def merge(self, other: Spectrum) -> None:
        """Take in the vectors behind another spectrum."""
        self._join(other.n, other.sums, (other.basis * np.sqrt(np.maximum(other.values, 0))).T)

    def _join(self, n: int, sums: np.ndarray, updates: np.ndarray) -> None:
        """Add ``n`` vectors whose scatter around their own mean is that of ``updates`` around 0."""
        for update in updates:
            self.update(update)
        if self.n:
            self.update((sums / n - self.sums / self.n) * np.sqrt(self.n / (self.n + n) * n))
        self.n, self.sums = self.n + n, self.sums + sums

    def update(self, vector: np.ndarray) -> None:
        """Eigenpairs after ``vector vector'`` is added to the scatter."""
        values, basis = self.values, self.basis
        z = vector @ basis
        length = np.sqrt(z @ z)
        least = 8 * np.finfo(float).eps * max(values[-1], length * length)
        for k in np.flatnonzero(np.diff(values) <= least):  # equal values: turn z into one of the two
            if both := np.hypot(z[k], z[k + 1]):
                c, s = z[k + 1] / both, z[k] / both
                basis[:, [k, k + 1]] = basis[:, [k, k + 1]] @ np.array([[c, s], [-s, c]])
                z[k], z[k + 1] = 0.0, both
        live = np.flatnonzero(np.abs(z) * length > least)
        if len(live):
            new, turn = _secular(values[live], z[live])
            values = values.copy()
            values[live] = new
            basis[:, live] = basis[:, live] @ turn
            order = np.argsort(values, kind="stable")
            self.values, self.basis = values[order], basis[:, order]


def _secular(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs of ``diag(d) + z z'`` for ascending, distinct ``d`` and ``z`` without zeros.

    Each eigenvalue lies between its neighbours in ``d`` and is sought as a
    distance from the nearer one, which keeps small distances accurate. A step
    solves the equation with one pole for all terms on either side; where that
    leaves the known bracket, the bracket is halved.
    """
    size, squares = len(d), z * z
    upper = np.append(d[1:], d[-1] + squares.sum())
    gap = upper - d
    middle = 1 + squares @ (1 / (d[:, None] - (d + gap / 2)))
    from_upper = (middle < 0) & (np.arange(size) < size - 1)
    near = np.where(from_upper, upper, d)
    low = np.where(from_upper, -gap / 2, np.where(middle < 0, gap / 2, 0.0))
    high = np.where(from_upper, 0.0, np.where(middle < 0, gap, gap / 2))
    sides = np.triu(np.ones((size, size)))
    poles, left, right = d[:, None] - near, d - near, upper - near
    at = (low + high) / 2
    for _ in range(_STEPS):
        terms = 1 / (poles - at)
        value = 1 + squares @ terms
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        slopes = squares[:, None] * terms * terms
        slope = slopes.sum(axis=0)
        below = (slopes * sides).sum(axis=0)
        p, q = left - at, right - at
        c = value - p * below - q * (slope - below)
        a, b = (p + q) * value - p * q * slope, p * q * value
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0.0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        new = at + step
        new = np.where(new == 0, at * np.finfo(float).eps, new)  # rounded onto the pole beside the eigenvalue
        new = np.where((new >= low) & (new <= high), new, (low + high) / 2)
        done, at = np.all(np.abs(new - at) <= 1e-8 * np.abs(new)), new  # steps converge quadratically
        if done:
            break
    apart = poles - at
    # The vector that has exactly these eigenvalues gives orthogonal eigenvectors.
    ratio = d - d[:, None]
    np.fill_diagonal(ratio, 1.0)
    exact = np.sqrt(np.prod(-apart / ratio, axis=1)) * np.sign(z)
    vectors = exact[:, None] / apart
    return near + at, vectors / np.sqrt((vectors * vectors).sum(axis=0))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _row(found: Spectrum) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "n": [found.n], "sums": [found.sums], "values": [found.values], "basis": [found.basis.ravel()]})


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = None
    for batch in batches:
        if batch.num_rows:
            rows = _matrix(batch["vector"])
            found = found or Spectrum.empty(rows.shape[1])
            found.add(rows)
    if found:
        yield _row(found)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for row in batch.to_pylist():
            size = len(row["sums"])
            part = Spectrum(row["n"], np.array(row["sums"]), np.array(row["values"]),
                            np.array(row["basis"]).reshape(size, size))
            if total:
                total.merge(part)
            else:
                total = part
    if total:
        yield _row(total)


def fit_spectrum(vectors: DataFrame) -> Spectrum | None:
    """The spectrum of all vectors; None if there are none."""
    parts = vectors.select("vector").mapInArrow(_fit, _SPECTRUM).checkpoint()
    left = parts.count()
    while left > 1:
        left = -(-left // _FAN_IN)
        parts = parts.repartition(left).mapInArrow(_merge, _SPECTRUM).checkpoint()
    row = parts.first()
    return row and Spectrum(row["n"], np.array(row["sums"]), np.array(row["values"]),
                            np.array(row["basis"]).reshape(len(row["sums"]), -1))


def covariance(vectors: DataFrame, n: int, sums: np.ndarray, onto: np.ndarray) -> np.ndarray:
    """Covariance of all vectors, centred and then projected onto the columns of ``onto``."""
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((onto.shape[1], onto.shape[1]))
        for batch in batches:
            if batch.num_rows:
                rows = (n * _matrix(batch["vector"]) - sums) / n @ onto
                total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"entries": [total.ravel()]})

    entries = (vectors.select("vector").mapInArrow(scatter, "entries array<double>")
               .select(F.posexplode("entries")).groupBy("pos").agg(F.sum("col").alias("sum")).collect())
    total = np.zeros(onto.shape[1] ** 2)
    total[[r["pos"] for r in entries]] = [r["sum"] for r in entries]
    return total.reshape(onto.shape[1], -1) / n


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """The strongest ``components`` of every row of ``vectors`` (``vec_id, vector array<long>``).

    Columns, one row per vector and component: ``vec_id``, ``component`` (from
    1), ``n`` (number of vectors), ``deviation`` (``n`` squared times the
    vector's squared distance from the mean, exact), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error`` (largest difference between the covariance of the
    whitened vectors and the identity).

    Null or empty vectors and those with a null entry are left out, as are
    components without variance: equal vectors, a single one or an empty table
    give no row. All vectors must have the same length, and ``n`` times an
    entry must fit into 63 bits. Repeated rows count each; other columns don't
    matter.
    """
    shared_dir(vectors.sparkSession)
    vectors = vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector")).where(
        (F.size("vector") > 0) & ~F.exists("vector", F.isnull))
    schema = "vec_id long, deviation decimal(38,0), whitened array<double>"
    found = fit_spectrum(vectors)
    if found is None:
        n, sums, onto, explained, error = 0, np.zeros(1, dtype=np.int64), np.zeros((1, 0)), np.zeros(0), 0.0
    else:
        n, sums = found.n, found.sums
        values, turn = np.linalg.eigh(covariance(vectors, n, sums, found.basis))
        values, turn = values[::-1], turn[:, ::-1]
        keep = np.flatnonzero(values > values.sum() * 1e-12)[:components]
        onto, explained = found.basis @ turn[:, keep] / np.sqrt(values[keep]), values[keep] / values.sum()
        error = (float(np.abs(covariance(vectors, n, sums, onto) - np.eye(len(keep))).max())
                 if len(keep) else 0.0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apart = n * _matrix(batch["vector"]) - sums
                squares = (apart.astype(object) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([
                    batch["vec_id"], pa.array(map(decimal.Decimal, squares), pa.decimal128(38, 0)),
                    pa.array(list(apart / n @ onto), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    share = F.array(*[F.lit(float(x)) for x in explained]).cast("array<double>")
    return (vectors.mapInArrow(project, schema)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(share, "at").alias("explained"), F.lit(error).alias("identity_error")))
