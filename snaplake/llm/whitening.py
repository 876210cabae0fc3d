"""Whitens embeddings: uncorrelated components of variance one, the strongest first.

Spark gathers the covariance of all vectors and projects them; only matrices of
the vectors' length come together. The eigenvectors are found by contour
integration: solving the shifted covariance at points around an interval of the
spectrum leaves what belongs to eigenvalues inside, from which a Rayleigh-Ritz
step takes the components. The inertia of the shifted covariance says how many
each interval must give, so none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.sources.tables import read_table

#: Entries become whole steps of 1 / SCALE plus OFFSET, so that their sums are exact.
SCALE, OFFSET = 64, 1_000_000
#: Steps beyond this size count as this size.
LARGEST = 2.0**60
#: Variance below this share of the total is rounding error and makes no component.
NO_VARIANCE = 1e-12
#: Eigenvalues that one contour encloses, unless more lie too close together to be parted.
INSIDE = 12
CONTOUR_POINTS = 8
#: A contour hardly lets anything through from beyond this many radii. All that is nearer needs room in the search.
REACH = 1.6


# ---------------------------------------------------------------- spectrum


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = v @ v
        if length:
            p = 2 * (a[k + 1 :, k + 1 :] @ v) / length
            w = p - v * (p @ v) / length
            a[k + 1 :, k + 1 :] -= np.outer(v, w) + np.outer(w, v)
            side = a[k + 1 :, k] - v * (2 * (v @ a[k + 1 :, k]) / length)
            a[k + 1 :, k] = a[k, k + 1 :] = side
    return np.diag(a).copy(), np.append(0, np.diag(a, 1) ** 2)


def count_above(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues exceed each shift: the positive pivots of the shifted matrix (Sylvester's law of inertia)."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot, above = np.ones_like(shifts), np.zeros(len(shifts), np.int64)
    for d, e in zip(diagonal, off):
        pivot = d - shifts - e / np.where(np.abs(pivot) < tiny, tiny, pivot)
        above += pivot > 0
    return above


def _intervals(diagonal: np.ndarray, off: np.ndarray, most: int, total: float) -> list[tuple[float, float, int, int]]:
    """Intervals (low, high, eigenvalues inside, eigenvalues in reach) over the largest `most` eigenvalues, cut where gaps are wide."""
    present = int(count_above(diagonal, off, np.array([NO_VARIANCE * total]))[0])
    if not present:
        return []
    most = min(most, present)
    # Halving brackets the eigenvalues of rank 1, 2, ... closely enough to see the gaps between them.
    low, high = np.zeros(present), np.full(present, total * (1 + 1e-9))
    for _ in range(52):
        middle = (low + high) / 2
        inside = count_above(diagonal, off, middle) > np.arange(present)
        low, high = np.where(inside, middle, low), np.where(inside, high, middle)
    near = np.append((low + high) / 2, 0.0)
    gaps = near[:-1] - near[1:]  # gap i parts ranks i and i + 1
    out, begin = [], 0
    top = near[0] + max(near[0] - near[min(INSIDE, present - 1)], 1e-3 * near[0]) / 10
    while begin < most:
        choices = np.arange(min(begin + INSIDE // 2, most) - 1, min(begin + INSIDE, present))
        if begin + INSIDE >= most:
            choices = choices[choices >= most - 1]
        cut = int(choices[np.argmax(gaps[choices])]) if len(choices) else present - 1
        while gaps[cut] < 1e-9 * near[0] and cut < present - 1:  # a cluster stays together
            cut += 1
        bottom = near[cut] - gaps[cut] / 2
        centre, reach = (bottom + top) / 2, REACH * (top - bottom) / 2
        below, above = count_above(diagonal, off, np.array([centre - reach, centre + reach]))
        out.append((bottom, top, cut + 1 - begin, int(below - above)))
        begin, top = cut + 1, bottom
    return out


def _rayleigh_ritz(matrix: np.ndarray, space: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    basis, _ = np.linalg.qr(space)
    values, turns = np.linalg.eigh(basis.T @ matrix @ basis)
    return values, basis @ turns


def contour_eigenvectors(matrix: np.ndarray, low: float, high: float, expected: int, in_reach: int) -> np.ndarray:
    """The eigenvectors of a symmetric matrix with eigenvalues in an interval, of which `expected` exist.

    Where eigenvalues lie close together, as for many vectors without a preferred direction, some
    just outside pass the contour almost as well as those inside. The search has room for all of them.
    """
    size, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(CONTOUR_POINTS)
    around = radius * np.exp(0.5j * np.pi * (1 - nodes))  # the upper half; the lower one mirrors it
    width = min(size, max(in_reach, expected) + 6)
    space = np.random.default_rng(1).standard_normal((size, width))
    tolerance = 1e-13 * np.linalg.norm(matrix)
    for _ in range(40):
        solved = [w * (z * np.linalg.solve((centre + z) * np.eye(size) - matrix, space)).real for z, w in zip(around, weights)]
        values, vectors = _rayleigh_ritz(matrix, np.sum(solved, axis=0))
        # What the contour left out shows up as chance directions, some with values inside; only true ones leave no error.
        error = np.linalg.norm(matrix @ vectors - vectors * values, axis=0)
        inside = np.flatnonzero((values > low) & (values < high))
        found = inside[np.argsort(error[inside])[:expected]]
        if len(found) == expected and error[found].max(initial=0) <= tolerance:
            return vectors[:, found]
        space = vectors
    if width < size:
        return contour_eigenvectors(matrix, low, high, expected, 2 * width)
    raise ArithmeticError(f"{len(found)} of {expected} eigenvalues found between {low} and {high}")


def strongest_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns; fewer than `most` if the rest is 0."""
    intervals = _intervals(*_tridiagonal(covariance), most, np.trace(covariance))
    if not intervals:
        return np.empty(0), np.empty((len(covariance), 0))
    found = np.hstack([contour_eigenvectors(covariance, *x) for x in intervals])
    values, vectors = _rayleigh_ritz(covariance, found)  # makes those of different intervals orthogonal
    order = np.argsort(-values)[:most]
    vectors = vectors[:, order]
    return values[order], vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])


# ---------------------------------------------------------------- vectors


def _steps(column: pa.Array, length: int | None = None) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Which vectors are complete (and have the length, if one is given), and by length their entries as whole steps."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    complete = (sizes > 0) & (np.bincount(owner, ~np.isfinite(entries), len(sizes)) == 0)
    if length is not None:
        complete &= sizes == length
    by_length = {}
    for size in np.unique(sizes[complete]).tolist():
        rows = entries[(complete & (sizes == size))[owner]].reshape(-1, size)
        by_length[size] = np.clip(np.floor(rows * SCALE), -LARGEST, LARGEST).astype(np.int64) + OFFSET
    return complete, by_length


def _exact_sum(rows: np.ndarray) -> np.ndarray:
    fits = float(np.abs(rows).max(initial=0)) * len(rows) < 2**62
    return rows.sum(axis=0).astype(object) if fits else rows.astype(object).sum(axis=0)


@dataclass
class Whitening:
    """A fitted transformation. `centre` and `rest` hold each mean exactly: centre + rest / n."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float

    def centred(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.centre) - self.rest / self.n

    def project(self, steps: np.ndarray) -> np.ndarray:
        return self.centred(steps) @ (self.vectors / np.sqrt(self.values))

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """The sum of (n * x - sum of all x) squared, exact; None if it needs more than 64 bits."""
        near = steps - self.centre
        if self.n * (float(np.abs(near).max(initial=0)) + 1) * near.shape[1] ** 0.5 < 2**31.4:
            return ((self.n * near - self.rest) ** 2).sum(axis=1).tolist()
        sums = ((self.n * near.astype(object) - self.rest.astype(object)) ** 2).sum(axis=1).tolist()
        return [x if x < 2**63 else None for x in sums]


def _column(vectors: DataFrame, vector_column: str) -> DataFrame:
    return vectors.select(F.col(vector_column).alias("vector"))


def _means(vectors: DataFrame, vector_column: str) -> tuple[int, np.ndarray, np.ndarray] | None:
    """Count, whole means and remainders over all complete vectors of the most common length."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, int] = {}
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, rows in _steps(batch.column("vector"))[1].items():
                counts[size] = counts.get(size, 0) + len(rows)
                sums[size] = sums.get(size, 0) + _exact_sum(rows)
        for size, total in sums.items():
            columns = [pa.array([size] * size, pa.int32()), pa.array(range(size), pa.int32()), pa.array([counts[size]] * size, pa.int64()), pa.array([Decimal(x) for x in total], pa.decimal128(38, 0))]
            yield pa.RecordBatch.from_arrays(columns, ["size", "position", "n", "total"])

    parts = _column(vectors, vector_column).mapInArrow(add, "size int, position int, n long, total decimal(38,0)")
    sums = parts.groupBy("size", "position").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    # A row for each entry of a vector, not for each vector.
    best = sums.groupBy("size").agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("position", "total"))).alias("sums")).orderBy(F.desc("n"), F.desc("size")).first()
    if best is None:
        return None
    pairs = [divmod(int(x.total), best.n) for x in best.sums]
    return best.n, np.array([a for a, _ in pairs], np.int64), np.array([b for _, b in pairs], np.int64)


def _second_moments(vectors: DataFrame, vector_column: str, length: int, place: Callable[[np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """The mean outer product of all complete vectors, each put in place first. Tasks add up their own; Spark adds up row by row."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for rows in _steps(batch.column("vector"), length)[1].values():
                placed = place(rows)
                total = placed.T @ placed + (0 if total is None else total)
        if total is not None:
            size, part = len(total), TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array([part] * size, pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["row", "part", "sums"])

    def total(parts: pa.Table) -> pa.Table:
        ordered = parts.sort_by("part")  # the same sum in each run
        return pa.table({"row": ordered["row"][:1], "part": ordered["part"][:1], "sums": pa.array([np.sum(ordered["sums"].to_pylist(), axis=0)], pa.list_(pa.float64()))})

    schema = "row int, part int, sums array<double>"
    rows = _column(vectors, vector_column).mapInArrow(add, schema).groupBy("row").applyInArrow(total, schema).orderBy("row").collect()
    return np.array([r.sums for r in rows]) / n


def fit_whitening(vectors: DataFrame, vector_column: str = "embedding", most: int = 32) -> Whitening | None:
    """Learns up to `most` components from all complete vectors; None if there are none."""
    means = _means(vectors, vector_column)
    if means is None:
        return None
    n, centre, rest = means
    start = Whitening(n, centre, rest, np.empty(0), np.empty((len(centre), 0)), 0.0)
    covariance = _second_moments(vectors, vector_column, len(centre), start.centred, n)
    values, components = strongest_components(covariance, most)
    return Whitening(n, centre, rest, values, components, float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: Whitening, vector_column: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    found = _second_moments(vectors, vector_column, len(model.centre), model.project, model.n)
    return float(np.abs(found - np.eye(len(found))).max(initial=0))


def whiten(vectors: DataFrame, model: Whitening, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per complete vector: id, whitened (array of double, strongest component first), deviation (long).

    A vector that is NULL or empty, or holds a NULL, NaN or infinite entry, is
    left out, here and when fitting, and so are vectors of another length than
    most have. Ids may be NULL or repeat; equal vectors give equal rows. Vectors
    that are all the same have no components, so `whitened` is empty then. Other
    columns are not read. `deviation` is the squared distance from the mean in
    whole steps times the number of vectors, or NULL beyond 64 bits.
    """

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            complete, by_length = _steps(batch.column("vector"), len(model.centre))
            for rows in by_length.values():
                columns = [batch.column("id").filter(pa.array(complete)), pa.array(list(model.project(rows)), pa.list_(pa.float64())), pa.array(model.deviations(rows), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "whitened", "deviation"])

    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    kind = vectors.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(project, f"id {kind}, whitened array<double>, deviation long").withColumnRenamed("id", id_column)


def whitened_embeddings(spark, tables_dir: str) -> DataFrame:
    """Each embedding's 32 strongest whitened components, with the variance that they explain."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(x)) for x in model.values / (model.total or 1)])
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).cast("double").alias("explained"), F.lit(identity_error(vectors, model)).alias("identity_error"),
    )
