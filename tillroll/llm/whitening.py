"""Whitening of embeddings on their leading principal components.

Entries are rounded down to whole steps of 1 / ``scale``, so counts, sums and
squared deviations are exact however the rows are dealt out.  The covariance is
never formed: it is only multiplied with a few vectors at a time, in one pass
over the packed embeddings, whose products are summed by Spark.

The eigenvectors come from the Jacobi-Davidson method.  A small subspace is
searched for the best approximations (Rayleigh-Ritz), each is corrected by the
solution of its projected equation, found with some steps of MINRES, and those
whose residual is down to rounding error are locked, largest eigenvalue first.
What the driver holds grows with the dimensions, not with the rows.

Defined results for odd input: null vectors and vectors with null, non-finite or
huge entries (from 2**24 steps) are left out, and so are those whose length is
not the most frequent one; repeated rows count each time; components without
variance are left out, so a single vector or equal ones give an empty result, as
does an empty table; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import store

BLOCK_ENTRIES = 1 << 18
LARGEST = 1 << 24


def usable_vectors(rows: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector is there and has only finite entries."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col(vector_col).isNotNull() & finite)


def pack_vectors(scale: int):
    """Blocks of vectors in whole steps, with their exact sums."""
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            dimensions = batch["vector"].value_lengths()[0].as_py() if batch.num_rows else 1
            for start in range(0, batch.num_rows, step := max(1, BLOCK_ENTRIES // max(1, dimensions))):
                part = batch.slice(start, step)
                values = np.floor(part["vector"].flatten().to_numpy() * scale).reshape(part.num_rows, -1)
                fits = (np.abs(values) < LARGEST).all(1)
                values = values[fits].astype(np.int64)
                kind = np.int16 if np.abs(values).max(initial=0) < 1 << 15 else np.int32
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part["id"].filter(pa.array(fits)).to_pylist()], pa.list_(pa.int64())),
                     pa.array([values.astype(kind).tobytes()], pa.binary()),
                     pa.array([values.sum(0).tolist()], pa.list_(pa.int64())), pa.array([int((values**2).sum())])],
                    ["ids", "steps", "sums", "squares"])

    return run


def unpacked(ids: int, steps: bytes, dimensions: int) -> np.ndarray:
    """A block's vectors, one a row."""
    kind = np.int16 if len(steps) == 2 * ids * dimensions else np.int32
    return np.frombuffer(steps, kind).reshape(ids, dimensions)


@dataclass
class PackedVectors:
    """Vectors in whole steps, stored in blocks, with exact totals."""

    blocks: DataFrame
    n: int
    sums: list[int]  # of each dimension
    squares: int  # of all entries

    @classmethod
    def pack(cls, rows: DataFrame, scale: int, id_col: str, vector_col: str) -> PackedVectors:
        vectors = usable_vectors(rows, vector_col).select(
            F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        lengths = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
        vectors = vectors.where(F.size("vector") == (lengths["size"] if lengths else 0))
        blocks = store(vectors.mapInArrow(pack_vectors(scale),
                                          "ids array<bigint>, steps binary, sums array<bigint>, squares bigint"), "vector-blocks")
        n, squares = blocks.agg(F.sum(F.size("ids")), F.sum(F.col("squares").cast("decimal(38,0)"))).first()
        sums = blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)"))).orderBy("pos")
        return cls(blocks, n or 0, [int(r[1]) for r in sums.collect()], int(squares or 0))

    def covariance_times(self, vectors: np.ndarray, width: int = 16) -> np.ndarray:
        """The covariance matrix times the columns of ``vectors``, without forming it."""
        mean = np.array([s / self.n for s in self.sums])
        columns = np.zeros((len(mean), -(-vectors.shape[1] // width) * width))
        columns[:, : vectors.shape[1]] = vectors
        names = [f"y{k}" for k in range(columns.shape[1])]

        def run(batches: Iterator) -> Iterator:
            import pyarrow as pa

            total = np.zeros(columns.shape)
            for batch in batches:
                for ids, steps in zip(batch["ids"], batch["steps"]):
                    centred = unpacked(len(ids), steps.as_py(), len(mean)) - mean
                    total += centred.T @ (centred @ columns)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(mean))), *map(pa.array, total.T.copy())], ["dim", *names])

        parts = self.blocks.select("ids", "steps").mapInArrow(run, "dim bigint, " + ", ".join(f"{c} double" for c in names))
        found = parts.groupBy("dim").agg(*(F.sum(c).alias(c) for c in names)).toPandas().sort_values("dim")
        return found[names].to_numpy()[:, : vectors.shape[1]] / self.n


def minres(multiply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """For each column of ``right``, the vector of its Krylov space that comes closest to solving the equation.

    ``multiply`` applies each column's own symmetric operator to all columns at once.
    """
    size = np.linalg.norm(right, axis=0)
    basis, diagonal, beside = [right / size], [], []
    for _ in range(steps):
        new = multiply(basis[-1])
        if beside:
            new = new - beside[-1] * basis[-2]
        diagonal.append((new * basis[-1]).sum(0))
        new = new - diagonal[-1] * basis[-1]
        beside.append(np.linalg.norm(new, axis=0))
        basis.append(new / np.maximum(beside[-1], 1e-300))
    solved = np.zeros_like(right)
    for k in range(right.shape[1]):
        small = np.zeros((steps + 1, steps))
        for j in range(steps):
            small[j, j], small[j + 1, j] = diagonal[j][k], beside[j][k]
            if j:
                small[j - 1, j] = beside[j - 1][k]
        weights = np.linalg.lstsq(small, np.eye(steps + 1)[0] * size[k], rcond=None)[0]
        solved[:, k] = sum(w * b[:, k] for w, b in zip(weights, basis))
    return solved


def leading_eigenvectors(multiply: Callable[[np.ndarray], np.ndarray], dimensions: int, wanted: int, tolerance: float,
                         inner_steps: int = 2, most: int = 128, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric operator, falling, and their eigenvectors as columns.

    An eigenvector is locked once its residual is at most ``tolerance`` times
    the largest eigenvalue, or once the search covers the whole space.
    """
    wanted = min(wanted, dimensions)
    space = np.random.default_rng(seed).standard_normal((dimensions, min(dimensions, 2 * wanted)))
    space = np.linalg.qr(multiply(space))[0]
    image, values, locked = multiply(space), np.zeros(0), np.zeros((dimensions, 0))
    while True:
        small = space.T @ image
        found, turn = np.linalg.eigh((small + small.T) / 2)
        found, space, image = found[::-1], space @ turn[:, ::-1], image @ turn[:, ::-1]
        residual = image - space * found
        residual -= locked @ (locked.T @ residual)
        good = np.linalg.norm(residual, axis=0) <= tolerance * max([found[0], *values])
        good |= space.shape[1] + locked.shape[1] == dimensions
        new = min(int(np.argmin([*good, False])), wanted - len(values))
        values, locked = np.append(values, found[:new]), np.hstack([locked, space[:, :new]])
        if len(values) == wanted:
            return values, locked
        found, space, image, residual = found[new:most], space[:, new:most], image[:, new:most], residual[:, new:most]
        best = wanted - len(values)
        near, rest = np.hstack([locked, space[:, :best]]), np.flatnonzero(~good[new:][:best])

        def project(x: np.ndarray) -> np.ndarray:
            return x - near @ (near.T @ x)

        steps = minres(lambda x: project(multiply(project(x)) - found[rest] * x), -project(residual[:, rest]), inner_steps)
        steps /= np.linalg.norm(steps, axis=0)
        known = np.hstack([locked, space])
        steps = steps[:, : dimensions - known.shape[1]]
        for _ in range(2):
            steps = np.linalg.qr(steps - known @ (known.T @ steps))[0]
        space, image = np.hstack([space, steps]), np.hstack([image, multiply(steps)])


def whiten(rows: DataFrame, components: int = 8, scale: int = 1024, id_col: str = "doc_id",
           vector_col: str = "embedding") -> DataFrame:
    """Each usable vector's place on the leading components, scaled to variance 1.

    One row per vector and component: ``id``, ``component`` (from 1), ``n``
    (vectors), ``deviation`` (the squared length of n times the centred vector,
    exact; null if it exceeds 64 bits), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the
    whitened vectors' covariance is from the identity, at most).
    """
    packed = PackedVectors.pack(rows, scale, id_col, vector_col)
    n, sums, dimensions = packed.n, packed.sums, len(packed.sums)
    variance = (n * packed.squares - sum(s * s for s in sums)) / n**2 if n else 0.0
    axes, shares, error = np.zeros((dimensions, 0)), np.zeros(0), 0.0
    if variance:
        # Sums over n rows can't be more exact than their rounding errors.
        tolerance = 16 * np.finfo(float).eps * max(dimensions, n) ** 0.5
        values, axes = leading_eigenvectors(packed.covariance_times, dimensions, components, tolerance)
        there = values > 1e-12 * values[0]
        values, axes = values[there], axes[:, there] / np.sqrt(values[there])
        shares = values / variance
        error = float(np.abs(axes.T @ packed.covariance_times(axes) - np.eye(len(values))).max())
    found = len(shares)

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        mean, exact = np.array([s / n for s in sums]), np.array(sums, object)
        for batch in batches:
            for ids, steps in zip(batch["ids"], batch["steps"]):
                values, many = unpacked(len(ids), steps.as_py(), dimensions), len(ids)
                if n * LARGEST < 1 << 62:
                    apart = values * np.int64(n) - exact.astype(np.int64)
                    large = (apart.astype(float) ** 2).sum(1) >= 2.0**63 * (1 - 1e-9)
                    deviation = pa.array(np.repeat((apart**2).sum(1), found), mask=np.repeat(large, found))
                else:
                    deviation = pa.nulls(many * found, pa.int64())
                at = np.repeat(np.arange(many), found)
                yield pa.RecordBatch.from_arrays(
                    [ids.values.take(pa.array(at)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), many)),
                     pa.array(np.full(many * found, n)), deviation, pa.array(((values - mean) @ axes).ravel()),
                     pa.array(np.tile(shares, many)), pa.array(np.full(many * found, error))],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return packed.blocks.select("ids", "steps").mapInArrow(
        run, "id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
