"""Whiten embeddings with their leading principal components.

The components come from a Chebyshev-filtered subspace iteration. Every step multiplies the covariance by a narrow block of directions in one pass over
the vectors, XᵀXQ with centred X, without ever forming the covariance. A polynomial damps the unwanted part of
the spectrum; then a QR step and the Rayleigh-Ritz projection give new directions, until their residuals certify them.
Only blocks of (dimensions x directions) numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.work import written

BLOCK_ROWS = 8_192
#: Residuals of the wanted components, relative to the largest variance, that certify them.
TOLERANCE = 1e-13
#: Components with less than this share of all variance count as having none.
NO_VARIANCE = 1e-12


@dataclass
class Whitening:
    """Fitted on ``rows`` vectors: their mean, unit ``axes`` (columns, by falling variance), ``variances`` and the total variance."""

    rows: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows with a vector of finite entries. Vectors of another length than most are left out too."""
    x = F.col(column).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)
    lengths = rows.groupBy(F.size(column).alias("length")).count()
    length = lengths.agg(F.max_by("length", F.struct("count", "length"))).scalar()
    return rows.where(F.size(column) == length)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _packed(vectors: DataFrame, column: str) -> DataFrame:
    """The vectors as float64 blocks of up to ``BLOCK_ROWS`` rows, with the sums of each block."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                x = _matrix(batch.column(0).slice(start, BLOCK_ROWS))
                yield pa.RecordBatch.from_pydict({"rows": [len(x)], "sums": [x.sum(0)], "block": [x.tobytes()]})

    arrays = vectors.select(F.col(column).cast("array<double>"))
    return written(arrays.mapInArrow(pack, "rows long, sums array<double>, block binary"), "vector-blocks")


def _summed(blocks: DataFrame, shape: tuple[int, int], part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all blocks, a matrix of the given shape; tasks add up their own blocks first."""
    width = shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for rows, block in zip(batch.column("rows").to_pylist(), batch.column("block")):
                total += part(np.frombuffer(block.as_buffer()).reshape(rows, -1))
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    sums = blocks.mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(shape)
    out[sums["cell"] // width, sums["cell"] % width] = sums["value"]
    return out


def _smallest(multiply: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int) -> float:
    """A lower bound of the spectrum from a few Lanczos steps."""
    basis, alphas, betas = [start / np.linalg.norm(start)], [], []
    for _ in range(min(steps, len(start))):
        w = multiply(basis[-1][:, None])[:, 0]
        alphas.append(w @ basis[-1])
        for _ in range(2):
            w -= np.array(basis).T @ (np.array(basis) @ w)
        betas.append(np.linalg.norm(w))
        if betas[-1] <= 1e-12 * abs(alphas[0]):
            break
        basis.append(w / betas[-1])
    beside = betas[: len(alphas) - 1]
    values, vectors = np.linalg.eigh(np.diag(alphas) + np.diag(beside, 1) + np.diag(beside, -1))
    return max(0.0, values[0] - betas[-1] * abs(vectors[-1, 0]))


def leading_components(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, spare: int = 16, degree: int = 8, rounds: int = 40, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their unit eigenvectors of a symmetric non-negative matrix, known by its products only.

    ``spare`` further directions are carried along; the filter damps what lies below the last of them. Raises if the residuals do not
    certify the result within ``rounds``.
    """
    rng = np.random.default_rng(seed)
    wanted = min(wanted, size)
    q = np.linalg.qr(rng.standard_normal((size, min(size, wanted + spare))))[0]
    low = None
    for _ in range(rounds):
        vq = multiply(q)
        values, turn = np.linalg.eigh((q.T @ vq + vq.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        residuals = np.linalg.norm(vq - q * values, axis=0)[:wanted]
        if residuals.max() <= TOLERANCE * max(values[0], 0) or q.shape[1] == size:
            return values[:wanted], q[:, :wanted]
        if low is None:
            low = _smallest(multiply, rng.standard_normal(size), steps=10)
        high = max(values[-1], low)
        centre, half = (high + low) / 2, max((high - low) / 2, 1e-8 * values[0])
        earlier, now = q, (vq - centre * q) / half
        for _ in range(degree - 1):
            earlier, now = now, 2 * (multiply(now) - centre * now) / half - earlier
        q = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]
    raise ArithmeticError(f"components not certified after {rounds} rounds; largest residual {residuals.max():.1e}")


def fit(vectors: DataFrame, components: int = 32, column: str = "embedding") -> Whitening | None:
    """Mean and leading components of all ``usable`` vectors; None without any. Directions without variance are left out."""
    blocks = _packed(vectors, column)
    sums = blocks.select("rows", F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("s"), F.sum("rows").alias("n")).orderBy("pos").collect()
    if not sums:
        return None
    rows, size = sums[0]["n"], len(sums)
    mean = np.array([r["s"] for r in sums]) / rows

    def multiply(q: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = x - mean
            return x.T @ (x @ q)

        return _summed(blocks, q.shape, part) / rows

    total = float(_summed(blocks, (1, size), lambda x: np.square(x - mean).sum(0)[None]).sum()) / rows
    variances, axes = leading_components(multiply, size, components) if total else (np.empty(0), np.empty((size, 0)))
    varied = variances > NO_VARIANCE * total
    variances, axes = variances[varied], axes[:, varied]
    scaled = axes / np.sqrt(variances)

    def spread(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ scaled
        return np.vstack([y.sum(0), y.T @ y])

    error = 0.0
    if len(variances):
        moments = _summed(blocks, (len(variances) + 1, len(variances)), spread) / rows
        error = float(np.abs(moments[1:] - np.outer(moments[0], moments[0]) - np.eye(len(variances))).max())
    return Whitening(rows, mean, axes, variances, total, error)


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """``row``, a struct of the other columns, and ``whitened``: the centred vector along every component over its deviation."""
    scaled, mean = model.axes / np.sqrt(model.variances), model.mean

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = (_matrix(batch.column("x")) - mean) @ scaled
            offsets = np.arange(len(y) + 1, dtype=np.int32) * y.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.ListArray.from_arrays(offsets, y.ravel())], ["row", "whitened"])

    others = F.struct(*[c for c in vectors.columns if c != column])
    rows = vectors.select(others.alias("row"), F.col(column).cast("array<double>").alias("x"))
    return rows.mapInArrow(project, f"row {rows.schema['row'].dataType.simpleString()}, whitened array<double>")
