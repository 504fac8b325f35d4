"""Whiten embeddings: principal components of unit variance, found by Golub-Kahan-Lanczos bidiagonalisation.

Vectors are first rounded down to whole 64ths, so their sums are exact, and
equal vectors count once. What is left is written once, in blocks of rows. Each
step of the bidiagonalisation then passes over the blocks once: it multiplies the
centred rows X by a vector and the product by X's transpose. What a pass returns
has the length of one vector, so everything else, full reorthogonalisation
included, is done with a few small matrices.

A left vector u has an entry for every row, and none is ever stored: each one is
X g for a short vector g, which is kept instead. The singular value decomposition
of the small bidiagonal matrix gives the components and their deviations.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roastery.llm.staging import staged

STEPS_PER_UNIT = 64
COMPONENTS = 16
BLOCK_BYTES = 4 << 20
# Larger numbers are not whole in double precision.
_LARGEST = float(1 << 53)
# Directions with less than this share of the largest deviation count as flat.
_FLAT = 1e-11


@dataclass
class Whitening:
    """What ``fit_whitening`` finds: distinct vectors ``n`` and their ``sums`` (in 64ths), ``components`` (a column each),
    their ``variances``, the total variance and how far the whitened covariance is from the identity."""

    dims: int
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def _whole_steps(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the rows whose vectors can be used, and these vectors in whole steps."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), dims), False)
    rows = np.flatnonzero(fits.to_numpy(zero_copy_only=False))
    # A null entry becomes NaN here.
    values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    with np.errstate(invalid="ignore", over="ignore"):
        steps = np.floor(values * STEPS_PER_UNIT)
        good = (np.abs(steps) < _LARGEST).all(axis=1)
    return rows[good], steps[good].astype(np.int64)


def _distinct_blocks(rows: DataFrame, column: str, dims: int) -> DataFrame:
    """Each distinct vector once, packed into rows of about ``BLOCK_BYTES``."""
    def read(batches):
        for batch in batches:
            _, steps = _whole_steps(batch.column(0), dims)
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in steps], pa.binary())], names=["vector"])

    def pack(batches):
        at_once = max(1, BLOCK_BYTES // (8 * dims))
        for batch in batches:
            vectors = batch.column(0).to_pylist()
            blocks = [b"".join(vectors[i:i + at_once]) for i in range(0, len(vectors), at_once)]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], names=["block"])

    return rows.select(column).mapInArrow(read, "vector binary").distinct().mapInArrow(pack, "block binary")


def _sums(blocks: DataFrame, dims: int, kernel: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all blocks of what ``kernel`` returns for each; tasks add up their own blocks first."""
    def run(batches):
        total = None
        for batch in batches:
            for block in batch.column(0).to_pylist():
                part = kernel(np.frombuffer(block, np.int64).reshape(-1, dims))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["i", "value"])

    found = blocks.mapInArrow(run, f"i int, value {kind}").groupBy("i").agg(F.sum("value").alias("value")).orderBy("i").collect()
    return np.array([r["value"] for r in found], np.int64 if kind == "long" else np.float64)


def _orthogonal(q: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """``q`` without its parts along ``basis``; done twice, so that rounding leaves none."""
    for _ in range(2 if basis else 0):
        b = np.array(basis)
        q = q - b.T @ (b @ q)
    return q


def bidiagonalise(multiply: Callable[[np.ndarray], tuple[np.ndarray, float]], dims: int, wanted: int,
                  seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of a matrix X and their right vectors, a column each.

    ``multiply(w)`` returns X'Xw and the squared length of Xw, all that a step needs from the rows.
    Steps end when the wanted vectors are exact to double precision, after ``dims`` steps at the latest.
    """
    rng = np.random.default_rng(seed)

    def fresh(basis):
        q = _orthogonal(rng.standard_normal(dims), basis)
        return q / np.linalg.norm(q)

    right, short, images = [fresh([])], [], []  # v, and g and X'u for each u = Xg
    alphas, betas = [], []
    largest = 0.0
    while True:
        v = right[-1]
        w = v - betas[-1] * short[-1] if betas else v
        image, square = multiply(w)
        if short:
            # Parts of Xw along earlier left vectors: u'Xw = g'X'Xw.
            along = np.array(short) @ image
            w, image, square = w - np.array(short).T @ along, image - np.array(images).T @ along, square - along @ along
        alpha = np.sqrt(max(square, 0.0))
        largest = max(largest, alpha)
        if alpha > _FLAT * largest:
            short.append(w / alpha)
            images.append(image / alpha)
        else:
            alpha = 0.0
            short.append(np.zeros(dims))
            images.append(np.zeros(dims))
        alphas.append(alpha)
        k = len(alphas)
        q = _orthogonal(images[-1] - alpha * v, right)
        beta = float(np.linalg.norm(q))
        left, values, rows = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        exact = k >= wanted and (beta * np.abs(left[-1, :wanted]) <= 1e-15 * values[0]).all() and beta > _FLAT * largest
        if k == dims or exact:
            return values[:wanted], np.array(right).T @ rows[:wanted].T
        if beta > _FLAT * largest:
            right.append(q / beta)
            betas.append(beta)
        else:
            # The directions so far are closed under X'X: go on with one outside them.
            right.append(fresh(right))
            betas.append(0.0)


def fit_whitening(rows: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Mean, components and deviations of the distinct vectors in an array column; None without any usable vector.

    Vectors that are null, hold nulls, infinities or NaN, or have another length than most are left out.
    Components without variance are left out too.
    """
    lengths = rows.where(F.size(column) > 0).groupBy(F.size(column).alias("dims")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("dims")).first()
    if usual is None:
        return None
    dims = usual["dims"]
    blocks = staged(_distinct_blocks(rows, column, dims), "vectors")
    counted = _sums(blocks, dims, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(counted):
        return None
    sums, n = counted[:-1], int(counted[-1])
    mean = sums / n
    total = float(_sums(blocks, dims, lambda x: np.array([np.square(x - mean).sum()]))[0]) / n

    def multiply(w):
        def products(x):
            centred = x - mean
            p = centred @ w
            return np.append(p @ centred, p @ p)
        found = _sums(blocks, dims, products)
        return found[:-1], float(found[-1])

    values, vectors = bidiagonalise(multiply, dims, min(components, dims))
    kept = values > np.sqrt(_FLAT) * max(values[0], 1e-300)
    values, vectors = values[kept], vectors[:, kept]
    scale = vectors * (np.sqrt(n) / values)

    def covariance(x):
        z = (x - mean) @ scale
        return (z.T @ z).ravel()

    k = len(values)
    error = float(np.abs(_sums(blocks, dims, covariance).reshape(k, k) / n - np.eye(k)).max()) if k else 0.0
    return Whitening(dims, n, sums, vectors, values ** 2 / n, total, error)


def whiten(rows: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """``rows`` whose vectors can be used, with ``whitened`` (array of double, a number for each component) and ``deviation``.

    ``deviation`` is the squared distance from the mean times n squared, exact, in squared 64ths; null where that
    exceeds 64 bits. Input columns of these names are replaced.
    """
    added = StructType.fromDDL("whitened array<double>, deviation long")
    kept = [c for c in rows.columns if c not in added.names]
    source = rows.select(*kept, F.col(column).alias("read vector"))
    schema = StructType([rows.schema[c] for c in kept] + added.fields)
    mean, scale = model.sums / model.n, model.components / np.sqrt(model.variances)

    def run(batches):
        for batch in batches:
            used, steps = _whole_steps(batch.column("read vector"), model.dims)
            z = (steps - mean) @ scale
            rough = np.square(model.n * (steps - mean)).sum(axis=1)
            fits = rough < 2.0 ** 62
            exact = np.zeros(len(steps), np.int64)
            exact[fits] = np.square(model.n * steps[fits] - model.sums).sum(axis=1)
            ends = np.arange(len(z) + 1, dtype=np.int32) * z.shape[1]
            new = [pa.ListArray.from_arrays(pa.array(ends), pa.array(z.ravel())), pa.array(exact, mask=~fits)]
            chosen = batch.take(pa.array(used))
            yield pa.RecordBatch.from_arrays([chosen.column(c) for c in range(len(kept))] + new, names=schema.names)

    return source.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding along each of the 16 strongest components, one row for each pair, with the fit's figures."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    model = fit_whitening(rows)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances])
    return whiten(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))
