"""Whitening of embeddings: coordinates along the directions of most variance, each scaled to variance one.

The covariance matrix is never built. Its product with a few vectors is one pass over the table, in which
each task centres its rows and returns a small matrix. Those passes drive a filtered subspace iteration:
a Chebyshev polynomial of the covariance, applied by its three-term recurrence, stays small on the unwanted
part of the spectrum and grows steeply above it. After each filter the block of vectors is
made orthogonal and turned to the best directions in its span (Rayleigh-Ritz), until
what is left over of the eigenvalue equation is at the level of rounding.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import discard, documents, stored

#: Vectors in the block; those beyond the wanted ones speed up convergence.
BLOCK = 32

#: Steps of the search for the lower end of the spectrum.
BOUND_STEPS = 10

#: One filter may enlarge the first direction by this much against the unwanted ones, so that the others aren't lost in rounding.
MOST_GROWTH = 1e8

#: What may be left over of the eigenvalue equation, as a share of the largest eigenvalue.
TOLERANCE = 1e-13
MOST_ROUNDS = 200


@dataclass
class Whitening:
    """Fitted to ``n`` vectors with the given ``sums``; column ``k`` of ``directions`` has the variance ``variances[k]``."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def coordinates(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / max(self.n, 1)) @ self.directions / np.sqrt(self.variances)

    def whitened(self, vector: Column) -> Column:
        """The whitened coordinates of a column of vectors as an array of doubles."""
        @F.arrow_udf("array<double>")
        def whitened(vectors: pa.Array) -> pa.Array:
            found = self.coordinates(_matrix(vectors, len(self.sums)))
            ends = np.arange(len(vectors) + 1, dtype=np.int32) * found.shape[1]
            return pa.ListArray.from_arrays(ends, pa.array(found.ravel()))

        return whitened(vector)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def _summed(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], kind: str = "double") -> np.ndarray:
    """The sum of ``part`` over blocks of rows; tasks and reducers add up before the small result is collected."""
    def partial(batches):
        total = np.zeros(shape, np.int64 if kind == "bigint" else np.float64)
        for batch in batches:
            total += part(_matrix(batch.column(0), width))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["entry", "value"])

    rows = vectors.mapInArrow(partial, f"entry int, value {kind}").groupBy("entry").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(int(np.prod(shape)), np.int64 if kind == "bigint" else np.float64)
    for row in rows:
        total[row.entry] = row.value
    return total.reshape(shape)


def fit_whitening(vectors: DataFrame, components: int = 4, seed: int = 0) -> Whitening:
    """Learn the first ``components`` directions from a table whose only column holds vectors of whole numbers, all of one length.

    Every pass reads the table again, so it should be a stored one. Directions without variance are
    left out: there are fewer than ``components`` if the vectors are short or span less. An
    empty table gives none.
    """
    width = vectors.select(F.size(vectors.columns[0])).first()
    if width is None or not width[0]:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    width = width[0]
    *sums, n = _summed(vectors, width, lambda x: np.append(x.sum(0), len(x)), (width + 1,), "bigint").tolist()
    mean = np.array(sums) / n

    def covariance_times(q: np.ndarray) -> np.ndarray:
        return _summed(vectors, width, lambda x: (x - mean).T @ ((x - mean) @ q), q.shape) / n

    total = float(_summed(vectors, width, lambda x: np.array([np.square(x - mean).sum()]), (1,))[0]) / n
    random = np.random.default_rng(seed)
    lowest = _lower_bound(covariance_times, random.normal(size=width))
    block = np.linalg.qr(random.normal(size=(width, min(width, BLOCK))))[0]
    for _ in range(MOST_ROUNDS):
        image = covariance_times(block)
        values, turn = np.linalg.eigh(block.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        left_over = np.linalg.norm(image - block * values, axis=0)[:components]
        if left_over.max() <= TOLERANCE * values[0]:
            wanted = np.flatnonzero(values[:components] > 1e-10 * values[0])
            return Whitening(n, np.array(sums), block[:, wanted], values[wanted], total)
        block = np.linalg.qr(_filtered(covariance_times, block, image, lowest, values))[0]
    raise RuntimeError(f"no convergence after {MOST_ROUNDS} rounds; left over: {left_over.max() / values[0]:.1e}")


def _lower_bound(covariance_times: Callable[[np.ndarray], np.ndarray], start: np.ndarray) -> float:
    """A lower bound of the spectrum from a few Lanczos steps: the smallest Ritz value less the last remainder."""
    basis, diagonal, off = [start / np.linalg.norm(start)], [], []
    for _ in range(min(len(start), BOUND_STEPS)):
        image = covariance_times(basis[-1][:, None])[:, 0]
        diagonal.append(basis[-1] @ image)
        for known in basis * 2:
            image = image - (known @ image) * known
        off.append(np.linalg.norm(image))
        if off[-1] <= 1e-12 * max(diagonal):
            break
        basis.append(image / off[-1])
    tridiagonal = np.diag(diagonal) + np.diag(off[: len(diagonal) - 1], 1) + np.diag(off[: len(diagonal) - 1], -1)
    return max(0.0, np.linalg.eigvalsh(tridiagonal)[0] - off[-1])


def _filtered(covariance_times, block: np.ndarray, image: np.ndarray, lowest: float, values: np.ndarray) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``block``, small between ``lowest`` and the block's last Ritz value."""
    centre, half = (values[-1] + lowest) / 2, max((values[-1] - lowest) / 2, 1e-12 * values[0])
    degree = int(np.clip(np.log(2 * MOST_GROWTH) / np.arccosh(max((values[0] - centre) / half, 1 + 1e-6)), 2, 30))
    before, now = block, (image - centre * block) / half
    for _ in range(degree - 1):
        before, now = now, 2 * (covariance_times(now) - centre * now) / half - before
    return now


def lattice_vectors(embeddings: DataFrame, steps: int = 256) -> DataFrame:
    """``embeddings`` with ``x``: each entry times ``steps``, rounded down. So equal vectors are told exactly and sums have no rounding.

    Rows go if their vector is null or empty, or holds an entry that is null or not finite.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps))
    return embeddings.where(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0)).withColumn("x", x)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of every usable embedding along the first four directions; copies of a vector count once in the fit.

    Vectors of another length than the longest are left out. Returns ``vec_id, component`` (from 1), ``n`` (different vectors),
    ``deviation`` (``n`` squared times the squared distance from the mean, exact; null beyond 64 bits), ``whitened``,
    ``explained`` (the direction's share of the variance) and ``identity_error`` (the largest difference between
    the covariance of the whitened vectors and the identity).
    """
    vectors = lattice_vectors(documents(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    width = vectors.agg(F.max(F.size("x"))).first()[0] or 0
    vectors = vectors.where(F.size("x") == width)
    different = stored(vectors.select("x").distinct(), "different-vectors")
    model = fit_whitening(different)
    kept = len(model.variances)
    spread = _summed(different, width, lambda x: model.coordinates(x).T @ model.coordinates(x), (kept, kept)) / max(model.n, 1)
    discard(different)
    error = float(np.abs(spread - np.eye(kept)).max(initial=0))
    apart = F.zip_with("x", F.lit(model.sums.tolist()).cast("array<bigint>"), lambda x, s: (x * model.n - s).cast("decimal(19,0)"))
    squares = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, c: (total + c * c).cast("decimal(38,0)"))
    explained = F.lit((model.variances / (model.total_variance or 1)).tolist()).cast("array<double>")
    return vectors.select("vec_id", squares.try_cast("bigint").alias("deviation"), F.posexplode(model.whitened(F.col("x"))).alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
