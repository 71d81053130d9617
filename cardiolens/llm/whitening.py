"""Whitened embeddings: centred, turned onto principal components, scaled to unit variance.

Embeddings are first rounded down to integers, so that their sums are exact
and don't depend on the order of rows. One pass sums them up, the next one
sums the products of their distances from the mean; only a matrix of the size
of one vector's square reaches the driver.

Its eigenvectors are found cheaply in single precision and then corrected by
Ogita and Aishima's iteration, which needs nothing but matrix products in
double precision and doubles the right digits each time. It can't tell
vectors apart whose eigenvalues are closer than the present error; those
span the right space together, and a small solve inside it separates them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: An entry c becomes floor(STEPS * c) + OFFSET.
STEPS, OFFSET = 1024, 100_000
#: Entries beyond this count as this, so that sums of integers stay exact.
LARGEST = 2.0**20
COMPONENTS = 8
#: Partial sums are added up by so many tasks first, then by one.
ADDERS = 32
#: More corrections than any matrix has been seen to need.
MOST_CORRECTIONS = 20


def _clusters(near: np.ndarray) -> Iterator[np.ndarray]:
    """Runs of neighbours along sorted eigenvalues that are ``near`` each other."""
    begin = np.flatnonzero(np.append(True, ~np.diagonal(near, 1)))
    for a, b in zip(begin, [*begin[1:], len(near)], strict=True):
        if b - a > 1:
            yield np.arange(a, b)


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric ``matrix``, falling, and their unit eigenvectors as columns, in double precision."""
    scale = np.abs(matrix).max(initial=0) or 1.0
    a, one = matrix / scale, np.eye(len(matrix))
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    size, last = np.linalg.norm(a, 2), np.inf
    for _ in range(MOST_CORRECTIONS):
        lacking = one - x.T @ x
        turned = x.T @ (a @ x)
        values = np.diagonal(turned) / (1 - np.diagonal(lacking))
        error = 2 * (np.linalg.norm(turned - np.diag(values), 2) + size * np.linalg.norm(lacking, 2))
        gaps = values - values[:, None]
        near = np.abs(gaps) <= error
        x = x + x @ np.where(near, lacking / 2, (turned + values * lacking) / np.where(near, 1, gaps))
        for own in _clusters(near):
            part = x[:, own]
            middle = values[own].mean()
            inside = part.T @ (a @ part - middle * part)
            x[:, own] = part @ np.linalg.eigh((inside + inside.T) / 2)[1]
        if error >= last / 2:  # as exact as it gets
            break
        last = error
    x /= np.linalg.norm(x, axis=0)
    values = np.einsum("ij,ij->j", x, a @ x) * scale
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


def _integers(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the usable vectors and their integers, one length of vectors after the other."""
    column = batch.column("embedding")
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]):
        at = np.flatnonzero(sizes == size)
        flat = column.take(pa.array(at)).flatten()
        entries = flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
        finite = np.isfinite(entries).all(axis=1)
        if finite.any():
            yield at[finite], np.floor(STEPS * np.clip(entries[finite], -LARGEST, LARGEST)).astype(np.int64) + OFFSET


def _summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """By length of vectors, the sum of what ``measure`` gives for them. Each task holds one sum per length."""
    schema = pa.schema([("size", pa.int64()), ("sums", pa.list_(pa.int64() if kind == "long" else pa.float64()))])

    def total(parts: Iterable[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for size, part in parts:
            sums[size] = sums[size] + part if size in sums else part
        for size, values in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([size]), pa.array([values], schema.field("sums").type)], schema=schema)

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total((x.shape[1], measure(x)) for batch in batches for _, x in _integers(batch))

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total((size.as_py(), sums.values.to_numpy()) for batch in batches for size, sums in zip(batch["size"], batch["sums"], strict=True))

    columns = f"size long, sums array<{kind}>"
    sums = vectors.select("embedding").mapInArrow(measured, columns)
    for tasks in (ADDERS, 1):
        sums = sums.repartition(tasks).mapInArrow(added, columns)
    return {r["size"]: np.array(r["sums"]) for r in sums.collect()}


@dataclass
class Whitening:
    """What whitens vectors of one length: how many there are, their sums, components and variances."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = float("nan")

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates; 0 along a component without variance."""
        deviations = np.sqrt(self.variances)
        scale = np.divide(1, deviations, out=np.zeros_like(deviations), where=deviations > 0)
        return (x - self.sums / self.n) @ (self.components * scale)

    def distances(self, x: np.ndarray) -> list[int | None]:
        """Squared distances from the mean times n squared, exact; None where that needs more than 64 bits."""
        far = max(self.n * float(np.abs(x).max()), float(np.abs(self.sums).max()))
        if far < 2**62 and x.shape[1] * float(np.abs(self.n * x - self.sums).max()) ** 2 < 2**62:
            return ((self.n * x - self.sums) ** 2).sum(axis=1).tolist()
        exact = ((self.n * x.astype(object) - self.sums.astype(object)) ** 2).sum(axis=1)
        return [value if value < 2**63 else None for value in exact]


def fit_whitening(vectors: DataFrame, most: int = COMPONENTS) -> dict[int, Whitening]:
    """The whitening of ``vectors`` (embedding), by their length, with up to ``most`` components."""
    counted = _summed(vectors, lambda x: np.append(len(x), x.sum(axis=0)), "long")
    # Distances from the rounded mean are integers as well; what rounding took away is small.
    middle = {size: np.rint(total[1:] / total[0]) for size, total in counted.items()}

    def products(x: np.ndarray) -> np.ndarray:
        y = x - middle[x.shape[1]]
        return (y.T @ y).ravel()

    found = {}
    for size, total in _summed(vectors, products, "double").items():
        n, sums = int(counted[size][0]), counted[size][1:]
        rest = (sums - n * middle[size]) / n
        covariance = total.reshape(size, size) / n - np.outer(rest, rest)
        values, components = eigenvectors(covariance)
        # Below the rounding error of the largest one a variance is none.
        values = np.where(values > values[0] * size * np.finfo(float).eps, values, 0.0)
        trace = np.trace(covariance)
        found[size] = Whitening(n, sums, components[:, :most], values[:most], values[:most] / trace if trace > 0 else values[:most])

    def spread(x: np.ndarray) -> np.ndarray:
        white = found[x.shape[1]].apply(x)
        return np.append(white.sum(axis=0), white.T @ white)

    for size, total in _summed(vectors, spread, "double").items():
        own = found[size]
        k = len(own.variances)
        mean = total[:k] / own.n
        own.identity_error = float(np.abs(total[k:].reshape(k, k) / own.n - np.outer(mean, mean) - np.eye(k)).max())
    return found


def whiten(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """``vectors`` (vec_id, embedding) whitened by the covariance of them all.

    Returns vec_id, whitened (its coordinates along up to ``most`` principal
    components, the strongest first), explained (each component's share of
    the whole variance), n (vectors fitted), deviation (squared distance from
    the mean times n squared, exact; null if it needs more than 64 bits) and
    identity_error: how far the covariance of all whitened coordinates is
    from the identity, at most.

    Vectors that are null, empty, or hold null or non-finite entries are left
    out. Vectors of different length are whitened apart from each other.
    Repeated rows count each time. Along a component without variance all
    coordinates are 0, and identity_error is 1. An empty table gives an empty
    result. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    models = fit_whitening(rows, most)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in _integers(batch):
                own, n = models[x.shape[1]], len(at)
                white = own.apply(x)
                columns = {
                    "vec_id": batch["vec_id"].take(pa.array(at)),
                    "n": pa.array(np.full(n, own.n)),
                    "deviation": pa.array(own.distances(x), pa.int64()),
                    "whitened": pa.FixedSizeListArray.from_arrays(pa.array(white.ravel()), white.shape[1]).cast(pa.list_(pa.float64())),
                    "explained": pa.array([own.explained] * n, pa.list_(pa.float64())),
                    "identity_error": pa.array(np.full(n, own.identity_error)),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(apply, "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double")


def whiten_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's whitened coordinates, one row per component."""
    white = whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    each = white.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "of"))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "of.whitened", "of.explained", "identity_error")
