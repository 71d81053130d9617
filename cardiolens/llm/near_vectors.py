"""Near copies among embeddings, found in blocks of a few dimensions.

Unit vectors with a high cosine have a small squared distance. A rotation
that all vectors share spreads it over all dimensions without changing it.
Cut the rotated vectors into blocks, and in at least one block a pair lies
within that block's proportional share of the distance. So it is enough to
join, block by block, vectors whose parts are that close, and to compute the
exact cosine of what is left. The join sorts a block's vectors into slabs
along its first dimension: close ones lie in the same or in neighbouring slabs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.llm.graph import components
from cardiolens.llm.groups import meeting_chunks
from cardiolens.llm.storage import saved

COSINE = 0.93
BLOCKS = 4
#: Vectors of one slab that are compared in one go.
CHUNK = 2_000
SEED = 11


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(SEED).standard_normal((size, size)))[0]


def block_edges(size: int) -> np.ndarray:
    return np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)


def budgets(size: int, cosine: float) -> np.ndarray:
    """The squared distance that each block may have, in proportion to its dimensions, and a little for rounding."""
    return (2 - 2 * cosine) * np.diff(block_edges(size)) / size + 1e-9


def _vectors(column: pa.Array) -> list[np.ndarray]:
    return [np.array(x, np.float64) for x in column.to_pylist()]


def _slabs(cosine: float):
    """Each vector once for its own slab of every block, and once as a visitor in the slab before."""

    def deal(batches):
        for batch in batches:
            names, labels, rows = batch.column("vec"), batch.column("label"), _vectors(batch.column("embedding"))
            by_size: dict[int, list[int]] = {}
            for i, x in enumerate(rows):
                by_size.setdefault(len(x), []).append(i)
            for size, own in by_size.items():
                turned = unit_rows(np.array([rows[i] for i in own])) @ rotation(size)
                edges = block_edges(size)
                for block, share in enumerate(budgets(size, cosine)):
                    slab = np.floor(turned[:, edges[block]] / np.sqrt(share)).astype(np.int64)
                    for visits in (False, True):
                        n = len(own)
                        yield pa.RecordBatch.from_arrays(
                            [names.take(own), labels.take(own), pa.array(np.full(n, size)), pa.array(np.full(n, block)), pa.array(slab - visits), pa.array(np.full(n, visits)), batch.column("embedding").take(own)],
                            names=["vec", "label", "size", "block", "slab", "visits", "embedding"],
                        )

    return deal


def _linked(cosine: float):
    """Links of the vectors that meet: how many each has, and the smallest vector that it reaches here."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec")
        name, visits, own = (table[c].to_numpy() for c in ("vec", "visits", "own"))
        weight = table["copies"].to_numpy()
        block, size = table["block"][0].as_py(), table["size"][0].as_py()
        across = table["low"][0] != table["high"][0]
        x = unit_rows(np.array(_vectors(table["embedding"].combine_chunks())))
        turned, edges, share = x @ rotation(size), block_edges(size), budgets(size, cosine)
        squares = [np.einsum("ij,ij->i", p, p) for p in np.split(turned, edges[1:-1], axis=1)]
        a, b = [], []
        for i in range(0, len(name), 500):
            part = slice(i, i + 500)

            def close(k: int, rows: slice = part) -> np.ndarray:
                cut = slice(edges[k], edges[k + 1])
                return squares[k][rows, None] + squares[k] - 2 * turned[rows, cut] @ turned[:, cut].T <= share[k]

            near = close(block) & (np.arange(len(name)) > np.arange(len(name))[part, None]) & ~(visits[part, None] & visits)
            if across:
                near &= own[part, None] != own
            # A pair counts in the first block that finds it.
            for k in range(block):
                if near.any():
                    near &= ~close(k)
            p, q = np.nonzero(near)
            keep = np.einsum("ij,ij->i", x[p + i], x[q]) >= cosine
            a.append(p[keep] + i)
            b.append(q[keep])
        a, b = np.concatenate(a), np.concatenate(b)
        links = np.bincount(a, weight[b], len(name)) + np.bincount(b, weight[a], len(name))
        lowest = np.arange(len(name))
        while True:
            new = lowest.copy()
            np.minimum.at(new, a, lowest[b])
            np.minimum.at(new, b, lowest[a])
            new = new[new]
            if (new == lowest).all():
                break
            lowest = new
        some = links > 0
        return pa.table({"vec": name[some], "links": links[some].astype(np.int64), "reaches": name[lowest[some]]})

    return compare


def linked_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between ``vectors`` (vec_id, embedding, label) of one label with a cosine of ``cosine`` or more.

    Returns for each row vec_id, n_links (other rows linked directly) and
    component_id (the smallest vec_id that links lead to, its own included).
    Cosines are computed in double precision; vectors of different length
    don't link. Null labels, and vectors that are null, empty, zero or hold
    null or non-finite numbers, link with nothing. Equal vectors of one label
    are compared as one and counted as many, so a vector that half of all
    rows share costs no more than any other. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("string"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = saved(rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("vec"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")

    kinds = "vec long, label string, size long, block long, slab long, visits boolean, embedding array<double>"
    dealt = distinct.select("vec", "label", "embedding").mapInArrow(_slabs(cosine), kinds).join(distinct.select("vec", "label", "copies"), ["vec", "label"])
    keys = ["label", "size", "block", "slab"]
    found = meeting_chunks(dealt, keys, "vec", CHUNK).groupBy(*keys, "low", "high").applyInArrow(_linked(cosine), "vec long, links long, reaches long")
    links = saved(found, "vector-links")

    group = components(links.select(F.col("vec").alias("a"), F.col("reaches").alias("b")))
    counts = links.groupBy("vec").agg(F.sum("links").alias("links"))
    known = distinct.join(counts, "vec", "left").join(group, F.col("vec") == F.col("node"), "left")
    results = known.select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec").alias("component_id"))
    linked = rows.where(usable).join(results, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return linked.union(rows.where(~usable).select("vec_id", F.lit(0).cast("long"), "vec_id"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every embedding its near copies under the same label, and whether it stays when only one of each group does."""
    linked = linked_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return linked.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
