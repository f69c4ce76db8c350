"""Near-duplicate vectors by binary codes.

Random rotations turn a vector into bits, the signs of its rotated components.
Bands of bits place it in buckets, and vectors of a small angle share at least
one bucket almost surely.  Within a bucket, a code of one bit for each dimension
and a stored correction factor give an unbiased estimate of every cosine with
bounds on its error; only pairs whose upper bound reaches the threshold are
computed in full.

Equal vectors are one node.  A bucket returns link counts and one edge for each
vector, never its pairs, and a crowded bucket is cut into blocks that are compared
block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtrail.operators.identity_graph import connected_components
from revtrail.sources.sinks import ensure_checkpoint_dir

#: Chance that a pair right at the threshold shares no bucket.
MISSED = 1e-4
#: Expected vectors of a bucket without near-duplicates, roughly.
CROWD = 64
BLOCK = 1024
#: Width of the error bounds, in standard errors.
BOUND = 4.0


def band_plan(vectors: int, threshold: float) -> tuple[int, int]:
    """Bits of a band and number of bands for so many vectors."""
    agree = 1 - math.acos(threshold) / math.pi
    bits = min(max(int(math.log2(max(vectors, 2) / CROWD)), 4), 30)
    return bits, math.ceil(math.log(MISSED) / math.log(1 - agree**bits))


@lru_cache(maxsize=8)
def rotations(dimensions: int, count: int) -> np.ndarray:
    """Random orthogonal matrices side by side, the same in every process."""
    random = np.random.default_rng(dimensions)
    squares = [
        np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0] for _ in range(count)
    ]
    return np.hstack(squares)


def _bands(unit: np.ndarray, bits: int, bands: int) -> np.ndarray:
    """Bucket of each vector in each band; the first rotation serves the codes alone."""
    size = unit.shape[1]
    turned = unit @ rotations(size, 1 + math.ceil(bits * bands / size))[:, size:]
    signs = (turned[:, : bits * bands] > 0).reshape(len(unit), bands, bits)
    return signs @ (1 << np.arange(bits))


def _unit(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _place(bits: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.list_value_length(batch.column(1))
            for size in sizes.unique().to_pylist():
                rows = batch.filter(pa.compute.equal(sizes, size))
                keys = _bands(_unit(rows.column(1)), bits, bands)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(len(keys) + 1) * bands, pa.int32()),
                            pa.array(keys.ravel(), pa.int64()),
                        ),
                    ],
                    ["id", "keys"],
                )

    return run


def likely_links(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Pairs (rows of ``left`` and ``right``) whose cosine may reach ``threshold``."""
    size = left.shape[1]
    first = rotations(size, 1)
    turned = left @ first
    codes = np.where(turned > 0, 1.0, -1.0) / math.sqrt(size)
    correction = np.einsum("ij,ij->i", codes, turned)[:, None]
    estimate = codes @ (right @ first).T / correction
    error = np.sqrt(np.maximum(1 - correction**2, 0)) / correction / math.sqrt(max(size - 1, 1))
    return np.argwhere(estimate + BOUND * error >= threshold)


def local_roots(size: int, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Smallest row reachable from each row over the links ``u`` - ``v``."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[u], root[v])
        changed = root.copy()
        np.minimum.at(changed, root[u], low)
        np.minimum.at(changed, root[v], low)
        changed = changed[changed]
        if (changed == root).all():
            return root
        root = changed


def _compare(bits: int, bands: int, threshold: float):
    """Links of one block with itself or with another block of its bucket."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().sort_by("id")
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        unit = _unit(rows["vector"].combine_chunks())
        own, low, high = (rows[c].to_numpy() for c in ("own", "low", "high"))
        left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
        pairs = likely_links(unit[left], unit[right], threshold)
        u, v = left[pairs[:, 0]], right[pairs[:, 1]]
        if low[0] == high[0]:
            u, v = u[u < v], v[u < v]
        linked = np.zeros(len(u), dtype=bool)
        for a in range(0, len(u), 100_000):
            part = slice(a, a + 100_000)
            linked[part] = np.einsum("ij,ij->i", unit[u[part]], unit[v[part]]) >= threshold
        u, v = u[linked], v[linked]
        # A pair that shares several buckets counts in the first.
        band = rows["band"][0].as_py()
        if band and len(u):
            keys = _bands(unit, bits, bands)[:, :band]
            new = np.ones(len(u), dtype=bool)
            for k in range(band):
                new &= keys[u, k] != keys[v, k]
            u, v = u[new], v[new]
        links = np.bincount(u, copies[v], len(ids)) + np.bincount(v, copies[u], len(ids))
        root = local_roots(len(ids), u, v)
        met = links > 0
        return pa.table({"id": ids[met], "links": links[met].astype(np.int64), "root": ids[root[met]]})

    return run


def near_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``, and group them.

    Returns one row per input row: the id column, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable over links) and ``kept``
    (the row is that one).  No pair below the threshold is linked; a pair right at
    it is missed once in ten thousand times, a closer one less often.

    Vectors that are NULL, empty or zero or that hold a NULL or non-finite
    component link with nothing, and vectors of different lengths don't link with
    each other.  Rows repeating an id count one by one.  A row without an id is in
    no group, has no links and is kept.  Other columns are ignored; an empty table
    gives an empty result.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    given = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    bad = F.exists(
        "vector",
        lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")),
    )
    sound = given.filter(
        F.col("id").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)
    )
    nodes = sound.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    bits, bands = band_plan(nodes.count(), threshold)
    placed = (
        nodes.select("id", "vector")
        .mapInArrow(_place(bits, bands), "id long, keys array<long>")
        .select("id", F.posexplode("keys").alias("band", "key"))
    )
    crowded = (
        placed.join(nodes.select("id", F.size("vector").alias("size")), "id")
        .groupBy("size", "band", "key")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
        .withColumn("blocks", F.ceil(F.col("members") / BLOCK))
    )
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    compared = (
        placed.join(nodes.withColumn("size", F.size("vector")), "id")
        .join(crowded, ["size", "band", "key"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .groupBy("size", "band", "key", "low", "high")
        .applyInArrow(_compare(bits, bands, threshold), "id long, links long, root long")
        .checkpoint()
    )
    groups = connected_components(
        compared.select(F.col("id").alias("u"), F.col("root").alias("v")),
        nodes.select(F.col("id").alias("node")),
    )
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    found = (
        nodes.join(groups, nodes["id"] == groups["node"])
        .join(links, "id", "left")
        .select(
            "vector",
            "component",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    usable = F.col("id").isNotNull()
    return (
        given.join(found, "vector", "left")
        .select(
            F.col("id").alias(id_column),
            F.when(usable, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
            F.when(usable, F.coalesce("component", "id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
    )
