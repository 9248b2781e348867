"""Near-duplicate vectors by randomised-rotation binary codes.

A random rotation turns every unit vector into one sign per dimension. Together
with a stored correction factor, the product of the vector and its own code,
the code gives an unbiased estimate of any inner product and a bound on its
error. Only pairs whose bound reaches the threshold are computed exactly, in
double precision.

Signs of further random directions form the keys of ``bands`` tables; vectors
meet where they share a key. A pair at the threshold misses all tables with a
chance below ``MISSED``. Large keys are cut into blocks, and every pair of
blocks is one group, so no task holds a whole key. A pair counts in the first
table where it meets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlab.operators.components import connected_components, written

MISSED = 1e-4
PER_KEY = 128
BLOCK = 1500
#: Standard errors of the estimate within which a pair is computed exactly.
BOUND = 4.0


def _tables(count: int, threshold: float) -> tuple[int, int]:
    """Signs per key, so that a key holds about ``PER_KEY`` vectors, and tables."""
    bits = max(1, round(math.log2(max(2, count / PER_KEY))))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - same))


def close_pairs(x: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs ``i < j`` of the unit vectors ``x`` whose product reaches ``threshold``."""
    size = x.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]
    turned = (x @ rotation).astype(np.float32)
    codes = np.where(turned >= 0, 1, -1).astype(np.float32) / np.float32(math.sqrt(size))
    factor = (codes * turned).sum(1)
    error = BOUND * np.sqrt(np.maximum(0, 1 - factor ** 2) / max(1, size - 1)) / factor
    i, j = np.nonzero(np.triu(codes @ turned.T / factor[:, None] + error[:, None] >= threshold - 1e-6, 1))
    exact = np.einsum("ij,ij->i", x[i], x[j]) >= threshold
    return i[exact], j[exact]


def similar_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vectors`` (``vec_id, embedding``).

    ``n_links`` counts the other rows within ``threshold`` by cosine,
    ``component_id`` is the smallest id reachable over links and ``kept`` marks
    it. Vectors that are null, zero or hold null or non-finite components link
    with nothing, and vectors of different lengths never link. Rows without a
    ``vec_id`` link with nothing either and have no component.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    usable = (F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
              & F.exists("v", lambda c: c != 0))
    distinct = written(rows.where(usable & F.col("vec_id").isNotNull()).groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    bits, bands = _tables(distinct.count(), threshold)

    def keys(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = [np.array(v, float) for v in part["v"].to_pylist()]
                codes = []
                for v in rows:
                    planes = np.random.default_rng([7, len(v)]).standard_normal((bands * bits, len(v))) \
                        if not codes or len(v) != planes.shape[1] else planes
                    signs = (planes @ v > 0).reshape(bands, bits)
                    codes.append((signs @ (1 << np.arange(bits))).tolist())
                yield pa.RecordBatch.from_arrays([*(part[c] for c in ("v", "id", "copies")),
                                                  pa.array(codes, pa.list_(pa.int64()))],
                                                 names=["v", "id", "copies", "codes"])

    coded = distinct.mapInArrow(keys, "v array<double>, id long, copies long, codes array<long>")
    met = coded.select("*", F.size("v").alias("length"), F.posexplode("codes").alias("band", "code"))
    key = ["length", "band", "code"]
    sizes = coded.select(F.size("v").alias("length"), F.posexplode("codes").alias("band", "code")) \
        .groupBy(key).agg(F.count("*").alias("n")).where("n > 1") \
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = (met.join(sizes, key).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))

    def compare(table: pa.Table) -> pa.Table:
        ids, copies, own = (table[c].to_numpy() for c in ("id", "copies", "own"))
        codes = np.array(table["codes"].to_pylist())
        x = np.array(table["v"].to_pylist(), float)
        x /= np.abs(x).max(1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        i, j = close_pairs(x, threshold)
        band = table["band"][0].as_py()
        new = ~(codes[i, :band] == codes[j, :band]).any(1)
        if table["low"][0].as_py() != table["high"][0].as_py():
            new &= own[i] != own[j]
        i, j = i[new], j[new]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        label, before = ids.copy(), None
        while before is None or (label != before).any():
            before = label.copy()
            np.minimum.at(label, i, before[j])
            np.minimum.at(label, j, before[i])
        hit = links > 0
        return pa.table({"a": ids[hit], "b": label[hit], "links": links[hit].astype(np.int64)})

    found = written(pairs.groupBy(*key, "low", "high").applyInArrow(compare, "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    classes = distinct.join(links, "id", "left").join(connected_components(found), "id", "left")
    known = F.col("vec_id").isNotNull()
    links = F.when(known, F.col("copies") - 1 + F.coalesce("links", F.lit(0)))
    return (rows.join(classes, "v", "left")
            .select("vec_id", F.coalesce(links, F.lit(0)).alias("n_links"),
                    F.when(known, F.coalesce("component", "id", "vec_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
