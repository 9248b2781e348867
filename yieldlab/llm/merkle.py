"""Merkle manifests of datasets: one digest for all rows, and a proof for each of them.

A row's leaf is the digest of its fields. The leaves of a group, in the order of
a column, form a tree: each two consecutive nodes become the digest of both, a
last one alone the digest of itself. The roots of all groups form another such
tree, whose root stands for the dataset. A row's proof holds the siblings on its
way to that root; whoever knows the root can check the row without the others.

Proofs grow by pointer jumping. At first each node holds the sibling that leads
to its parent. A self-join then appends to each node's segment that of the
ancestor it leads to, so every round doubles the distance, until leaves reach
the root. Only nodes that later rounds jump to are kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlab.operators.components import written
from yieldlab.operators.sequence import number_rows

#: A task builds this many levels over 2 ** _LEVELS consecutive nodes at once.
_LEVELS = 6
_DIGEST = 32
# A proof has an entry per level: one of these bytes, then the sibling's digest unless there is none.
_ALONE, _ON_LEFT, _ON_RIGHT = b"\0", b"\1", b"\2"
_NODES = "tree string, size long, level int, pos long, digest binary, segment binary"


def digest_of(*digests: bytes) -> bytes:
    """The digest of the lowercase hexadecimal texts of ``digests``, one after the other."""
    return hashlib.sha256(b"".join(digests).hex().encode()).digest()


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row: each field's length in bytes, a colon and its value; ``-`` for a null."""
    text = [f.cast("string") for f in fields]
    return F.unhex(F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256))


def _grow(level: int):
    """Build up to ``_LEVELS`` levels over blocks of nodes of ``level``.

    Each node below the top of its block gives a row with the segment to its
    parent; the top gives one with its digest.
    """
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 200):
                rows = []
                for block in whole.slice(start, 200).to_pylist():
                    digests, size, at, first = block["digests"], block["size"], level, block["block"] << _LEVELS
                    while size > 1 and at < level + _LEVELS:
                        pairs = [digests[i:i + 2] for i in range(0, len(digests), 2)]
                        for i, pair in enumerate(pairs):
                            segments = [_ON_RIGHT + pair[1], _ON_LEFT + pair[0]] if len(pair) == 2 else [_ALONE]
                            rows += [(block["tree"], size, at, first + 2 * i + j, None, s) for j, s in enumerate(segments)]
                        digests = [digest_of(*pair) for pair in pairs]
                        size, at, first = (size + 1) // 2, at + 1, first >> 1
                    rows.append((block["tree"], size, at, first, digests[0], None))
                kinds = [pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=["tree", "size", "level", "pos", "digest", "segment"])

    return grow


def _prove(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Roots (``tree, digest``) of all trees, and the proof of every leaf that is not a root (``tree, pos, segment``).

    ``leaves`` has ``tree``, ``pos`` (from 0) and ``digest``; no value is null.
    """
    spark = leaves.sparkSession
    # Written tables have a known size: where it is small, joins leave the large side where it is.
    sizes = written(leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("size")))
    height = ((sizes.agg(F.max("size")).first()[0] or 1) - 1).bit_length()
    level, nodes = 0, leaves.join(sizes, "tree")
    segments = roots = spark.createDataFrame([], _NODES)
    while True:
        blocks = nodes.groupBy("tree", "size", F.shiftright("pos", _LEVELS).alias("block")).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("pos", "digest"))), lambda n: n["digest"]).alias("digests"))
        grown = written(blocks.mapInArrow(_grow(level), _NODES))
        segments = segments.union(grown.where("segment is not null"))
        roots = roots.union(grown.where("segment is null and size = 1"))
        level += _LEVELS
        if level >= height:
            break
        nodes = grown.where("segment is null and size > 1")
    segments = segments.select("tree", "level", "pos", "segment")
    step = 1
    while step < height:
        lower = segments.where(F.col("level") % (2 * step) == 0)
        upper = segments.where(F.col("level") % (2 * step) == step).select(
            F.col("tree").alias("of"), (F.col("level") - step).alias("below"), F.col("pos").alias("ancestor"),
            F.col("segment").alias("rest"))
        reached = [F.col("tree") == F.col("of"), F.col("level") == F.col("below"),
                   F.shiftright("pos", step) == F.col("ancestor")]
        segments = written(lower.join(upper, reached, "left").select(
            "tree", "level", "pos", F.concat("segment", F.coalesce("rest", F.lit(b""))).alias("segment")))
        step *= 2
    return roots.select("tree", "digest"), segments.where("level = 0").select("tree", "pos", "segment")


def merkle_manifest(rows: DataFrame, group: str, order: str, keep: Sequence[str] = ()) -> DataFrame:
    """The columns ``order``, ``keep`` and ``leaf`` of every row, its group's ``subroot``, the ``root`` and its ``proof``.

    ``rows`` has a ``leaf`` (see :func:`leaf_digest`). Leaves of a group ascend
    by ``order``, nulls first, then by digest, so rows that repeat an ``order``
    have a fixed place too. Groups ascend by the bytes of ``group``, null first.
    Digests are binary. A table without rows has no root and no result.
    """
    # Trees are named so that a null group has a name, and the first one.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = [F.col(c).alias(f"keep_{i}") for i, c in enumerate([order, *keep])]
    leaves = written(rows.select(tree.alias("tree"), F.col("leaf").alias("digest"), *kept))
    leaves = written(number_rows(leaves, ["keep_0", "digest"], ["tree"], "pos").withColumn("pos", F.col("pos") - 1))
    subroots, proofs = _prove(leaves.select("tree", "pos", "digest"))
    tops = written(number_rows(subroots, ["tree"], name="pos").select(
        F.lit("").alias("tree"), (F.col("pos") - 1).alias("pos"), "digest", F.col("tree").alias("name")))
    root, top_proofs = _prove(tops.select("tree", "pos", "digest"))
    above = written(tops.join(top_proofs.drop("tree"), "pos", "left").select(
        F.col("name").alias("tree"), F.col("digest").alias("subroot"),
        root.select("digest").scalar().alias("root"), F.col("segment").alias("above")))
    segment = lambda c: F.coalesce(c, F.lit(b""))
    return leaves.join(proofs, ["tree", "pos"], "left").join(above, "tree").select(
        *(F.col(f"keep_{i}").alias(c) for i, c in enumerate([order, *keep])), F.col("digest").alias("leaf"),
        "subroot", "root", F.concat(segment("segment"), segment("above")).alias("proof"))


def _siblings(proof: bytes) -> Iterator[tuple[bytes, bytes]]:
    """The entries of a proof: the side of the sibling and its digest."""
    at = 0
    while at < len(proof):
        side, at = proof[at:at + 1], at + 1
        end = at if side == _ALONE else at + _DIGEST
        yield side, proof[at:end]
        at = end


def _fold(leaf: bytes, proof: bytes) -> bytes:
    for side, sibling in _siblings(proof):
        leaf = digest_of(sibling, leaf) if side == _ON_LEFT else digest_of(leaf, sibling)
    return leaf


def fold_proofs(manifest: DataFrame, leaf: str) -> DataFrame:
    """``manifest`` with ``folded_root``, the root that the column ``leaf`` leads to, and ``proof_digest``.

    ``proof_digest`` is the digest of the proof's siblings from the leaf up. A
    row is genuine if ``folded_root`` equals the known root.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = list(zip(batch.column(leaf).to_pylist(), batch.column("proof").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([_fold(a, p) for a, p in pairs], pa.binary()),
                 pa.array([digest_of(*(s for _, s in _siblings(p))) for _, p in pairs], pa.binary())],
                names=[*batch.schema.names, "folded_root", "proof_digest"])

    schema = manifest.withColumns({"folded_root": F.lit(b""), "proof_digest": F.lit(b"")}).schema
    return manifest.mapInArrow(fold, schema)
