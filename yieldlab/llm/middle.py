"""Fill-in-the-middle examples: a text is cut twice and its middle part moved to the end.

Cuts fall before a given character or word. A text is divided into blocks of
``BLOCK`` bytes, and a Fenwick tree over them stores how many units and how many
code points each block starts. A descent through the tree by halving steps finds
the block of a cut; only that block is then searched for the boundary.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlab.llm.words import SEPARATORS

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNITS = ("character", "word")
BLOCK = 1024

_CODES = np.arange(256)
_STARTS_POINT = (_CODES & 0xC0) != 0x80
_IN_WORD = ~np.isin(_CODES, list(SEPARATORS))


class UnitIndex:
    """Finds the byte and the code point at which any unit of a UTF-8 text starts."""

    def __init__(self, raw: bytes, unit: str = "character"):
        codes = np.frombuffer(raw, np.uint8)
        self.points = _STARTS_POINT[codes]
        self.units = self.points
        if unit == "word":
            inside = _IN_WORD[codes]
            self.units = inside & ~np.concatenate([[False], inside[:-1]])
        blocks = np.arange(0, len(raw), BLOCK)
        per_block = np.stack([np.add.reduceat(marks, blocks, dtype=np.int64) for marks in (self.units, self.points)], 1) \
            if len(raw) else np.zeros((0, 2), np.int64)
        before = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(per_block, axis=0)])
        node = np.arange(len(before))
        # Node i covers as many blocks up to block i as its lowest set bit says.
        self.tree = (before - before[node - (node & -node)]).tolist()
        self.n_units, self.n_points = before[-1].tolist()
        self.size = len(raw)

    def find(self, unit: int) -> tuple[int, int]:
        """The byte offset and the number of code points before unit ``unit``, counted from 0; the end if there is none."""
        if unit >= self.n_units:
            return self.size, self.n_points
        at = points = 0
        step = 1 << (len(self.tree).bit_length() - 1)
        while step:
            if at + step < len(self.tree) and self.tree[at + step][0] <= unit:
                at += step
                unit -= self.tree[at][0]
                points += self.tree[at][1]
            step >>= 1
        start = at * BLOCK
        byte = start + int(np.flatnonzero(self.units[start:start + BLOCK])[unit])
        return byte, points + int(np.count_nonzero(self.points[start:byte]))


def _rearrange(doc_id: int | None, raw: bytes, unit: str, seed: int, moved: int, suffix_first: int) -> tuple:
    """One row of :func:`fill_in_middle` without its ``doc_id``."""
    index = UnitIndex(raw, unit)
    key = f"{seed}:{'' if doc_id is None else doc_id}".encode()
    first, second, move, order = struct.unpack(">4I", hashlib.sha256(key).digest()[:16])
    if not raw or move % 100 >= moved or any(mark.encode() in raw for mark in (PREFIX, SUFFIX, MIDDLE)):
        return index.n_points, "plain", None, None, raw
    (a, a_points), (b, b_points) = (index.find(u) for u in sorted(h % (index.n_units + 1) for h in (first, second)))
    prefix, middle, suffix = raw[:a], raw[a:b], raw[b:]
    if order % 100 < suffix_first:
        form, out = "spm", b"".join([SUFFIX.encode(), suffix, PREFIX.encode(), prefix, MIDDLE.encode(), middle])
    else:
        form, out = "psm", b"".join([PREFIX.encode(), prefix, SUFFIX.encode(), suffix, MIDDLE.encode(), middle])
    return index.n_points, form, a_points, b_points - a_points, out


def fill_in_middle(documents: DataFrame, unit: str = "character", seed: int = 1, moved: int = 90,
                   suffix_first: int = 20) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` of every row.

    The SHA-256 of ``seed``, a colon and ``doc_id`` decides everything about a
    text, so repeated runs agree: two cuts anywhere between its units (each
    ``unit`` a character or a word), whether it is rearranged (``moved`` percent
    are) and in which order (of those, ``suffix_first`` percent start with the
    suffix: ``spm``, else ``psm``). Empty texts and texts that hold one of the
    marks stay ``plain``; their lengths of parts are null. ``n`` and the lengths
    are code points. A null text is an empty one, a null ``doc_id`` an empty
    string; repeated rows give equal rows.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}")

    def rearrange(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in parts:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = batch.column("text").cast(pa.binary())
                rows = [_rearrange(i, t.as_py() or b"", unit, seed, moved, suffix_first)
                        for i, t in zip(batch.column("doc_id").to_pylist(), texts)]
                n, form, prefix, middle, output = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(form, pa.string()),
                     pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                     pa.array(output, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` turned into ``output`` in the given ``form``."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
