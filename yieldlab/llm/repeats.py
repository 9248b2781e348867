"""Removal of word sequences that repeat anywhere in the corpus.

A word is removed when a window of ``window`` consecutive words around it
occurs more than once, in any documents. Every document is cut into reference
blocks of half that length, so any such window holds one whole block. First all
rolling windows of the corpus probe the blocks: a block met nowhere else rules
out every window around it. Then the hits are extended: all full windows over
the remaining blocks are counted, and neighbouring repeated windows make up the
maximal exact repeats.

Window hashes travel packed, a sorted run per bucket of the hash space, which
keeps a probe at about two bytes. Each mapped portion sends a hash at most
twice, so a passage with very many copies does not pile up anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlab.llm.words import U64, batches, hash_words, window_hashes
from yieldlab.session import stage

PORTION = 1 << 23
_PACKED = "bucket int, seen binary, asked binary, ids binary, places binary"
#: A hash that stands for a window already met twice.
_SURE = np.uint64(0xFFFFFFFFFFFFFFFF)


def _within(bounds: np.ndarray, length: int, count: int) -> np.ndarray:
    """Which of ``count`` windows of ``length`` words lie inside one text."""
    inside = np.zeros(count + 1, np.int64)
    np.add.at(inside, np.minimum(bounds[:-1], count), 1)
    np.add.at(inside, np.minimum(np.maximum(bounds[1:] - length + 1, bounds[:-1]), count), -1)
    return np.cumsum(inside[:-1]) > 0


def _pack(seen: np.ndarray, asked: np.ndarray, ids: np.ndarray, places: np.ndarray, buckets: int,
          narrow: bool) -> Iterator[pa.RecordBatch]:
    """Deal hashes out to buckets. ``seen`` are windows without, ``asked`` such with a place to report."""
    def part(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> U64(40)) % U64(buckets)).astype(np.int64)

    seen, counts = np.unique(seen, return_counts=True)
    seen = np.repeat(seen, np.minimum(counts, 2))
    home = np.where(asked == _SURE, ids % buckets, part(asked))
    sort_seen, sort_asked = np.argsort(part(seen), kind="stable"), np.argsort(home, kind="stable")
    cut_seen = np.searchsorted(part(seen)[sort_seen], np.arange(buckets + 1))
    cut_asked = np.searchsorted(home[sort_asked], np.arange(buckets + 1))
    rows = []
    for b in range(buckets):
        mine, own = seen[sort_seen[cut_seen[b]:cut_seen[b + 1]]], sort_asked[cut_asked[b]:cut_asked[b + 1]]
        if len(mine) or len(own):
            if narrow:  # differences of sorted 32-bit values, byte by byte, compress to about half
                mine = np.sort((mine & U64(0xFFFFFFFF)).astype("<u4"))
                mine = np.diff(mine, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T
            rows.append((b, mine.tobytes(), asked[own].tobytes(), ids[own].tobytes(),
                         places[own].astype(np.int32).tobytes()))
    for at in range(0, len(rows), 64):
        columns = list(zip(*rows[at:at + 64]))
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                                         names=["bucket", "seen", "asked", "ids", "places"])


def _answer(packed: DataFrame, narrow: bool, repeated: bool) -> DataFrame:
    """``id, place`` of the asked windows that occur more than once, or of those that do not."""
    def count(table: pa.Table) -> pa.Table:
        take = lambda name, kind: np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in table[name]])
        asked, ids, places = take("asked", U64), take("ids", np.int64), take("places", np.int32)
        if narrow:
            seen = np.concatenate([
                np.cumsum(np.frombuffer(v.as_buffer(), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel(),
                          dtype=np.uint32) for v in table["seen"]])
            keys = (asked & U64(0xFFFFFFFF)).astype(np.uint32)
        else:
            seen, keys = take("seen", U64), asked
        every = np.sort(np.concatenate([seen, keys]))
        times = np.searchsorted(every, keys, "right") - np.searchsorted(every, keys, "left")
        hit = ((times > 1) | (asked == _SURE)) == repeated
        return pa.table({"id": ids[hit], "place": places[hit]})

    return packed.groupBy("bucket").applyInArrow(count, "id long, place int")


def _portions(parts: Iterator[pa.RecordBatch], extra: list[str]) -> Iterator[tuple[list, ...]]:
    for batch in parts:
        columns = [batch["id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(),
                   *(batch[c].to_pylist() for c in extra)]
        yield from batches(columns, 1, PORTION)


def _windows_over(blocks: list[int], block: int, window: int, n_words: int) -> np.ndarray:
    """First words of all windows that hold one of the blocks whole."""
    starts = np.asarray(blocks, np.int64)[:, None] - np.arange(window - block + 1)
    starts = np.unique(starts)
    return starts[(starts >= 0) & (starts <= n_words - window)]


def find_repeats(documents: DataFrame, window: int = 35) -> tuple[DataFrame, DataFrame]:
    """Blocks that occur elsewhere, and windows over such blocks that are unique after all; both ``id, places``."""
    block = (window + 1) // 2
    buckets = max(64, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    texts = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("id"), "text")

    def probe(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, raw in _portions(parts, []):
            words, bounds = hash_words(raw)
            hashes = window_hashes(words, block)
            inside = _within(bounds, block, len(hashes))
            owner = np.repeat(np.arange(len(ids)), np.diff(bounds))[:len(hashes)]
            place = np.arange(len(hashes)) - bounds[owner]
            anchor = inside & (place % block == 0)
            # Blocks met twice within this portion need no answer from others.
            values, counts = np.unique(hashes[inside], return_counts=True)
            asked = hashes[anchor]
            double = counts[np.searchsorted(values, asked)] > 1 if len(asked) else np.zeros(0, bool)
            seen = np.concatenate([hashes[inside & ~anchor], asked[double], asked[double]])
            yield from _pack(seen, np.where(double, _SURE, asked), np.array(ids, np.int64)[owner[anchor]],
                             place[anchor], buckets, narrow=True)

    gather = lambda df: df.groupBy("id").agg(F.collect_list("place").alias("places"))
    blocks = stage(gather(_answer(texts.mapInArrow(probe, _PACKED), narrow=True, repeated=True)))

    def extend(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, raw, places in _portions(parts, ["places"]):
            words, bounds = hash_words(raw)
            hashes = window_hashes(words, window)
            starts = [_windows_over(p, block, window, n) for p, n in zip(places, np.diff(bounds))]
            owner = np.repeat(np.arange(len(ids)), [len(s) for s in starts])
            place = np.concatenate(starts)
            own = hashes[bounds[owner] + place] if len(place) else hashes[:0]
            values, first, counts = np.unique(own, return_index=True, return_counts=True)
            single = first[counts == 1]
            yield from _pack(np.repeat(values[counts > 1], 2), own[single], np.array(ids, np.int64)[owner[single]],
                             place[single], buckets, narrow=False)

    unique = stage(gather(_answer(texts.join(blocks, "id").mapInArrow(extend, _PACKED), narrow=False, repeated=False)))
    return blocks, unique


def remove_repeats(documents: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` of every row of ``documents`` (``doc_id, text``).

    ``kept`` joins the remaining words by single blanks. A null text has no
    words; a text of fewer than ``window`` words is kept whole. Ids are taken to
    be unique: rows that repeat id and text lose all their windows, as copies do.
    Rows without an id are kept whole and compared with none.
    """
    block = (window + 1) // 2
    blocks, unique = find_repeats(documents, window)
    joined = (documents.select(F.col("doc_id").alias("id"), "text").join(blocks, "id", "left")
              .join(unique.withColumnRenamed("places", "lone"), "id", "left"))

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            rows = []
            for text, places, lone in zip(batch["text"].cast(pa.binary()), batch["places"], batch["lone"]):
                words = (text.as_py() or b"").split()
                total = len(words)
                if places.is_valid:
                    starts = np.setdiff1d(_windows_over(places.as_py(), block, window, total), lone.as_py() or [])
                    edges = np.zeros(total + 1, np.int64)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + window, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                rows.append((total, total - len(words), b" ".join(words).decode("utf-8")))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array([r[i] for r in rows], t) for i, t in
                                enumerate((pa.int64(), pa.int64(), pa.string())))],
                names=["doc_id", "n_words", "n_removed", "kept"])

    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
