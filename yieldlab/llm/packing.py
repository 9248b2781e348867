"""Packing of token documents into fixed windows by best-fit decreasing.

Documents longer than a window are first cut into full windows. What remains is
placed longest first, each piece into the open window with the least room that
still takes it; a segment tree over the remaining room finds that window. Every
task packs its own documents, a bounded number of tokens at a time, so nothing
is shuffled and no piece waits for another task.

Windows that stay partly empty at the end of such a batch are refilled: the
emptiest ones give their tokens to the others' gaps. The last one is cut at
powers of two, so that no padding remains.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from yieldlab.llm.bpe import load_tokenizer

BATCH_TOKENS = 4_000_000


@dataclass(frozen=True)
class Piece:
    """``length`` tokens of a document from ``start`` on, at ``offset`` of a window."""

    document: int
    start: int
    length: int
    window: int
    offset: int


class RoomTree:
    """Counts open windows by remaining room; finds the least room of at least a given size."""

    def __init__(self, capacity: int) -> None:
        self.size = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._add(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return ``(room, window)`` of the tightest window with room for ``least``."""
        node = least + self.size
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.size
        self._add(room, -1)
        return room, self.windows[room].pop()


def best_fit(lengths: Iterable[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows as lists of ``(document, start, length)``; ``document`` counts ``lengths`` from 0."""
    windows: list[list[tuple[int, int, int]]] = []
    rest = []
    for document, length in enumerate(lengths):
        full = length // capacity * capacity
        windows.extend([(document, start, capacity)] for start in range(0, full, capacity))
        if length > full:
            rest.append((full - length, document, full))
    tree = RoomTree(capacity)
    for negative, document, start in sorted(rest):
        found = tree.take(-negative)
        if found is None:
            found = capacity, len(windows)
            windows.append([])
        room, window = found
        windows[window].append((document, start, -negative))
        if room + negative:
            tree.put(room + negative, window)
    return windows


def refill(windows: list[list[tuple[int, int, int]]], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Move the tokens of the emptiest windows into the gaps of the fullest; cut the last at powers of two."""
    filled = [sum(p[2] for p in w) for w in windows]
    done = [w for w, n in zip(windows, filled) if n == capacity]
    part = sorted((n, i) for i, n in enumerate(filled) if n < capacity)
    low, high = 0, len(part) - 1
    spare: list[tuple[int, int, int]] = []
    while low <= high:
        n, i = part[high]
        window, room = list(windows[i]), capacity - n
        while room:
            if not spare:
                if low >= high:
                    break
                spare, low = list(windows[part[low][1]]), low + 1
            document, start, length = spare.pop()
            window.append((document, start, min(length, room)))
            if length > room:
                spare.append((document, start + room, length - room))
            room -= min(length, room)
        if room:
            spare = window
        else:
            done.append(window)
        high -= 1
    left = sum(p[2] for p in spare)
    while left:
        room = 1 << left.bit_length() - 1
        left -= room
        window = []
        while room:
            document, start, length = spare.pop()
            window.append((document, start, min(length, room)))
            if length > room:
                spare.append((document, start + room, length - room))
            room -= min(length, room)
        done.append(window)
    return done


def pack_lengths(lengths: Iterable[int], capacity: int) -> Iterator[Piece]:
    """Place every token of the documents in exactly one window; empty documents have no piece."""
    for number, window in enumerate(refill(best_fit(lengths, capacity), capacity)):
        offset = 0
        for document, start, length in window:
            yield Piece(document, start, length, number, offset)
            offset += length


PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2,
                   memory: int = 450_000) -> DataFrame:
    """Encode ``doc_id, text``, end each document with ``end_id`` and pack them into windows.

    Returns a row per piece: the document's id, the piece's first token and
    length, its ids as little-endian unsigned 32-bit integers, the document's
    tokens in all, and the sequence with the piece's offset in it. A null or
    empty text is one ``end_id``. Repeated rows are packed once each. Sequence
    ids are unique: they count up from the task's number times 2**40.

    Python workers keep the ids of up to twice ``memory`` words, also while they
    serve other jobs. Fewer take less memory and more time; results are the same.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path, memory)
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        held: list[tuple[int | None, bytes]] = []
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            pieces = list(pack_lengths([len(ids) // 4 for _, ids in held], capacity))
            for at in range(0, len(pieces), 2000):
                part = pieces[at:at + 2000]
                yield pa.RecordBatch.from_arrays([
                    pa.array([held[p.document][0] for p in part], pa.int64()),
                    pa.array([p.start for p in part], pa.int64()),
                    pa.array([p.length for p in part], pa.int64()),
                    pa.array([held[p.document][1][4 * p.start:4 * (p.start + p.length)] for p in part], pa.binary()),
                    pa.array([len(held[p.document][1]) // 4 for p in part], pa.int64()),
                    pa.array([sequence + p.window for p in part], pa.int64()),
                    pa.array([p.offset for p in part], pa.int64())],
                    names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence += 1 + max((p.window for p in pieces), default=0)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                held.append((doc_id, tokenizer.encode(text.as_py()) + end))
                size += len(held[-1][1]) // 4
                if size >= BATCH_TOKENS:
                    yield from flush()
                    held, size = [], 0
        yield from flush()

    return documents.select("doc_id", "text").mapInArrow(pack, PIECES)
