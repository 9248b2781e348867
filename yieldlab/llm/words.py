"""Hashes of words and word windows, computed on whole blocks of UTF-8 text with numpy.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return. All hashes are 64 bits wide: two different windows of
a corpus with ``w`` windows share one with a chance of about ``w / 2**64``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

U64 = np.uint64
SEPARATORS = b" \t\n\v\f\r"
_BLOCK = 1 << 18
_BASE = U64(0x9E3779B97F4A7C15)
_INVERSE = U64(pow(int(_BASE), -1, 1 << 64))
_BYTES = np.random.default_rng(20240607).integers(0, 1 << 64, 256, dtype=U64)
_LOWER = _BYTES.copy()
_LOWER[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
_IS_SEPARATOR = np.isin(np.arange(256), list(SEPARATORS))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=U64)
    out[0] = 1
    return np.cumprod(out, dtype=U64)


_POWER, _POWER_BACK = _powers(_BASE, _BLOCK + 1), _powers(_INVERSE, _BLOCK + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def _long_word(raw: bytes, table: np.ndarray) -> np.uint64:
    """The hash of one word of any length, block by block."""
    total, scale = 0, 1
    for at in range(0, len(raw), _BLOCK):
        part = table[np.frombuffer(raw[at:at + _BLOCK], np.uint8)]
        total += int((part * _POWER[:len(part)]).sum(dtype=U64)) * scale
        scale = scale * pow(int(_BASE), len(part), 1 << 64) % (1 << 64)
    return U64(total % (1 << 64))


def _hash_block(raw: bytes, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and unmixed hashes of the words of ``raw``."""
    codes = np.frombuffer(raw, np.uint8)
    inside = np.zeros(len(codes) + 2, dtype=np.int8)
    inside[1:-1] = ~_IS_SEPARATOR[codes]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if len(raw) > _BLOCK:
        return starts, np.array([_long_word(raw[a:b], table) for a, b in zip(starts, ends)], dtype=U64)
    sums = np.zeros(len(codes) + 1, dtype=U64)
    np.cumsum(table[codes] * _POWER[:len(codes)], out=sums[1:])
    return starts, (sums[ends] - sums[starts]) * _POWER_BACK[starts]


def _blocks(raw: bytes) -> Iterator[tuple[int, bytes]]:
    """Cut ``raw`` at separators into blocks of about ``_BLOCK`` bytes; a longer word is one block."""
    at = 0
    while at < len(raw):
        end = at + _BLOCK
        if end < len(raw):
            cut = max(raw.rfind(s, at, end) for s in (b" ", b"\n", b"\t", b"\v", b"\f", b"\r"))
            if cut < 0:
                found = [c for s in (b" ", b"\n", b"\t", b"\v", b"\f", b"\r") if (c := raw.find(s, end)) >= 0]
                cut = min(found, default=len(raw) - 1)
            end = cut + 1
        yield at, raw[at:end]
        at = end


def hash_words(texts: Sequence[bytes | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in order, and ``bounds``: text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    ``lower`` treats A-Z as a-z. A null text has no words.
    """
    table = _LOWER if lower else _BYTES
    sizes = np.array([0] + [len(t or b"") + 1 for t in texts], dtype=np.int64)
    raw = b" ".join(t or b"" for t in texts)
    starts, hashes = [np.empty(0, np.int64)], [np.empty(0, U64)]
    for at, block in _blocks(raw):
        s, h = _hash_block(block, table)
        starts.append(s + at)
        hashes.append(h)
    return mix(np.concatenate(hashes)), np.searchsorted(np.concatenate(starts), np.cumsum(sizes))


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` consecutive words; entry ``i`` covers words ``i`` to ``i + n - 1``.

    Built by doubling: a window of ``a + b`` words joins one of ``a`` and one of ``b``.
    """
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, U64)
    done, total, power, size = 0, np.zeros(count, U64), words, 1
    while done < n:
        if n & size:
            scale = U64(pow(int(_BASE), size, 1 << 64))
            total = total * scale + power[done:done + count]
            done += size
        if done < n:
            scale = U64(pow(int(_BASE), size, 1 << 64))
            power = power[:-size] * scale + power[size:]
            size *= 2
    return mix(total)


def batches(columns: Sequence[Sequence], texts: int, limit: int = 1 << 20) -> Iterator[tuple[list, ...]]:
    """Slices of parallel columns whose texts (column ``texts``) hold about ``limit`` bytes together."""
    start = size = 0
    for i, text in enumerate(columns[texts]):
        size += len(text or b"")
        if size >= limit:
            yield tuple(c[start:i + 1] for c in columns)
            start, size = i + 1, 0
    if start < len(columns[texts]):
        yield tuple(c[start:] for c in columns)
