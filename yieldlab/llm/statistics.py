"""Counts that describe a text: its words, letters, symbols, and what repeats inside it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructType

from yieldlab.llm.words import SEPARATORS, U64, batches, hash_words, mix, window_hashes

#: Characters that prose rarely holds but markup, tables and code do.
SYMBOLS = b"#*$%&|<>"
#: Number of words in the windows that count as repeated.
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_upper", "n_marks", "n_dup_lines", "n_repeat_words"]

_ASCII = np.arange(256)
_IS_SYMBOL = np.isin(_ASCII, list(SYMBOLS))
_IS_UPPER = (_ASCII >= ord("A")) & (_ASCII <= ord("Z"))
# Other ASCII characters that print and are no letters or digits.
_IS_MARK = np.array([33 <= c < 127 and not chr(c).isalnum() for c in _ASCII]) & ~_IS_SYMBOL
# The first byte of every code point that is part of a word.
_IS_CHAR = ((_ASCII & 0xC0) != 0x80) & ~np.isin(_ASCII, list(SEPARATORS))


def _repeated(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, its words inside windows that occur twice or more in that text."""
    covered = np.zeros(len(words) + 1, np.int64)
    windows = window_hashes(words, WINDOW)
    if len(windows):
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        inside = np.flatnonzero(text[:len(windows)] == text[WINDOW - 1:])
        _, which, times = np.unique(windows[inside] ^ mix(text[inside].astype(U64) + U64(1)),
                                    return_inverse=True, return_counts=True)
        starts = inside[times[which] > 1]
        covered += np.bincount(starts, minlength=len(covered)) - np.bincount(starts + WINDOW, minlength=len(covered))
    return _per_text(np.cumsum(covered)[:-1] > 0, bounds)


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of ``marks`` are set between each two ``bounds``."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[bounds])


def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(SEPARATORS)]
    return len(lines) - len(set(lines))


def count_texts(texts: Sequence[bytes | None]) -> list[np.ndarray]:
    """The ``COUNTS`` of UTF-8 texts, a column each."""
    texts = [t or b"" for t in texts]
    codes = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([0] + [len(t) for t in texts])
    words, bounds = hash_words(texts)
    return [np.diff(bounds), *(_per_text(kind[codes], ends) for kind in (_IS_CHAR, _IS_SYMBOL, _IS_UPPER, _IS_MARK)),
            np.array([_repeated_lines(t) for t in texts], np.int64), _repeated(words, bounds)]


def text_statistics(documents: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row and the counts of its whole ``text``.

    ``n_words``: runs of characters other than blanks, tabs and line ends;
    ``word_chars``: code points in them; ``n_symbols``: characters of
    ``SYMBOLS``; ``n_upper``: letters A to Z; ``n_marks``: other ASCII
    punctuation; ``n_dup_lines``: lines with a word that equal an earlier line;
    ``n_repeat_words``: words inside five-word windows found twice or more in
    the text. A null or empty text has zeros. A map without a shuffle.
    """
    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for at, part in batches([range(len(texts)), texts], 1):
                counts = [pa.array(c, pa.int64()) for c in count_texts(part)]
                kept = [batch.column(c).slice(at[0], len(at)) for c in keep]
                yield pa.RecordBatch.from_arrays(kept + counts, names=[*keep, *COUNTS])

    rows = documents.select(*keep, "text")
    schema = StructType(rows.select(*keep).schema.fields)
    for name in COUNTS:
        schema = schema.add(name, LongType())
    return rows.mapInArrow(count, schema)
