"""Exact BM25 top-k search of many long queries.

The distinct words of every document are stored once. A task then scores a block
of documents for a few queries at a time: words that many documents hold are
added up by a matrix product, all others along their postings.

Documents are searched in rounds, each several times larger than all before it.
Later rounds return only what reaches a query's k-th best score so far, so that
few rows leave the tasks and none of the best is lost. Document frequencies, the
number of documents and their mean length are counted over the whole corpus
first, so scores of all rounds agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructType

from yieldlab.llm.words import batches, hash_words
from yieldlab.session import text_batches, written

K1, B = 1.2, 0.75
COMMON = 0.06
SHARD = 4096
TOGETHER = 64
FIRST_ROUND, GROWTH = 4096, 16
_SLOTS = 1 << 30
# Sums of the same numbers in another order differ by less.
_SLACK = 1 - 1e-9


class Shard:
    """Scores of some documents for each of the given terms.

    ``words`` and ``counts`` list the distinct words of one document after the
    other, ``sizes`` of them each; ``lengths`` are the documents' numbers of words.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, sizes: np.ndarray, lengths: np.ndarray,
                 terms: np.ndarray, idf: np.ndarray, mean_length: float) -> None:
        order = np.argsort(words)
        words = words[order]
        starts = np.searchsorted(words, terms)
        held = np.searchsorted(words, terms, "right") - starts
        at = order[_ranges(starts, starts + held)]
        del words, order
        self.size = len(sizes)
        self.starts = np.append(0, np.cumsum(held))
        self.documents = np.repeat(np.arange(self.size), sizes)[at]
        norm = K1 * (1 - B + B * lengths[self.documents] / mean_length)
        self.scores = np.repeat(idf, held) * counts[at] * (K1 + 1) / (counts[at] + norm)
        common = np.flatnonzero(held > COMMON * self.size)
        self.column = np.full(len(terms), -1)
        self.column[common] = np.arange(len(common))
        self.table = np.zeros((len(common), self.size))
        postings = _ranges(self.starts[common], self.starts[common + 1])
        self.table[np.repeat(np.arange(len(common)), held[common]), self.documents[postings]] = self.scores[postings]

    def score(self, owner: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
        """Scores of all documents for ``n`` queries; query ``owner[i]`` holds term number ``terms[i]``."""
        column = self.column[terms]
        common = column >= 0
        asked = np.zeros((n, len(self.table)))
        asked[owner[common], column[common]] = 1
        starts, ends = self.starts[terms[~common]], self.starts[terms[~common] + 1]
        postings = _ranges(starts, ends)
        cells = np.repeat(owner[~common] * self.size, ends - starts) + self.documents[postings]
        return asked @ self.table + np.bincount(cells, self.scores[postings], n * self.size).reshape(n, self.size)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _best(scores: np.ndarray, least: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest positive scores of each row that reach its ``least``; equal ones by id."""
    reach = (scores > 0) & (scores >= least[:, None])
    many = np.flatnonzero(reach.sum(axis=1) > k)
    if len(many):
        reach[many] &= scores[many] >= np.partition(scores[many], -k, axis=1)[:, -k, None] * _SLACK
    row, column = np.nonzero(reach)
    order = np.lexsort((ids[column], -np.round(scores[row, column], 9), row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], column[kept]


def _profiles(texts: DataFrame) -> DataFrame:
    """``length`` in words and the distinct ``words`` with their ``counts`` of every ``text``; other columns stay."""
    names = [c for c in texts.columns if c != "text"]
    schema = (StructType([texts.schema[c] for c in names]).add("length", LongType())
              .add("words", ArrayType(LongType())).add("counts", ArrayType(IntegerType())))

    def build(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            rows = range(batch.num_rows)
            for at, part in batches([rows, batch["text"].cast(pa.binary()).to_pylist()], 1):
                words, bounds = hash_words(part, lower=True)
                found = [np.unique(words[a:b].view(np.int64), return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])]
                ends = pa.array(np.cumsum([0, *(len(w) for w, _ in found)]), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(c).astype(t)))
                         for c, t in zip(zip(*found), (np.int64, np.int32))]
                kept = [batch[c].slice(at[0], len(at)) for c in names]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(np.diff(bounds), pa.int64()), *lists], names=schema.names)

    return texts.select(*names, "text").mapInArrow(build, schema)


def search(documents: DataFrame, queries: DataFrame, k: int = 10, max_queries: int = 10_000) -> DataFrame:
    """``query_id, rank, doc_id, score`` of the best ``k`` of ``documents`` (``doc_id, text``) for each query.

    Queries have a ``text``; their other columns, such as ``query_id``, tell them
    apart and are returned. The words of about ``max_queries`` of them at a time go
    to every task. Equal scores rank by ``doc_id``. Null and empty texts match
    nothing, and a query without a known word has no rows.
    """
    with text_batches(documents.sparkSession, SHARD):
        return _search(documents, queries, k, max_queries)


def _search(documents: DataFrame, queries: DataFrame, k: int, max_queries: int) -> DataFrame:
    keys = [c for c in queries.columns if c != "text"]
    asked = written(_profiles(queries.select(F.struct(*keys).alias("query"), "text")).select("query", "words"))
    index = written(_profiles(documents.select("doc_id", "text")))
    held = written(index.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("held")))
    size, length = index.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    blocks = max(1, -(-asked.count() // max_queries))
    block = F.pmod(F.xxhash64("query", "words"), F.lit(blocks))
    found = reduce(DataFrame.union, (_search_block(index, held, asked.where(block == i), k, size, max(1, length) / max(1, size))
                                     for i in range(blocks)))
    # Scores of equal texts can differ in the last bits; ranks ignore them.
    order = Window.partitionBy("query").orderBy(F.desc(F.round("score", 9)), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query.*", "rank", "doc_id", "score").select(keys[0], "rank", "doc_id", "score", *keys[1:]))


def _search_block(index: DataFrame, held: DataFrame, asked: DataFrame, k: int, size: int, mean_length: float) -> DataFrame:
    """``number, query, doc_id, score`` of some documents among which are the best ``k`` for each query."""
    known = (asked.select(F.explode("words").alias("word")).distinct().join(held, "word").orderBy("word").toArrow())
    terms, often = known["word"].to_numpy(), known["held"].to_numpy()
    idf = np.log(1 + (size - often + 0.5) / (often + 0.5))
    table = asked.toArrow().combine_chunks()
    queries, lists = (table[c].combine_chunks() for c in ("query", "words"))
    words = lists.flatten().to_numpy()
    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    at = np.minimum(np.searchsorted(terms, words), max(0, len(terms) - 1))
    real = terms[at] == words if len(terms) else np.zeros(len(words), bool)
    bounds = np.searchsorted(owner[real], np.arange(len(lists) + 1))
    # One copy for all rounds, which workers drop afterwards.
    shared = index.sparkSession.sparkContext.broadcast((terms, idf, queries, at[real].astype(np.int32), bounds))
    del terms, idf, words, owner, at, real, lists, table

    def answer(least: np.ndarray, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, idf, queries, numbers, bounds = shared.value
        for batch in (b.slice(i, SHARD) for b in parts for i in range(0, b.num_rows, SHARD)):
            ids = batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
            shard = Shard(batch["words"].flatten().to_numpy(), batch["counts"].flatten().to_numpy(),
                          batch["words"].value_lengths().to_numpy(), batch["length"].to_numpy(), terms, idf, mean_length)
            for first in range(0, len(queries), TOGETHER):
                last = min(first + TOGETHER, len(queries))
                owner = np.repeat(np.arange(last - first), np.diff(bounds[first:last + 1]))
                scores = shard.score(owner, numbers[bounds[first]:bounds[last]], last - first)
                row, column = _best(scores, least[first:last], ids, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + first), queries.take(pa.array(row + first)), batch["doc_id"].take(pa.array(column)),
                     pa.array(scores[row, column])], names=schema.names)

    schema = (StructType().add("number", LongType()).add("query", asked.schema["query"].dataType)
              .add("doc_id", LongType()).add("score", DoubleType()))
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(_SLOTS))
    rounds = int(np.ceil(max(0, np.log(max(1, size) / FIRST_ROUND)) / np.log(GROWTH)))
    shares = [(FIRST_ROUND / size) ** (i / rounds) for i in range(rounds, 0, -1)] + [1]
    best = Window.partitionBy("number").orderBy(F.desc("score"))
    least, found, start = np.zeros(len(queries)), None, 0
    for share in shares:
        end = int(share * _SLOTS)
        part = index.where((slot >= start) & (slot < end))
        if share < 1:
            part = part.repartition(-(-int(share * size) // SHARD))
        new = written(part.mapInArrow(partial(answer, least), schema))
        found, start = new if found is None else found.union(new), end
        if share < 1:
            reached = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select("number", "score").toArrow()
            least = np.zeros(len(queries))
            least[reached["number"].to_numpy()] = reached["score"].to_numpy() * _SLACK
    shared.destroy()
    return found
