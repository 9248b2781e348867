"""Near-duplicate groups by an exact Jaccard join of word shingle sets.

Two documents are linked when their sets of ``n``-word shingles overlap by at
least ``percent`` of their union. In any global order of all shingles, two
linked sets then share one of their first few shingles (their prefixes), so
candidates have to do so in three orders: from rare to frequent shingles, and by
hash upwards and downwards. The first order drives the join, since passages that
many documents share come last in it; the others are checked before the overlap
is counted. No link is lost.

Frequencies are only needed for sets that can have a partner at all: one that
holds more shingles of its own than a link allows has none. A fixed share of the
hash range is enough to see that for most documents.

Many near copies can share a shingle. They are first compared with the holder
whose shingles are the most frequent, which near copies differ from least, then
with a few more; only what is still in different groups after that is compared
pair by pair, behind a lower bound of the number of shingles that differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlab.llm.words import U64, batches, hash_words, mix, window_hashes
from yieldlab.operators.components import connected_components
from yieldlab.session import stage, written

SHARE = 0.3
LEADERS = 16
_PARITY_WORDS = 8


def shingle_sets(texts: list[bytes | None], n: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, letters A-Z taken as a-z.

    A text of fewer than ``n`` words is one shingle; one without words has none.
    """
    words, bounds = hash_words(texts, lower=True)
    windows = window_hashes(words, n)
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= n:
            yield np.unique(windows[start:end - n + 1])
        elif end > start:
            yield window_hashes(words[start:end], int(end - start)) ^ U64(end - start)
        else:
            yield words[:0]


def _parity(grams: np.ndarray) -> np.ndarray:
    """One bit per slot: whether it holds an odd number of shingles.

    Every shingle that only one of two sets holds turns one bit, so the sets
    differ in at least as many shingles as their parities differ in bits.
    """
    slots = (grams % U64(64 * _PARITY_WORDS)).astype(np.int64)
    return np.packbits(np.bincount(slots, minlength=64 * _PARITY_WORDS).astype(np.uint8) & 1).view(U64)


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts).view(np.int64)))


def _sets(documents: DataFrame, n: int, share: float) -> DataFrame:
    """Size, fingerprint (``node``) and parity of every shingle set, and its hashes in the first ``share`` of their range."""
    end = U64(int(share * (2**64 - 1)) if share < 1 else 2**64 - 1)

    def build(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            columns = [batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()]
            for ids, texts in batches(columns, 1):
                sets = list(shingle_sets(texts, n))
                prints = np.array([mix(g ^ U64(77)).sum(dtype=U64) for g in sets], U64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array([len(g) for g in sets], pa.int64()), pa.array(prints),
                     _lists([_parity(g) for g in sets]), _lists([g[:np.searchsorted(g, end, "right")] for g in sets])],
                    names=["id", "size", "node", "parity", "grams"])

    return documents.select("doc_id", "text").mapInArrow(
        build, "id long, size long, node long, parity array<long>, grams array<long>")


def _spare(size: Column, percent: int) -> Column:
    """How many shingles of a set of ``size`` a linked set may lack."""
    return F.floor(size * (100 - percent) / 100)


def _entries(sets: DataFrame, percent: int) -> DataFrame:
    """The prefix of every set in the order from rare to frequent shingles, without shingles that no other set holds.

    ``weight`` is higher for sets of frequent shingles.
    """
    grams = sets.select("node", "size", F.explode("grams").alias("gram"))
    often = grams.groupBy("gram").agg(F.count("*").alias("holders")).where("holders > 1")
    ranked = (grams.join(often, "gram").groupBy("node", "size")
              .agg(F.count("*").alias("held"), F.sum(F.log("holders")).alias("weight"),
                   F.sort_array(F.collect_list(F.struct("holders", "gram"))).alias("rare")))
    # Shingles without another holder come first and take up places of the prefix.
    places = (_spare(F.col("size"), percent) + 1 - F.col("size") + F.col("held")).cast("int")
    return (ranked.where(places > 0)
            .select("node", (F.col("weight") / F.col("size")).alias("weight"),
                    F.explode(F.slice("rare", F.lit(1), places)["gram"]).alias("key")))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sets overlap enough, counted exactly."""
    # A set with many partners is copied, once per thousand of them, so that no task gets them all.
    copies = pairs.groupBy("a").agg((F.count("*") / 1000).cast("int").alias("last"))
    side = lambda c: sets.select(F.col("node").alias(c), F.col("size").alias(f"{c}_size"), F.col("grams").alias(f"{c}_grams"))
    firsts = copies.join(side("a"), "a").withColumn("copy", F.explode(F.sequence(F.lit(0), "last"))).drop("last")
    seconds = (pairs.join(copies, "a").withColumn("copy", F.pmod(F.xxhash64("b"), F.col("last") + 1).cast("int"))
               .drop("last").join(side("b"), "b"))

    def prefix(c: str, last: bool) -> Column:
        length = (_spare(F.col(f"{c}_size"), percent) + 1).cast("int")
        return F.slice(f"{c}_grams", -length if last else F.lit(1), length)

    shared = F.size(F.array_intersect("a_grams", "b_grams"))
    return (seconds.join(firsts, ["a", "copy"])
            .where(F.arrays_overlap(prefix("a", False), prefix("b", False))
                   & F.arrays_overlap(prefix("a", True), prefix("b", True)))
            .where(100 * shared >= percent * (F.col("a_size") + F.col("b_size") - shared)).select("a", "b"))


def _links(sets: DataFrame, percent: int) -> DataFrame | None:
    """``id`` and ``component`` of every set that is linked with another one; None without links."""
    marks = sets.select("node", "size", "parity").dropDuplicates(["node"])
    entries = stage(_entries(sets, percent).join(marks, "node")
                    .withColumn("component", F.col("node")).withColumn("main", F.lit(None).cast("long")))
    links = groups = None
    for salt in (F.lit(0), F.pmod(F.xxhash64("node"), F.lit(LEADERS)), F.col("node")):
        lead = (entries.where("main is null or component <> main").groupBy("key", salt.cast("long").alias("salt"))
                .agg(F.max(F.struct("weight", "node", "size", "component", "parity")).alias("lead")).select("key", "lead"))
        differ = reduce(add, (F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("lead.parity")[i]))
                              for i in range(_PARITY_WORDS)))
        size, other = F.col("size"), F.col("lead.size")
        near = ((F.col("component") != F.col("lead.component"))
                & (100 * F.least(size, other) >= percent * F.greatest(size, other))
                & ((100 + percent) * differ <= (100 - percent) * (size + other)))
        pairs = stage(entries.join(lead, (entries["key"] == lead["key"]) & near)
                      .select(F.least("node", "lead.node").alias("a"), F.greatest("node", "lead.node").alias("b")).distinct())
        found = stage(_linked(pairs, sets, percent))
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            groups = written(connected_components(links))
            entries = (entries.drop("component").join(groups.withColumnRenamed("id", "node"), "node", "left")
                       .withColumn("component", F.coalesce("component", "node")))
        # Keys whose holders are all in one group have nothing left to tell.
        apart = (entries.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                            F.max(F.struct("weight", "component"))["component"].alias("main"))
                 .where("low <> high").select("key", "main"))
        entries = stage(entries.drop("main").join(apart, "key"))
        if entries.isEmpty():
            break
    return groups


def jaccard_groups(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group near duplicates of ``doc_id, text``: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links. Null texts and
    texts without words have no shingles and stay alone. Documents with equal
    sets are one node of the graph. Rows that repeat a ``doc_id`` keep it and
    are grouped like other documents; rows without one get the id of their group.
    """
    profiles = written(_sets(documents, n, SHARE).drop("parity"))
    filled = profiles.where("size > 0")
    own = (filled.select("node", F.explode("grams").alias("gram")).groupBy("gram")
           .agg(F.min("node").alias("node"), F.max("node").alias("last")).where("node = last")
           .groupBy("node").agg(F.count("*").alias("own")))
    same = filled.groupBy("node").agg(F.min("id").alias("first"), F.first("size").alias("size"))
    open_ids = written(same.join(own, "node", "left")
                       .where(F.coalesce("own", F.lit(0)) <= _spare(F.col("size"), percent)).select("first").distinct())
    texts = documents.select("doc_id", "text").join(open_ids, F.col("doc_id") == F.col("first"), "left_semi")
    groups = _links(written(_sets(texts, n, 1).where("size > 0")), percent)
    heads = same.select("node", "first")
    if groups is not None:
        members = heads.join(groups, heads["node"] == groups["id"])
        least = members.groupBy("component").agg(F.min("first").alias("least"))
        heads = heads.join(members.join(least, "component").select(members["node"], "least"), "node", "left")
        heads = heads.select("node", F.coalesce("least", "first").alias("first"))
    return (profiles.drop("grams").join(heads.withColumnRenamed("node", "head"),
                                        (F.col("node") == F.col("head")) & (F.col("size") > 0), "left")
            .select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
                    F.coalesce("first", "id").alias("component_id")))
