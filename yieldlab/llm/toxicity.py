"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Each text is reduced to the set of its lower-cased character n-grams, hashed
into a fixed number of slots. A slot's value is its naive Bayes log-count ratio
(how much likelier toxic documents hold it), and logistic regression weighs
these values. Training reads at most ``max_rows`` labelled texts; scoring is a
map over all documents without a shuffle.

A null or empty text has no n-grams and scores the model's intercept. Repeated
rows are scored alike. Labels that are null are not learned from; with no
labels at all, or of one class only, every score is the share of toxic labels
(0.0 without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 20
SIZES = (3, 4, 5)


@dataclass(frozen=True)
class ToxicityModel:
    """Slots in ascending order with their final weights, and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float


def ngram_slots(text: str | None) -> np.ndarray:
    """The slot of every character n-gram of the lower-cased text, repeats included."""
    chars = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    found, value = [np.empty(0, np.int64)], np.zeros(len(chars), np.uint64)
    for n in range(1, max(SIZES) + 1):
        if len(chars) < n:
            break
        value = value[:len(chars) - n + 1] * np.uint64(0x100000001B3) + chars[n - 1:] + np.uint64(1)
        if n in SIZES:
            found.append(((value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64))
    return np.concatenate(found)


def _places(slots: np.ndarray) -> np.ndarray:
    """For every slot its place in ``slots`` counted from 1, or 0."""
    place = np.zeros(1 << SLOT_BITS, np.int16)
    place[slots] = np.arange(1, len(slots) + 1)
    return place


def _held(place: np.ndarray, text: str | None) -> np.ndarray:
    """The places of the slots that the text holds, each once."""
    found = place[ngram_slots(text)]
    return np.unique(found[found > 0])


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slot, how many clean and toxic texts of this task hold it."""
    counts = np.zeros((2, 1 << SLOT_BITS), np.int64)
    for batch in batches:
        for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"]):
            counts[toxic][np.unique(ngram_slots(text.as_py()))] += 1
    slots = np.flatnonzero(counts.sum(0))
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[0][slots]), pa.array(counts[1][slots])],
                                     names=["slot", "clean", "toxic"])


def _fit_logistic(rows: np.ndarray, cols: np.ndarray, values: np.ndarray, labels: np.ndarray,
                  penalty: float, steps: int = 200) -> tuple[np.ndarray, float]:
    """Ridge logistic regression on sparse entries, by gradient steps scaled per weight (Adam)."""
    n, width = len(labels), len(values)
    entries = values[cols]
    weights, mean, square = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    weights[-1] = np.log((labels.sum() + 1) / (n - labels.sum() + 1))
    for step in range(1, steps + 1):
        margin = np.bincount(rows, entries * weights[cols], n) + weights[-1]
        miss = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        slope = np.append(np.bincount(cols, entries * miss[rows], width) + penalty * weights[:-1], miss.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        scale = np.sqrt(square / (1 - 0.99 ** step)) + 1e-9
        weights = weights - 0.05 * (1 - step / (steps + 1)) * mean / (1 - 0.9 ** step) / scale
    return weights[:-1], float(weights[-1])


def train_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = 12_000,
                   penalty: float = 1.0, max_features: int = 3000) -> ToxicityModel:
    """Fit on the labelled texts, or on ``max_rows`` of them chosen by a hash of the id.

    ``documents`` has ``doc_id, text``; ``labels`` has ``doc_id, toxic`` (0 or 1).
    The sample of ids is broadcast: ``max_rows`` bounds it. The ``max_features``
    slots whose ratio stands out most against its error get a weight; n-grams in
    other slots do not count. More slots need a higher ``penalty``.
    """
    sample = (labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    known = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select("toxic", "text").checkpoint())
    slots = (known.mapInArrow(_class_counts, "slot long, clean long, toxic long")
             .groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where("clean + toxic > 1"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 30.0 if toxic else -30.0)
    # The log-count ratio in units of its standard error tells which slots carry evidence.
    ratio = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (clean + 1.0))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    best = sorted(slots.select("slot", ratio.alias("ratio"), F.abs(ratio / error).alias("evidence"))
                  .orderBy(F.desc("evidence"), "slot").limit(max_features).collect())
    chosen, ratios = np.array([r["slot"] for r in best], np.int64), np.array([r["ratio"] for r in best], float)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = _places(chosen)
        for batch in batches:
            held = [_held(place, t.as_py()).astype("<u2").tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(held, pa.binary())], names=["toxic", "held"])

    rows = known.mapInArrow(features, "toxic int, held binary").collect()
    held = [np.frombuffer(r["held"], "<u2") for r in rows]
    weights, intercept = _fit_logistic(
        np.repeat(np.arange(len(rows), dtype=np.int32), [len(h) for h in held]),
        np.concatenate(held).astype(np.int32) - 1, ratios, np.array([r["toxic"] for r in rows], float), penalty)
    return ToxicityModel(chosen, weights * ratios, intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every row of ``documents``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = _places(model.slots)
        weights = np.append(0.0, model.weights)
        for batch in batches:
            margins = [weights[_held(place, t.as_py())].sum() for t in batch["text"]]
            chance = 1 / (1 + np.exp(-np.clip(np.array(margins, float) + model.intercept, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(chance)], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
