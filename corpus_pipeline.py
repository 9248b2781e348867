"""From raw documents to training sequences.

Toxic documents go, one document of each group of near duplicates stays,
passages that repeat are cut, personal data is masked, and the rest is packed
into token sequences. Each stage reads what its predecessor wrote.

Rows with a null ``doc_id`` pass every filter; rows that repeat a ``doc_id``
share that document's fate. Null texts stay null until packing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlab.llm.jaccard import jaccard_groups
from yieldlab.llm.packing import pack_documents
from yieldlab.llm.personal import mask_personal, train_field
from yieldlab.llm.queries import TOXIC_FROM, read, tokenizer_path
from yieldlab.llm.repeats import remove_repeats
from yieldlab.llm.toxicity import score_toxicity, train_toxicity
from yieldlab.session import shared_dir, text_batches


# Python workers that have packed documents serve the other stages of the next run too.
REMEMBERED_WORDS = 150_000


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the documents whose ``doc_id`` is in ``rejected``."""
    return docs.join(rejected, docs["doc_id"] == rejected["doc_id"], "left_anti")


def _with_text(docs: DataFrame, source: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs``, taken from ``source``, with a new ``text`` and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return source.select(*(new[c].alias(c) if c in new else docs[c] for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on all labels, does not find toxic."""
    scores = score_toxicity(docs, train_toxicity(docs, read(spark, sf_dir, "labels")))
    return _without(docs, scores.where(F.col("score") >= TOXIC_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return _without(docs, jaccard_groups(docs, n=5, percent=80).where("component_id <> doc_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once; others keep their text as it is."""
    cut = (remove_repeats(docs).where("n_removed > 0").groupBy(F.col("doc_id").alias("cut_id"))
           .agg(F.min("kept").alias("kept")))
    joined = docs.join(cut, docs["doc_id"] == cut["cut_id"], "left")
    return _with_text(docs, joined, F.coalesce(cut["kept"], docs["text"]))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    masked = docs.withColumn("text", mask_personal(docs["text"], train_field()))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens, a row per piece of a document."""
    return pack_documents(docs, tokenizer_path(), memory=REMEMBERED_WORDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; every stage's result is kept in the shared folder."""
    docs = read(spark, sf_dir, "documents")
    folder = shared_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        with text_batches(spark, rows=1024):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
