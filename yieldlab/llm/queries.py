"""Corpus jobs of ``(spark, data_dir)``: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlab.llm.hosts import judge_urls
from yieldlab.llm.jaccard import jaccard_groups
from yieldlab.llm.middle import fill_in_middle, restore_text
from yieldlab.llm.packing import pack_documents
from yieldlab.llm.personal import tag_personal, train_field
from yieldlab.llm.quality import judge_quality
from yieldlab.llm.repeats import remove_repeats
from yieldlab.llm.search import search
from yieldlab.llm.spans import KINDS
from yieldlab.llm.tokens import encode_documents
from yieldlab.llm.toxicity import score_toxicity, train_toxicity
from yieldlab.llm.vectors import similar_vectors
from yieldlab.sources.tables import table_path

TOXIC_FROM = 0.7
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_path() -> str:
    """The vocabulary file for encoding, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model that never saw the held-out third of labels.

    ``held_out`` marks documents whose labels played no part in training, so
    that accuracy can be measured on them.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read(spark, data_dir, "documents")
    model = train_toxicity(documents, read(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    tokens = encode_documents(read(spark, data_dir, "documents"), tokenizer_path())
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    pieces = pack_documents(read(spark, data_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    tagged = tag_personal(read(spark, data_dir, "documents"), train_field())
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in KINDS]
    return tagged.select("doc_id", *counts, F.sha2(listed("fixed"), 256).alias("base_sha256"),
                         listed("spans").alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 percent or more."""
    return jaccard_groups(read(spark, data_dir, "documents"), n=4, percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that occur twice."""
    left = remove_repeats(read(spark, data_dir, "documents"), window=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its url, else by what links say about its host."""
    return judge_urls(read(spark, data_dir, "pages"), URL_RULES)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups among all embeddings at a cosine of 0.95 or more."""
    return similar_vectors(read(spark, data_dir, "embeddings"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to every twentieth document and to every benchmark item, among all documents.

    ``query_table`` tells which of the two tables ``query_id`` belongs to.
    """
    documents = read(spark, data_dir, "documents")
    asked = {"documents": documents.where("doc_id % 20 = 0").withColumnRenamed("doc_id", "query_id"),
             "benchmark": read(spark, data_dir, "benchmark").withColumnRenamed("item_id", "query_id")}
    first, second = (queries.select("query_id", F.lit(table).alias("query_table"), "text") for table, queries in asked.items())
    return search(documents, first.union(second)).select("query_id", "rank", "doc_id", "score", "query_table")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the fixed limits and look like others of their language and source."""
    return judge_quality(read(spark, data_dir, "documents"))


def middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document was cut for fill-in-the-middle training, and digests of the example and of the text restored from it."""
    cut = fill_in_middle(read(spark, data_dir, "documents"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
