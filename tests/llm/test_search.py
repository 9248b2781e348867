"""Search of many long queries against a full scan, on made-up texts."""

import math
import random
from collections import Counter

from yieldlab.llm.queries import benchmark_matches
from yieldlab.llm.search import search
from yieldlab.session import written


def full_scan(texts, query, k):
    words = [t.split() for t in texts]
    mean = sum(map(len, words)) / len(words)
    held = Counter(w for ws in words for w in set(ws))
    scores = []
    for i, ws in enumerate(words):
        counts = Counter(ws)
        scores.append((-round(sum(math.log(1 + (len(texts) - held[w] + 0.5) / (held[w] + 0.5)) * counts[w] * 2.2
                                  / (counts[w] + 1.2 * (0.25 + 0.75 * len(ws) / mean)) for w in set(query.split())), 9), i))
    return [i for s, i in sorted(scores)[:k] if s]


def made_up_texts(n):
    rng = random.Random(6)
    return [" ".join(f"w{int(rng.paretovariate(0.6)) % 500}" for _ in range(rng.randint(5, 60))) for _ in range(n)]


def test_more_queries_than_a_block_are_all_answered(spark):
    texts = made_up_texts(900)
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {}
    for r in search(table.coalesce(1), table.where("doc_id % 20 = 0").toDF("query_id", "text"), max_queries=20).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = r["doc_id"]
    assert {q: [d[i] for i in range(1, 11)] for q, d in got.items()} == {q: full_scan(texts, texts[q], 10) for q in range(0, 900, 20)}


def test_documents_and_all_benchmark_items_are_searched(spark, tmp_path):
    rows = [*enumerate(made_up_texts(41))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(rows[:3], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {(r["query_table"], r["query_id"]) for r in benchmark_matches(spark, str(tmp_path)).collect()}
    assert found == {("documents", i) for i in (0, 20, 40)} | {("benchmark", i) for i in range(3)}


def test_later_rounds_return_only_what_can_still_be_among_the_best(spark, monkeypatch):
    texts, rows = made_up_texts(1200), []

    def counted(df, *kind):
        table = written(df, *kind)
        if "score" in table.columns:
            rows.append(table.count())
        return table

    monkeypatch.setattr("yieldlab.llm.search.written", counted)
    monkeypatch.setattr("yieldlab.llm.search.FIRST_ROUND", 100)
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(24)
    asked = table.where("doc_id % 20 = 0").toDF("query_id", "text")
    got = {}
    for r in search(table, asked).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = r["doc_id"]
    assert {q: [d[i] for i in range(1, 11)] for q, d in got.items()} == {q: full_scan(texts, texts[q], 10) for q in range(0, 1200, 20)}
    # Ten of each of the 24 partitions would be 240 rows a query.
    assert len(rows) == 2 and sum(rows) < 60 * 150
