"""Every stage of the corpus pipeline on small made-up documents, some of them with nulls and clashing columns."""

import random
from itertools import product

import pyarrow as pa
import pytest

import corpus_pipeline as pipeline
from yieldlab.llm.bpe import BpeTokenizer

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklm") for _ in range(rng.randint(2, 7))) for _ in range(n))


def documents(spark, texts):
    """Documents numbered from 0; the last one has no id."""
    rows = [(i, t, "en", None, None if t is None else len(t), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows[:-1] + [(None, *rows[-1][1:])], COLUMNS)


def test_toxic_documents_go(spark, tmp_path):
    rng = random.Random(1)
    texts = [prose(rng, 30) + (" vile scum trash" * 3 if i % 4 == 0 else "") for i in range(120)] + [None, "", "vile scum trash"]
    docs = documents(spark, texts)
    labels = [(i, 1, int(i % 4 == 0)) for i in range(100)] + [(None, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    ids = {r["doc_id"] for r in left.collect()}
    assert ids >= {i for i in range(120) if i % 4} and None in ids
    assert not ids & {i for i in range(100, 120) if i % 4 == 0}


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(2)
    base, other = prose(rng, 200), prose(rng, 200)
    docs = documents(spark, [base, other, base, base + " more", None, None, "", other.upper(), base])
    left = pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in left.collect()) == [
        (False, 0), (False, 1), (False, 4), (False, 5), (False, 6), (True, None)]


def test_repeated_passages_are_cut(spark):
    rng = random.Random(3)
    passage, starts = prose(rng, 50), [prose(rng, 20) for _ in range(3)]
    texts = [f"{starts[0]} {passage}", f"{starts[1]}\n{passage}", f"{starts[2]}\nalone", None, f"x {passage}"]
    left = {r["doc_id"]: (r["text"], r["n_chars"]) for r in pipeline.cut_repeats(spark, documents(spark, texts), "").collect()}
    want = [starts[0], starts[1], texts[2], None]
    assert left == {i: (t, t and len(t)) for i, t in enumerate(want)} | {None: (texts[4], len(texts[4]))}


def test_personal_data_is_masked(spark):
    texts = ["write to jo@example.com today", "nothing here", None, "", "from 10.20.30.40"]
    masked = pipeline.mask_personal_data(spark, documents(spark, texts), "")
    got = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert "jo@example.com" not in got[0] and got[0].startswith("write to ") and got[0].endswith(" today")
    assert (got[1], got[2], got[3]) == ("nothing here", None, "") and "10.20.30.40" not in got[None]
    assert all(r["n_chars"] == (r["text"] and len(r["text"])) or r["text"] == "" for r in masked.collect())


def test_all_text_is_packed(spark):
    texts = [prose(random.Random(4), n) for n in (3000, 10, 500)] + [None, "", "end"]
    pieces = pipeline.pack(spark, documents(spark, texts), "").collect()
    whole = {r["doc_id"]: r["doc_tokens"] for r in pieces}
    assert set(whole) == {0, 1, 2, 3, 4, None} and whole[3] == whole[4] == 1
    assert {i: sum(r["length"] for r in pieces if r["doc_id"] == i) for i in whole} == whole


@pytest.mark.parametrize("stage", [s for s in pipeline.STAGES if s[0] != "toxicity"], ids=lambda s: s[0])
def test_stages_take_an_empty_table(spark, stage):
    assert stage[1](spark, documents(spark, ["x"]).limit(0), "").count() == 0


def test_stages_hold_few_documents_at_a_time(spark, tmp_path, monkeypatch):
    def sizes(_, docs, __):
        return docs.coalesce(1).mapInArrow(
            lambda parts: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in parts), "n long")

    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    documents(spark, ["some words"] * 3000).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(pipeline, "STAGES", [("sizes", sizes)])
    got = [r["n"] for r in pipeline.run(spark, str(tmp_path)).collect()]
    assert sum(got) == 3000 and max(got) <= 1024
    assert spark.conf.get(setting) == before


def test_packing_leaves_few_words_in_memory(monkeypatch):
    monkeypatch.setattr(pipeline, "pack_documents", lambda docs, path, memory=450_000: BpeTokenizer(path, memory))
    tokenizer = pipeline.pack(None, None, "")
    for first in "abcdefghijklmnopqrstuvwxyz":
        tokenizer.encode(" ".join(first + "".join(rest) for rest in product("abcdefghijklmnopqrstuvwxyz", repeat=3)))
    assert len(tokenizer._known) + len(tokenizer._known._older) <= 300_000
