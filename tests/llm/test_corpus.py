"""Corpus operators against brute force, exact round trips and held-out cases, on small made-up rows."""

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from yieldlab.llm.archives import arc_records, read_arc, read_warc, to_warc
from yieldlab.llm.bpe import BpeTokenizer, load_tokenizer
from yieldlab.llm.hosts import judge_urls
from yieldlab.llm.jaccard import jaccard_groups
from yieldlab.llm.packing import pack_documents, pack_lengths
from yieldlab.llm.personal import find_personal, invented_examples, mask_text, train_field
from yieldlab.llm.repeats import remove_repeats
from yieldlab.llm.search import search
from yieldlab.llm.toxicity import score_toxicity, train_toxicity
from yieldlab.llm.vectors import similar_vectors
from yieldlab.operators.components import connected_components

DOCS = "doc_id long, text string, kept string"


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, short and long texts, copies, near copies and a shared passage; ``kept`` clashes with inner names."""
    rng = random.Random(5)
    base, passage = prose(rng, 200), prose(rng, 50)
    texts = [None, "", " \t", "one", "one two", "One TWO", base, base, base + " more", base.upper(), prose(rng, 3000)]
    texts += [f"{prose(rng, 30)} {passage} {prose(rng, 30)}" for _ in range(6)]
    texts += [" ".join(w for w in base.split() if rng.random() > 0.02) for _ in range(12)]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)


def test_jaccard_groups_match_all_pairs(docs):
    sets = {}
    for r in docs.collect():
        words = (r["text"] or "").lower().split()
        sets[r["doc_id"]] = {tuple(words[i:i + 4]) for i in range(max(len(words) > 0, len(words) - 3))}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_groups(docs, 4, 85).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_repeats_match_a_count_of_all_windows(docs):
    words = {r["doc_id"]: (r["text"] or "").split() for r in docs.collect()}
    windows = [tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34)]
    want = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 34) if windows.count(tuple(w[k:k + 35])) > 1 for j in range(35)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert {r["doc_id"]: tuple(r)[1:] for r in remove_repeats(docs).collect()} == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert jaccard_groups(none).count() == remove_repeats(none).count() == 0
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_components_of_star_path_and_pair(spark):
    edges = [(0, i) for i in range(1, 60)] + [(100 + i, 101 + i) for i in range(40)] + [(200, 201), (201, 200), (7, 7)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: i // 100 * 100 for i in [*range(60), *range(100, 141), 200, 201]}


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoding_equals_the_library():
    rng, ours, theirs = random.Random(2), load_tokenizer(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    texts = ["".join(rng.choice("abehinorst'!. <|endoftext|>éΣß́\x1c\n中😀") for _ in range(rng.randint(0, 30)))
             for _ in range(3000)] + ["a<|endoftext|>b", "x" * 5000]
    for text, want in zip(texts, theirs.encode_batch(texts, add_special_tokens=False)):
        ids = ours.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == want.ids
        assert ours.decode(ids) == theirs.decode(want.ids, skip_special_tokens=False)


def test_encoding_tries_few_labels():
    class Counted(dict):
        asked = 0

        def __getitem__(self, pair):
            self.asked += 1
            return automaton.has_arc(pair >> 16, pair & 0xFFFF)

    ours = BpeTokenizer(tokenizer_file())
    automaton = ours.automaton
    automaton._arcs = Counted()
    # Made-up words, which the vocabulary spells with several tokens each.
    ids = ours.encode("thonheredation ingerstouand onlyblething wherationest thatershing andoublerea")
    assert automaton._arcs.asked < 2.5 * len(ids) / 4


def test_packing_places_every_token_once():
    rng = random.Random(3)
    lengths = [rng.choice([0, 1, 16, 48, rng.randint(0, 40)]) for _ in range(500)]
    filled, parts = {}, {}
    for p in pack_lengths(lengths, 16):
        assert filled.get(p.window, 0) == p.offset
        filled[p.window] = p.offset + p.length
        parts.setdefault(p.document, []).append((p.start, p.length))
    for document, length in enumerate(lengths):
        at = 0
        for start, size in sorted(parts.get(document, [])):
            assert start == at
            at += size
        assert at == length
    assert all(n == 16 or n & (n - 1) == 0 for n in filled.values())


def test_packed_documents_keep_their_ids(docs):
    rows = pack_documents(docs, tokenizer_file()).collect()
    whole = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        whole[r["doc_id"]] = whole.get(r["doc_id"], b"") + bytes(r["ids"])
    encode = load_tokenizer(tokenizer_file()).encode
    assert whole == {r["doc_id"]: encode(r["text"]) + b"\2\0\0\0" for r in docs.collect()}


def test_field_finds_held_out_personal_data():
    field = train_field()
    lines = list(invented_examples(300, seed=99))
    assert sum(set(find_personal(text, field)[1]) == gold for text, gold in lines) >= 290
    assert mask_text("to a.b@c.example now", field) == "to <email> now"
    assert mask_text(None, field) is None and find_personal("", field) == ([], [])


def test_toxicity_learns_words_it_has_seen(spark):
    rng = random.Random(8)
    texts = [prose(rng, 40) + (" zzyzx qqq " + prose(rng, 10) if i % 4 == 0 else "") for i in range(400)]
    table = spark.createDataFrame([*enumerate(texts), (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(3, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(table, train_toxicity(table, labels)).collect()}
    assert len(scores) == 402 and scores[1000] == scores[1001] < 0.7
    assert sum((scores[i] >= 0.7) == (i % 4 == 0) for i in range(200, 400)) >= 190


def test_toxicity_does_not_depend_on_partitions(spark):
    rng = random.Random(9)
    texts = [prose(rng, 12) + " zzyzx" * (i % 4 == 0) for i in range(40)]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(40)], "doc_id long, toxic int")
    whole, spread = (train_toxicity(t, labels) for t in (table.coalesce(1), table.repartition(40, "doc_id")))
    assert len(whole.slots) and whole.slots.tolist() == spread.slots.tolist()
    assert np.allclose(whole.weights, spread.weights) and np.isclose(whole.intercept, spread.intercept)
    apart = spark.createDataFrame([(0, "abc"), (1, "xyz")], "doc_id long, text string")
    assert len(train_toxicity(apart, labels.where("doc_id < 2")).slots) == 0


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((120, 32))
    x[60:110] = x[0] + 0.15 * rng.standard_normal((50, 32))
    x[110:115] = x[1]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(200, None), (201, [0.0] * 32), (202, [float("nan")] * 32), (203, [1.0, None]), (204, [])]
    got = {r["vec_id"]: r for r in similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95).sum(1) - 1
    assert [got[i]["n_links"] for i in range(120)] == near.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _ in odd)


def test_search_ranks_like_a_full_scan(docs, spark):
    query = docs.where("doc_id = 11").select("doc_id", "text").collect()[0]
    found = search(docs, spark.createDataFrame([(1, query["text"]), (2, None)], "query_id long, text string"), k=3).collect()
    assert [r["rank"] for r in found] == [1, 2, 3] and found[0]["doc_id"] == 11


def test_url_rules_and_distrust(spark):
    pages = [(1, "http://A.bad.net/es/x?q", None), (2, "https://a.bad.net/en/", ""), (3, None, None), (4, "x.com/", None),
             (5, "http://friend.org/", '<a href="http://a.bad.net/">'), (6, "http://x.com", None), (7, "http://x.com/p#f", None)]
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(
        spark.createDataFrame(pages, "page_id long, url string, html string"),
        [("allow", "com/"), ("block", "net/es/")]).collect()}
    assert got[1] == ("a.bad.net", "/es/x", "net/es/", "block") and got[2][2:] == (None, "block")
    assert got[3] == got[4] == ("", "", None, "allow") and got[5][3] == "block"
    assert got[6] == ("x.com", "", None, "allow") and got[7] == ("x.com", "/p", "com/", "allow")


def test_archives_become_warc(spark, tmp_path):
    http = b"HTTP/1.0 200 OK\r\nServer: t\r\n\r\n"
    bodies = [http + b"a" * 1500, http + b"short", http + b"a" * 1500, b"no header"]
    second = b"2 0 Org\n"
    arc = b"filedesc://t 0.0.0.0 19960101000000 text/plain %d\n%s\n" % (len(second), second)
    for i, body in enumerate(bodies):
        arc += b"http://h/%d 1.2.3.4 2001010%d text/html 200 - - 0 f %d\n%s\n" % (i, i + 1, len(body), body)
    assert [r[2] for r in arc_records(arc)] == bodies
    table = spark.createDataFrame([("a", bytearray(arc)), ("b", bytearray())], "path string, content binary")
    to_warc(read_arc(table), str(tmp_path / "w"))
    back = {r["uri"]: r for r in read_warc(
        spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(str(tmp_path / "w"))).collect()}
    assert [back[f"http://h/{i}"]["record_type"] for i in range(4)] == ["revisit", "response", "response", "response"]
    assert back["http://h/0"]["refers_to"] == back["http://h/2"]["record_id"]
    assert bytes(back["http://h/2"]["payload"]) == b"a" * 1500 and re.fullmatch("[0-9a-f]{40}", back["http://h/1"]["digest"])


def test_vector_rows_without_an_id_link_with_nothing(spark):
    vector, other = [1.0, 2.0, 3.0], [3.0, -1.0, 0.5]
    rows = [(4, vector), (2, [2.0, 4.0, 6.1]), (None, vector), (None, vector), (None, other), (9, other), (1, None)]
    got = sorted(map(tuple, similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()), key=str)
    assert got == sorted([(4, 1, 2, False), (2, 1, 2, True), *[(None, 0, None, None)] * 3, (9, 0, 9, True), (1, 0, 1, True)], key=str)
