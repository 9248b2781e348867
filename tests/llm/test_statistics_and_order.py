"""Quality rules, fill-in-the-middle cuts and dataset manifests against plain versions, on small made-up rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from yieldlab.llm.merkle import fold_proofs, leaf_digest, merkle_manifest
from yieldlab.llm.middle import UnitIndex, fill_in_middle, restore_text
from yieldlab.llm.outliers import CORE, chi_square_bound, outlier_distance, robust_scatter
from yieldlab.llm.quality import judge_quality
from yieldlab.llm.statistics import text_statistics

WORD = r"[^\x20\x09-\x0D]+"
TEXTS = [None, "", " \t\n", "one", "a b c d e f a b c d e f", "x # y\n\nx # y\r\nx # y\n \n", "Ärger & Übel <b>|*%$</b>\x0bé",
         "a b c d a b c d a b c d", "　 wide blank", "same line\nsame line\nsame  line\nsame line", "w " * 3000]


def made_up(rng, words=60):
    return " ".join("".join(rng.choice("abcdefghijé") for _ in range(rng.randint(1, 9))) for _ in range(words)).capitalize() + "."


def test_text_statistics_match_plain_counts(spark):
    rng = random.Random(3)
    texts = TEXTS + [made_up(rng, rng.randint(1, 40)) for _ in range(20)]
    rows = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r["doc_id"]: r for r in text_statistics(rows).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(WORD, text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        assert tuple(got[i]) == (
            i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(re.findall("[A-Z]", text)),
            len(re.findall(r"[!-/:-@\[-`{-~]", re.sub(r"[#*$%&|<>]", "", text))), len(lines) - len(set(lines)), len(repeated))


def test_scatter_ignores_outliers(spark):
    """With some rows far off, the estimate stays near the values the other rows were drawn from."""
    rng = np.random.default_rng(8)
    mixing = np.array([[1.0, 0.6], [0.0, 0.8]])
    good, bad = rng.normal(size=(1500, 2)) @ mixing.T + [3, -2], rng.normal(size=(130, 2)) + [14, 9]
    points = spark.createDataFrame([(None, row.tolist()) for row in np.concatenate([good, bad])], "lang string, x array<double>")
    scatter = robust_scatter(points, ["lang"], 2, 0.01)
    found = scatter.first()
    assert np.allclose(found["centre"], [3, -2], atol=0.15)
    assert np.allclose(np.linalg.inv(np.reshape(found["inverse"], (2, 2))), mixing @ mixing.T, atol=0.25)
    far = [r["distance"] > chi_square_bound(0.999, 2) for r in outlier_distance(points, scatter, ["lang"], 2).collect()]
    assert sum(far[1500:]) == 130 and sum(far[:1500]) < 0.02 * 1500


def test_scatter_has_as_small_a_determinant_as_many_random_starts(spark):
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.normal(size=(60, 2)), rng.normal(size=(20, 2)) * 0.3 + [4, 4]])
    keep, best = int(CORE * len(x)), np.inf
    for _ in range(200):
        inside = rng.choice(len(x), 3, replace=False)
        for _ in range(30):
            off = x - x[inside].mean(0)
            inside = np.argsort(np.einsum("ij,jk,ik->i", off, np.linalg.pinv(np.cov(x[inside].T, bias=True)), off))[:keep]
        best = min(best, np.linalg.det(np.cov(x[inside].T, bias=True)))
    rows = spark.createDataFrame([("a", row.tolist()) for row in x], "g string, x array<double>")
    inverse = np.reshape(robust_scatter(rows, ["g"], 2, 1e-6).first()["inverse"], (2, 2))
    core = chi_square_bound(CORE, 2)
    factor = CORE / (1 - np.exp(-core / 2) * (1 + core / 2))
    assert 1 / np.linalg.det(inverse) / factor ** 2 < 1.1 * best


def test_quality_keeps_prose_and_rejects_junk(spark):
    rng = random.Random(4)
    rows = [(i, made_up(rng), "en", "s1", 0.5) for i in range(80)]
    rows += [(100 + i, " ".join(w + "###" for w in made_up(rng).split()), "en", "s1", 0.5) for i in range(8)]
    rows += [(200, None, None, None, 0.5), (201, "", "en", "s1", None), (202, made_up(rng), None, "s1", 0.5),
             (203, "spam ham " * 30, "en", "s1", 0.5), (None, made_up(rng), "en", "s1", 0.5), (7, rows[7][1], "en", "s1", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, distance double")
    got = judge_quality(docs).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"] for r in got if not r["kept"]} == {*range(100, 108), 200, 201, 203}
    assert {r["doc_id"] for r in got if r["base_failed"]} == {200, 201, 203}
    assert judge_quality(docs.limit(0)).count() == 0


@pytest.mark.parametrize("unit, pattern", [("character", r"(?s)."), ("word", WORD)])
def test_unit_index_finds_every_start(unit, pattern):
    rng = random.Random(6)
    for text in ["", "é", "  one ", *(made_up(rng, n) + " \n" * 700 + made_up(rng, n) for n in (5, 900))]:
        index, starts = UnitIndex(text.encode(), unit), [m.start() for m in re.finditer(pattern, text)]
        assert (index.n_units, index.n_points) == (len(starts), len(text))
        for k in rng.sample(range(len(starts)), min(len(starts), 300)) + [len(starts)]:
            at = (starts + [len(text)])[k]
            assert index.find(k) == (len(text[:at].encode()), at)


def test_middle_examples_match_slices_and_restore(spark):
    rng = random.Random(7)
    texts = [*TEXTS, "has <P> inside", "a<", "<", *(made_up(rng, 400) for _ in range(60))]
    rows = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, output string")
    cut = fill_in_middle(rows).withColumn("restored", restore_text(F.col("output"), F.col("form")))
    got = {r["doc_id"] or 0: r for r in cut.collect()}
    assert {r["form"] for r in got.values()} == {"plain", "psm", "spm"}
    for i, text in enumerate(texts):
        text, key = text or "", hashlib.sha256(f"1:{i or ''}".encode()).hexdigest()
        h = [int(key[k:k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        want = (len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")
        if h[3] % 100 < 20:
            want = (len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
        if not text or "<P>" in text or h[2] % 100 >= 90:
            want = (len(text), "plain", None, None, text)
        assert tuple(got[i])[1:] == (*want, text)
    assert fill_in_middle(rows.limit(0)).count() == 0
    by_word = fill_in_middle(rows, unit="word").select(restore_text(F.col("output"), F.col("form")))
    assert sorted(r[0] for r in by_word.collect()) == sorted(t or "" for t in texts)


def plain_tree(leaves):
    """The root of hexadecimal ``leaves`` and for each its siblings from the leaf up, level by level."""
    digest = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()
    if len(leaves) == 1:
        return leaves[0], [[]]
    pairs = [leaves[i:i + 2] for i in range(0, len(leaves), 2)]
    root, above = plain_tree([digest(p) for p in pairs])
    return root, [pairs[i // 2][:i % 2] + pairs[i // 2][i % 2 + 1:] + above[i // 2] for i in range(len(leaves))]


@pytest.mark.parametrize("sizes", [{"en": 150, "de": 65, None: 2, "": 1, "fr": 64}, {"en": 1}, {"en": 3}])
def test_manifest_matches_a_plain_tree(spark, sizes):
    rng = random.Random(9)
    rows = [(rng.randint(0, 60) if rng.random() > 0.1 else None, lang, rng.choice([None, "", "ü", "text"]), "x")
            for lang, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, root string")
    fields = [F.col(c) for c in ("doc_id", "text")]
    leaves = docs.withColumn("leaf", leaf_digest(*fields)).withColumn("seen", leaf_digest(F.col("doc_id") + 1, F.col("text")))
    manifest = fold_proofs(merkle_manifest(leaves, "lang", "doc_id", ["lang", "seen"]), "leaf")
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for i, lang, text, _ in rows:
        groups.setdefault(lang, []).append(((i is not None, i), hashlib.sha256((field(i) + field(text)).encode()).hexdigest()))
    langs = sorted(groups, key=lambda g: (g is not None, g or ""))
    trees = {g: plain_tree([leaf for _, leaf in sorted(groups[g])]) for g in langs}
    root, above = plain_tree([trees[g][0] for g in langs])
    want = Counter()
    for g, top in zip(langs, above):
        for (key, leaf), siblings in zip(sorted(groups[g]), trees[g][1]):
            proof = hashlib.sha256("".join(siblings + top).encode()).hexdigest()
            want[key[1], g, leaf, trees[g][0], root, proof, root] += 1
    names = ("leaf", "subroot", "root", "proof_digest", "folded_root")
    assert Counter((r["doc_id"], r["lang"], *(r[c].hex() for c in names)) for r in manifest.collect()) == want
    forged = fold_proofs(manifest.drop("folded_root", "proof_digest"), "seen").where("folded_root = root").collect()
    assert all(r["doc_id"] is None for r in forged)


def test_manifest_of_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, leaf binary")
    assert merkle_manifest(empty, "lang", "doc_id").count() == 0
