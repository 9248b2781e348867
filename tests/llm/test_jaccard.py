"""The Jaccard join against a comparison of all pairs, on made-up groups of near copies."""

import random

import pytest

from yieldlab.llm.jaccard import jaccard_groups


def all_pairs(texts, n, percent):
    sets = []
    for text in texts:
        words = text.lower().split()
        sets.append({tuple(words[i:i + n]) for i in range(max(len(words) > 0, len(words) - n + 1))})
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if sets[a] and group[a] != group[b] and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("n, percent, seed", [(4, 85, 1), (5, 80, 2)])
def test_borderline_copies_and_chains_match_all_pairs(spark, n, percent, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(4))
    texts = []
    for size in (8, 40, 120, 600):
        base = [word() for _ in range(size)]
        # Copies of a text that is itself missing: some are linked, some fall just short.
        for _ in range(60):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 50))):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
        # A chain in which only neighbours are linked.
        for _ in range(20):
            base = base[max(1, size // 20):] + [word() for _ in range(max(1, size // 20))]
            texts.append(" ".join(base))
    passage = " ".join(word() for _ in range(40))
    texts += [f"{passage} {' '.join(word() for _ in range(rng.randint(1, 40)))}" for _ in range(60)]
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_groups(docs, n, percent).collect()}
    assert got == all_pairs(texts, n, percent)


def test_repeated_and_missing_ids(spark):
    text = "one two three four five six seven"
    rows = [(5, text), (5, text), (5, "something else that nobody wrote before"), (None, text), (3, text), (None, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in jaccard_groups(docs, 4, 85).collect()), key=str)
    assert got == sorted([(5, 4, 3), (5, 4, 3), (5, 3, 5), (None, 4, 3), (3, 4, 3), (None, 0, None), (9, 0, 9)], key=str)
