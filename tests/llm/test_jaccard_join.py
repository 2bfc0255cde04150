"""Groups of similar documents against a comparison of all pairs of shingle sets."""

import random
import re

import pytest

from txwatch.llm.jaccard_join import similar_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingles(text, width):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(texts, width, percent):
    sets = {i: shingles(t, width) for i, t in texts.items()}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (1, 75), (2, 50)])
def test_matches_all_pairs(spark, width, percent):
    rng = random.Random(11)
    # Made-up texts: chains of edited copies, frequent phrases, exact copies and odd rows.
    vocabulary = [f"w{i}" for i in range(60)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "one two", "a b c d e", "a b c d e f", "É b c d e", "x " * 3000]
    for _ in range(15):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([8, 40, 150]))]
        for _ in range(rng.choice([1, 4, 12])):
            texts.append(" ".join(words))
            words = edited(rng, words, rng.choice([0, 1, 2, 5]))
    phrase = "this phrase is in very many texts"
    texts += [f"{phrase} {rng.choice(vocabulary)} {rng.choice(vocabulary)}" for _ in range(60)]
    ids = rng.sample(range(-50, 10_000), len(texts))
    texts = dict(zip(ids, texts, strict=True))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id long, text string, n int, gram string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs.repartition(3), width, percent).collect()}
    want = expected(texts, width, percent)
    assert {i: (got.get(i), want[i]) for i in want if got.get(i) != want[i]} == {}
    assert len(got) == len(want)


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(r) for r in similar_groups(docs).collect())
    assert got == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3), (3, 0, 3)]
    assert similar_groups(docs.limit(0)).count() == 0
