import random

import numpy as np

from shopsmith.llm import shingle_duplicates as sd
from tests.llm.rows import documents, odd_documents


def plain_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def plain_components(texts):
    """Union-find over all pairs of full shingle sets."""
    sets = [plain_set(t) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def computed(docs):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in sd.shingle_duplicates(docs).collect()}


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        at = draw.randrange(len(words) + 1)
        words[at : at + draw.randrange(2)] = [str(draw.randrange(10**6))] * draw.randrange(2)
    return words


def test_components_match_brute_force(spark):
    """Short and long texts with edits around the limit, and edits of edits."""
    draw = random.Random(3)
    texts = []
    for length in [1, 2, 3, 9, 12, 20, 40, 90, 200, 400] * 2:
        family = [[str(draw.randrange(10**6)) for _ in range(length)]]
        for _ in range(14):
            family.append(edited(draw, draw.choice(family), draw.randrange(1 + length // 20 + 1)))
        texts += [" ".join(f) for f in family]
    draw.shuffle(texts)
    expected = plain_components(texts)
    assert len({c for _, c in expected.values()}) < 200
    assert computed(documents(spark, texts)) == expected


def test_large_group_of_near_copies(spark):
    """Each copy changes two places of 120 words, so most pairs are linked only over others."""
    draw = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join(edited(draw, base, 4)) for _ in range(300)]
    assert computed(documents(spark, texts)) == plain_components(texts)


def test_estimate_corrects_for_chance():
    draw = np.random.default_rng(2)
    for size, common in [(40, 20), (1000, 800), (300, 0)]:
        found = []
        for _ in range(150):
            pool = draw.integers(0, 2**64, 2 * size - common, np.uint64)
            a, b = sd.registers(pool[:size])[None], sd.registers(pool[size - common :])[None]
            found.append(sd.estimated_jaccard(a, b, np.array([size]), np.array([size]))[0])
        assert abs(np.mean(found) - common / (2 * size - common)) < 0.01
    some = sd.chance_matches(np.array([1000.0]), np.array([1000.0]))[0]
    assert 0 < some < 2**-10


def test_odd_rows(spark):
    found = computed(odd_documents(spark))
    assert [found[i] for i in range(3)] == [(0, 0), (0, 1), (0, 2)]
    assert found[5] == found[6] == (1, 5)
    assert found[4] == (1, 4) and found[8] == (1, 8)
    assert sd.shingle_duplicates(odd_documents(spark)).count() == 10
    assert computed(documents(spark, [])) == {}


def test_repeated_and_missing_ids(spark):
    near = " ".join(map(str, range(60)))
    rows = [(None, "one two three"), (7, "one two three"), (9, near), (9, "other words here"), (8, near + " x"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id or -1), r.n_shingles, r.component_id or -1) for r in sd.shingle_duplicates(docs).collect())
    assert found == [(-1, 0, -1), (-1, 1, 7), (7, 1, 7), (8, 59, 8), (9, 1, 9), (9, 58, 8)]
