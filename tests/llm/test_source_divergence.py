import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np

from shopsmith.llm import source_divergence as sd

UNIT = 1_000_000_000


def plain_terms(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return ["".join(run) for letter, run in groupby(low, lambda c: c > "\x7f" or "a" <= c <= "z") if letter]


def plain_divergence(rows, top=200):
    """The definition, over every term of every pair."""
    rows = [tuple(x or "" for x in row) for row in rows]
    groups, docs, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        groups[lang, source].update(plain_terms(text))
        docs[lang].update(set(plain_terms(text)))
        langs[lang].update(plain_terms(text))
    found = {}
    for (lang, source), counts in groups.items():
        kept = sorted(t for t, n in docs[lang].items() if n >= 3)

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + UNIT * (counts[t] + 1) // (total + len(kept)) for t in kept}

        p, q = shares(counts), shares(langs[lang])
        lists = {"pair": [], "term": [((p[t] - q[t]) ** 2 // q[t], t) for t in kept if counts[t] and p[t] > q[t]]}
        for (other_lang, other), other_counts in groups.items():
            if other_lang == lang and other != source:
                o = shares(other_counts)
                lists["pair"].append((sum((p[t] - o[t]) ** 2 // o[t] for t in kept), other))
        for part, items in lists.items():
            items.sort(key=lambda x: (-x[0], x[1].encode()))
            for rank, (value, item) in enumerate(items[: None if part == "pair" else top], 1):
                found[lang, source, part, item] = value, rank
    return found


def computed(spark, rows):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int")
    found = [((r.lang, r.source, r.part, r["item"]), (r.value, r["rank"])) for r in sd.source_divergence(docs).collect()]
    assert len(found) == len(dict(found))
    return dict(found)


def test_equals_the_definition(spark, monkeypatch):
    monkeypatch.setattr(sd, "BLOCK_TERMS", 40)  # several blocks and tiles
    monkeypatch.setattr(sd, "TILE_SOURCES", 3)
    monkeypatch.setattr(sd, "TOP_TERMS", 12)
    draw = random.Random(1)
    words = ["Über", "über", "İx", "don't", "a1b", "日本", "\x85x", "E"] + ["".join(draw.choices("abcde", k=4)) for _ in range(150)]
    rows = []
    for i in range(240):
        source = f"s{min(draw.randrange(12), draw.randrange(12))}"
        some = words[: 20 + 10 * (i % 13)]
        rows.append((draw.choice(["en", "en", "fr"]), source, " ".join(draw.choices(some, k=draw.randrange(40)))))
    rows += [(None, "s1", "one two"), (None, None, None), ("en", "empty", None), ("en", None, "12 34"), rows[0], rows[0]]
    assert computed(spark, rows) == plain_divergence(rows, top=12)


def test_no_rows_and_no_terms(spark):
    assert computed(spark, []) == {}
    rows = [("en", "b", "once"), ("en", "a", None), ("en", "c", "")]
    assert computed(spark, rows) == plain_divergence(rows)
    assert computed(spark, rows)["en", "a", "pair", "b"] == (0, 1)


def test_merge_prices_every_term_of_the_block():
    draw = np.random.default_rng(5)
    for size_a, size_b in [(0, 0), (0, 9), (50, 3), (20, 20), (60, 60)]:
        sides = []
        for size in (size_a, size_b):
            ids = np.sort(draw.choice(60, size, replace=False))
            sides.append((ids, draw.integers(1, UNIT, size), int(draw.integers(1, UNIT))))
        full = [np.full(60, s[2]) for s in sides]
        for row, (ids, shares, _) in zip(full, sides):
            row[ids] = shares
        there, back = (sum((int(p) - int(q)) ** 2 // int(q) for p, q in zip(x, y)) for x, y in (full, full[::-1]))
        assert sd.merged_prices(*sides, 60) == (there, back)
