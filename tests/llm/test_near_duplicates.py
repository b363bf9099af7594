import random

import numpy as np
import xxhash

from shopsmith.llm.near_duplicates import _bucket_links, drop_near_duplicates, fingerprint, fingerprint_links, near_duplicates
from shopsmith.operators.components import connected_components
from tests.llm.rows import documents, odd_documents


def slow_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def test_fingerprint_counts_each_bit():
    draw = random.Random(2)
    for _ in range(100):
        text = " ".join(draw.choices(["a", "B", "é", "of", "the"], k=draw.randint(0, 30)))
        assert fingerprint(text) == slow_fingerprint(text)


def test_links_within_three_bits_match_brute_force(spark):
    draw = random.Random(4)
    prints = [draw.getrandbits(64) for _ in range(60)]
    for _ in range(240):  # chains of flips at distances around the radius
        prints.append(draw.choice(prints) ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 5))))
    signed = np.array(sorted(set(prints)), np.uint64).view(np.int64).tolist()
    found = fingerprint_links(spark.createDataFrame([(x,) for x in signed], "fp long"))
    got = {r.node: r.component for r in connected_components(found, "a", "b").collect()}
    near = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if bin((a ^ b) & (1 << 64) - 1).count("1") <= 3]
    assert got == components(near)


def test_large_buckets_keep_their_components():
    draw = random.Random(6)
    members = np.array(sorted({sum(1 << b for b in draw.sample(range(20), 3)) for _ in range(300)}), np.int64)
    near = [(int(a), int(b)) for i, a in enumerate(members) for b in members[i + 1 :] if bin(int(a ^ b)).count("1") <= 3]
    links = [(int(a), int(b)) for a, b in _bucket_links(members)]
    assert len(links) < len(members)
    assert components(links) == components(near)


def test_odd_rows(spark):
    groups = {r.doc_id: r.component_id for r in near_duplicates(odd_documents(spark)).collect()}
    assert groups[0] == groups[1] == groups[2] == 0  # texts without words
    assert groups[5] == groups[6] == 5
    kept = drop_near_duplicates(odd_documents(spark))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))
    assert kept.columns == ["doc_id", "text", "score"]
    assert near_duplicates(documents(spark, [])).count() == 0


def test_rows_are_judged_by_their_own_text(spark):
    """Ids that are missing or repeat don't matter, nor does a column named like the row number."""
    rows = [(None, "one text", 7), (1, "one text", 7), (2, "another text", 7), (2, "one text", 7), (2, "third text", 7)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, row int"))
    assert kept.columns == ["doc_id", "text", "row"] and {r.row for r in kept.collect()} == {7}
    assert sorted(r.text for r in kept.collect()) == ["another text", "one text", "third text"]
