import numpy as np

from shopsmith.llm.sharding import jump_hash, shard_documents
from tests.llm.rows import documents, odd_documents


def slow_jump(key, shards):
    """The published loop, one key at a time."""
    b, j = -1, 0
    while j < shards:
        b = j
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        j = int((b + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return b


def test_jump_hash_matches_the_loop_and_grows_by_appending():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 20_000)
    before, after = jump_hash(keys, 24), jump_hash(keys, 25)
    assert before[:500].tolist() == [slow_jump(int(k) % (1 << 64), 24) for k in keys[:500]]
    moved = before != after
    assert (after[moved] == 24).all()
    assert abs(moved.mean() - 1 / 25) < 0.01
    assert np.bincount(before, minlength=24).min() > 0.85 * len(keys) / 24


def test_odd_rows(spark):
    rows = shard_documents(odd_documents(spark), shards=3).collect()
    assert len(rows) == 10
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r.size for r in rows if r.doc_id in (0, 1)} == {8}
    assert shard_documents(documents(spark, [])).count() == 0
    nameless = spark.createDataFrame([(None, "a"), (None, "b")], "doc_id long, text string")
    assert sorted(r.slot for r in shard_documents(nameless).collect()) == [0, 1]
