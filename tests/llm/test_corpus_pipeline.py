import os

import corpus_pipeline
from tests.llm.rows import LONG_WORDS

PASSAGE = " ".join(f"item{i}" for i in range(40))


def run(spark, folder, docs, labels, items):
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": (items, "item_id string, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_each_decision_takes_effect(spark, tmp_path):
    """Made-up texts: a toxic word, copies, a benchmark passage, a password, and odd rows."""
    subjects = [" ".join(f"topic{i}x{k}" for k in range(12)) for i in range(120)]
    docs = [(i, s + (" you vexgrob" if i < 40 else ""), "en", "a", 1) for i, s in enumerate(subjects)]
    docs += [(200, LONG_WORDS, None, None, None), (201, LONG_WORDS, "en", "a", 0), (None, PASSAGE, "en", "a", 0)]
    docs += [(202, None, None, None, None), (203, "", None, None, None), (204, "the password: Zx81kQpw7 is old", "en", "a", 0)]
    pieces = run(spark, tmp_path, docs, [(i, 1, int(i < 40)) for i in range(120)], [("q1", PASSAGE)])
    kept = {p.doc_id for p in pieces}
    assert kept - {202, 203} == {*range(40, 120), 200, 204} and len(kept & {202, 203}) == 1
    assert all(p.start + p.length <= p.doc_tokens for p in pieces)
    assert sum(p.length for p in pieces) == sum({p.doc_id: p.doc_tokens for p in pieces}.values())


def test_empty_tables(spark, tmp_path):
    assert run(spark, tmp_path, [], [], []) == []
