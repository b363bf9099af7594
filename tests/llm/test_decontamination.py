import re

from shopsmith.llm.decontamination import contamination, drop_contaminated
from tests.llm.rows import documents, odd_documents

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LONG_ITEM = " ".join(f"q{i}" for i in range(30))


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))


def judge(text, items):
    """Brute force over all windows."""
    here, hit, found = words(text), set(), set()
    for item_id, item in items:
        tokens = words(item)
        n = min(13, len(tokens))
        for s in range(len(tokens) - n + 1 if n else 0):
            for at in range(len(here) - n + 1):
                if here[at : at + n] == tokens[s : s + n]:
                    hit.update(range(at, at + n))
                    found.add(str(item_id))
    return len(here), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(here)


def test_matches_brute_force_with_short_and_overlapping_items(spark):
    items = [(1, LONG_ITEM), (2, "Two words"), (3, "single"), (4, "É é É three"), (5, None), (6, "..."), (7, LONG_ITEM), (8, "a a a a")]
    texts = [
        LONG_ITEM,
        "intro " + " ".join(f"Q{i}" for i in range(5, 19)) + " outro",
        " ".join(f"q{i}" for i in range(12)),  # one word short of a window
        "single, and two WORDS; single",
        "é é É three É é É three",
        "a a a a a a",
        "clean " * 50,
        "two words " + "clean " * 50,
        None,
        "",
    ]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in contamination(documents(spark, texts), table).collect()}
    assert got == {i: judge(t, items) for i, t in enumerate(texts)}


def test_odd_rows(spark):
    items = spark.createDataFrame([(1, LONG_ITEM)], "item_id long, text string")
    rows = contamination(odd_documents(spark), items).collect()
    assert len(rows) == 10 and not any(r.contaminated for r in rows)
    nothing = items.where("item_id = 0")
    assert contamination(odd_documents(spark), nothing).where("n_hit > 0").count() == 0
    assert contamination(documents(spark, []), items).count() == 0


def test_drop_keeps_clean_documents_and_columns(spark):
    items = spark.createDataFrame([(1, LONG_ITEM)], "item_id long, text string")
    kept = drop_contaminated(documents(spark, [LONG_ITEM, "clean", None]), items)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]
    assert kept.columns == ["doc_id", "text", "score"]


def test_rows_are_judged_by_their_own_text(spark):
    items = spark.createDataFrame([(1, LONG_ITEM)], "item_id long, text string")
    docs = spark.createDataFrame([(5, LONG_ITEM), (5, "clean"), (None, LONG_ITEM), (None, "clean too")], "doc_id long, text string")
    assert sorted(r.text for r in drop_contaminated(docs, items).collect()) == ["clean", "clean too"]


def test_plan_runs_no_python(spark):
    items = spark.createDataFrame([(1, LONG_ITEM)], "item_id long, text string")
    plan = contamination(documents(spark, ["a b c"]), items)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
