import random

from pyspark.sql import functions as F

from shopsmith.llm.language import CrossParser, identify_languages, phrases, reference_texts, suffix_automaton
from tests.llm.rows import documents, odd_documents

ENGLISH = "the cat sat on the mat and looked at the other cats in the house with great interest "
GERMAN = "die katze lag auf der matte und schaute mit grossem interesse auf die anderen katzen im haus "


def slow_phrases(reference, text):
    count = 0
    while text:
        n = next((n for n in range(len(text), 0, -1) if text[:n] in reference), 1)
        text, count = text[n:], count + 1
    return count


def test_automaton_finds_longest_matches():
    reference = "abcabxabcd the cat sat"
    steps = suffix_automaton(reference)
    for text in ("abcabcabd", "zz", "the mat", "", "xabcdzab", "catcatsat"):
        assert phrases(steps, text) == slow_phrases(reference, text), text


def test_languages_and_odd_rows(spark):
    refs = (("de", GERMAN), ("en", ENGLISH))
    docs = documents(spark, ["the cats looked at the house", "DIE KATZEN SCHAUTEN AUF DAS HAUS", "123 ...", None])
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, refs).collect()}
    assert [got[i][0] for i in range(4)] == ["en", "de", "und", "und"]
    assert all(0 <= s <= 1 for _, s in got.values())
    assert identify_languages(odd_documents(spark), refs).count() == 10
    assert identify_languages(docs, ()).where("lang_pred <> 'und'").count() == 0
    assert CrossParser((("de", GERMAN), ("en", GERMAN))).predict("katze")[0] == "de"  # a tie goes to the first


def test_references_skip_unlabelled_documents(spark):
    rows = [(1, "one two", "en"), (2, "drei", None), (3, None, "fr")]
    assert dict(reference_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string")))["en"].split() == ["one", "two"]


def test_a_shared_header_does_not_fill_the_reference(spark):
    """Made-up languages; every document begins with the same long foreign header."""
    draw = random.Random(8)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "erf", "ung", "icht"]}
    header = " ".join("".join(draw.choices(["zyx", "qev", "jop", "wix"], k=3)) for _ in range(900))
    rows = []
    for i in range(60):
        lang = "aa" if i % 2 else "bb"
        rows.append((i, header + " " + " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(900)), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    bodies = docs.withColumn("text", F.substring("text", len(header) + 2, 10**6))
    found = identify_languages(bodies, reference_texts(docs)).join(docs, "doc_id")
    assert found.where("lang_pred = lang").count() == 60
