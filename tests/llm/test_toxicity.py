import random

import numpy as np

from shopsmith.llm.toxicity import choose_voters, drop_toxic, label_model, score_toxicity, train
from tests.llm.rows import documents, odd_documents

INSULTS = ["blorgen", "blorgest", "snarf", "gribbly"]  # made-up insults


def texts(n, seed):
    """Texts of neutral words; every fourth one also holds insults."""
    draw = random.Random(seed)
    out = []
    for i in range(n):
        words = draw.choices([f"{a}{b}" for a in ("ka", "lo", "mi", "nu") for b in ("ra", "ten", "vis", "dol")], k=40)
        if i % 4 == 0:
            words[5:7] = draw.sample(INSULTS, 2)
        out.append(" ".join(words))
    return out, [int(i % 4 == 0) for i in range(n)]


def labelled(spark):
    found, toxic = texts(400, 1)
    return spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(zip(found, toxic))], "doc_id long, text string, toxic int")


def test_held_out_texts(spark):
    classifier = train(labelled(spark))
    found, toxic = texts(200, 2)
    scores = {r.doc_id: r.score for r in score_toxicity(documents(spark, found), classifier).collect()}
    assert [int(scores[i] >= 0.3) for i in range(200)] == toxic
    assert drop_toxic(documents(spark, found), classifier).count() == 150
    odd = score_toxicity(odd_documents(spark), classifier).collect()
    assert len(odd) == 10 and all(0 <= r.score < 0.3 for r in odd)


def test_copies_of_one_toxic_text_do_not_hide_others(spark):
    found, toxic = texts(1200, 3)
    copied = " ".join(f"{a}{b}{c}q" for a in ("za", "ze", "zi", "zo", "zu") for b in ("fam", "gop", "hyr", "jel") for c in ("wax", "vud", "bik", "cem", "dof"))
    rows = [(i, t, y) for i, (t, y) in enumerate(zip([*found, *[copied] * 600], [*toxic, *[1] * 600]))]
    classifier = train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    fresh, truth = texts(200, 4)
    scores = {r.doc_id: r.score for r in score_toxicity(documents(spark, fresh), classifier).collect()}
    assert [int(scores[i] >= 0.3) for i in range(200)] == truth


def test_every_toxic_text_with_an_entry_has_a_voter():
    toxic = [[i, i + 1] for i in range(0, 1000, 2)] + [[]]
    voters = set(choose_voters(toxic, 1000))
    assert all(voters & set(matches) for matches in toxic if matches)


def test_training_without_both_labels(spark):
    rows = labelled(spark)
    for some in (rows.where("toxic = 0"), rows.where("doc_id < 0")):
        assert train(some).weights == ()


def test_label_model_discounts_voters_that_repeat_each_other():
    draw = np.random.default_rng(0)
    truth = draw.random(4000) < 0.2
    good = [truth & (draw.random(4000) < 0.6) for _ in range(5)]
    copied = (truth & (draw.random(4000) < 0.3)) | (draw.random(4000) < 0.02)
    given = np.where(draw.random(4000) < 0.02, ~truth, truth).astype(int)
    once, thrice = (label_model(np.column_stack([*good, *[copied] * n]).astype(int), given) for n in (1, 3))
    assert np.abs(once - thrice).max() < 0.05
    assert ((thrice > 0.5) == truth).mean() > 0.97
