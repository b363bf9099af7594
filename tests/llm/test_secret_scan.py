import random
import string

import pytest

from shopsmith.llm import secret_scan
from shopsmith.llm.secret_scan import all_spans, base_spans, features, find_secrets, fit_field, padded, redact, redact_secrets, train_field
from tests.llm.rows import documents, odd_documents

# All credentials here are made up for the test.
HEX_KEY = "0123456789abcdef0123456789abcdef"
ACCESS_KEY = "AKIA" + "Q7" * 8


def test_patterns():
    text = f'Password: "hunter22" token=abc é {ACCESS_KEY} {HEX_KEY} token: token: abcdefg'
    kinds = [(text[a:b], kind) for a, b, kind in base_spans(text)]
    assert kinds == [('Password: "hunter22', "assign"), (ACCESS_KEY, "access"), (HEX_KEY, "hex")]
    assert base_spans("AKIA123 ſecret=abcdefg " + "a1" * 11) == []


@pytest.fixture(scope="module")
def trained(spark):
    draw = random.Random(1)
    texts = []
    for i in range(400):
        key = "".join(draw.choices("0123456789abcdef", k=32))
        texts.append(f"deploy with key {key} today" if i % 2 else f"order 4{draw.randrange(10**15):015d} from 10.20.30.{100 + i % 99}")
    return train_field(documents(spark, texts))


def test_field_adds_spans_that_patterns_miss(trained):
    key = "".join(random.Random(9).choices("0123456789abcdef", k=22)) + "-9"  # too short for the patterns
    text = f"deploy with key {key} today"
    assert base_spans(text) == []
    assert [text[a:b] for a, b, _ in all_spans(text, trained)] == [key]
    assert all_spans("order 4123456789012345 from 10.20.30.140", trained) == []


@pytest.fixture(scope="module")
def passwords(spark):
    """Learned from short and letters-only passwords among ordinary settings."""
    draw = random.Random(3)
    texts = []
    for i in range(600):
        word = "".join(draw.choices(string.ascii_letters + string.digits * (i % 4 // 2), k=draw.randrange(8, 12)))
        name = draw.choice(("password", "passwd", "secret"))
        texts.append(f"please use {name}: {word} to log in" if i % 2 else f"please use colour: {draw.choice(('green', 'Blue', 'yellow'))} or size: {i} to print")
    return train_field(documents(spark, texts))


@pytest.mark.parametrize("secret", ["Sum7erX9q", "qXvTrPlKzW"])
def test_short_and_letters_only_secrets_are_tagged(passwords, secret):
    text = f"please use pwd: {secret} to log in"
    assert base_spans(text) == []
    assert redact(text, passwords) == "please use pwd: [SECRET] to log in"
    assert all_spans("please use colour: green or size: 12 to print", passwords) == []


def test_undecided_tokens_hold_all_secrets_of_the_whole_chain(passwords):
    draw = random.Random(4)
    for _ in range(30):
        words = draw.choices(["use", "pwd", "passwd", ":", "=", "qXvTrPlKz", "Sum7erX9q", "12", "Blue", "{", '"', "é"], k=40)
        tokens, kind = padded(words), (False, True, False)
        tags = passwords.viterbi([features(tokens, at, kind) for at in range(3, 43)])
        assert {at + 3 for at, tag in enumerate(tags) if tag} <= set(passwords.undecided(tokens, kind).tolist())


def test_tagged_rest_of_a_partly_matched_secret(passwords):
    spans = all_spans("please use password: Sum7erX9q!Kx3vTq8Lz to log in", passwords)
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_decoding_matches_all_paths():
    draw = random.Random(2)
    sequences = [([[draw.randrange(6), 6 + draw.randrange(6)] for _ in range(4)], [draw.choice((0, 1)), 0, 1, 2]) for _ in range(50)]
    field = fit_field(sequences, steps=40)
    for features, _ in sequences[:10]:
        def score(path):
            steps = [0, *path, 0]
            return sum(field.transition[a, b] for a, b in zip(steps, steps[1:])) + sum(field.emission[f, t].sum() for f, t in zip(features, path))
        paths = [(a, b, c, d) for a in range(3) for b in range(3) for c in range(3) for d in range(3)]
        assert score(tuple(field.viterbi(features))) == pytest.approx(max(map(score, paths)))


def test_odd_rows_and_redaction(spark, trained):
    rows = {r.doc_id: r for r in find_secrets(odd_documents(spark), trained).collect()}
    assert rows[0].spans == rows[1].spans == "" and rows[0].n_hex == 0
    assert train_field(documents(spark, ["nothing to learn from"])) is None
    assert redact(f"a token={HEX_KEY}, b", None) == "a [SECRET], b"
    clean = redact_secrets(documents(spark, [f"x {HEX_KEY}", None, "plain"])).orderBy("doc_id")
    assert [r.text for r in clean.collect()] == ["x [SECRET]", None, "plain"]
    assert clean.columns == ["doc_id", "text", "score"]


def test_field_learns_from_rare_secrets(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "TRAINING_DOCS", 20)
    texts = [f"deploy with key {HEX_KEY} today" if i == 1234 else f"order {i} was sent" for i in range(3000)]
    assert train_field(documents(spark, texts)) is not None


def test_long_secrets_are_learned_whole():
    """A made-up key of 81 tokens, then plain words."""
    secret = "=".join(["Zx9Qw7"] * 41)
    (_, tags), *_ = [p for p in secret_scan.training_pieces(f"password: {secret} and then some more words") if any(p[1])]
    assert tags.count(secret_scan.BEGIN) == 1 and tags.count(secret_scan.INSIDE) == 80
