import os
import random

import pytest

from shopsmith.llm.token_counts import MODEL_FILE, PieceCounter, count_tokens
from tests.llm.rows import documents, odd_documents

PIECES = [" ", " ", "  ", "\n", "\t", "a", "the", "é", "①", "▁", "<s>", ".", "\x00", "ion", "😀", "Σ", "\r"]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def test_spans_and_spliced_chunks_match_the_whole_encoding(model_path):
    whole, chunked = PieceCounter(model_path), PieceCounter(model_path, chunk=40, overlap=4)
    draw = random.Random(3)
    for _ in range(3000):
        text = "".join(draw.choices(PIECES, k=draw.randint(0, 80)))
        expected = len(whole.model.encode(text))
        assert whole.count(text) == expected, text
        assert chunked.count(text) == expected, text


def test_overlap_widens_without_a_stable_boundary(model_path):
    counter = PieceCounter(model_path, chunk=50, overlap=4)
    for text in ("x" * 3000, "ab" * 900 + " end", " " * 500):
        assert counter.count(text) == len(counter.model.encode(text))


def test_odd_rows(spark, model_path):
    counts = {r.doc_id: r.n_tokens for r in count_tokens(odd_documents(spark), model_path).collect()}
    encode = PieceCounter(model_path).model.encode
    assert counts[0] == counts[1] == 0
    assert counts[4] == len(encode("x" * 70_000))
    assert counts[7] == len(encode("日本語 текст é"))
    assert count_tokens(documents(spark, []), model_path).count() == 0
