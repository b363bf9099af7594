import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopsmith.llm.packing import TOKENIZER_FILE, WordEncoder, cutting_plan, pack_documents
from tests.llm.rows import documents, odd_documents

PIECES = [" ", "\n", "a", "the", "Thé", "é", "①", "<|endoftext|>", "<|ENDOFTEXT|>", ".", "'s", "\x1c", "😀", "Σ", "7", "̂"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def test_word_by_word_ids_match_the_tokenizer(tokenizer_path):
    encoder, tokenizer, draw = WordEncoder(tokenizer_path), Tokenizer.from_file(tokenizer_path), random.Random(5)
    for _ in range(3000):
        text = "".join(draw.choices(PIECES, k=draw.randint(0, 40)))
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected, text


def first_fit(sizes, demand, capacity):
    room = []
    for size in sorted(np.repeat(sizes, demand), reverse=True):
        slot = next((i for i, r in enumerate(room) if r >= size), None)
        if slot is None:
            room.append(capacity - size)
        else:
            room[slot] -= size
    return len(room)


def test_cutting_plan_meets_demand_in_few_sequences():
    demand, sizes = np.random.default_rng(1).integers(0, 40, 64), np.arange(1, 65)
    sizes, demand = sizes[demand > 0], demand[demand > 0]
    patterns, copies = cutting_plan(sizes, demand, 64)
    assert (copies @ patterns == demand).all()
    assert (patterns @ sizes <= 64).all()
    assert copies.sum() <= 1.01 * first_fit(sizes, demand, 64) + 1


def test_packed_pieces_round_trip(spark, tokenizer_path):
    docs = odd_documents(spark)
    rows = pack_documents(docs, tokenizer_path, capacity=512).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted(by_doc[doc_id], key=lambda r: r.start)
        copies = 2 if doc_id == 5 else 1
        assert sum(p.length for p in pieces) == copies * len(ids)
        for p in pieces:
            assert p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert pack_documents(documents(spark, []), tokenizer_path).count() == 0
