"""Exact token counts of whole texts, huge documents included.

A piece vocabulary proves where a text can be cut: merges only build pieces
of the vocabulary, so if no piece holds two characters side by side, no
merge ever crosses the gap between them. Such a gap is a *stable boundary*:
the tokens left and right of it don't depend on each other. Spaces after
other characters and line breaks are stable in vocabularies trained on
words.
"""

from __future__ import annotations

import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from shopsmith.llm.tables import map_texts, read_table, worker_memory

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
#: Documents beyond this many characters are encoded in overlapping chunks.
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256
#: Characters of the spans that a worker remembers; only speed depends on it.
MEMO_CHARS = 2_000_000
MARK = "▁"
SPANS = re.compile(r"\n[^ \n]*| +[^ \n]*|[^ \n]+")


class PieceCounter:
    """Counts the tokens of texts under one sentencepiece model."""

    def __init__(self, model_path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.chunk, self.overlap = chunk, overlap
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        special = {p for i, p in enumerate(pieces) if self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i)}
        self.joined = {p[i : i + 2] for p in pieces if p not in special for i in range(len(p) - 1)}
        # Spaces must survive as marks, and nothing may join a mark or a line break to what stands before it.
        probe = "ﬁ  é\n a"
        plain = self.model.decode(self.model.encode(probe)) == probe
        self.by_span = plain and not any(b in (MARK, "\n") and a != MARK or a == "\n" for a, b in self.joined)
        self.memo: dict[str, int] = {}
        self.older: dict[str, int] = {}
        self.held = 0

    def stable(self, text: str, at: int) -> bool:
        """Whether no merge can cross the gap before character ``at``."""
        return text[at - 1 : at + 1].replace(" ", MARK) not in self.joined

    def count(self, text: str) -> int:
        if not text:
            return 0
        if not self.by_span:
            return len(self.model.encode(text))
        return self.count_long(text) if len(text) > self.chunk else self.count_spans(text)

    def count_spans(self, text: str) -> int:
        """Sum the tokens between stable boundaries, remembering each span."""
        memo, text = self.memo, text.replace(MARK, " ")
        if "  " in text:
            first, *rest = SPANS.findall(text)
            spans = [first, *(s[1:] if s[0] == " " else s for s in rest)]
            total = int(first[0] == "\n")
        else:
            spans = text.replace("\n", " \n").split(" ")
            total = 0
            if text[0] == " ":  # the mark put before a text joins its first space
                spans[0:2] = [" " + spans[1]] if spans[1][:1] != "\n" else [" ", spans[1]]
        new = set(spans).difference(memo)
        if new:
            if self.held > MEMO_CHARS:  # frequent spans come back from the older generation
                self.older, self.memo, self.held = memo, {}, 0
                memo, new = self.memo, set(spans)
            known = {s: self.older[s] for s in new if s in self.older}
            memo.update(known)
            self.held += sum(map(len, new))
            new = list(new.difference(known))
            # An empty span is a lone mark; the mark before a line break belongs to no span.
            memo.update((s, max(1, len(ids)) - (s[:1] == "\n")) for s, ids in zip(new, self.model.encode(new, num_threads=1)))
        return total + sum(map(memo.__getitem__, spans))

    def starts(self, text: str, left: int, right: int) -> list[int]:
        """Where the tokens of ``text[left:right]`` begin, in the whole text."""
        return [left + a for a, _ in self.model.encode(text[left:right], return_type="offset_mapping")["offsets"]]

    def count_long(self, text: str) -> int:
        """Encode overlapping chunks and splice them at a common stable boundary.

        ``done`` is the boundary up to which tokens are counted. The next
        chunk starts ``overlap`` characters before the end of this one; where
        both put a token start on a stable boundary inside the overlap, their
        tokens agree with those of the whole text. Without such a boundary
        the overlap doubles, and beyond a whole chunk the chunk grows.
        """
        total, done, left, size, overlap = 0, 0, 0, self.chunk, self.overlap
        here = self.starts(text, left, min(len(text), left + size))
        while left + size < len(text):
            following = left + size - overlap
            if following <= done + 1:
                size, overlap = size * 2, self.overlap
                here = self.starts(text, left, min(len(text), left + size))
                continue
            there = self.starts(text, following, min(len(text), following + self.chunk))
            common = {p for p in there if p > following + 1}.intersection(here)
            cut = max((p for p in common if p < left + size and self.stable(text, p)), default=None)
            if cut is None:
                overlap *= 2
                continue
            total += sum(done <= p < cut for p in here)
            done, left, size, overlap, here = cut, following, self.chunk, self.overlap, there
        return total + sum(p >= done for p in here)


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_tokens`` of every whole text, as the sentencepiece model gives them.

    Nothing is cut off, and strings that look like special tokens are plain
    text. A null or empty text has 0 tokens; repeated rows are counted each.
    The model file must lie at ``model_path`` on every executor.
    """

    def score(texts: list[str]) -> list[pa.Array]:
        return [pa.array(map(worker_memory(PieceCounter, model_path).count, texts), pa.int64())]

    return map_texts(docs, id_col, text_col, [StructField("n_tokens", LongType())], score)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of all documents, and which exceed a context of 4096 tokens."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)

    def score(texts: list[str]) -> list[pa.Array]:
        return [
            pa.array((len(t.encode()) for t in texts), pa.int64()),
            pa.array(map(worker_memory(PieceCounter, model).count, texts), pa.int64()),
        ]

    fields = [StructField("n_bytes", LongType()), StructField("n_tokens", LongType())]
    counts = map_texts(read_table(spark, tables_dir, "documents"), "doc_id", "text", fields, score)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
