"""Packing of tokenized documents into fixed-length training sequences.

The sequence length is a stock length and the pieces of documents are the
orders cut from it. Only the histogram of piece lengths decides how many
sequences of which pattern are cut, so the optimisation works on at most
``capacity / GRAIN`` numbers, whatever the number of documents.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shopsmith.llm.ranking import gapless_rank
from shopsmith.llm.tables import WordMemo, read_table, slices, worker_memory
from shopsmith.sources.checkpoints import materialize_table

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 2
#: Piece lengths are planned in steps of this many tokens, rounded up.
GRAIN = 16
PLAIN_WORD = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")  # no apostrophe


class WordEncoder(WordMemo):
    """Token ids of texts as little-endian 32-bit integers, word by word.

    The tokenizer drops white space and never merges across it, so the ids
    of a text are the ids of its white-space separated words in order. Each
    distinct word is encoded once and remembered.
    """

    def __init__(self, tokenizer_path: str):
        super().__init__(room=20_000_000)  # encoding a word again costs more than elsewhere
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        # The printable character that stands for each byte of a UTF-8 letter.
        letters = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
        shown = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(letters)[0][0]
        self.shown = dict(zip(letters.encode(), map(ord, shown)))

    def compute(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word)
        if plain and plain[2]:  # letters and punctuation are split before merging
            return self[plain[1]] + self[plain[2]]
        if plain:
            found = self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self.shown))
            return np.array([t.id for t in found], "<u4").tobytes()
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if "<|" not in text and "Σ" not in text:  # neither control strings nor context-dependent lower case
            text = text.lower()
        # str.split() also cuts at four control characters that the tokenizer keeps.
        odd = any(c in text for c in "\x1c\x1d\x1e\x1f")
        return b"".join(map(self.__getitem__, re.findall(r"[^ \n]+", text) if odd else text.split()))


def cut_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenize every whole text, append the end id and cut it into pieces of
    ``capacity`` tokens and one shorter rest.

    One row per piece: id, ``start``, ``length``, ``ids_crc32`` and
    ``doc_tokens``. A null or empty text is a single end id.
    """
    names = ["start", "length", "ids_crc32", "doc_tokens"]
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), *(StructField(n, LongType()) for n in names)])
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_memory(WordEncoder, tokenizer_path)
        for batch in chain.from_iterable(map(slices, batches)):
            rows: list[int] = []
            pieces: list[tuple[int, int, int, int]] = []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = encoder.encode(text or "") + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    part = ids[4 * start : 4 * (start + capacity)]
                    rows.append(i)
                    pieces.append((start, len(part) // 4, zlib.crc32(part), total))
            columns = np.array(pieces, np.int64).reshape(-1, len(names)).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns)], names=schema.names
            )

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, schema)


def best_pattern(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """Copies of each size that fit ``capacity`` with the highest total worth
    (unbounded knapsack, by dynamic programming over the filled length)."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for filled in range(1, capacity + 1):
        fits = np.searchsorted(sizes, filled, side="right")
        best[filled] = best[filled - 1]
        if fits:
            values = best[filled - sizes[:fits]] + worth[:fits]
            top = int(values.argmax())
            if values[top] > best[filled] + 1e-12:
                best[filled], last[filled] = values[top], top
    pattern, filled = np.zeros(len(sizes), np.int64), capacity
    while filled > 0:
        if last[filled] < 0:
            filled -= 1
        else:
            pattern[last[filled]] += 1
            filled -= sizes[last[filled]]
    return pattern


def cutting_plan(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows: copies of each size) and how often to cut each, so that
    every size is cut exactly ``demand`` times in few sequences.

    Column generation: the linear program over the known patterns gives each
    size a price, the knapsack finds a pattern worth more than one sequence,
    and it enters the basis, until none is left. The solution is rounded
    down; what remains (less than one sequence per pattern) is packed by
    first fit, longest pieces first.
    """
    if not len(sizes):
        return np.zeros((0, 0), np.int64), np.zeros(0, np.int64)
    basis = np.diag(capacity // sizes).astype(np.float64)  # columns are patterns
    inverse = np.diag(1.0 / np.diag(basis))
    use = inverse @ demand
    for step in range(40 * len(sizes)):
        prices = inverse.sum(axis=0)
        pattern = best_pattern(sizes, prices, capacity)
        if prices @ pattern <= 1 + 1e-6:
            break
        direction = inverse @ pattern
        rises = direction > 1e-9
        ratio = np.where(rises, use / np.where(rises, direction, 1), np.inf)
        out = int(ratio.argmin())
        use = use - ratio[out] * direction
        use[out] = ratio[out]
        basis[:, out] = pattern
        if step % 50 == 49:
            inverse = np.linalg.inv(basis)
            use = np.maximum(inverse @ demand, 0)
        else:
            row = inverse[out] / direction[out]
            inverse = inverse - np.outer(direction, row)
            inverse[out] = row
    patterns, copies = basis.T.round().astype(np.int64), np.floor(np.maximum(use, 0) + 1e-9).astype(np.int64)
    left = demand - copies @ patterns
    while (left < 0).any():  # rounding noise only
        copies[int(np.argmax((patterns[:, left < 0].sum(axis=1) > 0) & (copies > 0)))] -= 1
        left = demand - copies @ patterns
    extra: list[np.ndarray] = []
    room: list[int] = []
    for i in np.argsort(-sizes, kind="stable"):
        for _ in range(left[i]):
            slot = next((k for k, r in enumerate(room) if r >= sizes[i]), None)
            if slot is None:
                slot = len(room)
                room.append(capacity)
                extra.append(np.zeros(len(sizes), np.int64))
            room[slot] -= sizes[i]
            extra[slot][i] += 1
    if extra:
        patterns, copies = np.vstack([patterns, *extra]), np.concatenate([copies, np.ones(len(extra), np.int64)])
    return patterns[copies > 0], copies[copies > 0]


def _assign(patterns: np.ndarray, copies: np.ndarray):
    """Column function: (size index, rank of the piece within its size) to sequence number."""
    first = np.concatenate([[0], np.cumsum(copies)])[:-1]
    plans = []
    for taken in patterns.T:
        used = np.flatnonzero(taken)
        plans.append((np.cumsum(taken[used] * copies[used]), taken[used], first[used]))

    @F.pandas_udf("long")
    def sequence(size: pd.Series, rank: pd.Series) -> pd.Series:
        out, size, rank = np.zeros(len(size), np.int64), size.to_numpy(), rank.to_numpy()
        for i in np.unique(size):
            ends, taken, starts = plans[i]
            rows = np.flatnonzero(size == i)
            which = np.searchsorted(ends, rank[rows], side="right")
            inside = rank[rows] - np.where(which > 0, ends[which - 1], 0)
            out[rows] = starts[which] + inside // taken[which]
        return pd.Series(out)

    return sequence


def pack_pieces(pieces: DataFrame, id_col: str = "doc_id", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` is a materialised table with ``start`` and ``length`` (1 to
    ``capacity``). Each piece lies in one sequence, offsets have no gaps, and
    no sequence exceeds ``capacity``.
    """
    binned = pieces.withColumn("_bin", F.ceil(F.col("length") / GRAIN).cast("int"))
    histogram = binned.groupBy("_bin").count().orderBy("_bin").collect()  # at most capacity / GRAIN rows
    sizes = np.array([r[0] for r in histogram], np.int64)
    patterns, copies = cutting_plan(sizes, np.array([r[1] for r in histogram], np.int64), capacity // GRAIN)
    position = F.array_position(F.array(*[F.lit(int(s)) for s in sizes]).cast("array<int>"), F.col("_bin")) - 1
    ranked = gapless_rank(binned, "_bin", [id_col, "start", "ids_crc32"], "_rank")
    placed = ranked.withColumn("sequence_id", _assign(patterns, copies)(position.cast("int"), F.col("_rank")))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), id_col, "start", "_rank")
    offset = F.coalesce(F.sum("length").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return placed.withColumn("offset", offset.cast("long")).drop("_bin", "_rank")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize, cut and pack all documents; one row per piece.

    Null texts count as empty (one end id), repeated rows are packed each,
    and an empty table gives no rows. ``capacity`` must be a multiple of the
    planning grain.
    """
    if capacity % GRAIN:
        raise ValueError(f"capacity must be a multiple of {GRAIN}")
    return pack_pieces(materialize_table(cut_documents(docs, tokenizer_path, capacity, id_col, text_col)), id_col, capacity)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in training sequences of 4096 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer)
