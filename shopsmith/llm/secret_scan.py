"""Credentials in text, by fixed patterns and a conditional random field.

Three patterns find assignments of a password or key, access keys and long
hexadecimal strings. A linear-chain conditional random field learns from
them what secrets look like (shape of the token, neighbouring words, kind of
file) and tags every token of a text, words and punctuation included, as
begin, inside or outside of a secret.

Nearly all tokens are outside on every possible best path, which a bound on
their scores proves for a whole text at once. Only the runs between them are
decoded step by step; the tags are those of decoding the whole text.
"""

from __future__ import annotations


import functools
import hashlib
import re
import struct
from collections.abc import Iterator
from operator import add
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from shopsmith.llm.tables import WordMemo, broadcast_if_small, map_texts, read_table, sample_rows, text_column, worker_memory
from shopsmith.sources.checkpoints import materialize, materialize_table

#: Documents that the random field is fitted on.
TRAINING_DOCS = 6_000
KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX_LONG = re.compile("[0-9a-f]{24,}")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Credential characters, equals signs (they also assign) and anything else without spaces.
TOKEN = re.compile(r"[A-Za-z0-9+/_.-]+|=+|[^\sA-Za-z0-9+/_.=-]+")
DIGIT = re.compile("[0-9]")
#: Upper-case, lower-case and digit runs of a token; random strings have many.
PIECE = re.compile("[A-Z]+[a-z]*|[a-z]+|[0-9]+")
SLOTS = 1 << 15
OUTSIDE, BEGIN, INSIDE = range(3)
#: What a token adds to scores: four times three tags, and whether its case is mixed.
PARTS = struct.Struct("13f")
#: Length in tokens of the pieces of text that training looks at; decoding has no limit.
TRAINING_TOKENS = 16
#: Pieces grow by a secret that does not end within them; longer ones are not learned from.
LONGEST_PIECE = 128

Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """Matches of the three patterns, leftmost and without overlap for each,
    as (start, end, kind) in characters."""
    spans = []
    low = text.lower()
    if any(word in low for word in KEYWORDS):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(*m.span(), "hex") for m in HEX_LONG.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _slot(*parts: object) -> int:
    return crc32(repr(parts).encode()) % SLOTS


def file_kind(text: str) -> tuple[bool, bool, bool]:
    """Whether a text looks like settings, like a mapping and like code."""
    lines = text.count("\n") + 1
    return text.count("=") > lines, text.count(": ") > lines, "{" in text


def is_mixed(token: str) -> bool:
    return token != token.lower() and token != token.upper()


def shape(token: str, low: str) -> tuple[int, ...]:
    """Case, share of digits, symbols, length, variety and number of pieces of a token."""
    size = len(token)
    if token.isalpha():
        digits, plain, pieces = 0, True, 1 if token == low else len(PIECE.findall(token))
    else:
        digits, plain, pieces = len(DIGIT.findall(token)), token.isalnum(), len(PIECE.findall(token))
    some = 1 + 8 * digits // size if digits else 0
    return token != low, token != token.upper(), some, plain, min(8, size // 4), min(12, len(set(token))), min(9, pieces)


@functools.lru_cache(maxsize=1 << 14)
def shape_slots(shape: tuple[int, ...]) -> tuple[int, ...]:
    upper, lower, digits, plain, length, variety, pieces = shape
    return (
        _slot("bias"),
        _slot("length", upper, lower, digits > 0, plain, length),
        _slot("digits", upper, lower, digits),
        _slot("variety", upper, lower, variety),
        _slot("pieces", pieces, min(4, length)),
    )


def word_slots(low: str) -> list[int]:
    """Features that a word gives to itself, to the next token, to the two
    after that (the word and its ending) and to the token before it."""
    word = low[:16].encode("utf-8", "replace")
    ending = low[-2:].encode("utf-8", "replace")
    return [crc32(word, 1) % SLOTS, crc32(word, 2) % SLOTS, crc32(word, 3) % SLOTS, crc32(ending, 4) % SLOTS, crc32(word, 5) % SLOTS]


@functools.lru_cache(maxsize=16)
def file_slot(kind: tuple[bool, bool, bool], mixed: bool) -> int:
    return _slot("file", *kind, mixed)


def padded(tokens: list[str]) -> list[str]:
    return [""] * 3 + tokens + [""]


def features(tokens: list[str], at: int, kind: tuple[bool, bool, bool]) -> list[int]:
    """Features of token ``at`` of a padded list: its own, and those of the
    three tokens before it, the one after it and the kind of file."""
    third, second, previous, own, following = (word_slots(token.lower()) for token in tokens[at - 3 : at + 2])
    token = tokens[at]
    return [*shape_slots(shape(token, token.lower())), own[0], previous[1], *second[2:4], *third[2:4], following[4], file_slot(kind, is_mixed(token))]


def _field(emission: bytes, transition: bytes) -> Field:
    return Field(np.frombuffer(emission).reshape(-1, 3), np.frombuffer(transition).reshape(3, 3))


def _restored(emission: bytes, transition: bytes) -> Field:
    """The same field for all tasks of a Python worker, so that they share what it remembers."""
    return worker_memory(_field, emission, transition)


class Field(WordMemo):
    """Weights of a linear-chain random field: per feature and tag, and between tags.

    Remembers for each token what it adds to the scores of its own tags, of
    the next token, of the two after that and of the token before it.
    """

    def __init__(self, emission: np.ndarray, transition: np.ndarray):
        super().__init__(room=15_000_000)
        self.emission, self.transition = emission, transition
        self.rows: list[list[float]] = []
        self.shapes: dict[tuple[int, ...], tuple[float, ...]] = {}

    def __reduce__(self):
        return _restored, (self.emission.tobytes(), self.transition.tobytes())

    def compute(self, word: str) -> bytes:
        rows = self.rows = self.rows or self.emission.tolist()  # faster than arrays for a few slots
        low = word.lower()
        key = shape(word, low)
        if key not in self.shapes:
            self.shapes[key] = tuple(self.emission[list(shape_slots(key))].sum(axis=0).tolist())
        own, previous, near, ending, following = [rows[slot] for slot in word_slots(low)]
        return PARTS.pack(*map(add, self.shapes[key], own), *previous, *map(add, near, ending), *following, key[0] and key[1])

    def viterbi(self, features: list[list[int]]) -> list[int]:
        """Most probable tags of a run that stands between outside tokens."""
        score = self.transition[OUTSIDE] + self.emission[features[0]].sum(axis=0)
        back = []
        for at in features[1:]:
            paths = score[:, None] + self.transition
            back.append(paths.argmax(axis=0))
            score = paths.max(axis=0) + self.emission[at].sum(axis=0)
        tags = [int((score + self.transition[:, OUTSIDE]).argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]

    def undecided(self, tokens: list[str], kind: tuple[bool, bool, bool]) -> np.ndarray:
        """Places of the tokens (of a padded list) that may be part of a secret.

        Any path stays valid when one token becomes outside and an inside
        token after it becomes a beginning. Where that raises the score
        whatever the neighbours' tags are, the best path is outside.
        """
        parts = np.frombuffer(b"".join(map(self.__getitem__, tokens)), np.float32).reshape(len(tokens), 13)
        own, before, near, after = (parts[:, i : i + 3] for i in (0, 3, 6, 9))
        by_file = np.array([self.emission[file_slot(kind, mixed)] for mixed in (False, True)])
        score = own[3:-1] + before[2:-2] + near[1:-3] + near[:-4] + after[4:] + by_file[parts[3:-1, 12].astype(int)]
        move = self.transition
        follow = np.append(score[1:, INSIDE] - score[1:, BEGIN], -np.inf)  # the text ends outside
        open_ = np.zeros(len(score), bool)
        for tag in (BEGIN, INSIDE):
            enter = (move[:, tag] - move[:, OUTSIDE]).max()
            leave = (move[tag] - move[OUTSIDE])[[OUTSIDE, BEGIN]].max()
            go_on = move[tag, INSIDE] - move[OUTSIDE, BEGIN] + (move[INSIDE] - move[BEGIN]).max()
            open_ |= score[:, tag] - score[:, OUTSIDE] + enter + np.maximum(leave, go_on + follow) > -0.01
        return np.flatnonzero(open_) + 3

    def secrets(self, text: str) -> list[tuple[int, int]]:
        """Spans of a text that are tagged as secrets."""
        tokens, kind = padded(TOKEN.findall(text)), file_kind(text)
        if len(tokens) == 4:
            return []
        places = self.undecided(tokens, kind)
        if not len(places):
            return []
        found: list[tuple[int, int]] = []
        spans = [m.span() for m in TOKEN.finditer(text)]
        for run in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1):
            for at, tag in zip(run, self.viterbi([features(tokens, at, kind) for at in run])):
                start, end = spans[at - 3]
                if tag == INSIDE:
                    found[-1] = (found[-1][0], end)
                elif tag == BEGIN:
                    found.append((start, end))
        return found


def fit_field(sequences: list[tuple[list[list[int]], list[int]]], steps: int = 150, penalty: float = 3e-4) -> Field:
    """Maximise the conditional likelihood of tagged runs (forward-backward, Adam)."""
    n, longest, width = len(sequences), max(len(t) for _, t in sequences), len(sequences[0][0][0])
    features, tags = np.zeros((n, longest, width), np.int64), np.full((n, longest), OUTSIDE)
    real = np.zeros((n, longest), bool)
    for i, (rows, tag) in enumerate(sequences):
        features[i, : len(tag)], tags[i, : len(tag)], real[i, : len(tag)] = rows, tag, True
    never = np.zeros((3, 3))
    never[OUTSIDE, INSIDE] = -1e4  # a secret begins before it goes on
    theta = [np.zeros((SLOTS, 3)), np.zeros((3, 3))]
    moments = [[np.zeros_like(t), np.zeros_like(t)] for t in theta]
    one = np.eye(3)
    features = np.ascontiguousarray(features[real].T)
    for step in range(1, steps + 1):
        move = np.exp(theta[1] + never)
        emit = sum(theta[0].take(slots, axis=0) for slots in features)
        odds = np.zeros((n, longest, 3))
        odds[..., OUTSIDE] = 1  # padding is outside
        odds[real] = np.exp(emit - emit.max(axis=1, keepdims=True))
        ahead, behind = np.zeros((longest, n, 3)), np.zeros((longest, n, 3))  # each row up to a factor
        ahead[0] = move[OUTSIDE] * odds[:, 0]
        for t in range(1, longest):
            ahead[t] = (ahead[t - 1] / ahead[t - 1].sum(axis=1, keepdims=True)) @ move * odds[:, t]
        behind[-1] = move[:, OUTSIDE]
        for t in range(longest - 2, -1, -1):
            later = odds[:, t + 1] * behind[t + 1]
            behind[t] = (later / later.sum(axis=1, keepdims=True)) @ move.T
        chance = (ahead * behind).transpose(1, 0, 2)
        chance /= chance.sum(axis=2, keepdims=True)
        error = (chance - one[tags])[real] / n
        slopes = [penalty * theta[0], penalty * theta[1]]
        for k in range(3):
            slopes[0][:, k] += np.bincount(features.ravel(), np.tile(error[:, k], width), SLOTS)
        for t in range(1, longest):
            later = odds[:, t] * behind[t]
            both = real[:, t] / ((ahead[t - 1] @ move) * later).sum(axis=1)
            seen = (one[tags[:, t - 1]] * real[:, t, None]).T @ one[tags[:, t]]
            slopes[1] += (move * ((ahead[t - 1] * both[:, None]).T @ later) - seen) / n
        for t, slope, m in zip(theta, slopes, moments):
            m[0], m[1] = 0.9 * m[0] + 0.1 * slope, 0.999 * m[1] + 0.001 * slope**2
            t -= 0.1 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
    return Field(theta[0], theta[1] + never)


def training_pieces(text: str) -> list[tuple[list[list[int]], list[int]]]:
    """Features and tags of a piece of text with a secret (a pattern match)
    and of one without, each if there is one and preferably with digits."""
    # The name in an assignment is no secret, only what is assigned.
    secrets = sorted({(ASSIGN.match(text, a).start(2) if kind == "assign" else a, b) for a, b, kind in base_spans(text)})
    matches = list(TOKEN.finditer(text))
    tags: list[int] = []
    at, owner = 0, None
    for match in matches:
        while at < len(secrets) and secrets[at][1] <= match.start():
            at += 1
        now = secrets[at] if at < len(secrets) and secrets[at][0] < match.end() else None
        tags.append(OUTSIDE if now is None else INSIDE if now is owner else BEGIN)
        owner = now
    pieces: tuple[list, list] = ([], [])
    start = 0
    while start < len(tags):
        end = start + TRAINING_TOKENS
        while end < len(tags) and tags[end] == INSIDE:
            end += 1
        words = text[matches[start].start() : matches[min(end, len(tags)) - 1].end()]
        order = (not DIGIT.search(words), crc32(words.encode("utf-8", "replace")), start)
        if end - start <= LONGEST_PIECE:
            pieces[any(tags[start:end])].append((order, tags[start:end]))
        start = end
    tokens, kind = padded([m[0] for m in matches]), file_kind(text)
    return [
        ([features(tokens, first + 3 + i, kind) for i in range(len(tag))], tag)
        for some in pieces
        for (_, _, first), tag in sorted(some)[:1]
    ]


def train_field(docs: DataFrame, text_col: str = "text") -> Field | None:
    """Fit the random field on up to about ``TRAINING_DOCS`` different texts,
    tagged by the patterns: half of them from all that hold a match, however
    rare those are. None if no document holds a secret to learn from.

    Matches are counted in one pass over all texts. Only the chosen ones are
    read again, in stages of their own, so that no executor runs two Python
    workers for one task.
    """
    pair = StructType([StructField("features", ArrayType(ArrayType(LongType()))), StructField("tags", ArrayType(LongType()))])

    def matches(texts: list[str]) -> list[pa.Array]:
        return [pa.array((len(base_spans(t)) for t in texts), pa.int64())]

    def pieces(texts: list[str]) -> list[pa.Array]:
        kind = pa.list_(pa.struct([("features", pa.list_(pa.list_(pa.int64()))), ("tags", pa.list_(pa.int64()))]))
        return [pa.array([[{"features": f, "tags": t} for f, t in training_pieces(text)] for text in texts], kind)]

    texts = docs.select(F.xxhash64(F.col(text_col).cast("string")).alias("key"), F.col(text_col).cast("string").alias("text"))
    counts = map_texts(texts, "key", "text", [StructField("n", LongType())], matches)
    counts = materialize_table(counts.groupBy("key").agg(F.max("n").alias("n")))
    chosen = [sample_rows(counts.where(some), "key", TRAINING_DOCS // 2).select("key") for some in ("n > 0", "n = 0")]
    sample = texts.join(broadcast_if_small(materialize(chosen[0].union(chosen[1]))), "key").dropDuplicates(["key"])
    found = map_texts(materialize_table(sample), "key", "text", [StructField("pieces", ArrayType(pair))], pieces)
    order = [F.array_max("r.tags") == OUTSIDE, F.xxhash64("r.tags", "r.features")]  # secrets first
    rows = found.select(F.explode("pieces").alias("r")).orderBy(*order).limit(2 * TRAINING_DOCS).select("r.*").toArrow()
    sequences = list(zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()))
    if not any(max(tags) for _, tags in sequences):
        return None
    return fit_field(sequences)


def uncovered(start: int, end: int, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """The parts of a stretch of text that lie in none of the sorted spans."""
    for first, last, _ in spans:
        if first < end and start < last:
            if start < first:
                yield start, first
            start = last
    if start < end:
        yield start, end


def all_spans(text: str, field: Field | None) -> list[Span]:
    """Pattern matches, and what the random field tags outside them."""
    spans = base_spans(text)
    if field is None:
        return spans
    parts = [part for secret in field.secrets(text) for part in uncovered(*secret, spans)]
    new = [(start, end, "tagged") for start, end in parts if any(map(str.isalnum, text[start:end]))]
    return sorted(spans + new, key=lambda s: (s[0], KINDS.index(s[2])))


def named(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def redact(text: str, field: Field | None) -> str:
    """The text with every secret replaced by ``[SECRET]``."""
    out, at = [], 0
    for start, end, _ in all_spans(text, field):
        if end > at:
            if start >= at:
                out += [text[at:start], "[SECRET]"]
            at = end
    return "".join([*out, text[at:]])


def find_secrets(docs: DataFrame, field: Field | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every whole text: ``spans`` (kind:start:end in characters,
    comma-joined), the number of pattern matches per kind and ``base_sha256``,
    a digest of the pattern matches alone. Null texts are empty and have none."""

    def score(texts: list[str]) -> list[pa.Array]:
        found = [all_spans(t, field) for t in texts]
        base = [[s for s in spans if s[2] != "tagged"] for spans in found]
        counts = [pa.array([sum(s[2] == kind for s in spans) for spans in base], pa.int64()) for kind in KINDS[:3]]
        digests = pa.array([hashlib.sha256(named(spans).encode()).hexdigest() for spans in base])
        return [*counts, digests, pa.array(map(named, found), pa.string())]

    fields = [StructField(f"n_{kind}", LongType()) for kind in KINDS[:3]]
    fields += [StructField("base_sha256", StringType()), StructField("spans", StringType())]
    return map_texts(docs, id_col, text_col, fields, score)


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All documents, with ``[SECRET]`` in place of every secret (null texts stay null)."""
    field = train_field(docs, text_col)
    clean = text_column(lambda texts: [redact(t, field) for t in texts], pa.string())
    return docs.withColumn(text_col, F.when(F.col(text_col).isNotNull(), clean(F.col(text_col))))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents."""
    docs = read_table(spark, tables_dir, "documents")
    return find_secrets(docs, train_field(docs))
