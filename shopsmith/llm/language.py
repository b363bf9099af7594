"""Language identification by cross-parsing.

A text is parsed against reference text of each language: every phrase is
the longest match that occurs anywhere in the reference. Text of the same
language needs few, long phrases; another language needs many short ones.
The phrase count times the bits that name a place in the reference
estimates the cross entropy (Ziv and Merhav, 1993). A suffix automaton of
the reference finds the longest match in one step per character.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from shopsmith.llm.tables import WordMemo, map_texts, read_table, worker_memory

#: Documents per language and characters of them that the reference is made of.
REFERENCE_DOCS = 200
REFERENCE_CHARS = 60_000
#: Length of the pieces that reference text is put together from.
PIECE_CHARS = 100
UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the automaton that accepts every substring of ``text`` (state 0 starts)."""
    steps: list[dict[str, int]] = [{}]
    length, link, last = [0], [-1], 0
    for char in text:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and char not in steps[at]:
            steps[at][char] = new
            at = link[at]
        if at < 0:
            continue
        target = steps[at][char]
        if length[target] == length[at] + 1:
            link[new] = target
            continue
        copy = len(steps)
        steps.append(dict(steps[target]))
        length.append(length[at] + 1)
        link.append(link[target])
        link[target] = link[new] = copy
        while at >= 0 and steps[at].get(char) == target:
            steps[at][char] = copy
            at = link[at]
    return steps


def phrases(steps: list[dict[str, int]], text: str) -> int:
    """Phrases of the greedy parse; a character that never occurs is a phrase."""
    count, state = 0, 0
    for char in text:
        state_next = steps[state].get(char)
        if state_next is None:
            count += state > 0
            state_next = steps[0].get(char, 0)
            count += state_next == 0
        state = state_next
    return count + (state > 0)


class CrossParser(WordMemo):
    """Phrase counts of texts under all references, word by word.

    Phrases end at word ends, so each distinct word is parsed once. The
    counts of all languages are packed into one integer, 40 bits each, with
    the number of letters in front; sums of words stay in their fields.
    """

    def __init__(self, references: tuple[tuple[str, str], ...]):
        super().__init__(room=30_000_000)  # parsing a word again costs more than elsewhere
        self.languages = [language for language, _ in references]
        self.automata = [suffix_automaton(text) for _, text in references]
        self.bits = np.array([math.log2(len(text) + 2) for _, text in references])

    def compute(self, word: str) -> int:
        packed = 0
        for run in LETTERS.findall(word):
            if not any(map(str.isalpha, run)):  # fractions and circled numbers
                continue
            packed += len(run)
            for i, steps in enumerate(self.automata):
                packed += phrases(steps, f" {run} ") << 40 * (i + 1)
        return packed

    def predict(self, text: str) -> tuple[str, float]:
        packed = sum(map(self.__getitem__, text.lower().split()))
        if not packed or not self.languages:
            return UNKNOWN, 0.0
        counts = np.array([packed >> 40 * (i + 1) & (1 << 40) - 1 for i in range(len(self.languages))])
        cost = counts * self.bits
        best = int(cost.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(cost[best] - cost, -1000)).sum())


def reference_texts(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> tuple[tuple[str, str], ...]:
    """Reference text per language, up to about ``REFERENCE_CHARS`` characters
    from about ``REFERENCE_DOCS`` documents chosen by a hash of their id.

    Each document gives the same share, in pieces from hash-chosen places all
    over its text, so that headers or menus which many documents share don't
    fill the reference. Fewer documents give more pieces each.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    share: Column = F.lit(0.0)
    pieces: Column = F.lit(1)
    for language, count in known.groupBy(lang_col).count().collect():
        here = F.col(lang_col) == language
        share = F.when(here, REFERENCE_DOCS / count).otherwise(share)
        pieces = F.when(here, -(-2 * REFERENCE_CHARS // (PIECE_CHARS * min(count, REFERENCE_DOCS)))).otherwise(pieces)
    chosen = F.pmod(F.xxhash64(F.lit("reference"), F.col(id_col)), F.lit(1_000_000)) < share * 1_000_000
    room = F.length(text_col) - PIECE_CHARS
    places = F.transform(F.sequence(F.lit(1), pieces), lambda i: F.pmod(F.xxhash64(F.col(id_col), i), F.greatest(room, F.lit(0)) + 1).cast("int"))
    parts = F.transform(F.array_distinct(places), lambda at: F.substring(F.col(text_col), at + 1, F.lit(PIECE_CHARS)))
    texts: dict[str, list[str]] = {}
    for language, found, whole in known.where(chosen).select(lang_col, parts, room <= 0).orderBy(id_col).collect():
        words = [LETTERS.findall(part.lower()) for part in found]
        inside = words if whole else [w[1:-1] for w in words]  # pieces begin and end within words
        texts.setdefault(language, []).append(" ".join(w for some in inside for w in some))
    each = {language: REFERENCE_CHARS // max(1, len(found)) for language, found in texts.items()}
    return tuple((k, " ".join([" ", *(t[: each[k]] for t in v), " "])) for k, v in sorted(texts.items()))


def identify_languages(docs: DataFrame, references: tuple[tuple[str, str], ...], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) of every whole text.

    The language that needs the fewest bits wins, ties go to the first in
    alphabetical order. A text that is null or has no letter is ``und`` with
    score 0; so is every text when there are no references.
    """

    def score(texts: list[str]) -> list[pa.Array]:
        parser = worker_memory(CrossParser, references)
        found = [parser.predict(t) for t in texts]
        return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return map_texts(docs, id_col, text_col, fields, score)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth of them is held out of the references."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify_languages(docs, reference_texts(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
