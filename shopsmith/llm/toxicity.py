"""Toxicity scores by weak supervision.

Words and word beginnings that stand out in toxic training documents become
voters: each votes "toxic" for the documents that hold it and abstains
elsewhere. A generative label model estimates from the votes alone how
accurate every voter is and which voters repeat each other, and turns votes
into posterior labels. A linear classifier is trained on the posteriors and
scores whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField

from shopsmith.llm.tables import WordMemo, map_texts, read_table, sample_rows, slices, text_column, worker_memory

#: Labelled documents that the voters and the classifier are fitted on.
TRAINING_DOCS = 12_000
#: Voters of the label model, or more where toxic texts would else have none;
#: the classifier uses all found entries.
VOTERS = 400
#: Entries must beat chance by this many nats to count as a sign of toxicity.
EVIDENCE = 11.0
#: How often the label model takes a given label to be right.
GIVEN_ACCURACY = 0.95
PREFIX_LETTERS = range(4, 10)
TOXIC_FROM = 0.3
LETTERS = re.compile(r"[^\W\d_]+")


def entries(word: str) -> Iterator[str]:
    """A word and its beginnings (marked by a star), by which inflected forms share evidence."""
    yield word
    for n in PREFIX_LETTERS:
        if len(word) >= n:
            yield word[:n] + "*"


class Classifier(NamedTuple):
    """Weights of the lexicon entries and a bias."""

    weights: tuple[tuple[str, float], ...]
    bias: float


class Matcher(WordMemo):
    """Lexicon entries that a white-space separated word matches, as a tuple of numbers."""

    def __init__(self, lexicon: tuple[str, ...]):
        super().__init__()
        self.numbers = {entry: i for i, entry in enumerate(lexicon)}

    def compute(self, word: str) -> tuple[int, ...]:
        runs = LETTERS.findall(word)
        return tuple(sorted({self.numbers[e] for run in runs for e in entries(run) if e in self.numbers}))

    def match(self, text: str) -> list[int]:
        return sorted(set().union(*set(map(self.__getitem__, text.lower().split()))))


def find_lexicon(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> tuple[str, ...]:
    """Entries much more frequent in toxic than in clean documents, most evidence first."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(slices, batches)):
            found, label = [], []
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                here = {e for run in set(LETTERS.findall((text or "").lower())) for e in entries(run)}
                found += here
                label += [toxic] * len(here)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(label, pa.int64())], names=["entry", "toxic"])

    rate = labelled.agg(F.avg(label_col)).first()[0]
    if not rate or rate >= 1:
        return ()
    rows = labelled.select(text_col, F.col(label_col).cast("long")).mapInArrow(spread, "entry string, toxic long")
    counts = rows.groupBy("entry").agg(F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n")).where("t >= 3 and t >= 0.6 * n")
    share = F.col("t") / F.col("n")
    clean = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - rate))).otherwise(0.0)
    evidence = F.col("n") * (share * F.log(share / rate) + clean)
    found = counts.withColumn("evidence", evidence).where(F.col("evidence") >= EVIDENCE)
    return tuple(r[0] for r in found.orderBy(F.desc("evidence"), "entry").select("entry").collect())


def choose_voters(toxic: list[list[int]], size: int) -> list[int]:
    """Entry numbers such that each toxic text with any entry has a voter,
    filled up to ``VOTERS`` with those of most evidence."""
    chosen: list[int] = []
    left = [np.array(m, np.int64) for m in set(map(tuple, toxic)) if m]
    while left:
        best = int(np.bincount(np.concatenate(left), minlength=size).argmax())
        chosen.append(best)
        left = [m for m in left if best not in m]
    taken = set(chosen)
    rest = [i for i in range(size) if i not in taken]
    return sorted(chosen + rest[: max(0, VOTERS - len(chosen))])


def label_model(votes: np.ndarray, given: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Posterior probability of "toxic" for each row of a 0/1 vote matrix.

    Expectation maximisation estimates how often each voter fires in toxic
    and in clean documents. An abstention says nothing by itself; one more
    voter fires where all others abstain, and votes "clean". The ``given``
    0/1 labels are a voter of fixed accuracy, which ties the latent label to
    toxicity instead of, say, the language. Voters that fire together beyond what the latent
    label explains are correlated; each one's evidence is divided by the
    summed correlation around it, so that repeats count once.
    """
    votes = np.column_stack([votes, ~votes.any(axis=1)]).astype(np.float64)
    trust = np.where(given == 1, 1, -1) * np.log(GIVEN_ACCURACY / (1 - GIVEN_ACCURACY))
    posterior = np.where(given == 1, GIVEN_ACCURACY, 1 - GIVEN_ACCURACY)
    for _ in range(rounds):
        rates = []
        residual = np.zeros((votes.shape[1], votes.shape[1]))
        for weight in (posterior, 1 - posterior):
            rate = (weight @ votes + 0.01) / (weight.sum() + 1)
            rates.append(rate)
            centred = (votes - rate) * np.sqrt(weight)[:, None]
            residual += centred.T @ centred
        spread = np.sqrt(np.maximum(np.diag(residual), 1e-9))
        correlation = residual / np.outer(spread, spread)
        share = 1 / np.maximum(1, np.where(correlation > 0.3, correlation, 0).sum(axis=1))
        prior = posterior.mean()
        odds = np.log(prior / (1 - prior)) + trust + votes @ (np.log(rates[0] / rates[1]) * share)
        updated = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        done = np.abs(updated - posterior).max() < 1e-4
        posterior = updated
        if done:
            break
    return posterior


def fit_linear(rows: list[list[int]], labels: np.ndarray, size: int, steps: int = 400, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on sets of entry numbers with soft labels (Adam, full batches)."""
    doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    entry = np.array([i for r in rows for i in r], np.int64)
    theta, mean, square = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        odds = np.bincount(doc, theta[entry], len(rows)) + theta[size]
        error = (1 / (1 + np.exp(-odds)) - labels) / len(rows)
        slope = np.append(np.bincount(entry, error[doc], size) + penalty * theta[:size], error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        theta -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return theta[:size], float(theta[size])


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Classifier:
    """Fit voters, label model and classifier on about ``TRAINING_DOCS`` of
    the labelled documents. Copies of a text are no further evidence and
    count once. Without both labels the classifier gives every text the share
    of toxic ones (0.01 without any label)."""
    known = sample_rows(labelled.where(F.col(label_col).isin(0, 1)), id_col, TRAINING_DOCS)
    known = known.groupBy(text_col, label_col).agg(F.min(id_col).alias(id_col)).select(id_col, text_col, label_col)
    rate = known.agg(F.avg(label_col)).first()[0]
    lexicon = find_lexicon(known, text_col, label_col)
    share = min(max(0.01 if rate is None else rate, 0.01), 0.99)
    if not lexicon:
        return Classifier((), float(np.log(share / (1 - share))))
    matched = map_matches(known, lexicon, id_col, text_col).join(known.select(id_col, label_col), id_col).toArrow()
    found, given = matched.column("matches").to_pylist(), matched.column(label_col).to_numpy()
    column = {entry: i for i, entry in enumerate(choose_voters([m for m, toxic in zip(found, given) if toxic == 1], len(lexicon)))}
    votes = np.zeros((len(found), len(column)), np.float32)
    for i, matches in enumerate(found):
        votes[i, [column[m] for m in matches if m in column]] = 1
    weights, bias = fit_linear(found, label_model(votes, given), len(lexicon))
    return Classifier(tuple(zip(lexicon, weights.tolist())), bias)


def map_matches(docs: DataFrame, lexicon: tuple[str, ...], id_col: str, text_col: str) -> DataFrame:
    """``matches``: the numbers of the lexicon entries in each whole text."""
    def score(texts: list[str]) -> list[pa.Array]:
        return [pa.array([worker_memory(Matcher, lexicon).match(t) for t in texts], pa.list_(pa.int64()))]

    return map_texts(docs, id_col, text_col, [StructField("matches", ArrayType(LongType()))], score)


def toxicity_scores(texts: list[str], classifier: Classifier) -> np.ndarray:
    """Probability of toxicity of each text; one without any entry gets that of the bias."""
    matcher = worker_memory(Matcher, tuple(entry for entry, _ in classifier.weights))
    weights = np.array([weight for _, weight in classifier.weights])
    odds = np.array([weights[matcher.match(t)].sum() for t in texts], np.float64) + classifier.bias
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def score_toxicity(docs: DataFrame, classifier: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` (0 to 1, higher: likelier toxic) of every whole text.

    Null and empty texts hold no entry and get the score of the bias alone;
    repeated rows are scored each.
    """
    fields = [StructField("score", DoubleType())]
    return map_texts(docs, id_col, text_col, fields, lambda texts: [pa.array(toxicity_scores(texts, classifier))])


def drop_toxic(docs: DataFrame, classifier: Classifier, text_col: str = "text") -> DataFrame:
    """Documents that score below ``TOXIC_FROM``, with all their columns."""
    score = text_column(lambda texts: toxicity_scores(texts, classifier), pa.float64())
    return docs.where(score(F.col(text_col)) < TOXIC_FROM)


def training_documents(spark: SparkSession, tables_dir: str, docs: DataFrame) -> DataFrame:
    """Documents with a toxicity label, without the held-out quarter."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return docs.select("doc_id", "text").join(labels.where(~held_out), "doc_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out."""
    docs = read_table(spark, tables_dir, "documents")
    scores = score_toxicity(docs, train(training_documents(spark, tables_dir, docs)))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
