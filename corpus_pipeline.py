"""Preparation of a training corpus: from raw documents to packed sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that
is written as Parquet and read back as the documents of the next one. The
stages before packing return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsmith.llm import decontamination, near_duplicates, packing, secret_scan, toxicity
from shopsmith.llm.tables import read_table
from shopsmith.sources.checkpoints import materialize_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labels table, finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.train(toxicity.training_documents(spark, tables_dir, docs)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that benchmark passages make up a twentieth of, or more."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials; ``n_chars`` follows the new text."""
    clean = secret_scan.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all tokens in sequences of 4096; one row per piece of a document."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, tables_dir))
    return docs
