"""Stable assignment of rows to output shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsmith.llm.ranking import gapless_rank
from shopsmith.llm.tables import read_table
from shopsmith.sources.checkpoints import materialize_table

SHARDS = 24


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of every 64-bit key (Lamping and Veach, 2014).

    Each key walks through the shard counts at which it would move; the last
    one below ``shards`` is its shard. With one more shard a key either stays
    or moves to the new shard. All keys of a batch walk together.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(state), np.int64)
    walking = np.arange(len(state))
    while len(walking):
        state[walking] = state[walking] * np.uint64(2862933555777941757) + np.uint64(1)
        top = (state[walking] >> np.uint64(33)).astype(np.float64) + 1.0
        jump = ((shard[walking] + 1) * (float(1 << 31) / top)).astype(np.int64)
        inside = jump < shards
        walking = walking[inside]
        shard[walking] = jump[inside]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard number of a key column of any type (a null key is a key like any
    other). Only the key and ``shards`` decide, not the other rows."""

    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64), shards)).astype("int32")

    return jump(F.xxhash64(key))


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in a shard and number the documents of a shard.

    Returns id, ``size`` (UTF-8 bytes of the text plus an 8-byte length
    header), ``text_crc32``, ``shard``, ``slot`` (gapless from 0 in each
    shard) and ``grown_shard``, the shard once one more is appended. A null
    text counts as empty, repeated rows get slots of their own, and an empty
    table gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    placed = docs.select(
        F.col(id_col),
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(F.col(id_col), shards).alias("shard"),
        shard_of(F.col(id_col), shards + 1).alias("grown_shard"),
    )
    return gapless_rank(materialize_table(placed), "shard", [id_col, "text_crc32"], "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards that can grow one at a time."""
    placed = shard_documents(read_table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"), "grown_shard"
    )
