"""Reliable materialisation of intermediate tables that are read many times."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame


def _checkpoint_root(df: DataFrame) -> str:
    sc = df.sparkSession.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and cut its lineage.

    Used for small per-partner tables that several passes (quantile
    brackets, counts, scoring) read again. The folder is the one the cluster
    names in ``spark.checkpoint.dir``, so the data survives lost executors.
    The checkpoint keeps the plan's output partitioning, so a later
    aggregate or join on the same key does not shuffle again.
    """
    _checkpoint_root(df)
    return df.checkpoint(eager=True)


def materialize_table(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Used for wide tables (deduplicated orders, lines, partner details) that
    one job reads several times through different column subsets: the
    Parquet copy is compressed and columnar, so each later read scans only
    the columns it needs and pushes its filters into the scan, where an RDD
    checkpoint would deserialise whole rows on every pass.
    """
    path = os.path.join(_checkpoint_root(df), "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
