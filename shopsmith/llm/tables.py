"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from sys import getsizeof

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shopsmith.sources.checkpoints import materialize, materialize_table

#: Most rows of a side that is sent to every executor; beyond it Spark shuffles both sides.
BROADCAST_ROWS = 200_000
#: Texts that a Python worker unpacks at once. Spark hands over 10,000 in a batch.
SLICE_ROWS = 100


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a materialised table for broadcasting only when its counted rows
    stay within ``limit``; otherwise leave the join to a shuffle."""
    return F.broadcast(df) if df.count() <= limit else df


def slices(batch: pa.RecordBatch | pa.Array) -> Iterator[pa.RecordBatch | pa.Array]:
    """The rows of a batch in small pieces, so that few texts exist as Python strings at a time."""
    for at in range(0, len(batch), SLICE_ROWS):
        yield batch.slice(at, SLICE_ROWS)


def map_texts(
    docs: DataFrame, id_col: str, text_col: str, fields: list[StructField], score: Callable[[list[str]], list[pa.Array]]
) -> DataFrame:
    """One output row per document: its id and the columns ``score`` computes
    for a list of whole texts (a null text is passed as an empty one).

    Only the id and the text travel to the Python workers, so other columns
    of ``docs`` can have any name and type.
    """
    key = docs.schema[id_col]
    schema = StructType([StructField(id_col, key.dataType, True), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = [t or "" for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), *score(texts)], names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, schema)


_held: dict[tuple, object] = {}


def worker_memory(make: Callable, *key: object):
    """``make(*key)``, kept by a Python worker from task to task.

    Spark hands the same workers to one operator after the other. A worker
    holds what one of them remembers: it is freed when another one asks.
    """
    wanted = (make, *key)
    if wanted not in _held:
        _held.clear()
        pa.default_memory_pool().release_unused()
        _held[wanted] = make(*key)
    return _held[wanted]


class WordMemo(dict):
    """Remembers ``compute(word)`` for the words met so far.

    A memory that fills ``room`` bytes becomes the older generation, from
    which frequent words return, and long words (whole paragraphs, where a
    script has no spaces) are not kept. So memory stays bounded, and results
    never depend on it.
    """

    LONG = 64
    #: Bytes that an entry takes beside its word and value.
    ENTRY = 100

    def __init__(self, room: int = 12_000_000):
        super().__init__()
        self.room, self.left, self.older = room, room, {}

    def compute(self, word: str):
        raise NotImplementedError

    def __missing__(self, word: str):
        if len(word) > self.LONG:
            return self.compute(word)
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
            if self.left < 0:
                self.older, self.left = dict(self), self.room
                self.clear()
        self.left -= getsizeof(word) + getsizeof(value) + self.ENTRY
        self[word] = value
        return value


def sample_rows(df: DataFrame, id_col: str, rows: int) -> DataFrame:
    """About ``rows`` rows, chosen by a hash of their id (all, if there are fewer)."""
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1_000_000)) < int(share * 1_000_000) + 1)


def text_column(compute: Callable[[list[str]], list], kind: pa.DataType) -> Callable[[Column], Column]:
    """A column function over whole texts (a null text is passed as an empty one)."""

    @F.arrow_udf({pa.string(): "string", pa.float64(): "double"}[kind])
    def run(texts: pa.Array) -> pa.Array:
        parts = [pa.array(compute([t or "" for t in part.to_pylist()]), kind) for part in slices(texts)]
        return pa.concat_arrays([pa.array([], kind), *parts])

    return lambda text: run(text.cast("string"))


def numbered_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """The table, written once with a number for each row, and the name of that new column.

    Rows that repeat an id or have none can be told apart by it.
    """
    name = "row"
    while name in map(str.lower, docs.columns):
        name += "_"
    return materialize_table(docs.withColumn(name, F.monotonically_increasing_id())), name


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Documents whose id is not in ``ids``; whole texts are only shuffled
    when the ids are too many to send to every executor."""
    return docs.join(broadcast_if_small(materialize(ids.select(id_col).distinct())), id_col, "left_anti").select(docs.columns)
