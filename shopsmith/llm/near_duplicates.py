"""Near-duplicate documents by SimHash fingerprints.

Two documents are linked when their 64-bit fingerprints differ in at most
``RADIUS`` = 3 bits. The search meets in the middle: instead of comparing
fingerprints, every one emits all its variants within half the radius, and
linked fingerprints collide on a common variant. Half of three is one
flipped bit and half of another. The half bit is an erased block: the 64
bits are cut into three blocks, and three differing bits leave at most two
outside the block of one of them. So each fingerprint emits, for each erased
block, itself and its one-bit variants in the other blocks: 131 variants,
where balls of radius two would need over 2,000.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from shopsmith.llm.tables import map_texts, numbered_rows, read_table, without_ids
from shopsmith.operators.components import connected_components
from shopsmith.sources.checkpoints import materialize, materialize_table

SHINGLE_WORDS = 3
RADIUS = 3
BLOCKS = ((0, 21), (21, 42), (42, 64))
#: Buckets up to this size are compared shift by shift, larger ones row by row.
SMALL_BUCKET = 16

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACE = (np.arange(8) * 256)[None, :]


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of a text, repeats included.

    Letters A-Z are lower-cased and words are split at ASCII white space. A
    text with fewer words than a shingle is one shingle; one without words
    has the fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    parts = [words[i:] for i in range(shingle)] if len(words) >= shingle else [[w] for w in words]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, zip(*parts))), np.uint64)
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + _BYTE_PLACE
    counts = np.bincount(octets.ravel(), minlength=2048).reshape(8, 256)
    bits = (counts @ _BYTE_BITS).ravel() * 2 > len(hashes)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``fingerprint`` (as a signed long) of every whole text."""

    def score(texts: list[str]) -> list[pa.Array]:
        return [pa.array(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))]

    return map_texts(docs, id_col, text_col, [StructField("fingerprint", LongType())], score)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def variants(prints: DataFrame) -> DataFrame:
    """``fp`` with each of its variants: one block erased, at most one other bit flipped."""
    keys = []
    for low, high in BLOCKS:
        kept = ((1 << 64) - 1) ^ ((1 << high) - (1 << low))
        rest = F.col("fp").bitwiseAND(F.lit(_signed(kept)))
        keys.append(rest)
        keys += [rest.bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64) if kept >> i & 1]
    return prints.select("fp", F.explode(F.array(*keys)).alias("variant"))


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether signed fingerprints differ in at most ``RADIUS`` bits."""
    return np.bitwise_count((a ^ b).view(np.uint64)) <= RADIUS


def _bucket_links(members: np.ndarray) -> list[tuple[int, int]]:
    """Links that join what is connected in one bucket, fewer than its members."""
    links, left = [], members
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = _near(at, left)
            links += [(at, x) for x in left[near]]
            reached += list(left[near])
            left = left[~near]
    return links


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Verify the fingerprints that share a variant; rows come sorted by it."""
    names = ["a", "b"]
    fp, key = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def verified(fp: np.ndarray, key: np.ndarray) -> pa.RecordBatch:
        same = key[1:] == key[:-1]
        shared = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        fp, key = fp[shared], key[shared]
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(starts, len(key)))
        small = np.repeat(sizes <= SMALL_BUCKET, sizes)
        a, b = [], []
        for shift in range(1, int(sizes[sizes <= SMALL_BUCKET].max(initial=1))):
            near = (key[shift:] == key[:-shift]) & small[shift:] & _near(fp[shift:], fp[:-shift])
            a.append(fp[:-shift][near])
            b.append(fp[shift:][near])
        for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
            links = np.array(_bucket_links(fp[start : start + size]), np.int64).reshape(-1, 2)
            a.append(links[:, 0])
            b.append(links[:, 1])
        a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (a, b))
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=names)

    for batch in batches:
        fp = np.concatenate([fp, batch.column(0).to_numpy()])
        key = np.concatenate([key, batch.column(1).to_numpy()])
        if len(key) and key[0] != key[-1]:  # the last bucket may go on in the next batch
            cut = int(np.searchsorted(key, key[-1]))
            yield verified(fp[:cut], key[:cut])
            fp, key = fp[cut:], key[cut:]
    yield verified(fp, key)


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Verified links (``a``, ``b``) between distinct fingerprints ``fp``.

    Within one bucket only links that keep its connected members connected
    are returned, so a bucket of n members gives no n x n pairs.
    """
    dealt = variants(prints).repartition("variant").sortWithinPartitions("variant")
    return dealt.mapInArrow(_links, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest id reachable over linked fingerprints.
    Null and empty texts share the fingerprint 0 and so one component;
    repeated rows are returned each; an empty table gives no rows. Exact
    repeats are one fingerprint before any search, so a large group of
    copies costs as much as one document.
    """
    marked = materialize_table(fingerprints(docs, shingle, id_col, text_col))
    firsts = materialize(marked.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(id_col).alias("first_id")))
    members = connected_components(fingerprint_links(firsts.select("fp")), "a", "b")
    rooted = firsts.join(members, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("root")
    )
    roots = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(roots, "root").select("fp", "component_id")
    return marked.join(named, F.col("fingerprint") == F.col("fp"), "left").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The first row of each near-duplicate group, with or without an id."""
    rows, number = numbered_rows(docs)
    groups = near_duplicates(rows, SHINGLE_WORDS, number, text_col)
    return without_ids(rows, groups.where(F.col(number) != F.col("component_id")), number).drop(number)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
