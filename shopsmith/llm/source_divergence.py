"""How the sources of a language differ in their words.

Each source of a language is a distribution over the terms of that language.
The divergence of one source from another prices every term by the squared
difference of its two shares over the other's share, in whole billionths, so
that results are exact.

Two sources are compared by merging their sorted arrays of term numbers and
shares. A source lacks most terms, and all that it lacks have the same share:
so a comparison costs as much as the terms that occur, whatever the size of
the vocabulary. Terms are dealt into blocks and sources into tiles; a task
holds two tiles of sources in one block, however many there are.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsmith.llm.tables import read_table, slices
from shopsmith.sources.checkpoints import materialize_table

#: Terms must be in this many documents of the language.
MIN_DOCUMENTS = 3
#: Shares are counted in parts of this number.
UNIT = 1_000_000_000
TOP_TERMS = 200
#: Most terms of a block and usual number of sources in a tile.
BLOCK_TERMS, TILE_SOURCES = 20_000, 32
#: Distinct terms that a task counts before it hands them on.
COUNTED_TERMS = 100_000

#: Lower-cases A-Z and blanks out all other ASCII characters but letters. The
#: bytes of other characters are kept, so they are letters too.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 else 32 for c in range(256))


def terms(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(LETTERS).split()


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each kept term per ``lang`` and ``source``, those of
    the whole language (``lang_n``), and a number ``id`` for the term.

    Tasks hand on their counts instead of words, so a frequent word or a large
    source is no large group. One shuffle by term serves all sums.
    """
    names = ["lang", "source", "term", "n", "docs"]

    def rows(groups: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, docs) in groups.items():
            size = len(times)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * size, pa.string()),
                    pa.array([source] * size, pa.string()),
                    pa.array(times.keys(), pa.binary()).cast(pa.string()),
                    pa.array(times.values(), pa.int64()),
                    pa.array((docs[t] for t in times), pa.int64()),
                ],
                names=names,
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict = defaultdict(lambda: (Counter(), Counter()))
        for batch in chain.from_iterable(map(slices, batches)):
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = terms(text)
                if found:
                    times, docs = groups[lang, source]
                    times.update(found)
                    docs.update(set(found))
            if sum(len(times) for times, _ in groups.values()) > COUNTED_TERMS:
                yield from rows(groups)
                groups.clear()
        yield from rows(groups)

    counted = docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    sums = counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    whole = {"docs": F.sum("docs").over(term), "lang_n": F.sum("n").over(term), "id": F.min("row").over(term)}
    return sums.withColumn("row", F.monotonically_increasing_id()).withColumns(whole).where(F.col("docs") >= MIN_DOCUMENTS).drop("row", "docs")


def share(count: str, total: str, size: str = "size") -> Column:
    """A term's share in parts of ``UNIT``: never zero, rounded down exactly."""
    return F.expr(f"1 + ({UNIT} * (cast({count} as decimal(28, 0)) + 1)) div (cast({total} as decimal(28, 0)) + {size})")


def price(share: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (share - other) ** 2 // other


def merged_prices(
    a: tuple[np.ndarray, np.ndarray, int], b: tuple[np.ndarray, np.ndarray, int], size: int
) -> tuple[int, int]:
    """Summed prices of all ``size`` terms of a block, of ``a`` against ``b``
    and of ``b`` against ``a``.

    Each side has sorted term numbers, their shares, and the share of any
    term that it lacks. The shorter array gallops through the longer one:
    each search goes on from the place that the last one found.
    """
    if len(a[0]) > len(b[0]):
        return merged_prices(b, a, size)[::-1]
    at = np.searchsorted(b[0], a[0])
    both = np.zeros(len(at), bool)
    inside = at < len(b[0])
    both[inside] = b[0][at[inside]] == a[0][inside]
    only_b = np.ones(len(b[0]), bool)
    only_b[at[both]] = False
    parts = [
        (a[1][both], b[1][at[both]], 1),
        (a[1][~both], np.int64(b[2]), 1),
        (np.int64(a[2]), b[1][only_b], 1),
        (np.array([a[2]]), np.array([b[2]]), size - len(a[0]) - int(only_b.sum())),
    ]
    return sum(int(price(x, y).sum()) * n for x, y, n in parts), sum(int(price(y, x).sum()) * n for x, y, n in parts)


def _compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Divergences both ways of all pairs between two tiles (or within one)."""
    same = len(left) and left.tile[0] == left.other[0]
    sides = [
        [(s, (np.asarray(i, np.int64), np.asarray(p, np.int64), absent)) for s, i, p, absent in zip(t.source, t.ids, t.shares, t.absent)]
        for t in (left, left if same else right)
    ]
    found = []
    for source, a in sides[0]:
        for item, b in sides[1]:
            if not same or source < item:
                there, back = merged_prices(a, b, int(left.terms[0]))
                found += [(source, item, there), (item, source, back)]
    out = pd.DataFrame(found, columns=["source", "item", "value"])
    out.insert(0, "lang", left.lang[0] if len(left) else None)
    return out


def source_pairs(groups: DataFrame, priced: DataFrame) -> DataFrame:
    """``value``: divergence of each source from each other one of its language."""
    sizes = priced.groupBy("lang", "block", "id").agg(F.lit(1)).groupBy("lang", "block").agg(F.count(F.lit(1)).alias("terms"))
    arrays = priced.groupBy("lang", "source", "block").agg(F.sort_array(F.collect_list(F.struct("id", "share"))).alias("found"))
    none = F.array().cast("array<long>")
    blocks = (
        groups.join(sizes, "lang")
        .join(arrays, ["lang", "source", "block"], "left")
        .withColumns({"ids": F.coalesce("found.id", none), "shares": F.coalesce("found.share", none)})
        .select("lang", "source", "block", "terms", "absent", "tile", "tiles", "ids", "shares")
    )
    blocks = materialize_table(blocks)
    every = F.sequence(F.lit(0), F.col("tiles") - 1)
    left = blocks.withColumn("other", F.explode(F.filter(every, lambda t: t >= F.col("tile"))))
    right = blocks.withColumn("other", F.col("tile")).withColumn("tile", F.explode(F.filter(every, lambda t: t < F.col("other"))))
    right = right.toDF(*right.columns)  # columns of its own, as both sides come from one table
    keys = ["lang", "block", "tile", "other"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(_compare, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How each source differs from the others of its language, and by which terms.

    Rows of ``part`` "pair" give the divergence from every other source, those
    of "term" the price of the up to ``TOP_TERMS`` terms that are most typical
    for the source within its language. ``rank`` starts at 1 in each part.

    Null texts, languages and sources are empty strings. A source without any
    term is compared like the others; in a language without terms all
    divergences are 0. Repeated rows count each, and an empty table gives no
    rows.
    """
    columns = {"lang": lang_col, "source": source_col, "text": text_col}
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in columns.items()))
    found = materialize_table(count_terms(docs))
    sizes = found.groupBy("lang", "id").agg(F.first("lang_n").alias("n")).groupBy("lang")
    langs = materialize_table(sizes.agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("lang_total")))
    blocks = (langs.agg(F.max("size")).first()[0] or 0) // BLOCK_TERMS + 1

    totals = found.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.withColumns({"total": F.coalesce("total", F.lit(0)), "size": F.coalesce("size", F.lit(0))})
    tiles = groups.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / TILE_SOURCES).cast("int").alias("tiles"))
    groups = groups.join(tiles, "lang").withColumn("tile", F.pmod(F.xxhash64("source"), F.col("tiles")).cast("int"))
    groups = materialize_table(groups.withColumn("absent", F.when(F.col("size") > 0, share("0", "total")).otherwise(1)))

    priced = found.join(groups.select("lang", "source", "total", "size", "lang_total"), ["lang", "source"]).withColumns(
        {
            "share": share("n", "total"),
            "usual": share("lang_n", "lang_total"),
            "block": F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"),
        }
    )
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.where("size = 0").select("lang", "source").join(others, "lang").where("source <> item").withColumn("value", F.lit(0).cast("long"))
    pairs = pairs.union(source_pairs(groups.where("size > 0"), priced))
    excess = F.expr("(share - usual) * (share - usual) div usual")
    typical = priced.where("share > usual").select("lang", "source", F.col("term").alias("item"), excess.alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumns({"part": F.lit("pair"), "rank": rank})
        .select(columns)
        .union(typical.withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS).withColumn("part", F.lit("term")).select(columns))
    )


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence between the sources of all documents."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
