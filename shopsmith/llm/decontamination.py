"""Benchmark passages inside training documents.

A document word is contaminated when it lies in an occurrence of a benchmark
window: ``WINDOW`` consecutive words of an item, or a whole shorter item.
Finding the occurrences is a set join with a prefix filter. A window is the
set of its short word shingles, and an occurrence holds them all, so one
shingle of each window is enough to find it: the one that is rarest in the
corpus. Candidates are cut by position and length, and a candidate is an
occurrence only if every shingle of the window stands at its place.

Everything is built from DataFrame functions. Whole texts are read once and
never shuffled; only the occurrences of benchmark shingles are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsmith.llm.tables import broadcast_if_small, numbered_rows, read_table, without_ids
from shopsmith.sources.checkpoints import materialize, materialize_table

WINDOW = 13
SHINGLE = 3
#: A document is contaminated from one hit word in this many.
WORDS_PER_HIT = 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text: digits, letters (A-Z lower-cased) and all non-ASCII characters."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    lowered = F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _windows(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """``item``, ``words`` and ``window`` (their hash) of each window, and ``size`` (words per shingle)."""
    words = items.select(F.col(item_col).alias("item"), words_of(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW))
    starts = words.select("item", "words", length.alias("n"), F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("s"))
    inside = starts.select("item", F.slice("words", F.col("s"), F.col("n")).alias("words"), F.least("n", F.lit(SHINGLE)).alias("size"))
    return inside.withColumn("window", F.xxhash64("words"))


def _window_shingles(windows: DataFrame) -> DataFrame:
    """One row per shingle of each distinct window: its ``place`` and ``shingle`` hash."""
    at = windows.select("window", "words", "size").distinct().select(
        "window", "words", "size", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size"))).alias("place")
    )
    word = [F.when(F.col("size") > i, F.get("words", F.col("place") + i)) for i in range(SHINGLE)]
    return at.select("window", F.size("words").alias("n"), "size", "place", F.xxhash64(*word).alias("shingle"))


def _occurrences(docs: DataFrame, shingles: DataFrame, size: int, every_doc: bool) -> DataFrame:
    """Where benchmark shingles of ``size`` words occur in each document.

    With ``every_doc`` the first position of a document stays without a
    match (``shingle`` null), so that the table also holds all documents.
    """
    following = [F.slice("words", i + 1, F.greatest(F.size("words"), F.lit(1))).alias(f"w{i}") for i in range(size)]
    words = docs.select("doc", F.size("words").alias("n_words"), F.posexplode_outer(F.arrays_zip(*following)).alias("pos", "at"))
    found = F.when(F.col("pos") + size <= F.col("n_words"), F.xxhash64(*[F.col(f"at.w{i}") for i in range(size)]))
    wanted = broadcast_if_small(shingles.where(F.col("size") == size).select("shingle").distinct())
    hashed = words.select("doc", "n_words", F.coalesce("pos", F.lit(0)).alias("pos"), found.alias("found"))
    joined = hashed.join(wanted, F.col("found") == F.col("shingle"), "left" if every_doc else "inner")
    return joined.where((F.col("pos") == 0) | F.col("shingle").isNotNull()).select("doc", "n_words", "pos", "shingle")


def contamination(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_hit`` (words inside
    occurrences), ``item_ids`` (items with an occurrence, sorted as strings)
    and ``contaminated``.

    Null and empty texts have no words and no hits, repeated rows are judged
    each, an item without words never occurs, and an empty table of items
    leaves every document clean.
    """
    windows = materialize(_windows(items, item_col, item_text_col))
    shingles = materialize(_window_shingles(windows))
    sizes = [r[0] for r in shingles.select("size").distinct().collect()]  # at most SHINGLE values
    text = F.col(text_col).cast("string")
    parted = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text")).alias("doc"), words_of(text).alias("words"))
    parts = [_occurrences(parted, shingles, SHINGLE, every_doc=True)]
    parts += [_occurrences(parted, shingles, size, every_doc=False) for size in sizes if size < SHINGLE]
    seen = materialize_table(reduce(DataFrame.union, parts))
    hits = seen.where(F.col("shingle").isNotNull())

    # The rarest shingle of each window that can occur at all.
    common = hits.groupBy("shingle").agg(F.count(F.lit(1)).alias("seen"))
    ranked = shingles.join(common, "shingle").groupBy("window", "n", "size").agg(
        F.count(F.lit(1)).alias("found"), F.min(F.struct("seen", "place", "shingle")).alias("rarest")
    )
    prefix = ranked.where(F.col("found") == F.col("n") - F.col("size") + 1).select("window", "n", "rarest.place", "rarest.shingle")
    candidates = (
        hits.join(broadcast_if_small(materialize(prefix)), "shingle")
        .select("doc", "n_words", (F.col("pos") - F.col("place")).alias("start"), "n", "window")
        .where("start >= 0 and start + n <= n_words")
        .drop("n_words")
        .distinct()
    )
    expected = candidates.join(broadcast_if_small(shingles.drop("n")), "window").withColumn("pos", F.col("start") + F.col("place"))
    found = (
        expected.join(hits.select("doc", "pos", "shingle"), ["doc", "pos", "shingle"], "left_semi")
        .groupBy("doc", "start", "n", "window", "size")
        .agg(F.count(F.lit(1)).alias("matched"))
        .where("matched = n - size + 1")
    )
    found = materialize_table(found.select("doc", "start", (F.col("start") + F.col("n")).alias("end"), "window"))

    before = Window.partitionBy("doc").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest(F.col("start"), F.coalesce(F.max("end").over(before), F.lit(0)))
    spans = found.select("doc", "start", "end").distinct().select("doc", F.greatest(F.col("end") - reached, F.lit(0)).alias("new"))
    covered = spans.groupBy("doc").agg(F.sum("new").alias("n_hit"))
    named = found.select("doc", "window").distinct().join(broadcast_if_small(windows.select("window", "item")), "window")
    listed = named.groupBy("doc").agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("item_ids"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    # Rows of shorter shingles can repeat position 0, but always with a match.
    first = seen.where("pos = 0").groupBy("doc").agg(F.first("n_words").alias("n_words")) if len(parts) > 1 else None
    every = _every_row(docs, first, id_col, text_col) if first is not None else seen.where("pos = 0")
    return (
        every.join(covered, "doc", "left")
        .join(listed, "doc", "left")
        .select(
            F.col("doc.id").alias(id_col),
            F.col("n_words").cast("long").alias("n_words"),
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            ((n_hit > 0) & (n_hit * WORDS_PER_HIT >= F.col("n_words"))).alias("contaminated"),
        )
    )


def _every_row(docs: DataFrame, first: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents with their word counts where occurrences of several shingle sizes are mixed."""
    text = F.col(text_col).cast("string")
    return docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text")).alias("doc")).join(first, "doc")


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows whose text is not contaminated by the items, with all their columns."""
    rows, number = numbered_rows(docs)
    return without_ids(rows, contamination(rows, items, number, text_col).where("contaminated"), number).drop(number)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark items."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
