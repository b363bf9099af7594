"""Near-duplicate documents by compressed MinHash registers (HyperMinHash).

Every bucket of a document keeps the smallest hash of its word shingles, and
of that hash only the number of leading zeros and the ``MANTISSA_BITS`` bits
after the first one: two bytes instead of eight. Documents whose registers
agree in a whole band meet as candidates. The share of equal registers, less
those that agree by chance, estimates their Jaccard similarity; what may
reach the limit is confirmed on the full shingle sets.

A group of n near copies must not cost n x n comparisons. So each document
is first compared with one leader per turn, and linked documents count as
one from then on. What is still apart in the end must share rare shingles to
be linked, which leaves few pairs to test.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from shopsmith.llm.tables import broadcast_if_small, map_texts, read_table, slices
from shopsmith.operators.components import connected_components
from shopsmith.sources.checkpoints import materialize_table

SHINGLE_WORDS = 3
#: Documents are linked from this share of common shingles on, in percent.
LINK_PERCENT = 85
#: Two documents at the limit share no band or only one with a chance of 2 in 10 million.
BANDS, BAND_REGISTERS = 32, 5
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
#: Standard deviations of the estimate below the limit at which a pair is still confirmed.
SLACK = 5.0
#: A shingle is rare if no more sets than this hold it.
RARE = 64
#: Leaders are tried as long as one in so many of their pairs is a link.
WORTH_A_TURN = 5
#: Shingles that are hashed for all buckets at once.
BLOCK = 256

#: Each bucket has a hash function of its own. Buckets that divide one function
#: among them would stay empty where a text has few shingles.
FACTORS = np.array([xxhash.xxh64_intdigest(f"factor {i}") | 1 for i in range(REGISTERS)], np.uint64)
OFFSETS = np.array([xxhash.xxh64_intdigest(f"offset {i}") for i in range(REGISTERS)], np.uint64)


def shingle_hashes(text: str, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of a text.

    Letters A-Z are lower-cased and words are split at ASCII white space. A
    text with fewer words than a shingle is one shingle; one without words
    has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if len(words) >= shingle:
        found = set(map(b" ".join, zip(*(words[i:] for i in range(shingle)))))
    else:
        found = {b" ".join(words)} if words else set()
    return np.sort(np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found)))


def registers(hashes: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa of the smallest hash in each bucket, as 16-bit numbers."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), BLOCK):
        least = np.minimum(least, (hashes[at : at + BLOCK, None] * FACTORS + OFFSETS).min(axis=0))
    bits = np.frexp((least >> np.uint64(11)).astype(np.float64))[1]  # 53 bits are exact
    zeros = (53 - bits).astype(np.uint64)
    mantissa = (least << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    return (zeros << np.uint64(MANTISSA_BITS) | mantissa).astype("<u2")


def chance_matches(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Probability that the registers of two sets without common elements agree, by set sizes.

    The smallest of n hashes lies near x with density n exp(-n x). Registers
    agree if both minima lie in one cell; cells with the same number of zeros
    are equally wide.
    """
    low = 0.5 ** np.arange(1, 54)
    both = (a + b)[:, None].astype(np.float64)
    inside = np.exp(-both * low) - np.exp(-2 * both * low)
    return (a * b / (a + b)) * (low * inside).sum(axis=1) / 2**MANTISSA_BITS


def estimated_jaccard(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of pairs of sets from their registers (one pair a row) and sizes."""
    chance = chance_matches(size_a.astype(np.float64), size_b.astype(np.float64))
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def _estimate(*columns: str) -> Column:
    @F.arrow_udf("double")
    def run(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
        rows = [np.frombuffer(b"".join(x.to_pylist()), "<u2").reshape(-1, REGISTERS) for x in (a, b)]
        return pa.array(estimated_jaccard(*rows, size_a.to_numpy(), size_b.to_numpy()))

    return run(*columns)


def sketches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_shingles``, ``registers`` and ``digest`` (equal for equal sets) of every whole text."""

    def score(texts: list[str]) -> list[pa.Array]:
        found = [shingle_hashes(t) for t in texts]
        digests = [xxhash.xxh3_128_digest(h.tobytes()) if len(h) else None for h in found]
        kept = [registers(h).tobytes() if len(h) else None for h in found]
        return [pa.array(map(len, found), pa.int64()), pa.array(digests, pa.binary()), pa.array(kept, pa.binary())]

    fields = [StructField("n_shingles", LongType()), StructField("digest", BinaryType()), StructField("registers", BinaryType())]
    return map_texts(docs, id_col, text_col, fields, score)


def shared_bands(sets: DataFrame) -> DataFrame:
    """``key`` and ``node`` of each band that several sets agree in."""
    width = 2 * BAND_REGISTERS
    keys = [F.xxhash64(F.lit(band), F.substring("registers", band * width + 1, width)) for band in range(BANDS)]
    dealt = sets.select("node", F.explode(F.array(*keys)).alias("key"))
    shared = dealt.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    return dealt.join(shared, "key", "left_semi")


def full_sets(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``node`` and its shingle ``hashes``. ``wanted`` names a document (``_id``)
    and the ``digest`` of the set; other documents with that id are passed over."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(slices, batches)):
            nodes, sets = [], []
            for node, digest, text in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = shingle_hashes(text or "")
                if xxhash.xxh3_128_digest(hashes.tobytes()) == digest:
                    nodes.append(node)
                    sets.append(hashes.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], names=["node", "hashes"])

    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    rows = texts.join(broadcast_if_small(wanted), texts["_id"].eqNullSafe(wanted["_id"])).select("node", "digest", "_text")
    return rows.mapInArrow(run, "node long, hashes array<long>")


def linked_pairs(pairs: DataFrame, sets: DataFrame, full: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``) that have ``LINK_PERCENT`` of their shingles in common."""

    def side(name: str, rows: DataFrame) -> DataFrame:
        return rows.select(*(F.col(c).alias(name if c == "node" else f"{c}_{name}") for c in rows.columns))

    small = sets.select("node", "n_shingles", "registers")
    limit = LINK_PERCENT / 100
    least = limit - SLACK * (limit * (1 - limit) / REGISTERS) ** 0.5
    near = (
        pairs.join(side("a", small), "a")
        .join(side("b", small), "b")
        .where(_estimate("registers_a", "registers_b", "n_shingles_a", "n_shingles_b") >= least)
        .select("a", "b")
    )
    common = F.size(F.array_intersect("hashes_a", "hashes_b"))
    union = F.size("hashes_a") + F.size("hashes_b") - common
    return near.join(side("b", full), "b").join(side("a", full), "a").where(100 * common >= LINK_PERCENT * union).select("a", "b")


def rare_shingles(full: DataFrame) -> DataFrame:
    """``hash`` and ``node`` of the shingles that at most ``RARE`` sets hold, and their number ``n``.

    Numbering the sets of a shingle first lets Spark drop frequent shingles
    before it shuffles, so none makes a large group.
    """
    place = F.row_number().over(Window.partitionBy("hash").orderBy("node"))
    few = full.select("node", F.explode("hashes").alias("hash")).withColumn("place", place).where(F.col("place") <= RARE + 1)
    return few.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("hash"))).where(F.col("n") <= RARE).drop("place")


def least_partner(size: Column) -> Column:
    return F.ceil(LINK_PERCENT * size / 100)


def set_sizes(sets: DataFrame, rare: DataFrame) -> DataFrame:
    """``size`` of each set, how many of its shingles are ``rare`` and how
    many ``lone``, in no other set. Sets that can't reach the limit with any
    other set, as too many shingles are lone, are left out."""
    counts = rare.groupBy("node").agg(F.count_if(F.col("n") == 1).alias("lone"), F.count(F.lit(1)).alias("rare"))
    sizes = sets.select("node", F.col("n_shingles").alias("size")).join(counts, "node", "left").fillna(0, ["lone", "rare"])
    return sizes.where(F.col("size") - F.col("lone") >= least_partner(F.col("size")))


def may_link(a: str = "", b: str = "other_") -> Column:
    """Whether two sets reach the limit if they share all that is not lone."""
    size, other = F.col(f"{a}size"), F.col(f"{b}size")
    common = F.least(size - F.col(f"{a}lone"), other - F.col(f"{b}lone"))
    return 100 * common >= LINK_PERCENT * (size + other - common)


def with_component(members: DataFrame, components: DataFrame | None) -> DataFrame:
    if components is None:
        return members.withColumn("component", F.col("node"))
    return members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))


def with_leader(members: DataFrame) -> DataFrame:
    """Members of each band that has several, with the one that has fewest
    lone shingles: most copies lie nearest to it."""
    lead = F.min(F.struct("lone", "node", "size")).alias("lead")
    leaders = members.groupBy("key").agg(lead, F.count(F.lit(1)).alias("n")).where("n > 1")
    return members.join(leaders.drop("n"), "key")


def leader_pairs(led: DataFrame) -> DataFrame:
    """One pair for each set: with the leader it shares most bands with."""
    near = led.where((F.col("node") != F.col("lead.node")) & may_link("", "lead."))
    shared = near.groupBy(F.col("lead.node").alias("a"), F.col("node").alias("b")).agg(F.count(F.lit(1)).alias("n"))
    return shared.groupBy("b").agg(F.max_by("a", F.struct("n", -F.col("a"))).alias("a")).select("a", "b")


def size_cell(size: Column) -> Column:
    return F.floor(F.log(size.cast("double")) * 50)


def remaining_pairs(members: DataFrame, nodes: DataFrame, rare: DataFrame) -> DataFrame:
    """Pairs of different components that may still be linked.

    A set outside its band's main component can miss only so many shingles
    in a partner. If it has more rare ones than that, the partner holds one
    of them, which names few candidates. How many it can miss depends on the
    partner's size; partners of the sizes for which the rare shingles don't
    suffice come from the common bands.
    """
    parts = members.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("key")
    main = parts.agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("parts"))
    mixed = members.join(main.where("parts > 1").select("key", "main"), "key")
    outside = mixed.where("component <> main")
    other = {c: f"other_{c}" for c in ("node", "component", "size", "lone")}
    fits = (F.col("component") != F.col("other_component")) & may_link()
    pair = [F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")]

    size, least = F.col("size"), least_partner(F.col("size"))
    prefix = size - least + 1
    rarest = F.row_number().over(Window.partitionBy("node").orderBy("n", "hash"))
    chosen = rare.join(outside.select("node", "component", "size", "lone").distinct(), "node").withColumn("place", rarest)
    chosen = chosen.where((F.col("place") <= prefix) & (F.col("n") > 1)).drop("n", "place")
    holders = rare.where("n > 1").select("hash", F.col("node").alias("other_node"))
    by_shingle = chosen.join(holders, "hash").where("node <> other_node").drop("hash").distinct()
    by_shingle = by_shingle.join(nodes.select(*other).withColumnsRenamed(other), "other_node").where(fits).select(*pair)

    most = F.floor((100 + LINK_PERCENT) * (size - F.least("rare", prefix)) / LINK_PERCENT) - size
    sized = outside.where(most >= least).withColumn("cell", F.explode(F.sequence(size_cell(least), size_cell(most))))
    others = mixed.select("key", size_cell(size).alias("cell"), *other).withColumnsRenamed(other)
    by_band = sized.join(others, ["key", "cell"]).where(fits & (F.col("other_size") <= most)).select(*pair)
    return by_shingle.union(by_band).distinct()


def shingle_components(docs: DataFrame, sets: DataFrame, id_col: str, text_col: str) -> DataFrame | None:
    """``node`` and ``component`` of all sets that are linked with another one, None without links."""
    shared = materialize_table(shared_bands(sets))
    wanted = sets.join(shared.select("node").distinct(), "node", "left_semi").select("_id", "digest", "node")
    full = materialize_table(full_sets(docs, materialize_table(wanted), id_col, text_col))
    rare = materialize_table(rare_shingles(full))
    nodes = materialize_table(set_sizes(sets, rare))
    members = materialize_table(shared.join(nodes, "node"))
    active, links, components = members, None, None
    while True:
        led = materialize_table(with_leader(active))
        pairs = materialize_table(leader_pairs(led))
        found = materialize_table(linked_pairs(pairs, sets, full))
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            components = connected_components(links, "a", "b")
        if found.count() * WORTH_A_TURN <= pairs.count():
            break
        of_leader = with_component(led.select(F.col("lead.node").alias("node")).distinct(), components)
        of_leader = of_leader.select(F.col("node").alias("leader"), F.col("component").alias("settled"))
        now = with_component(led, components).join(of_leader, F.col("lead.node") == F.col("leader"))
        active = now.where("component <> settled").select(members.columns)
    pairs = materialize_table(remaining_pairs(with_component(members, components), with_component(nodes, components), rare))
    found = materialize_table(linked_pairs(pairs, sets, full))
    if found.isEmpty():
        return components
    return connected_components(found if links is None else links.union(found), "a", "b")


def shingle_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest id reachable over links. A text that is
    null or has no words is linked with nothing. Repeated rows are returned
    each, documents without an id belong to their group but don't name it,
    and an empty table gives no rows. Equal sets are one set before any
    search, so a large group of copies costs as much as one document.
    """
    marked = materialize_table(sketches(docs, id_col, text_col).withColumnRenamed(id_col, "_id"))
    distinct = marked.where("n_shingles > 0").groupBy("digest").agg(
        F.min("_id").alias("_id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")
    )
    sets = materialize_table(distinct.withColumn("node", F.monotonically_increasing_id()))
    named = with_component(sets.select("node", "digest", "_id"), shingle_components(docs, sets, id_col, text_col))
    first: Column = F.min("_id").alias("component_id")
    named = named.join(named.groupBy("component").agg(first), "component").select("digest", "component_id")
    return marked.join(named, "digest", "left").select(
        F.col("_id").alias(id_col), "n_shingles", F.coalesce("component_id", "_id").alias("component_id")
    )


def document_shingle_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document by word shingles, and which document of it is kept."""
    groups = shingle_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
