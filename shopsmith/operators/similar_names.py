"""Partner names that differ only by small typing errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsmith.operators.catalogue import fold_spelling
from shopsmith.sources.checkpoints import materialize_table

MAX_DISTANCE = 2
# Names up to this length are compared by leaving out characters, longer ones by blocks.
SHORT_NAME = 30
BLOCKS = 8


def _short_candidates(names: DataFrame) -> DataFrame:
    """Pairs of short names that become equal when at most two characters of
    each are left out; names within a distance of two always do."""
    name, n = F.col("name"), F.length("name")

    def without(i, j):
        """Hash of the name without characters i and j; i = 0 leaves out j alone."""
        return F.xxhash64(F.concat(name.substr(F.lit(1), i - 1), name.substr(i + 1, j - i - 1), name.substr(j + 1, n)))

    shortened = F.flatten(F.transform(F.sequence(F.lit(1), n), lambda j: F.transform(F.sequence(F.lit(0), j - 1), lambda i: without(i, j))))
    keys = F.array_distinct(F.concat(F.array(F.xxhash64(name)), shortened))
    # A pair may be one short name and one that is up to two characters longer.
    held = names.where(n <= SHORT_NAME + MAX_DISTANCE).select("name", F.explode(keys).alias("key"))
    # Spark takes the keys for as small as the names and would send them all to every task.
    return held.toDF("name_a", "key").join(held.toDF("name_b", "key").hint("merge"), "key").where("name_a < name_b").select("name_a", "name_b")


def _long_candidates(names: DataFrame) -> DataFrame:
    """Pairs of long names that agree outside two of eight blocks.

    Two edits touch at most two blocks of the shorter name. The text between
    them and the text after them stand in the longer name too, moved by what
    the edits inserted or deleted. So each name offers its own text around
    every two blocks, and looks for the same text at every possible move.
    The number of keys does not depend on the length of the name.
    """
    keyed = names.where(F.length("name") > SHORT_NAME)
    choices = {
        "i": F.sequence(F.lit(0), F.lit(BLOCKS - 2)),
        "j": F.sequence(F.col("i") + 1, F.lit(BLOCKS - 1)),
        "longer": F.sequence(F.lit(0), F.lit(MAX_DISTANCE)),
        "moved": F.sequence(F.lit(-1), F.greatest(F.lit(1), "longer")),
    }
    for column, values in choices.items():
        keyed = keyed.withColumn(column, F.explode(values))
    name, i, j, longer, moved = (F.col(c) for c in ("name", *choices))
    length = F.length(name) - longer

    def start(block):
        return F.floor(block * length / BLOCKS).cast("int")

    before = name.substr(F.lit(1), start(i))
    between = name.substr(start(i + 1) + moved + 1, start(j) - start(i + 1))
    after = name.substr(start(j + 1) + longer + 1, length)
    keyed = keyed.select("name", F.xxhash64(length, i, j, before, between, after).alias("key"), ((longer == 0) & (moved == 0)).alias("own"))
    own = keyed.where("own").select("key", F.col("name").alias("shorter"))
    pairs = own.join(keyed.drop("own").hint("merge"), "key").where("shorter <> name")
    return pairs.select(F.least("shorter", "name").alias("name_a"), F.greatest("shorter", "name").alias("name_b"))


def similar_partner_names(info: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Every pair of different names that at most ``max_distance`` (1 or 2)
    inserted, deleted or replaced characters turn into each other.

    Case, Unicode form and repeated or outer spaces are ignored; partners
    without a name are left out. Candidates share nearly all of their text, so
    a common family name or company prefix alone brings no names together.
    """
    if max_distance not in (1, MAX_DISTANCE):
        raise ValueError(f"max_distance must be 1 or {MAX_DISTANCE}")
    folded = info.select("partner_id", fold_spelling(F.col("partner_name")).alias("name")).where("name <> ''")
    names = materialize_table(folded.groupBy("name").agg(F.count("*").alias("partners")))
    # The built-in gives -1 beyond its threshold.
    distance = F.levenshtein("name_a", "name_b", max_distance)
    pairs = _short_candidates(names).union(_long_candidates(names)).withColumn("distance", distance).where("distance > 0").distinct()
    for side in "ab":
        pairs = pairs.join(names.toDF(f"name_{side}", f"partners_{side}"), f"name_{side}")
    return pairs.select("name_a", "name_b", "distance", "partners_a", "partners_b")
