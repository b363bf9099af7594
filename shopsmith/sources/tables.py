"""Declared schemas of the shop tables, loading, and output locations."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shopsmith.sources.csv_exports import read_csv_exports

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, StructType] = {
    "product": _schema(
        ("product_id", StringType()), ("product_name", StringType()), ("category", StringType())
    ),
    "partner": _schema(
        ("partner_id", StringType()), ("is_customer", IntegerType()), ("is_supplier", IntegerType())
    ),
    "partner_info": _schema(
        ("partner_id", StringType()),
        ("partner_name", StringType()),
        ("birthday", DateType()),
        ("gender", IntegerType()),
        ("email", StringType()),
        ("phone_number", StringType()),
        ("ward_commune", StringType()),
        ("province_city", StringType()),
    ),
    "shop_order": _schema(
        ("order_id", StringType()),
        ("partner_id", StringType()),
        ("create_date", TimestampNTZType()),
        ("total", MONEY),
        ("shipping_ward_commune", StringType()),
        ("shipping_province_city", StringType()),
        ("loaded_at", TimestampNTZType()),
    ),
    "order_detail": _schema(
        ("order_id", StringType()), ("product_id", StringType()), ("quantity", IntegerType()), ("total", MONEY)
    ),
    "record_fixes": _schema(
        ("fix_id", LongType()),
        ("target_table", StringType()),
        ("record_id", StringType()),
        ("field_name", StringType()),
        ("new_value", StringType()),
        ("fixed_at", TimestampNTZType()),
    ),
}

SHOP_TABLES = tuple(SCHEMAS)

# Key columns of each table; a row whose key is NULL (or blank text) cannot
# be placed and is set aside at ingestion.
KEYS: dict[str, tuple[str, ...]] = {
    "product": ("product_id",),
    "partner": ("partner_id",),
    "partner_info": ("partner_id",),
    "shop_order": ("order_id",),
    "order_detail": ("order_id", "product_id"),
    "record_fixes": ("fix_id",),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table stored as ``<dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one shop table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def load_tables(
    spark: SparkSession, tables_dir: str, names: tuple[str, ...] = SHOP_TABLES, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Open shop tables by name. ``fmt='csv'`` reads spreadsheet exports
    (``<name>.csv`` with a header row) with the same declared schemas, by
    column name; it fails if a value does not fit its column. To set such rows
    aside instead, use ``csv_exports.read_csv_exports``."""
    if fmt == "parquet":
        return {n: read_table(spark, tables_dir, n) for n in names}
    if fmt == "csv":
        tables = {}
        for n in names:
            tables[n], unfit = read_csv_exports(spark, [os.path.join(tables_dir, f"{n}.csv")], SCHEMAS[n])
            first = unfit.first()
            if first:
                raise ValueError(f"{n}: a value does not fit its column in {first.file}: {first.raw[:200]}")
        return tables
    raise ValueError(f"unsupported format: {fmt}")


def schema_mismatches(found: StructType, declared: StructType) -> list[str]:
    """Differences in column names or types between a file and its declared schema."""
    problems = []
    got = {f.name: f.dataType for f in found.fields}
    want = {f.name: f.dataType for f in declared.fields}
    for name, dtype in want.items():
        if name not in got:
            problems.append(f"missing column {name}")
        elif got[name] != dtype:
            problems.append(f"column {name} is {got[name].simpleString()}, expected {dtype.simpleString()}")
    for name in got:
        if name not in want:
            problems.append(f"unexpected column {name}")
    return problems


def output_root(spark: SparkSession) -> str:
    """Shared folder for written tables: the cluster's ``spark.checkpoint.dir``.

    A cluster names a shared (distributed) folder there; writing anywhere
    machine-local would lose data when an executor goes away.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for written tables")
    return root


#: Sub-folders that Spark skips when it lists a table's folder.
VERSIONS, VERSION_LOG = "_versions", "_log"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version of the table at ``path`` and make it the
    current version; returns the folder of the new version.

    Nothing is deleted: earlier versions stay where they are, and
    ``read_current`` / ``current_path`` read only the newest one, so a rerun
    replaces the table for every reader without removing files. The returned
    folder holds the rows and columns of this run alone. The versions lie in
    a sub-folder that Spark skips, so reading ``path`` itself fails instead
    of mixing them. Old versions can be removed by age once no reader uses
    them.
    """
    spark = df.sparkSession
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = f"{stamp}-{uuid.uuid4().hex[:8]}"
    target = os.path.join(path, VERSIONS, version)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    spark.createDataFrame([(version,)], "version string").write.mode("append").parquet(os.path.join(path, VERSION_LOG))
    return target


def current_path(spark: SparkSession, path: str) -> str:
    """Folder of the newest version of a table written by ``write_table``."""
    latest = spark.read.parquet(os.path.join(path, VERSION_LOG)).agg(F.max("version")).first()[0]
    return os.path.join(path, VERSIONS, latest)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(current_path(spark, path))


COMMITS = "_commits"


def _commits(spark: SparkSession, root: str) -> DataFrame:
    """Committed writes of a micro-batch table: ``batch`` and ``attempt``."""
    schema = "batch bigint, attempt string"
    try:
        return spark.read.schema(schema).parquet(os.path.join(root, COMMITS))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # nothing is committed yet
        return spark.createDataFrame([], schema)


def batch_path(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """Folder of a committed micro-batch, or None."""
    found = _commits(spark, root).where(F.col("batch") == batch_id).agg(F.min("attempt")).first()[0]
    return found and os.path.join(root, f"batch={batch_id}", f"attempt={found}")


def batch_paths(spark: SparkSession, root: str, first: int, last: int) -> list[str]:
    """Folders of the micro-batches from ``first`` to ``last``. One that is
    not committed is an error: going on without it would drop its rows."""
    log = _commits(spark, root).where(F.col("batch").between(first, last)).groupBy("batch").agg(F.min("attempt").alias("attempt"))
    found = {r.batch: os.path.join(root, f"batch={r.batch}", f"attempt={r.attempt}") for r in log.collect()}
    missing = [b for b in range(first, last + 1) if b not in found]
    if missing:
        raise RuntimeError(f"micro-batches {missing} are missing in {root}")
    return [found[b] for b in range(first, last + 1)]


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Write the output of a micro-batch exactly once; returns its folder.

    Every attempt writes to a folder of its own and is committed by one row
    in the table's commit log afterwards. A batch that is replayed after a
    crash leaves what the broken attempt wrote where it is, and readers never
    see it; a batch that was already committed is not written again.
    """
    spark = df.sparkSession
    done = batch_path(spark, root, batch_id)
    if done:
        return done
    attempt = f"a{uuid.uuid4().hex}"
    target = os.path.join(root, f"batch={batch_id}", f"attempt={attempt}")
    df.write.mode("errorifexists").parquet(target)
    spark.createDataFrame([(batch_id, attempt)], "batch bigint, attempt string").write.mode("append").parquet(
        os.path.join(root, COMMITS)
    )
    return target


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the committed micro-batches. The commit log has one short
    row per batch, so joining it prunes the folders of broken attempts."""
    commits = _commits(spark, root).groupBy("batch").agg(F.min("attempt").alias("attempt"))
    rows = spark.read.option("basePath", root).parquet(root)
    return rows.join(commits, ["batch", "attempt"], "left_semi").drop("batch", "attempt")


def last_batch(spark: SparkSession, root: str) -> int | None:
    return _commits(spark, root).agg(F.max("batch")).first()[0]


def write_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Persist cleaned tables as new versions of ``<out_dir>/<name>.parquet``;
    returns the folders written."""
    return {name: write_table(df, table_path(out_dir, name)) for name, df in tables.items()}
