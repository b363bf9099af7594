"""Tables that were saved as CSV files from spreadsheets.

Columns are found by their names in each file's header, whatever their
order. A value that does not fit its column's type is never changed or
dropped: the whole row is set aside with its text.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

#: Quoted empty text is empty, nothing between two commas is NULL.
OPTIONS = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "nullValue": "\u0001", "emptyValue": ""}
BROKEN = "_broken_row"


def _parsed(field: StructField) -> Column:
    value = F.col(field.name).try_cast(field.dataType)
    if isinstance(field.dataType, DecimalType):  # more decimals than the column has are no value of it
        return F.when(F.col(field.name).try_cast("decimal(38,18)") == value, value)
    return value


def read_csv_exports(spark: SparkSession, paths: list[str], schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Rows of all files as one table with ``schema``, and the rows set aside
    (``file`` and ``raw`` text).

    Files whose header lacks a column are refused. Only headers are read one
    by one; files with the same header are read together.
    """
    files = [r[0] for r in spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(paths).select("path").collect()]
    headers = defaultdict(list)
    for file in sorted(files):
        headers[tuple(spark.read.options(**OPTIONS).csv(file).columns)].append(file)
    lacking = {group[0]: missing for header, group in headers.items() if (missing := set(schema.names) - set(header))}
    if lacking or not headers:
        raise ValueError(f"no CSV files or columns missing: {lacking}")
    loaded, rejected = [], []
    for header, group in headers.items():
        text = StructType([StructField(name, StringType()) for name in (*header, BROKEN)])
        rows = spark.read.options(**OPTIONS, columnNameOfCorruptRecord=BROKEN).schema(text).csv(group)
        unfit = [F.col(f.name).isNotNull() & _parsed(f).isNull() for f in schema]
        bad = reduce(lambda a, b: a | b, unfit, F.col(BROKEN).isNotNull())
        loaded.append(rows.where(~bad).select(*(_parsed(f).alias(f.name) for f in schema)))
        raw = F.coalesce(BROKEN, F.to_csv(F.struct(*header), {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}))
        rejected.append(rows.where(bad).select(F.col("_metadata.file_path").alias("file"), raw.alias("raw")))
    return reduce(DataFrame.union, loaded), reduce(DataFrame.union, rejected)
