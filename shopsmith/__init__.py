"""shopsmith: cleaning and analysing a fashion shop's sales tables on Spark.

The package is a set of plain functions from DataFrames (or Columns) to
DataFrames (or Columns), built from Spark's own expressions so that Catalyst
can push filters into the scans, prune columns and plan the shuffles.

Layout:

* ``functions`` - Column expressions: proper case, email normalisation,
  address folding, ages, spending bands, regions.
* ``sources``   - declared schemas, table loading, landing and writing.
* ``operators`` - audits, repairs, deduplication and analytical tables.
* ``plans``     - end-to-end cleaning pipelines and published report tables,
  plus the ``(spark, tables_dir)`` job entry points.
* ``streaming`` - Structured Streaming jobs over arriving order files.
"""

DEFAULT_AS_OF = "2025-01-01 00:00:00"

__all__ = ["DEFAULT_AS_OF"]
