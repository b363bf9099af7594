"""End-to-end pipelines and ``(spark, tables_dir)`` job entry points."""
