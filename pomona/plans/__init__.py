"""End-to-end jobs and named reports, each a function of ``(spark, tables_dir)``."""
