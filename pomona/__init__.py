"""pomona: turn large image collections into analysis-ready feature tables on Spark.

The package is a set of plain functions over Spark Columns and DataFrames:

* ``pomona.sources``   scans, table readers and writers (Parquet, CSV, image files)
* ``pomona.functions`` column expressions: labels from paths, vector text, pixels
* ``pomona.operators`` DataFrame operators: listing hygiene, profiles, PCA,
  similarity search, image preparation and embedding
* ``pomona.plans``     end-to-end jobs and the named reports built from them
* ``pomona.streaming`` Structured Streaming versions of the arrival jobs

Nothing runs at import time; every function takes the caller's SparkSession or
DataFrames and returns lazy DataFrames unless it is documented as a writer.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
