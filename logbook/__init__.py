"""logbook: Spark-native analytics for web access logs and airline on-time records.

Every operator is a function from DataFrames to a DataFrame built from Spark's
built-in column expressions, so the same code runs on a laptop or a cluster.

Subpackages:
    functions  column expressions (log grammar, byte sizes, browser families, formatting)
    sources    readers and writers (parquet tables, text logs, CSV and pattern loaders)
    operators  batch operators over logs and flights
    plans      end-to-end jobs that write tables (ingest, reports, upserts)
    streaming  Structured Streaming jobs over the same data
"""

__version__ = "0.1.0"
