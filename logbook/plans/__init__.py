"""End-to-end jobs: each reads the stored tables from a data directory and returns a DataFrame.

Jobs that write (ingest, reports, upserts) put their output under the
session's shared checkpoint directory (``spark.checkpoint.dir``).
"""
