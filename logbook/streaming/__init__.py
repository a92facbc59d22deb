"""Structured Streaming jobs over arriving log lines and on-time records.

Running aggregates keep their state in Spark's state store and write each
micro-batch's changed keys into a key-bucketed parquet table; jobs that need
an exact choice among copies (first delivery) resolve each micro-batch in a
``foreachBatch`` and check positions already stored.  All jobs restart from
their checkpoint without losing or recounting rows.
"""
