"""Tables that streaming jobs keep current: latest values by key, and rows appended once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from logbook.plans.positions import BUCKET, file_bucket, missing_path, unseen, write_by_bucket

BATCH = "_batch"

# Every so many micro-batches, a keyed table is written out whole.
FULL_EVERY = 50


def upsert_by_key(updates: DataFrame, path: str, keys: list[str], batch_id: int) -> None:
    """Record the new values of some keys (one row each) as micro-batch ``batch_id``.

    Stored files are never changed or removed.  Each micro-batch is added beside the earlier ones and
    :func:`read_keyed` takes every key's latest row, so a crash loses nothing, and a replay adds rows
    equal to those it repeats.  Every 50th micro-batch holds the whole table, so readers need not go
    back further.  The table belongs to one streaming checkpoint, whose batch numbers give the order.
    """
    if batch_id and batch_id % FULL_EVERY == 0:
        stored = _since_full(updates.sparkSession.read.parquet(path), batch_id).where(F.col(BATCH) < batch_id)
        updates = _latest(stored.unionByName(updates.withColumn(BATCH, F.lit(batch_id))), keys)
    updates.write.mode("append").parquet(f"{path}/{BATCH}={batch_id}")


def read_keyed(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current rows of a table kept by :func:`upsert_by_key`."""
    stored = spark.read.parquet(path)
    newest = stored.select(F.max(BATCH)).first()[0]
    return _latest(_since_full(stored, newest or 0), keys)


def _since_full(stored: DataFrame, newest: int) -> DataFrame:
    """Rows from the last whole copy before ``newest`` on; ``newest`` itself may be half written."""
    return stored.where(F.col(BATCH) >= (newest - 1) // FULL_EVERY * FULL_EVERY)


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in (*keys, BATCH)]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_last"))
    return last.select(*keys, "_last.*")


def bucketed(schema: StructType) -> StructType:
    """``schema`` as stored by :func:`append_new_positions`."""
    return StructType(list(schema)).add(BUCKET, IntegerType())


def append_new_positions(rows: DataFrame, table: str) -> None:
    """Append the rows whose ``(file_name, line_no)`` is not yet in ``table``.

    The table is partitioned by a hash bucket of the file name.  Only the buckets of files in ``rows``
    are read, and only their key columns, so the cost does not grow with the whole history.  After a
    crash, a replay adds just the rows that are missing.
    """
    rows = rows.withColumn(BUCKET, file_bucket())
    try:
        stored = rows.sparkSession.read.schema(rows.schema).parquet(table)
    except Exception as error:  # before the first rows
        if not missing_path(error):
            raise
    else:
        rows = unseen(rows, stored)
    write_by_bucket(rows, table)
