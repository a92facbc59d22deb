"""Parquet tables and the flight record view over the on-time table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FLIGHT_RECORD_COLUMNS = ["year", "month", "day", "carrier_code", "origin", "dest", "airports"]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Parquet keeps filters and column pruning at the scan, so callers select and
    filter freely and only the needed columns and row groups are read.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def flight_records(flight_legs: DataFrame) -> DataFrame:
    """The flight table of the flight queries, from the on-time records.

    Keeps rows with a full date (year, month and day of month); repeated rows
    stay, one flight each.  Columns: year, month, day, carrier_code (the carrier
    code as written), origin, dest and ``airports = [origin, dest]``.
    """
    return flight_legs.filter(
        F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day_of_month").isNotNull()
    ).select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("day_of_month").cast("int").alias("day"),
        F.col("unique_carrier").alias("carrier_code"),
        F.col("origin"),
        F.col("dest"),
        F.array(F.col("origin"), F.col("dest")).alias("airports"),
    )
