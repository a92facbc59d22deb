"""Land raw on-time records as a clean table partitioned by year and month."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbook.operators.flight_stats import clean_flight_legs, undated_flight_legs


@dataclass(frozen=True)
class FlightTablePaths:
    """Locations of the clean flight table and its quarantine."""

    flights: str
    quarantine: str


def ingest_flight_legs(legs: DataFrame, paths: FlightTablePaths) -> None:
    """Write dated rows, each exact repeat once, partitioned by year and month.

    Rows without a full date go to the quarantine.  Deduplication shuffles on
    the whole row with map-side partial aggregation, so a row repeated very
    many times is collapsed before it moves.  The distinct rows are then
    range-partitioned on (year, month, hash of the row): the sampled range
    bounds give a busy month as many writer tasks as its size needs, and each
    task writes files for only one or two months.  Partitions present in the
    input replace their old contents (dynamic partition overwrite), so a rerun
    replaces rather than appends, and rows delivered late land in their own
    month.
    """
    laid_out = clean_flight_legs(legs).hint("rebalance", "year", "month")
    (
        laid_out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(paths.flights)
    )
    undated_flight_legs(legs).write.mode("overwrite").parquet(paths.quarantine)


def read_flight_table(spark: SparkSession, paths: FlightTablePaths) -> DataFrame:
    """The stored clean flight table."""
    return spark.read.parquet(paths.flights)


def partition_summary(flight_table: DataFrame) -> DataFrame:
    """Rows per (year, month) partition of the stored table."""
    return flight_table.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))
