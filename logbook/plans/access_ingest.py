"""Load raw access lines into a typed, date-partitioned request table, with a quarantine."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbook.operators.access import (
    POSITION,
    REQUEST_COLUMNS,
    classified_lines,
    first_deliveries,
)
from logbook.plans.positions import BUCKET, PositionIndex, file_bucket, missing_path
from logbook.plans.workspace import stored


# The stored columns, named so that a table without any rows can be read.
REQUEST_SCHEMA = """file_name string, line_no long, received_at timestamp, ip string, event_time timestamp,
    event_date date, request string, status int, size string, bytes int, referrer string, agent string, browser string"""
QUARANTINE_SCHEMA = "file_name string, line_no long, received_at timestamp, value string"


@dataclass(frozen=True)
class IngestPaths:
    """Locations of the request table and the quarantine table; the index of stored positions lies beside the former."""

    requests: str
    quarantine: str

    @property
    def positions(self) -> str:
        return f"{self.requests.rstrip('/')}-positions"


def _write(lines: DataFrame, paths: IngestPaths, mode: str) -> None:
    """Parses lines once, into a stored table that both writes read.

    Requests are dealt out by date before they are written.  Adaptive execution then splits a busy day
    over many tasks and joins quiet ones, so neither skew nor a flood of small files follows.
    """
    parsed = stored(classified_lines(lines), "classified-lines")
    requests = parsed.where(~F.col("unread")).select(*REQUEST_COLUMNS).hint("rebalance", "event_date")
    requests.write.mode(mode).partitionBy("event_date").parquet(paths.requests)
    parsed.where("unread").select(*POSITION, "received_at", "value").write.mode(mode).parquet(paths.quarantine)


def ingest_access_log(access_lines: DataFrame, paths: IngestPaths) -> None:
    """Full load: first deliveries, parsed and typed, written partitioned by event_date.

    Lines that fail the grammar or whose time cannot be read go to the
    quarantine with their four original columns.  Both tables are overwritten,
    so a rerun over the same input leaves the same tables.
    """
    PositionIndex(access_lines.sparkSession, paths.positions).mark(whole=False)
    _write(first_deliveries(access_lines), paths, "overwrite")


def ingest_increment(increment: DataFrame, paths: IngestPaths, spark: SparkSession) -> None:
    """Append one increment of delivered lines, skipping positions already stored.

    The increment's own re-deliveries are resolved first (earliest delivery,
    then smallest text).  Positions already in the request table or the
    quarantine are then left out, so replaying an increment, or a re-delivery
    arriving in a later increment, adds nothing.  New well-formed lines are
    appended to the request table and the rest to the quarantine.

    Stored positions are looked up in an index, of which only the increment's
    files are read.  After an increment that stopped halfway, and after a full
    load, the next one builds the index from the two tables.
    """
    index = PositionIndex(spark, paths.positions)
    index.begin(_stored(spark, paths))
    first = stored(first_deliveries(increment).withColumn(BUCKET, file_bucket()), "increment")
    new = stored(index.unseen(first), "new-lines")
    _write(new.drop(BUCKET), paths, "append")
    index.end(new)


def _stored(spark: SparkSession, paths: IngestPaths) -> list[DataFrame]:
    """The request table and the quarantine, as far as they exist."""
    tables = []
    for path, schema in ((paths.requests, REQUEST_SCHEMA), (paths.quarantine, QUARANTINE_SCHEMA)):
        try:
            tables.append(spark.read.schema(schema).parquet(path))
        except Exception as error:  # before the first increment
            if not missing_path(error):
                raise
    return tables


def read_requests(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The stored request table, columns in their documented order."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(paths.requests).select(*REQUEST_COLUMNS)


def read_quarantine(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The stored quarantine: file_name, line_no, received_at, value."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(paths.quarantine)


def event_dates(requests: DataFrame) -> DataFrame:
    """The distinct event dates of a request table, for day-by-day processing."""
    return requests.select("event_date").distinct().orderBy(F.asc("event_date"))
