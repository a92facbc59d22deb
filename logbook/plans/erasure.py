"""Erase everything that the request table and the quarantine hold about given clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbook.plans.access_ingest import IngestPaths, read_quarantine, read_requests
from logbook.plans.workspace import stored


def _overwrite(rows: DataFrame, path: str) -> None:
    """Replaces a table by some of its own rows, which are stored elsewhere first, since Spark clears the path before it writes."""
    stored(rows, "remaining").write.mode("overwrite").parquet(path)


def erase_clients(spark: SparkSession, paths: IngestPaths, clients: list[str]) -> DataFrame:
    """Removes the rows of ``clients`` and counts, for each date and for the quarantine, rows erased and remaining.

    A request is erased if its ip equals a client, and a quarantined line if its text up to the first blank
    does.  Only dates with such requests are written anew, so a second run changes nothing, and a run that
    stopped halfway is completed by the next.  The index of stored positions stays, so that lines delivered
    again later don't bring a client back.  Copies in the folders that earlier jobs left under
    ``spark.checkpoint.dir`` are not touched.

    Columns: stored_in ('requests' or 'quarantine'), event_date (null for the quarantine), erased, remaining.
    """
    requests, quarantine = read_requests(spark, paths), read_quarantine(spark, paths)
    listed = F.coalesce(F.col("ip").isin(clients), F.lit(False))
    line_listed = F.coalesce(F.substring_index("value", " ", 1).isin(clients), F.lit(False))

    def counted(rows: DataFrame, found) -> DataFrame:
        return rows.agg(F.count_if(found).alias("erased"), F.count_if(~found).alias("remaining"))

    per_date = counted(requests.groupBy("event_date"), listed).select(F.lit("requests").alias("stored_in"), "event_date", "erased", "remaining")
    lines = counted(quarantine, line_listed).select(F.lit("quarantine").alias("stored_in"), F.lit(None).cast("date").alias("event_date"), "erased", "remaining")
    report = stored(per_date.union(lines), "erasure-report")

    touched = {r.event_date: r.remaining for r in report.where("stored_in = 'requests' AND erased > 0").collect()}  # one row for each date
    kept = [day for day, remaining in touched.items() if remaining]
    if kept:
        rest = stored(requests.where(F.col("event_date").isin(kept) & ~listed), "remaining").hint("rebalance", "event_date")
        rest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(paths.requests)
    for day in touched.keys() - kept:  # a date without any rows left is no partition that Spark would replace
        requests.where("false").drop("event_date").write.mode("overwrite").parquet(f"{paths.requests}/event_date={day}")
    if not report.where("stored_in = 'quarantine' AND erased > 0").isEmpty():
        _overwrite(quarantine.where(~line_listed), paths.quarantine)
    return report
