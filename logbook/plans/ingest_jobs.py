"""Jobs that land the stored tables as clean, partitioned tables under the shared folder.

Each run writes into a new folder under ``spark.checkpoint.dir`` and returns
what it wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbook.functions.time import utc_date
from logbook.operators.flight_stats import clean_flight_legs
from logbook.plans.access_ingest import IngestPaths, event_dates, ingest_access_log, read_requests
from logbook.plans.erasure import erase_clients
from logbook.plans.flight_ingest import FlightTablePaths, ingest_flight_legs, partition_summary, read_flight_table
from logbook.plans.flight_tables import audit_flights, flight_details, read_flight_details, write_flight_details
from logbook.plans.publication import publish_night, read_publications
from logbook.plans.traffic_upsert import current_traffic, upsert_day
from logbook.plans.workspace import new_run_dir
from logbook.sources.tables import read_table


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load access_lines into a date-partitioned request table (and quarantine); return the table."""
    run = new_run_dir(spark, "access_log_ingest")
    paths = IngestPaths(requests=f"{run}/requests", quarantine=f"{run}/quarantine")
    ingest_access_log(read_table(spark, data_dir, "access_lines"), paths)
    return read_requests(spark, paths)


def flight_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land flight_legs as a clean table partitioned by year and month; return rows per partition."""
    run = new_run_dir(spark, "flight_table_ingest")
    paths = FlightTablePaths(flights=f"{run}/flights", quarantine=f"{run}/quarantine")
    ingest_flight_legs(read_table(spark, data_dir, "flight_legs"), paths)
    return partition_summary(read_flight_table(spark, paths))


def flight_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside the on-time records that break a rule; return the number of them by rule."""
    return audit_flights(read_table(spark, data_dir, "flight_legs"), f"{new_run_dir(spark, 'flight_record_audit')}/rejects")


def flight_details_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned flights with carrier and airport names as a table; return the table."""
    details = flight_details(
        clean_flight_legs(read_table(spark, data_dir, "flight_legs")),
        read_table(spark, data_dir, "carrier_ref"),
        read_table(spark, data_dir, "airport_ref"),
    )
    path = f"{new_run_dir(spark, 'flight_details_table')}/flights"
    write_flight_details(details, path)
    return read_flight_details(spark, path, details.columns)


def client_traffic_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest access_lines, then merge each day's requests in date order into the client table."""
    run = new_run_dir(spark, "client_traffic_upsert")
    paths = IngestPaths(requests=f"{run}/requests", quarantine=f"{run}/quarantine")
    ingest_access_log(read_table(spark, data_dir, "access_lines"), paths)
    requests = read_requests(spark, paths)
    table = f"{run}/client_traffic"
    for row in event_dates(requests).toLocalIterator():
        upsert_day(spark, requests, table, row["event_date"])
    return current_traffic(spark, table)


def _ingested(spark: SparkSession, data_dir: str, run: str) -> IngestPaths:
    paths = IngestPaths(requests=f"{run}/requests", quarantine=f"{run}/quarantine")
    ingest_access_log(read_table(spark, data_dir, "access_lines"), paths)
    return paths


def nightly_traffic_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily traffic after each date on which lines arrived; return all publications."""
    run = new_run_dir(spark, "nightly_traffic_publication")
    requests = read_requests(spark, _ingested(spark, data_dir, run))
    nights = requests.select(utc_date(F.col("received_at")).alias("night")).distinct().orderBy("night")
    for row in nights.collect():  # one row for each date
        publish_night(requests, f"{run}/published", row["night"])
    return read_publications(spark, f"{run}/published")


def client_data_erasure(spark: SparkSession, data_dir: str, clients: tuple[str, ...] = ("ip1",)) -> DataFrame:
    """Erase all that is stored about some clients; return how many rows went and how many stay."""
    return erase_clients(spark, _ingested(spark, data_dir, new_run_dir(spark, "client_data_erasure")), list(clients))


def clean_flight_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned on-time rows (dated, exact repeats once), without writing them."""
    return clean_flight_legs(read_table(spark, data_dir, "flight_legs"))
