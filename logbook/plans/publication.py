"""Publish daily traffic figures night by night, with corrections when late lines arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbook.functions.time import utc_date
from logbook.plans.positions import missing_path

SCHEMA = "event_date date, revision int, requests long, total_bytes long, run_date date"
COLUMNS = ["run_date", "event_date", "revision", "requests", "total_bytes"]


def read_publications(spark: SparkSession, path: str) -> DataFrame:
    """Every publication so far: ``run_date, event_date, revision, requests, total_bytes``."""
    return spark.read.schema(SCHEMA).parquet(path).select(*COLUMNS)


def publish_night(requests: DataFrame, path: str, run_date: dt.date) -> None:
    """Publishes the figures of every event date that gained requests since the run before.

    A date's figures are those of its last publication and the requests received since, so a night costs its
    own requests and not the history.  ``revision`` counts a date's publications from 0.  Each night writes
    its own partition; earlier ones never change, and running a night again writes the same rows.  Nights
    are to be run in order; one that was left out is made up for by the next.
    """
    spark = requests.sparkSession
    try:
        earlier = read_publications(spark, path).where(F.col("run_date") < F.lit(run_date))
        last_run = earlier.agg(F.max("run_date")).first()[0]
    except Exception as error:  # before the first night
        if not missing_path(error):
            raise
        earlier, last_run = spark.createDataFrame([], SCHEMA), None

    received = utc_date(F.col("received_at"))
    new = requests.where((received <= F.lit(run_date)) & (F.lit(last_run is None) | (received > F.lit(last_run))))
    gained = new.groupBy("event_date").agg(F.count("*").alias("more"), F.sum(F.col("bytes").cast("long")).alias("more_bytes"))
    known = earlier.groupBy("event_date").agg(F.max(F.struct("revision", "requests", "total_bytes")).alias("last"))
    tonight = gained.join(known, "event_date", "left").select(
        "event_date",
        (F.coalesce("last.revision", F.lit(-1)) + 1).alias("revision"),
        (F.coalesce("last.requests", F.lit(0)) + F.col("more")).alias("requests"),
        (F.coalesce("last.total_bytes", F.lit(0)) + F.col("more_bytes")).alias("total_bytes"),
    )
    # One row for each event date, so one file is enough.
    tonight.coalesce(1).write.mode("overwrite").parquet(f"{path}/run_date={run_date}")
