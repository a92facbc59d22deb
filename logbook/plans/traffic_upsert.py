"""Keep a per-client traffic table current by merging one day of requests at a time.

Merging a day writes one row for each client with requests on that day, and nothing else: the table's other rows stay
as they are.  Merging a day again replaces what it wrote, so it changes nothing, or corrects that day alone
if its requests changed.  A client's current row is put together when the table is read.  So that reading need not go
through every single day, each month's days are also added up once a later month has begun.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbook.plans.positions import missing_path

TRAFFIC = "ip string, requests long, total_bytes long, first_date date, last_date date"


def day_traffic(requests: DataFrame, day: dt.date) -> DataFrame:
    """One day's requests summarised per client (partial aggregation before the shuffle)."""
    return (
        requests.filter(F.col("event_date") == F.lit(day))
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum(F.col("bytes").cast("long")).alias("total_bytes"))
        .withColumn("first_date", F.lit(day))
        .withColumn("last_date", F.lit(day))
    )


def merge_traffic(parts: DataFrame) -> DataFrame:
    """One row per client: counts add up, the range of dates widens."""
    return parts.groupBy("ip").agg(
        F.sum("requests").alias("requests"),
        F.sum("total_bytes").alias("total_bytes"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def _stored(spark: SparkSession, path: str, partitions: str) -> DataFrame:
    """The rows under ``path``, none if nothing is stored there yet."""
    schema = f"{TRAFFIC}, {partitions}"
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as error:
        if not missing_path(error):
            raise
        return spark.createDataFrame([], schema)


def _days(spark: SparkSession, table_path: str) -> DataFrame:
    return _stored(spark, f"{table_path}/days", "month int, day date")


def _months(spark: SparkSession, table_path: str) -> DataFrame:
    return _stored(spark, f"{table_path}/months", "month int")


def _numbers(parts: DataFrame) -> set[int]:
    """The months that ``parts`` has; one number each reaches the driver."""
    return {r.month for r in parts.select("month").distinct().collect()}


def upsert_day(spark: SparkSession, requests: DataFrame, table_path: str, day: dt.date) -> None:
    """Merge ``day``'s requests into the table at ``table_path``, which has one writer at a time.

    If a run stops halfway, merging the same day again completes it.
    """
    month = day.year * 100 + day.month
    day_traffic(requests, day).write.mode("overwrite").parquet(f"{table_path}/days/month={month}/day={day}")
    days = _days(spark, table_path)
    begun, added_up = _numbers(days), _numbers(_months(spark, table_path))
    for due in sorted(m for m in begun if (m < max(begun) and m not in added_up) or (m == month and m in added_up)):
        merge_traffic(days.where(F.col("month") == due)).write.mode("overwrite").parquet(f"{table_path}/months/month={due}")


def current_traffic(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per client with any merged request: ip, requests, total_bytes, first_date, last_date."""
    months = _months(spark, table_path)
    single_days = _days(spark, table_path).where(~F.col("month").isin(_numbers(months)))
    return merge_traffic(months.drop("month").unionByName(single_days.drop("month", "day")))
