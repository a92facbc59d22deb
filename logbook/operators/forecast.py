"""Hourly request forecasts from the rhythm of day and week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logbook.functions.time import hour_start, utc_date

HOUR = 3_600_000_000


def hourly_forecast(requests: DataFrame, days: int = 7) -> DataFrame:
    """Expected and true requests for each UTC hour of the last ``days`` dates, learnt from the dates before.

    An hour is expected to have the mean of its hour of the day, times how busy its weekday is beside the
    mean day.  Weekdays that were seen less than twice count as a mean day.  Hours without requests count
    as 0, from the first date on.  Without earlier dates every forecast is 0; without requests the result is
    empty.  Requests are counted by hour first, and all else works on these counts.

    Columns: event_hour, requests, forecast.
    """
    hours = requests.groupBy(hour_start(F.col("event_time")).alias("event_hour")).agg(F.count("*").alias("n"))
    date = utc_date(F.col("event_hour"))
    span = hours.agg(F.min(date).alias("first"), F.max(date).alias("last")).where("last IS NOT NULL")
    week = F.date_sub("last", days - 1)
    every = span.select(F.explode(F.sequence(F.least("first", week), "last")).alias("date"), week.alias("week")).select(
        "date", "week", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    )
    at = F.timestamp_micros((F.unix_date("date").cast("long") * 24 + F.col("hour")) * HOUR)
    counts = every.withColumn("event_hour", at).join(hours, "event_hour", "left").select(
        "event_hour", "date", "hour", F.weekday("date").alias("weekday"), (F.col("date") < F.col("week")).alias("known"), F.coalesce("n", F.lit(0)).alias("n")
    )

    known = F.when(F.col("known"), F.col("n"))  # no true count of the week itself goes into a forecast

    def mean(*keys: str):
        return F.avg(known).over(Window.partitionBy(*keys))

    seen = F.count(known).over(Window.partitionBy("weekday"))
    rhythm = F.when(seen >= 48, F.coalesce(F.try_divide(mean("weekday"), mean()), F.lit(1.0))).otherwise(1.0)
    expected = counts.select("event_hour", "known", F.col("n").alias("requests"), F.coalesce(mean("hour") * rhythm, F.lit(0.0)).alias("forecast"))
    return expected.where("NOT known").drop("known")
