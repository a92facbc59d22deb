"""Tables that are written from the on-time records: the audit's rejects and the table with all names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbook.operators.flight_audit import rule_breakers, violations

PLACE = ["airport", "city", "state", "country"]


def audit_flights(legs: DataFrame, path: str) -> DataFrame:
    """Writes every record that breaks a rule to ``path``, with the rules it breaks, and counts them by rule.

    The records are read once; the counts come from what was written.
    """
    breakers = rule_breakers(legs)
    breakers.write.mode("overwrite").parquet(path)
    return violations(legs.sparkSession.read.schema(breakers.schema).parquet(path))


def one_entry(table: DataFrame, code: str, values: list[str]) -> DataFrame:
    """One row for each code of a list: the first by ``values`` in turn, nulls last.

    All values come from the same row, so a code that is listed twice never mixes two entries.
    """
    order = [c for v in values for c in (F.col(v).isNull().alias(f"no_{v}"), F.col(v))]
    return table.groupBy(code).agg(F.min(F.struct(*order)).alias("entry")).select(code, *(f"entry.{v}" for v in values))


def flight_details(legs: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """``legs`` with carrier_name and both airports' names and places; unlisted codes have nulls.

    Every lookup has one row for each code, so no flight is lost or multiplied.
    """
    names = one_entry(carriers, "code", ["description"]).toDF("unique_carrier", "carrier_name")
    places = one_entry(airports, "iata", PLACE)
    found = legs.join(names, "unique_carrier", "left")
    for end in ("origin", "dest"):
        found = found.join(places.toDF(end, *(f"{end}_{p}" for p in PLACE)), end, "left")
    return found.select(*legs.columns, "carrier_name", *(f"{end}_{p}" for end in ("origin", "dest") for p in PLACE))


def write_flight_details(details: DataFrame, path: str) -> None:
    """Writes the table partitioned by year and month; a rerun replaces the months that it holds.

    Rows are dealt out by month.  Adaptive execution splits busy months and joins quiet ones.
    """
    laid_out = details.hint("rebalance", "year", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    laid_out.partitionBy("year", "month").parquet(path)


def read_flight_details(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The stored table with its columns in the given order."""
    return spark.read.parquet(path).select(*columns)
