"""The log job end to end: raw text lines in, traffic report out, browser counts back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbook.operators.access import format_traffic_report, parse_access_log
from logbook.sources.text import read_log_lines, write_report

FAMILIES = ("ie", "firefox", "other")


def client_traffic_with_browsers(requests: DataFrame) -> DataFrame:
    """Per client: total and mean bytes plus its requests per browser family, in one aggregation."""
    per_client = requests.groupBy("ip").agg(
        F.sum(F.col("bytes").cast("long")).alias("total_bytes"),
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col("browser") == F.lit(b)).cast("long").alias(f"_{b}") for b in FAMILIES],
    )
    return per_client.withColumn("avg_bytes", F.col("total_bytes").cast("double") / F.col("_n"))


def run_log_report(spark: SparkSession, src: str, dst: str, on_malformed: str = "fail") -> DataFrame:
    """Read log text under ``src``, write the per-client report under ``dst``, return browser counts.

    One pass over the input: lines are parsed and aggregated per client
    together with per-client browser counts, and that aggregate (one row per
    client) is checkpointed to the shared checkpoint folder.  The report and
    the family totals are both read from the checkpoint, so the input is
    scanned once and a lost executor does not force a rescan.  The report is
    headerless text, one ``ip,total,mean`` line per client.  A malformed line
    fails the job before anything is written, unless ``on_malformed='drop'``;
    an existing ``dst`` is refused before any work starts.

    Returns one row ``ie, firefox, other``.
    """
    if _path_exists(spark, dst):
        raise FileExistsError(f"report path already exists: {dst}")
    requests = parse_access_log(read_log_lines(spark, src), on_malformed=on_malformed)
    per_client = client_traffic_with_browsers(requests).checkpoint()
    write_report(format_traffic_report(per_client), dst)
    totals = per_client.agg(*[F.coalesce(F.sum(f"_{b}"), F.lit(0)).cast("long").alias(b) for b in FAMILIES]).first()
    return spark.createDataFrame([tuple(int(totals[b]) for b in FAMILIES)], "ie long, firefox long, other long")


def _path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path`` (listing it as text reads no data)."""
    try:
        spark.read.text(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise
    return True
