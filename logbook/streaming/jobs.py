"""Streaming jobs: each builds on a streaming DataFrame and starts a restartable query.

``start_*`` functions take the streaming input, a checkpoint folder (the
query's progress and state) and the output table's path, and return the
started :class:`~pyspark.sql.streaming.StreamingQuery`.  With
``available_now=True`` the query processes what has arrived and stops, which
is how scheduled incremental runs use it; otherwise it runs continuously with
``trigger_interval``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logbook.operators.access import POSITION, first_deliveries, parse_access_log, typed_requests
from logbook.operators.requests import SESSION_GAP_SECONDS
from logbook.plans.access_ingest import IngestPaths, ingest_increment
from logbook.streaming.tables import append_new_positions, bucketed, read_keyed, upsert_by_key


def _writer(stream: DataFrame, checkpoint: str, available_now: bool, trigger_interval: str):
    w = stream.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger_interval)


def start_keyed_upsert(
    aggregate: DataFrame,
    keys: list[str],
    table: str,
    checkpoint: str,
    available_now: bool = True,
    trigger_interval: str = "1 minute",
) -> StreamingQuery:
    """Run a streaming aggregation in update mode, keeping its current rows in ``table``.

    Each micro-batch carries the new totals of the keys it changed.  ``keys`` may be empty for an
    aggregation of one row.  Read the table with :func:`~logbook.streaming.tables.read_keyed`.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, table, keys, batch_id)

    return _writer(aggregate, checkpoint, available_now, trigger_interval).outputMode("update").foreachBatch(merge).start()


# On-time records.


def carrier_counts(legs: DataFrame) -> DataFrame:
    """Running flights per carrier code (every delivered row counts)."""
    return legs.groupBy(F.col("unique_carrier").alias("carrier_code")).agg(F.count(F.lit(1)).alias("flights"))


def airport_month_movements(legs: DataFrame) -> DataFrame:
    """Running movements per (year, month, iata) over dated rows; late rows update their own month."""
    dated = legs.filter(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day_of_month").isNotNull())
    moves = dated.select("year", "month", F.explode(F.array("origin", "dest")).alias("iata"))
    return moves.groupBy("year", "month", "iata").agg(F.count(F.lit(1)).alias("movements"))


# Access lines.


def browser_totals(lines: DataFrame) -> DataFrame:
    """Running requests per browser family as one row (malformed lines dropped, re-deliveries counted)."""
    requests = parse_access_log(lines, on_malformed="drop")
    return requests.agg(
        *[F.count_if(F.col("browser") == F.lit(b)).cast("long").alias(b) for b in ("ie", "firefox", "other")]
    )


def client_byte_totals(lines: DataFrame) -> DataFrame:
    """Running bytes and requests per client (malformed lines dropped, re-deliveries counted)."""
    requests = parse_access_log(lines, on_malformed="drop")
    return requests.groupBy("ip").agg(
        F.sum(F.col("bytes").cast("long")).alias("total_bytes"), F.count(F.lit(1)).alias("requests")
    )


def client_traffic_view(totals: DataFrame) -> DataFrame:
    """Per-client totals as ``ip, total_bytes, avg_bytes``."""
    return totals.select("ip", "total_bytes", (F.col("total_bytes").cast("double") / F.col("requests")).alias("avg_bytes"))


def hourly_requests(first_lines: DataFrame, lateness: str = "72 hours") -> DataFrame:
    """Requests and bytes per one-hour event-time window; lines up to ``lateness`` behind still count.

    ``first_lines`` is a stream of first deliveries (:func:`stream_first_deliveries`), so that
    re-delivered lines don't count again.
    """
    requests = typed_requests(first_lines).withWatermark("event_time", lateness)
    per_window = requests.groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum(F.col("bytes").cast("long")).alias("total_bytes")
    )
    return per_window.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "requests", "total_bytes"
    )


def start_late_line_filter(
    first_lines: DataFrame,
    table: str,
    checkpoint: str,
    lateness: str = "1 hour",
    available_now: bool = True,
    trigger_interval: str = "1 minute",
) -> StreamingQuery:
    """Hourly counts that drop lines arriving more than ``lateness`` behind the event-time watermark.

    Runs in append mode: an hour's row is written once the watermark passes
    the end of the hour, and lines for closed hours are discarded.  The hours
    still open when the input ends are not written.  State is bounded by the
    watermark; ``first_lines`` is a stream of first deliveries.
    """
    stream = hourly_requests(first_lines, lateness)
    return _writer(stream, checkpoint, available_now, trigger_interval).outputMode("append").format("parquet").option(
        "path", table
    ).start()


def session_slices(first_lines: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Running per (ip, gap-long time slice) summaries of a stream of first deliveries."""
    requests = typed_requests(first_lines)
    gap_us = gap_seconds * 1_000_000
    return (
        requests.select(
            "ip", "event_time", "bytes", F.floor(F.unix_micros("event_time") / F.lit(gap_us)).alias("slice")
        )
        .groupBy("ip", "slice")
        .agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            F.count(F.lit(1)).alias("requests"),
            F.sum(F.col("bytes").cast("long")).alias("total_bytes"),
        )
    )


def start_session_slices(
    first_lines: DataFrame,
    table: str,
    checkpoint: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    available_now: bool = True,
    trigger_interval: str = "1 minute",
) -> StreamingQuery:
    """Keep client sessions current as slice summaries, one row per client and gap-long slice.

    The state grows with active time, not with requests.  :func:`read_sessions` joins the slices up.
    """
    slices = session_slices(first_lines, gap_seconds)
    return start_keyed_upsert(slices, ["ip", "slice"], table, checkpoint, available_now, trigger_interval)


def read_sessions(spark: SparkSession, table: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """All sessions so far, from the table kept by :func:`start_session_slices`."""
    return sessions_of(read_keyed(spark, table, ["ip", "slice"]), gap_seconds)


def sessions_of(slices: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions ``ip, session_start, session_end, requests, total_bytes`` from slice summaries."""
    gap_us = gap_seconds * 1_000_000
    w = Window.partitionBy("ip").orderBy("slice")
    marked = slices.withColumn(
        "_new",
        F.coalesce(
            (F.unix_micros("first") - F.unix_micros(F.lag("last").over(w)) > F.lit(gap_us)).cast("int"), F.lit(1)
        ),
    ).withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return marked.groupBy("ip", "_session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("requests").alias("requests"),
        F.sum("total_bytes").alias("total_bytes"),
    ).drop("_session")


def start_first_deliveries(
    lines: DataFrame, table: str, checkpoint: str, available_now: bool = True, trigger_interval: str = "1 minute"
) -> StreamingQuery:
    """Pass each file position once, at its first delivery, appending to ``table``.

    Each micro-batch is resolved exactly (earliest delivery, then smallest
    text), and positions already in ``table`` are skipped, so re-deliveries
    however late, and replays of a batch after a failure, add nothing.
    """
    def append_new(batch: DataFrame, _batch_id: int) -> None:
        first = first_deliveries(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            append_new_positions(first, table)
        finally:
            first.unpersist()

    return _writer(lines, checkpoint, available_now, trigger_interval).foreachBatch(append_new).start()


def read_first_deliveries(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The table kept by :func:`start_first_deliveries` from lines of ``schema``."""
    return spark.read.schema(bucketed(schema)).parquet(table).select(*POSITION, "received_at", "value")


def stream_first_deliveries(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The same table as a stream, for jobs that must count every line once."""
    return spark.readStream.schema(bucketed(schema)).parquet(table).select(*POSITION, "received_at", "value")


def start_incremental_ingest(
    lines: DataFrame, paths: IngestPaths, checkpoint: str, available_now: bool = True, trigger_interval: str = "1 minute"
) -> StreamingQuery:
    """Ingest arriving lines into the date-partitioned request table and the quarantine.

    Each micro-batch is one increment of :func:`~logbook.plans.access_ingest.ingest_increment`:
    positions already stored are ignored, new lines are appended.
    """
    def ingest(batch: DataFrame, _batch_id: int) -> None:
        ingest_increment(batch, paths, batch.sparkSession)

    return _writer(lines, checkpoint, available_now, trigger_interval).foreachBatch(ingest).start()
