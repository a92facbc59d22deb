"""Access-log operators: parse, clean, deduplicate and summarise raw log lines.

Inputs are DataFrames with a ``value`` column holding one raw line each; any
other columns (file name, line number, delivery time) are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbook.functions.access import (
    browser_family,
    event_time_from_log,
    field_of,
    line_fields,
    response_bytes,
    well_formed,
)
from logbook.functions.text import jvm_double_text
from logbook.functions.time import utc_date
from logbook.functions.validity import keep_valid

POSITION = ["file_name", "line_no"]

REQUEST_COLUMNS = [
    "file_name",
    "line_no",
    "received_at",
    "ip",
    "event_time",
    "event_date",
    "request",
    "status",
    "size",
    "bytes",
    "referrer",
    "agent",
    "browser",
]


def _carried(lines: DataFrame) -> list[str]:
    return [c for c in lines.columns if c != "value"]


def _matched(lines: DataFrame) -> DataFrame:
    """Adds ``_line``, the fields of each line; the generator keeps the match from being repeated."""
    return lines.select("*", F.explode(F.array(line_fields("value"))).alias("_line"))


def parse_access_log(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Turn raw lines into requests: ``ip, size, bytes, agent, browser``.

    Columns other than ``value`` are kept in front.  A line that does not match
    the whole grammar fails the job; ``on_malformed='drop'`` drops it instead.
    """
    valid = keep_valid(_matched(lines), F.col("_line").isNotNull(), on_malformed, "log line", F.col("value"))
    requests = valid.select(
        *_carried(lines),
        field_of("_line", "ip").alias("ip"),
        field_of("_line", "size").alias("size"),
        field_of("_line", "agent").alias("agent"),
    )
    return with_browser(with_response_bytes(requests)).select(
        *_carried(lines), "ip", "size", "bytes", "agent", "browser"
    )


def with_response_bytes(requests: DataFrame) -> DataFrame:
    """Add ``bytes``: the size token as a 32-bit integer, 0 when it is not one."""
    return requests.withColumn("bytes", response_bytes("size"))


def with_browser(requests: DataFrame) -> DataFrame:
    """Add ``browser``: 'ie', 'firefox' or 'other' from the agent (case-sensitive, MSIE first)."""
    return requests.withColumn("browser", browser_family("agent"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Every line that fails the log grammar, all columns unchanged (the quarantine)."""
    return lines.filter(~well_formed("value"))


def first_deliveries(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): the earliest delivery of that position.

    Among copies delivered at the same earliest time, the smallest text in
    binary order wins, so the result does not depend on input order.  This is a
    grouped ``min`` with map-side partial aggregation, so a position delivered
    many times is collapsed before the shuffle.
    """
    first = lines.groupBy(*POSITION).agg(F.min(F.struct("received_at", "value")).alias("_first"))
    return first.select(*POSITION, F.col("_first.received_at").alias("received_at"), F.col("_first.value").alias("value"))


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed request fields, from one pass of the grammar.

    Columns: the carried columns, then ip, event_time (UTC instant of the local
    time minus its offset), event_date (its UTC date), request (without
    quotes), status (int), size, bytes, referrer, agent and browser, and last
    ``unread``.  ``unread`` is true where the line fails the grammar or has no
    real time; such a line keeps its text in ``value``, which is null elsewhere.
    """
    fields = _matched(lines).select(
        *_carried(lines),
        "value",
        "_line",
        event_time_from_log(field_of("_line", "time"), field_of("_line", "offset")).alias("event_time"),
    )
    unread = F.col("_line").isNull() | F.col("event_time").isNull()
    return fields.select(
        *_carried(lines),
        field_of("_line", "ip").alias("ip"),
        "event_time",
        utc_date(F.col("event_time")).alias("event_date"),
        field_of("_line", "request").alias("request"),
        field_of("_line", "status").try_cast("int").alias("status"),
        field_of("_line", "size").alias("size"),
        response_bytes(field_of("_line", "size")).alias("bytes"),
        field_of("_line", "referrer").alias("referrer"),
        field_of("_line", "agent").alias("agent"),
        browser_family(field_of("_line", "agent")).alias("browser"),
        F.when(unread, F.col("value")).alias("value"),
        unread.alias("unread"),
    )


def typed_requests(lines: DataFrame) -> DataFrame:
    """The readable lines as requests, with the columns of :func:`classified_lines` up to ``browser``."""
    return classified_lines(lines).where(~F.col("unread")).drop("value", "unread")


def unreadable_lines(lines: DataFrame) -> DataFrame:
    """Lines that fail the grammar or whose time is not a real ``dd/Mon/yyyy:HH:MM:SS`` time."""
    return classified_lines(lines).where("unread").select(*lines.columns)


def ingested_requests(access_lines: DataFrame) -> DataFrame:
    """The request table a full ingest writes: first deliveries, parsed and typed."""
    return typed_requests(first_deliveries(access_lines)).select(*REQUEST_COLUMNS)


def traffic_by_client(requests: DataFrame) -> DataFrame:
    """Total (64-bit) and mean response bytes per client: ``ip, total_bytes, avg_bytes``.

    Requests whose size became 0 add nothing to the total but count in the mean.
    """
    per_client = requests.groupBy("ip").agg(
        F.sum(F.col("bytes").cast("long")).alias("total_bytes"), F.count(F.lit(1)).alias("_n")
    )
    return per_client.select(
        "ip", "total_bytes", (F.col("total_bytes").cast("double") / F.col("_n")).alias("avg_bytes")
    )


def format_traffic_report(traffic: DataFrame) -> DataFrame:
    """Render each client as the text line ``ip,total,mean`` (mean as the JVM prints a double)."""
    return traffic.select(
        F.concat_ws(
            ",", F.col("ip"), F.col("total_bytes").cast("string"), jvm_double_text(F.col("avg_bytes"))
        ).alias("value")
    )


def browser_counts(requests: DataFrame) -> DataFrame:
    """Requests per browser family as one row ``ie, firefox, other`` (zeros on empty input)."""
    return requests.agg(*_family_counts(F.col("browser")))


def _family_counts(browser) -> list:
    return [
        F.count_if(browser == F.lit(name)).cast("long").alias(name) for name in ("ie", "firefox", "other")
    ]
