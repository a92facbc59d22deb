"""How clients move through the site and come back to it, over the typed request table.

A client may send any share of all requests.  Its requests are therefore put in order within short
slices of time, and only one row for each slice is ordered over a whole client.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logbook.functions.time import utc_date
from logbook.operators.requests import SESSION_GAP_SECONDS, request_target

#: Microseconds.
DAY = 24 * 60 * 60 * 1_000_000
NO_REFERRER = ("", "-")


def page_transitions(requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, slice_seconds: int = 300) -> DataFrame:
    """How often each resource is requested right after each other one within a visit, and by how many clients.

    A visit is a client's requests with at most ``gap_seconds`` between one and the next.  Requests
    that name no resource are passed over, but keep their visit together.  Equal times are ordered
    by file name and line.  Steps inside a slice of ``slice_seconds`` (at most ``gap_seconds``) come
    from a window over that slice.  A slice's first resource follows the last one of the visit's
    earlier slices, which takes only one row for each slice.

    Columns: from_target, to_target, steps, clients.
    """
    if slice_seconds > gap_seconds:
        raise ValueError("a slice must not be longer than the gap that ends a visit")
    placed = requests.select(
        "ip", "event_time", "file_name", "line_no",
        request_target(F.col("request")).alias("target"),
        F.floor(F.unix_micros("event_time") / F.lit(slice_seconds * 1_000_000)).alias("_slice"),
    )
    in_slice = "IGNORE NULLS OVER (PARTITION BY ip, _slice ORDER BY event_time, file_name, line_no)"
    ordered = placed.select(
        "ip", "_slice", "event_time", "target",
        F.expr(f"lag(target) {in_slice}").alias("_before"),
        F.expr(f"lead(target) {in_slice}").alias("_after"),
    )
    inside = ordered.where("target IS NOT NULL AND _after IS NOT NULL").select(
        "ip", F.col("target").alias("from_target"), F.col("_after").alias("to_target")
    )

    slices = ordered.groupBy("ip", "_slice").agg(
        F.min("event_time").alias("_start"),
        F.max("event_time").alias("_end"),
        F.max(F.when(F.col("_before").isNull(), F.col("target"))).alias("to_target"),
        F.max(F.when(F.col("_after").isNull(), F.col("target"))).alias("_last"),
    )
    by_time = Window.partitionBy("ip").orderBy("_slice")
    quiet = F.unix_micros("_start") - F.unix_micros(F.lag("_end").over(by_time))
    visits = slices.withColumn("_new", (F.coalesce(quiet, F.lit(0)) > gap_seconds * 1_000_000).cast("int")).withColumn(
        "_visit", F.sum("_new").over(by_time)
    )
    earlier = Window.partitionBy("ip", "_visit").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    across = visits.select("ip", F.last("_last", ignorenulls=True).over(earlier).alias("from_target"), "to_target").dropna()

    steps = inside.unionByName(across).groupBy("from_target", "to_target", "ip").agg(F.count("*").alias("steps"))
    return steps.groupBy("from_target", "to_target").agg(F.sum("steps").alias("steps"), F.count("*").alias("clients"))


def client_retention(requests: DataFrame) -> DataFrame:
    """Of the clients first seen on a day, how many sent requests on that and each later day.

    Requests are reduced to the days on which each client was seen before they are compared.
    Columns: cohort_date, days_later, clients, share (of the day's new clients).
    """
    days = requests.select("ip", "event_date").distinct()
    first = F.min("event_date").over(Window.partitionBy("ip"))
    seen = days.select(first.alias("cohort_date"), F.date_diff("event_date", first).alias("days_later"))
    counts = seen.groupBy("cohort_date", "days_later").agg(F.count("*").alias("clients"))
    # Every client is seen on its first day, so that day's count is the largest and the cohort's size.
    return counts.withColumn("share", F.col("clients") / F.max("clients").over(Window.partitionBy("cohort_date")))


def broken_links(requests: DataFrame) -> DataFrame:
    """Missing resources (status 404) by the page that links to them, as the client named it.

    Requests that name no resource or no linking page are left out.  Counts are made for each client
    first, so that a link which very many requests follow is reduced before it is grouped.
    Columns: target, referrer, requests, clients, last_seen.
    """
    missing = requests.where((F.col("status") == 404) & ~F.col("referrer").isin(*NO_REFERRER))
    links = missing.select(request_target(F.col("request")).alias("target"), "referrer", "ip", "event_time").dropna(subset=["target"])
    per_client = links.groupBy("target", "referrer", "ip").agg(F.count("*").alias("requests"), F.max("event_time").alias("last_seen"))
    return per_client.groupBy("target", "referrer").agg(
        F.sum("requests").alias("requests"), F.count("*").alias("clients"), F.max("last_seen").alias("last_seen")
    )


def peak_concurrent_visits(visits: DataFrame) -> DataFrame:
    """The most visits that go on at one moment of each UTC date, and when that is first so.

    ``visits`` has session_start and session_end, both part of the visit; one that spans midnight counts on
    every date it touches.  Starts and ends are added up minute by minute: only a date's minutes are put in
    order as a whole, and within a minute only its own starts and ends.

    Columns: visit_date, visits (that touch the date), peak_visits, peak_at.
    """
    midnight = F.unix_date("visit_date").cast("long") * DAY
    start, end = F.unix_micros("session_start"), F.unix_micros("session_end")
    dates = F.sequence(utc_date(F.col("session_start")), utc_date(F.col("session_end")))
    on_date = visits.select(start.alias("start"), end.alias("end"), F.explode(dates).alias("visit_date"))
    per_date = on_date.groupBy("visit_date").agg(F.count("*").alias("visits"))

    first = F.struct(F.greatest("start", midnight).alias("at"), F.lit(1).alias("change"))
    # A visit has ended one microsecond after its last moment.
    last = F.struct((F.col("end") + 1).alias("at"), F.lit(-1).alias("change"))
    changes = on_date.select("visit_date", F.inline(F.array(first, last))).where(F.col("at") < midnight + DAY)
    moments = changes.groupBy("visit_date", F.floor(F.col("at") / (60 * 1_000_000)).alias("minute"), "at").agg(F.sum("change").alias("change"))
    minutes = moments.groupBy("visit_date", "minute").agg(F.sum("change").alias("change"))
    earlier = Window.partitionBy("visit_date").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = minutes.select("visit_date", "minute", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    inside = F.sum("change").over(Window.partitionBy("visit_date", "minute").orderBy("at"))
    levels = moments.withColumn("inside", inside).join(before, ["visit_date", "minute"])
    peak = levels.groupBy("visit_date").agg(F.max(F.struct((F.col("before") + F.col("inside")).alias("n"), (-F.col("at")).alias("sooner"))).alias("peak"))
    return per_date.join(peak, "visit_date").select(
        "visit_date", "visits", F.col("peak.n").alias("peak_visits"), F.timestamp_micros(-F.col("peak.sooner")).alias("peak_at")
    )
