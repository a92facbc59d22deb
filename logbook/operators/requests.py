"""Analytics over the typed request table (see :func:`logbook.operators.access.typed_requests`).

Every summary is a grouped aggregation with map-side partial aggregation, so a
client or hour holding a large share of all requests is collapsed before any
shuffle.  Rankings use ``orderBy().limit()``, which Spark runs as a distributed
top-k, and per-group rankings are done in two salted stages so that no group is
sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logbook.functions.access import well_formed
from logbook.functions.time import hour_start

SESSION_GAP_SECONDS = 30 * 60


def _n() -> Column:
    return F.count(F.lit(1))


def _bytes_sum() -> Column:
    return F.sum(F.col("bytes").cast("long"))


def _ranked_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows by ``order`` with a gap-free ``rank`` column starting at 1.

    The limit runs as a distributed top-k; only the k survivors are numbered.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def requests_by_status(requests: DataFrame) -> DataFrame:
    """Requests and bytes per HTTP status: ``status, requests, total_bytes``."""
    return requests.groupBy("status").agg(_n().alias("requests"), _bytes_sum().alias("total_bytes"))


def hourly_traffic(requests: DataFrame) -> DataFrame:
    """Requests, bytes and distinct clients per UTC hour of event time."""
    return (
        requests.withColumn("event_hour", hour_start(F.col("event_time")))
        .groupBy("event_hour")
        .agg(_n().alias("requests"), _bytes_sum().alias("total_bytes"), F.count_distinct("ip").alias("clients"))
    )


def daily_client_traffic(requests: DataFrame) -> DataFrame:
    """Requests and bytes per client per UTC day: ``event_date, ip, requests, total_bytes``."""
    return requests.groupBy("event_date", "ip").agg(_n().alias("requests"), _bytes_sum().alias("total_bytes"))


def top_clients_by_bytes(requests: DataFrame, k: int = 10) -> DataFrame:
    """The k clients that received the most bytes: ``rank, ip, total_bytes, requests``."""
    per_client = requests.groupBy("ip").agg(_bytes_sum().alias("total_bytes"), _n().alias("requests"))
    top = _ranked_top(per_client, [F.desc("total_bytes"), F.asc("ip")], k)
    return top.select("rank", "ip", "total_bytes", "requests")


def request_target(request: Column) -> Column:
    """The request text between its first and last space; null with fewer than two spaces."""
    first = F.instr(request, " ")
    last = F.length(request) - F.instr(F.reverse(request), " ") + F.lit(1)
    return F.when((first > 0) & (last > first), F.substring(request, first + F.lit(1), last - first - F.lit(1)))


def top_request_targets(requests: DataFrame, k: int = 20) -> DataFrame:
    """The k most requested resources: ``rank, target, requests, total_bytes``."""
    targets = requests.select(request_target(F.col("request")).alias("target"), "bytes").filter(
        F.col("target").isNotNull()
    )
    per_target = targets.groupBy("target").agg(_n().alias("requests"), _bytes_sum().alias("total_bytes"))
    top = _ranked_top(per_target, [F.desc("requests"), F.asc("target")], k)
    return top.select("rank", "target", "requests", "total_bytes")


def error_rate_by_hour(requests: DataFrame) -> DataFrame:
    """Share of requests answered with status 400 or above, per UTC hour."""
    per_hour = (
        requests.withColumn("event_hour", hour_start(F.col("event_time")))
        .groupBy("event_hour")
        .agg(_n().alias("requests"), F.count_if(F.col("status") >= 400).cast("long").alias("errors"))
    )
    return per_hour.withColumn("error_rate", F.col("errors") / F.col("requests"))


def browser_share_by_day(requests: DataFrame) -> DataFrame:
    """Requests per browser family per UTC day: ``event_date, ie, firefox, other``."""
    return requests.groupBy("event_date").agg(
        *[F.count_if(F.col("browser") == F.lit(b)).cast("long").alias(b) for b in ("ie", "firefox", "other")]
    )


def response_size_histogram(requests: DataFrame) -> DataFrame:
    """Requests and bytes per power-of-two size bucket.

    Bucket 0 holds sizes of 0 or less; bucket b holds 2^(b-1) <= bytes < 2^b,
    found exactly as the bit length of the size.
    """
    b = F.col("bytes").cast("long")
    bucket = F.when(b <= 0, F.lit(0)).otherwise(F.length(F.bin(b))).cast("int")
    per_bucket = requests.select(bucket.alias("bucket"), b.alias("b")).groupBy("bucket").agg(
        _n().alias("requests"), F.sum("b").alias("total_bytes")
    )
    lower = F.when(F.col("bucket") == 0, F.lit(0)).otherwise(F.pow(F.lit(2), F.col("bucket") - 1))
    return per_bucket.select("bucket", lower.cast("long").alias("lower_bytes"), "requests", "total_bytes")


def status_browser_rollup(requests: DataFrame) -> DataFrame:
    """Requests and bytes by browser and status class ('2xx'...), with per-browser and grand totals.

    Requests are counted once, per browser and class; the rollup adds up those counts.  ``level`` is 'browser_status', 'browser' or 'all'.
    """
    classed = requests.select("browser", status_class(F.col("status")).alias("status_class"), "bytes")
    finest = classed.groupBy("browser", "status_class").agg(_n().alias("requests"), _bytes_sum().alias("total_bytes"))
    rolled = finest.rollup("browser", "status_class").agg(
        F.sum("requests").alias("requests"), F.sum("total_bytes").alias("total_bytes"), F.grouping_id().alias("_g")
    )
    level = (
        F.when(F.col("_g") == 0, F.lit("browser_status"))
        .when(F.col("_g") == 1, F.lit("browser"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(level.alias("level"), "browser", "status_class", "requests", "total_bytes")


def status_class(status: Column) -> Column:
    """'2xx', '4xx' and so on: the status's first digit followed by 'xx'."""
    return F.concat(F.substring(status.cast("string"), 1, 1), F.lit("xx"))


def daily_status_trend(requests: DataFrame) -> DataFrame:
    """Requests and bytes per UTC day per status class: ``event_date, status_class, requests, total_bytes``.

    Shows error bursts across days at a glance; one partially aggregated pass.
    """
    return requests.groupBy("event_date", status_class(F.col("status")).alias("status_class")).agg(
        _n().alias("requests"), _bytes_sum().alias("total_bytes")
    )


def top_clients_per_day(requests: DataFrame, k: int = 3, salts: int = 32) -> DataFrame:
    """The k busiest clients by requests on each UTC day: ``event_date, rank, ip, requests``.

    Ranked in two stages: first within (day, hash(ip) mod ``salts``) slices,
    keeping k per slice, then within the day over at most k * salts rows.  The
    result is exact, and no day's clients are ever sorted in one task.
    """
    per_client = requests.groupBy("event_date", "ip").agg(_n().alias("requests"))
    order = [F.desc("requests"), F.asc("ip")]
    salted = per_client.withColumn("_slice", F.pmod(F.xxhash64("ip"), F.lit(salts)))
    local = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy("event_date", "_slice").orderBy(*order))
    ).filter(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("event_date").orderBy(*order)).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("event_date", "rank", "ip", "requests")


def client_sessions(requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Split each client's requests into sessions separated by more than ``gap_seconds`` of quiet.

    Requests are first summarised per (ip, gap-long time slice): two requests
    in one half-open slice are less than a gap apart, so a slice never splits a
    session.  Only these summaries, at most one per slice, are ordered per
    client to find where sessions break, so a client with a huge share of the
    requests costs its number of active slices, not its number of requests.

    Columns: ip, session_start, session_end, requests, total_bytes.
    """
    gap_us = gap_seconds * 1_000_000
    micros = F.unix_micros(F.col("event_time"))
    slices = (
        requests.select("ip", "event_time", "bytes", F.floor(micros / F.lit(gap_us)).alias("_slice"))
        .groupBy("ip", "_slice")
        .agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            _n().alias("requests"),
            _bytes_sum().alias("total_bytes"),
        )
    )
    w = Window.partitionBy("ip").orderBy("_slice")
    breaks = slices.withColumn(
        "_new",
        F.coalesce(
            (F.unix_micros(F.col("first")) - F.unix_micros(F.lag("last").over(w)) > F.lit(gap_us)).cast("int"),
            F.lit(1),
        ),
    ).withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return breaks.groupBy("ip", "_session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("requests").alias("requests"),
        F.sum("total_bytes").alias("total_bytes"),
    ).select("ip", "session_start", "session_end", "requests", "total_bytes")


def malformed_rate_by_file(lines: DataFrame) -> DataFrame:
    """Per log file, how many positions fail the log grammar: ``file_name, lines, malformed, malformed_rate``."""
    per_file = lines.groupBy("file_name").agg(
        _n().alias("lines"), F.count_if(~well_formed("value")).cast("long").alias("malformed")
    )
    return per_file.withColumn("malformed_rate", F.col("malformed") / F.col("lines"))


def approx_distinct_clients_per_day(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct clients per UTC day, with the exact request count."""
    return requests.groupBy("event_date").agg(
        F.approx_count_distinct("ip", rsd).cast("double").alias("clients_estimate"), _n().alias("requests")
    )


def approx_bytes_quantiles(requests: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of response bytes per browser family.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    rank error is at most n / ``accuracy`` and each value occurs in the data.
    """
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    per_family = requests.groupBy("browser").agg(_n().alias("requests"), q.alias("_q"))
    return per_family.select(
        "browser",
        "requests",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def heavy_hitter_clients(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Clients sending at least ``share`` of all requests, with their request counts.

    Counts are exact: the per-client counts are one partially aggregated pass,
    and the total is a scalar subquery summing those counts, which reuses the
    per-client shuffle instead of reading the requests again.  Nothing but the
    answer reaches the driver.  Columns: ip, requests_estimate.
    """
    per_client = requests.groupBy("ip").agg(_n().alias("requests_estimate"))
    total = per_client.select(F.sum("requests_estimate")).scalar()
    return per_client.filter(F.col("requests_estimate") >= total * F.lit(share))
