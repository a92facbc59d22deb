"""Access-log jobs over the stored ``access_lines`` table.

Each job takes a session and the directory holding the tables, and returns a
DataFrame.  Jobs marked "first deliveries" count each (file_name, line_no)
once, at its first delivery, and keep only lines whose time is readable, as
the ingested request table does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logbook.operators import access, forecast, requests, visits
from logbook.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_lines")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.ingested_requests(_lines(spark, data_dir))


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.parse_access_log(_lines(spark, data_dir), on_malformed="drop")


def parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every well-formed line (re-deliveries included) as a request; malformed lines dropped."""
    return _parsed(spark, data_dir)


def client_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean response bytes per client over all parsed requests."""
    return access.traffic_by_client(_parsed(spark, data_dir))


def traffic_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-client traffic report as text lines ``ip,total,mean``."""
    return access.format_traffic_report(access.traffic_by_client(_parsed(spark, data_dir)))


def browser_family_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed requests per browser family, as one row ``ie, firefox, other``."""
    return access.browser_counts(_parsed(spark, data_dir))


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored line that fails the log grammar, re-deliveries included."""
    return access.malformed_lines(_lines(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file position once, at its first delivery."""
    return access.first_deliveries(_lines(spark, data_dir))


def malformed_rate_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file, positions and how many of them fail the grammar."""
    return requests.malformed_rate_by_file(access.first_deliveries(_lines(spark, data_dir)))


def requests_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per status code (first deliveries)."""
    return requests.requests_by_status(_requests(spark, data_dir))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, bytes and distinct clients per UTC hour (first deliveries)."""
    return requests.hourly_traffic(_requests(spark, data_dir))


def daily_client_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per client per UTC day (first deliveries)."""
    return requests.daily_client_traffic(_requests(spark, data_dir))


def top_clients_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten clients that received the most bytes (first deliveries)."""
    return requests.top_clients_by_bytes(_requests(spark, data_dir))


def top_request_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most requested resources (first deliveries)."""
    return requests.top_request_targets(_requests(spark, data_dir))


def error_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of error responses per UTC hour (first deliveries)."""
    return requests.error_rate_by_hour(_requests(spark, data_dir))


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client sessions split at more than 30 minutes of inactivity (first deliveries)."""
    return requests.client_sessions(_requests(spark, data_dir))


def browser_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per browser family per UTC day (first deliveries)."""
    return requests.browser_share_by_day(_requests(spark, data_dir))


def response_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per power-of-two size bucket (first deliveries)."""
    return requests.response_size_histogram(_requests(spark, data_dir))


def status_browser_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests by browser and status class with subtotals (first deliveries)."""
    return requests.status_browser_rollup(_requests(spark, data_dir))


def top_clients_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest clients of each UTC day (first deliveries)."""
    return requests.top_clients_per_day(_requests(spark, data_dir))


def approx_distinct_clients_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct clients per UTC day (first deliveries)."""
    return requests.approx_distinct_clients_per_day(_requests(spark, data_dir))


def approx_bytes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate byte percentiles per browser family (first deliveries)."""
    return requests.approx_bytes_quantiles(_requests(spark, data_dir))


def heavy_hitter_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients sending at least 1% of all requests (first deliveries)."""
    return requests.heavy_hitter_clients(_requests(spark, data_dir))


def daily_status_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per UTC day per status class (first deliveries)."""
    return requests.daily_status_trend(_requests(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which resource clients request after which, within a visit (first deliveries)."""
    return visits.page_transitions(_requests(spark, data_dir))


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each day's new clients come back on each later day (first deliveries)."""
    return visits.client_retention(_requests(spark, data_dir))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing resources and the pages that link to them (first deliveries)."""
    return visits.broken_links(_requests(spark, data_dir))


def peak_concurrent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most visits at one moment of each UTC date (first deliveries)."""
    return visits.peak_concurrent_visits(requests.client_sessions(_requests(spark, data_dir)))


def hourly_request_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and true requests for each hour of the last week (first deliveries)."""
    return forecast.hourly_forecast(_requests(spark, data_dir))
