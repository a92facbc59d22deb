"""Every exact job equals its reference SQL run in DuckDB, on regular and odd tables."""

from __future__ import annotations

import pytest

from logbook.plans import flight_jobs, flight_sql, ingest_jobs, log_jobs, log_sql
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root

CASES = [
    (log_jobs.parsed_requests, log_sql.PARSED_REQUESTS_SQL),
    (log_jobs.client_traffic, log_sql.CLIENT_TRAFFIC_SQL),
    (log_jobs.browser_family_counts, log_sql.BROWSER_FAMILY_COUNTS_SQL),
    (log_jobs.quarantined_lines, log_sql.QUARANTINED_LINES_SQL),
    (log_jobs.deduplicated_lines, log_sql.DEDUPLICATED_LINES_SQL),
    (log_jobs.malformed_rate_by_file, log_sql.MALFORMED_RATE_BY_FILE_SQL),
    (log_jobs.requests_by_status, log_sql.REQUESTS_BY_STATUS_SQL),
    (log_jobs.hourly_traffic, log_sql.HOURLY_TRAFFIC_SQL),
    (log_jobs.daily_client_traffic, log_sql.DAILY_CLIENT_TRAFFIC_SQL),
    (log_jobs.top_clients_by_bytes, log_sql.TOP_CLIENTS_BY_BYTES_SQL),
    (log_jobs.top_request_targets, log_sql.TOP_REQUEST_TARGETS_SQL),
    (log_jobs.error_rate_by_hour, log_sql.ERROR_RATE_BY_HOUR_SQL),
    (log_jobs.client_sessions, log_sql.CLIENT_SESSIONS_SQL),
    (log_jobs.browser_share_by_day, log_sql.BROWSER_SHARE_BY_DAY_SQL),
    (log_jobs.response_size_histogram, log_sql.RESPONSE_SIZE_HISTOGRAM_SQL),
    (log_jobs.status_browser_rollup, log_sql.STATUS_BROWSER_ROLLUP_SQL),
    (log_jobs.top_clients_per_day, log_sql.TOP_CLIENTS_PER_DAY_SQL),
    (log_jobs.daily_status_trend, log_sql.DAILY_STATUS_TREND_SQL),
    (log_jobs.page_transitions, log_sql.PAGE_TRANSITIONS_SQL),
    (log_jobs.client_retention, log_sql.CLIENT_RETENTION_SQL),
    (log_jobs.broken_links, log_sql.BROKEN_LINKS_SQL),
    (ingest_jobs.flight_record_audit, flight_sql.FLIGHT_RECORD_AUDIT_SQL),
    (ingest_jobs.flight_details_table, flight_sql.FLIGHT_DETAILS_SQL),
    (log_jobs.peak_concurrent_visits, log_sql.PEAK_CONCURRENT_VISITS_SQL),
    (ingest_jobs.nightly_traffic_publication, log_sql.NIGHTLY_PUBLICATION_SQL),
    (ingest_jobs.client_data_erasure, log_sql.CLIENT_ERASURE_SQL),
    (ingest_jobs.access_log_ingest, log_sql.INGESTED_REQUESTS_SQL),
    (ingest_jobs.client_traffic_upsert, log_sql.CLIENT_TRAFFIC_UPSERT_SQL),
    (ingest_jobs.flight_table_ingest, flight_sql.FLIGHT_TABLE_PARTITIONS_SQL),
    (flight_jobs.flights_per_carrier, flight_sql.FLIGHTS_PER_CARRIER_SQL),
    (flight_jobs.airports_in_city, flight_sql.AIRPORTS_IN_CITY_SQL),
    (flight_jobs.airports_in_country, flight_sql.AIRPORTS_IN_COUNTRY_SQL),
    (flight_jobs.airport_movements, flight_sql.AIRPORT_MOVEMENTS_SQL),
    (flight_jobs.city_movements, flight_sql.CITY_MOVEMENTS_SQL),
    (flight_jobs.city_movements_union, flight_sql.CITY_MOVEMENTS_UNION_SQL),
    (flight_jobs.top_airports_overall, flight_sql.TOP_AIRPORTS_OVERALL_SQL),
    (flight_jobs.top_airports_in_country, flight_sql.TOP_AIRPORTS_IN_COUNTRY_SQL),
    (flight_jobs.top_airports_union, flight_sql.TOP_AIRPORTS_UNION_SQL),
    (flight_jobs.least_busy_carrier, flight_sql.LEAST_BUSY_CARRIER_SQL),
    (flight_jobs.flight_duplicate_report, flight_sql.FLIGHT_DUPLICATE_REPORT_SQL),
    (flight_jobs.unknown_carrier_codes, flight_sql.UNKNOWN_CARRIER_CODES_SQL),
    (flight_jobs.unknown_airport_codes, flight_sql.UNKNOWN_AIRPORT_CODES_SQL),
    (flight_jobs.state_movements, flight_sql.STATE_MOVEMENTS_SQL),
    (flight_jobs.airport_flow_balance, flight_sql.AIRPORT_FLOW_BALANCE_SQL),
    (flight_jobs.carrier_share_by_airport, flight_sql.CARRIER_SHARE_BY_AIRPORT_SQL),
    (flight_jobs.aircraft_utilization, flight_sql.AIRCRAFT_UTILIZATION_SQL),
    (flight_jobs.monthly_movements_rollup, flight_sql.MONTHLY_MOVEMENTS_ROLLUP_SQL),
    (flight_jobs.carrier_rank_by_month, flight_sql.CARRIER_RANK_BY_MONTH_SQL),
    (flight_jobs.airport_month_over_month, flight_sql.AIRPORT_MONTH_OVER_MONTH_SQL),
    (flight_jobs.departure_hour_delay_profile, flight_sql.DEPARTURE_HOUR_DELAY_PROFILE_SQL),
    (flight_jobs.carrier_monthly_flights, flight_sql.CARRIER_MONTHLY_FLIGHTS_SQL),
    (flight_jobs.route_flights, flight_sql.ROUTE_FLIGHTS_SQL),
    (flight_jobs.top_routes, flight_sql.TOP_ROUTES_SQL),
    (flight_jobs.carrier_on_time_rate, flight_sql.CARRIER_ON_TIME_RATE_SQL),
    (flight_jobs.carrier_route_overlap, flight_sql.CARRIER_ROUTE_OVERLAP_SQL),
    (flight_jobs.mean_delay_by_carrier_year, flight_sql.MEAN_DELAY_BY_CARRIER_YEAR_SQL),
    (flight_jobs.cancellations_by_code, flight_sql.CANCELLATIONS_BY_CODE_SQL),
    (flight_jobs.delay_cause_minutes_by_carrier, flight_sql.DELAY_CAUSE_MINUTES_BY_CARRIER_SQL),
    (flight_jobs.cancellation_rate_by_carrier_month, flight_sql.CANCELLATION_RATE_BY_CARRIER_MONTH_SQL),
    (flight_jobs.airport_busiest_day, flight_sql.AIRPORT_BUSIEST_DAY_SQL),
    (flight_jobs.missed_connections, flight_sql.MISSED_CONNECTIONS_SQL),
    (flight_jobs.airport_connectivity, flight_sql.AIRPORT_CONNECTIVITY_SQL),
]

FOLDERS = ["sf0.01", "odd"]

_connections: dict = {}


def _con(data_dir: str):
    if data_dir not in _connections:
        _connections[data_dir] = duck(data_dir)
    return _connections[data_dir]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    data_dir = f"{data_root()}/{folder}"
    assert_same_rows(job(spark, data_dir), _con(data_dir), sql)
