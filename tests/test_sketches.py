"""Approximate jobs stay within their stated error bounds, checked against exact DuckDB answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from logbook.plans import flight_jobs, log_jobs, log_sql
from tests.compare import duck
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]

_INGESTED = log_sql.INGESTED_REQUESTS_SQL
_CLEAN = "SELECT DISTINCT * FROM flight_legs WHERE year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL"


def _rank_ok(sorted_values, value, q, slack):
    """True if ``value`` sits at some 1-based position r with |r - ceil(q*n)| <= slack."""
    n = len(sorted_values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - target) <= slack for r in positions)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_clients_per_day_within_five_percent(spark, folder):
    d = f"{data_root()}/{folder}"
    rows = duck(d).sql(f"SELECT event_date, count(DISTINCT ip), count(*) FROM ({_INGESTED}) GROUP BY 1").fetchall()
    exact = {r[0]: (r[1], r[2]) for r in rows}
    got = {r.event_date: (r.clients_estimate, r.requests) for r in log_jobs.approx_distinct_clients_per_day(spark, d).collect()}
    assert set(got) == set(exact)
    for day, (est, n) in got.items():
        clients, requests = exact[day]
        assert n == requests
        assert abs(est - clients) <= 0.05 * clients


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_tails_per_carrier_within_five_percent(spark, folder):
    d = f"{data_root()}/{folder}"
    rows = duck(d).sql(f"SELECT unique_carrier, count(*), count(DISTINCT tail_num) FROM ({_CLEAN}) GROUP BY 1").fetchall()
    exact = {r[0]: (r[1], r[2]) for r in rows}
    got = {r.carrier_code: (r.flights, r.tails_estimate) for r in flight_jobs.approx_distinct_tails_per_carrier(spark, d).collect()}
    assert set(got) == set(exact)
    for code, (flights, est) in got.items():
        assert flights == exact[code][0]
        assert abs(est - exact[code][1]) <= 0.05 * exact[code][1]


@pytest.mark.parametrize("folder", FOLDERS)
def test_bytes_quantiles_within_one_percent_of_rank(spark, folder):
    d = f"{data_root()}/{folder}"
    rows = duck(d).sql(f"SELECT browser, list(bytes ORDER BY bytes) FROM ({_INGESTED}) GROUP BY 1").fetchall()
    exact = {r[0]: r[1] for r in rows}
    got = log_jobs.approx_bytes_quantiles(spark, d).collect()
    assert {r.browser for r in got} == set(exact)
    for r in got:
        values = exact[r.browser]
        assert r.requests == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, q, 0.01 * len(values)), (r.browser, q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_delay_quantiles_within_one_percent_of_rank(spark, folder):
    d = f"{data_root()}/{folder}"
    rows = duck(d).sql(f"SELECT origin, list(dep_delay ORDER BY dep_delay) FROM ({_CLEAN}) WHERE dep_delay IS NOT NULL GROUP BY 1").fetchall()
    exact = {r[0]: r[1] for r in rows}
    got = flight_jobs.approx_delay_quantiles_by_airport(spark, d).collect()
    assert {r.origin for r in got} == set(exact)
    for r in got:
        values = exact[r.origin]
        assert r.departures == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(values, v, q, 0.01 * len(values) + 1), (r.origin, q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_found_with_accurate_counts(spark, folder):
    d = f"{data_root()}/{folder}"
    counts = dict(duck(d).sql(f"SELECT ip, count(*) FROM ({_INGESTED}) GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.ip: r.requests_estimate for r in log_jobs.heavy_hitter_clients(spark, d).collect()}
    assert {ip for ip, c in counts.items() if c >= 0.01 * n} <= set(got)
    for ip, est in got.items():
        assert counts[ip] >= 0.005 * n
        assert abs(est - counts[ip]) <= 0.001 * n


def test_late_arrival_model_beats_chance(spark):
    d = f"{data_root()}/sf0.01"
    row = flight_jobs.late_arrival_model(spark, d).first()
    expected = duck(d).sql(
        f"SELECT count(*), count_if(arr_delay >= 15) FROM ({_CLEAN}) WHERE year = 2008 AND arr_delay IS NOT NULL"
    ).fetchall()[0]
    assert (row.test_flights, row.positives) == expected
    if row.positives >= 500:
        assert row.auc >= 0.57


def test_cancellation_model_learns_who_cancels(spark):
    # Made-up flights: one carrier cancels half of its flights, in the final year too, the other hardly any.
    from logbook.operators.models import cancellation_model

    i = F.col("id")
    often = i % 2 == 0
    flights = spark.range(6000).select(
        (2006 + F.floor(i / 2000)).cast("int").alias("year"), (1 + i % 12).cast("int").alias("month"), (1 + i % 28).cast("int").alias("day_of_month"),
        (1 + i % 7).cast("int").alias("day_of_week"), (600 + 100 * (i % 13)).cast("int").alias("crs_dep_time"), (700 + 100 * (i % 13)).cast("int").alias("crs_arr_time"),
        F.when(often, "AA").otherwise("BB").alias("unique_carrier"), F.lit("AAA").alias("origin"), F.lit("BBB").alias("dest"), F.lit(300).alias("distance"),
        F.lit(60).alias("crs_elapsed_time"), F.when(often, F.floor(i / 2) % 2).otherwise((i % 101 == 0).cast("int")).cast("int").alias("cancelled"),
    )
    row = cancellation_model(flights).first()
    assert row.test_flights == 2000
    assert row.positives == flights.where("year = 2008 and cancelled = 1").count()
    assert row.auc > 0.7
