"""Moves between pages, returning clients and broken links against plain versions on made-up requests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from logbook.operators.forecast import hourly_forecast
from logbook.operators.visits import broken_links, client_retention, page_transitions, peak_concurrent_visits

START = dt.datetime(2026, 3, 1, 23, 0)
SCHEMA = "ip string, event_time timestamp, event_date date, file_name string, line_no long, request string, status int, referrer string"


def made_up_requests(n=3000):
    """One client sends most requests without a pause; times repeat, and some requests name no resource."""
    rng = random.Random(2)
    rows = []
    for i in range(n):
        ip = rng.choice(["ip1"] * 6 + [f"ip{k}" for k in range(2, 40)])
        at = START + dt.timedelta(minutes=rng.choice([rng.randint(0, 4000), 10 * rng.randint(0, 400)]))
        request = rng.choice(["GET /a HTTP/1.1", "GET /b c HTTP/1.1", "GET  HTTP/1.1", "GET /d", "-", "POST /A HTTP/1.1"])
        rows.append((ip, at, at.date(), rng.choice(["f1", "f10", "f2"]), i, request, rng.choice([200, 404]), rng.choice(["-", "", "/x", "/X", "/x?q=1"])))
    return rows


def target(request):
    first, last = request.find(" "), request.rfind(" ")
    return request[first + 1 : last] if 0 <= first < last else None


@pytest.fixture(scope="module")
def requests(spark):
    rows = made_up_requests()
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.mark.parametrize("slice_seconds", [1, 300, 1800])
def test_transitions_equal_a_sort_of_every_client(requests, slice_seconds):
    rows, table = requests
    steps = defaultdict(list)
    for ip in {r[0] for r in rows}:
        before, last = None, None
        for r in sorted((r for r in rows if r[0] == ip), key=lambda r: (r[1], r[3], r[4])):
            if last and r[1] - last > dt.timedelta(minutes=30):
                before = None
            last = r[1]
            if target(r[5]) is not None:
                if before is not None:
                    steps[before, target(r[5])].append(ip)
                before = target(r[5])
    expected = sorted((*pair, len(ips), len(set(ips))) for pair, ips in steps.items())
    assert sorted(tuple(r) for r in page_transitions(table, slice_seconds=slice_seconds).collect()) == expected
    assert page_transitions(table.limit(0)).count() == 0
    with pytest.raises(ValueError, match="longer than the gap"):
        page_transitions(table, slice_seconds=1801)


def test_retention_of_clients_that_skip_days(requests):
    rows, table = requests
    days = defaultdict(set)
    for r in rows:
        days[r[0]].add(r[2])
    expected = defaultdict(int)
    for seen in days.values():
        for day in seen:
            expected[min(seen), (day - min(seen)).days] += 1
    found = client_retention(table).collect()
    assert {(r.cohort_date, r.days_later): r.clients for r in found} == expected
    assert all(r.share == r.clients / expected[r.cohort_date, 0] for r in found)


def test_broken_links_by_exact_text(requests):
    rows, table = requests
    links = defaultdict(list)
    for r in rows:
        if r[6] == 404 and r[7] not in ("", "-") and target(r[5]) is not None:
            links[target(r[5]), r[7]].append(r)
    expected = sorted((*link, len(rs), len({r[0] for r in rs}), max(r[1] for r in rs)) for link, rs in links.items())
    assert sorted(tuple(r) for r in broken_links(table).collect()) == expected
    assert {r[0] for r in expected} == {"/a", "/b c", "", "/A"}


def test_most_visits_at_one_moment(spark):
    def at(day, hour, minute=0, second=0):
        return dt.datetime(2026, 3, day, hour, minute, second)

    visits = [
        (at(1, 23, 0), at(4, 1, 0)),  # over three nights, alone on the second date
        (at(1, 23, 30), at(1, 23, 40)),
        (at(1, 23, 40), at(1, 23, 40)),  # starts just when the other ends
        (at(1, 23, 40, 1), at(1, 23, 50)),
        (at(4, 0, 0), at(4, 0, 0)),
    ]
    found = peak_concurrent_visits(spark.createDataFrame(visits, "session_start timestamp, session_end timestamp")).orderBy("visit_date")
    assert [(r.visit_date.day, r.visits, r.peak_visits, r.peak_at) for r in found.collect()] == [
        (1, 4, 3, at(1, 23, 40)), (2, 1, 1, at(2, 0)), (3, 1, 1, at(3, 0)), (4, 2, 2, at(4, 0))
    ]


def test_forecast_follows_the_rhythm_of_day_and_week(spark):
    def busy(day, hour):  # Sundays are half as busy
        return hour % 6 * (1 if day % 7 == 0 else 2)

    times = [START.replace(day=1, hour=h) + dt.timedelta(days=d, minutes=i) for d in range(28) for h in range(24) for i in range(busy(d, h))]
    found = hourly_forecast(spark.createDataFrame([(t,) for t in times], "event_time timestamp")).orderBy("event_hour").collect()
    assert [(r.event_hour, r.requests) for r in found] == [(START.replace(day=1 + d, hour=h, minute=0), busy(d, h)) for d in range(21, 28) for h in range(24)]
    assert sum(abs(r.forecast - r.requests) for r in found) < 0.01 * sum(r.requests for r in found)
    few = hourly_forecast(spark.createDataFrame([(START,)], "event_time timestamp")).collect()
    assert len(few) == 168 and {r.forecast for r in few} == {0.0} and sum(r.requests for r in few) == 1
    assert hourly_forecast(spark.createDataFrame([], "event_time timestamp")).count() == 0
