"""Publications stay as they were, and erased clients are gone from every stored file."""

from __future__ import annotations

import datetime as dt

from logbook.plans.access_ingest import IngestPaths, ingest_access_log, ingest_increment, read_quarantine, read_requests
from logbook.plans.erasure import erase_clients
from logbook.plans.publication import publish_night, read_publications
from tests.test_writes import LINE_SCHEMA, line, snapshot


def test_late_lines_correct_a_day_without_changing_what_was_published(spark, scratch):
    day = dt.date(2026, 3, 1)
    rows = [(day, dt.datetime(2026, 3, received, 23, 59, 59), size) for received, size in ((1, 10), (1, 20), (3, 5), (4, 1))]
    rows.append((dt.date(2026, 3, 3), dt.datetime(2026, 3, 3, 0, 0), 7))
    requests = spark.createDataFrame(rows, "event_date date, received_at timestamp, bytes int")
    path, seen = f"{scratch}/published", []
    nights = [day + dt.timedelta(days=i) for i in range(4)]
    for night in nights:
        publish_night(requests, path, night)
        now = snapshot(read_publications(spark, path))
        assert set(seen) <= set(now)
        seen = now
    expected = [(nights[0], day, 0, 2, 30), (nights[2], day, 1, 3, 35), (nights[2], nights[2], 0, 1, 7), (nights[3], day, 2, 4, 36)]
    assert seen == expected
    for night in (nights[2], nights[0], nights[3]):
        publish_night(requests, path, night)
        assert snapshot(read_publications(spark, path)) == expected


def test_a_night_left_out_is_made_up_for(spark, scratch):
    day = dt.date(2026, 3, 1)
    requests = spark.createDataFrame([(day, dt.datetime(2026, 3, d), 1) for d in (1, 2, 3)], "event_date date, received_at timestamp, bytes int")
    for night in (day, day + dt.timedelta(days=2)):
        publish_night(requests, f"{scratch}/published", night)
    assert [r[2:] for r in snapshot(read_publications(spark, f"{scratch}/published"))] == [(0, 1, 1), (1, 3, 3)]


def test_erased_clients_leave_nothing_and_do_not_come_back(spark, scratch):
    # Made-up lines; those that end in "junk" are malformed on purpose.
    clients = ["ip1", "ip10", "ip1", "ip2"]
    rows = [("f", i, dt.datetime(2026, 3, 5), line(c, f"0{1 + i % 2}/Mar/2026:00:00:00", "1")) for i, c in enumerate(clients)]
    rows += [("f", 10 + i, dt.datetime(2026, 3, 5), v) for i, v in enumerate(["ip1 junk", "ip1", "IP1 junk", " ip1", "ip10 junk", None])]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    paths = IngestPaths(f"{scratch}/requests", f"{scratch}/quarantine")
    ingest_access_log(lines, paths)
    ingest_increment(lines, paths, spark)
    first, second = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    assert sorted(erase_clients(spark, paths, ["nobody"]).collect(), key=str) == [("quarantine", None, 0, 6), ("requests", first, 0, 2), ("requests", second, 0, 2)]
    assert sorted(erase_clients(spark, paths, ["ip1"]).collect(), key=str) == [("quarantine", None, 2, 4), ("requests", first, 2, 0), ("requests", second, 0, 2)]
    left = snapshot(read_requests(spark, paths)), sorted(r.value or "" for r in read_quarantine(spark, paths).collect())
    assert [r[3] for r in left[0]] == ["ip10", "ip2"] and left[1] == ["", " ip1", "IP1 junk", "ip10 junk"]
    assert {r.erased for r in erase_clients(spark, paths, ["ip1"]).collect()} == {0}
    ingest_increment(lines, paths, spark)
    assert (snapshot(read_requests(spark, paths)), sorted(r.value or "" for r in read_quarantine(spark, paths).collect())) == left
