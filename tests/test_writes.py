"""Write-side guarantees: reruns, replays and repeated day merges leave the same tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from logbook.operators.access import typed_requests
from logbook.plans.access_ingest import IngestPaths, ingest_access_log, ingest_increment, read_quarantine, read_requests
from logbook.plans.flight_ingest import FlightTablePaths, ingest_flight_legs, read_flight_table
from logbook.plans.positions import BUCKET, SCHEMA, PositionIndex, file_bucket, unseen, write_by_bucket
from logbook.plans.traffic_upsert import current_traffic, upsert_day

# Log lines below are made up for the tests; "junk" is malformed on purpose.
LINE_SCHEMA = "file_name string, line_no long, received_at timestamp, value string"


def line(client, when, size):
    return f'{client} - - [{when} +0000] "GET /x HTTP/1.1" 200 {size} "-" "Agent"'


def lines(spark):
    t = dt.datetime
    rows = [
        ("f1", 0, t(2026, 3, 1, 0, 5), line("ip1", "01/Mar/2026:00:00:00", "10")),
        ("f1", 1, t(2026, 3, 1, 0, 6), line("ip2", "01/Mar/2026:00:01:00", "-")),
        ("f1", 2, t(2026, 3, 1, 0, 7), "junk"),
        ("f1", 0, t(2026, 3, 2, 9, 0), line("ip1", "01/Mar/2026:00:00:00", "10")),  # re-delivered later
        ("f2", 0, t(2026, 3, 2, 1, 0), line("ip1", "02/Mar/2026:00:59:00", "5")),
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def snapshot(df):
    return sorted(tuple(r) for r in df.collect())


def test_full_ingest_rerun_leaves_same_tables(spark, scratch):
    paths = IngestPaths(os.path.join(scratch, "req"), os.path.join(scratch, "bad"))
    ingest_access_log(lines(spark), paths)
    first = (snapshot(read_requests(spark, paths)), snapshot(read_quarantine(spark, paths)))
    ingest_access_log(lines(spark), paths)
    assert (snapshot(read_requests(spark, paths)), snapshot(read_quarantine(spark, paths))) == first
    assert len(first[0]) == 3 and len(first[1]) == 1
    assert sum(1 for r in first[0] if r[:2] == ("f1", 0)) == 1  # kept once, at its first delivery
    kept = [r for r in read_requests(spark, paths).collect() if r.file_name == "f1" and r.line_no == 0]
    assert kept[0].received_at == dt.datetime(2026, 3, 1, 0, 5)


def test_increments_and_replays_match_a_full_load(spark, scratch):
    full = IngestPaths(os.path.join(scratch, "full_req"), os.path.join(scratch, "full_bad"))
    ingest_access_log(lines(spark), full)
    inc = IngestPaths(os.path.join(scratch, "inc_req"), os.path.join(scratch, "inc_bad"))
    df = lines(spark)
    early = df.filter(df.received_at < dt.datetime(2026, 3, 2))
    late = df.filter(df.received_at >= dt.datetime(2026, 3, 2))
    for part in (early, early, late, late):  # each increment delivered twice
        ingest_increment(part, inc, spark)
    assert snapshot(read_requests(spark, inc)) == snapshot(read_requests(spark, full))
    assert snapshot(read_quarantine(spark, inc)) == snapshot(read_quarantine(spark, full))


def test_increments_after_a_full_load_and_after_a_crash(spark, scratch, monkeypatch):
    paths = IngestPaths(os.path.join(scratch, "req"), os.path.join(scratch, "bad"))
    df = lines(spark)
    ingest_access_log(df.where("file_name = 'f1'"), paths)
    with monkeypatch.context() as broken:
        broken.setattr(PositionIndex, "end", lambda *_: 1 / 0)  # stops after the lines are stored
        with pytest.raises(ZeroDivisionError):
            ingest_increment(df, paths, spark)
    for _ in range(2):
        ingest_increment(df, paths, spark)
        found = [(r.file_name, r.line_no) for r in read_requests(spark, paths).collect()]
        assert sorted(found) == [("f1", 0), ("f1", 1), ("f2", 0)] and read_quarantine(spark, paths).count() == 1


def test_only_the_buckets_of_new_files_are_read(spark, scratch):
    rows = spark.createDataFrame([(f"f{i}", 0) for i in range(300)], "file_name string, line_no long").withColumn(BUCKET, file_bucket())
    write_by_bucket(rows, f"{scratch}/table")
    stored = spark.read.schema(SCHEMA).parquet(f"{scratch}/table")
    new = unseen(rows.where("file_name = 'f7'").union(rows.where("file_name = 'f8'").withColumn("line_no", F.lit(1).cast("long"))), stored)
    assert [(r.file_name, r.line_no) for r in new.collect()] == [("f8", 1)]
    filters = [x for x in new._jdf.queryExecution().executedPlan().toString().splitlines() if "PartitionFilters" in x]
    assert any(" IN (" in x for x in filters)


def test_malformed_lines_alone_leave_an_empty_request_table(spark, scratch):
    bad = lines(spark).where("value = 'junk'")
    full = IngestPaths(os.path.join(scratch, "full_req"), os.path.join(scratch, "full_bad"))
    ingest_access_log(bad, full)
    assert read_requests(spark, full).count() == 0 and read_quarantine(spark, full).count() == 1
    inc = IngestPaths(os.path.join(scratch, "inc_req"), os.path.join(scratch, "inc_bad"))
    for part in (bad, lines(spark)):
        ingest_increment(part, inc, spark)
    assert read_requests(spark, inc).count() == 3 and read_quarantine(spark, inc).count() == 1


def test_every_four_digit_offset_is_subtracted(spark):
    text = [line("ip1", "01/Mar/2026:20:00:00", "1").replace("+0000", o) for o in ("+1900", "-0130", "+0000")]
    rows = typed_requests(spark.createDataFrame([(t,) for t in text], "value string")).collect()
    assert [r.event_time for r in rows] == [dt.datetime(2026, 3, 1, 1), dt.datetime(2026, 3, 1, 21, 30), dt.datetime(2026, 3, 1, 20)]


def test_day_merges_are_idempotent(spark, scratch):
    requests = typed_requests(lines(spark).dropDuplicates(["file_name", "line_no"]))
    table = os.path.join(scratch, "traffic")
    days = [dt.date(2026, 3, 1), dt.date(2026, 3, 2)]
    for d in days:
        upsert_day(spark, requests, table, d)
    once = snapshot(current_traffic(spark, table))
    for d in days + [days[0]]:
        upsert_day(spark, requests, table, d)
    assert snapshot(current_traffic(spark, table)) == once
    assert once == [("ip1", 2, 15, dt.date(2026, 3, 1), dt.date(2026, 3, 2)), ("ip2", 1, 0, dt.date(2026, 3, 1), dt.date(2026, 3, 1))]


def test_traffic_merges_over_months_in_any_order(spark, scratch):
    d, table = dt.date, os.path.join(scratch, "traffic")
    schema = "event_date date, ip string, bytes long"
    rows = [(d(2026, 1, 30), "a", 1), (d(2026, 1, 31), "a", 2), (d(2026, 2, 1), "b", 4), (d(2026, 2, 1), "a", None), (d(2026, 4, 2), "b", 8)]
    requests = spark.createDataFrame(rows, schema)
    for day in (d(2026, 1, 31), d(2026, 2, 1), d(2026, 1, 30), d(2026, 4, 2), d(2026, 4, 3)):  # one late, one without requests
        upsert_day(spark, requests, table, day)
    assert snapshot(current_traffic(spark, table)) == [("a", 3, 3, d(2026, 1, 30), d(2026, 2, 1)), ("b", 2, 12, d(2026, 2, 1), d(2026, 4, 2))]
    upsert_day(spark, spark.createDataFrame([(d(2026, 1, 31), "c", 5)], schema), table, d(2026, 1, 31))  # that day's requests were corrected
    assert snapshot(current_traffic(spark, table)) == [
        ("a", 2, 1, d(2026, 1, 30), d(2026, 2, 1)), ("b", 2, 12, d(2026, 2, 1), d(2026, 4, 2)), ("c", 1, 5, d(2026, 1, 31), d(2026, 1, 31)),
    ]


def test_flight_ingest_rerun_replaces_partitions(spark, scratch):
    rows = [Row(year=2007, month=1, day_of_month=1, origin="A", dest="B", tail_num="N1")] * 3 + [
        Row(year=2007, month=2, day_of_month=1, origin="B", dest="A", tail_num=None),
        Row(year=None, month=2, day_of_month=1, origin="B", dest="A", tail_num=None),
    ]
    legs = spark.createDataFrame(rows, "year int, month int, day_of_month int, origin string, dest string, tail_num string")
    paths = FlightTablePaths(os.path.join(scratch, "flights"), os.path.join(scratch, "undated"))
    ingest_flight_legs(legs, paths)
    ingest_flight_legs(legs, paths)
    stored = snapshot(read_flight_table(spark, paths).select("year", "month", "origin", "dest", "tail_num"))
    assert stored == [(2007, 1, "A", "B", "N1"), (2007, 2, "B", "A", None)]
    assert spark.read.parquet(paths.quarantine).count() == 1
