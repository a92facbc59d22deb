"""Streams count re-delivered lines once, and their tables survive a merge that stopped halfway."""

from __future__ import annotations

import datetime as dt

from logbook.streaming import jobs
from logbook.streaming.tables import FULL_EVERY, read_keyed, upsert_by_key
from tests.test_writes import LINE_SCHEMA, line


def finished(query):
    query.awaitTermination()
    assert query.exception() is None


def test_first_delivery_counts_and_restarts_add_nothing(spark, scratch):
    received = dt.datetime(2026, 3, 1, 12)
    later = received + dt.timedelta(hours=1)
    # Made-up lines: every position comes again later with another size.
    first = [("f1", i, received, line("ip1", "01/Mar/2026:00:00:00", "10")) for i in range(4)]
    copies = [("f1", i, later, line("ip1", "01/Mar/2026:00:00:00", "99")) for i in range(4)]
    for rows in (copies + first, copies):
        spark.createDataFrame(rows, LINE_SCHEMA).write.mode("append").parquet(f"{scratch}/in")
        schema = spark.read.parquet(f"{scratch}/in").schema
        lines = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        finished(jobs.start_first_deliveries(lines, f"{scratch}/lines", f"{scratch}/c1"))
        once = jobs.stream_first_deliveries(spark, f"{scratch}/lines", schema)
        finished(jobs.start_keyed_upsert(jobs.hourly_requests(once), ["window_start"], f"{scratch}/hours", f"{scratch}/c2"))
        finished(jobs.start_session_slices(once, f"{scratch}/slices", f"{scratch}/c3"))
        hours = read_keyed(spark, f"{scratch}/hours", ["window_start"]).collect()
        assert [(r.requests, r.total_bytes) for r in hours] == [(4, 40)]
        assert [(r.ip, r.requests, r.total_bytes) for r in jobs.read_sessions(spark, f"{scratch}/slices").collect()] == [("ip1", 4, 40)]


def test_half_written_merge_is_completed_by_its_replay(spark, scratch):
    table = f"{scratch}/totals"

    def merge(rows, batch_id):
        upsert_by_key(spark.createDataFrame(rows, "k string, n long"), table, ["k"], batch_id)

    def current():
        return sorted(map(tuple, read_keyed(spark, table, ["k"]).collect()), key=str)

    merge([("a", 1), ("b", 1), (None, 1)], 0)
    merge([("a", 2)], 1)  # stopped before "b" was written
    assert current() == [("a", 2), ("b", 1), (None, 1)]
    merge([("a", 2), ("b", 2)], 1)
    assert current() == [("a", 2), ("b", 2), (None, 1)]
    spark.createDataFrame([("a", 3)], "k string, n long").write.parquet(f"{table}/_batch={FULL_EVERY}")  # a whole copy, cut short
    assert current() == [("a", 3), ("b", 2), (None, 1)]
    merge([("a", 3)], FULL_EVERY)
    merge([("b", 4)], FULL_EVERY + 1)
    assert current() == [("a", 3), ("b", 4), (None, 1)]
