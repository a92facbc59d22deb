"""Invariants over the stored tables: totals agree across jobs, and partitioning never changes results."""

from __future__ import annotations

import os

import pytest

from logbook.operators import access, requests
from logbook.operators.flight_stats import clean_flight_legs, monthly_movements_rollup
from logbook.plans.log_report import run_log_report
from logbook.sources.tables import read_table
from tests.compare import normalized, spark_rows
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_browser_counts_sum_to_parsed_requests(spark, folder):
    lines = read_table(spark, f"{data_root()}/{folder}", "access_lines")
    parsed = access.parse_access_log(lines, on_malformed="drop")
    counts = access.browser_counts(parsed).first()
    assert counts.ie + counts.firefox + counts.other == parsed.count()
    assert parsed.count() + access.malformed_lines(lines).count() == lines.count()


def test_file_report_counts_equal_table_counts(spark, scratch):
    lines = read_table(spark, f"{data_root()}/sf0.01", "access_lines")
    src = os.path.join(scratch, "logs")
    lines.select("value").write.text(src)
    counts = run_log_report(spark, src, os.path.join(scratch, "report"), on_malformed="drop").first()
    expected = access.browser_counts(access.parse_access_log(lines, on_malformed="drop")).first()
    assert tuple(counts) == tuple(expected)
    report = sorted(r.value for r in spark.read.text(os.path.join(scratch, "report")).collect())
    table = sorted(r.value for r in access.format_traffic_report(
        access.traffic_by_client(access.parse_access_log(lines, on_malformed="drop"))).collect())
    assert report == table


def _same(a, b):
    assert normalized(spark_rows(a)) == normalized(spark_rows(b))
