"""The log job on small hand-built lines: parsing, sizes, browsers, traffic and the text report."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Row

from logbook.__main__ import main
from logbook.operators.access import (
    browser_counts,
    format_traffic_report,
    parse_access_log,
    traffic_by_client,
    with_response_bytes,
)
from logbook.plans.log_report import run_log_report

# Log lines, clients and agents below are made up for the tests; some are malformed on purpose.
AGENT = "TestReader/1.4 (made up; +http://reader.example/about)"


def line(client="ip1", when="03/Mar/2026:09:15:30 -0400", path="/a.jpg", size="40028", agent=AGENT, status="200"):
    return f'{client} - - [{when}] "GET {path} HTTP/1.1" {status} {size} "-" "{agent}"'


def lines_df(spark, values):
    return spark.createDataFrame([Row(value=v) for v in values], "value string")


def report(spark, values):
    requests = parse_access_log(lines_df(spark, values), on_malformed="drop")
    return sorted(r.value for r in format_traffic_report(traffic_by_client(requests)).collect())


def test_two_lines_of_one_client(spark):
    a = line(size="40028", path="/albums/lake/17.jpg")
    b = line(when="03/Mar/2026:09:48:02 -0400", size="56927", path="/albums/hill/4.jpg")
    assert report(spark, [a, b]) == ["ip1,96955,48477.5"]


def test_whole_mean_keeps_its_fraction(spark):
    a = line(size="40028")
    c = line(when="03/Mar/2026:09:48:02 -0400", size="56928")
    assert report(spark, [a, c]) == ["ip1,96956,48478.0"]


@pytest.mark.parametrize(
    "token,expected",
    [("-", 0), ("1", 1), ("1.0", 0), ("-5", -5), ("007", 7), ("7e2", 0), ("2147483648", 0), ("2147483647", 2147483647), ("+5", 5)],
)
def test_size_token_to_bytes(spark, token, expected):
    df = spark.createDataFrame([Row(size=token)], "size string")
    assert with_response_bytes(df).first().bytes == expected


def test_unparseable_size_counts_in_the_mean(spark):
    assert report(spark, [line(size="100"), line(size="-")]) == ["ip1,100,50.0"]


def test_totals_do_not_wrap(spark):
    assert report(spark, [line(size="2147483647"), line(size="1")]) == ["ip1,2147483648,1.073741824E9"]


def test_large_mean_uses_exponent(spark):
    assert report(spark, [line(size="10000000")]) == ["ip1,10000000,1.0E7"]


def test_browser_families(spark):
    agents = ["Firefox/3.6 (compatible; MSIE 7.0)", "msie firefox", "Mozilla/5.0", "Mozilla/5.0 Gecko Firefox/4.0"]
    requests = parse_access_log(lines_df(spark, [line(agent=a) for a in agents]))
    assert [r.browser for r in requests.collect()] == ["ie", "other", "other", "firefox"]
    assert tuple(browser_counts(requests).first()) == (1, 1, 2)


def test_browser_counts_on_no_lines(spark):
    empty = parse_access_log(lines_df(spark, []))
    assert tuple(browser_counts(empty).first()) == (0, 0, 0)


@pytest.mark.parametrize(
    "bad",
    [
        "",
        line(client="10.0.0.1"),
        line() + " ",
        line(agent=""),
        line(status="2000"),
        line()[:40],
        line(when="2026-03-06T20:30:35Z"),
    ],
)
def test_malformed_lines_fail_by_default_and_drop_on_request(spark, bad):
    df = lines_df(spark, [line(), bad])
    with pytest.raises(Exception, match="malformed log line"):
        parse_access_log(df).count()
    assert parse_access_log(df, on_malformed="drop").count() == 1


def test_odd_but_valid_lines_are_accepted(spark):
    quoted = 'ip7 - - [01/Mar/2026:00:00:00 +0000] "GET /a"b" HTTP/1.1" 200 5 "" "Agent"'
    rows = parse_access_log(lines_df(spark, [quoted])).collect()
    assert [(r.ip, r.size, r.bytes, r.agent) for r in rows] == [("ip7", "5", 5, "Agent")]


def test_log_report_fails_on_a_malformed_line(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "part.log"), "w") as f:
        f.write(line() + "\n\n")
    with pytest.raises(Exception, match="malformed log line"):
        run_log_report(spark, src, os.path.join(scratch, "out"))
    dropped = run_log_report(spark, src, os.path.join(scratch, "out2"), on_malformed="drop")
    assert tuple(dropped.first()) == (0, 0, 1)


def test_report_from_the_command_line(spark, scratch):
    # Made-up log lines.
    text = ['ip7 - - [01/Mar/2026:00:00:00 +0000] "GET /a HTTP/1.1" 200 %s "-" "MSIE"' % n for n in (10, 20)]
    spark.createDataFrame([(t,) for t in text], "value string").write.text(f"{scratch}/logs")
    assert main(["report", f"{scratch}/logs", f"{scratch}/report"]) == 0
    assert [r.value for r in spark.read.text(f"{scratch}/report").collect()] == ["ip7,30,15.0"]
