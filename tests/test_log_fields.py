"""Fields of valid log lines with quotes in every place that allows them, against the grammar's own groups."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from logbook.functions.access import LOG_LINE_PATTERN, field_of, line_fields
from logbook.operators.access import parse_access_log, typed_requests

NAMES = ["ip", "ident", "user", "time", "offset", "request", "status", "size", "referrer", "agent"]


def made_up_lines(n: int) -> list[str]:
    """Random lines over few characters, so that quotes, blanks and digits meet in every order; some are malformed."""
    rng = random.Random(5)

    def text(letters, least=1):
        return "".join(rng.choice(letters) for _ in range(rng.randint(least, 6)))

    def made():
        plain = 'a"1[]-é'
        request, referrer, agent = text('a" 1\n', 1), text("a 1/", 0), text("a 1", 0)
        return f'ip{rng.randint(1, 9)} {text(plain)} {text(plain)} [{text("0/:Aa")} +0000] "{request}" 200 {text(plain)} "{referrer}" "{agent}"'

    return [made() for _ in range(n)]


def test_fields_equal_the_groups_of_the_grammar(spark):
    lines = made_up_lines(3000)
    fields = spark.createDataFrame([(v,) for v in lines], "value string").select(
        "value", F.explode(F.array(line_fields("value"))).alias("fields")
    )
    grammar = re.compile(LOG_LINE_PATTERN.replace("\\z", "\\Z"), re.ASCII)
    found = 0
    for row in fields.select("value", *(field_of("fields", n).alias(n) for n in NAMES)).collect():
        match = grammar.match(row.value)
        assert tuple(row[1:]) == (match.groups() if match else ("",) * 10), row.value
        found += bool(match)
    assert found > 1000


def test_quotes_in_the_user_field_shift_nothing(spark):
    # A made-up line.
    line = 'ip1 - "bob" [03/Mar/2026:09:15:30 -0400] "GET /a HTTP/1.1" 200 500 "-" "MSIE"'
    lines = spark.createDataFrame([(line,)], "value string")
    row = parse_access_log(lines).first()
    assert (row.size, row.bytes, row.browser) == ("500", 500, "ie")
    row = typed_requests(lines).first()
    assert (row.request, row.status, str(row.event_date)) == ("GET /a HTTP/1.1", 200, "2026-03-03")
