"""Loosely quoted carrier and airport lines, made up for the tests."""

from __future__ import annotations

import os

import pytest

from logbook.sources.patterns import read_airports_text, read_carriers_text


def written(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")
    return path


def test_header_goes_by_place(spark, scratch):
    path = written(scratch, "carriers", ['"Carrier","Name"', '"code","description"', '"AA","Say "hi", twice"', '"B","x","y"'])
    rows = [tuple(r) for r in read_carriers_text(spark, path).collect()]
    assert rows == [("code", "description"), ("AA", 'Say "hi", twice'), ('B","x', "y")]


def test_airport_texts_with_commas_and_quotes(spark, scratch):
    path = written(scratch, "airports", [
        "anything",
        '"AAA","North, "Old" Field","a","b, c","USA",1.5,-2.0',
        '"BBB","Field",Town,TX,"USA",1.0,2.0',
        '"CCC","Field","The "Bay"",TX,"Land "X"",1.0E-5,2.0',
    ])
    assert [tuple(r) for r in read_airports_text(spark, path).collect()] == [
        ("AAA", 'North, "Old" Field', "a", "b, c", "USA", 1.5, -2.0),
        ("BBB", "Field", "Town", "TX", "USA", 1.0, 2.0),
        ("CCC", "Field", 'The "Bay"', "TX", 'Land "X"', 1.0e-5, 2.0),
    ]


@pytest.mark.parametrize("line", ["", "AAA,Field,a,b,c,1,2", '"AAA","Field","a","b","USA",north,2.0', '"AAA","Field","a","USA",1.0,2.0'])
def test_other_airport_lines_fail(spark, scratch, line):
    path = written(scratch, "airports", ["header", line, '"BBB","Field","a","b","USA",1.0,2.0'])
    with pytest.raises(Exception, match="malformed airport line"):
        read_airports_text(spark, path).collect()
    assert read_airports_text(spark, path, on_malformed="drop").count() == 1
