"""Readers on small hand-written files: CSV headers and escapes, flight files, pattern loaders."""

from __future__ import annotations

import os

import pytest

from logbook.sources import (
    read_airports_text,
    read_carriers_text,
)


# File contents below are made up for the tests; some lines are malformed on purpose.


def write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def flight_line(year="2007", month="6", day="1", carrier="AA", origin="JFK", dest="LGA", width=20):
    fields = [year, month, day] + ["x"] * 5 + [carrier] + ["y"] * 7 + [origin, dest]
    fields += ["z"] * (width - len(fields))
    return ",".join(fields)


HEADER = ",".join(f"c{i}" for i in range(20))


def test_carrier_lines_split_at_the_last_separator(spark, scratch):
    text = '"Code","Description"\n"AA","American"\n"BB","Says ""hi"" \\ there","and more"\n"CC",""\n'
    folder = write(os.path.join(scratch, "carriers"), "carriers.csv", text)
    rows = sorted(tuple(r) for r in read_carriers_text(spark, folder).collect())
    assert rows == [("AA", "American"), ('BB","Says ""hi"" \\ there', "and more"), ("CC", "")]


def test_carrier_line_without_quotes_fails(spark, scratch):
    folder = write(os.path.join(scratch, "carriers"), "carriers.csv", '"Code","Description"\nAA,American\n')
    with pytest.raises(Exception, match="malformed carrier line"):
        read_carriers_text(spark, folder).count()


def test_airport_lines_with_optional_city_and_state_quotes(spark, scratch):
    text = (
        '"iata","airport","city","state","country","lat","long"\n'
        '"JFK","Kennedy","New York","NY","USA",40.64,-73.78\n'
        '"YYZ","Pearson",Toronto,ON,"Canada",43.68,-79.63\n'
    )
    folder = write(os.path.join(scratch, "airports"), "airports.csv", text)
    rows = sorted(tuple(r) for r in read_airports_text(spark, folder).collect())
    assert rows == [
        ("JFK", "Kennedy", "New York", "NY", "USA", 40.64, -73.78),
        ("YYZ", "Pearson", "Toronto", "ON", "Canada", 43.68, -79.63),
    ]


@pytest.mark.parametrize("bad", ['JFK,"Kennedy","New York","NY","USA",40.64,-73.78', '"JFK","Kennedy","New York","NY","USA",4.0.1,-73.78'])
def test_airport_line_with_unquoted_code_or_bad_number_fails(spark, scratch, bad):
    text = '"iata","airport","city","state","country","lat","long"\n' + bad + "\n"
    folder = write(os.path.join(scratch, "airports"), "airports.csv", text)
    with pytest.raises(Exception, match="malformed airport line"):
        read_airports_text(spark, folder).count()
    assert read_airports_text(spark, folder, on_malformed="drop").count() == 0
