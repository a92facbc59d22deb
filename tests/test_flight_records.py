"""The rule audit, the table with names, late aircraft and the report from files, on made-up flights."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from logbook.__main__ import main
from logbook.operators.connections import COLUMNS, missed_connections
from logbook.operators.flight_stats import aircraft_turnarounds, clean_flight_legs, delay_carryover
from logbook.plans.flight_tables import audit_flights, flight_details, read_flight_details, write_flight_details
from logbook.sources.tables import read_table
from tests.conftest import data_root

# A flight that obeys every rule; 6 March 2007 was a Tuesday.
FLIGHT = {
    "year": 2007, "month": 3, "day_of_month": 6, "day_of_week": 2, "dep_time": 900, "crs_dep_time": 855, "arr_time": 1010, "crs_arr_time": 1000,
    "unique_carrier": "AA", "flight_num": 1, "tail_num": "N1", "actual_elapsed_time": 70, "crs_elapsed_time": 65, "air_time": 50,
    "arr_delay": 20, "dep_delay": 5, "origin": "AAA", "dest": "BBB", "distance": 300, "taxi_in": 5, "taxi_out": 15,
    "cancelled": 0, "cancellation_code": None, "diverted": 0,
    "carrier_delay": 20, "weather_delay": None, "nas_delay": 0, "security_delay": 0, "late_aircraft_delay": 0,
}
SCHEMA = ", ".join(f"{c} {'string' if c in ('unique_carrier', 'tail_num', 'origin', 'dest', 'cancellation_code') else 'int'}" for c in FLIGHT)


def flights(spark, *changes):
    return spark.createDataFrame([tuple({**FLIGHT, **change}.values()) for change in changes], SCHEMA)


BROKEN = [
    ({}, []),
    ({"day_of_month": 31, "month": 4}, ["valid_date"]),
    ({"month": 13}, ["valid_date"]),
    ({"year": None, "day_of_week": 9}, ["valid_date"]),
    ({"year": 2008, "month": 2, "day_of_month": 29, "day_of_week": 5}, []),
    ({"day_of_week": 3}, ["weekday"]),
    ({"cancelled": 1}, ["cancelled_times"]),
    ({"cancelled": 1, "dep_time": None, "arr_time": None, "cancellation_code": "A"}, []),
    ({"arr_time": None}, ["completed_times"]),
    ({"arr_time": None, "diverted": 1}, []),
    ({"taxi_in": 6}, ["elapsed_sum"]),
    ({"taxi_in": None}, []),
    ({"nas_delay": 1}, ["cause_sum"]),
    ({"arr_delay": None}, ["cause_sum"]),
    ({"arr_delay": None, **{c: None for c in FLIGHT if c.endswith("_delay")}}, []),
    ({"cancellation_code": "B", "day_of_week": 1}, ["weekday", "cancellation_code"]),
]


def test_each_rule_alone_and_together(spark, scratch):
    numbered = [{**change, "flight_num": i} for i, (change, _) in enumerate(BROKEN)]
    counts = {r.rule: r.violations for r in audit_flights(flights(spark, *numbered, numbered[1]), f"{scratch}/rejects").collect()}
    assert counts == {"valid_date": 4, "weekday": 2, "cancelled_times": 1, "completed_times": 1, "elapsed_sum": 1, "cause_sum": 2, "cancellation_code": 1}
    rejects = spark.read.parquet(f"{scratch}/rejects")
    assert sorted((r.flight_num, r.broken_rules) for r in rejects.collect()) == sorted(
        (i, rules) for i, rules in [*enumerate(r for _, r in BROKEN), (1, ["valid_date"])] if rules
    )
    assert rejects.columns == [*FLIGHT, "broken_rules"]


def test_audit_of_good_and_of_no_records(spark, scratch):
    for i, table in enumerate([flights(spark, {}), flights(spark, {}).limit(0)]):
        found = audit_flights(table, f"{scratch}/{i}").collect()
        assert len(found) == 7 and {r.violations for r in found} == {0}


def test_details_take_one_whole_entry_for_a_code(spark, scratch):
    # Made-up lists with repeated codes.
    carriers = spark.createDataFrame([("AA", None), ("AA", "b"), ("AA", "Z"), ("aa", "x")], "code string, description string")
    airports = spark.createDataFrame(
        [("AAA", "North", None, "X", "USA", 1.0), ("AAA", "North", "city", None, "Peru", 2.0), ("AAA", None, "a", "a", "a", 3.0)],
        "iata string, airport string, city string, state string, country string, lat double",
    )
    legs = flights(spark, {}, {"unique_carrier": "ZZ", "month": 4}, {"dest": "AAA"})
    details = flight_details(legs, carriers, airports)
    path = os.path.join(scratch, "flights")
    for _ in range(2):  # a rerun replaces what it wrote
        write_flight_details(details, path)
    stored = read_flight_details(spark, path, details.columns)
    assert stored.columns[: len(FLIGHT)] == list(FLIGHT) and stored.dtypes == details.dtypes
    north, nowhere = ("North", "city", None, "Peru"), (None,) * 4
    found = [(r.dest, r.carrier_name, tuple(r)[-8:-4], tuple(r)[-4:]) for r in stored.orderBy("month", "dest").collect()]
    assert found == [("AAA", "Z", north, north), ("BBB", "Z", north, nowhere), ("BBB", None, north, nowhere)]


def test_late_aircraft_leave_late(spark):
    day = [
        {"dep_time": 900, "crs_dep_time": 900, "arr_time": 1000, "arr_delay": 15},
        {"dep_time": 1100, "crs_dep_time": 1045, "arr_time": 1200, "dep_delay": 15, "arr_delay": 14, "origin": "BBB", "dest": "AAA"},
        {"dep_time": 1300, "crs_dep_time": 1300, "arr_time": 1400, "dep_delay": None, "arr_delay": None},
        {"dep_time": 900, "crs_dep_time": 830, "arr_time": 1000, "dep_delay": 30, "day_of_month": 8, "origin": "BBB", "dest": "CCC"},
    ]
    found = delay_carryover(aircraft_turnarounds(flights(spark, *day))).collect()
    assert sorted(tuple(r) for r in found) == [("AAA", 0, 0, 1, 0, None), ("BBB", 1, 1, 0, 0, 1.0)]


def test_carryover_adds_up_over_the_stored_flights(spark):
    turnarounds = aircraft_turnarounds(clean_flight_legs(read_table(spark, f"{data_root()}/sf0.01", "flight_legs"))).cache()
    rows = turnarounds.where(F.col("arr_delay").isNotNull()).collect()
    assert rows
    for r in delay_carryover(turnarounds).collect():
        own = [(x.arr_delay >= 15, (x.next_dep_delay or 0) >= 15) for x in rows if x.arrival_airport == r.airport]
        assert tuple(r)[1:5] == tuple(sum(a == late and (left or not only) for a, left in own) for late, only in ((True, False), (True, True), (False, False), (False, True)))
    turnarounds.unpersist()


@pytest.mark.parametrize("extra,allowed", [("", True), ("\n", False), ("2007,6\n", False)])
def test_report_from_flight_files(spark, scratch, capsys, extra, allowed):
    # Made-up files.
    fields = ["2007", "6", "1", *"34567", "AA", *"9012345", "JFK", "LAX", "end"]
    files = {
        "carriers": 'code,description\n"AA","Air ""A"" \\"x\\""\n',
        "airports": 'iata,airport,city,state,country,lat,long\n"JFK","Kennedy","New York","NY","USA",1.0,2.0\n',
        "flights": ",".join("h" * 19) + "\n" + (",".join(fields) + "\n") * 3 + extra,
    }
    for name, text in files.items():
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write(text)
    command = ["flights", *(f"{scratch}/{name}.csv" for name in files), f"{scratch}/answers"]
    if not allowed:
        with pytest.raises(Exception, match="malformed flight line"):
            main(command)
        command += ["--on-malformed", "drop"]
    assert main(command) == 0
    found = [tuple(r) for r in spark.read.parquet(f"{scratch}/answers").orderBy("question").collect()]
    assert [(q, c, n) for q, c, _, n in found] == [
        ("city_movements", None, 3), ("flights_per_carrier", "AA", 3), ("least_busy_carrier", "AA", 3), ("top_airports_in_country", "JFK", None)
    ]


def test_connections_by_schedule_break_by_actual_times(spark):
    first = {"crs_dep_time": 2200, "crs_elapsed_time": 120, "crs_arr_time": 2400, "arr_delay": 30}  # AAA to BBB, midnight
    next_day = {"day_of_month": 7, "origin": "BBB", "dest": "CCC", "dep_delay": 0, "arr_delay": None}
    times = [44, 45, 49, 50, 180, 181]  # minutes after the scheduled arrival; passengers are there after 50
    onward = [{**next_day, "crs_dep_time": t // 60 * 100 + t % 60} for t in times]
    ruled_out = [
        {**onward[3], "dest": "AAA"}, {**onward[3], "dep_delay": None}, {**onward[3], "cancelled": 1}, {**onward[3], "month": 13},
    ]
    early = {**onward[4], "dep_delay": -131, "diverted": 1}  # left when the first flight's passengers were on their way
    table = flights(spark, first, *onward, *ruled_out, early, {**first, "diverted": 1}, {**first, "arr_delay": None})
    assert [tuple(r) for r in missed_connections(table).collect()] == [("BBB", 5, 3, 0.6)]
    assert missed_connections(table, 181, 181).first().connections == 1
    assert missed_connections(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        missed_connections(table, 50, 49)


def shuffled_rows(plan):
    """Rows that the shuffles of an executed plan wrote."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_rows(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(shuffled_rows(plan.children().apply(i)) for i in range(plan.children().size()))


def test_connections_of_a_busy_evening_shuffle_each_flight_twice(spark):
    # Made-up flights, dense enough for many connections, around the end of a counting period (19:44 that day).
    draw = random.Random(5)
    rows = []
    for number in range(600):
        departs, elapsed = draw.randrange(840, 1320), draw.randrange(40, 110)
        origin, dest = draw.sample(["AAA", "BBB", "CCC", "DDD"], 2)
        rows.append({
            "month": 4, "day_of_month": 4, "flight_num": number, "origin": origin, "dest": dest, "crs_elapsed_time": elapsed,
            "crs_dep_time": departs // 60 * 100 + departs % 60, "crs_arr_time": (departs + elapsed) % 1440 // 60 * 100 + (departs + elapsed) % 60,
            "dep_delay": draw.randrange(-10, 60), "arr_delay": draw.choice([None, *range(-20, 200)]), "departs": departs,
        })
    expected = {}
    for a in rows:
        for b in rows:
            gap = b["departs"] - a["departs"] - a["crs_elapsed_time"]
            if b["origin"] == a["dest"] and b["dest"] != a["origin"] and 45 <= gap <= 180 and a["arr_delay"] is not None:
                found = expected.setdefault(a["dest"], [0, 0])
                found[0] += 1
                found[1] += gap + b["dep_delay"] < a["arr_delay"] + 20
    result = missed_connections(flights(spark, *({k: v for k, v in r.items() if k != "departs"} for r in rows)))
    assert {r.airport: [r.connections, r.missed] for r in result.collect()} == expected
    # One departure and one arrival each, a few arrivals in two periods, and one sum for each airport and period.
    assert shuffled_rows(result._jdf.queryExecution().executedPlan()) < 2.5 * len(rows)


def test_clean_flights_with_few_columns_are_those_of_whole_rows(spark):
    table = flights(
        spark, {}, {}, {"flight_num": 2}, {"carrier_delay": None, "weather_delay": 20}, {"tail_num": None}, {"tail_num": ""}, {"dest": "CCC"}, {"year": None},
    )
    few = clean_flight_legs(table, COLUMNS)
    assert few.columns == COLUMNS
    assert sorted(few.collect()) == sorted(clean_flight_legs(table).select(COLUMNS).collect())
    assert few.count() == 6
