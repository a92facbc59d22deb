"""Carrier and airport questions on small hand-built flight, carrier and airport rows."""

from __future__ import annotations

from pyspark.sql import functions as F

# Flights, carriers and airports below are made up for the tests.
FLIGHT_SCHEMA = "year int, month int, day int, carrier_code string, origin string, dest string"
AIRPORT_SCHEMA = "iata string, airport string, city string, state string, country string, lat double, long double"


def flights_df(spark, rows):
    df = spark.createDataFrame(rows, FLIGHT_SCHEMA)
    return df.withColumn("airports", F.array("origin", "dest"))


def airports_df(spark, rows):
    return spark.createDataFrame(rows, AIRPORT_SCHEMA)


def nyc(spark):
    return airports_df(
        spark,
        [
            ("JFK", "Kennedy", "New York", "NY", "USA", 40.6, -73.8),
            ("LGA", "LaGuardia", "New York", "NY", "USA", 40.7, -73.9),
            ("EWR", "Newark", "Newark", "NJ", "USA", 40.7, -74.2),
            ("XNY", "Near miss", "New York ", "NY", "USA", 0.0, 0.0),
            ("YYZ", "Pearson", "Toronto", None, "Canada", 43.7, -79.6),
        ],
    )


def one(df):
    return df.first()[0]


def test_turnarounds_pair_consecutive_flights_across_days(spark):
    from logbook.operators.flight_stats import aircraft_turnarounds

    cols = "year int, month int, day_of_month int, tail_num string, origin string, dest string, crs_dep_time int, dep_time int, arr_time int, cancelled int, diverted int"
    rows = [
        (2007, 1, 1, "N1", "A", "B", 800, 805, 1000, 0, 0),
        (2007, 1, 1, "N1", "B", "C", 1100, 1110, 1300, 0, 0),
        (2007, 1, 1, "N1", "C", "D", 2300, 2310, 130, 0, 0),  # lands after midnight
        (2007, 1, 3, "N1", "D", "A", 600, 600, 800, 0, 0),
        (2007, 1, 2, "N1", "X", "Y", 900, None, None, 1, 0),  # cancelled, skipped
        (2007, 1, 1, "N2", "A", "B", 800, 800, 900, 0, 0),
    ]
    df = spark.createDataFrame(rows, cols)
    got = sorted(
        (r.tail_num, r.arrival_airport, r.ground_minutes, r.same_airport) for r in aircraft_turnarounds(df).collect()
    )
    # B: 10:00 -> 11:10 is 70; C: 13:00 -> 23:10 is 610; D: 01:30 on the 2nd -> 06:00 on the 3rd is 1710
    assert got == [("N1", "B", 70, True), ("N1", "C", 610, True), ("N1", "D", 1710, True)]


def test_turnarounds_match_a_per_aircraft_sort(spark):
    import duckdb

    from logbook.operators.flight_stats import aircraft_turnarounds, clean_flight_legs
    from logbook.sources.tables import read_table
    from tests.conftest import data_root

    d = f"{data_root()}/sf0.01"
    got = sorted(
        (r.tail_num, r.arrived_at_minute, r.next_departure_minute, r.next_origin)
        for r in aircraft_turnarounds(clean_flight_legs(read_table(spark, d, "flight_legs"))).collect()
    )
    # Brute force: every completed flight of an aircraft, in scheduled order, paired with the next one.
    rows = duckdb.sql(f"""
        WITH done AS (
            SELECT DISTINCT * FROM '{d}/flight_legs.parquet'
            WHERE year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL
        ), timed AS (
            SELECT tail_num, origin, dest,
                   (make_date(year, month, day_of_month) - DATE '1970-01-01') * 1440 AS base,
                   crs_dep_time, dep_time, arr_time
            FROM done
            WHERE cancelled = 0 AND diverted = 0 AND tail_num IS NOT NULL
              AND dep_time IS NOT NULL AND arr_time IS NOT NULL
        ), minutes AS (
            SELECT tail_num, origin, dest,
                   base + (crs_dep_time // 100) * 60 + crs_dep_time % 100 AS sched,
                   base + (dep_time // 100) * 60 + dep_time % 100 AS dep,
                   base + (arr_time // 100) * 60 + arr_time % 100 + CASE WHEN arr_time < dep_time THEN 1440 ELSE 0 END AS arr
            FROM timed
        )
        SELECT tail_num, arr, lead(dep) OVER w AS next_dep, lead(origin) OVER w AS next_origin
        FROM minutes
        WINDOW w AS (PARTITION BY tail_num ORDER BY sched, dep, origin, dest, arr)
    """).fetchall()
    expected = sorted((t, a, n, o) for t, a, n, o in rows if n is not None)
    assert got == expected
