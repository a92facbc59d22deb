"""Reference SQL (DuckDB dialect) stating what each exact flight job returns.

Each constant is a complete query over the stored tables (flight_legs,
carrier_ref, airport_ref), which the test suite runs in DuckDB and compares
with the Spark jobs.
"""

# The flight table: dated rows, repeats kept.
_FLIGHTS = """
flights AS (
    SELECT year, month, day_of_month AS day, unique_carrier AS carrier_code, origin, dest
    FROM flight_legs
    WHERE year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL
)"""

# The cleaned on-time table: dated rows, each distinct row once.
_CLEAN = """
clean AS (
    SELECT DISTINCT * FROM flight_legs
    WHERE year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL
)"""

_MOVES = """
moves AS (
    SELECT year, month, day_of_month, origin AS iata FROM clean
    UNION ALL
    SELECT year, month, day_of_month, dest AS iata FROM clean
)"""

FLIGHTS_PER_CARRIER_SQL = f"""WITH {_FLIGHTS},
counts AS (SELECT carrier_code, count(*) AS flight_count FROM flights GROUP BY carrier_code)
SELECT c.carrier_code, r.description, c.flight_count
FROM counts c JOIN carrier_ref r ON r.code = c.carrier_code
ORDER BY c.flight_count DESC, c.carrier_code"""

AIRPORTS_IN_CITY_SQL = """SELECT iata FROM airport_ref WHERE city = 'New York'"""

AIRPORTS_IN_COUNTRY_SQL = """SELECT DISTINCT iata, airport FROM airport_ref WHERE country = 'USA'"""

AIRPORT_MOVEMENTS_SQL = f"""WITH {_FLIGHTS}
SELECT year, month, origin AS iata FROM flights
UNION ALL
SELECT year, month, dest AS iata FROM flights"""

CITY_MOVEMENTS_SQL = f"""WITH {_FLIGHTS},
city AS (SELECT iata FROM airport_ref WHERE city = 'New York'),
month_moves AS (
    SELECT origin AS iata FROM flights WHERE year = 2007 AND month = 6
    UNION ALL
    SELECT dest AS iata FROM flights WHERE year = 2007 AND month = 6
)
SELECT count(*) AS movements FROM month_moves m JOIN city c ON c.iata = m.iata"""

CITY_MOVEMENTS_UNION_SQL = f"""WITH {_FLIGHTS},
city AS (SELECT iata FROM airport_ref WHERE city = 'New York'),
counts AS (
    SELECT count(*) AS number FROM flights f JOIN city a ON a.iata = f.origin WHERE year = 2007 AND month = 6
    UNION
    SELECT count(*) AS number FROM flights f JOIN city a ON a.iata = f.dest WHERE year = 2007 AND month = 6
)
SELECT CAST(COALESCE(sum(number), 0) AS BIGINT) AS movements FROM counts"""

_SEASON = f"""{_FLIGHTS},
season_moves AS (
    SELECT origin AS iata FROM flights WHERE month BETWEEN 6 AND 8
    UNION ALL
    SELECT dest AS iata FROM flights WHERE month BETWEEN 6 AND 8
),
season_counts AS (SELECT iata, count(*) AS movements FROM season_moves GROUP BY iata),
usa AS (SELECT DISTINCT iata, airport FROM airport_ref WHERE country = 'USA')"""

TOP_AIRPORTS_OVERALL_SQL = f"""WITH {_SEASON},
top AS (SELECT iata FROM season_counts ORDER BY movements DESC, iata LIMIT 5)
SELECT u.iata, u.airport FROM top t JOIN usa u ON u.iata = t.iata"""

TOP_AIRPORTS_IN_COUNTRY_SQL = f"""WITH {_SEASON},
pairs AS (SELECT iata, count(*) AS pairs FROM usa GROUP BY iata),
top AS (
    SELECT s.iata FROM season_counts s JOIN pairs p ON p.iata = s.iata
    ORDER BY s.movements * p.pairs DESC, s.iata LIMIT 5
)
SELECT a.iata, a.airport FROM top t JOIN airport_ref a ON a.iata = t.iata"""

TOP_AIRPORTS_UNION_SQL = f"""WITH {_SEASON},
directional AS (
    SELECT dest AS iata, count(*) AS number FROM flights WHERE month BETWEEN 6 AND 8 GROUP BY dest
    UNION
    SELECT origin AS iata, count(*) AS number FROM flights WHERE month BETWEEN 6 AND 8 GROUP BY origin
)
SELECT d.iata, CAST(sum(number) AS BIGINT) AS movements
FROM directional d JOIN usa a ON a.iata = d.iata
GROUP BY d.iata ORDER BY movements DESC, d.iata LIMIT 5"""

LEAST_BUSY_CARRIER_SQL = f"""WITH {_FLIGHTS},
chosen AS (
    SELECT carrier_code, count(*) AS flight_count FROM flights GROUP BY carrier_code
    ORDER BY flight_count, carrier_code LIMIT 1
)
SELECT c.carrier_code, r.description, c.flight_count FROM chosen c JOIN carrier_ref r ON r.code = c.carrier_code"""

FLIGHT_DUPLICATE_REPORT_SQL = """SELECT year, month, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM flight_legs d
                              WHERE d.year IS NOT DISTINCT FROM g.year AND d.month IS NOT DISTINCT FROM g.month)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flight_legs d
                              WHERE d.year IS NOT DISTINCT FROM g.year AND d.month IS NOT DISTINCT FROM g.month)) AS repeated
FROM flight_legs g GROUP BY year, month"""

UNKNOWN_CARRIER_CODES_SQL = """SELECT unique_carrier AS carrier_code, count(*) AS flights FROM flight_legs
WHERE unique_carrier NOT IN (SELECT code FROM carrier_ref WHERE code IS NOT NULL)
GROUP BY unique_carrier"""

UNKNOWN_AIRPORT_CODES_SQL = """WITH ends AS (
    SELECT origin AS iata, 1 AS d, 0 AS a FROM flight_legs
    UNION ALL
    SELECT dest AS iata, 0 AS d, 1 AS a FROM flight_legs
)
SELECT iata, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals FROM ends
WHERE iata NOT IN (SELECT iata FROM airport_ref WHERE iata IS NOT NULL)
GROUP BY iata"""

STATE_MOVEMENTS_SQL = f"""WITH {_CLEAN}, {_MOVES},
places AS (SELECT DISTINCT iata, country, state FROM airport_ref)
SELECT p.country, p.state, count(*) AS movements FROM moves m JOIN places p ON p.iata = m.iata
GROUP BY p.country, p.state"""

AIRPORT_FLOW_BALANCE_SQL = f"""WITH {_CLEAN},
ends AS (SELECT origin AS iata, 1 AS d, 0 AS a FROM clean UNION ALL SELECT dest, 0, 1 FROM clean)
SELECT iata, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
       CAST(sum(d) - sum(a) AS BIGINT) AS net
FROM ends GROUP BY iata"""

CARRIER_SHARE_BY_AIRPORT_SQL = f"""WITH {_CLEAN},
pairs AS (SELECT origin, unique_carrier AS carrier_code, count(*) AS departures FROM clean GROUP BY origin, unique_carrier)
SELECT origin, carrier_code, departures, departures / sum(departures) OVER (PARTITION BY origin) AS share FROM pairs"""

AIRCRAFT_UTILIZATION_SQL = f"""WITH {_CLEAN}
SELECT tail_num, year, count(*) AS flights, CAST(sum(distance) AS BIGINT) AS miles,
       CAST(COALESCE(sum(air_time), 0) AS BIGINT) AS air_minutes
FROM clean WHERE cancelled = 0 AND tail_num IS NOT NULL GROUP BY tail_num, year"""

MONTHLY_MOVEMENTS_ROLLUP_SQL = f"""WITH {_CLEAN}, {_MOVES}
SELECT 'airport' AS level, year, month, iata, count(*) AS movements FROM moves GROUP BY year, month, iata
UNION ALL SELECT 'month', year, month, NULL, count(*) FROM moves GROUP BY year, month
UNION ALL SELECT 'year', year, NULL, NULL, count(*) FROM moves GROUP BY year
UNION ALL SELECT 'all', NULL, NULL, NULL, count(*) FROM moves"""

CARRIER_RANK_BY_MONTH_SQL = f"""WITH {_CLEAN},
per AS (SELECT year, month, unique_carrier AS carrier_code, count(*) AS flights FROM clean GROUP BY year, month, unique_carrier)
SELECT year, month, carrier_code, flights,
       CAST(dense_rank() OVER (PARTITION BY year, month ORDER BY flights DESC) AS INTEGER) AS rank
FROM per"""

AIRPORT_MONTH_OVER_MONTH_SQL = f"""WITH {_CLEAN}, {_MOVES},
monthly AS (SELECT iata, year, month, year * 12 + month - 1 AS m, count(*) AS movements FROM moves GROUP BY iata, year, month),
first_month AS (SELECT min(year * 12 + month - 1) AS m0 FROM clean)
SELECT a.iata, a.year, a.month, a.movements,
       CASE WHEN a.m = (SELECT m0 FROM first_month) THEN NULL ELSE COALESCE(b.movements, 0) END AS prev_movements,
       a.movements - CASE WHEN a.m = (SELECT m0 FROM first_month) THEN NULL ELSE COALESCE(b.movements, 0) END AS change
FROM monthly a LEFT JOIN monthly b ON b.iata = a.iata AND b.m = a.m - 1"""

DEPARTURE_HOUR_DELAY_PROFILE_SQL = f"""WITH {_CLEAN},
hours AS (SELECT CASE WHEN crs_dep_time // 100 = 24 THEN 0 ELSE crs_dep_time // 100 END AS hour, * FROM clean)
SELECT CAST(hour AS INTEGER) AS hour, count(*) AS flights, CAST(count_if(cancelled = 1) AS BIGINT) AS cancelled,
       CAST(count_if(cancelled = 1) AS DOUBLE) / count(*) AS cancel_rate, avg(dep_delay) AS avg_dep_delay
FROM hours GROUP BY hour"""

CARRIER_MONTHLY_FLIGHTS_SQL = f"""WITH {_CLEAN}
SELECT unique_carrier AS carrier_code, year, month, count(*) AS flights,
       CAST(count_if(cancelled = 1) AS BIGINT) AS cancelled, CAST(count_if(diverted = 1) AS BIGINT) AS diverted
FROM clean GROUP BY unique_carrier, year, month"""

ROUTE_FLIGHTS_SQL = f"""WITH {_CLEAN}
SELECT origin, dest, count(*) AS flights, CAST(count_if(cancelled = 1) AS BIGINT) AS cancelled,
       avg(arr_delay) AS avg_arr_delay
FROM clean GROUP BY origin, dest"""

TOP_ROUTES_SQL = f"""WITH {_CLEAN},
pairs AS (SELECT least(origin, dest) AS airport_a, greatest(origin, dest) AS airport_b, count(*) AS flights
          FROM clean GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY flights DESC, airport_a, airport_b) AS INTEGER) AS rank, airport_a, airport_b, flights
FROM pairs ORDER BY flights DESC, airport_a, airport_b LIMIT 10"""

CARRIER_ON_TIME_RATE_SQL = f"""WITH {_CLEAN}
SELECT unique_carrier AS carrier_code, count(*) AS completed, CAST(count_if(arr_delay < 15) AS BIGINT) AS on_time,
       CAST(count_if(arr_delay < 15) AS DOUBLE) / count(*) AS on_time_rate
FROM clean WHERE cancelled = 0 AND diverted = 0 AND arr_delay IS NOT NULL GROUP BY unique_carrier"""

MEAN_DELAY_BY_CARRIER_YEAR_SQL = f"""WITH {_CLEAN}
SELECT unique_carrier AS carrier_code, year, count(*) AS flights, avg(dep_delay) AS avg_dep_delay,
       avg(arr_delay) AS avg_arr_delay
FROM clean GROUP BY unique_carrier, year"""

CANCELLATIONS_BY_CODE_SQL = f"""WITH {_CLEAN}
SELECT year, month, cancellation_code, count(*) AS cancellations FROM clean WHERE cancelled = 1
GROUP BY year, month, cancellation_code"""

DELAY_CAUSE_MINUTES_BY_CARRIER_SQL = f"""WITH {_CLEAN}
SELECT unique_carrier AS carrier_code, year, count(carrier_delay) AS delayed_flights,
       CAST(COALESCE(sum(carrier_delay), 0) AS BIGINT) AS carrier_minutes,
       CAST(COALESCE(sum(weather_delay), 0) AS BIGINT) AS weather_minutes,
       CAST(COALESCE(sum(nas_delay), 0) AS BIGINT) AS nas_minutes,
       CAST(COALESCE(sum(security_delay), 0) AS BIGINT) AS security_minutes,
       CAST(COALESCE(sum(late_aircraft_delay), 0) AS BIGINT) AS late_aircraft_minutes
FROM clean GROUP BY unique_carrier, year"""

CANCELLATION_RATE_BY_CARRIER_MONTH_SQL = f"""WITH {_CLEAN}
SELECT unique_carrier AS carrier_code, month, count(*) AS flights, CAST(count_if(cancelled = 1) AS BIGINT) AS cancelled,
       CAST(count_if(cancelled = 1) AS DOUBLE) / count(*) AS cancel_rate
FROM clean GROUP BY unique_carrier, month"""

AIRPORT_BUSIEST_DAY_SQL = f"""WITH {_CLEAN}, {_MOVES},
per_day AS (SELECT iata, make_date(year, month, day_of_month) AS d, count(*) AS movements FROM moves GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY iata ORDER BY movements DESC, d) AS rn FROM per_day)
SELECT iata, d AS busiest_date, movements FROM ranked WHERE rn = 1"""

AIRPORT_CONNECTIVITY_SQL = f"""WITH {_CLEAN}
SELECT origin AS iata, count(DISTINCT CASE WHEN dest <> origin THEN dest END) AS destinations, count(*) AS departures
FROM clean GROUP BY origin"""

FLIGHT_TABLE_PARTITIONS_SQL = f"""WITH {_CLEAN}
SELECT year, month, count(*) AS rows FROM clean GROUP BY year, month"""

CARRIER_ROUTE_OVERLAP_SQL = f"""WITH {_CLEAN},
per_carrier AS (SELECT origin, dest, unique_carrier AS carrier, count(*) AS n FROM clean GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY origin, dest ORDER BY n DESC, carrier) AS rn,
                  count(*) OVER (PARTITION BY origin, dest) AS carriers,
                  sum(n) OVER (PARTITION BY origin, dest) AS flights
           FROM per_carrier)
SELECT origin, dest, carriers, CAST(flights AS BIGINT) AS flights, carrier AS top_carrier,
       CAST(n AS DOUBLE) / flights AS top_share
FROM ranked WHERE rn = 1 AND carriers > 1"""

FLIGHT_RECORD_AUDIT_SQL = """WITH dated AS (
    SELECT *, CASE WHEN month BETWEEN 1 AND 12 AND day_of_month BETWEEN 1 AND 31
                   THEN try_cast(format('{:04d}-{:02d}-{:02d}', year, month, day_of_month) AS DATE) END AS date,
           coalesce(carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay) IS NOT NULL AS has_cause,
           coalesce(carrier_delay, 0) + coalesce(weather_delay, 0) + coalesce(nas_delay, 0) + coalesce(security_delay, 0)
               + coalesce(late_aircraft_delay, 0) AS cause_minutes
    FROM flight_legs
)
UNPIVOT (
    SELECT count_if(date IS NULL) AS valid_date,
           count_if(isodow(date) <> day_of_week) AS weekday,
           count_if(cancelled = 1 AND (dep_time IS NOT NULL OR arr_time IS NOT NULL)) AS cancelled_times,
           count_if(cancelled = 0 AND diverted = 0 AND (dep_time IS NULL OR arr_time IS NULL)) AS completed_times,
           count_if(actual_elapsed_time <> air_time + taxi_in + taxi_out) AS elapsed_sum,
           count_if(has_cause AND cause_minutes IS DISTINCT FROM arr_delay) AS cause_sum,
           count_if(cancellation_code IS NOT NULL AND cancelled <> 1) AS cancellation_code
    FROM dated
) ON COLUMNS(*) INTO NAME rule VALUE violations"""

FLIGHT_DETAILS_SQL = f"""WITH {_CLEAN},
carriers AS (
    SELECT code, description FROM carrier_ref
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY description NULLS LAST) = 1
),
airports AS (
    SELECT iata, airport, city, state, country FROM airport_ref
    QUALIFY row_number() OVER (PARTITION BY iata ORDER BY airport NULLS LAST, city NULLS LAST, state NULLS LAST, country NULLS LAST) = 1
)
SELECT clean.*, description AS carrier_name,
       o.airport AS origin_airport, o.city AS origin_city, o.state AS origin_state, o.country AS origin_country,
       d.airport AS dest_airport, d.city AS dest_city, d.state AS dest_state, d.country AS dest_country
FROM clean LEFT JOIN carriers ON code = unique_carrier LEFT JOIN airports o ON o.iata = origin LEFT JOIN airports d ON d.iata = dest"""

FLIGHT_ANSWERS_SQL = f"""
SELECT 'flights_per_carrier' AS question, carrier_code AS code, description AS name, flight_count AS number FROM ({FLIGHTS_PER_CARRIER_SQL})
UNION ALL SELECT 'city_movements', NULL, NULL, movements FROM ({CITY_MOVEMENTS_SQL})
UNION ALL SELECT 'top_airports_in_country', iata, airport, NULL FROM ({TOP_AIRPORTS_IN_COUNTRY_SQL})
UNION ALL SELECT 'least_busy_carrier', carrier_code, description, flight_count FROM ({LEAST_BUSY_CARRIER_SQL})"""

# Minutes since 1970 by schedule; the arrival is on the day nearest to departure plus elapsed time.
MISSED_CONNECTIONS_SQL = f"""WITH {_CLEAN},
dated AS (
    SELECT *, 1440 * date_diff('day', DATE '1970-01-01', TRY_CAST(concat_ws('-', year, month, day_of_month) AS DATE)) AS midnight
    FROM clean WHERE cancelled = 0
),
clocks AS (
    SELECT *, midnight + crs_dep_time // 100 * 60 + crs_dep_time % 100 AS departs,
           midnight + crs_arr_time // 100 * 60 + crs_arr_time % 100 AS clock
    FROM dated WHERE midnight IS NOT NULL
),
timed AS (SELECT *, clock + 1440 * CAST(ceil((departs + crs_elapsed_time - clock - 720) / 1440.0) AS BIGINT) AS arrives FROM clocks),
pairs AS (
    SELECT a.dest AS airport, b.departs + b.dep_delay < a.arrives + a.arr_delay + 20 AS missed
    FROM timed a JOIN timed b ON b.origin = a.dest AND b.dest <> a.origin AND b.departs BETWEEN a.arrives + 45 AND a.arrives + 180
    WHERE a.diverted = 0
)
SELECT airport, count(*) AS connections, count_if(missed) AS missed, count_if(missed) / count(*) AS missed_rate
FROM pairs WHERE missed IS NOT NULL GROUP BY airport"""
