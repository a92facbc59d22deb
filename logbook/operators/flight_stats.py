"""Analytics over the on-time records.

``legs`` is the on-time table with its original columns (year, month,
day_of_month, day_of_week, dep_time, crs_dep_time, arr_time, crs_arr_time,
unique_carrier, flight_num, tail_num, elapsed and air times, arr_delay,
dep_delay, origin, dest, distance, taxi times, cancelled,
cancellation_code, diverted and the five delay-cause columns).  Most
operators expect the cleaned table of :func:`clean_flight_legs`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DATE_COLUMNS = ["year", "month", "day_of_month"]
DELAY_CAUSES = {
    "carrier_minutes": "carrier_delay",
    "weather_minutes": "weather_delay",
    "nas_minutes": "nas_delay",
    "security_minutes": "security_delay",
    "late_aircraft_minutes": "late_aircraft_delay",
}


def _n() -> Column:
    return F.count(F.lit(1))


def _dated() -> Column:
    return F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day_of_month").isNotNull()


def clean_flight_legs(legs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with a full date, each distinct row once (nulls compare equal), values unchanged.

    One shuffle on the whole row, with map-side partial aggregation, so even a
    row repeated very many times is collapsed before it is shuffled.

    With ``columns``, only these are returned, still one row for each distinct whole row.  The other columns are
    then shuffled as a 64-bit hash, which makes the shuffle much smaller.  Two different rows are only taken for
    one if they agree in all of ``columns`` and, by a chance of one in 2^64, in the hash.
    """
    dated = legs.filter(_dated())
    if columns is None:
        return dated.dropDuplicates()
    # The hash skips nulls, so each value is followed by whether it is null.
    others = [part for c in legs.columns if c not in columns for part in (F.col(c), F.col(c).isNull())]
    return dated.select(*columns, F.xxhash64(*others, F.lit(0)).alias("_others")).dropDuplicates().drop("_others")


def undated_flight_legs(legs: DataFrame) -> DataFrame:
    """Rows missing the year, month or day of month (the ingest quarantine)."""
    return legs.filter(~_dated())


def flight_duplicate_report(legs: DataFrame) -> DataFrame:
    """Exact repeated rows per (year, month): ``year, month, rows, distinct_rows, repeated``."""
    copies = legs.groupBy(*legs.columns).agg(_n().alias("_copies"))
    per_month = copies.groupBy("year", "month").agg(
        F.sum("_copies").alias("rows"), _n().alias("distinct_rows")
    )
    return per_month.withColumn("repeated", F.col("rows") - F.col("distinct_rows"))


def unknown_carrier_codes(legs: DataFrame, carriers: DataFrame) -> DataFrame:
    """Carrier codes used by flights but missing from the carrier list, with flight counts."""
    counts = legs.groupBy(F.col("unique_carrier").alias("carrier_code")).agg(_n().alias("flights"))
    known = carriers.select(F.col("code").alias("carrier_code"))
    return counts.join(known, "carrier_code", "left_anti")


def _endpoint_counts(legs: DataFrame) -> DataFrame:
    """Departures and arrivals per code from one scan: ``iata, departures, arrivals``."""
    ends = legs.select(
        F.inline(
            F.array(
                F.struct(F.col("origin").alias("iata"), F.lit(1).alias("d"), F.lit(0).alias("a")),
                F.struct(F.col("dest").alias("iata"), F.lit(0).alias("d"), F.lit(1).alias("a")),
            )
        )
    )
    return ends.groupBy("iata").agg(
        F.sum(F.col("d").cast("long")).alias("departures"), F.sum(F.col("a").cast("long")).alias("arrivals")
    )


def unknown_airport_codes(legs: DataFrame, airports: DataFrame) -> DataFrame:
    """Airport codes used by flights but missing from the airport list, with departures and arrivals."""
    return _endpoint_counts(legs).join(airports.select("iata"), "iata", "left_anti")


def airport_flow_balance(legs: DataFrame) -> DataFrame:
    """Departures, arrivals and their difference per code: ``iata, departures, arrivals, net``."""
    return _endpoint_counts(legs).withColumn("net", F.col("departures") - F.col("arrivals"))


def movements(legs: DataFrame, *carry: str) -> DataFrame:
    """Each flight as two movements (origin and destination) in column ``iata``, with ``carry`` columns."""
    return legs.select(*carry, F.explode(F.array("origin", "dest")).alias("iata"))


def state_movements(legs: DataFrame, airports: DataFrame) -> DataFrame:
    """Movements per (country, state): each counts once per distinct (country, state) of its code."""
    per_code = movements(legs).groupBy("iata").agg(_n().alias("movements"))
    places = airports.select("iata", "country", "state").distinct()
    return per_code.join(places, "iata").groupBy("country", "state").agg(F.sum("movements").alias("movements"))


def carrier_share_by_airport(legs: DataFrame) -> DataFrame:
    """Each carrier's share of departures at each origin: ``origin, carrier_code, departures, share``."""
    per_pair = legs.groupBy("origin", F.col("unique_carrier").alias("carrier_code")).agg(_n().alias("departures"))
    at_origin = F.sum("departures").over(Window.partitionBy("origin"))
    return per_pair.withColumn("share", F.col("departures") / at_origin)


def aircraft_utilization(legs: DataFrame) -> DataFrame:
    """Flights, miles and airborne minutes per aircraft per year, over flights not cancelled."""
    flown = legs.filter((F.col("cancelled") == 0) & F.col("tail_num").isNotNull())
    return flown.groupBy("tail_num", "year").agg(
        _n().alias("flights"),
        F.sum(F.col("distance").cast("long")).alias("miles"),
        F.coalesce(F.sum(F.col("air_time").cast("long")), F.lit(0).cast("long")).alias("air_minutes"),
    )


def monthly_movements_rollup(legs: DataFrame) -> DataFrame:
    """Movements per (year, month, iata) with month, year and overall subtotals.

    Flights are counted once, per airport and month; the rollup adds up those counts.
    ``level`` is 'airport', 'month', 'year' or 'all'; rolled-up keys are null.
    """
    monthly = movements(legs, "year", "month").groupBy("year", "month", "iata").agg(_n().alias("movements"))
    rolled = monthly.rollup("year", "month", "iata").agg(
        F.sum("movements").alias("movements"), F.grouping_id().alias("_g")
    )
    level = (
        F.when(F.col("_g") == 0, F.lit("airport"))
        .when(F.col("_g") == 1, F.lit("month"))
        .when(F.col("_g") == 3, F.lit("year"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(level.alias("level"), "year", "month", "iata", "movements")


def carrier_rank_by_month(legs: DataFrame) -> DataFrame:
    """Dense rank of carriers by flights within each (year, month), busiest first."""
    per_month = legs.groupBy("year", "month", F.col("unique_carrier").alias("carrier_code")).agg(_n().alias("flights"))
    w = Window.partitionBy("year", "month").orderBy(F.desc("flights"))
    return per_month.withColumn("rank", F.dense_rank().over(w).cast("int"))


def airport_month_over_month(legs: DataFrame) -> DataFrame:
    """Monthly movements per code with the change from the preceding calendar month.

    ``prev_movements`` is 0 for a month after one without movements at the
    code, and null (as is ``change``) for the earliest month of any flight.
    """
    monthly = movements(legs, "year", "month").groupBy("iata", "year", "month").agg(_n().alias("movements"))
    indexed = monthly.withColumn("_m", F.col("year") * 12 + F.col("month") - 1)
    # Every flight has movements in its own month, so the earliest month with
    # movements is the earliest month of any flight; reading it from the
    # monthly counts reuses their shuffle.
    first_month = indexed.select(F.min("_m")).scalar()
    previous = F.sum("movements").over(Window.partitionBy("iata").orderBy("_m").rangeBetween(-1, -1))
    prev = F.when(F.col("_m") == first_month, F.lit(None).cast("long")).otherwise(
        F.coalesce(previous, F.lit(0).cast("long"))
    )
    return indexed.withColumn("prev_movements", prev).select(
        "iata", "year", "month", "movements", "prev_movements",
        (F.col("movements") - F.col("prev_movements")).alias("change"),
    )


def departure_hour_delay_profile(legs: DataFrame) -> DataFrame:
    """Cancellation rate and mean departure delay by scheduled departure hour (2400 is hour 0)."""
    h = F.floor(F.col("crs_dep_time") / 100).cast("int")
    hour = F.when(h == 24, F.lit(0)).otherwise(h)
    per_hour = legs.groupBy(hour.alias("hour")).agg(
        _n().alias("flights"),
        F.count_if(F.col("cancelled") == 1).cast("long").alias("cancelled"),
        F.avg("dep_delay").alias("avg_dep_delay"),
    )
    return per_hour.select(
        "hour", "flights", "cancelled", (F.col("cancelled") / F.col("flights")).alias("cancel_rate"), "avg_dep_delay"
    )


def carrier_monthly_flights(legs: DataFrame) -> DataFrame:
    """Flights, cancellations and diversions per carrier per month."""
    return legs.groupBy(F.col("unique_carrier").alias("carrier_code"), "year", "month").agg(
        _n().alias("flights"),
        F.count_if(F.col("cancelled") == 1).cast("long").alias("cancelled"),
        F.count_if(F.col("diverted") == 1).cast("long").alias("diverted"),
    )


def route_flights(legs: DataFrame) -> DataFrame:
    """Flights, cancellations and mean arrival delay per directed route."""
    return legs.groupBy("origin", "dest").agg(
        _n().alias("flights"),
        F.count_if(F.col("cancelled") == 1).cast("long").alias("cancelled"),
        F.avg("arr_delay").alias("avg_arr_delay"),
    )


def top_routes(legs: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest unordered airport pairs: ``rank, airport_a, airport_b, flights``."""
    pairs = legs.select(
        F.least("origin", "dest").alias("airport_a"), F.greatest("origin", "dest").alias("airport_b")
    ).groupBy("airport_a", "airport_b").agg(_n().alias("flights"))
    order = [F.desc("flights"), F.asc("airport_a"), F.asc("airport_b")]
    top = pairs.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "airport_a", "airport_b", "flights")


def carrier_route_overlap(legs: DataFrame) -> DataFrame:
    """Directed routes flown by more than one carrier, with the leading carrier's share.

    Columns: origin, dest, carriers (distinct carrier codes on the route),
    flights, top_carrier (most flights, ties by smallest code) and top_share
    (its flights over the route's).  Flights are counted per (route,
    carrier) first, so a busy route is reduced to one row per carrier before
    it is ranked.
    """
    per_carrier = legs.groupBy("origin", "dest", F.col("unique_carrier").alias("carrier")).agg(_n().alias("n"))
    per_route = per_carrier.groupBy("origin", "dest").agg(
        _n().alias("carriers"),
        F.sum("n").alias("flights"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("carrier").alias("code"))).alias("_top"),
    )
    return per_route.filter(F.col("carriers") > 1).select(
        "origin",
        "dest",
        "carriers",
        "flights",
        F.col("_top.code").alias("top_carrier"),
        ((-F.col("_top.neg")) / F.col("flights")).alias("top_share"),
    )


def carrier_on_time_rate(legs: DataFrame) -> DataFrame:
    """Share of each carrier's completed flights that arrived less than 15 minutes late."""
    completed = legs.filter((F.col("cancelled") == 0) & (F.col("diverted") == 0) & F.col("arr_delay").isNotNull())
    per_carrier = completed.groupBy(F.col("unique_carrier").alias("carrier_code")).agg(
        _n().alias("completed"), F.count_if(F.col("arr_delay") < 15).cast("long").alias("on_time")
    )
    return per_carrier.withColumn("on_time_rate", F.col("on_time") / F.col("completed"))


def mean_delay_by_carrier_year(legs: DataFrame) -> DataFrame:
    """Mean departure and arrival delay per carrier per year (nulls ignored)."""
    return legs.groupBy(F.col("unique_carrier").alias("carrier_code"), "year").agg(
        _n().alias("flights"), F.avg("dep_delay").alias("avg_dep_delay"), F.avg("arr_delay").alias("avg_arr_delay")
    )


def cancellations_by_code(legs: DataFrame) -> DataFrame:
    """Cancelled flights per (year, month, cancellation_code); a null code is its own group."""
    return legs.filter(F.col("cancelled") == 1).groupBy("year", "month", "cancellation_code").agg(
        _n().alias("cancellations")
    )


def delay_cause_minutes_by_carrier(legs: DataFrame) -> DataFrame:
    """Arrival delay minutes by cause per carrier per year (64-bit sums, 0 when all null)."""
    return legs.groupBy(F.col("unique_carrier").alias("carrier_code"), "year").agg(
        F.count("carrier_delay").alias("delayed_flights"),
        *[
            F.coalesce(F.sum(F.col(src).cast("long")), F.lit(0).cast("long")).alias(name)
            for name, src in DELAY_CAUSES.items()
        ],
    )


def cancellation_rate_by_carrier_month(legs: DataFrame) -> DataFrame:
    """Cancellation rate per carrier per calendar month, years pooled."""
    per = legs.groupBy(F.col("unique_carrier").alias("carrier_code"), "month").agg(
        _n().alias("flights"), F.count_if(F.col("cancelled") == 1).cast("long").alias("cancelled")
    )
    return per.withColumn("cancel_rate", F.col("cancelled") / F.col("flights"))


def calendar_date() -> Column:
    """The flight's date; null if there is no such day."""
    return F.try_to_date(F.concat_ws("-", "year", "month", "day_of_month"), "y-M-d")


def airport_busiest_day(legs: DataFrame) -> DataFrame:
    """For each code, the calendar day with the most movements (ties: earliest day).

    Flights on an impossible date, such as 30 February, are left out.
    """
    dated = legs.withColumn("_date", calendar_date()).filter(F.col("_date").isNotNull())
    per_day = movements(dated, "_date").groupBy("iata", "_date").agg(_n().alias("movements"))
    best = per_day.groupBy("iata").agg(F.min(F.struct((-F.col("movements")).alias("neg"), F.col("_date").alias("d"))).alias("_b"))
    return best.select("iata", F.col("_b.d").alias("busiest_date"), (-F.col("_b.neg")).alias("movements"))


def airport_connectivity(legs: DataFrame) -> DataFrame:
    """Distinct other airports reached directly from each origin, and its departures."""
    return legs.groupBy(F.col("origin").alias("iata")).agg(
        F.count_distinct(F.when(F.col("dest") != F.col("origin"), F.col("dest"))).alias("destinations"),
        _n().alias("departures"),
    )


def approx_distinct_tails_per_carrier(legs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct aircraft per carrier, with its exact flight count."""
    return legs.groupBy(F.col("unique_carrier").alias("carrier_code")).agg(
        _n().alias("flights"), F.approx_count_distinct("tail_num", rsd).cast("double").alias("tails_estimate")
    )


def approx_delay_quantiles_by_airport(legs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of departure delay per origin."""
    delayed = legs.filter(F.col("dep_delay").isNotNull())
    per = delayed.groupBy("origin").agg(
        _n().alias("departures"), F.percentile_approx("dep_delay", [0.5, 0.9], accuracy).alias("_q")
    )
    return per.select(
        "origin", "departures", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


def local_minutes(date: Column, hhmm: Column) -> Column:
    """Minutes since the epoch of a local date and an hhmm time (2400 is the next midnight)."""
    return F.unix_date(date).cast("long") * 1440 + F.floor(hhmm / 100) * 60 + hhmm % 100


def aircraft_turnarounds(legs: DataFrame) -> DataFrame:
    """Ground time of each aircraft between consecutive completed flights.

    Flights not cancelled or diverted, with a tail number, a real date and actual times,
    are ordered per aircraft by scheduled departure.  For each flight followed
    by another of the same aircraft, ``ground_minutes`` is the next actual
    departure minus this actual arrival, both as local clock times (an arrival
    earlier on the clock than its departure is taken to be the next day).
    ``same_airport`` says whether the next flight leaves from where this one
    arrived.  Columns: tail_num, arrival_airport, arrived_at_minute, arr_delay,
    next_departure_minute, next_origin, next_dep_delay, ground_minutes, same_airport.
    The two delays are null where ``legs`` has no such columns.

    Pairs are found within (aircraft, scheduled day) windows; the last flight
    of a day is paired with the first flight of the aircraft's next flying
    day through a one-row-per-day summary.  No window therefore holds more
    than one aircraft-day of flights, and the summary grows with days flown.
    """
    unknown = {c: F.lit(None).cast("int") for c in ("dep_delay", "arr_delay") if c not in legs.columns}
    done = legs.withColumns(unknown).filter(
        (F.col("cancelled") == 0) & (F.col("diverted") == 0) & F.col("tail_num").isNotNull()
        & F.col("dep_time").isNotNull() & F.col("arr_time").isNotNull() & calendar_date().isNotNull()
    )
    date = calendar_date()
    dep = local_minutes(date, F.col("dep_time"))
    arr_same_day = local_minutes(date, F.col("arr_time"))
    arr = F.when(F.col("arr_time") < F.col("dep_time"), arr_same_day + 1440).otherwise(arr_same_day)
    timed = done.select(
        "tail_num", "origin", "dest",
        F.unix_date(date).alias("_day"),
        local_minutes(date, F.col("crs_dep_time")).alias("_sched"),
        dep.alias("_dep"), arr.alias("_arr"), "dep_delay", "arr_delay",
    )
    order = ["_sched", "_dep", "origin", "dest", "_arr", "dep_delay", "arr_delay"]
    in_day = Window.partitionBy("tail_num", "_day").orderBy(*order)
    paired = timed.select(
        "*",
        F.lead("_dep").over(in_day).alias("_next_dep"),
        F.lead("origin").over(in_day).alias("_next_origin"),
        F.lead("dep_delay").over(in_day).alias("_next_delay"),
    )
    first_of_day = timed.groupBy("tail_num", "_day").agg(
        F.min(F.struct(*[F.col(c) for c in order])).alias("_first")
    )
    days = Window.partitionBy("tail_num").orderBy("_day")
    next_day_first = first_of_day.select(
        "tail_num",
        "_day",
        F.lead(F.col("_first._dep")).over(days).alias("_bridge_dep"),
        F.lead(F.col("_first.origin")).over(days).alias("_bridge_origin"),
        F.lead(F.col("_first.dep_delay")).over(days).alias("_bridge_delay"),
    )
    joined = paired.join(next_day_first, ["tail_num", "_day"])
    next_dep = F.coalesce(F.col("_next_dep"), F.col("_bridge_dep"))
    same_day = F.col("_next_dep").isNotNull()
    next_origin = F.when(same_day, F.col("_next_origin")).otherwise(F.col("_bridge_origin"))
    next_delay = F.when(same_day, F.col("_next_delay")).otherwise(F.col("_bridge_delay"))
    result = joined.select(
        "tail_num",
        F.col("dest").alias("arrival_airport"),
        F.col("_arr").alias("arrived_at_minute"),
        "arr_delay",
        next_dep.alias("next_departure_minute"),
        next_origin.alias("next_origin"),
        next_delay.alias("next_dep_delay"),
    ).filter(F.col("next_departure_minute").isNotNull())
    return result.select(
        "*",
        (F.col("next_departure_minute") - F.col("arrived_at_minute")).alias("ground_minutes"),
        (F.col("next_origin") == F.col("arrival_airport")).alias("same_airport"),
    )


def delay_carryover(turnarounds: DataFrame, late_minutes: int = 15) -> DataFrame:
    """How often an aircraft that arrives late also leaves late on its next flight, per arrival airport.

    Late means ``late_minutes`` or more.  Turnarounds whose arrival delay is unknown are left out; a
    next flight with an unknown delay did not leave late.  ``carryover_rate`` is the share of late
    arrivals that were followed by a late departure, null if there were none.
    Columns: airport, late_arrivals, late_after_late, timely_arrivals, late_after_timely, carryover_rate.
    """
    late, left_late = F.col("arr_delay") >= late_minutes, F.col("next_dep_delay") >= late_minutes
    counts = turnarounds.where(F.col("arr_delay").isNotNull()).groupBy(F.col("arrival_airport").alias("airport")).agg(
        F.count_if(late).alias("late_arrivals"),
        F.count_if(late & left_late).alias("late_after_late"),
        F.count_if(~late).alias("timely_arrivals"),
        F.count_if(~late & left_late).alias("late_after_timely"),
    )
    return counts.withColumn("carryover_rate", F.try_divide("late_after_late", "late_arrivals"))
