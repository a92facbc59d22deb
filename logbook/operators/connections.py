"""How often delays break the connection between two flights at an airport."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbook.operators.flight_stats import calendar_date, local_minutes

DAY = 1440
#: Minutes in a period, about six weeks; one task counts an airport's connections in one period at a time.
PERIOD = 1 << 16
#: The columns of the on-time table that connections depend on.
COLUMNS = [
    "year", "month", "day_of_month", "crs_dep_time", "crs_arr_time", "crs_elapsed_time", "dep_delay", "arr_delay",
    "origin", "dest", "cancelled", "diverted",
]


def _scheduled(flights: DataFrame) -> DataFrame:
    """Scheduled and actual minutes of departure and arrival of every flight that took place.

    The scheduled arrival is put on the day nearest to departure plus elapsed time, which covers
    time zones; of two equally near days, the earlier.
    """
    day = calendar_date()
    flown = flights.where((F.col("cancelled") == 0) & day.isNotNull()).select(
        "origin", "dest", "diverted", "dep_delay", "arr_delay", "crs_elapsed_time",
        local_minutes(day, F.col("crs_dep_time")).alias("departs"),
        local_minutes(day, F.col("crs_arr_time")).alias("clock"),
    )
    days_off = F.ceil((F.col("departs") + F.col("crs_elapsed_time") - F.col("clock") - DAY // 2) / DAY)
    arrives = F.col("clock") + days_off * DAY
    return flown.select(
        "origin", "dest", "departs",
        (F.col("departs") + F.col("dep_delay")).alias("left"),
        F.when(F.col("diverted") == 0, arrives).alias("arrives"),
        F.when(F.col("diverted") == 0, arrives + F.col("arr_delay")).alias("arrived"),
    )


def _count_before(values: np.ndarray, first: np.ndarray, end: np.ndarray, limit: np.ndarray) -> int:
    """How many of ``values[first:end]`` are below ``limit``, summed over all triples of the three arrays.

    The slices are made up of blocks of 1, 2, 4, ... values, at most two of each size.  Values are sorted within
    their blocks, so that one binary search counts those of a block, and long slices cost little more than short ones.
    """
    ordered = np.sort(values)
    rank, limit = np.searchsorted(ordered, values), np.searchsorted(ordered, limit)
    position, width, size, total = np.arange(len(values)), len(values) + 1, 0, 0
    while len(first):
        in_blocks = np.sort((position >> size) * width + rank)
        odd_first = first % 2 == 1
        odd_end = (end % 2 == 1) & (first + odd_first < end)
        blocks = np.concatenate([first[odd_first], end[odd_end] - 1])
        limits = np.concatenate([limit[odd_first], limit[odd_end]])
        total += int((np.searchsorted(in_blocks, blocks * width + limits) - (blocks << size)).sum())
        first, end, size = (first + odd_first) >> 1, end >> 1, size + 1
        more = first < end
        first, end, limit = first[more], end[more], limit[more]
    return total


def _count_pairs(departs: np.ndarray, left: np.ndarray, opens: np.ndarray, closes: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Pairs with ``opens <= departs <= closes``, and how many of them have ``left < there``."""
    order = np.argsort(departs)
    departs, left = departs[order], left[order]
    first, end = np.searchsorted(departs, opens), np.searchsorted(departs, closes, side="right")
    some = first < end
    return np.array([(end - first).sum(), _count_before(left, first[some], end[some], there[some])])


def _count_connections(key: tuple, events: pa.Table, longer: int) -> pa.Table:
    """Connections and missed ones between the arrivals and departures of one airport in one period."""
    arriving = events["arriving"].to_numpy()
    minute = events["minute"].to_numpy().astype(np.int64)
    actual = minute + events["late"].to_numpy()
    other = events["other"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)

    def count(minute: np.ndarray) -> np.ndarray:
        opens = minute[arriving]
        return _count_pairs(minute[~arriving], actual[~arriving], opens, opens + longer, actual[arriving])

    # Airports are set so far apart in time that only flights from and to the same one still meet.
    apart = int(np.ptp(minute)) + longer + 1
    connections, missed = count(minute) - count(minute + other * apart)
    return pa.table({"airport": [key[0].as_py()], "connections": [int(connections)], "missed": [int(missed)]})


def missed_connections(flights: DataFrame, shortest: int = 45, longest: int = 180, transfer: int = 20) -> DataFrame:
    """Connections per transfer airport, and how many of them delays would break.

    A connection is two flights, the second leaving ``shortest`` to ``longest`` minutes after the first
    arrives, by schedule, and not back to where the first came from.  It is missed if the second
    really left less than ``transfer`` minutes after the first arrived.  Flights that were cancelled, have no real
    date or lack a time or delay that their part in a connection needs take no part.
    Columns: airport, connections, missed, missed_rate; airports without connections have no row.

    Connections are counted, never listed, since a busy airport has far more of them than flights.  Each flight is
    shuffled as one departure and one arrival, to its airport and period of about six weeks; an arrival that
    connects to departures of two periods goes to both.  Connections back to the first origin are counted the same
    way and taken off.
    """
    if not 0 <= shortest <= longest:
        raise ValueError("the shortest gap must be from 0 to the longest")

    def event(airport: str, other: str, opens: Column, closes: Column, actual: Column, arriving: bool) -> Column:
        periods = F.sequence(F.floor(opens / PERIOD), F.floor(closes / PERIOD))
        values = {
            "airport": F.col(airport), "other": F.col(other), "periods": periods, "minute": opens,
            "late": actual - opens, "arriving": F.lit(arriving),
        }
        return F.struct(*(v.alias(k) for k, v in values.items()))

    opens, closes = F.col("arrives") + shortest, F.col("arrives") + longest
    events = [
        event("origin", "dest", F.col("departs"), F.col("departs"), F.col("left"), False),
        event("dest", "origin", opens, closes, F.col("arrived") + transfer, True),
    ]
    longer = longest - shortest
    found = (
        _scheduled(flights)
        .select(F.inline(F.array(*events)))
        .dropna()
        .select("airport", "other", F.explode("periods").alias("period"), "minute", "late", "arriving")
        .withColumn("minute", F.col("minute") - F.col("period") * PERIOD)
        .repartition("airport", "period")  # grouping alone would shuffle both columns twice
        .groupBy("airport", "period")
        .applyInArrow(lambda key, rows: _count_connections(key, rows, longer), "airport string, connections long, missed long")
    )
    per_airport = found.groupBy("airport").agg(F.sum("connections").alias("connections"), F.sum("missed").alias("missed"))
    return per_airport.where("connections > 0").withColumn("missed_rate", F.col("missed") / F.col("connections"))
