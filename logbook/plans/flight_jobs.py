"""Flight jobs over the stored ``flight_legs``, ``carrier_ref`` and ``airport_ref`` tables.

The carrier and airport questions read the flight table (every dated row,
repeats included); the analytics read the cleaned on-time table (dated rows,
exact repeats once), as the flight ingest writes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logbook.operators import flight_stats, flights, graph, models
from logbook.operators import connections as transfers
from logbook.sources.tables import flight_records, read_table


def _legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_legs")


def _clean(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return flight_stats.clean_flight_legs(_legs(spark, data_dir), columns)


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_records(_legs(spark, data_dir))


def _carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "carrier_ref")


def _airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airport_ref")


# Carrier and airport questions over the flight table.


def flights_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per carrier with its name, busiest first."""
    return flights.flights_per_carrier(_flights(spark, data_dir), _carriers(spark, data_dir))


def airports_in_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the New York airports."""
    return flights.airports_in_city(_airports(spark, data_dir))


def airports_in_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct code and name pairs of the airports in the USA."""
    return flights.airports_in_country(_airports(spark, data_dir))


def airport_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight as a departure and an arrival movement."""
    return flights.airport_movements(_flights(spark, data_dir))


def city_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals plus departures at New York airports in June 2007."""
    return flights.city_movements(_flights(spark, data_dir), _airports(spark, data_dir))


def city_movements_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """New York movements in June 2007 with the two counts merged as a set."""
    return flights.city_movements_union(_flights(spark, data_dir), _airports(spark, data_dir))


def top_airports_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """USA names among the five busiest summer airports overall."""
    return flights.top_airports_overall(_flights(spark, data_dir), _airports(spark, data_dir))


def top_airports_in_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the five busiest USA airports in summer."""
    return flights.top_airports_in_country(_flights(spark, data_dir), _airports(spark, data_dir))


def top_airports_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five busiest USA airports in summer, by departure and arrival counts merged as a set."""
    return flights.top_airports_union(_flights(spark, data_dir), _airports(spark, data_dir))


def least_busy_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name of the carrier with the fewest flights."""
    return flights.least_busy_carrier(_flights(spark, data_dir), _carriers(spark, data_dir))


# Data quality over the raw on-time table.


def flight_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated on-time rows per month."""
    return flight_stats.flight_duplicate_report(_legs(spark, data_dir))


def unknown_carrier_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier codes in flights that the carrier list lacks."""
    return flight_stats.unknown_carrier_codes(_legs(spark, data_dir), _carriers(spark, data_dir))


def unknown_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport codes in flights that the airport list lacks."""
    return flight_stats.unknown_airport_codes(_legs(spark, data_dir), _airports(spark, data_dir))


# Analytics over the cleaned on-time table.


def state_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport movements per country and state."""
    return flight_stats.state_movements(_clean(spark, data_dir), _airports(spark, data_dir))


def airport_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and their difference per airport."""
    return flight_stats.airport_flow_balance(_clean(spark, data_dir))


def carrier_share_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's share of departures at each airport."""
    return flight_stats.carrier_share_by_airport(_clean(spark, data_dir))


def aircraft_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, miles and airborne minutes per aircraft per year."""
    return flight_stats.aircraft_utilization(_clean(spark, data_dir))


def monthly_movements_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly airport movements with month, year and overall subtotals."""
    return flight_stats.monthly_movements_rollup(_clean(spark, data_dir))


def carrier_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked by flights within each month."""
    return flight_stats.carrier_rank_by_month(_clean(spark, data_dir))


def airport_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly movements per airport with the change from the previous month."""
    return flight_stats.airport_month_over_month(_clean(spark, data_dir))


def departure_hour_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation rate and mean departure delay by scheduled hour."""
    return flight_stats.departure_hour_delay_profile(_clean(spark, data_dir))


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground time of each aircraft between consecutive flights."""
    return flight_stats.aircraft_turnarounds(_clean(spark, data_dir))


def delay_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often an aircraft's late arrival is followed by a late departure, per airport."""
    return flight_stats.delay_carryover(flight_stats.aircraft_turnarounds(_clean(spark, data_dir)))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often delays would break a scheduled connection, per transfer airport."""
    return transfers.missed_connections(_clean(spark, data_dir, transfers.COLUMNS))


def carrier_monthly_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, cancellations and diversions per carrier per month."""
    return flight_stats.carrier_monthly_flights(_clean(spark, data_dir))


def route_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, cancellations and mean arrival delay per directed route."""
    return flight_stats.route_flights(_clean(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest airport pairs, both directions combined."""
    return flight_stats.top_routes(_clean(spark, data_dir))


def carrier_route_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes flown by more than one carrier, with the leading carrier's share."""
    return flight_stats.carrier_route_overlap(_clean(spark, data_dir))


def carrier_on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of completed flights arriving under 15 minutes late, per carrier."""
    return flight_stats.carrier_on_time_rate(_clean(spark, data_dir))


def mean_delay_by_carrier_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure and arrival delay per carrier per year."""
    return flight_stats.mean_delay_by_carrier_year(_clean(spark, data_dir))


def cancellations_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled flights per month by reason."""
    return flight_stats.cancellations_by_code(_clean(spark, data_dir))


def delay_cause_minutes_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay minutes by cause per carrier per year."""
    return flight_stats.delay_cause_minutes_by_carrier(_clean(spark, data_dir))


def cancellation_rate_by_carrier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation rate per carrier per calendar month."""
    return flight_stats.cancellation_rate_by_carrier_month(_clean(spark, data_dir))


def airport_busiest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest calendar day of each airport."""
    return flight_stats.airport_busiest_day(_clean(spark, data_dir))


def airport_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct direct destinations and departures per airport."""
    return flight_stats.airport_connectivity(_clean(spark, data_dir))


def approx_distinct_tails_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct aircraft per carrier."""
    return flight_stats.approx_distinct_tails_per_carrier(_clean(spark, data_dir))


def approx_delay_quantiles_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate departure delay percentiles per origin."""
    return flight_stats.approx_delay_quantiles_by_airport(_clean(spark, data_dir))


# Route network.


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of airports on the route network, weighted by flights."""
    return graph.pagerank(graph.route_weights(_clean(spark, data_dir)))


def airport_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of airports linked by flights in either direction."""
    return graph.connected_components(graph.route_weights(_clean(spark, data_dir)))


def hops_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest flights from the busiest departure airport to every reachable airport."""
    routes = graph.route_weights(_clean(spark, data_dir)).checkpoint()  # far fewer rows than flights
    return graph.hops_from(routes, graph.busiest_origin(routes))


# Prediction.


def cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 2006-2007 to predict cancellation from schedule fields; ROC area on 2008."""
    return models.cancellation_model(_clean(spark, data_dir))


def late_arrival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 2006-2007 to predict arrivals 15+ minutes late; ROC area on 2008."""
    return models.late_arrival_model(_clean(spark, data_dir))
