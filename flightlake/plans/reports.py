"""The two published reports: each airline's top route and each airport's leading airline.

Order of work, kept on purpose: count and rank flights first, attach names
last. Attaching names first would multiply counts for renamed airlines and
airports; attaching them last multiplies only the handful of winning rows, and
``distinct`` then folds copies from repeated snapshots.

Plan shape: one scan of the flight table with the status filter pushed to the
reader and only the needed columns read; one partial+final aggregate; the rank
(see ``operators.ranking``) over a small histogram; dimension joins that
adaptive execution turns into broadcasts once it has measured the deduplicated
dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.operators.counts import (
    airport_airline_movements, count_flights_by_route, top_routes,
)
from flightlake.operators.dimensions import (
    airline_names, airport_names, attach_airline, attach_airport,
)
from flightlake.operators.flights import filter_flown
from flightlake.operators.ranking import keep_top

TOP_ROUTE_COLUMNS = ["airline_name", "origin_icao", "origin_name", "origin_state",
                     "dest_icao", "dest_name", "dest_state"]
LEADING_AIRLINE_COLUMNS = ["airport_name", "airport_icao", "airline_name", "departures",
                           "arrivals", "total_movements"]


def top_route_per_airline(flights: DataFrame, registry: DataFrame, directory: DataFrame,
                          keys=()) -> DataFrame:
    """Each airline's most-flown flight number on a directed route, with names.

    All ties survive. ``keys`` (such as ``["yearmonth"]``) compute the report
    separately for each key value.
    """
    keys = list(keys)
    flown = filter_flown(flights).select(*keys, "airline_icao", "flight_number",
                                         "origin_icao", "dest_icao")
    counts = flown.groupBy(*keys, "airline_icao", "flight_number", "origin_icao",
                           "dest_icao").agg(F.count("flight_number").alias("flights"))
    best = top_routes(counts, keys).drop("flight_number", "flights")
    airports = airport_names(directory)
    named = attach_airline(best, airline_names(registry))
    named = attach_airport(named, airports, "origin_icao", "origin")
    named = attach_airport(named, airports, "dest_icao", "dest")
    return named.select(*keys, *TOP_ROUTE_COLUMNS).distinct()


def leading_airline_per_airport(flights: DataFrame, registry: DataFrame,
                                directory: DataFrame, keys=()) -> DataFrame:
    """Each airport's airlines tied for the most departures plus arrivals, with names.

    An airline with departures but no arrivals has a NULL total and ranks last;
    an airport whose totals are all NULL keeps all its airlines.
    """
    keys = list(keys)
    flown = filter_flown(flights).select(*keys, "airline_icao", "origin_icao", "dest_icao")
    return leading_from_pairs(airport_airline_movements(flown, keys), registry, directory, keys)


def leading_from_pairs(pairs: DataFrame, registry: DataFrame, directory: DataFrame,
                       keys=()) -> DataFrame:
    """The leading-airline report from departure-driven (airport, airline) pairs."""
    keys = list(keys)
    best = keep_top(pairs, [*keys, "airport_icao"], "total_movements")
    named = attach_airport(best, airport_names(directory), "airport_icao", "airport",
                           with_state=False)
    named = attach_airline(named, airline_names(registry))
    return named.select(*keys, *LEADING_AIRLINE_COLUMNS).distinct()


def route_counts(flights: DataFrame) -> DataFrame:
    """Flown flights per airline flight-number route over all history."""
    return count_flights_by_route(filter_flown(flights))


def raw_airline_names(registry: str) -> str:
    """SQL for (icao, legal_name) of a raw registry, whose codes are still combined."""
    return f"""(SELECT DISTINCT nullif(split_part(icao_iata, ' ', 1), '') AS icao, legal_name
   FROM {registry} WHERE legal_name IS DISTINCT FROM 'Razão Social')"""


def top_route_sql(flights: str, names: str, directory: str) -> str:
    """The top-route report as a statement over the given relations, for Spark and DuckDB."""
    return f"""
WITH counts AS (
  SELECT airline_icao, flight_number, origin_icao, dest_icao, count(flight_number) AS n
  FROM {flights} WHERE status = 'REALIZADO'
  GROUP BY airline_icao, flight_number, origin_icao, dest_icao),
ranked AS (SELECT *, rank() OVER (PARTITION BY airline_icao ORDER BY n DESC) AS rk FROM counts),
airports AS (SELECT DISTINCT icao, name, state FROM {directory})
SELECT DISTINCT r.legal_name AS airline_name, c.origin_icao, o.name AS origin_name,
       o.state AS origin_state, c.dest_icao, d.name AS dest_name, d.state AS dest_state
FROM ranked c
LEFT JOIN {names} r ON c.airline_icao = r.icao
LEFT JOIN airports o ON c.origin_icao = o.icao
LEFT JOIN airports d ON c.dest_icao = d.icao
WHERE c.rk = 1
"""


def leading_airline_sql(flights: str, names: str, directory: str, keys: tuple[str, ...] = ()) -> str:
    """The leading-airline report as such a statement, also per value of ``keys``.

    Grouping sets count the flights by origin and by destination in one scan.
    """
    k = "".join(f"{key}, " for key in keys)
    return f"""
WITH ends AS (
  SELECT {k}airline_icao, CASE WHEN grouping(dest_icao) = 1 THEN origin_icao ELSE dest_icao END AS airport_icao,
         CASE WHEN grouping(dest_icao) = 1 THEN count(*) END AS leaving,
         CASE WHEN grouping(dest_icao) = 0 THEN count(*) END AS landing
  FROM {flights} WHERE status = 'REALIZADO'
  GROUP BY GROUPING SETS (({k}airline_icao, origin_icao), ({k}airline_icao, dest_icao))),
movements AS (
  SELECT {k}airport_icao, airline_icao,
         CAST(CASE WHEN airline_icao IS NULL THEN 0 ELSE sum(leaving) END AS BIGINT) AS departures,
         CAST(CASE WHEN airport_icao || airline_icao IS NOT NULL THEN sum(landing) END AS BIGINT) AS arrivals
  FROM ends GROUP BY {k}airport_icao, airline_icao HAVING sum(leaving) IS NOT NULL),
placed AS (
  SELECT *, departures + arrivals AS total_movements,
         rank() OVER (PARTITION BY {k}airport_icao ORDER BY departures + arrivals DESC NULLS LAST) AS place
  FROM movements)
SELECT DISTINCT {k}a.name AS airport_name, airport_icao, r.legal_name AS airline_name, departures, arrivals, total_movements
FROM placed LEFT JOIN {directory} a ON airport_icao = a.icao LEFT JOIN {names} r ON airline_icao = r.icao
WHERE place = 1
"""


REPORT_SQL = {"top_route_per_airline": top_route_sql, "leading_airline_per_airport": leading_airline_sql}


def publish_report(spark: SparkSession, name: str, flights: str, names: str, directory: str,
                   database: str = "default") -> None:
    """Create or replace a report as a catalog view, which later sessions can read."""
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {REPORT_SQL[name](flights, names, directory)}")


# Reference statements for DuckDB over the raw tables.
TOP_ROUTE_PER_AIRLINE_SQL = top_route_sql("flight_records", raw_airline_names("airline_registry"), "airport_directory")
LEADING_AIRLINE_PER_AIRPORT_SQL = leading_airline_sql("flight_records", raw_airline_names("airline_registry"),
                                                      "airport_directory")

TOP_ROUTE_PER_AIRLINE_PER_MONTH_SQL = """
WITH flown AS (
  SELECT yearmonth, airline_icao, flight_number, origin_icao, dest_icao
  FROM flight_records WHERE status = 'REALIZADO'),
grouped AS (
  SELECT yearmonth, airline_icao, flight_number, origin_icao, dest_icao, count(flight_number) AS n
  FROM flown GROUP BY yearmonth, airline_icao, flight_number, origin_icao, dest_icao),
counts AS (
  SELECT *, rank() OVER (PARTITION BY yearmonth, airline_icao ORDER BY n DESC) AS rk
  FROM grouped),
registry AS (
  SELECT nullif(split_part(icao_iata, ' ', 1), '') AS icao, legal_name
  FROM airline_registry WHERE legal_name IS DISTINCT FROM 'Razão Social')
SELECT DISTINCT c.yearmonth, r.legal_name AS airline_name, c.origin_icao, o.name AS origin_name,
       o.state AS origin_state, c.dest_icao, d.name AS dest_name, d.state AS dest_state
FROM counts c
LEFT JOIN registry r ON c.airline_icao = r.icao
LEFT JOIN airport_directory o ON c.origin_icao = o.icao
LEFT JOIN airport_directory d ON c.dest_icao = d.icao
WHERE c.rk = 1
"""

LEADING_AIRLINE_PER_AIRPORT_PER_MONTH_SQL = leading_airline_sql(
    "flight_records", raw_airline_names("airline_registry"), "airport_directory", keys=("yearmonth",))
