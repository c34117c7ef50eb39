"""Counts of flown flights per route, airport and airline.

Every count here is a ``groupBy`` whose partial aggregate runs before the
shuffle, so a hot airline or airport is reduced to one row per task before
any data moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions import present_code
from flightlake.operators.flights import drop_missing_codes, stack_codes
from flightlake.operators.ranking import keep_top, rank_within

ROUTE_KEY = ["airline_icao", "flight_number", "origin_icao", "dest_icao"]


def count_flights_by_route(flown: DataFrame) -> DataFrame:
    """Flights per (airline, flight number, origin, destination), NULL a value.

    Counts non-NULL flight numbers, so a group whose number is NULL exists with 0.
    """
    return flown.groupBy(*ROUTE_KEY).agg(F.count("flight_number").alias("flights"))


def count_departures(flown: DataFrame) -> DataFrame:
    """Departures per (origin, airline), counting non-NULL airline codes."""
    return (flown.groupBy(F.col("origin_icao").alias("airport_icao"), "airline_icao")
            .agg(F.count("airline_icao").alias("departures")))


def count_arrivals(flown: DataFrame) -> DataFrame:
    """Arrivals per (destination, airline), counting non-NULL airline codes."""
    return (flown.groupBy(F.col("dest_icao").alias("airport_icao"), "airline_icao")
            .agg(F.count("airline_icao").alias("arrivals")))


def airport_airline_movements(flown: DataFrame, keys=()) -> DataFrame:
    """Departures per (airport, airline) paired with arrivals at the same pair.

    Same result as a left join of the departure counts to the arrival counts
    (equal, non-NULL airport and airline), but in one scan and one shuffle:
    each flight is stacked into a departure and an arrival row and both are
    counted by one aggregate. Pairs with only arrivals give no row; arrivals
    is NULL when the pair has none or either key is NULL; the total is NULL
    with it. ``keys`` are extra grouping columns, such as the month.
    """
    return pairs_from_counts(movement_counts(flown, keys), keys)


def movement_counts(flown: DataFrame, keys=()) -> DataFrame:
    """Per (airport, airline): departure rows, departures counted, arrival rows.

    The aggregate behind ``airport_airline_movements``; also usable on a stream.
    """
    keys = list(keys)
    ends = F.array(
        F.struct(F.col("origin_icao").alias("airport_icao"), F.lit(True).alias("is_dep")),
        F.struct(F.col("dest_icao").alias("airport_icao"), F.lit(False).alias("is_dep")),
    )
    stacked = flown.select(*keys, "airline_icao", F.inline(ends))
    return (stacked.groupBy(*keys, "airport_icao", "airline_icao")
            .agg(F.count(F.when(F.col("is_dep"), 1)).alias("_dep_rows"),
                 F.count(F.when(F.col("is_dep"), F.col("airline_icao"))).alias("departures"),
                 F.count(F.when(~F.col("is_dep"), 1)).alias("_arr_rows")))


def pairs_from_counts(grouped: DataFrame, keys=()) -> DataFrame:
    """Departure-driven pairs from ``movement_counts``: arrivals and total, or NULL."""
    keys = list(keys)
    matched = (F.col("airport_icao").isNotNull() & F.col("airline_icao").isNotNull()
               & (F.col("_arr_rows") > 0))
    arrivals = F.when(matched, F.col("_arr_rows"))
    return (grouped.where(F.col("_dep_rows") > 0)
            .select(*keys, "airport_icao", "airline_icao", "departures",
                    arrivals.alias("arrivals"),
                    (F.col("departures") + arrivals).alias("total_movements")))


def pair_movements(departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Left join of departure counts to arrival counts on equal (airport, airline).

    The two-aggregate form of ``airport_airline_movements``; NULL keys never
    match, so a NULL airport or airline gets NULL arrivals and total.
    """
    arr = arrivals.select(F.col("airport_icao").alias("_a_airport"),
                          F.col("airline_icao").alias("_a_airline"), "arrivals")
    cond = ((F.col("airport_icao") == F.col("_a_airport"))
            & (F.col("airline_icao") == F.col("_a_airline")))
    return (departures.join(arr, cond, "left")
            .select("airport_icao", "airline_icao", "departures", "arrivals",
                    (F.col("departures") + F.col("arrivals")).alias("total_movements")))


def airport_monthly_movements(flown: DataFrame) -> DataFrame:
    """Per month and present code: departures, arrivals (0 when none) and airlines."""
    return (stack_codes(flown, keep=("yearmonth", "airline_icao"))
            .where(present_code("icao"))
            .groupBy("yearmonth", "icao")
            .agg(F.count(F.when(F.col("role") == "origin", 1)).alias("departures"),
                 F.count(F.when(F.col("role") == "dest", 1)).alias("arrivals"),
                 F.count_distinct("airline_icao").alias("airlines")))


def airport_movements(flown: DataFrame) -> DataFrame:
    """Per present code over all history: departures, arrivals and their sum."""
    return (stack_codes(flown, keep=())
            .where(present_code("icao"))
            .groupBy("icao")
            .agg(F.count(F.when(F.col("role") == "origin", 1)).alias("departures"),
                 F.count(F.when(F.col("role") == "dest", 1)).alias("arrivals"))
            .withColumn("movements", F.col("departures") + F.col("arrivals")))


def busiest_airports(flown: DataFrame, k: int = 20) -> DataFrame:
    """Airports ranked at most ``k`` by movements, ties at the cut included."""
    return rank_within(airport_movements(flown), [], "movements").where(F.col("rank") <= k)


def route_volumes(flown: DataFrame) -> DataFrame:
    """Flights and distinct airlines per directed pair of present codes."""
    return (drop_missing_codes(flown)
            .groupBy("origin_icao", "dest_icao")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_distinct("airline_icao").alias("airlines")))


def top_routes_overall(flown: DataFrame, k: int = 10) -> DataFrame:
    """Directed pairs ranked at most ``k`` by flights, ties at the cut included."""
    return rank_within(route_volumes(flown), [], "flights").where(F.col("rank") <= k)


def rank_routes(route_counts: DataFrame) -> DataFrame:
    """Rank each airline's flight-number routes by flights (1, 1, 3 on ties)."""
    return rank_within(route_counts, ["airline_icao"], "flights")


def top_routes(route_counts: DataFrame, keys=()) -> DataFrame:
    """Every route group tied for the most flights within its airline (and ``keys``)."""
    return keep_top(route_counts, [*keys, "airline_icao"], "flights")


def rank_airlines_by_direction(flown: DataFrame) -> DataFrame:
    """Airlines ranked within each airport by departures, and separately by arrivals."""
    dep = count_departures(flown).select(F.lit("departures").alias("direction"), "airport_icao",
                                         "airline_icao", F.col("departures").alias("movements"))
    arr = count_arrivals(flown).select(F.lit("arrivals").alias("direction"), "airport_icao",
                                       "airline_icao", F.col("arrivals").alias("movements"))
    return rank_within(dep.unionByName(arr), ["direction", "airport_icao"], "movements")


def rank_airlines_by_total(flown: DataFrame) -> DataFrame:
    """Airlines ranked within each airport by departures plus arrivals, NULL totals last."""
    return rank_within(airport_airline_movements(flown), ["airport_icao"], "total_movements")


# Reference statements for DuckDB over the raw tables.
COUNT_FLIGHTS_BY_ROUTE_SQL = """
SELECT airline_icao, flight_number, origin_icao, dest_icao, count(flight_number) AS flights
FROM flight_records WHERE status = 'REALIZADO' GROUP BY ALL
"""

ROUTES_BY_COUNT_SQL = COUNT_FLIGHTS_BY_ROUTE_SQL + "ORDER BY flights DESC"

COUNT_DEPARTURES_SQL = """
SELECT origin_icao AS airport_icao, airline_icao, count(airline_icao) AS departures
FROM flight_records WHERE status = 'REALIZADO' GROUP BY ALL
"""

COUNT_ARRIVALS_SQL = """
SELECT dest_icao AS airport_icao, airline_icao, count(airline_icao) AS arrivals
FROM flight_records WHERE status = 'REALIZADO' GROUP BY ALL
"""

AIRPORT_AIRLINE_MOVEMENTS_SQL = f"""
WITH dep AS ({COUNT_DEPARTURES_SQL}), arr AS ({COUNT_ARRIVALS_SQL})
SELECT dep.airport_icao, dep.airline_icao, dep.departures, arr.arrivals,
       dep.departures + arr.arrivals AS total_movements
FROM dep LEFT JOIN arr
  ON dep.airport_icao = arr.airport_icao AND dep.airline_icao = arr.airline_icao
"""

RANK_AIRLINES_BY_TOTAL_SQL = f"""
SELECT *, rank() OVER (PARTITION BY airport_icao ORDER BY total_movements DESC NULLS LAST) AS rank
FROM ({AIRPORT_AIRLINE_MOVEMENTS_SQL})
"""

RANK_AIRLINES_BY_DIRECTION_SQL = f"""
WITH m AS (
  SELECT 'departures' AS direction, airport_icao, airline_icao, departures AS movements
  FROM ({COUNT_DEPARTURES_SQL})
  UNION ALL
  SELECT 'arrivals', airport_icao, airline_icao, arrivals FROM ({COUNT_ARRIVALS_SQL}))
SELECT *, rank() OVER (PARTITION BY direction, airport_icao ORDER BY movements DESC) AS rank FROM m
"""

RANK_ROUTES_PER_AIRLINE_SQL = f"""
SELECT *, rank() OVER (PARTITION BY airline_icao ORDER BY flights DESC) AS rank
FROM ({COUNT_FLIGHTS_BY_ROUTE_SQL})
"""

AIRPORT_MONTHLY_MOVEMENTS_SQL = """
WITH ends AS (
  SELECT yearmonth, origin_icao AS icao, 1 AS dep, 0 AS arr, airline_icao
  FROM flight_records WHERE status = 'REALIZADO'
  UNION ALL
  SELECT yearmonth, dest_icao, 0, 1, airline_icao
  FROM flight_records WHERE status = 'REALIZADO')
SELECT yearmonth, icao, sum(dep) AS departures, sum(arr) AS arrivals,
       count(DISTINCT airline_icao) AS airlines
FROM ends WHERE icao NOT IN ('', 'NaN', 'None') GROUP BY ALL
"""

BUSIEST_AIRPORTS_SQL = """
WITH ends AS (
  SELECT origin_icao AS icao, 1 AS dep, 0 AS arr FROM flight_records WHERE status = 'REALIZADO'
  UNION ALL
  SELECT dest_icao, 0, 1 FROM flight_records WHERE status = 'REALIZADO'),
m AS (SELECT icao, sum(dep) AS departures, sum(arr) AS arrivals, sum(dep + arr) AS movements
      FROM ends WHERE icao NOT IN ('', 'NaN', 'None') GROUP BY icao),
r AS (SELECT *, rank() OVER (ORDER BY movements DESC) AS rank FROM m)
SELECT * FROM r WHERE rank <= 20
"""

TOP_ROUTES_OVERALL_SQL = """
WITH p AS (
  SELECT origin_icao, dest_icao, count(*) AS flights, count(DISTINCT airline_icao) AS airlines
  FROM flight_records
  WHERE status = 'REALIZADO' AND origin_icao NOT IN ('', 'NaN', 'None')
    AND dest_icao NOT IN ('', 'NaN', 'None')
  GROUP BY ALL),
r AS (SELECT *, rank() OVER (ORDER BY flights DESC) AS rank FROM p)
SELECT * FROM r WHERE rank <= 10
"""
