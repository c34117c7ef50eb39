"""How much of their route networks pairs of airlines share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions import present_code
from flightlake.operators.flights import filter_flown


def airline_route_overlap(flights: DataFrame) -> DataFrame:
    """One row per pair of airlines with a common route: shared routes, overlap and exposure.

    ``overlap`` is shared routes over all routes of both. ``exposed_a`` and ``exposed_b`` are the
    shares of each one's flights that are on shared routes. Flights are counted per airline and
    route first, so the pairing only meets one row for each.
    """
    flown = filter_flown(flights).where(
        present_code("airline_icao") & present_code("origin_icao") & present_code("dest_icao"))
    routes = flown.groupBy("origin_icao", "dest_icao", "airline_icao").agg(F.count(F.lit(1)).alias("flights"))
    airlines = routes.groupBy("airline_icao").agg(F.count(F.lit(1)).alias("routes"), F.sum("flights").alias("all"))
    first, second = (routes.select("origin_icao", "dest_icao", F.col("airline_icao").alias(f"airline_{side}"),
                                   F.col("flights").alias(f"shared_{side}")) for side in "ab")
    pairs = (first.join(second, ["origin_icao", "dest_icao"]).where(F.col("airline_a") < F.col("airline_b"))
             .groupBy("airline_a", "airline_b")
             .agg(F.count(F.lit(1)).alias("shared_routes"), F.sum("shared_a").alias("shared_a"),
                  F.sum("shared_b").alias("shared_b")))
    for side in "ab":
        pairs = pairs.join(airlines.select(F.col("airline_icao").alias(f"airline_{side}"),
                                           F.col("routes").alias(f"routes_{side}"), F.col("all").alias(f"all_{side}")),
                           f"airline_{side}")
    union = F.col("routes_a") + F.col("routes_b") - F.col("shared_routes")
    return pairs.select("airline_a", "airline_b", "routes_a", "routes_b", "shared_routes",
                        (F.col("shared_routes") / union).alias("overlap"),
                        (F.col("shared_a") / F.col("all_a")).alias("exposed_a"),
                        (F.col("shared_b") / F.col("all_b")).alias("exposed_b"))


# Reference statement for DuckDB.
AIRLINE_ROUTE_OVERLAP_SQL = """
WITH f AS (
  SELECT airline_icao AS airline, origin_icao || '>' || dest_icao AS route FROM flight_records
  WHERE status = 'REALIZADO' AND airline_icao NOT IN ('', 'NaN', 'None')
    AND origin_icao NOT IN ('', 'NaN', 'None') AND dest_icao NOT IN ('', 'NaN', 'None')),
r AS (SELECT airline, list(DISTINCT route) AS routes, list(route) AS flown FROM f GROUP BY airline),
p AS (SELECT a.airline AS airline_a, b.airline AS airline_b, a.flown AS fa, b.flown AS fb, len(a.routes) AS routes_a,
        len(b.routes) AS routes_b, list_intersect(a.routes, b.routes) AS common
      FROM r a JOIN r b ON a.airline < b.airline AND list_has_any(a.routes, b.routes))
SELECT airline_a, airline_b, routes_a, routes_b, len(common) AS shared_routes,
  len(common) / (routes_a + routes_b - len(common)) AS overlap,
  len(list_filter(fa, lambda x: list_contains(common, x))) / len(fa) AS exposed_a,
  len(list_filter(fb, lambda x: list_contains(common, x))) / len(fb) AS exposed_b
FROM p
"""
