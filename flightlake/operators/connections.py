"""Connecting flights: how early each airport can be reached, and how airlines turn flights round."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions import local_date, present_code
from flightlake.operators.flights import dedupe_records, filter_flown
from flightlake.session import cut_lineage

# The least time between an arrival and the next departure of a journey.
TRANSFER_MINUTES = 45
LATE_MINUTES = 15
# Arrivals are looked up within slices of so many days; what came before is carried into each.
SLICE_DAYS = 7
_MINUTE = 60_000_000


def earliest_connections(flights: DataFrame, hub: str | None = None,
                         transfer_minutes: int = TRANSFER_MINUTES) -> DataFrame:
    """(day, icao, arrival, legs): the earliest scheduled arrival at each airport per local day.

    Journeys start at ``hub`` (by default the airport with most flown departures, ties to the
    smallest code) and take flown flights that depart on the day, each ``transfer_minutes`` or
    more after the arrival before it. ``legs`` is the fewest flights with that arrival.

    Round k finds the earliest arrivals with k flights from the airports whose arrival round
    k - 1 improved. Later arrivals at a stop open no flight that the earliest one doesn't, so one
    row per day and airport is kept, and the rounds end with the longest useful journey.
    """
    usable = filter_flown(flights).where(
        (F.col("scheduled_arrival") > F.col("scheduled_departure"))
        & present_code("origin_icao") & present_code("dest_icao"))
    if hub is None:
        busiest = (usable.groupBy("origin_icao").count().orderBy(F.desc("count"), "origin_icao")
                   .select("origin_icao").head(1))
        hub = busiest[0][0] if busiest else ""
    legs = cut_lineage(usable.where(F.col("dest_icao") != hub).select(
        local_date("scheduled_departure").alias("day"), F.col("origin_icao").alias("origin"),
        F.col("dest_icao").alias("icao"), F.col("scheduled_departure").alias("departure"),
        F.col("scheduled_arrival").alias("arrival")).distinct())
    # Repeated first flights don't matter here, as only the earliest arrival is kept.
    improved = (legs.where(F.col("origin") == hub).groupBy("day", "icao")
                .agg(F.min("arrival").alias("arrival")).withColumn("legs", F.lit(1)))
    onward = legs.where(F.col("origin") != hub)
    reached = improved = cut_lineage(improved)
    ready = F.col("at") + F.make_dt_interval(mins=F.lit(transfer_minutes))
    for flown in count(2):
        start = improved.select("day", F.col("icao").alias("origin"), F.col("arrival").alias("at"))
        found = (onward.join(start, ["day", "origin"]).where(F.col("departure") >= ready)
                 .groupBy("day", "icao").agg(F.min("arrival").alias("arrival")))
        before = reached.select("day", "icao", F.col("arrival").alias("before"))
        improved = cut_lineage(found.join(before, ["day", "icao"], "left")
                               .where(F.col("before").isNull() | (F.col("arrival") < F.col("before")))
                               .select("day", "icao", "arrival", F.lit(flown).alias("legs")))
        if improved.isEmpty():
            return reached
        reached = cut_lineage(reached.join(improved, ["day", "icao"], "left_anti").unionByName(improved))


def airline_turnarounds(flights: DataFrame) -> DataFrame:
    """Ground time and knock-on delays per airline and airport, over distinct flown flights.

    A departure's inbound time is the airline's latest arrival there until then. It is looked up
    within slices of time, into which the latest arrival of all slices before is carried, so
    the departures of a busy airport spread over many tasks.
    """
    flown = filter_flown(dedupe_records(flights)).where(present_code("airline_icao"))
    place, slice_of = ["airline_icao", "icao"], F.floor(F.unix_micros("at") / (SLICE_DAYS * 24 * 60 * _MINUTE))

    def move(icao, at, planned, leaves):
        return F.struct(F.col(icao).alias("icao"), F.col(at).alias("at"), planned.alias("planned"), leaves.alias("leaves"))

    moves = cut_lineage(flown.select("airline_icao", F.inline(F.array(
        move("origin_icao", "actual_departure", F.col("scheduled_departure"), F.lit(True)),
        move("dest_icao", "actual_arrival", F.lit(None).cast("timestamp"), F.lit(False)))))
        .where(present_code("icao") & F.col("at").isNotNull()).withColumn("slice", slice_of))
    landed = F.when(~F.col("leaves"), F.col("at"))
    earlier = Window.partitionBy(*place).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (moves.groupBy(*place, "slice").agg(F.max(landed).alias("last"))
               .withColumn("carried", F.max("last").over(earlier)).drop("last"))
    # Arrivals at the very time of a departure count as before it.
    until = (Window.partitionBy(*place, "slice").orderBy("at")
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    departures = (moves.withColumn("recent", F.max(landed).over(until)).where("leaves")
                  .join(carried, [*place, "slice"])
                  .withColumn("inbound", F.coalesce("recent", "carried")))
    late = F.unix_micros("at") - F.unix_micros("planned") >= LATE_MINUTES * _MINUTE
    return departures.groupBy(*place).agg(
        F.count(F.lit(1)).alias("departures"), F.count("inbound").alias("with_inbound"),
        (F.median(F.unix_micros("at") - F.unix_micros("inbound")) / _MINUTE).alias("median_ground_minutes"),
        F.count_if(late).alias("late"), F.count_if(late & (F.col("inbound") > F.col("planned"))).alias("knock_on"))


# Reference statements for DuckDB.
EARLIEST_CONNECTIONS_SQL = """
WITH RECURSIVE usable AS (
  SELECT CAST(scheduled_departure AT TIME ZONE 'UTC' - INTERVAL 3 HOUR AS DATE) AS day, origin_icao AS o, dest_icao AS d,
         scheduled_departure AS dep, scheduled_arrival AS arr
  FROM flight_records WHERE status = 'REALIZADO' AND scheduled_arrival > scheduled_departure
    AND origin_icao NOT IN ('', 'NaN', 'None') AND dest_icao NOT IN ('', 'NaN', 'None')),
hub AS (SELECT o AS h FROM usable GROUP BY o ORDER BY count(*) DESC, o LIMIT 1),
journeys(day, icao, arrival, legs) AS (
  SELECT day, d, arr, 1 FROM usable, hub WHERE o = h
  UNION
  SELECT u.day, u.d, u.arr, legs + 1
  FROM journeys j JOIN usable u ON u.day = j.day AND u.o = j.icao AND u.dep >= j.arrival + INTERVAL 45 MINUTE)
SELECT day, icao, min(arrival) AS arrival, CAST(arg_min(legs, (arrival, legs)) AS INTEGER) AS legs
FROM journeys, hub WHERE icao <> h GROUP BY day, icao
"""

AIRLINE_TURNAROUNDS_SQL = """
WITH f AS (
  SELECT DISTINCT * EXCLUDE (source_file, arrived_at) FROM flight_records
  WHERE status = 'REALIZADO' AND airline_icao NOT IN ('', 'NaN', 'None')),
dep AS (
  SELECT airline_icao, origin_icao AS icao, actual_departure AS t, scheduled_departure AS p FROM f
  WHERE actual_departure IS NOT NULL AND origin_icao NOT IN ('', 'NaN', 'None')),
arr AS (SELECT DISTINCT airline_icao, dest_icao AS icao, actual_arrival AS t FROM f WHERE actual_arrival IS NOT NULL),
pairs AS (
  SELECT dep.*, arr.t AS inbound FROM dep ASOF LEFT JOIN arr
    ON dep.airline_icao = arr.airline_icao AND dep.icao = arr.icao AND dep.t >= arr.t)
SELECT airline_icao, icao, count(*) AS departures, count(inbound) AS with_inbound,
  median(epoch_us(t) - epoch_us(inbound)) / 60000000 AS median_ground_minutes,
  count(*) FILTER (t >= p + INTERVAL 15 MINUTE) AS late,
  count(*) FILTER (t >= p + INTERVAL 15 MINUTE AND inbound > p) AS knock_on
FROM pairs GROUP BY ALL
"""
