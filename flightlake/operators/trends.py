"""How flying changes over time: service periods of routes, corrected records, peak hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions import is_flown, present_code
from flightlake.operators.flights import dedupe_records, filter_flown

ROUTE = ["airline_icao", "origin_icao", "dest_icao"]
TIMES = ["scheduled_departure", "actual_departure", "scheduled_arrival", "actual_arrival"]
HOUR_MICROS = 3_600_000_000


def route_service_periods(flights: DataFrame) -> DataFrame:
    """One row per unbroken run of months in which an airline flew a directed route.

    ``ongoing`` marks periods that reach the newest month of ``flights``. Flights are counted
    per month before any window, so a window sorts at most one row per month of a route.
    """
    flown = filter_flown(flights).where(
        present_code("airline_icao") & present_code("origin_icao") & present_code("dest_icao"))
    months = flown.groupBy(*ROUTE, "yearmonth").agg(F.count(F.lit(1)).alias("_flights"))
    ordinal = F.floor(F.col("yearmonth") / 100) * 12 + F.col("yearmonth") % 100
    # Months in a row keep the same distance to their rank.
    run = ordinal - F.row_number().over(Window.partitionBy(*ROUTE).orderBy("yearmonth"))
    newest = flights.agg(F.max("yearmonth").alias("_newest"))
    return (months.withColumn("_run", run).groupBy(*ROUTE, "_run")
            .agg(F.min("yearmonth").alias("first_month"), F.max("yearmonth").alias("last_month"),
                 F.count(F.lit(1)).alias("months"), F.sum("_flights").alias("flights"))
            .crossJoin(F.broadcast(newest))  # one row
            .select(*ROUTE, "first_month", "last_month", "months", "flights",
                    (F.col("last_month") == F.col("_newest")).alias("ongoing")))


def _varies(column: str) -> Column:
    """Whether a group's rows differ in a column, NULLs being equal to each other."""
    some = F.count(column)
    return (F.min(column) != F.max(column)) | ((some > 0) & (some < F.count(F.lit(1))))


def route_schedule_changes(deliveries: DataFrame) -> DataFrame:
    """Per month and directed route, how many flights were corrected in times or status.

    A flight is all rows of one record, month and route. Its first and latest reports are the
    rows of its smallest and largest arrival time.
    """
    route = ["yearmonth", "origin_icao", "dest_icao"]
    flown_at = F.when(is_flown("status"), F.col("arrived_at"))
    times = _varies(TIMES[0])
    for column in TIMES[1:]:
        times = F.coalesce(times, F.lit(False)) | F.coalesce(_varies(column), F.lit(False))
    flights = deliveries.groupBy("record_id", *route).agg(
        times.alias("_times"), F.coalesce(_varies("status"), F.lit(False)).alias("_status"),
        (F.min(flown_at) == F.min("arrived_at")).alias("_first"),
        (F.max(flown_at) == F.max("arrived_at")).alias("_latest"))
    corrected = F.count_if(F.col("_times") | F.col("_status"))
    return flights.groupBy(*route).agg(
        F.count(F.lit(1)).alias("flights"), corrected.alias("corrected"),
        F.count_if("_times").alias("times_changed"), F.count_if("_status").alias("status_changed"),
        (corrected / F.count(F.lit(1))).alias("corrected_share"),
        F.count_if("_first").alias("flown_first"), F.count_if("_latest").alias("flown_latest"))


def airport_peak_hours(flights: DataFrame) -> DataFrame:
    """Each airport's busiest 60 minutes: movements in all, in the peak, and the peak's start.

    A span that starts in one clock hour ends in the next at the latest, so every movement is
    also handed to the hour before its own. Windows then hold two hours of an airport, however
    busy it is.
    """
    flown = filter_flown(dedupe_records(flights))
    moves = flown.select(F.inline(F.array(
        F.struct(F.col("origin_icao").alias("icao"), F.col("actual_departure").alias("at")),
        F.struct(F.col("dest_icao").alias("icao"), F.col("actual_arrival").alias("at"))))).where(
        present_code("icao") & F.col("at").isNotNull())
    micros = F.unix_micros("at")
    hour = F.floor(micros / HOUR_MICROS)
    spread = moves.select("icao", "at", micros.alias("_micros"), F.explode(F.array(hour, hour - 1)).alias("_hour"))
    span = (Window.partitionBy("icao", "_hour").orderBy("_micros").rangeBetween(0, HOUR_MICROS - 1))
    starts = (spread.withColumn("_n", F.count(F.lit(1)).over(span))
              .where(F.floor(F.col("_micros") / HOUR_MICROS) == F.col("_hour")))
    peak = F.max(F.struct("_n", (-F.col("_micros")).alias("_minus")))
    return (starts.groupBy("icao").agg(F.count(F.lit(1)).alias("movements"), peak.alias("_peak"))
            .select("icao", "movements", F.col("_peak._n").alias("peak_movements"),
                    F.timestamp_micros(-F.col("_peak._minus")).alias("peak_start")))


# Reference statements for DuckDB.
ROUTE_SERVICE_PERIODS_SQL = """
WITH m AS (
  SELECT airline_icao, origin_icao, dest_icao, yearmonth, count(*) AS n FROM flight_records
  WHERE status = 'REALIZADO' AND airline_icao NOT IN ('', 'NaN', 'None')
    AND origin_icao NOT IN ('', 'NaN', 'None') AND dest_icao NOT IN ('', 'NaN', 'None')
  GROUP BY ALL),
starts AS (
  SELECT *, CASE WHEN EXISTS (SELECT 1 FROM m AS p
      WHERE p.airline_icao = m.airline_icao AND p.origin_icao = m.origin_icao AND p.dest_icao = m.dest_icao
        AND p.yearmonth = CASE WHEN m.yearmonth % 100 = 1 THEN m.yearmonth - 89 ELSE m.yearmonth - 1 END)
    THEN 0 ELSE 1 END AS fresh FROM m),
runs AS (
  SELECT *, sum(fresh) OVER (PARTITION BY airline_icao, origin_icao, dest_icao ORDER BY yearmonth) AS run FROM starts)
SELECT airline_icao, origin_icao, dest_icao, min(yearmonth) AS first_month, max(yearmonth) AS last_month,
  count(*) AS months, CAST(sum(n) AS BIGINT) AS flights,
  max(yearmonth) = (SELECT max(yearmonth) FROM flight_records) AS ongoing
FROM runs GROUP BY airline_icao, origin_icao, dest_icao, run
"""

ROUTE_SCHEDULE_CHANGES_SQL = """
WITH f AS (
  SELECT record_id, yearmonth, origin_icao, dest_icao,
    len(list_distinct(list(CAST((scheduled_departure, actual_departure, scheduled_arrival, actual_arrival) AS VARCHAR)))) > 1 AS t,
    len(list_distinct(list(coalesce('=' || status, '')))) > 1 AS s,
    bool_or(status IS NOT DISTINCT FROM 'REALIZADO' AND arrived_at = lo) AS first_flown,
    bool_or(status IS NOT DISTINCT FROM 'REALIZADO' AND arrived_at = hi) AS last_flown
  FROM (SELECT *, min(arrived_at) OVER w AS lo, max(arrived_at) OVER w AS hi FROM flight_deliveries
        WINDOW w AS (PARTITION BY record_id, yearmonth, origin_icao, dest_icao))
  GROUP BY ALL)
SELECT yearmonth, origin_icao, dest_icao, count(*) AS flights, count(*) FILTER (t OR s) AS corrected,
  count(*) FILTER (t) AS times_changed, count(*) FILTER (s) AS status_changed,
  count(*) FILTER (t OR s) / count(*) AS corrected_share,
  count(*) FILTER (first_flown) AS flown_first, count(*) FILTER (last_flown) AS flown_latest
FROM f GROUP BY ALL
"""

AIRPORT_PEAK_HOURS_SQL = """
WITH d AS (
  SELECT DISTINCT airline_icao, flight_number, authorization_code, line_type, origin_icao, dest_icao,
    scheduled_departure, actual_departure, scheduled_arrival, actual_arrival, status, justification_code, yearmonth
  FROM flight_records WHERE status = 'REALIZADO'),
m AS (
  SELECT origin_icao AS icao, actual_departure AS t FROM d UNION ALL SELECT dest_icao, actual_arrival FROM d),
n AS (
  SELECT icao, t, count(*) OVER (PARTITION BY icao ORDER BY t
    RANGE BETWEEN CURRENT ROW AND INTERVAL 3599999999 MICROSECONDS FOLLOWING) AS c
  FROM m WHERE t IS NOT NULL AND icao NOT IN ('', 'NaN', 'None'))
SELECT icao, count(*) AS movements, max(c) AS peak_movements, arg_min(t, (-c, t)) AS peak_start FROM n GROUP BY icao
"""
