"""Row-level operators over the flight table: filters, stacking, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions import (
    CANCELLED_STATUS, FLOWN_STATUS, is_flown, month_start_local_micros, present_code,
)
from flightlake.tables import FLIGHT_COLUMNS


def filter_flown(flights: DataFrame) -> DataFrame:
    """Flights whose status is exactly the flown text; pushed down to the scan."""
    return flights.where(is_flown("status"))


def drop_missing_codes(flights: DataFrame) -> DataFrame:
    """Flights whose origin and destination codes are both present."""
    return flights.where(present_code("origin_icao") & present_code("dest_icao"))


def stack_codes(flights: DataFrame, keep=("yearmonth",)) -> DataFrame:
    """One row per (flight, end): icao and role 'origin' / 'dest', duplicates kept.

    Built as ``inline(array(struct, struct))`` so the table is scanned once,
    where a union of two projections would read it twice.
    """
    ends = F.array(
        F.struct(F.col("origin_icao").alias("icao"), F.lit("origin").alias("role")),
        F.struct(F.col("dest_icao").alias("icao"), F.lit("dest").alias("role")),
    )
    return flights.select(F.inline(ends), *keep)


def distinct_routes(flights: DataFrame) -> DataFrame:
    """Distinct directed (origin, destination) pairs, NULL sides included."""
    return flights.select("origin_icao", "dest_icao").distinct()


def airport_codes_per_month(flights: DataFrame) -> DataFrame:
    """Distinct present codes per month, with whether each was an origin and a destination."""
    return (stack_codes(flights)
            .where(present_code("icao"))
            .groupBy("yearmonth", "icao")
            .agg(F.max(F.col("role") == "origin").alias("as_origin"),
                 F.max(F.col("role") == "dest").alias("as_destination")))


RECORD_KEY = [c for c in FLIGHT_COLUMNS if c not in ("source_file", "arrived_at")]


def dedupe_records(flights: DataFrame) -> DataFrame:
    """One row per distinct flight record, keeping its earliest delivery.

    Records are equal when every column but source_file and arrived_at is
    equal (NULLs equal). The earliest (arrived_at, source_file) is taken with a
    ``min`` over a struct, an aggregate that combines map-side, so a record
    delivered many times never gathers its copies in one task.

    That aggregate sorts its rows. They are first rebalanced, so that a task
    sorts a bounded part however large the files are, and sorted by a hash of the
    record, which seldom leaves two records to compare column by column.
    """
    first = F.min(F.struct("arrived_at", "source_file"))
    hashed = flights.withColumn("_hash", F.xxhash64(*RECORD_KEY)).hint("rebalance", "_hash", "arrived_at", "source_file")
    return (hashed.groupBy("_hash", *RECORD_KEY)
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
            .select(*RECORD_KEY, "_first.source_file", "_first.arrived_at", "copies"))


def _missing(c: str):
    return ~present_code(c)


def record_rules() -> dict:
    """Rule name -> predicate that is true for a flight row breaking the rule."""
    return {
        "airline_missing": _missing("airline_icao"),
        "flight_number_missing": F.col("flight_number").isNull() | (F.col("flight_number") == ""),
        "origin_missing": _missing("origin_icao"),
        "dest_missing": _missing("dest_icao"),
        "status_missing": F.col("status").isNull(),
        "status_unknown": (F.col("status").isNotNull()
                           & ~F.col("status").isin(FLOWN_STATUS, CANCELLED_STATUS)),
    }

QUARANTINE_COLUMNS = ["airline_icao", "flight_number", "origin_icao", "dest_icao", "status",
                      "scheduled_departure", "yearmonth", "source_file"]


def broken_rules(flights: DataFrame) -> DataFrame:
    """One row per (flight, rule it breaks), with the flight's identifying columns."""
    names = F.filter(
        F.array(*[F.when(pred, F.lit(name)) for name, pred in record_rules().items()]),
        lambda x: x.isNotNull())
    return flights.select(*QUARANTINE_COLUMNS, F.explode(names).alias("rule"))


def passing_records(flights: DataFrame) -> DataFrame:
    """Flights that break no rule."""
    broken = None
    for pred in record_rules().values():
        broken = pred if broken is None else (broken | pred)
    return flights.where(~F.coalesce(broken, F.lit(False)))


def late_records(flights: DataFrame) -> DataFrame:
    """Per month: rows and files, and those landing after the month's curation window.

    A row is late when it arrived at or after local midnight starting the second
    month after its own month.
    """
    late = F.unix_micros("arrived_at") >= month_start_local_micros("yearmonth", 2)
    return (flights.groupBy("yearmonth")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(late, 1)).alias("late_rows"),
                 F.count_distinct("source_file").alias("files"),
                 F.count_distinct(F.when(late, F.col("source_file"))).alias("late_files"),
                 F.max("arrived_at").alias("last_arrival")))


def monthly_volume(flights: DataFrame) -> DataFrame:
    """Rows and distinct airlines per (month, exact status text), NULL status included."""
    return (flights.groupBy("yearmonth", "status")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("airline_icao").alias("airlines")))


def cancellation_rate(flights: DataFrame) -> DataFrame:
    """Per airline and month: flown, cancelled and the cancelled share of the two."""
    decided = flights.where(F.col("airline_icao").isNotNull() & (F.col("airline_icao") != ""))
    out = (decided.groupBy("airline_icao", "yearmonth")
           .agg(F.count(F.when(F.col("status") == FLOWN_STATUS, 1)).alias("flown"),
                F.count(F.when(F.col("status") == CANCELLED_STATUS, 1)).alias("cancelled"))
           .where(F.col("flown") + F.col("cancelled") > 0))
    return out.withColumn("cancel_rate",
                          F.col("cancelled").cast("double") / (F.col("flown") + F.col("cancelled")))


def load_summary(flights: DataFrame) -> DataFrame:
    """Per monthly partition: rows, files, column layout and bytes of files read.

    Bytes come from the scan's file metadata, summed once per distinct file, so
    the count is of bytes read rather than characters parsed.
    """
    names = [c for c in flights.columns if not c.startswith("_")]
    with_meta = flights.select(*names, F.col("_metadata.file_path").alias("_path"),
                               F.col("_metadata.file_size").alias("_size"))
    rows = (with_meta.groupBy("yearmonth")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("source_file").alias("files")))
    sizes = (with_meta.select("yearmonth", "_path", "_size").distinct()
             .groupBy("yearmonth").agg(F.sum("_size").alias("input_bytes")))
    return (rows.join(sizes, "yearmonth", "left")
            .select("yearmonth", "row_count", "files",
                    F.lit(len(names)).alias("column_count"),
                    F.array(*[F.lit(n) for n in names]).alias("column_names"),
                    "input_bytes"))


PREVIEW_ORDER = ["scheduled_departure", "airline_icao", "flight_number", "origin_icao",
                 "dest_icao", "arrived_at", "source_file"]


def preview(flights: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows under a total, explicit order, numbered from 1.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject): each task
    keeps n rows, so nothing large is sorted or moved.
    """
    rest = [c for c in flights.columns if c not in PREVIEW_ORDER]
    order = [F.col(c).asc_nulls_first() for c in PREVIEW_ORDER + rest]
    top = flights.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("position"), *flights.columns)


# Reference statements for DuckDB over the raw tables, one per flight-table job.
_FLIGHT_SELECT = ", ".join(FLIGHT_COLUMNS)

FILTER_FLOWN_FLIGHTS_SQL = f"SELECT {_FLIGHT_SELECT} FROM flight_records WHERE status = 'REALIZADO'"

DROP_MISSING_AIRPORT_CODES_SQL = f"""
SELECT {_FLIGHT_SELECT} FROM flight_records
WHERE origin_icao NOT IN ('', 'NaN', 'None') AND dest_icao NOT IN ('', 'NaN', 'None')
"""

STACK_AIRPORT_CODES_SQL = """
SELECT origin_icao AS icao, 'origin' AS role, yearmonth FROM flight_records
UNION ALL
SELECT dest_icao AS icao, 'dest' AS role, yearmonth FROM flight_records
"""

DISTINCT_ROUTES_SQL = "SELECT DISTINCT origin_icao, dest_icao FROM flight_records"

AIRPORT_CODES_PER_MONTH_SQL = """
WITH ends AS (
  SELECT yearmonth, origin_icao AS icao, true AS o, false AS d FROM flight_records
  UNION ALL
  SELECT yearmonth, dest_icao, false, true FROM flight_records)
SELECT yearmonth, icao, bool_or(o) AS as_origin, bool_or(d) AS as_destination
FROM ends WHERE icao NOT IN ('', 'NaN', 'None') GROUP BY ALL
"""

DEDUPE_FLIGHT_RECORDS_SQL = """
SELECT airline_icao, flight_number, authorization_code, line_type, origin_icao, dest_icao,
       scheduled_departure, actual_departure, scheduled_arrival, actual_arrival, status,
       justification_code, yearmonth,
       arg_min(source_file, struct_pack(a := arrived_at, s := source_file)) AS source_file,
       min(arrived_at) AS arrived_at, count(*) AS copies
FROM flight_records
GROUP BY airline_icao, flight_number, authorization_code, line_type, origin_icao, dest_icao,
         scheduled_departure, actual_departure, scheduled_arrival, actual_arrival, status,
         justification_code, yearmonth
"""

LATE_FLIGHT_RECORDS_SQL = """
WITH t AS (
  SELECT *, arrived_at >= CAST(CAST(make_date(yearmonth // 100, yearmonth % 100, 1)
                                    + INTERVAL 2 MONTH AS TIMESTAMP) + INTERVAL 3 HOUR
                               AS TIMESTAMPTZ) AS late
  FROM flight_records)
SELECT yearmonth, count(*) AS rows, count(*) FILTER (WHERE late) AS late_rows,
       count(DISTINCT source_file) AS files,
       count(DISTINCT source_file) FILTER (WHERE late) AS late_files,
       max(arrived_at) AS last_arrival
FROM t GROUP BY yearmonth
"""

MONTHLY_FLIGHT_VOLUME_SQL = """
SELECT yearmonth, status, count(*) AS records, count(DISTINCT airline_icao) AS airlines
FROM flight_records GROUP BY ALL
"""

CANCELLATION_RATE_BY_AIRLINE_SQL = """
SELECT airline_icao, yearmonth,
       count(*) FILTER (WHERE status = 'REALIZADO') AS flown,
       count(*) FILTER (WHERE status = 'CANCELADO') AS cancelled,
       count(*) FILTER (WHERE status = 'CANCELADO') * 1.0
         / (count(*) FILTER (WHERE status IN ('REALIZADO', 'CANCELADO'))) AS cancel_rate
FROM flight_records WHERE airline_icao <> ''
GROUP BY ALL HAVING count(*) FILTER (WHERE status IN ('REALIZADO', 'CANCELADO')) > 0
"""

VALIDATE_FLIGHT_RECORDS_SQL = """
WITH r AS (
  SELECT *, ['airline_missing', 'flight_number_missing', 'origin_missing', 'dest_missing',
             'status_missing', 'status_unknown'] AS names,
         [airline_icao IS NULL OR airline_icao IN ('', 'NaN', 'None'),
          flight_number IS NULL OR flight_number = '',
          origin_icao IS NULL OR origin_icao IN ('', 'NaN', 'None'),
          dest_icao IS NULL OR dest_icao IN ('', 'NaN', 'None'),
          status IS NULL,
          status IS NOT NULL AND status NOT IN ('REALIZADO', 'CANCELADO')] AS broken
  FROM flight_records)
SELECT airline_icao, flight_number, origin_icao, dest_icao, status, scheduled_departure,
       yearmonth, source_file, names[i] AS rule
FROM r, range(1, 7) AS t(i)
WHERE broken[i]
"""

LOAD_SUMMARY_SQL = """
SELECT yearmonth, count(*) AS row_count, count(DISTINCT source_file) AS files
FROM flight_records GROUP BY yearmonth
"""

# The same counts kept current by the stream jobs, stated over the whole table.
STREAM_AIRPORT_CODES_SQL = """
WITH ends AS (SELECT origin_icao AS icao, arrived_at FROM flight_records
              UNION ALL SELECT dest_icao, arrived_at FROM flight_records)
SELECT icao, min(arrived_at) AS first_arrival FROM ends
WHERE icao NOT IN ('', 'NaN', 'None') GROUP BY icao
"""

STREAM_MONTHLY_FLIGHT_VOLUME_SQL = """
SELECT yearmonth, status, count(*) AS records, max(arrived_at) AS last_arrival
FROM flight_records GROUP BY ALL
"""

READ_FLIGHT_HISTORY_SQL = f"SELECT {_FLIGHT_SELECT} FROM flight_records"

SCAN_LATEST_FLIGHT_MONTH_SQL = f"""
SELECT {_FLIGHT_SELECT} FROM flight_records
WHERE yearmonth = (SELECT max(yearmonth) FROM flight_records)
"""

PREVIEW_FLIGHT_MONTH_SQL = f"""
SELECT row_number() OVER (ORDER BY scheduled_departure NULLS FIRST, airline_icao NULLS FIRST,
         flight_number NULLS FIRST, origin_icao NULLS FIRST, dest_icao NULLS FIRST,
         arrived_at NULLS FIRST, source_file NULLS FIRST, authorization_code NULLS FIRST,
         line_type NULLS FIRST, actual_departure NULLS FIRST, scheduled_arrival NULLS FIRST,
         actual_arrival NULLS FIRST, status NULLS FIRST, justification_code NULLS FIRST,
         yearmonth NULLS FIRST) AS position,
       airline_icao, flight_number, origin_icao, dest_icao, scheduled_departure, status,
       source_file, arrived_at
FROM flight_records WHERE yearmonth = (SELECT max(yearmonth) FROM flight_records)
ORDER BY position LIMIT 5
"""


# Departures leaving this many minutes or more after schedule count as late.
LATE_DEPARTURE_MINUTES = 15


def punctuality(flown: DataFrame) -> DataFrame:
    """Per airline and month: median and 90th-percentile delays of flown flights, in minutes.

    Only flights with both a scheduled and an actual time count. Flights are first counted per
    pair of delays, which combines map-side, so quantiles are exact and sort few rows however
    many flights an airline has. ``late_share`` is the share of departures at least
    ``LATE_DEPARTURE_MINUTES`` late.
    """
    dep = (F.unix_seconds("actual_departure") - F.unix_seconds("scheduled_departure")) / 60.0
    arr = (F.unix_seconds("actual_arrival") - F.unix_seconds("scheduled_arrival")) / 60.0
    timed = flown.where(F.col("airline_icao").isNotNull() & (F.col("airline_icao") != "")
                        & F.col("scheduled_departure").isNotNull()
                        & F.col("actual_departure").isNotNull())
    delays = (timed.groupBy("airline_icao", "yearmonth", dep.alias("_d"), arr.alias("_a"))
              .agg(F.count(F.lit(1)).alias("_n")))
    q = F.array(F.lit(0.5), F.lit(0.9))
    late = F.sum(F.when(F.col("_d") >= LATE_DEPARTURE_MINUTES, F.col("_n")).otherwise(0))
    out = (delays.groupBy("airline_icao", "yearmonth")
           .agg(F.sum("_n").alias("flights"), F.percentile("_d", q, F.col("_n")).alias("_dep"),
                F.percentile("_a", q, F.col("_n")).alias("_arr"), (late / F.sum("_n")).alias("late_share")))
    return out.select("airline_icao", "yearmonth", "flights",
                      F.col("_dep")[0].alias("median_departure_delay"),
                      F.col("_dep")[1].alias("p90_departure_delay"),
                      F.col("_arr")[0].alias("median_arrival_delay"),
                      F.col("_arr")[1].alias("p90_arrival_delay"),
                      "late_share")
