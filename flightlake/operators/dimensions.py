"""The airline registry and airport directory: cleaning, history and lookups.

Both dimensions are small next to the flight table. Before they are joined to
flights they are projected and deduplicated, which keeps the report results
unchanged (the reports return distinct rows) and lets adaptive execution
broadcast them after measuring their real size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions import REGISTRY_HEADER_NAME, present_code, split_once
from flightlake.operators.ranking import keep_top

REGISTRY_TEXT_COLUMNS = ["legal_name", "tax_id", "activities", "address", "phone", "email",
                         "permit", "permit_date", "permit_expiry"]
CURATED_REGISTRY_COLUMNS = REGISTRY_TEXT_COLUMNS + ["icao", "iata", "yearmonthday"]


def drop_header_rows(registry: DataFrame) -> DataFrame:
    """Registry rows except stray header lines; rows with a NULL name stay."""
    return registry.where(~F.col("legal_name").eqNullSafe(F.lit(REGISTRY_HEADER_NAME)))


def split_airline_codes(registry: DataFrame) -> DataFrame:
    """Replace the combined ``icao_iata`` column by ``icao`` and ``iata``."""
    icao, iata = split_once("icao_iata")
    return registry.select(*REGISTRY_TEXT_COLUMNS, icao.alias("icao"), iata.alias("iata"),
                           "yearmonthday")


def clean_registry(registry: DataFrame) -> DataFrame:
    """Header rows dropped and codes split, in the curated column order."""
    return split_airline_codes(drop_header_rows(registry))


def airline_names(registry: DataFrame) -> DataFrame:
    """Distinct (icao, legal_name) over every snapshot; a NULL name is a value.

    Takes raw registry rows (with ``icao_iata``) or curated rows (with ``icao``).
    """
    if "icao_iata" in registry.columns:
        registry = drop_header_rows(registry).select(
            split_once("icao_iata")[0].alias("icao"), "legal_name")
    return (registry.where(F.col("icao").isNotNull())
            .select("icao", "legal_name").distinct())


def airport_names(directory: DataFrame) -> DataFrame:
    """Distinct (icao, name, state) over every fetch day."""
    return directory.select("icao", "name", "state").distinct()


def attach_airline(df: DataFrame, names: DataFrame, code: str = "airline_icao",
                   out: str = "airline_name") -> DataFrame:
    """Left join every registered name of ``code``; renamed airlines fan out."""
    n = names.select(F.col("icao").alias("_an_icao"), F.col("legal_name").alias(out))
    return df.join(n, F.col(code) == F.col("_an_icao"), "left").drop("_an_icao")


def attach_airport(df: DataFrame, airports: DataFrame, code: str, prefix: str,
                   with_state: bool = True) -> DataFrame:
    """Left join ``<prefix>_name`` (and state) of every directory row matching ``code``."""
    cols = [F.col("icao").alias("_ap_icao"), F.col("name").alias(f"{prefix}_name")]
    if with_state:
        cols.append(F.col("state").alias(f"{prefix}_state"))
    a = airports.select(*cols).distinct()
    return df.join(a, F.col(code) == F.col("_ap_icao"), "left").drop("_ap_icao")


def airline_names_for_flights(flights: DataFrame, registry: DataFrame) -> DataFrame:
    """Every flying airline code with each of its registered names (NULL if none)."""
    codes = flights.select("airline_icao").where(F.col("airline_icao").isNotNull()).distinct()
    return attach_airline(codes, airline_names(registry), out="legal_name").distinct()


def registry_codes(registry: DataFrame) -> DataFrame:
    """Distinct ICAO codes listed in any snapshot."""
    return airline_names(registry).select("icao").distinct()


def unknown_airlines(flights: DataFrame, registry: DataFrame) -> DataFrame:
    """Airline codes that fly but are in no snapshot, with their flights and flown flights.

    Flights are counted per code first (map-side partial aggregate), so the
    anti-join only sees one row per code.
    """
    per_code = (flights.where(F.col("airline_icao").isNotNull() & (F.col("airline_icao") != ""))
                .groupBy("airline_icao")
                .agg(F.count(F.lit(1)).alias("flights"),
                     F.count(F.when(F.col("status") == "REALIZADO", 1)).alias("flown")))
    known = registry_codes(registry)
    return per_code.join(known, F.col("airline_icao") == F.col("icao"), "left_anti")


def route_endpoints(flown: DataFrame, directory: DataFrame) -> DataFrame:
    """Distinct flown directed routes with every name and state of both ends."""
    routes = flown.select("origin_icao", "dest_icao").distinct()
    airports = airport_names(directory)
    out = attach_airport(attach_airport(routes, airports, "origin_icao", "origin"),
                         airports, "dest_icao", "dest")
    return out.select("origin_icao", "origin_name", "origin_state",
                      "dest_icao", "dest_name", "dest_state").distinct()


def directory_codes(directory: DataFrame) -> DataFrame:
    return directory.select("icao").distinct()


def new_airport_codes(flights: DataFrame, directory: DataFrame) -> DataFrame:
    """Present codes used by flights but absent from the directory.

    ``flights`` counts rows using the code, a row using it at both ends once;
    ``first_yearmonth`` is the earliest month using it. Codes are aggregated
    before the anti-join, which then only sees one row per code.
    """
    codes = F.array_distinct(F.array("origin_icao", "dest_icao"))
    used = (flights.select("yearmonth", F.explode(codes).alias("icao"))
            .where(present_code("icao"))
            .groupBy("icao")
            .agg(F.min("yearmonth").alias("first_yearmonth"),
                 F.count(F.lit(1)).alias("flights")))
    return used.join(directory_codes(directory), "icao", "left_anti")


def enrichment_coverage(flown: DataFrame, directory: DataFrame) -> DataFrame:
    """Per month: flown movements, those the directory can name, unnamed codes.

    Movements are first counted per (month, code), so the directory join sees
    one row per code and month rather than one per flight.
    """
    ends = flown.select("yearmonth", F.explode(F.array("origin_icao", "dest_icao")).alias("icao"))
    per_code = (ends.groupBy("yearmonth", "icao").agg(F.count(F.lit(1)).alias("_n"))
                .withColumn("_counted", present_code("icao")))
    known = directory_codes(directory).withColumn("_known", F.lit(True))
    tagged = per_code.join(known, "icao", "left")
    is_known = F.col("_counted") & F.col("_known").isNotNull()
    out = (tagged.groupBy("yearmonth")
           .agg(F.sum(F.when(F.col("_counted"), F.col("_n")).otherwise(0)).alias("movements"),
                F.sum(F.when(is_known, F.col("_n")).otherwise(0)).alias("known"),
                F.count(F.when(F.col("_counted") & F.col("_known").isNull(), 1))
                .alias("unknown_codes")))
    return out.withColumn("coverage", F.when(F.col("movements") > 0,
                                             F.col("known") / F.col("movements")))


def directory_conflicts(directory: DataFrame) -> DataFrame:
    """Airports whose fetches disagree on name, state or IATA code (NULL equals NULL)."""
    return (directory.groupBy("icao")
            .agg(F.count_distinct(F.struct("name", "state", "iata")).alias("_versions"),
                 (F.count_distinct("name")
                  + F.max(F.col("name").isNull().cast("int"))).cast("long").alias("names"),
                 F.count(F.lit(1)).alias("fetches"),
                 F.min("yearmonthday").alias("first_day"),
                 F.max("yearmonthday").alias("last_day"))
            .where(F.col("_versions") > 1)
            .drop("_versions"))


DIRECTORY_COLUMNS = ["icao", "iata", "name", "county", "state", "yearmonthday"]


def current_directory(directory: DataFrame) -> DataFrame:
    """Distinct rows of each airport's latest fetch day (later deltas win)."""
    return keep_top(directory.select(*DIRECTORY_COLUMNS), ["icao"], "yearmonthday").distinct()


def current_registry(registry: DataFrame) -> DataFrame:
    """Each airline's distinct clean rows from the latest snapshot listing it."""
    clean = clean_registry(registry).where(F.col("icao").isNotNull())
    cols = ["icao", "iata"] + REGISTRY_TEXT_COLUMNS + ["yearmonthday"]
    return keep_top(clean.select(*cols), ["icao"], "yearmonthday").distinct()


def airline_name_history(registry: DataFrame) -> DataFrame:
    """Per (icao, legal_name): first and last snapshot day and snapshots listing it."""
    clean = clean_registry(registry).where(F.col("icao").isNotNull())
    return (clean.groupBy("icao", "legal_name")
            .agg(F.min("yearmonthday").alias("first_day"),
                 F.max("yearmonthday").alias("last_day"),
                 F.count_distinct("yearmonthday").alias("snapshots")))


def snapshot_diff(registry: DataFrame) -> DataFrame:
    """Airlines added, removed or renamed between consecutive snapshot days.

    Snapshot days come from every registry row. Each airline's listing on a
    day is reduced to its sorted set of names (NULL kept as a value, inside a
    struct) before the days are compared, so the comparison join is on small,
    one-row-per-airline-and-day inputs.
    """
    days = registry.select("yearmonthday").distinct()
    # The day list is one row per snapshot, so ordering it in one task is cheap.
    pairs = (days.withColumn("previous_day", F.lag("yearmonthday").over(Window.orderBy("yearmonthday")))
             .where(F.col("previous_day").isNotNull()))
    listing = (clean_registry(registry).where(F.col("icao").isNotNull())
               .groupBy("yearmonthday", "icao")
               .agg(F.sort_array(F.collect_set(F.struct("legal_name"))).alias("names")))
    cur = listing.join(pairs, "yearmonthday")
    prev = (listing.select(F.col("yearmonthday").alias("previous_day"), "icao",
                           F.col("names").alias("prev_names"))
            .join(pairs, "previous_day"))
    both = cur.join(prev, ["yearmonthday", "previous_day", "icao"], "full_outer")
    change = (F.when(F.col("prev_names").isNull(), F.lit("added"))
              .when(F.col("names").isNull(), F.lit("removed"))
              .when(F.col("names") != F.col("prev_names"), F.lit("renamed")))
    return (both.select("yearmonthday", "previous_day", "icao", change.alias("change"))
            .where(F.col("change").isNotNull()))


# Reference statements for DuckDB over the raw tables.
_CLEAN_REGISTRY_SQL = """
SELECT legal_name, tax_id, activities, address, phone, email, permit, permit_date, permit_expiry,
       nullif(split_part(icao_iata, ' ', 1), '') AS icao,
       CASE WHEN strpos(icao_iata, ' ') > 0
            THEN nullif(substr(icao_iata, strpos(icao_iata, ' ') + 1), '') END AS iata,
       yearmonthday
FROM airline_registry
"""

SPLIT_AIRLINE_CODES_SQL = _CLEAN_REGISTRY_SQL

DROP_REGISTRY_HEADER_ROWS_SQL = """
SELECT legal_name, tax_id, activities, address, phone, email, permit, permit_date,
       permit_expiry, icao_iata, yearmonthday
FROM airline_registry WHERE legal_name IS DISTINCT FROM 'Razão Social'
"""

_REGISTRY_SQL = f"""({_CLEAN_REGISTRY_SQL} WHERE legal_name IS DISTINCT FROM 'Razão Social')"""

CURRENT_AIRLINE_REGISTRY_SQL = f"""
WITH c AS (SELECT * FROM {_REGISTRY_SQL} WHERE icao IS NOT NULL),
l AS (SELECT *, max(yearmonthday) OVER (PARTITION BY icao) AS last_day FROM c)
SELECT DISTINCT icao, iata, legal_name, tax_id, activities, address, phone, email, permit,
       permit_date, permit_expiry, yearmonthday
FROM l WHERE yearmonthday = last_day
"""

AIRLINE_NAME_HISTORY_SQL = f"""
SELECT icao, legal_name, min(yearmonthday) AS first_day, max(yearmonthday) AS last_day,
       count(DISTINCT yearmonthday) AS snapshots
FROM {_REGISTRY_SQL} WHERE icao IS NOT NULL GROUP BY ALL
"""

REGISTRY_SNAPSHOT_DIFF_SQL = f"""
WITH days AS (SELECT DISTINCT yearmonthday FROM airline_registry),
pairs AS (SELECT yearmonthday, lag(yearmonthday) OVER (ORDER BY yearmonthday) AS previous_day
          FROM days),
c AS (SELECT DISTINCT yearmonthday, icao, legal_name FROM {_REGISTRY_SQL} WHERE icao IS NOT NULL),
listed AS (SELECT DISTINCT yearmonthday, icao FROM c),
added AS (
  SELECT p.yearmonthday, p.previous_day, l.icao, 'added' AS change
  FROM pairs p JOIN listed l ON l.yearmonthday = p.yearmonthday
  WHERE p.previous_day IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM listed q WHERE q.yearmonthday = p.previous_day AND q.icao = l.icao)),
removed AS (
  SELECT p.yearmonthday, p.previous_day, l.icao, 'removed' AS change
  FROM pairs p JOIN listed l ON l.yearmonthday = p.previous_day
  WHERE NOT EXISTS (
    SELECT 1 FROM listed q WHERE q.yearmonthday = p.yearmonthday AND q.icao = l.icao)),
renamed AS (
  SELECT p.yearmonthday, p.previous_day, a.icao, 'renamed' AS change
  FROM pairs p JOIN listed a ON a.yearmonthday = p.yearmonthday
  JOIN listed b ON b.yearmonthday = p.previous_day AND b.icao = a.icao
  WHERE EXISTS (
      SELECT 1 FROM c x WHERE x.yearmonthday = p.yearmonthday AND x.icao = a.icao
        AND NOT EXISTS (SELECT 1 FROM c y WHERE y.yearmonthday = p.previous_day
                        AND y.icao = a.icao AND y.legal_name IS NOT DISTINCT FROM x.legal_name))
     OR EXISTS (
      SELECT 1 FROM c y WHERE y.yearmonthday = p.previous_day AND y.icao = a.icao
        AND NOT EXISTS (SELECT 1 FROM c x WHERE x.yearmonthday = p.yearmonthday
                        AND x.icao = a.icao AND x.legal_name IS NOT DISTINCT FROM y.legal_name)))
SELECT * FROM added UNION ALL SELECT * FROM removed UNION ALL SELECT * FROM renamed
"""

AIRPORT_DIRECTORY_CONFLICTS_SQL = """
SELECT icao,
       count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS names,
       count(*) AS fetches, min(yearmonthday) AS first_day, max(yearmonthday) AS last_day
FROM airport_directory GROUP BY icao
HAVING count(DISTINCT (coalesce(name, chr(0)) || chr(1) || coalesce(state, chr(0)) || chr(1)
                       || coalesce(iata, chr(0)))) > 1
"""

CURRENT_AIRPORT_DIRECTORY_SQL = """
SELECT DISTINCT icao, iata, name, county, state, yearmonthday
FROM (SELECT *, max(yearmonthday) OVER (PARTITION BY icao) AS last_day FROM airport_directory)
WHERE yearmonthday = last_day
"""

AIRLINE_NAMES_FOR_FLIGHTS_SQL = f"""
WITH codes AS (SELECT DISTINCT airline_icao FROM flight_records WHERE airline_icao IS NOT NULL)
SELECT DISTINCT c.airline_icao, r.legal_name
FROM codes c LEFT JOIN {_REGISTRY_SQL} r ON c.airline_icao = r.icao
"""

UNKNOWN_AIRLINES_IN_FLIGHTS_SQL = f"""
SELECT airline_icao, count(*) AS flights, count(*) FILTER (WHERE status = 'REALIZADO') AS flown
FROM flight_records
WHERE airline_icao IS NOT NULL AND airline_icao <> ''
  AND airline_icao NOT IN (SELECT icao FROM {_REGISTRY_SQL} WHERE icao IS NOT NULL)
GROUP BY airline_icao
"""

ROUTE_ENDPOINTS_SQL = """
WITH r AS (SELECT DISTINCT origin_icao, dest_icao FROM flight_records WHERE status = 'REALIZADO')
SELECT DISTINCT r.origin_icao, o.name AS origin_name, o.state AS origin_state,
       r.dest_icao, d.name AS dest_name, d.state AS dest_state
FROM r LEFT JOIN airport_directory o ON r.origin_icao = o.icao
       LEFT JOIN airport_directory d ON r.dest_icao = d.icao
"""

NEW_AIRPORT_CODES_SQL = """
WITH u AS (
  SELECT yearmonth, origin_icao AS icao FROM flight_records
  UNION ALL
  SELECT yearmonth, dest_icao FROM flight_records
  WHERE origin_icao IS DISTINCT FROM dest_icao)
SELECT icao, min(yearmonth) AS first_yearmonth, count(*) AS flights
FROM u
WHERE icao NOT IN ('', 'NaN', 'None') AND icao NOT IN (SELECT icao FROM airport_directory)
GROUP BY icao
"""

AIRPORT_ENRICHMENT_COVERAGE_SQL = """
WITH e AS (
  SELECT yearmonth, origin_icao AS icao FROM flight_records WHERE status = 'REALIZADO'
  UNION ALL
  SELECT yearmonth, dest_icao FROM flight_records WHERE status = 'REALIZADO'),
t AS (SELECT yearmonth, icao, icao IS NOT NULL AND icao NOT IN ('', 'NaN', 'None') AS counted,
             icao IN (SELECT icao FROM airport_directory) AS known FROM e)
SELECT yearmonth, count(*) FILTER (WHERE counted) AS movements,
       count(*) FILTER (WHERE counted AND known) AS known,
       count(DISTINCT icao) FILTER (WHERE counted AND NOT known) AS unknown_codes,
       CASE WHEN count(*) FILTER (WHERE counted) > 0
            THEN count(*) FILTER (WHERE counted AND known) * 1.0
                 / count(*) FILTER (WHERE counted) END AS coverage
FROM t GROUP BY yearmonth
"""
