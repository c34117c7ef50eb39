"""Airport-code discovery and enrichment.

* ``rebuild_airport_codes`` snapshots every code any flight uses, under the run day.
* ``lookup_unknown_codes`` looks up each code the directory lacks, once.
* ``enrich_new_airports`` does that for the newest month and merges good answers
  into the run day's directory partition, archiving the raw bodies.

Codes are made distinct and the known ones removed (an anti-join) before any
call, so the remote service sees each unknown code once per run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions import (
    airport_fields, day_key, event_date, local_day_key, present_code, response_ok,
)
from flightlake.operators.lookup import classify, lookup_codes
from flightlake.session import cut_lineage
from flightlake.sources.lake import EmptyPeriodError, existing_table, write_partitions

DIRECTORY_COLUMNS = ["icao", "iata", "name", "county", "state", "yearmonthday"]


def candidate_codes(flights: DataFrame) -> DataFrame:
    """Distinct present origin and destination codes of the given flights."""
    ends = flights.select(F.explode(F.array("origin_icao", "dest_icao")).alias("icao"))
    return ends.where(present_code("icao")).distinct()


def airport_code_snapshot(flights: DataFrame, run_time: str) -> DataFrame:
    """Every distinct present code of any flight, stamped with the run's own day."""
    run_day = day_key(event_date(F.lit(run_time)))
    return candidate_codes(flights).select("icao", run_day.alias("yearmonthday"))


def rebuild_airport_codes(flights: DataFrame, run_time: str, out_dir: str) -> DataFrame:
    """Write the snapshot as the run day's partition (replacing only it) and return it.

    The code count is reported by the returned frame's ``count()``; the
    written partition is read back so callers see what is stored.
    """
    snapshot = airport_code_snapshot(flights, run_time)
    try:
        write_partitions(snapshot, out_dir, "yearmonthday")
    except EmptyPeriodError:  # no flight has a code
        return snapshot.sparkSession.createDataFrame([], "icao string, yearmonthday int")
    run_day = snapshot.sparkSession.range(1).select(day_key(event_date(F.lit(run_time)))).first()[0]
    return (snapshot.sparkSession.read.parquet(out_dir)
            .where(F.col("yearmonthday") == run_day).select("icao", "yearmonthday"))


def unknown_codes(flights: DataFrame, directory: DataFrame) -> DataFrame:
    """Present codes of the flights that no directory row has."""
    known = directory.select("icao").distinct()
    return candidate_codes(flights).join(known, "icao", "left_anti")


def lookup_unknown_codes(codes: DataFrame, fetch, max_rate: float = 10.0,
                         tasks: int | None = None) -> DataFrame:
    """Look each code up once and classify the answers; materialised in the checkpoint folder."""
    answers = classify(lookup_codes(codes, fetch, max_rate, tasks))
    return cut_lineage(answers)


def good_airports(answers: DataFrame, run_day_col) -> DataFrame:
    """Directory rows from good answers: the code asked plus the body's fields."""
    fields = airport_fields("body")
    return (answers.where(F.col("ok"))
            .select("icao", fields["iata"].alias("iata"), fields["name"].alias("name"),
                    fields["county"].alias("county"), fields["state"].alias("state"),
                    run_day_col.alias("yearmonthday")))


def archive_rows(df: DataFrame, day_col) -> DataFrame:
    """Good answers to archive: request, code, body unchanged, and the archive day."""
    return (df.where(response_ok("body"))
            .select("request_id", "icao", "body", day_col.alias("yearmonthday")))


def archive_responses(df: DataFrame, out_dir: str, append: bool = False) -> None:
    """Write answers as JSON lines (one object per line) partitioned by day.

    ``append`` adds to the days already archived (each enrichment run adds
    its answers); otherwise the days present in ``df`` are replaced.
    """
    writer = df.write.partitionBy("yearmonthday")
    if append:
        writer.mode("append").json(out_dir)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").json(out_dir)


def archive_lookup_responses(responses: DataFrame, out_dir: str) -> DataFrame:
    """Archive every good archived answer under the local (UTC-3) day of its call."""
    rows = archive_rows(responses, local_day_key("requested_at"))
    archive_responses(rows, out_dir)
    schema = "request_id bigint, icao string, body string, yearmonthday int"
    return rows.sparkSession.read.schema(schema).json(out_dir)


@dataclass
class EnrichmentResult:
    """What an enrichment run produced: new directory rows and failed codes."""
    airports: DataFrame
    failures: DataFrame
    looked_up: int


def enrich_new_airports(flights: DataFrame, directory: DataFrame, fetch, run_time: str,
                        lake_dir: str, max_rate: float = 10.0, newest_only: bool = True,
                        prepare=None) -> EnrichmentResult:
    """Look up the newest month's unknown codes and merge good answers into the run day.

    With nothing new, nothing is looked up or written. Good bodies are archived as JSON lines
    under ``<lake>/raw_responses``, then the airports are merged into ``<lake>/airports`` for the
    run day, keeping rows already there. The archive is what a run after a stop between the two
    goes by: archived codes are merged from it, neither asked nor archived again. ``prepare``
    may add columns the fetcher reads (such as recorded answers) to the codes to look up.
    """
    spark = flights.sparkSession
    if newest_only:
        newest = flights.select(F.max("yearmonth")).first()[0]
        flights = flights.where(F.col("yearmonth") == F.lit(newest))
    airports_dir = f"{lake_dir}/airports"
    known = directory.select("icao")
    existing = existing_table(spark, airports_dir)
    if existing is not None:
        known = known.unionByName(existing.select("icao"))
    codes = cut_lineage(unknown_codes(flights, known))
    if codes.isEmpty():
        return EnrichmentResult(directory_rows(spark, lake_dir).limit(0), spark.createDataFrame([], "icao string, reason string"), 0)
    run_day = spark.range(1).select(day_key(event_date(F.lit(run_time)))).first()[0]
    archived = archived_answers(spark, lake_dir).join(codes, "icao", "left_semi")
    unasked = codes.join(archived, "icao", "left_anti")
    answers = lookup_unknown_codes(unasked if prepare is None else prepare(unasked), fetch, max_rate)
    good = answers.where(F.col("ok")).select("icao", "body", F.lit(run_day).alias("yearmonthday"))
    # Read before the archive grows.
    new_rows = cut_lineage(good_airports(archived.select("icao", "body", F.lit(True).alias("ok"))
                                         .unionByName(answers.select("icao", "body", "ok")), F.lit(run_day)))
    if not good.isEmpty():
        # One file, so a stop leaves all answers of a run in the archive or none.
        archive_responses(good.coalesce(1), f"{lake_dir}/raw_responses", append=True)
    if not new_rows.isEmpty():
        merged = new_rows
        if existing is not None:
            same_day = existing.where(F.col("yearmonthday") == run_day).select(*DIRECTORY_COLUMNS)
            merged = cut_lineage(same_day.unionByName(new_rows).distinct())
        write_partitions(merged, airports_dir, "yearmonthday")
    return EnrichmentResult(new_rows, answers.where(~F.col("ok")).select("icao", "reason"), answers.count())


def archived_answers(spark, lake_dir: str) -> DataFrame:
    """(icao, body) of the newest archived answer of each code; no rows before the first one."""
    schema = "icao string, body string, yearmonthday int"
    try:
        rows = spark.read.schema(schema).json(f"{lake_dir}/raw_responses")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], schema)
    return rows.groupBy("icao").agg(F.max(F.struct("yearmonthday", "body")).alias("_last")).select("icao", "_last.body")


def directory_rows(spark, lake_dir: str) -> DataFrame:
    """The airports that lookups have added to the lake; no rows before the first one."""
    rows = existing_table(spark, f"{lake_dir}/airports")
    return rows if rows is not None else spark.createDataFrame(
        [], ", ".join(f"{c} string" for c in DIRECTORY_COLUMNS[:-1]) + ", yearmonthday int")


# Reference statements for DuckDB over the raw tables.
_GOOD_BODY_SQL = """(CASE WHEN body IS NULL THEN false WHEN NOT json_valid(body) THEN false
  WHEN json_type(body) <> 'OBJECT' THEN false
  ELSE NOT list_contains(json_keys(body), 'error') END)"""

CLASSIFY_LOOKUP_RESPONSES_SQL = f"""
SELECT request_id, icao, coalesce({_GOOD_BODY_SQL}, false) AS ok,
       CASE WHEN body IS NULL THEN 'no_body'
            WHEN NOT json_valid(body) THEN 'not_json'
            WHEN json_type(body) <> 'OBJECT' THEN 'not_json'
            WHEN list_contains(json_keys(body), 'error') THEN 'error_key' END AS reason
FROM lookup_responses
"""

EXTRACT_AIRPORT_FIELDS_SQL = f"""
SELECT request_id, icao,
       CASE WHEN {_GOOD_BODY_SQL} THEN body->>'$.iata' END AS iata,
       CASE WHEN {_GOOD_BODY_SQL} THEN body->>'$.name' END AS name,
       CASE WHEN {_GOOD_BODY_SQL} THEN body->>'$.county' END AS county,
       CASE WHEN {_GOOD_BODY_SQL} THEN body->>'$.state' END AS state
FROM lookup_responses WHERE {_GOOD_BODY_SQL}
"""

ARCHIVE_LOOKUP_RESPONSES_SQL = f"""
SELECT request_id, icao, body,
       CAST(strftime(requested_at - INTERVAL 3 HOUR, '%Y%m%d') AS INTEGER) AS yearmonthday
FROM lookup_responses WHERE {_GOOD_BODY_SQL}
"""

_LATEST_ANSWER_SQL = """
SELECT icao, a.s AS http_status, a.b AS body FROM (
  SELECT icao, arg_max(struct_pack(s := http_status, b := body), (requested_at, request_id)) AS a
  FROM lookup_responses GROUP BY icao)
"""

LOOKUP_AIRPORT_CODES_SQL = f"""
WITH codes AS (
  SELECT DISTINCT icao FROM (
    SELECT origin_icao AS icao FROM flight_records UNION ALL SELECT dest_icao FROM flight_records)
  WHERE icao NOT IN ('', 'NaN', 'None') AND icao NOT IN (SELECT icao FROM airport_directory)),
a AS (SELECT *, {_GOOD_BODY_SQL} AS good FROM ({_LATEST_ANSWER_SQL}))
SELECT c.icao, a.http_status, a.body, coalesce(a.good, false) AS ok
FROM codes c LEFT JOIN a ON c.icao = a.icao
"""

_RUN_DAY_SQL = """(SELECT CAST(strftime(CAST(substr(max(event_time), 1, 10) AS DATE), '%Y%m%d')
                          AS INTEGER) FROM trigger_events WHERE kind = 'schedule-daily')"""

ENRICH_NEW_AIRPORTS_SQL = f"""
WITH newest AS (SELECT * FROM flight_records
                WHERE yearmonth = (SELECT max(yearmonth) FROM flight_records)),
codes AS (
  SELECT DISTINCT icao FROM (
    SELECT origin_icao AS icao FROM newest UNION ALL SELECT dest_icao FROM newest)
  WHERE icao NOT IN ('', 'NaN', 'None') AND icao NOT IN (SELECT icao FROM airport_directory)),
a AS (SELECT *, {_GOOD_BODY_SQL} AS good FROM ({_LATEST_ANSWER_SQL}))
SELECT c.icao, a.body->>'$.iata' AS iata, a.body->>'$.name' AS name,
       a.body->>'$.county' AS county, a.body->>'$.state' AS state,
       {_RUN_DAY_SQL} AS yearmonthday
FROM codes c JOIN a ON c.icao = a.icao AND a.good
"""

REBUILD_AIRPORT_CODES_SQL = f"""
SELECT DISTINCT icao, {_RUN_DAY_SQL} AS yearmonthday FROM (
  SELECT origin_icao AS icao FROM flight_records UNION ALL SELECT dest_icao FROM flight_records)
WHERE icao NOT IN ('', 'NaN', 'None')
"""
