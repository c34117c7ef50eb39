"""Entry points: one function per job, taking a session and the lake's table folder.

Each reads the Parquet tables it needs from ``tables_dir`` and returns the
job's result as a DataFrame (lazy unless the job must write). Jobs that write
take an output folder and default to a fresh folder under the session's
shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake import tables as T
from flightlake.functions import airport_fields, response_ok, response_reason
from flightlake.operators import (connections, counts, delays, dimensions, flights as fl, graph, model,
                                  rivals, sketches, traffic, trends)
from flightlake.operators.lookup import RecordedFetcher, latest_answers
from flightlake.plans import curation, discovery, events, flight_tables, reports
from flightlake.session import scratch_dir
from flightlake.sources import catalog, lake
from flightlake.sources.flight_json import validate_documents
from flightlake.sources.registry_text import header_names
from flightlake.streaming import flights as streams

# At most this many lookup calls per second across the whole job.
LOOKUP_MAX_RATE = 10.0


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.flight_records(spark, tables_dir)


def _registry(spark, tables_dir):
    return T.read_table(spark, tables_dir, T.AIRLINE_REGISTRY)


def _directory(spark, tables_dir):
    return T.read_table(spark, tables_dir, T.AIRPORT_DIRECTORY)


# Reports ---------------------------------------------------------------------------------

def _publish(spark, tables_dir, name: str) -> None:
    files = [f"parquet.`{T.table_path(tables_dir, t)}`" for t in (T.FLIGHT_RECORDS, T.AIRLINE_REGISTRY, T.AIRPORT_DIRECTORY)]
    reports.publish_report(spark, name, files[0], reports.raw_airline_names(files[1]), files[2])


def top_route_per_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airline's most-flown flight-number route, with names; published as a catalog view."""
    _publish(spark, tables_dir, "top_route_per_airline")
    return reports.top_route_per_airline(_flights(spark, tables_dir), _registry(spark, tables_dir),
                                         _directory(spark, tables_dir))


def leading_airline_per_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airport's leading airline by movements, with names; published as a catalog view."""
    _publish(spark, tables_dir, "leading_airline_per_airport")
    return reports.leading_airline_per_airport(_flights(spark, tables_dir), _registry(spark, tables_dir),
                                               _directory(spark, tables_dir))


# Flight table ----------------------------------------------------------------------------

def filter_flown_flights(spark, tables_dir):
    """Flights marked exactly as flown."""
    return fl.filter_flown(_flights(spark, tables_dir))


def drop_missing_airport_codes(spark, tables_dir):
    """Flights with both airport codes present."""
    return fl.drop_missing_codes(_flights(spark, tables_dir))


def stack_airport_codes(spark, tables_dir):
    """Origin and destination codes of every flight in one column."""
    return fl.stack_codes(_flights(spark, tables_dir))


def distinct_routes(spark, tables_dir):
    """Every directed origin-destination pair of any flight."""
    return fl.distinct_routes(_flights(spark, tables_dir))


def airport_codes_per_month(spark, tables_dir):
    """Distinct present codes per month with their roles."""
    return fl.airport_codes_per_month(_flights(spark, tables_dir))


def dedupe_flight_records(spark, tables_dir):
    """One row per flight record, earliest delivery kept."""
    return fl.dedupe_records(_flights(spark, tables_dir))


def late_flight_records(spark, tables_dir):
    """Per month, rows and files that landed after the curation window."""
    return fl.late_records(_flights(spark, tables_dir))


def monthly_flight_volume(spark, tables_dir):
    """Rows and airlines per month and status text."""
    return fl.monthly_volume(_flights(spark, tables_dir))


def airline_punctuality(spark, tables_dir):
    """Median and 90th-percentile departure and arrival delays per airline and month."""
    return fl.punctuality(fl.filter_flown(_flights(spark, tables_dir)))


def cancellation_rate_by_airline(spark, tables_dir):
    """Cancelled share of decided flights per airline and month."""
    return fl.cancellation_rate(_flights(spark, tables_dir))


# Counts and ranks ------------------------------------------------------------------------

def _flown(spark, tables_dir):
    return fl.filter_flown(_flights(spark, tables_dir))


def count_flights_by_route(spark, tables_dir):
    """Flown flights per airline flight-number route."""
    return counts.count_flights_by_route(_flown(spark, tables_dir))


def count_departures(spark, tables_dir):
    """Flown departures per airport and airline."""
    return counts.count_departures(_flown(spark, tables_dir))


def count_arrivals(spark, tables_dir):
    """Flown arrivals per airport and airline."""
    return counts.count_arrivals(_flown(spark, tables_dir))


def airport_airline_movements(spark, tables_dir):
    """Departures paired with arrivals per airport and airline."""
    return counts.airport_airline_movements(_flown(spark, tables_dir))


def airport_monthly_movements(spark, tables_dir):
    """Flown departures, arrivals and airlines per airport and month."""
    return counts.airport_monthly_movements(_flown(spark, tables_dir))


def busiest_airports(spark, tables_dir):
    """The twenty airports with most flown movements, ties included."""
    return counts.busiest_airports(_flown(spark, tables_dir), 20)


def top_routes_overall(spark, tables_dir):
    """The ten busiest directed airport pairs, ties included."""
    return counts.top_routes_overall(_flown(spark, tables_dir), 10)


def rank_routes_per_airline(spark, tables_dir):
    """Every airline's flight-number routes ranked by flown count."""
    return counts.rank_routes(counts.count_flights_by_route(_flown(spark, tables_dir)))


def routes_by_count(spark, tables_dir):
    """All airline flight-number routes, busiest first.

    The route columns break ties, so the range partitioning behind the sort
    spreads the many routes sharing a small count over tasks.
    """
    return (counts.count_flights_by_route(_flown(spark, tables_dir))
            .orderBy(F.desc("flights"), *[F.asc_nulls_first(c) for c in counts.ROUTE_KEY]))


def rank_airlines_by_direction(spark, tables_dir):
    """Airlines ranked per airport by departures and by arrivals."""
    return counts.rank_airlines_by_direction(_flown(spark, tables_dir))


def rank_airlines_by_total(spark, tables_dir):
    """Airlines ranked per airport by departures plus arrivals."""
    return counts.rank_airlines_by_total(_flown(spark, tables_dir))


# Dimensions ------------------------------------------------------------------------------

def split_airline_codes(spark, tables_dir):
    """Registry rows with the combined code split into ICAO and IATA."""
    return dimensions.split_airline_codes(_registry(spark, tables_dir))


def drop_registry_header_rows(spark, tables_dir):
    """Registry rows without stray header lines."""
    return dimensions.drop_header_rows(_registry(spark, tables_dir))


def current_airline_registry(spark, tables_dir):
    """Each airline's entry from the latest snapshot listing it."""
    return dimensions.current_registry(_registry(spark, tables_dir))


def airline_name_history(spark, tables_dir):
    """Each airline's legal names with first and last listing day."""
    return dimensions.airline_name_history(_registry(spark, tables_dir))


def registry_snapshot_diff(spark, tables_dir):
    """Airlines added, removed or renamed between consecutive snapshots."""
    return dimensions.snapshot_diff(_registry(spark, tables_dir))


def airport_directory_conflicts(spark, tables_dir):
    """Airports whose fetches disagree on name, state or IATA code."""
    return dimensions.directory_conflicts(_directory(spark, tables_dir))


def current_airport_directory(spark, tables_dir):
    """One current set of rows per airport, the latest fetch winning."""
    return dimensions.current_directory(_directory(spark, tables_dir))


def airline_names_for_flights(spark, tables_dir):
    """Every flying airline code with each registered legal name."""
    return dimensions.airline_names_for_flights(_flights(spark, tables_dir),
                                                _registry(spark, tables_dir))


def unknown_airlines_in_flights(spark, tables_dir):
    """Flying airline codes missing from every registry snapshot."""
    return dimensions.unknown_airlines(_flights(spark, tables_dir), _registry(spark, tables_dir))


def route_endpoints(spark, tables_dir):
    """Names and states of both ends of every flown route."""
    return dimensions.route_endpoints(_flown(spark, tables_dir), _directory(spark, tables_dir))


def new_airport_codes(spark, tables_dir):
    """Codes used by flights that the directory does not know yet."""
    return dimensions.new_airport_codes(_flights(spark, tables_dir), _directory(spark, tables_dir))


def airport_enrichment_coverage(spark, tables_dir):
    """Per month, the share of flown movements the directory can name."""
    return dimensions.enrichment_coverage(_flown(spark, tables_dir), _directory(spark, tables_dir))


# Scans and partitions -----------------------------------------------------------------------

def read_flight_history(spark, tables_dir):
    """Every flight row of every monthly partition."""
    return _flights(spark, tables_dir)


def _newest_month(spark, tables_dir) -> int:
    return lake.newest_period(spark, T.table_path(tables_dir, T.FLIGHT_RECORDS), "yearmonth")


def scan_flight_month(spark, tables_dir, yearmonth: int | None = None):
    """Rows filed under one month (the newest when not given); fails when it has none."""
    month = yearmonth if yearmonth is not None else _newest_month(spark, tables_dir)
    return lake.scan_partition(_flights(spark, tables_dir), "yearmonth", month)


def scan_latest_flight_month(spark, tables_dir):
    """All rows of the newest month by month key; only that month's files are read."""
    return _flights(spark, tables_dir).where(F.col("yearmonth") == F.lit(_newest_month(spark, tables_dir)))


def preview_flight_month(spark, tables_dir, yearmonth: int | None = None):
    """First five rows of a month (the newest when not given) under an explicit order."""
    month = yearmonth if yearmonth is not None else _newest_month(spark, tables_dir)
    rows = _flights(spark, tables_dir).where(F.col("yearmonth") == month)
    return fl.preview(rows, 5).select("position", "airline_icao", "flight_number", "origin_icao",
                                      "dest_icao", "scheduled_departure", "status",
                                      "source_file", "arrived_at")


def load_summary(spark, tables_dir):
    """Rows, files and column layout of each monthly partition."""
    return fl.load_summary(_flights(spark, tables_dir))


def validate_flight_records(spark, tables_dir, out_dir: str | None = None):
    """Quarantine rule-breaking flights to their own table, pass the rest onward.

    Two writes: the quarantine (one row per broken rule) reads only the
    identifying columns, and the passing rows are written by month. Returns
    the quarantine table as written.
    """
    out = out_dir or scratch_dir(spark, "validated-flights")
    flights = _flights(spark, tables_dir)
    # Both outputs are new folders: an existing one is an error, never replaced.
    fl.broken_rules(flights).write.parquet(f"{out}/quarantine")
    # Each task sorts its rows by month to write them; the rebalance bounds how many those are.
    fl.passing_records(flights).hint("rebalance", "yearmonth").write.partitionBy("yearmonth").parquet(f"{out}/passing")
    return spark.read.parquet(f"{out}/quarantine")


def rewrite_flight_months(spark, tables_dir, months: list[int] | None = None,
                          out_dir: str | None = None):
    """Write the flights by month, then rewrite chosen months (first and newest by default)."""
    flights = _flights(spark, tables_dir)
    if months is None:
        bounds = flights.agg(F.min("yearmonth"), F.max("yearmonth")).first()
        months = sorted({bounds[0], bounds[1]})
    return curation.rewrite_months(flights, out_dir or scratch_dir(spark, "flights"), months)


def flight_record_history(spark, tables_dir, history_dir: str | None = None):
    """Every version of each flight record with the time it was valid, written as a table."""
    return flight_tables.write_record_history(T.read_table(spark, tables_dir, T.FLIGHT_DELIVERIES),
                                              history_dir or scratch_dir(spark, "record-history"))


def apply_flight_corrections(spark, tables_dir, history_dir: str | None = None):
    """Merge delivered and corrected records into the flight history, one row per record."""
    return flight_tables.apply_corrections(T.read_table(spark, tables_dir, T.FLIGHT_DELIVERIES),
                                           history_dir or scratch_dir(spark, "flight-history"))


def publish_flight_mart(spark, tables_dir, out_dir: str | None = None):
    """One wide row per flight with airline and airport names, written by month."""
    mart = flight_tables.flight_mart(_flights(spark, tables_dir), _registry(spark, tables_dir),
                                     _directory(spark, tables_dir))
    return _write_by_month(mart, out_dir or scratch_dir(spark, "flight-mart"))


# Registry files, exports and events --------------------------------------------------------

def snake_case_registry_headers(spark, tables_dir):
    """Each raw registry file's header names, snake-cased."""
    return header_names(T.read_table(spark, tables_dir, T.REGISTRY_FILES))


def export_registry_csv(spark, tables_dir, out_dir: str | None = None):
    """The cleaned registry written as ';' text per day (newest day written twice), read back."""
    clean = dimensions.clean_registry(_registry(spark, tables_dir))
    newest = lake.latest_period(clean, "yearmonthday")
    return curation.export_registry_csv(clean, out_dir or scratch_dir(spark, "registry-csv"),
                                        rewrite_day=newest)


def validate_flight_documents(spark, tables_dir):
    """Validity, orientation and record count of every raw flight file."""
    return validate_documents(T.read_table(spark, tables_dir, T.FLIGHT_DOCUMENTS))


def run_period_keys(spark, tables_dir):
    """Run date and period keys of every distinct job event."""
    return events.run_period_keys(T.read_table(spark, tables_dir, T.TRIGGER_EVENTS))


# Lookups ------------------------------------------------------------------------------------

def _responses(spark, tables_dir):
    return T.read_table(spark, tables_dir, T.LOOKUP_RESPONSES)


def classify_lookup_responses(spark, tables_dir):
    """Good and failed archived answers, with the reason of each failure."""
    return _responses(spark, tables_dir).select(
        "request_id", "icao", response_ok("body").alias("ok"), response_reason("body").alias("reason"))


def extract_airport_fields(spark, tables_dir):
    """Airport attributes of every good archived answer, code from the request."""
    good = _responses(spark, tables_dir).where(response_ok("body"))
    fields = airport_fields("body")
    return good.select("request_id", "icao",
                       *[fields[c].alias(c) for c in ("iata", "name", "county", "state")])


def archive_lookup_responses(spark, tables_dir, out_dir: str | None = None):
    """Good archived answers kept as JSON lines by local day of the call."""
    return discovery.archive_lookup_responses(_responses(spark, tables_dir),
                                              out_dir or scratch_dir(spark, "raw-responses"))


def lookup_airport_codes(spark, tables_dir, fetch=None, max_rate: float = LOOKUP_MAX_RATE):
    """Look up every unknown code of all flights once; returns every answer.

    Without ``fetch`` the service is replayed from the archived answers (the
    latest answer per code).
    """
    codes = discovery.unknown_codes(_flights(spark, tables_dir), _directory(spark, tables_dir))
    if fetch is None:
        fetch = RecordedFetcher()
        codes = codes.join(latest_answers(_responses(spark, tables_dir)), "icao", "left")
    answers = discovery.lookup_unknown_codes(codes, fetch, max_rate)
    return answers.select("icao", "http_status", "body", "ok")


def _latest_event_time(spark, tables_dir, kind: str) -> str:
    ev = T.read_table(spark, tables_dir, T.TRIGGER_EVENTS).where(F.col("kind") == kind)
    return ev.orderBy(F.col("event_time").desc()).select("event_time").first()[0]


def enrich_new_airports(spark, tables_dir, run_time: str | None = None, fetch=None,
                        lake_dir: str | None = None, max_rate: float = LOOKUP_MAX_RATE):
    """Look up the newest month's unknown codes and merge good answers into the run day.

    The run time defaults to the latest daily job event; without ``fetch`` the
    service is replayed from the archived answers.
    """
    run_time = run_time or _latest_event_time(spark, tables_dir, "schedule-daily")
    prepare = None
    if fetch is None:
        fetch = RecordedFetcher()
        answers = latest_answers(_responses(spark, tables_dir))

        def prepare(codes):
            return codes.join(answers, "icao", "left")
    result = discovery.enrich_new_airports(
        _flights(spark, tables_dir), _directory(spark, tables_dir), fetch, run_time,
        lake_dir or scratch_dir(spark, "lake"), max_rate, prepare=prepare)
    return result.airports


def rebuild_airport_codes(spark, tables_dir, run_time: str | None = None,
                          out_dir: str | None = None):
    """Snapshot every code of every flight under the run day (latest daily event by default)."""
    run_time = run_time or _latest_event_time(spark, tables_dir, "schedule-daily")
    return discovery.rebuild_airport_codes(_flights(spark, tables_dir), run_time,
                                           out_dir or scratch_dir(spark, "airport-codes"))


# Networks, estimates and risk ----------------------------------------------------------------

def airport_components(spark, tables_dir):
    """Connected networks of flown routes, direction ignored."""
    return graph.connected_components(graph.flown_edges(_flown(spark, tables_dir)))


def hops_from_hub(spark, tables_dir, hub: str | None = None):
    """Fewest flown legs from a hub (the airport with most flown departures by default)."""
    edges_src = _flown(spark, tables_dir)
    if hub is None:
        hub = (counts.airport_movements(edges_src).orderBy(F.desc("departures"), "icao")
               .select("icao").first()[0])
    return graph.hops_from(graph.flown_edges(edges_src), hub)


def approx_distinct_routes_per_airline(spark, tables_dir):
    """Estimated distinct directed routes flown per airline."""
    return sketches.approx_routes_per_airline(_flights(spark, tables_dir))


def approx_distinct_airport_codes_per_month(spark, tables_dir):
    """Estimated distinct airport codes per month."""
    return sketches.approx_codes_per_month(_flights(spark, tables_dir))


def approx_top_routes(spark, tables_dir):
    """Directed pairs with at least 1% of flown flights, found in bounded memory."""
    return sketches.heavy_routes(_flights(spark, tables_dir), support=0.01)


def cancellation_risk_model(spark, tables_dir):
    """Risk scores of the last three months' flights, as last reported, from a model of the earlier ones."""
    reports = flight_tables.latest_reports(T.read_table(spark, tables_dir, T.FLIGHT_DELIVERIES))
    return model.cancellation_risk(reports.withColumn("line_type", F.lit(None).cast("string")))


def route_service_periods(spark, tables_dir):
    """When each airline started, paused, resumed and stopped flying each route."""
    return trends.route_service_periods(_flights(spark, tables_dir))


def route_schedule_changes(spark, tables_dir):
    """Per route and month, how many flights were corrected in times or status."""
    return trends.route_schedule_changes(T.read_table(spark, tables_dir, T.FLIGHT_DELIVERIES))


def airport_peak_hours(spark, tables_dir):
    """Each airport's busiest 60 minutes ever flown."""
    return trends.airport_peak_hours(_flights(spark, tables_dir))


def airport_importance(spark, tables_dir):
    """Each airport's weight in the network: how often a random traveller is there."""
    return graph.airport_importance(_flown(spark, tables_dir))


def earliest_connections(spark, tables_dir, hub: str | None = None):
    """How early each airport could be reached on each day from a hub, changing flights where needed."""
    return connections.earliest_connections(_flights(spark, tables_dir), hub)


def airline_turnarounds(spark, tables_dir):
    """Ground time between arrival and next departure, and late departures that waited for an arrival."""
    return connections.airline_turnarounds(_flights(spark, tables_dir))


def airline_route_overlap(spark, tables_dir):
    """How much of their networks each pair of airlines shares."""
    return rivals.airline_route_overlap(_flights(spark, tables_dir))


def route_traffic_levels(spark, tables_dir):
    """The months in which each route's traffic moved to a lastingly different level."""
    return traffic.route_traffic_levels(_flights(spark, tables_dir))


def forecast_airport_traffic(spark, tables_dir):
    """Each airport's expected movements in the three months after the newest one."""
    return traffic.forecast_airport_traffic(_flights(spark, tables_dir))


def airport_delay_ranges(spark, tables_dir, summary_dir: str | None = None):
    """Typical and worst departure delays per airport for every range of months, from monthly summaries."""
    summary_dir = summary_dir or scratch_dir(spark, "delay-summaries")
    delays.write_delay_summaries(_flights(spark, tables_dir), summary_dir)
    return delays.airport_delay_ranges(spark, summary_dir)


# Per-month reports and the catalog -----------------------------------------------------------

def _write_by_month(df, out_dir):
    """Write the report by month and read it back; no rows give an empty report."""
    try:
        lake.write_partitions(df, out_dir, "yearmonth")
    except lake.EmptyPeriodError:
        return df.sparkSession.createDataFrame([], df.schema)
    return df.sparkSession.read.parquet(out_dir).select(*df.columns)


def top_route_per_airline_per_month(spark, tables_dir, out_dir: str | None = None):
    """The top-route report per month, written one partition per month."""
    df = reports.top_route_per_airline(_flights(spark, tables_dir), _registry(spark, tables_dir),
                                       _directory(spark, tables_dir), keys=["yearmonth"])
    return _write_by_month(df, out_dir or scratch_dir(spark, "top-route-by-month"))


def leading_airline_per_airport_per_month(spark, tables_dir, out_dir: str | None = None):
    """The leading-airline report per month, written one partition per month."""
    df = reports.leading_airline_per_airport(_flights(spark, tables_dir),
                                             _registry(spark, tables_dir),
                                             _directory(spark, tables_dir), keys=["yearmonth"])
    return _write_by_month(df, out_dir or scratch_dir(spark, "leading-airline-by-month"))


def register_lake_tables(spark, tables_dir, lake_dir: str | None = None, database: str = "default"):
    """Declare a lake's curated tables, add their partitions and publish the report views.

    Without ``lake_dir`` the tables are first written to a new lake, which gets a database of
    its own, so tables declared before stay as they are. Returns one row per table or view.
    """
    if lake_dir is None:
        lake_dir = scratch_dir(spark, "catalog")
        database = lake_dir.rsplit("/", 1)[1].replace("-", "_")
        for rows, folder, key, fmt, options in (
                (_flights(spark, tables_dir), catalog.CURATED_FLIGHTS, "yearmonth", "parquet", {}),
                (dimensions.clean_registry(_registry(spark, tables_dir)), catalog.CURATED_AIRLINES,
                 "yearmonthday", "csv", curation.CSV_OPTIONS),
                (_directory(spark, tables_dir).select(*discovery.DIRECTORY_COLUMNS), catalog.CURATED_AIRPORTS,
                 "yearmonthday", "csv", curation.CSV_OPTIONS)):
            lake.write_partitions(rows, f"{lake_dir}/{folder}", key, fmt=fmt, **options)
    return catalog.register_lake(spark, lake_dir, curation.CSV_OPTIONS, database)


# Raw files of a lake, in RAW/vra and RAW/air_cia, to its curated tables ---------------------------

def _run_time(run_time: str | None) -> str:
    return run_time or dt.datetime.now(dt.timezone.utc).isoformat(timespec="seconds")


def curate_flights(spark, lake_dir, run_time: str | None = None):
    """Curate the raw flight files of the month before ``run_time`` (now by default)."""
    files = lake.read_whole_files(spark, f"{lake_dir}/RAW/vra", "yearmonth")
    return curation.curate_flights(files, _run_time(run_time), f"{lake_dir}/{catalog.CURATED_FLIGHTS}")[0]


def curate_airlines(spark, lake_dir, run_time: str | None = None):
    """Curate the raw registry file of the day before ``run_time`` (now by default)."""
    files = lake.read_whole_files(spark, f"{lake_dir}/RAW/air_cia", "yearmonthday")
    return curation.curate_airlines(files, _run_time(run_time), f"{lake_dir}/{catalog.CURATED_AIRLINES}")[0]


def stream_curate_flights(spark, lake_dir):
    """Curate the raw flight files that landed since the last run, once each."""
    return streams.stream_curate_flights(spark, f"{lake_dir}/RAW/vra", f"{lake_dir}/STREAMED/vra",
                                         f"{lake_dir}/STREAMED/vra_quarantine", f"{lake_dir}/checkpoints/vra")
