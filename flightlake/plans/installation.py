"""A whole lake from its raw files, as a first installation or a full rebuild makes it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.plans import reports
from flightlake.plans.curation import CSV_OPTIONS, curate_registry_files, store_flights
from flightlake.plans.discovery import DIRECTORY_COLUMNS, directory_rows, enrich_new_airports
from flightlake.sources import catalog
from flightlake.sources.lake import EmptyPeriodError, write_partitions


def build_lake(flight_files: DataFrame, registry_files: DataFrame, directory: DataFrame, fetch, run_time: str,
               lake_dir: str, database: str, prepare=None) -> DataFrame:
    """Curate every period, look up the airports that are missing, and publish both reports.

    ``lake_dir`` is a new folder and ``database`` holds its tables and views. Invalid flight
    files and registry lines are listed in quarantine tables beside the curated ones. ``fetch``
    and ``prepare`` are as in ``enrich_new_airports``. Returns the top-route report.
    """
    spark = flight_files.sparkSession
    flights_dir, airlines_dir = f"{lake_dir}/{catalog.CURATED_FLIGHTS}", f"{lake_dir}/{catalog.CURATED_AIRLINES}"
    written, _ = store_flights(flight_files, run_time, flights_dir)
    if not written:
        raise EmptyPeriodError("no valid raw flight file")
    flights = spark.read.parquet(flights_dir)

    registry, bad_lines = curate_registry_files(registry_files)
    write_partitions(registry, airlines_dir, "yearmonthday", fmt="csv", **CSV_OPTIONS)
    try:
        write_partitions(bad_lines, f"{airlines_dir}_quarantine", "yearmonthday")
    except EmptyPeriodError:
        pass  # every line was good

    enrich_new_airports(flights, directory, fetch, run_time, lake_dir, newest_only=False, prepare=prepare)
    airports = directory.select(*DIRECTORY_COLUMNS).unionByName(directory_rows(spark, lake_dir).select(
        *[F.col(c) for c in DIRECTORY_COLUMNS]))
    write_partitions(airports, f"{lake_dir}/{catalog.CURATED_AIRPORTS}", "yearmonthday", fmt="csv", **CSV_OPTIONS)

    catalog.register_lake(spark, lake_dir, CSV_OPTIONS, database)
    return reports.top_route_per_airline(flights, registry, airports)
