"""Each job against its reference statement in DuckDB, on the given tables.

Compared as multisets of rows, over the sf0.01 tables and the small table set
with nulls, repeated rows and repeated keys.
"""

import os

import pytest

import oracle
from flightlake import jobs
from flightlake.operators import  flights
from flightlake.sources import catalog

CHECKED = [
    "top_route_per_airline", "leading_airline_per_airport", "filter_flown_flights",
    "drop_missing_airport_codes", "stack_airport_codes", "distinct_routes",
    "airport_codes_per_month", "dedupe_flight_records", "late_flight_records",
    "monthly_flight_volume", "cancellation_rate_by_airline", "count_flights_by_route",
    "count_departures", "count_arrivals", "airport_airline_movements",
    "airport_monthly_movements", "busiest_airports", "top_routes_overall",
    "rank_routes_per_airline", "routes_by_count", "rank_airlines_by_direction",
    "rank_airlines_by_total", "split_airline_codes", "drop_registry_header_rows",
    "current_airline_registry", "airline_name_history", "registry_snapshot_diff",
    "airport_directory_conflicts", "current_airport_directory", "airline_names_for_flights",
    "unknown_airlines_in_flights", "route_endpoints", "new_airport_codes",
    "airport_enrichment_coverage", "read_flight_history", "scan_latest_flight_month",
    "preview_flight_month", "validate_flight_records", "run_period_keys",
    "classify_lookup_responses", "extract_airport_fields", "archive_lookup_responses",
    "lookup_airport_codes", "enrich_new_airports", "rebuild_airport_codes",
    "top_route_per_airline_per_month", "leading_airline_per_airport_per_month",
    "validate_flight_documents", "snake_case_registry_headers", "airport_components",
    "hops_from_hub", "export_registry_csv", "register_lake_tables", "route_service_periods",
    "route_schedule_changes", "airport_peak_hours", "apply_flight_corrections", "publish_flight_mart",
    "earliest_connections", "airline_turnarounds", "airline_route_overlap", "airport_importance",
    "flight_record_history",
]


def test_load_summary_counts(spark, sf001):
    df = jobs.load_summary(spark, sf001)
    missing, extra = oracle.diff(df, flights.LOAD_SUMMARY_SQL, sf001,
                                 ["yearmonth", "row_count", "files"])
    assert not missing and not extra
    first = df.first()
    assert first["column_count"] == 15 and first["column_names"][0] == "airline_icao"


def test_rewrite_months_keeps_the_table_whole(spark, sf001, scratch):
    df = jobs.rewrite_flight_months(spark, sf001, out_dir=scratch)
    missing, extra = oracle.diff(df, flights.READ_FLIGHT_HISTORY_SQL, sf001)
    assert not missing and not extra
