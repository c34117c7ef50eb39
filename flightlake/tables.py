"""Names and loaders of the lake's tables in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLIGHT_RECORDS = "flight_records"
FLIGHT_DOCUMENTS = "flight_documents"
AIRLINE_REGISTRY = "airline_registry"
REGISTRY_FILES = "registry_files"
AIRPORT_DIRECTORY = "airport_directory"
LOOKUP_RESPONSES = "lookup_responses"
TRIGGER_EVENTS = "trigger_events"
FLIGHT_DELIVERIES = "flight_deliveries"

# Column order of the curated flight table.
FLIGHT_COLUMNS = [
    "airline_icao", "flight_number", "authorization_code", "line_type",
    "origin_icao", "dest_icao", "scheduled_departure", "actual_departure",
    "scheduled_arrival", "actual_arrival", "status", "justification_code",
    "yearmonth", "source_file", "arrived_at",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the lake folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def flight_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated flight table, in the lake's column order."""
    return read_table(spark, tables_dir, FLIGHT_RECORDS).select(*FLIGHT_COLUMNS)


# Schema of flight record files landing in a stream folder (streams need it up front).
FLIGHT_SCHEMA = ("airline_icao string, flight_number string, authorization_code string, "
                 "line_type string, origin_icao string, dest_icao string, "
                 "scheduled_departure timestamp, actual_departure timestamp, "
                 "scheduled_arrival timestamp, actual_arrival timestamp, status string, "
                 "justification_code string, yearmonth int, source_file string, "
                 "arrived_at timestamp")

DELIVERY_SCHEMA = ("record_id bigint, yearmonth int, source_file string, arrived_at timestamp, "
                   "airline_icao string, flight_number string, origin_icao string, dest_icao string, "
                   "scheduled_departure timestamp, actual_departure timestamp, scheduled_arrival timestamp, "
                   "actual_arrival timestamp, status string, justification_code string")

TRIGGER_EVENT_SCHEMA = "event_id bigint, event_time string, kind string, object_key string"
