"""The lake's catalog: external partitioned tables over curated folders, and report views.

Tables are declared over folders the jobs write (no data is copied); after
new periods land, ``recover_partitions`` registers them so queries see them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake.operators.dimensions import SPLIT_AIRLINE_CODES_SQL
from flightlake.plans import reports

CURATED_AIRLINES_DDL = ("legal_name string, tax_id string, activities string, address string, "
                        "phone string, email string, permit string, permit_date string, "
                        "permit_expiry string, icao string, iata string, yearmonthday int")
CURATED_AIRPORTS_DDL = ("icao string, iata string, name string, county string, state string, "
                        "yearmonthday int")


# Where a lake keeps its curated tables.
CURATED_FLIGHTS, CURATED_AIRLINES, CURATED_AIRPORTS = "CURATED/vra", "CURATED/air_cia", "CURATED/airports"


def register_external_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet",
                            ddl: str | None = None, key: str | None = None, options: dict | None = None) -> DataFrame:
    """Declare a partitioned table over ``location`` if absent, and add the partitions found there.

    An existing table of that name is never dropped or moved. Without ``ddl`` the files give
    the columns and the folders the partition key.
    """
    opts = "OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")" if options else ""
    columns, parts = (f"({ddl})", f"PARTITIONED BY ({key})") if ddl else ("", "")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {columns} USING {fmt} {opts} {parts} LOCATION '{location}'")
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def register_lake(spark: SparkSession, lake_dir: str, csv_options: dict, database: str = "default") -> DataFrame:
    """Declare the curated tables of a lake and publish both reports over them as views.

    Returns one row per table or view with its row count.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    flights, airlines, airports = (f"{database}.curated_{n}" for n in ("flights", "airlines", "airports"))
    # The table's own options have no say in the encoding, which is UTF-8 anyway.
    options = {k: v for k, v in csv_options.items() if k != "encoding"}
    register_external_table(spark, flights, f"{lake_dir}/{CURATED_FLIGHTS}")
    register_external_table(spark, airlines, f"{lake_dir}/{CURATED_AIRLINES}", "csv", CURATED_AIRLINES_DDL,
                            "yearmonthday", options)
    register_external_table(spark, airports, f"{lake_dir}/{CURATED_AIRPORTS}", "csv", CURATED_AIRPORTS_DDL,
                            "yearmonthday", options)
    names = f"(SELECT DISTINCT icao, legal_name FROM {airlines})"
    for report in reports.REPORT_SQL:
        reports.publish_report(spark, report, flights, names, airports, database)
    kinds = [(t.split(".")[1], "table") for t in (flights, airlines, airports)] + [(r, "view") for r in reports.REPORT_SQL]
    return spark.createDataFrame([(n, kind, spark.table(f"{database}.{n}").count()) for n, kind in kinds],
                                 "name string, kind string, row_count long")


def _count(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


def register_lake_tables_sql() -> str:
    """Reference statement for DuckDB: the registered tables and views with their row counts."""
    clean = SPLIT_AIRLINE_CODES_SQL + " WHERE legal_name IS DISTINCT FROM 'Razão Social'"
    return f"""
SELECT 'curated_flights' AS name, 'table' AS kind, (SELECT count(*) FROM flight_records) AS row_count
UNION ALL SELECT 'curated_airlines', 'table', {_count(clean)}
UNION ALL SELECT 'curated_airports', 'table', (SELECT count(*) FROM airport_directory)
UNION ALL SELECT 'top_route_per_airline', 'view', {_count(reports.TOP_ROUTE_PER_AIRLINE_SQL)}
UNION ALL SELECT 'leading_airline_per_airport', 'view',
                 {_count(reports.LEADING_AIRLINE_PER_AIRPORT_SQL)}
"""


REGISTER_LAKE_TABLES_SQL = register_lake_tables_sql()
