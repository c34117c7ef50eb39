"""The corrected flight history, the mart, and the catalog, on small tables made up for the tests."""

import datetime as dt
import json
import os

from flightlake import jobs
from flightlake.sources import catalog
from flightlake.tables import FLIGHT_SCHEMA

DELIVERY = "record_id long, " + FLIGHT_SCHEMA.replace("authorization_code string, line_type string, ", "")


def delivery(spark, *rows):
    """Rows of (record_id, yearmonth, source_file, arrival day, status)."""
    return spark.createDataFrame(
        [(i, "AAA", "1", "SBGR", "SBRJ", None, None, None, None, status, None, month, file,
          day and dt.datetime(2022, 1, day)) for i, month, file, day, status in rows], DELIVERY)


def test_reports_are_views_that_later_sessions_read(spark, sf001):
    for name in ("top_route_per_airline", "leading_airline_per_airport"):
        report = getattr(jobs, name)(spark, sf001)
        view = spark.newSession().table(name)
        assert sorted(map(str, view.collect())) == sorted(map(str, report.collect()))


def test_registering_again_leaves_tables_alone(spark, scratch):
    rows = spark.createDataFrame([(1, 202201)], "x int, yearmonth int")
    rows.write.partitionBy("yearmonth").parquet(f"{scratch}/one")
    rows.write.partitionBy("yearmonth").parquet(f"{scratch}/two")
    name = "registered_twice"
    assert catalog.register_external_table(spark, name, f"{scratch}/one").count() == 1
    rows.withColumn("yearmonth", rows.yearmonth + 1).write.partitionBy("yearmonth").mode("append").parquet(f"{scratch}/one")
    assert catalog.register_external_table(spark, name, f"{scratch}/two").count() == 2
    assert "one" in spark.table(name).inputFiles()[0]


def test_newest_month_comes_from_folder_names(spark, scratch):
    from flightlake.sources import lake
    for month in (202112, 202201):
        os.makedirs(f"{scratch}/t/yearmonth={month}")
        with open(f"{scratch}/t/yearmonth={month}/part.parquet", "w") as file:
            file.write("not Parquet, so opening it would fail")
    assert lake.newest_period(spark, f"{scratch}/t", "yearmonth") == 202201
