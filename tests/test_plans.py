"""The physical plans keep the properties the jobs rely on at scale."""

import os
import re

from flightlake import jobs
from flightlake.sources import lake


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_scans_prune_partitions(spark, sf001, scratch):
    path = os.path.join(scratch, "flights")
    lake.write_partitions(jobs._flights(spark, sf001), path, "yearmonth")
    table = spark.read.parquet(path)
    one = lake.scan_partition(table, "yearmonth", 202201)
    assert "PartitionFilters: [isnotnull(yearmonth" in plan_of(one)
    assert "= 202201)" in plan_of(one)
    newest = lake.scan_latest_partition(table, "yearmonth")
    assert "= 202212)" in plan_of(newest)
    assert {r.yearmonth for r in newest.select("yearmonth").distinct().collect()} == {202212}


def test_reports_read_few_columns_push_the_status_filter_and_run_no_python(spark, sf001):
    for job in (jobs.top_route_per_airline, jobs.leading_airline_per_airport,
                jobs.rank_routes_per_airline, jobs.new_airport_codes):
        plan = plan_of(job(spark, sf001))
        assert "PythonUDF" not in plan and "EvalPython" not in plan
        schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
        assert schemas and not any("scheduled_departure" in s or "arrived_at" in s for s in schemas)
    top = plan_of(jobs.top_route_per_airline(spark, sf001))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,REALIZADO)]" in top


def test_top_route_reads_the_flights_once_and_limits_groups_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(jobs.top_route_per_airline(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("flight_records.parquet") == 1
    assert plan.count("WindowGroupLimit") >= 2


def test_the_leading_airline_view_reads_the_flights_once(spark, sf001):
    jobs.leading_airline_per_airport(spark, sf001)
    assert plan_of(spark.table("default.leading_airline_per_airport")).count("flight_records.parquet") == 1


def test_routes_by_count_is_ordered(spark, sf001):
    flights = [r.flights for r in jobs.routes_by_count(spark, sf001).collect()]
    assert flights == sorted(flights, reverse=True)


def test_deduplication_bounds_what_a_task_sorts_and_combines_copies_before_gathering_them(spark, sf001):
    plan = plan_of(jobs.dedupe_flight_records(spark, sf001))
    steps = re.findall(r"REBALANCE_PARTITIONS_BY_COL|ENSURE_REQUIREMENTS|(?:partial_)?min(?=\(struct)", plan)
    # From the result down to the scan.
    assert steps == ["min", "ENSURE_REQUIREMENTS", "partial_min", "REBALANCE_PARTITIONS_BY_COL"]
