"""Connections, turnarounds, levels, forecasts, delay summaries and record versions on worked examples."""

import datetime as dt
import itertools
import math
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlake import jobs
from flightlake.operators import connections, counts, delays, flights as fl, graph, traffic
from flightlake.streaming import performance
from flightlake.tables import DELIVERY_SCHEMA, FLIGHT_COLUMNS, FLIGHT_SCHEMA


def at(day, hour, minute=0):
    return dt.datetime(2022, 1, day, hour, minute)


@pytest.fixture
def flights(spark):
    """Made-up flown flights from dicts of the columns that matter."""
    def make(rows):
        defaults = dict.fromkeys(FLIGHT_COLUMNS) | {"status": "REALIZADO", "yearmonth": 202201, "airline_icao": "AAA"}
        return spark.createDataFrame([tuple((defaults | row)[c] for c in FLIGHT_COLUMNS) for row in rows], FLIGHT_SCHEMA)
    return make


def planned(origin, dest, leaves, lands, **more):
    return {"origin_icao": origin, "dest_icao": dest, "scheduled_departure": leaves, "scheduled_arrival": lands, **more}


def test_fewest_flights_count_even_if_a_stop_is_reached_later(flights):
    rows = [planned("HUB", "P", at(3, 10), at(3, 11)), planned("HUB", "P", at(3, 10), at(3, 11)),
            planned("P", "Q", at(3, 11, 45), at(3, 12)), planned("HUB", "Q", at(3, 10), at(3, 14)),
            # Both ways to Q are in time for the flight to R; the direct one is a flight shorter.
            planned("Q", "R", at(3, 15), at(3, 16)),
            planned("P", "S", at(3, 11, 44), at(3, 12)),  # a minute too early to change
            planned("R", "T", at(4, 2, 59), at(4, 5)), planned("R", "U", at(4, 3), at(4, 5)),  # before and after local midnight
            planned("R", "HUB", at(3, 18), at(3, 19)), planned("HUB", "V", at(3, 20), at(3, 20))]
    got = connections.earliest_connections(flights(rows)).collect()
    assert {(r.icao, r.arrival, r.legs) for r in got} == {
        ("P", at(3, 11), 1), ("Q", at(3, 12), 2), ("R", at(3, 16), 2), ("T", at(4, 5), 3)}
    assert {r.day for r in got} == {dt.date(2022, 1, 3)}
    assert connections.earliest_connections(flights([])).count() == 0


def test_turnarounds_carry_the_last_arrival_over_weeks(flights):
    def flew(origin, dest, leaves=None, lands=None, due=None):
        return {"origin_icao": origin, "dest_icao": dest, "actual_departure": leaves, "actual_arrival": lands,
                "scheduled_departure": due}
    rows = [flew("X", "Y", at(1, 8), at(1, 9)), flew("Y", "Z", at(29, 9), None, at(29, 8)),
            flew("X", "Y", at(30, 6), at(30, 7)), flew("Y", "Z", at(30, 7), None, at(30, 6, 50)),
            flew("Y", "Z", at(30, 8), None, at(30, 6, 50)), flew("Y", None, None, None), flew("", "Y", at(30, 7))]
    got = {r.icao: tuple(r)[2:] for r in connections.airline_turnarounds(flights(rows * 2)).collect()}
    # From Y: 28 days, no time at all and one hour after landing; two were late, one for the flight that came in.
    assert got == {"X": (2, 0, None, 0, 0), "Y": (3, 3, 60.0, 2, 1)}


def test_importance_of_a_small_network(flights):
    rows = [{"origin_icao": a, "dest_icao": b} for a, b in ["AB", "AB", "AC", "BA", "CC"]] + [
        {"origin_icao": "A", "dest_icao": "D"}]
    got = {r.icao: r.importance for r in graph.airport_importance(flights(rows)).collect()}
    move = np.array([[0, 0.5, 0.25, 0.25], [1, 0, 0, 0], [0, 0, 1, 0], [0.25] * 4])
    share = np.full(4, 0.25)
    for _ in range(400):
        share = 0.85 * share @ move + 0.15 / 4
    assert [got[c] for c in "ABCD"] == pytest.approx(share, abs=1e-8)
    assert graph.airport_importance(flights([])).count() == 0


def _every_split(counts):
    months = len(counts)
    for cuts in range(months):
        for inner in itertools.combinations(range(1, months), cuts):
            edges = [0, *inner, months]
            spans = list(zip(edges, edges[1:]))
            cost = 15 * cuts
            for a, b in spans:
                s = sum(counts[a:b])
                cost -= 2 * s * math.log(s / (b - a)) if s else 0
            yield cost, spans


def test_levels_are_the_cheapest_of_all_splits():
    rng = random.Random(4)
    rows = [[rng.choice([0, 3, 20, 21, 60]) for _ in range(8)] for _ in range(60)] + [[0] * 8, [5] * 8, [0, 0, 0, 0, 30, 30, 30, 30]]
    found = traffic.split_levels(np.array(rows))
    for counts_, last in zip(rows, found):
        every = list(_every_split(counts_))
        least = min(cost for cost, _ in every)
        best = min((len(s), [a - b for a, b in s]) for c, s in every if c <= least + 1e-6)
        at_month, got = 0, []
        while at_month < 8:
            got.append(at_month - (int(last[at_month]) + 1))
            at_month = int(last[at_month]) + 1
        assert (len(got), got) == best


def test_levels_fill_months_without_flights(flights):
    def month(key, n, dest="B"):
        return [{"origin_icao": "A", "dest_icao": dest, "yearmonth": key, "flight_number": f"{key}-{i}"} for i in range(n)]
    rows = [r for key in (202111, 202112, 202201) for r in month(key, 40)] + month(202204, 1, "C") + [
        {"yearmonth": 202205, "status": "CANCELADO"}]
    got = {tuple(r)[1:] for r in traffic.route_traffic_levels(flights(rows)).collect()}
    assert got == {("B", 202111, 202201, 3, 120, 40.0), ("B", 202202, 202205, 4, 0, 0.0), ("C", 202111, 202205, 7, 1, 1 / 7)}
    assert traffic.route_traffic_levels(flights([])).count() == 0


def test_forecast_beats_the_same_month_a_year_earlier(spark, sf001, flights):
    table = jobs._flights(spark, sf001)
    movements = {(r.icao, r.yearmonth): r.departures + r.arrivals
                 for r in counts.airport_monthly_movements(fl.filter_flown(table)).collect()}
    forecast = traffic.forecast_airport_traffic(table.where("yearmonth < 202210")).collect()
    assert {r.yearmonth for r in forecast} == {202210, 202211, 202212}
    assert len(forecast) == 3 * len({icao for icao, month in movements if month < 202210})
    true = [movements.get((r.icao, r.yearmonth), 0) for r in forecast]
    ours = sum(abs(r.movements - n) for r, n in zip(forecast, true))
    repeated = sum(abs(movements.get((r.icao, r.yearmonth - 100), 0) - n) for r, n in zip(forecast, true))
    assert ours <= 0.9 * repeated and sum(r.movements for r in forecast) == pytest.approx(sum(true), rel=0.1)
    assert all(r.movements >= 0 for r in forecast)
    one = traffic.forecast_airport_traffic(flights([{"origin_icao": "A", "dest_icao": "A"}])).collect()
    assert [(r.icao, r.yearmonth, r.movements) for r in one] == [("A", m, pytest.approx(2)) for m in (202202, 202203, 202204)]


def test_delay_ranges_keep_their_rank_error(spark, data_root, scratch):
    table = jobs._flights(spark, os.path.join(data_root, "sf0.01"))
    delays.write_delay_summaries(table, scratch + "/summaries")
    got = {(r.icao, r.first_month, r.last_month): r for r in delays.airport_delay_ranges(spark, scratch + "/summaries").collect()}
    by_place = {}
    for r in fl.filter_flown(table).select("origin_icao", "yearmonth", "scheduled_departure", "actual_departure").collect():
        if r.scheduled_departure and r.actual_departure and r.origin_icao not in (None, "", "NaN", "None"):
            by_place.setdefault(r.origin_icao, []).append(
                (r.yearmonth, (r.actual_departure - r.scheduled_departure).total_seconds() / 60))
    months = sorted(r[0] for r in table.select("yearmonth").distinct().collect())
    wanted = 0
    for icao, rows in by_place.items():
        for i, first in enumerate(months):
            for last in months[i:]:
                values = np.array([v for m, v in rows if first <= m <= last])
                if not len(values):
                    continue
                wanted += 1
                row = got[icao, first, last]
                assert row.flights == len(values)
                for q, v in ((0.5, row.median_delay), (0.9, row.p90_delay)):
                    assert np.mean(values < v) <= q + 0.01 and np.mean(values <= v) >= q - 0.01
    assert len(got) == wanted


def test_a_month_replaces_only_its_own_delay_summary(spark, flights, scratch):
    def flight(month, minutes, **more):
        return {"origin_icao": "A", "yearmonth": month, "scheduled_departure": at(1, 8),
                "actual_departure": at(1, 8) + dt.timedelta(minutes=minutes), **more}
    path = scratch + "/summaries"
    delays.write_delay_summaries(flights([flight(202201, 5), flight(202203, 9), flight(202202, 0, status="x")]), path)
    delays.write_delay_summaries(flights([flight(202203, 30), flight(202203, 30)]), path)
    got = {tuple(r)[1:] for r in delays.airport_delay_ranges(spark, path).collect()}
    assert got == {(202201, 202201, 1, 5.0, 5.0), (202201, 202202, 1, 5.0, 5.0), (202201, 202203, 3, 30.0, 30.0),
                   (202202, 202203, 2, 30.0, 30.0), (202203, 202203, 2, 30.0, 30.0)}


@pytest.fixture
def reports(spark):
    """Made-up deliveries from (record, file, hour of arrival, airline, status, minutes late) rows."""
    def make(rows):
        return spark.createDataFrame([
            (record, 202201, file, at(1, hour), airline, None, "A", "B", at(1, 8), None if late is None else
             at(1, 8) + dt.timedelta(minutes=late), None, None, status, None) for record, file, hour, airline, status, late in rows],
            DELIVERY_SCHEMA)
    return make


DELIVERED = [(1, "a", 1, "X", "REALIZADO", 20), (1, "b", 2, "X", "REALIZADO", 20), (1, "c", 3, "X", "CANCELADO", None),
             (1, "d", 4, "X", "REALIZADO", 20), (2, "a", 1, "X", "REALIZADO", 0), (2, "d", 4, None, "REALIZADO", -5),
             (3, "a", 1, "Y", "REALIZADO", 5), (3, "b", 2, "X", "CANCELADO", None), (3, "b", 2, "X", "CANCELADO", None)]


def test_corrections_take_back_what_records_added(spark, reports, scratch):
    landing, out, progress = (f"{scratch}/{name}" for name in ("landing", "out", "progress"))

    def land(files):
        for file in files:
            reports([row for row in DELIVERED if row[1] == file]).coalesce(1).write.mode("append").parquet(landing)
        got = performance.stream_airline_performance(spark, landing, out, progress, files_per_batch=1)
        return {r.airline_icao: tuple(r)[2:] for r in got.collect()}

    # The second corrections come before the records that they correct.
    assert land("d") == {"X": (1, 1, 0, 1, 1, 20.0), None: (1, 1, 0, 1, 0, -5.0)}
    assert land("a") == {"X": (1, 1, 0, 1, 1, 20.0), None: (1, 1, 0, 1, 0, -5.0), "Y": (1, 1, 0, 1, 0, 5.0)}
    final = {"X": (2, 1, 1, 1, 1, 20.0), None: (1, 1, 0, 1, 0, -5.0)}
    assert land("bc") == final and land("ad") == final and land("") == final


def test_many_records_are_followed_in_bounded_time(spark, scratch):
    # Made-up records, every tenth of which comes again with a cancellation.
    rows = spark.range(100_000).select(F.expr("id AS record_id"), F.lit(202201).alias("yearmonth"))
    first = rows.withColumns({"source_file": F.lit("a"), "arrived_at": F.lit(at(1, 1)), "status": F.lit("REALIZADO")})
    again = rows.where("record_id % 10 = 0").withColumns(
        {"source_file": F.lit("b"), "arrived_at": F.lit(at(1, 2)), "status": F.lit("CANCELADO")})
    for reports in (first, again):
        reports.coalesce(1).write.mode("append").parquet(scratch + "/landing")
    began = time.monotonic()
    got = performance.stream_airline_performance(spark, scratch + "/landing", scratch + "/out", scratch + "/progress",
                                                 files_per_batch=1)
    assert [tuple(r) for r in got.collect()] == [(202201, None, 100_000, 90_000, 10_000, 0, 0, None)]
    assert time.monotonic() - began < 60


def test_passing_flights_are_gathered_by_month_before_they_are_written(flights, scratch):
    rows = flights([{"flight_number": str(n + 1), "origin_icao": "A", "dest_icao": "B", "yearmonth": 202201 + n % 2}
                    for n in range(400)])
    rows.repartition(8).write.parquet(scratch + "/tables/flight_records.parquet")
    spark = rows.sparkSession
    assert jobs.validate_flight_records(spark, scratch + "/tables", scratch + "/out").count() == 0
    passing = spark.read.parquet(scratch + "/out/passing")
    assert passing.count() == 400 and len(passing.inputFiles()) == 2
