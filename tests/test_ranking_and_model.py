"""Histogram ranking against SQL rank(), and the risk model's held-out quality."""

import datetime as dt
import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from flightlake import jobs
from flightlake.operators import model
from flightlake.operators.ranking import keep_top, rank_within


def test_rank_within_matches_window_rank(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", None, "hot"]), rnd.choice([None, 1, 2, 2, 3, 5]), i)
            for i in range(400)]
    df = spark.createDataFrame(rows, "g string, m int, id int")
    ours = {r.id: r["rank"] for r in rank_within(df, ["g"], "m").collect()}
    w = Window.partitionBy("g").orderBy(F.col("m").desc_nulls_last())
    ref = {r.id: r.rk for r in df.withColumn("rk", F.rank().over(w)).collect()}
    assert ours == ref
    top = {r.id for r in keep_top(df, ["g"], "m").collect()}
    assert top == {i for i, rk in ref.items() if rk == 1}
    glob = {r.id: r["rank"] for r in rank_within(df, [], "m").collect()}
    gref = {r.id: r.rk for r in df.withColumn("rk", F.rank().over(
        Window.orderBy(F.col("m").desc_nulls_last()))).collect()}
    assert glob == gref


def test_risk_model_learns_a_planted_pattern(spark):
    # Made-up flights: airline AAA cancels about half its flights in the evening, others rarely.
    rnd = random.Random(11)
    rows = []
    for ym in (202101, 202102, 202103, 202104, 202105, 202106):
        for i in range(600):
            airline = rnd.choice(["AAA", "BBB", "CCC"])
            hour = rnd.choice([6, 12, 19])
            p = 0.55 if airline == "AAA" and hour == 19 else 0.04
            status = "CANCELADO" if rnd.random() < p else "REALIZADO"
            when = dt.datetime(ym // 100, ym % 100, 1 + i % 27, hour, 0, tzinfo=dt.timezone.utc)
            rows.append((airline, f"{i:04d}", "XAAA", "XBBB", when, status, ym, "N"))
    flights = spark.createDataFrame(rows, "airline_icao string, flight_number string, "
                                          "origin_icao string, dest_icao string, "
                                          "scheduled_departure timestamp, status string, "
                                          "yearmonth int, line_type string")
    scored = model.cancellation_risk(flights, test_months=2)
    assert scored.select("yearmonth").distinct().count() == 2
    assert model.held_out_auc(scored) > 0.75


def test_risk_model_tells_risky_flights_on_tables(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    # A session that has written partitions holds an observation, which fitted models must not carry along.
    jobs.apply_flight_corrections(spark, tables)
    scored = jobs.cancellation_risk_model(spark, tables)
    stats = scored.agg(F.avg("cancelled").alias("rate"), F.avg("risk").alias("risk")).first()
    assert model.held_out_auc(scored) > 0.65
    assert abs(stats["rate"] - stats["risk"]) < 0.03
