"""Traffic over the months: lasting changes of a route's level, and forecasts per airport."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions import present_code
from flightlake.operators.counts import airport_monthly_movements
from flightlake.operators.flights import dedupe_records, filter_flown

# What a further level costs, against the log-likelihood that it gains.
LEVEL_COST = 15.0
SAME_COST = 1e-6
# An airport's share of all traffic is taken from its months, each weighing this much of the next.
MONTH_WEIGHT = 0.93
# A calendar month's deviation from the trend counts as seen so many times at no deviation.
SEASON_DOUBT = 2.0


def _ordinal(yearmonth) -> F.Column:
    """Months since year 0, so that calendar months in a row differ by one."""
    return (F.floor(F.col(yearmonth) / 100) * 12 + F.col(yearmonth) % 100 - 1).cast("int")


def _month_key(ordinal) -> F.Column:
    return (F.floor(ordinal / 12) * 100 + ordinal % 12 + 1).cast("int")


def split_levels(counts: np.ndarray, level_cost: float = LEVEL_COST) -> np.ndarray:
    """The last month of the level that starts in each month, for rows of monthly counts.

    Row by row, this follows the split of least total cost: a level of m months with S flights
    costs -2 S ln(S / m), and each level after the first ``level_cost``. Of equal costs the
    fewest levels win, then the longest first level, then the longest second one, and so on.
    The best split of the months from each one on is found from the last month backwards.
    """
    rows, months = counts.shape
    upto = np.concatenate([np.zeros((rows, 1)), np.cumsum(counts, 1)], 1)
    cost, levels = np.zeros((rows, months + 1)), np.zeros((rows, months + 1), np.int64)
    last = np.zeros((rows, months), np.int64)
    for first in range(months - 1, -1, -1):
        size = np.arange(1, months - first + 1)
        flights = upto[:, first + 1:] - upto[:, first:first + 1]
        own = -2 * flights * np.log(np.where(flights > 0, flights, 1) / np.where(flights > 0, size, 1))
        total = own + cost[:, first + 1:] + np.where(size < months - first, level_cost, 0)
        best = total.min(1, keepdims=True)
        parts = np.where(total <= best + SAME_COST, levels[:, first + 1:] + 1, months + 1)
        fewest = parts.min(1)
        # The longest of them comes last.
        choice = parts.shape[1] - 1 - np.argmax((parts == fewest[:, None])[:, ::-1], 1)
        cost[:, first] = total[np.arange(rows), choice]
        levels[:, first], last[:, first] = fewest, first + choice
    return last


def route_traffic_levels(flights: DataFrame) -> DataFrame:
    """One row per directed route and level: runs of months in which its traffic kept its level.

    All calendar months of the table count, also those without flights. Flights are counted
    per route and month first; a route then is one row with a list of its monthly counts.
    """
    span = flights.agg(F.min(_ordinal("yearmonth")).alias("low"), F.max(_ordinal("yearmonth")).alias("high")).first()
    start, months = span["low"] or 0, (span["high"] or 0) - (span["low"] or 0) + 1
    flown = filter_flown(dedupe_records(flights)).where(present_code("origin_icao") & present_code("dest_icao"))
    monthly = flown.groupBy("origin_icao", "dest_icao", "yearmonth").agg(F.count(F.lit(1)).alias("n"))
    seen = F.map_from_entries(F.collect_list(F.struct(_ordinal("yearmonth") - start, "n")))
    routes = monthly.groupBy("origin_icao", "dest_icao").agg(seen.alias("seen")).select(
        "origin_icao", "dest_icao", F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda month: F.coalesce(
            F.try_element_at("seen", month), F.lit(0))).alias("counts"))

    @F.pandas_udf("array<long>")
    def ends(counts: pd.Series) -> pd.Series:
        return pd.Series(list(split_levels(np.stack(counts.to_numpy())))) if len(counts) else counts

    # Every month names the end of a level that would start there; the first level's leads to the next.
    walk = F.aggregate("ends", F.array().cast("array<struct<first:bigint,last:bigint>>"), lambda found, _: F.when(
        F.coalesce(F.try_element_at(found, F.lit(-1))["last"], F.lit(-1)) >= months - 1, found).otherwise(
        F.concat(found, F.array(_next_level(found)))))
    level = (routes.withColumn("ends", ends("counts"))
             .select("origin_icao", "dest_icao", "counts", F.explode(walk).alias("level")))
    size = F.col("level.last") - F.col("level.first") + 1
    own = F.slice("counts", (F.col("level.first") + 1).cast("int"), size.cast("int"))
    return level.select(
        "origin_icao", "dest_icao", _month_key(F.col("level.first") + start).alias("first_month"),
        _month_key(F.col("level.last") + start).alias("last_month"), size.cast("int").alias("months"),
        F.aggregate(own, F.lit(0).cast("long"), lambda a, b: a + b).alias("flights")).withColumn(
        "monthly_flights", F.col("flights") / F.col("months"))


def _next_level(found: F.Column) -> F.Column:
    first = F.coalesce(F.try_element_at(found, F.lit(-1))["last"] + 1, F.lit(0).cast("long"))
    return F.struct(first.alias("first"), F.element_at("ends", (first + 1).cast("int")).alias("last"))


def forecast_airport_traffic(flights: DataFrame, months_ahead: int = 3) -> DataFrame:
    """(icao, yearmonth, movements): expected departures plus arrivals in the next months.

    All airports follow the network's linear trend and its calendar months' usual deviations
    from it, each by its own share of the traffic, in which later months weigh more. Deviations
    are held back while few years have shown them. Forecasts are never negative.
    """
    monthly = (airport_monthly_movements(filter_flown(flights))
               .select("icao", _ordinal("yearmonth").alias("month"), (F.col("departures") + F.col("arrivals")).alias("n")))
    span = flights.agg(F.min(_ordinal("yearmonth")).alias("low"), F.max(_ordinal("yearmonth")).alias("high"))
    # From here on there is one row per month of the network, or per airport.
    calendar = span.select("high", F.explode(F.sequence("low", "high")).alias("month"))
    totals = (calendar.join(monthly.groupBy("month").agg(F.sum("n").alias("n")), "month", "left")
              .select("month", "high", F.coalesce("n", F.lit(0)).alias("n")))
    line = totals.agg(F.coalesce(F.regr_slope("n", "month"), F.lit(0.0)).alias("slope"),
                      F.avg("n").alias("level"), F.avg("month").alias("middle"), F.max("high").alias("high"))
    trend = F.greatest(F.col("level") + F.col("slope") * (F.col("month") - F.col("middle")), F.lit(0.0))
    season = (totals.drop("high").crossJoin(F.broadcast(line)).groupBy((F.col("month") % 12).alias("of_year"))  # one row
              .agg(((F.sum("n") + SEASON_DOUBT * F.avg(trend)) / (F.sum(trend) + SEASON_DOUBT * F.avg(trend))).alias("season")))
    ahead = (line.withColumn("month", F.explode(F.sequence(F.col("high") + 1, F.col("high") + months_ahead)))
             .withColumn("of_year", F.col("month") % 12).join(season, "of_year", "left")
             .select("month", (trend * F.coalesce("season", F.lit(1.0))).alias("total")))
    weight = F.pow(F.lit(MONTH_WEIGHT), (F.col("high") - F.col("month")).cast("double"))
    weighed = (monthly.crossJoin(F.broadcast(span.select("high"))).groupBy("icao")  # one row
               .agg(F.sum(F.col("n") * weight).alias("own")))
    # One row per airport stands in this window.
    share = F.col("own") / F.sum("own").over(Window.partitionBy())
    return (weighed.select("icao", share.alias("share")).crossJoin(F.broadcast(ahead))  # one row per month ahead
            .select("icao", _month_key(F.col("month")).alias("yearmonth"),
                    (F.col("share") * F.col("total")).alias("movements")))
