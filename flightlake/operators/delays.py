"""Departure delays for any range of months, answered from small monthly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlake.functions import present_code
from flightlake.operators.flights import filter_flown
from flightlake.sources.lake import EmptyPeriodError, write_partitions

# Size of a sketch: estimates are off by a few thousandths of the ranks.
SKETCH_SIZE = 1600
_SUMMARY = "icao string, flights bigint, delays binary, yearmonth int"


def delay_summaries(flights: DataFrame) -> DataFrame:
    """(icao, flights, delays, yearmonth): a quantile sketch of each airport's delays per month, in minutes."""
    minutes = (F.unix_micros("actual_departure") - F.unix_micros("scheduled_departure")) / 60_000_000
    timed = filter_flown(flights).where(present_code("origin_icao")).select(
        F.col("origin_icao").alias("icao"), "yearmonth", minutes.alias("delay")).where("delay IS NOT NULL")
    return timed.groupBy("icao", "yearmonth").agg(
        F.count(F.lit(1)).alias("flights"), F.kll_sketch_agg_double("delay", F.lit(SKETCH_SIZE)).alias("delays")
    ).select("icao", "flights", "delays", "yearmonth")


def write_delay_summaries(flights: DataFrame, summary_dir: str) -> None:
    """Summarise the months of ``flights``, each into its own partition, which it replaces."""
    months = flights.select("yearmonth").distinct()
    # A month without timed flights is kept as one row without an airport, so ranges can name it.
    rows = months.join(delay_summaries(flights), "yearmonth", "left").select("icao", "flights", "delays", "yearmonth")
    try:
        write_partitions(rows, summary_dir, "yearmonth")
    except EmptyPeriodError:  # no flights at all
        rows.write.mode("append").parquet(summary_dir)


def airport_delay_ranges(spark: SparkSession, summary_dir: str) -> DataFrame:
    """Flights, median and 90th percentile delay per airport and range of months, from summaries alone.

    A range is any pair of months in the summaries, and has a row for each airport with a flight
    in it. For each first month the sketches are merged one month at a time, so every range
    costs one merge.
    """
    summaries = spark.read.schema(_SUMMARY).parquet(summary_dir)
    months = summaries.select("yearmonth").distinct()
    grid = (summaries.where("icao IS NOT NULL").select("icao").distinct()
            .crossJoin(F.broadcast(months))  # one row per month
            .join(summaries, ["icao", "yearmonth"], "left"))
    firsts = F.broadcast(months.select(F.col("yearmonth").alias("first_month")))
    upto = (Window.partitionBy("icao", "first_month").orderBy("yearmonth")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranges = (grid.join(firsts, F.col("first_month") <= F.col("yearmonth"))
              .select("icao", "first_month", F.col("yearmonth").alias("last_month"), F.sum("flights").over(upto).alias("flights"),
                      F.kll_merge_agg_double("delays").over(upto).alias("delays")).where("flights > 0"))
    return ranges.select("icao", "first_month", "last_month", "flights",
                         F.kll_sketch_get_quantile_double("delays", F.lit(0.5)).alias("median_delay"),
                         F.kll_sketch_get_quantile_double("delays", F.lit(0.9)).alias("p90_delay"))
