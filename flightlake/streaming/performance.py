"""Airline performance kept current while flight records and their corrections land.

The stream logs the winning report of each record in each batch. When a better one lands, it
takes back what the old one added and adds the new one, so a correction changes two groups
at most. Files may land in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.functions import CANCELLED_STATUS, FLOWN_STATUS
from flightlake.plans.flight_tables import HISTORY_COLUMNS, latest_reports
from flightlake.sources.lake import existing_table
from flightlake.streaming.flights import ANY_AGE, run_until_caught_up
from flightlake.tables import DELIVERY_SCHEMA

LATE_MICROS = 15 * 60_000_000
# The order in which reports of a record win, as in the corrected history.
ORDER = ["arrived_at", "source_file", *[c for c in HISTORY_COLUMNS if c not in ("record_id", "arrived_at", "source_file")]]
GROUP = ["yearmonth", "airline_icao"]
MEASURES = ["flights", "flown", "cancelled", "timed", "late", "delay"]


def _figures(reports: DataFrame) -> DataFrame:
    """Sums per month and airline; a report with ``sign`` -1 takes back what it once added."""
    flown = F.col("status") == FLOWN_STATUS
    delay = F.when(flown, F.unix_micros("actual_departure") - F.unix_micros("scheduled_departure"))
    added = {"flights": F.lit(True), "flown": flown, "cancelled": F.col("status") == CANCELLED_STATUS,
             "timed": delay.isNotNull(), "late": delay >= LATE_MICROS}
    return reports.groupBy(*GROUP).agg(
        *[F.sum(F.when(counts, F.col("sign")).otherwise(0)).alias(name) for name, counts in added.items()],
        F.sum(F.coalesce(delay, F.lit(0)) * F.col("sign")).alias("delay"))


def _changes(reports: DataFrame, batch_id: int) -> DataFrame:
    """What a batch changes in the figures, from the logged reports up to it."""
    landed, earlier = reports.where(F.col("batch_id") == batch_id), reports.where(F.col("batch_id") < batch_id)
    report = F.struct(*ORDER)
    # Of the earlier reports only those of records that landed again matter.
    known = earlier.join(landed.select("record_id"), "record_id", "left_semi")
    winners = (landed.select("record_id", report.alias("new"), F.lit(None).cast(landed.select(report).schema[0].dataType).alias("old"))
               .unionByName(known.select("record_id", report.alias("new"), report.alias("old")))
               .groupBy("record_id").agg(F.max("new").alias("new"), F.max("old").alias("old"))
               .where(~F.col("new").eqNullSafe(F.col("old"))))
    signed = F.array(F.struct(F.col("new").alias("report"), F.lit(1).alias("sign")),
                     F.struct(F.col("old").alias("report"), F.lit(-1).alias("sign")))
    return _figures(winners.select(F.inline(signed)).where(F.col("report").isNotNull()).select("report.*", "sign"))


def stream_airline_performance(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                               files_per_batch: int = 20) -> DataFrame:
    """Flights, cancellations and delays per month and airline, over each record's winning report.

    After each batch the current figures are written whole to a folder of their own, from
    those of the batch before and the changes, so a batch that runs again writes the same.
    The log of winning reports is kept beside them, in ``<out>_reports``.
    Returns the figures of the newest batch; groups that corrections emptied have no row.
    """
    landed = (spark.readStream.schema(DELIVERY_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .option("maxFileAge", ANY_AGE).parquet(landing_dir))
    log = f"{out_dir.rstrip('/')}_reports"

    def publish(batch: DataFrame, batch_id: int) -> None:
        latest_reports(batch).write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")
        figures = _changes(batch.sparkSession.read.parquet(log), batch_id)
        before = existing_table(batch.sparkSession, out_dir)
        if before is not None:
            earlier = before.where(F.col("batch_id") < batch_id)
            newest = earlier.agg(F.max("batch_id")).first()[0]
            figures = figures.unionByName(earlier.where(F.col("batch_id") == F.lit(newest)).drop("batch_id"))
        (figures.groupBy(*GROUP).agg(*[F.sum(m).alias(m) for m in MEASURES])
         .write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}"))

    run_until_caught_up(landed.writeStream.foreachBatch(publish), checkpoint)
    return current_performance(spark, out_dir)


def current_performance(spark: SparkSession, out_dir: str) -> DataFrame:
    """The figures after the newest batch."""
    figures = existing_table(spark, out_dir)
    if figures is None:
        return spark.createDataFrame([], "yearmonth int, airline_icao string, flights long, flown long, "
                                         "cancelled long, timed long, late long, average_delay double")
    newest = figures.agg(F.max("batch_id")).first()[0]
    return figures.where((F.col("batch_id") == F.lit(newest)) & (F.col("flights") > 0)).select(
        *GROUP, *MEASURES[:-1], F.when(F.col("timed") > 0, F.col("delay") / F.col("timed") / 60_000_000).alias("average_delay"))


# Reference statement for DuckDB over the deliveries.
STREAM_AIRLINE_PERFORMANCE_SQL = f"""
WITH last AS (
  SELECT *, epoch_us(actual_departure) - epoch_us(scheduled_departure) AS delay FROM flight_deliveries
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in ORDER)}) = 1)
SELECT yearmonth, airline_icao, count(*) AS flights, count(*) FILTER (status = 'REALIZADO') AS flown,
  count(*) FILTER (status = 'CANCELADO') AS cancelled,
  count(*) FILTER (status = 'REALIZADO' AND delay IS NOT NULL) AS timed,
  count(*) FILTER (status = 'REALIZADO' AND delay >= 900000000) AS late,
  avg(delay) FILTER (status = 'REALIZADO') / 60000000 AS average_delay
FROM last GROUP BY ALL
"""
