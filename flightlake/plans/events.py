"""Job events: run dates, period keys, and which job each event starts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions import day_key, event_date, previous_day_key, previous_month_key

# Event kind -> job it starts.
JOB_OF_KIND = {
    "schedule-monthly": "curate_flights",
    "schedule-daily": "curate_airlines",
    "object-created": "stream_curate_flights",
}


def run_period_keys(events: DataFrame) -> DataFrame:
    """One row per distinct event: run date and the same-day, previous-day, previous-month keys."""
    d = event_date("event_time")
    return (events.dropDuplicates(["event_id"])
            .select("event_id", "kind", d.alias("run_date"), day_key(d).alias("day_key"),
                    previous_day_key(d).alias("previous_day_key"),
                    previous_month_key(d).alias("previous_month_key")))


def job_runs(events: DataFrame) -> DataFrame:
    """Map events to (event_id, job, period, file); works on batch and streaming frames."""
    d = event_date("event_time")
    kind = F.col("kind")
    job = F.create_map(*[F.lit(x) for kv in JOB_OF_KIND.items() for x in kv])[kind]
    file_month = F.regexp_extract("object_key", r"yearmonth=(\d{6})", 1)
    period = (F.when(kind == "schedule-monthly", previous_month_key(d))
              .when(kind == "schedule-daily", previous_day_key(d))
              .when(kind == "object-created", F.nullif(file_month, F.lit("")).cast("int")))
    return events.select("event_id", job.alias("job"), period.alias("period"),
                         F.when(kind == "object-created", F.col("object_key")).alias("file"))


RUN_PERIOD_KEYS_SQL = """
WITH e AS (SELECT DISTINCT event_id, kind, event_time FROM trigger_events),
d AS (SELECT event_id, kind, CAST(substr(event_time, 1, 10) AS DATE) AS run_date FROM e)
SELECT event_id, kind, run_date,
       CAST(strftime(run_date, '%Y%m%d') AS INTEGER) AS day_key,
       CAST(strftime(run_date - INTERVAL 1 DAY, '%Y%m%d') AS INTEGER) AS previous_day_key,
       CAST(strftime(run_date - INTERVAL 1 MONTH, '%Y%m') AS INTEGER) AS previous_month_key
FROM d
"""

DISPATCH_TRIGGER_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, kind, event_time, object_key FROM trigger_events),
d AS (SELECT *, CAST(substr(event_time, 1, 10) AS DATE) AS run_date FROM e)
SELECT event_id,
       CASE kind WHEN 'schedule-monthly' THEN 'curate_flights'
                 WHEN 'schedule-daily' THEN 'curate_airlines'
                 WHEN 'object-created' THEN 'stream_curate_flights' END AS job,
       CASE kind WHEN 'schedule-monthly'
                   THEN CAST(strftime(run_date - INTERVAL 1 MONTH, '%Y%m') AS INTEGER)
                 WHEN 'schedule-daily'
                   THEN CAST(strftime(run_date - INTERVAL 1 DAY, '%Y%m%d') AS INTEGER)
                 WHEN 'object-created'
                   THEN CAST(regexp_extract(object_key, 'yearmonth=(\\d{6})', 1) AS INTEGER) END
         AS period,
       CASE WHEN kind = 'object-created' THEN object_key END AS file
FROM d
"""
