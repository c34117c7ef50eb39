"""Rate-limited lookups of airport codes in a remote service, run on executors.

The codes are spread over ``tasks`` partitions and each task makes its calls
one after another, spaced so the whole job stays under ``max_rate`` calls per
second (each task gets ``max_rate / tasks``). Calls happen inside
``mapInPandas``, the only place the jobs run Python per row, and the answers
are materialised once by the caller so two sinks never repeat a call. A task
retried by Spark may call again: delivery is at least once per code.

A fetcher is any picklable callable ``fetch(row: dict) -> (http_status, body)``.
``HttpFetcher`` calls a real HTTP endpoint, reading its credential from the
executor's environment at call time; ``RecordedFetcher`` replays answers that
were joined onto the rows beforehand, for tests and for replaying archives.
"""

from __future__ import annotations

import http.client
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions import response_ok, response_reason

LOOKUP_SCHEMA = "icao string, http_status int, body string"


class HttpFetcher:
    """GET ``url_template.format(code=...)`` with a token from ``credential_env``.

    The token is read on the executor when the call is made, so it never
    appears in a plan, a closure or a log line.
    """

    def __init__(self, url_template: str, credential_env: str | None = None,
                 header: str = "Authorization", timeout: float = 10.0, retries: int = 2):
        self.url_template = url_template
        self.credential_env = credential_env
        self.header = header
        self.timeout = timeout
        self.retries = retries

    def __call__(self, row: dict):
        """One call; (None, None) when no answer came, whatever the reason."""
        try:
            code = urllib.parse.quote(row["icao"], safe="")
            request = urllib.request.Request(self.url_template.format(code=code))
            token = os.environ.get(self.credential_env) if self.credential_env else None
            if token:
                request.add_header(self.header, token)
            with urllib.request.urlopen(request, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (OSError, ValueError, http.client.HTTPException):
            return None, None


class RecordedFetcher:
    """Answer each code with the status and body already present on its row."""

    def __init__(self, status_col: str = "recorded_status", body_col: str = "recorded_body"):
        self.status_col = status_col
        self.body_col = body_col

    def __call__(self, row: dict):
        status = row.get(self.status_col)
        body = row.get(self.body_col)
        status = None if status is None or pd.isna(status) else int(status)
        body = None if body is None or (isinstance(body, float) and pd.isna(body)) else body
        return status, body


def _paced_calls(fetch, interval: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_slot = time.monotonic()
        for batch in batches:
            out = {"icao": [], "http_status": [], "body": []}
            for row in batch.to_dict("records"):
                # Calls that brought no answer are repeated, each in a time slot of its own.
                for _ in range(1 + getattr(fetch, "retries", 0)):
                    time.sleep(max(0.0, next_slot - time.monotonic()))
                    next_slot = max(next_slot, time.monotonic()) + interval
                    status, body = fetch(row)
                    if status is not None:
                        break
                out["icao"].append(row["icao"])
                out["http_status"].append(status)
                out["body"].append(body)
            yield pd.DataFrame(out).astype({"http_status": "Int32"})
    return run


def lookup_codes(codes: DataFrame, fetch, max_rate: float = 10.0, tasks: int | None = None) -> DataFrame:
    """Call ``fetch`` once per row of ``codes`` (column ``icao`` plus any context).

    Rows should already be distinct codes; at most ``max_rate`` calls per second
    are made across all tasks.
    """
    if tasks is None:
        tasks = max(1, min(int(max_rate), codes.sparkSession.sparkContext.defaultParallelism))
    interval = tasks / float(max_rate)
    spread = codes.repartition(tasks)
    return spread.mapInPandas(_paced_calls(fetch, interval), LOOKUP_SCHEMA)


def latest_answers(responses: DataFrame) -> DataFrame:
    """Per code, the archived answer with the latest requested_at (ties: larger request_id)."""
    latest = F.max(F.struct("requested_at", "request_id", "http_status", "body"))
    return (responses.groupBy("icao").agg(latest.alias("_a"))
            .select("icao", F.col("_a.http_status").alias("recorded_status"),
                    F.col("_a.body").alias("recorded_body")))


def with_recorded_answers(codes: DataFrame, responses: DataFrame) -> DataFrame:
    """Attach the archived answer of each code, for ``RecordedFetcher``."""
    return codes.join(latest_answers(responses), "icao", "left")


def classify(answers: DataFrame) -> DataFrame:
    """Add ``ok`` and ``reason`` to lookup answers."""
    return answers.withColumn("ok", response_ok("body")).withColumn("reason", response_reason("body"))


__all__ = ["HttpFetcher", "RecordedFetcher", "lookup_codes", "latest_answers",
           "with_recorded_answers", "classify"]
