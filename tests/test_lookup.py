"""The rate-limited lookup: one call per code, the rate held, answers classified.

Codes and answers are made up for the test; no network is used.
"""

import os

import pytest
import sys
import time

from pyspark import cloudpickle
from pyspark.sql import functions as F

from flightlake.operators.lookup import HttpFetcher, RecordedFetcher, classify, latest_answers, lookup_codes


# The fetcher below runs in Python workers, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class CountingFetcher:
    """Records every call in a file (tasks run in other processes) and answers from the code."""

    def __init__(self, log_path):
        self.log_path = log_path

    def __call__(self, row):
        with open(self.log_path, "a") as fh:
            fh.write(f"{row['icao']} {time.time()}\n")
        if row["icao"].endswith("0"):
            return 404, '{"error": {"text": "none"}}'
        return 200, '{"iata": "X%s", "name": "Field %s"}' % (row["icao"][-2:], row["icao"][-2:])


def test_one_call_per_code_within_the_rate(spark, scratch):
    codes = spark.createDataFrame([(f"AP{i:02d}",) for i in range(30)], "icao string")
    log = os.path.join(scratch, "calls.log")
    out = classify(lookup_codes(codes, CountingFetcher(log), max_rate=10.0, tasks=3)).collect()
    assert len(out) == 30
    with open(log) as fh:
        calls = [line.split() for line in fh]
    assert sorted(c for c, _ in calls) == sorted(f"AP{i:02d}" for i in range(30))
    stamps = sorted(float(t) for _, t in calls)
    # 30 calls at 10 per second cannot take much less than 3 seconds.
    assert stamps[-1] - stamps[0] >= 2.5
    for w in range(len(stamps) - 10):
        assert stamps[w + 10] - stamps[w] >= 0.9
    ok = {r["icao"]: (r["ok"], r["reason"]) for r in out}
    assert ok["AP10"] == (False, "error_key") and ok["AP11"] == (True, None)


def test_recorded_answers_pick_latest_call(spark):
    import datetime as dt
    t = dt.datetime(2022, 1, 1)
    responses = spark.createDataFrame(
        [(1, "AAAA", t, 200, '{"name": "old"}'),
         (2, "AAAA", t + dt.timedelta(days=1), 200, '{"name": "new"}'),
         (3, "BBBB", t, 200, '{"name": "b1"}'), (4, "BBBB", t, None, None)],
        "request_id long, icao string, requested_at timestamp, http_status int, body string")
    codes = spark.createDataFrame([("AAAA",), ("BBBB",), ("CCCC",)], "icao string")
    ctx = codes.join(latest_answers(responses), "icao", "left")
    got = {r["icao"]: r["body"] for r in lookup_codes(ctx, RecordedFetcher(), 100.0).collect()}
    assert got == {"AAAA": '{"name": "new"}', "BBBB": None, "CCCC": None}


def test_no_lookup_when_nothing_is_new(spark, scratch):
    from flightlake.plans import discovery
    flights = spark.createDataFrame([("XAAA", "XBBB", 202201)],
                                    "origin_icao string, dest_icao string, yearmonth int")
    directory = spark.createDataFrame([("XAAA",), ("XBBB",)], "icao string")
    log = os.path.join(scratch, "calls.log")
    result = discovery.enrich_new_airports(flights, directory, CountingFetcher(log),
                                           "2022-02-01T00:00:00Z", scratch + "/lake")
    assert result.looked_up == 0 and not os.path.exists(log)
    assert not os.path.exists(scratch + "/lake")


def test_enrichment_merges_into_the_run_day(spark, scratch):
    from flightlake.plans import discovery
    directory = spark.createDataFrame([("XAAA",)], "icao string")
    log = os.path.join(scratch, "calls.log")
    first = spark.createDataFrame([("XAAA", "AP21", 202201)],
                                  "origin_icao string, dest_icao string, yearmonth int")
    discovery.enrich_new_airports(first, directory, CountingFetcher(log), "2022-02-01T10:00:00Z",
                                  scratch + "/lake")
    second = spark.createDataFrame([("AP21", "AP22", 202201), ("AP30", "XAAA", 202201)],
                                   "origin_icao string, dest_icao string, yearmonth int")
    res = discovery.enrich_new_airports(second, directory, CountingFetcher(log),
                                        "2022-02-01T18:00:00Z", scratch + "/lake")
    day = spark.read.parquet(scratch + "/lake/airports").where(F.col("yearmonthday") == 20220201)
    assert sorted(r.icao for r in day.collect()) == ["AP21", "AP22"]
    assert [r.icao for r in res.failures.collect()] == ["AP30"]
    with open(log) as fh:
        assert sorted(line.split()[0] for line in fh) == ["AP21", "AP22", "AP30"]
    archived = spark.read.json(scratch + "/lake/raw_responses")
    assert sorted(r.icao for r in archived.collect()) == ["AP21", "AP22"]


def test_http_fetcher_reads_answers_on_executors(spark, scratch):
    from flightlake.operators.lookup import HttpFetcher
    # Local files stand in for the service (no network, no server): one made-up answer.
    os.makedirs(os.path.join(scratch, "svc"), exist_ok=True)
    with open(os.path.join(scratch, "svc", "AAAA.json"), "w") as fh:
        fh.write('{"name": "Campo A"}')
    fetch = HttpFetcher(f"file://{scratch}/svc/{{code}}.json", credential_env="LOOKUP_TOKEN",
                        retries=1)
    codes = spark.createDataFrame([("AAAA",), ("BBBB",)], "icao string")
    got = {r.icao: r.body for r in classify(lookup_codes(codes, fetch, 10.0, tasks=2)).collect()}
    assert got == {"AAAA": '{"name": "Campo A"}', "BBBB": None}


def test_odd_codes_give_one_answer_row_each(spark, tmp_path):
    (tmp_path / "A B.json").write_text('{"icao": "A B"}')
    fetch = HttpFetcher(f"file://{tmp_path}/{{code}}.json", retries=1)
    codes = spark.createDataFrame([("A B",), ("SABC ",), ("\u00c91",), ("a/b",)], "icao string")
    began = time.monotonic()
    got = {r.icao: r.body for r in lookup_codes(codes, fetch, max_rate=10, tasks=1).collect()}
    assert got == {"A B": '{"icao": "A B"}', "SABC ": None, "\u00c91": None, "a/b": None}
    # Seven calls, the repeated ones included, at ten a second.
    assert time.monotonic() - began >= 0.6


def test_a_stop_before_the_directory_is_written_repeats_no_lookup(spark, scratch, monkeypatch):
    from flightlake.plans import discovery
    flights = spark.createDataFrame([("AP21", "AP22", 202201), ("AP30", "XAAA", 202201)],
                                    "origin_icao string, dest_icao string, yearmonth int")
    directory = spark.createDataFrame([("XAAA",)], "icao string")
    log, lake = os.path.join(scratch, "calls.log"), scratch + "/lake"

    def run():
        return discovery.enrich_new_airports(flights, directory, CountingFetcher(log), "2022-02-01T10:00:00Z", lake)

    def stop(*args, **kwargs):
        raise InterruptedError("stopped between archive and directory")

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(discovery, "write_partitions", stop)
        run()
    result = run()
    assert sorted(r.icao for r in result.airports.collect()) == ["AP21", "AP22"]
    run()
    with open(log) as calls:
        asked = sorted(line.split()[0] for line in calls)
    # The failed code is asked in each run, the others once.
    assert asked == ["AP21", "AP22", "AP30", "AP30", "AP30"]
    assert sorted(r.icao for r in spark.read.json(lake + "/raw_responses").collect()) == ["AP21", "AP22"]
    assert sorted(r.icao for r in discovery.directory_rows(spark, lake).collect()) == ["AP21", "AP22"]
