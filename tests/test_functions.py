"""Column expressions on edge cases of codes, dates, headers and lookup answers."""

import datetime as dt

from pyspark.sql import functions as F

from flightlake.functions import (
     present_code,
    snake_case, split_once,
)


def test_split_once(spark):
    df = spark.createDataFrame([("AAA A1",), ("BBB",), ("EEE ",), (" C1",), ("",), (None,),
                                ("DDD  D1",)], "c string")
    icao, iata = split_once("c")
    got = [tuple(r) for r in df.select(icao, iata).collect()]
    assert got == [("AAA", "A1"), ("BBB", None), ("EEE", None), (None, "C1"), (None, None),
                   (None, None), ("DDD", " D1")]


def test_snake_case(spark):
    df = spark.createDataFrame([("Razão Social",), ("ICAO IATA",), ("E-Mail",)], "c string")
    assert [r[0] for r in df.select(snake_case("c")).collect()] == ["razão_social", "icao_iata",
                                                                   "e-mail"]


def test_present_code(spark):
    df = spark.createDataFrame([("NaN",), ("None",), ("",), (None,), ("XAAA",), ("nan",),
                                (" NaN",)], "c string")
    assert [r[0] for r in df.where(present_code("c")).collect()] == ["XAAA", "nan", " NaN"]


def test_present_code_never_null(spark):
    df = spark.createDataFrame([(None,)], "c string")
    assert df.select(present_code(F.col("c"))).first()[0] is False


def test_split_once_matches_a_plain_python_model(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    def model(text):
        if text is None:
            return (None, None)
        head, sep, tail = text.partition(" ")
        return (head or None, (tail or None) if sep else None)

    texts = st.one_of(st.none(), st.text(alphabet="AB1 ", max_size=8))

    @settings(max_examples=25, deadline=None)
    @given(st.lists(texts, min_size=1, max_size=30))
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "c string")
        icao, iata = split_once("c")
        got = [tuple(r) for r in df.select(icao, iata).collect()]
        assert got == [model(v) for v in values]

    check()
