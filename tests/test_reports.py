"""The two reports on a small, hand-built lake whose answers are worked out by hand.

All airlines, airports and flights below are made up for the test.
"""

import pytest

from flightlake.plans import reports

R = "REALIZADO"
GOLDEN_FLIGHTS = [
    # airline, flight number, origin, destination, status, copies
    ("AAA", "0100", "XAAA", "XBBB", R, 3),
    ("AAA", "0101", "XBBB", "XAAA", R, 2),
    ("AAA", "0102", "XBBB", "XAAA", R, 2),
    ("AAA", "0103", "XAAA", "XCCC", "CANCELADO", 5),
    ("BBB", "0200", "XAAA", "XCCC", R, 2),
    ("BBB", "0201", "XCCC", "XAAA", R, 2),
    ("BBB", "0202", "XAAA", "XCCC", R, 2),
    ("BBB", "0203", "XDDD", "XBBB", R, 1),
    ("BBB", "0204", "XBBB", "XCCC", "realizado", 7),
    ("CCC", "0300", "XAAA", "XEEE", R, 9),
    ("DDD", None, "XDDD", "XAAA", R, 4),
    (None, "0900", "XBBB", "XAAA", R, 1),
]
GOLDEN_AIRLINES = [("AAA", "Alfa Aérea", 20220101), ("AAA", "Alfa Aérea", 20220102),
                   ("BBB", "Brisa Linhas", 20220101), ("DDD", "Duna Táxi", 20220101),
                   ("DDD", "Duna Cargas", 20220102)]
GOLDEN_AIRPORTS = [("XAAA", "Campo A", "SP", 20220101), ("XAAA", "Campo A", "SP", 20220102),
                   ("XBBB", "Campo B", "RJ", 20220101), ("XCCC", "Campo C", "MG", 20220101),
                   ("XDDD", "Campo D", "BA", 20220102)]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(a, n, o, d, s, 202201) for a, n, o, d, s, c in GOLDEN_FLIGHTS for _ in range(c)]
    flights = spark.createDataFrame(rows, "airline_icao string, flight_number string, "
                                          "origin_icao string, dest_icao string, status string, "
                                          "yearmonth int")
    # A stray header row and a code with an IATA part exercise the registry cleaning.
    registry = spark.createDataFrame(
        [(f"{i} X{k}", n, d) for k, (i, n, d) in enumerate(GOLDEN_AIRLINES)]
        + [("ZZZ", "Razão Social", 20220101)],
        "icao_iata string, legal_name string, yearmonthday int")
    directory = spark.createDataFrame(GOLDEN_AIRPORTS,
                                      "icao string, name string, state string, yearmonthday int")
    return flights, registry, directory


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def key(t):
    return tuple((x is None, str(x)) for x in t)


def test_top_route_per_airline(golden):
    out = reports.top_route_per_airline(*golden)
    expected = [
        ("Alfa Aérea", "XAAA", "Campo A", "SP", "XBBB", "Campo B", "RJ"),
        ("Brisa Linhas", "XAAA", "Campo A", "SP", "XCCC", "Campo C", "MG"),
        ("Brisa Linhas", "XCCC", "Campo C", "MG", "XAAA", "Campo A", "SP"),
        ("Duna Táxi", "XDDD", "Campo D", "BA", "XAAA", "Campo A", "SP"),
        ("Duna Cargas", "XDDD", "Campo D", "BA", "XAAA", "Campo A", "SP"),
        (None, "XAAA", "Campo A", "SP", "XEEE", None, None),
        (None, "XBBB", "Campo B", "RJ", "XAAA", "Campo A", "SP"),
    ]
    assert sorted(map(tuple, out.collect()), key=key) == sorted(expected, key=key)


def test_leading_airline_per_airport(golden):
    out = reports.leading_airline_per_airport(*golden)
    expected = [
        ("Campo A", "XAAA", "Alfa Aérea", 3, 4, 7),
        ("Campo B", "XBBB", "Alfa Aérea", 4, 3, 7),
        ("Campo C", "XCCC", "Brisa Linhas", 2, 4, 6),
        ("Campo D", "XDDD", "Brisa Linhas", 1, None, None),
        ("Campo D", "XDDD", "Duna Táxi", 4, None, None),
        ("Campo D", "XDDD", "Duna Cargas", 4, None, None),
    ]
    assert sorted(map(tuple, out.collect()), key=key) == sorted(expected, key=key)


def test_per_month_report_equals_whole_report_for_one_month(golden):
    whole = reports.top_route_per_airline(*golden)
    monthly = reports.top_route_per_airline(*golden, keys=["yearmonth"]).drop("yearmonth")
    assert sorted(map(tuple, whole.collect()), key=key) == sorted(map(tuple, monthly.collect()), key=key)


def test_report_ignores_row_order_and_partitioning(golden):
    flights, registry, directory = golden
    a = reports.leading_airline_per_airport(flights, registry, directory)
    b = reports.leading_airline_per_airport(flights.repartition(7).orderBy("flight_number"),
                                            registry.unionByName(registry), directory)
    assert sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.collect()), key=key)


def test_both_pairing_forms_agree(spark, sf001):
    from flightlake import jobs
    from flightlake.operators import counts
    from flightlake.operators.flights import filter_flown
    flown = filter_flown(jobs._flights(spark, sf001))
    fused = counts.airport_airline_movements(flown)
    joined = counts.pair_movements(counts.count_departures(flown), counts.count_arrivals(flown))
    assert fused.exceptAll(joined).count() == 0 and joined.exceptAll(fused).count() == 0


def test_per_month_reports_equal_whole_reports_on_each_month(spark, data_root):
    import os
    from pyspark.sql import functions as F
    from flightlake import jobs
    tables = os.path.join(data_root, "sf0.001")
    flights = jobs._flights(spark, tables)
    registry, directory = jobs._registry(spark, tables), jobs._directory(spark, tables)
    for report in (reports.top_route_per_airline, reports.leading_airline_per_airport):
        monthly = report(flights, registry, directory, keys=["yearmonth"]).cache()
        for month in (202101, 202206, 202212):
            whole = report(flights.where(F.col("yearmonth") == month), registry, directory)
            part = monthly.where(F.col("yearmonth") == month).drop("yearmonth")
            assert whole.exceptAll(part).count() == 0 and part.exceptAll(whole).count() == 0
