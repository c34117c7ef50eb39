"""Raw file readers and partition writers on small files built by the tests.

All file contents below are made up for the test.
"""

import os

import pytest
from pyspark.sql import functions as F

from flightlake.sources import lake, registry_text

BOM = "﻿"


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(text.encode("utf-8"))


HEADER = ("Razão Social;CNPJ;Atividades Aéreas;Endereço Sede;Telefone;E-Mail;Decisão Operacional;"
          "Data Decisão Operacional;Validade Operacional;ICAO IATA")


def test_registry_lines_quotes_crlf_and_width(spark, scratch):
    good = 'Alfa;1;"voo; carga";Rua "A";;a@x;Ok;01/01/2000;01/01/2030;AAA A1'
    quoted = '"Beta ""B""";2;x;y;z;e;Ok;d;e;BBB'
    short = "Gama;3;x"
    text = BOM + HEADER + "\r\n" + good + "\r\n\r\n" + HEADER + "\r\n" + quoted + "\r\n" + short + "\r\n\r\n"
    write(scratch, "RAW/air_cia/yearmonthday=20220101/f.csv", text)
    files = lake.read_whole_files(spark, f"{scratch}/RAW/air_cia", "yearmonthday")
    assert files.where(registry_text.header_is_expected(F.col("content"))).count() == 1
    lines = {r["line_number"]: r for r in registry_text.parse_lines(files).collect()}
    assert sorted(lines) == [2, 4, 5, 6]
    assert lines[2]["fields"][2] == "voo; carga" and lines[2]["fields"][3] == 'Rua "A"'
    assert lines[5]["fields"][0] == 'Beta "B"'
    assert lines[6]["corrupt"] is True and lines[2]["corrupt"] is False
    bound = registry_text.registry_rows(registry_text.parse_lines(files)).collect()
    assert [r["legal_name"] for r in bound] in (["Alfa", 'Beta "B"'], ['Beta "B"', "Alfa"])
    assert {r["phone"] for r in bound} == {"", "z"}


def test_swapped_header_is_reported(spark, scratch):
    swapped = HEADER.replace("CNPJ;Atividades Aéreas", "Atividades Aéreas;CNPJ")
    write(scratch, "RAW/air_cia/yearmonthday=20220102/g.csv", swapped + "\nA;b;c;d;e;f;g;h;i;j\n")
    files = lake.read_whole_files(spark, f"{scratch}/RAW/air_cia", "yearmonthday")
    assert [r["file_name"] for r in registry_text.unexpected_headers(files).collect()] == [
        "RAW/air_cia/yearmonthday=20220102/g.csv"]
    bound = registry_text.registry_rows(registry_text.parse_lines(files)).first()
    assert (bound["tax_id"], bound["activities"]) == ("b", "c")


def test_bind_rejects_wrong_width(spark):
    df = spark.createDataFrame([("a", "b")], "x string, y string")
    with pytest.raises(ValueError):
        registry_text.bind_by_position(df, ["only_one"])


def test_partition_writes_replace_only_their_period(spark, scratch):
    df = spark.createDataFrame([(1, 202201), (2, 202202)], "x int, yearmonth int")
    lake.write_partitions(df, scratch + "/t", "yearmonth")
    lake.write_partitions(spark.createDataFrame([(3, 202202)], "x int, yearmonth int"),
                          scratch + "/t", "yearmonth")
    got = sorted(tuple(r) for r in spark.read.parquet(scratch + "/t").collect())
    assert got == [(1, 202201), (3, 202202)]
    with pytest.raises(lake.EmptyPeriodError):
        lake.write_partitions(df.where("x > 10"), scratch + "/t", "yearmonth")
    assert spark.read.parquet(scratch + "/t").count() == 2


def test_scan_partition_fails_naming_the_period(spark):
    df = spark.createDataFrame([(1, 202201)], "x int, yearmonth int")
    assert lake.scan_partition(df, "yearmonth", 202201).count() == 1
    with pytest.raises(lake.EmptyPeriodError, match="202112"):
        lake.scan_partition(df, "yearmonth", 202112)


def test_latest_partition_by_key_not_arrival(spark):
    df = spark.createDataFrame([(1, 202112, 9), (2, 202201, 1), (3, 202201, 2)],
                               "x int, yearmonth int, arrived int")
    assert sorted(r.x for r in lake.scan_latest_partition(df, "yearmonth").collect()) == [2, 3]


def test_read_delimited_flags_ragged_rows(spark, scratch):
    # Made-up registry-like text: BOM, CRLF, a quoted separator, one short and one long row.
    write(scratch, "d/f.csv", BOM + 'a;b;c\r\n1;"x;y";3\r\n4;5\r\n6;7;8;9\r\n10;11;12\r\n')
    df = lake.read_delimited(spark, f"{scratch}/d", ["a", "b", "c"]).cache()
    rows = {r.a: r for r in df.collect()}
    assert rows["1"].b == "x;y" and rows["1"][lake.CORRUPT_COLUMN] is None
    assert rows["10"].c == "12" and rows["10"][lake.CORRUPT_COLUMN] is None
    assert rows["4"][lake.CORRUPT_COLUMN] is not None
    assert rows["6"][lake.CORRUPT_COLUMN] is not None
    assert sorted(rows) == ["1", "10", "4", "6"]


def test_read_key_list(spark, scratch):
    write(scratch, "k/codes.csv", "All_ICAOS\nSBGR\nSBSP\nSBGR\n")
    assert sorted(r.icao for r in lake.read_key_list(spark, f"{scratch}/k").collect()) == ["SBGR", "SBSP"]


def test_load_summary_over_a_partitioned_lake(spark, sf001, scratch):
    from flightlake import jobs
    from flightlake.operators.flights import load_summary
    lake.write_partitions(jobs._flights(spark, sf001), f"{scratch}/vra", "yearmonth")
    stored = spark.read.parquet(f"{scratch}/vra")
    rows = {r.yearmonth: r for r in load_summary(stored).collect()}
    assert len(rows) == 24
    assert sum(r.row_count for r in rows.values()) == stored.count()
    assert all(r.input_bytes > 0 and r.column_count == 15 for r in rows.values())


def test_stray_quotes_do_not_merge_fields(spark):
    lines = {'a"b;c': ['a"b', "c"], '"a;b";"c ""d""";': ["a;b", 'c "d"', ""], '"a"b;c': ['"a"b', "c"], "": [""]}
    got = spark.createDataFrame([(k,) for k in lines], "line string").select(
        "line", registry_text.split_fields(F.col("line")).alias("f")).collect()
    assert {r.line: r.f for r in got} == lines


def test_names_of_files_are_decoded(spark):
    got = spark.sql("select 'file:/lake/raw/vra/yearmonth=202101/a%20b+c.json' as p").select(lake.relative_name(F.col("p"))).first()[0]
    assert got == "raw/vra/yearmonth=202101/a b+c.json"


def test_empty_period_writes_are_refused_and_leave_data(spark, scratch):
    rows = spark.createDataFrame([(1, 202101)], "a int, yearmonth int")
    lake.write_partitions(rows, f"{scratch}/t", "yearmonth")
    with pytest.raises(lake.EmptyPeriodError):
        lake.write_partitions(rows.where("a > 1"), f"{scratch}/t", "yearmonth")
    assert spark.read.parquet(f"{scratch}/t").count() == 1
