"""The daily registry job on small files made up for these tests: missing days, bad headers, bad lines, reruns."""

import pytest

from flightlake.operators.lookup import RecordedFetcher
from flightlake.plans import installation
from flightlake.sources.lake import EmptyPeriodError

HEADER = ("Razão Social;CNPJ;Atividades Aéreas;Endereço Sede;Telefone;E-Mail;Decisão Operacional;"
          "Data Decisão Operacional;Validade Operacional;ICAO IATA")


def line(name, codes):
    return f"{name};1;a,b;Rua 1;2;x@y;3;01/02/2020;01/02/2030;{codes}"


GOOD = f"﻿{HEADER}\r\n{line('Azul  ', 'AZU AD')}\r\n{HEADER}\r\n{line('Azul  ', 'AZU AD')}\r\n;short\r\n" + \
       line('"Linhas; ""Sul"""', "LSU") + "\r\n\r\n" + line("Nova", " N1") + ";more\r\n"
SWAPPED = HEADER.replace("Razão Social;CNPJ", "CNPJ;Razão Social") + "\n" + line("Outra", "OUT O1")


@pytest.fixture
def files(spark):
    def make(rows):
        return spark.createDataFrame([(f"RAW/air_cia/{day}-{i}.csv", day, text) for i, (day, text) in enumerate(rows)],
                                     "file_name string, yearmonthday int, content string")
    return make


EXPECTED = [(20220228, "Azul  ", "AZU", "AD"), (20220228, "Azul  ", "AZU", "AD"), (20220228, 'Linhas; "Sul"', "LSU", None)]


def test_a_new_lake_has_its_tables_and_both_reports(spark, files, scratch):
    record = '{"ICAOEmpresaAérea": "AZU", "NúmeroVoo": "0001", "ICAOAeródromoOrigem": "SBAA", ' \
             '"ICAOAeródromoDestino": "SBBB", "SituaçãoVoo": "REALIZADO"}'
    raw = spark.createDataFrame([("RAW/vra/yearmonth=202201/a.json", 202201, f"[{record}, {record}]")],
                                "file_name string, yearmonth int, content string")
    directory = spark.createDataFrame([("SBAA", "AAA", "Norte", "c", "PA", 20220101)],
                                      "icao string, iata string, name string, county string, state string, yearmonthday int")
    answers = spark.createDataFrame([("SBBB", 200, '{"name": "Sul", "state": "RS"}')],
                                    "icao string, recorded_status int, recorded_body string")
    database = "lake_" + scratch.rsplit("-", 1)[1].lower()
    installation.build_lake(raw, files([(20220228, GOOD)]), directory, RecordedFetcher(), "2022-03-01T00:00:00Z",
                            scratch + "/lake", database, prepare=lambda codes: codes.join(answers, "icao", "left"))
    top = spark.table(f"{database}.top_route_per_airline").collect()
    assert [tuple(r) for r in top] == [("Azul  ", "SBAA", "Norte", "PA", "SBBB", "Sul", "RS")]
    leading = spark.table(f"{database}.leading_airline_per_airport").collect()
    assert [tuple(r) for r in leading] == [("Norte", "SBAA", "Azul  ", 2, None, None)]
