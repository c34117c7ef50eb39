"""Raw airline registry files: ';'-separated text with a header line.

Files are read whole (one row per file) so that every line keeps its number;
lines are then exploded and split with built-in string and array functions.
Fields may be quoted with '"', holding ';' and '""' for one quote. Quotes are
removed and edge spaces kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions import REGISTRY_HEADER_NAME, snake_case

BOM = "﻿"
SEP = ";"
# One field after a separator: quoted from its first to its last character, or up to the next separator.
_FIELD = ';("(?:[^"]|"")*+"(?=;|$)|[^;]*)'

# Header of a well-formed raw registry file once snake-cased, in file order.
EXPECTED_HEADER = ["razão_social", "cnpj", "atividades_aéreas", "endereço_sede", "telefone",
                   "e-mail", "decisão_operacional", "data_decisão_operacional",
                   "validade_operacional", "icao_iata"]

# Column names of the registry table, bound to the raw fields by position.
RAW_REGISTRY_COLUMNS = ["legal_name", "tax_id", "activities", "address", "phone", "email",
                        "permit", "permit_date", "permit_expiry", "icao_iata"]


def split_fields(line: Column) -> Column:
    """The line's fields in order, unquoted."""
    raw = F.regexp_extract_all(F.concat(F.lit(SEP), line), F.lit(_FIELD), 1)

    def unquote(f):
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.substring(f, F.lit(2), F.length(f) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(raw, unquote)


def _without_bom(content: Column) -> Column:
    return F.regexp_replace(content, "^" + BOM, "")


def header_fields(content: Column) -> Column:
    """Fields of the first line, after one BOM and a trailing CR are dropped."""
    first = F.substring_index(_without_bom(content), "\n", 1)
    return F.split(F.regexp_replace(first, "\r$", ""), SEP, -1)


def header_names(files: DataFrame) -> DataFrame:
    """One row per header field of each file: position, raw and snake-cased name."""
    return (files.select("file_name", F.posexplode(header_fields(F.col("content")))
                         .alias("_pos", "raw_name"))
            .select("file_name", (F.col("_pos") + 1).cast("int").alias("position"),
                    "raw_name", snake_case(F.col("raw_name")).alias("column_name")))


def header_is_expected(content: Column) -> Column:
    """True when the snake-cased header equals the registry's expected header."""
    names = F.transform(header_fields(content), lambda n: snake_case(n))
    return F.array_join(names, SEP) == F.lit(SEP.join(EXPECTED_HEADER))


def parse_lines(files: DataFrame, key: str = "yearmonthday") -> DataFrame:
    """One row per non-empty line after the header, with fields and a width flag.

    ``files`` has ``file_name``, the period ``key`` and ``content``.
    ``line_number`` counts every line of the file from 1, blank ones included.
    """
    body = _without_bom(F.col("content"))
    width = F.size(header_fields(F.col("content")))
    lines = files.select("file_name", key, width.alias("_width"),
                         F.posexplode(F.split(body, "\n", -1)).alias("_pos", "_line"))
    line = F.regexp_replace(F.col("_line"), "\r$", "")
    fields = split_fields(line)
    return (lines.where((F.col("_pos") > 0) & (line != ""))
            .select("file_name", key, (F.col("_pos") + 1).cast("int").alias("line_number"),
                    fields.alias("fields"),
                    (F.size(fields) != F.col("_width")).alias("corrupt")))


def unexpected_headers(files: DataFrame) -> DataFrame:
    """Files whose header is not the expected one (such as two columns swapped)."""
    return (files.where(~header_is_expected(F.col("content")))
            .select("file_name", F.array_join(header_fields(F.col("content")), SEP)
                    .alias("header")))


def bind_by_position(df: DataFrame, names: list[str]) -> DataFrame:
    """Apply a table's column names by position, whatever the input calls them."""
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, got {len(df.columns)}: {df.columns}")
    return df.toDF(*names)


def registry_rows(lines: DataFrame, key: str = "yearmonthday") -> DataFrame:
    """Data lines of full width bound to the registry's columns; stray headers dropped."""
    n = len(RAW_REGISTRY_COLUMNS)
    ok = lines.where((F.size("fields") == n) & (F.get(F.col("fields"), 0) != REGISTRY_HEADER_NAME))
    positional = ok.select(*[F.get(F.col("fields"), i).alias(f"_f{i}") for i in range(n)], key)
    return bind_by_position(positional, RAW_REGISTRY_COLUMNS + [key])


# Reference statement for DuckDB: each raw registry file's header names, snake-cased.
SNAKE_CASE_REGISTRY_HEADERS_SQL = r"""
WITH f AS (
  SELECT file_name,
         regexp_replace(split_part(CASE WHEN starts_with(content, chr(65279))
                                        THEN substr(content, 2) ELSE content END, chr(10), 1),
                        '\r$', '') AS header
  FROM registry_files)
SELECT file_name, CAST(generate_subscripts(string_split(header, ';'), 1) AS INTEGER) AS position,
       unnest(string_split(header, ';')) AS raw_name,
       lower(replace(unnest(string_split(header, ';')), ' ', '_')) AS column_name
FROM f
"""
