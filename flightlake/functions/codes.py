"""Expressions over codes, statuses and registry names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status text the source writes for a flight that was flown, and for a cancelled one.
FLOWN_STATUS = "REALIZADO"
CANCELLED_STATUS = "CANCELADO"

# Texts the source writes where an airport code is absent: empty, and pandas' NaN / None.
MISSING_CODE_TEXTS = ("", "NaN", "None")

# First header field of the raw registry file; a data row holding it is a stray header.
REGISTRY_HEADER_NAME = "Razão Social"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_flown(status="status") -> Column:
    """True only for the exact flown status text (case and spaces matter)."""
    return _col(status) == F.lit(FLOWN_STATUS)


def present_code(code) -> Column:
    """True when a code is neither NULL nor one of the missing-value texts."""
    c = _col(code)
    return c.isNotNull() & ~c.isin(*MISSING_CODE_TEXTS)


def blank_to_null(value) -> Column:
    """The empty string becomes NULL; everything else is unchanged."""
    return F.nullif(_col(value), F.lit(""))


def split_once(value) -> tuple[Column, Column]:
    """Split at the first space: (text before it, text after it), untrimmed.

    With no space the second part is NULL; empty parts become NULL.
    ``'DDD  D1'`` gives ``('DDD', ' D1')``.
    """
    parts = F.split(_col(value), " ", 2)
    return blank_to_null(F.get(parts, 0)), blank_to_null(F.get(parts, 1))


def registry_icao(icao_iata="icao_iata") -> Column:
    """The ICAO part of the registry's combined code column, NULL when empty."""
    return split_once(icao_iata)[0]


def snake_case(name) -> Column:
    """Spaces become '_' and letters are lower-cased; nothing else changes."""
    return F.lower(F.replace(_col(name), F.lit(" "), F.lit("_")))
