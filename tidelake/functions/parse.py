"""Strict conversion of delivered strings into typed values.

Every parser is a built-in ``Column`` expression (no Python UDF), returns null for a value it
cannot read and never raises, so it is safe under ANSI mode. A regular-expression guard in front
of ``try_cast`` keeps out forms Spark's cast would accept but the landing format does not
(``1.5d``, ``inf``, offsets, fractions of a second).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# The trailing Z is read as a UTC offset, so the result does not depend on the session zone.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"
DATE_FORMAT = "yyyy-MM-dd"
TRUE_TOKENS = ("true", "1")
FALSE_TOKENS = ("false", "0")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c) -> Column:
    """Empty string becomes null; whitespace is kept."""
    return F.nullif(_col(c), F.lit(""))


def is_present(c) -> Column:
    """Non-null and non-empty (a blank of spaces counts as present)."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def parse_int(c, type_name: str = "int") -> Column:
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast(type_name))


def parse_double(c) -> Column:
    c = _col(c)
    return F.when(c.rlike(DOUBLE_PATTERN), c.try_cast("double"))


def parse_boolean(c) -> Column:
    low = F.lower(_col(c))
    return F.when(low.isin(*TRUE_TOKENS), F.lit(True)).when(low.isin(*FALSE_TOKENS), F.lit(False))


def parse_timestamp(c) -> Column:
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT)))


def parse_date(c) -> Column:
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, DATE_FORMAT))


def parse_as(c, type_name: str) -> Column:
    """Typed value of a delivered string; null when empty or unparseable."""
    if type_name == "string":
        return empty_to_null(c)
    if type_name in ("int", "long"):
        return parse_int(c, type_name)
    if type_name == "double":
        return parse_double(c)
    if type_name == "boolean":
        return parse_boolean(c)
    if type_name == "timestamp":
        return parse_timestamp(c)
    if type_name == "date":
        return parse_date(c)
    raise ValueError(f"unsupported field type {type_name!r}")


def format_timestamp(c) -> Column:
    """Render a timestamp in the landing format, in UTC."""
    return F.date_format(F.to_utc_timestamp(_col(c), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
