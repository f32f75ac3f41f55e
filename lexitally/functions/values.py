"""Column expressions for handling missing or invalid values and for strict numeric parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, floor, isnan, unix_seconds, when
from pyspark.sql.types import DataType, FractionalType, IntegralType

# Value used to impute missing passenger ages.
DEFAULT_AGE = 23

INTEGER_PATTERN = "-?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def is_missing(number: Column) -> Column:
    """Return whether a number is null or NaN."""
    return number.isNull() | isnan(number)


def or_default(number: Column, default: float) -> Column:
    """Replace null and NaN values with ``default``."""
    return when(is_missing(number), default).otherwise(number)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, this rejects a trailing line separator."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(line: Column) -> Column:
    """Return whether a line is null, empty or only spaces and tabs."""
    return line.isNull() | is_full_match(line, r"[ \t]*+")


def try_cast_strict(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, returning null if it is invalid for that type.

    Numbers must use plain decimal notation. Spark's cast alone would also accept padding, exponents and ``NaN``.
    """
    value = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return when(is_full_match(text, INTEGER_PATTERN), value)
    if isinstance(data_type, FractionalType):
        return when(is_full_match(text, DECIMAL_PATTERN), value)
    return value


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / (24 * 60 * 60)).cast("int")
    )
