"""Helpers for missing values, category formatting and dates."""

import datetime
import math
from collections.abc import Sequence

import numpy as np

from churnkeel.functions.sql import literal, quote

FRACTIONAL_TYPES = ("double", "float")
INTEGRAL_TYPES = ("bigint", "int", "smallint", "tinyint")

_TRAILING_ZEROS = r"(?<!\.)0+\z"


def is_fractional(sql_type: str) -> bool:
    return sql_type in FRACTIONAL_TYPES or sql_type.startswith("decimal")


def is_numeric(sql_type: str) -> bool:
    return is_fractional(sql_type) or sql_type in INTEGRAL_TYPES


def common_type(sql_type: str) -> str:
    """Return the widened type (double, bigint or string) used to compare values of ``sql_type``."""
    return (
        "double"
        if is_fractional(sql_type)
        else "bigint" if sql_type in INTEGRAL_TYPES else "string"
    )


def present(name: str, sql_type: str) -> str:
    """Normalize NaN to null so that missing values have a single representation."""
    return (
        f"nanvl({quote(name)}, NULL)" if sql_type in FRACTIONAL_TYPES else quote(name)
    )


def number(name: str) -> str:
    """Cast a numeric column to double, replacing NaN with null."""
    return f"nanvl(double({quote(name)}), NULL)"


def format_category(value: str, sql_type: str) -> str:
    """Format a value as a category string.

    Strings are unchanged and integers are cast to string. Fractional values use the shortest
    positional notation with at least one decimal place (``49.95``, ``80.0``, never ``1.0E7``).
    """
    if not is_fractional(sql_type):
        return f"string({value})"
    as_double = f"(double({value}) + 0D)"
    # Casting uses scientific notation for very large and very small numbers; 340 decimal places fit any double.
    positional = f"regexp_replace(format_string('%.340f', {as_double}), {literal(_TRAILING_ZEROS)}, '')"
    return f"IF(abs({as_double}) >= 1E7 OR (abs({as_double}) < 1E-3 AND {as_double} <> 0), {positional}, string({as_double}))"


def parse_category(category: str, sql_type: str) -> str | int | float | None:
    """Return the ``sql_type`` value that formats as ``category``, or None if there is no such value."""
    try:
        if is_fractional(sql_type):
            float_value = float(category) + 0.0
            round_trips = (
                math.isfinite(float_value)
                and np.format_float_positional(float_value, trim="0") == category
            )
            return float_value if round_trips else None
        if sql_type in INTEGRAL_TYPES:
            int_value = int(category)
            return (
                int_value
                if str(int_value) == category and -(2**63) <= int_value < 2**63
                else None
            )
    except ValueError:
        return None
    return category


def category_index(name: str, sql_type: str, categories: Sequence[str]) -> str:
    """Return the 1-based index of the column's value in ``categories``; 0 if unseen, null if missing.

    Categories are parsed into the column's type once to avoid per-row string formatting.
    """
    comparison_type = common_type(sql_type)
    category_array = literal(
        [parse_category(category, sql_type) for category in categories]
    )
    value = f"{comparison_type}({present(name, sql_type)})"
    return f"int(array_position(CAST({category_array} AS array<{comparison_type}>), {value}))"


def week_start(timestamp: str) -> str:
    """Truncate a date or timezone-naive timestamp to the Monday of its week."""
    return f"trunc(date({timestamp}), 'week')"


def utc_now() -> datetime.datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
