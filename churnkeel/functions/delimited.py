"""SQL expressions for parsing fields and numbers from delimited text."""

import re

from churnkeel.functions.sql import literal, is_in

# Tokens treated as null in incoming customer files.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")
# Supported delimiters for prediction files, in order of preference.
DELIMITERS = (",", ";", "\t", "|")

_INTEGER = r"\A-?[0-9]+\z"
_COMMA_DECIMAL = r"\A-?[0-9]+(,[0-9]+)?\z"
_POINT_DECIMAL = r"\A[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
_BYTE_ORDER_MARK = "\\A\ufeff"


def strip_byte_order_mark(line: str) -> str:
    return f"regexp_replace({line}, {literal(_BYTE_ORDER_MARK)}, '')"


def split_fields(line: str, delimiter: str) -> str:
    """Split a line into an array of fields, stripping enclosing quotes and unescaping doubled quotes.

    Lines without quotes use a plain split. The quantifiers are possessive so that long fields
    cannot overflow the regex stack.
    """
    delimiter_pattern = re.escape(delimiter)
    field_pattern = f'("(?:[^"]++|"")*+"|[^{delimiter_pattern}]*+){delimiter_pattern}'
    raw_fields = f"regexp_extract_all(concat({line}, {literal(delimiter)}), {literal(field_pattern)}, 1)"
    unquoted = (
        """IF(f LIKE '"%"', replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return (
        f"""IF(contains({line}, '"'), transform({raw_fields}, f -> {unquoted}),"""
        f" split({line}, {literal(delimiter_pattern)}, -1))"
    )


def sniff_delimiter(header: str) -> str:
    """Return the most frequent delimiter in a header line."""
    lengths = ", ".join(
        f"length(replace({header}, {literal(delimiter)}, ''))"
        for delimiter in DELIMITERS
    )
    return f"element_at({literal(DELIMITERS)}, int(array_position(array({lengths}), least({lengths}))))"


def has_value(field: str) -> str:
    """Check that a field is neither null nor a null token."""
    return f"coalesce(NOT {is_in(field, NULL_TOKENS)}, false)"


def _finite_or_null(value: str) -> str:
    """Replace non-finite values with null. Modulo infinity preserves finite values and turns infinities into NaN."""
    return f"nanvl({value} % double('inf'), NULL)"


def integer(field: str) -> str:
    """Parse digits with an optional minus sign as a bigint; null on invalid input or 64-bit overflow."""
    return f"IF({field} RLIKE {literal(_INTEGER)}, try_cast({field} AS bigint), NULL)"


def comma_decimal(field: str) -> str:
    """Parse a number with an optional decimal comma as a double; null on invalid input."""
    parsed = _finite_or_null(f"try_cast(replace({field}, ',', '.') AS double)")
    return f"IF({field} RLIKE {literal(_COMMA_DECIMAL)}, {parsed}, NULL)"


def point_decimal(field: str) -> str:
    """Parse a finite number with an optional decimal point and exponent as a double; null on invalid input."""
    parsed = _finite_or_null(f"try_cast({field} AS double)")
    return f"IF({field} RLIKE {literal(_POINT_DECIMAL)}, {parsed}, NULL)"
