"""Helpers for quoting identifiers and escaping literals in SQL strings.

Expressions spanning fifty columns are built as SQL strings because a single parse in the JVM is far
cheaper than thousands of ``Column`` calls through Py4J.
"""

import datetime
import math
from collections.abc import Iterable

from churnkeel.schema import Schema

# Escape dollar signs so that Spark does not apply variable substitution to ``${...}`` in data.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    return [quote(name) for name in names]


def literal(value: object) -> str:
    """Convert a Python scalar, date or sequence to a SQL literal of the matching type."""
    match value:
        case None:
            return "NULL"
        case bool():
            return str(value).lower()
        case int():
            return f"({value}L)"
        case float():
            return (
                f"({float(value)!r}D)"
                if math.isfinite(value)
                else f"double('{float(value)}')"
            )
        case str():
            return f"'{value.translate(_STRING_ESCAPES)}'"
        case datetime.datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
        case datetime.date():
            return f"DATE '{value.isoformat()}'"
        case list() | tuple() | range():
            return array(literal(item) for item in value)
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def struct(items: Iterable[str]) -> str:
    return f"struct({', '.join(items)})"


def is_in(value: str, options: Iterable[object]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``options`` is empty."""
    in_list = ", ".join(map(literal, options))
    return f"({value} IN ({in_list}))" if in_list else "false"


def total(terms: Iterable[str]) -> str:
    """Sum the terms as a balanced expression tree to avoid deep nesting."""
    terms = list(terms)
    if len(terms) <= 1:
        return terms[0] if terms else "0"
    middle = len(terms) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"


def ratio(numerator: str, denominator: str, default: str | None = None) -> str:
    """Divide in double precision, returning null (or ``default``, if given) when the result is undefined."""
    quotient = f"try_divide(double({numerator}), double({denominator}))"
    return quotient if default is None else f"coalesce({quotient}, {default})"


def partition_by(columns: Iterable[str]) -> str:
    """Build a window's ``PARTITION BY`` clause, or an empty string if there are no columns."""
    column_list = ", ".join(quote_all(columns))
    return f"PARTITION BY {column_list}" if column_list else ""


def ddl(schema: Schema) -> str:
    return ", ".join(f"{quote(name)} {sql_type}" for name, sql_type in schema.items())
