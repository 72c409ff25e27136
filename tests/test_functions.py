import datetime

import numpy as np
import pytest

from churnkeel.functions import delimited
from churnkeel.functions.power import signed_log, yeo_johnson, yeo_johnson_from_log
from churnkeel.functions.sql import literal, quote
from churnkeel.functions.values import parse_category, format_category, week_start
from tests import brute_force


def evaluate(spark, expressions) -> list:
    return list(spark.range(1).selectExpr(*expressions).first())


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        None,
        True,
        -(2**63),
        -1e-300,
        float("inf"),
        "it's \\n ${user.name} \n %_",
        datetime.date(2025, 1, 6),
    ]
    values += [datetime.datetime(2025, 1, 6, 1, 2, 3, 4), ["a", "\U0001f4f1"]]
    assert evaluate(spark, map(literal, values)) == values


def test_quote_escapes_special_characters_in_identifiers(spark):
    assert spark.range(1).selectExpr(f"1 AS {quote('a.b `c`')}").columns == ["a.b `c`"]


def test_format_category_uses_shortest_plain_decimal_and_round_trips(spark):
    values = [
        80.0,
        49.95,
        0.0,
        1e7,
        -12345678.5,
        1e21,
        0.001,
        0.00025,
        -1.5e-12,
        0.1 + 0.2,
    ]
    texts = evaluate(
        spark, (format_category(literal(value), "double") for value in values)
    )
    assert texts == [np.format_float_positional(value, trim="0") for value in values]
    assert [parse_category(text, "double") for text in texts] == values


@pytest.mark.parametrize(
    ("category", "sql_type"),
    [
        ("80", "double"),
        ("8e1", "double"),
        ("nan", "double"),
        ("07", "bigint"),
        ("x", "int"),
    ],
)
def test_parse_category_returns_none_for_non_canonical_input(category, sql_type):
    assert parse_category(category, sql_type) is None


@pytest.mark.parametrize("power", [-30.0, 0.0, 1e-9, 0.5, 1.0, 2.0, 3.0])
def test_both_yeo_johnson_implementations_match_reference(spark, power):
    values = [-40.0, -0.5, 0.0, 0.25, 1000.0]
    expected = pytest.approx(
        brute_force.yeo_johnson(np.array(values), power).astype(float), rel=1e-9
    )
    assert evaluate(spark, (yeo_johnson(literal(x), power) for x in values)) == expected
    assert (
        evaluate(
            spark,
            (
                yeo_johnson_from_log(signed_log(literal(x)), literal(power))
                for x in values
            ),
        )
        == expected
    )


@pytest.mark.parametrize("mark", delimited.DELIMITERS)
def test_split_fields_preserves_quoted_fields_of_any_length(spark, mark):
    fields = ["", f'a{mark}"b"', " c ", '"', f'x"{mark}' * 30_000, ""]
    line = mark.join(
        '"' + field.replace('"', '""') + '"' if '"' in field else field
        for field in fields
    )
    result = spark.createDataFrame([(line,)], "line string").selectExpr(
        delimited.split_fields("line", mark)
    )
    assert result.first()[0] == fields


def test_malformed_or_out_of_range_numbers_parse_as_null(spark):
    texts = ["-12", "1,5", "1.5", "9" * 19, "9" * 400, "+1", "1\n", ""]
    assert (
        evaluate(spark, (delimited.integer(literal(text)) for text in texts))
        == [-12] + [None] * 7
    )
    doubles = evaluate(
        spark, (delimited.comma_decimal(literal(text)) for text in texts)
    )
    assert doubles == [-12.0, 1.5, None, 1e19, None, None, None, None]


def test_sniff_delimiter_breaks_ties_by_candidate_order(spark):
    headers = ["a", "a|b;c", "a|b|c,d", "a\tb"]
    assert evaluate(
        spark, (delimited.sniff_delimiter(literal(text)) for text in headers)
    ) == [",", ";", "|", "\t"]


def test_week_start_is_independent_of_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    sunday_night = literal(datetime.datetime(2025, 1, 12, 23, 59, 59))
    assert evaluate(session, [week_start(sunday_night)]) == [datetime.date(2025, 1, 6)]
