"""Parse prediction files from external systems, where the delimiter and column order vary by file."""

from pyspark.sql import DataFrame

from churnkeel.functions.delimited import (
    DELIMITERS,
    integer,
    point_decimal,
    sniff_delimiter,
    split_fields,
)
from churnkeel.functions.sql import literal
from churnkeel.plans.frames import with_columns, project
from churnkeel.schema import ID, SCORE, TARGET
from churnkeel.settings import DEFAULT_POLICY, Policy
from churnkeel.sources.lines import extract_headers, with_fields

_COLUMNS = (ID, "area", TARGET, SCORE)


def _split_by_detected_delimiter(line_expr: str) -> str:
    """Build SQL to split a line, with one branch per delimiter so each pattern is a constant compiled once."""
    when_clauses = " ".join(
        f"WHEN {literal(delimiter)} THEN {split_fields(line_expr, delimiter)}"
        for delimiter in DELIMITERS
    )
    return f"CASE delimiter {when_clauses} END"


def detect_layouts(lines_df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Detect each file's ``delimiter``, column count (``width``) and column indexes (``<column>_at``, -1 if missing)."""
    header_names = {
        name: policy.column_names.get(name, name).lower() for name in _COLUMNS
    }
    headers_df = with_columns(
        extract_headers(lines_df), delimiter=sniff_delimiter("header")
    )
    return project(
        with_columns(headers_df, names=_split_by_detected_delimiter("lower(header)")),
        "file_name",
        "delimiter",
        width="size(names)",
        **{
            f"{name}_at": f"int(array_position(names, {literal(header_names[name])})) - 1"
            for name in _COLUMNS
        },
    )


def parse_lines(lines_df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Parse non-empty lines into typed columns; fields that cannot be cast become null.

    ``status`` is 'accepted', 'header', or 'rejected' for a line with more fields than its header.
    On header rows, ``reason`` reports a missing label or score column.
    """
    field_exprs = {name: f"get(fields, {name}_at)" for name in _COLUMNS}
    label_expr = point_decimal(f"trim({field_exprs[TARGET]})")
    missing_column_checks = ", ".join(
        f"IF({name}_at < 0, 'no {name} column', NULL)" for name in (TARGET, SCORE)
    )
    records_df = with_fields(
        lines_df.filter("line_text <> ''"),
        detect_layouts(lines_df, policy),
        _split_by_detected_delimiter("line_text"),
    )
    classified_df = with_columns(
        records_df,
        status="CASE WHEN line_no = 1 THEN 'header' WHEN size(fields) > width THEN 'rejected' ELSE 'accepted' END",
    )
    return project(
        classified_df,
        "file_name",
        "line_no",
        "delimiter",
        **{
            ID: integer(f"trim({field_exprs[ID]})"),
            "area": f"nullif({field_exprs['area']}, '')",
            TARGET: f"CASE {label_expr} WHEN 0 THEN 0 WHEN 1 THEN 1 END",
            SCORE: point_decimal(f"trim({field_exprs[SCORE]})"),
        },
        reason=f"""CASE status WHEN 'header' THEN nullif(concat_ws(', ', {missing_column_checks}), '')
                   WHEN 'rejected' THEN 'more fields than the header' END""",
        line_text="IF(status = 'accepted', NULL, line_text)",
        status="status",
    )


def find_incomplete_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files that cannot be evaluated because the label or score column is missing, with the reason."""
    return parsed_df.filter("status = 'header' AND reason IS NOT NULL").select(
        "file_name", "reason"
    )
