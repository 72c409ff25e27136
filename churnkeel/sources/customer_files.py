"""Parse and validate the carrier's customer files (semicolon-delimited, decimal commas, any column order)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from churnkeel.functions.delimited import (
    comma_decimal,
    has_value,
    integer,
    split_fields,
)
from churnkeel.functions.sql import literal, is_in, quote
from churnkeel.plans.frames import aggregate, collect_at_most, with_columns, project
from churnkeel.plans.joins import lookup_join
from churnkeel.schema import ALL_FEATURES, CUSTOMERS, ID, SCORE, TARGET, Schema
from churnkeel.sources.lines import extract_headers, with_fields

DELIMITER = ";"
IS_CSV = "endswith(lower(file_name), '.csv')"
MAX_EXTRA_COLUMNS = 1000

_FIELDS = split_fields("line_text", DELIMITER)
_IS_DATA = "(line_no > 1 AND line_text <> '')"
_PARSERS = {"bigint": integer, "double": comma_decimal}
# Names reserved for columns added during parsing and scoring.
_RESERVED_NAMES = (
    *(
        "",
        "file_name",
        "line_no",
        "line_text",
        "fields",
        "places",
        "width",
        "reason",
        "status",
        "load_no",
        "part",
    ),
    *("batch_name", "run", "run_id", SCORE, "prediction", "model_version", "scored_at"),
)


def parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's original column names (``written``), lowercase ``names`` and aliases (``labels``).

    An alias is the lowercase name, suffixed with its position if the name is empty, duplicated or reserved.
    """
    headers_df = project(
        extract_headers(lines_df),
        "file_name",
        written=split_fields("header", DELIMITER),
    )
    has_collision = (
        f"{is_in('name', _RESERVED_NAMES)} OR array_position(names, name) <= i"
    )
    normalized_df = with_columns(
        headers_df, names="transform(written, name -> lower(name))"
    )
    return with_columns(
        normalized_df,
        labels=f"transform(names, (name, i) -> IF({has_collision}, concat(name, '_', i + 1), name))",
    )


def extend_schema(schema: Schema, headers_df: DataFrame) -> Schema:
    """Append undeclared header ``labels`` to the schema as string columns so that parsing drops no columns."""
    extra_df = (
        project(headers_df, label="explode(labels)")
        .filter(f"NOT {is_in('label', map(str.lower, schema))}")
        .distinct()
    )
    extra_columns = sorted(
        row.label
        for row in collect_at_most(extra_df, MAX_EXTRA_COLUMNS, "undeclared columns")
    )
    return {**schema, **dict.fromkeys(extra_columns, "string")}


def _with_field_positions(
    lines_df: DataFrame, columns: Sequence[str], file_filter_df: DataFrame | None = None
) -> DataFrame:
    """Add ``fields``, the header's column count (``width``) and the indices of ``columns`` (``places``, -1 if absent)."""
    names_literal = literal([name.lower() for name in columns])
    layouts_df = project(
        parse_headers(lines_df),
        "file_name",
        width="size(names)",
        places=f"transform(CAST({names_literal} AS array<string>), name -> int(array_position(labels, name)) - 1)",
    )
    return with_fields(
        lines_df,
        (
            layouts_df
            if file_filter_df is None
            else layouts_df.join(file_filter_df, "file_name", "left_semi")
        ),
        _FIELDS,
    )


def parse_lines(
    lines_df: DataFrame,
    schema: Schema = CUSTOMERS,
    required: str | None = ID,
    file_filter_df: DataFrame | None = None,
) -> DataFrame:
    """Parse lines into typed columns with a validation status.

    If ``file_filter_df`` is given, only files listed in its ``file_name`` column are parsed.

    ``status`` is 'header', 'empty', 'rejected' or 'accepted'. A line is rejected if it has more
    fields than its header, a numeric field that cannot be parsed as its type, or no value for
    ``required``. Rejected lines retain their ``line_text`` and include a ``reason``. Missing
    columns and missing trailing fields are null.
    """
    field_exprs = {name: f"get(fields, places[{i}])" for i, name in enumerate(schema)}
    numeric_columns = [
        name for name, sql_type in schema.items() if sql_type in _PARSERS
    ]
    value_exprs = {
        name: f"IF({has_value(expr)}, {expr}, NULL)"
        for name, expr in field_exprs.items()
    }
    value_exprs |= {
        name: _PARSERS[schema[name]](f"trim({field_exprs[name]})")
        for name in numeric_columns
    }
    fields_df = _with_field_positions(lines_df, list(schema), file_filter_df)
    typed_df = project(fields_df, *fields_df.columns, **value_exprs)

    rejection_rules = {"size(fields) > width": "more fields than the header"}
    for name in numeric_columns:
        rejection_rules[
            f"{quote(name)} IS NULL AND {has_value(f'trim({field_exprs[name]})')}"
        ] = f"{name} is no {schema[name]}"
    if required:
        rejection_rules[f"{quote(required)} IS NULL"] = f"no {required}"
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(reason)}"
        for condition, reason in rejection_rules.items()
    )
    validated_df = with_columns(
        typed_df, reason=f"CASE WHEN NOT {_IS_DATA} THEN NULL {when_clauses} END"
    )
    return project(
        validated_df,
        "file_name",
        "line_no",
        *schema,
        "reason",
        line_text="IF(reason IS NOT NULL, line_text, NULL)",
        status="""CASE WHEN line_no = 1 THEN 'header' WHEN line_text = '' THEN 'empty'
                  WHEN reason IS NOT NULL THEN 'rejected' ELSE 'accepted' END""",
    )


def accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted rows with their typed columns, file name and line number."""
    return parsed_df.filter("status = 'accepted'").drop("status", "reason", "line_text")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("status = 'rejected'").select(
        "file_name", "line_no", "reason", "line_text"
    )


def line_counts(parsed_df: DataFrame) -> DataFrame:
    """Count accepted, rejected and empty lines per file, excluding the header."""
    return aggregate(
        parsed_df,
        ["file_name"],
        accepted="count_if(status = 'accepted')",
        rejected="count_if(status = 'rejected')",
        empty_lines="count_if(status = 'empty')",
    )


def parse_measure_values(
    lines_df: DataFrame, numeric_columns: Sequence[str]
) -> DataFrame:
    """Parse the ``numeric_columns`` present in each file into long format (``file_name``, ``slot``, ``value``).

    Fields are parsed independently: a malformed field becomes null without invalidating its line.
    Headers and lines with too many fields yield only nulls, so files without data still appear in the result.
    """
    cells_df = _with_field_positions(lines_df, numeric_columns).selectExpr(
        "file_name",
        f"IF({_IS_DATA} AND size(fields) <= width, fields, NULL) AS fields",
        "posexplode(places) AS (slot, place)",
    )
    return project(
        cells_df.filter("place >= 0"),
        "file_name",
        "slot",
        value=comma_decimal("trim(get(fields, place))"),
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits all values, per file and column.

    All-null columns default to double. Lines with more fields than the header are ignored.
    """
    records_df = _with_field_positions(lines_df, []).filter(
        f"{_IS_DATA} AND size(fields) <= width"
    )
    cells_df = records_df.selectExpr(
        "file_name",
        "posexplode(concat(fields, array_repeat('', width - size(fields)))) AS (place, field)",
    )
    cell_types_df = project(
        with_columns(cells_df, field="trim(field)"),
        "file_name",
        "place",
        kind=f"""CASE WHEN NOT {has_value("field")} THEN NULL WHEN {integer("field")} IS NOT NULL THEN 0
                 WHEN {comma_decimal("field")} IS NOT NULL THEN 1 ELSE 2 END""",
    )
    stats_df = aggregate(
        cell_types_df,
        ["file_name", "place"],
        cells="count(*)",
        filled="count(kind)",
        widest="max(kind)",
    )
    columns_df = parse_headers(lines_df).selectExpr(
        "file_name", "posexplode(written) AS (place, column_name)"
    )
    return project(
        columns_df.join(stats_df, ["file_name", "place"], "left"),
        "file_name",
        column_no="place + 1",
        column_name="column_name",
        value_count="coalesce(filled, 0)",
        null_count="coalesce(cells - filled, 0)",
        inferred_type="array('bigint', 'double', 'string')[coalesce(widest, 1)]",
    )


def parse_inferred_fields(lines_df: DataFrame) -> DataFrame:
    """Parse all fields into long format, storing each in the value column for its column's inferred type.

    Types are inferred per file. Empty lines and lines with too many fields are dropped; short lines are padded with nulls.
    """
    columns_expr = (
        "sort_array(collect_list(struct(column_no, column_name, inferred_type)))"
    )
    schemas_df = aggregate(
        infer_column_types(lines_df), ["file_name"], columns=columns_expr
    )
    records_df = _with_field_positions(lines_df, []).filter(
        f"{_IS_DATA} AND size(fields) <= width"
    )
    cells_df = lookup_join(records_df, schemas_df, ["file_name"]).selectExpr(
        "file_name", "line_no", "fields", "inline(columns)"
    )
    value_exprs = {
        sql_type: parse("trim(field)") for sql_type, parse in _PARSERS.items()
    }
    value_exprs["string"] = f"IF({has_value('trim(field)')}, field, NULL)"
    return project(
        with_columns(cells_df, field="get(fields, column_no - 1)"),
        *("file_name", "line_no", "column_no", "column_name", "inferred_type"),
        **{
            f"{sql_type}_value": f"IF(inferred_type = '{sql_type}', {expr}, NULL)"
            for sql_type, expr in value_exprs.items()
        },
    )


def parse_inferred(lines_df: DataFrame, schema: Schema) -> DataFrame:
    """Parse all columns of a single file with :func:`parse_lines`, inferring types not declared in ``schema``."""
    aliases = parse_headers(lines_df).first().labels
    declared_names = {name.lower(): name for name in schema}
    inferred_types = dict(
        infer_column_types(lines_df).select("column_no", "inferred_type").collect()
    )
    names = (declared_names.get(alias, alias) for alias in aliases)
    return parse_lines(
        lines_df,
        {name: schema.get(name, inferred_types[i]) for i, name in enumerate(names, 1)},
        required=None,
    )


def validate_files(
    lines_df: DataFrame,
    features: Sequence[str] = ALL_FEATURES.names,
    known_columns: Sequence[str] = tuple(CUSTOMERS),
) -> DataFrame:
    """Validate each file for scoring: check its format and report its row count and missing or extra columns.

    ``status`` is the first match among 'unsupported', 'missing_features', 'empty' and 'ok'.
    """
    row_counts_df = aggregate(
        lines_df, ["file_name"], rows_loaded=f"count_if({_IS_DATA})"
    )
    missing_features_expr = (
        f"array_except(CAST({literal(features)} AS array<string>), names)"
    )
    validated_df = with_columns(
        parse_headers(lines_df).join(row_counts_df, "file_name"),
        missing_features=f"array_join(sort_array({missing_features_expr}), ',')",
    )
    return project(
        validated_df,
        "file_name",
        status=validation_status_expr("file_name"),
        rows_loaded="rows_loaded",
        has_target=f"array_contains(names, {literal(TARGET)})",
        missing_features="missing_features",
        extra_columns=f"array_join(sort_array(array_except(names, {literal(known_columns)})), ',')",
    )


def validation_status_expr(file_name_expr: str) -> str:
    """Build the SQL expression for the :func:`validate_files` ``status``, using ``file_name_expr`` as the file name."""
    return f"""CASE WHEN NOT endswith(lower({file_name_expr}), '.csv') THEN 'unsupported'
               WHEN missing_features <> '' THEN 'missing_features' WHEN rows_loaded = 0 THEN 'empty' ELSE 'ok' END"""
