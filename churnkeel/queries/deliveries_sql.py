"""DuckDB reference SQL for the file ingestion and dataset queries."""

from churnkeel.queries.common_sql import (
    FILE_HEADERS,
    FILE_RECORDS,
    NULL_TOKENS,
    PARSED_LINES,
    clean_column,
    fields,
)
from churnkeel.schema import ALL_FEATURES, CUSTOMERS

CUSTOMER_CSV_INGEST = f"""
    WITH parsed AS MATERIALIZED {PARSED_LINES}
    SELECT file_name, line_no, {", ".join(CUSTOMERS)} FROM parsed WHERE reason IS NULL"""

REJECTED_LINE_REPORT = f"""
    WITH parsed AS MATERIALIZED {PARSED_LINES}
    SELECT file_name, line_no, reason, line_text FROM parsed WHERE reason IS NOT NULL"""

STREAM_CSV_INGEST = f"""
    SELECT file_name, count(parsed.line_text) - count(reason) AS accepted, count(reason) AS rejected,
           count(*) FILTER (line_no > 1 AND export_lines.line_text = '') AS empty_lines
    FROM export_lines LEFT JOIN {PARSED_LINES} parsed USING (file_name, line_no)
    WHERE file_name ILIKE '%.csv' GROUP BY file_name"""

CSV_COLUMN_TYPES = f"""
    SELECT file_name, column_no::INT AS column_no, column_name, count(x) AS value_count,
           count(line_no) - count(x) AS null_count,
           CASE WHEN count(x) = 0 THEN 'double'
                WHEN bool_and(regexp_full_match(x, '-?[0-9]+')) AND count(try_cast(x AS BIGINT)) = count(x)
                    THEN 'bigint'
                WHEN bool_and(regexp_full_match(x, '-?[0-9]+(,[0-9]+)?')) THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM (
        SELECT file_name, column_no, column_name, line_no,
               IF(trim(parts[column_no], ' ') IN {NULL_TOKENS}, NULL, trim(parts[column_no], ' ')) AS x
        FROM (SELECT file_name, generate_subscripts(written, 1) AS column_no, unnest(written) AS column_name
              FROM {FILE_HEADERS})
        LEFT JOIN (FROM {FILE_RECORDS} WHERE len(parts) <= len(names)) USING (file_name))
    GROUP BY 1, 2, 3"""

CSV_INFERRED_READ = f"""
    SELECT file_name, line_no, column_no, column_name, inferred_type,
           IF(inferred_type = 'bigint', try_cast(x AS BIGINT), NULL) AS bigint_value,
           IF(inferred_type = 'double', try_cast(replace(x, ',', '.') AS DOUBLE), NULL) AS double_value,
           IF(inferred_type = 'string', x, NULL) AS string_value
    FROM (SELECT *, IF(trim(parts[column_no], ' ') IN {NULL_TOKENS}, NULL, parts[column_no]) AS x
          FROM {FILE_RECORDS} JOIN ({CSV_COLUMN_TYPES}) USING (file_name) WHERE len(parts) <= len(names))"""

NEW_BATCH_ADMISSION = f"""
    SELECT file_name,
           CASE WHEN file_name NOT ILIKE '%.csv' THEN 'unsupported' WHEN len(lacking) > 0 THEN 'missing_features'
                WHEN rows_loaded = 0 THEN 'empty' ELSE 'ok' END AS status,
           rows_loaded, list_contains(names, 'churn') AS has_target,
           coalesce(array_to_string(list_sort(lacking), ','), '') AS missing_features,
           coalesce(array_to_string(list_sort(list_distinct(extra)), ','), '') AS extra_columns
    FROM (SELECT *, list_filter({list(ALL_FEATURES.names)}, lambda name: NOT list_contains(names, name)) AS lacking,
                 list_filter(names, lambda name: name NOT IN {tuple(CUSTOMERS)}) AS extra FROM {FILE_HEADERS})
    JOIN (SELECT file_name, count(*) FILTER (line_no > 1 AND line_text <> '') AS rows_loaded
          FROM export_lines GROUP BY file_name) USING (file_name)"""

_FINITE_DOUBLE_TEMPLATE = (
    "IF(isfinite(try_cast({0} AS DOUBLE)), try_cast({0} AS DOUBLE), NULL)"
)

PREDICTION_CSV_SNIFFED_READ = f"""
    WITH sniffed AS (
        SELECT file_name, header, first(mark ORDER BY len(string_split(header, mark)) DESC, place) AS mark
        FROM (SELECT file_name, lower(ltrim(line_text, chr(65279))) AS header,
                     unnest([',', ';', chr(9), '|']) AS mark, unnest(range(4)) AS place
              FROM prediction_lines WHERE line_no = 1)
        GROUP BY file_name, header),
    records AS (
        SELECT file_name, line_no, mark, {fields("header", "mark")} AS names, {fields("line_text", "mark")} AS parts
        FROM prediction_lines JOIN sniffed USING (file_name) WHERE line_no > 1 AND line_text <> '')
    SELECT file_name, line_no, mark AS "delimiter",
           IF(regexp_full_match(id, ' *-?[0-9]+ *'), try_cast(id AS BIGINT), NULL) AS customer_id,
           nullif(area, '') AS area, CASE {_FINITE_DOUBLE_TEMPLATE.format("outcome")} WHEN 0 THEN 0 WHEN 1 THEN 1 END AS churn,
           {_FINITE_DOUBLE_TEMPLATE.format("score")} AS proba_churn
    FROM (SELECT *, parts[list_position(names, 'customer_id')] AS id, parts[list_position(names, 'area')] AS area,
                 parts[list_position(names, 'churn')] AS outcome, parts[list_position(names, 'proba_churn')] AS score
          FROM records WHERE len(parts) <= len(names))"""

DATASET_REFRESH_UPSERT = f"""
    WITH newest AS (
        SELECT *, IF(customer_id IN (SELECT customer_id FROM subscribers), 'updated', 'inserted') AS action
        FROM daily_batches WHERE churn IN (0, 1)
        QUALIFY row_number() OVER (
            PARTITION BY customer_id ORDER BY batch_date DESC, received_at DESC, row_id DESC) = 1)
    SELECT customer_id, action, {", ".join(f"{clean_column(name)} AS {name}" for name in list(CUSTOMERS)[1:])}
    FROM (FROM newest UNION ALL BY NAME
          SELECT *, 'kept' AS action FROM subscribers ANTI JOIN newest USING (customer_id))"""
