"""Shared SQL fragments for the DuckDB reference queries.

The reference queries compute results as directly as possible, with full-table sorts and lists. They
share only column names with the Spark code, so that comparing the two is an independent check.
"""

from collections.abc import Sequence

from churnkeel.schema import ALL_FEATURES, CUSTOMERS, NUMERIC_FEATURES

# Check isnan explicitly: DuckDB optimizes comparisons away using Parquet statistics, which ignore NaN.
HAS_SCORE = "(proba_churn BETWEEN 0 AND 1 AND NOT isnan(proba_churn))"
SCORED_PREDICTIONS = f"(SELECT * FROM predictions WHERE {HAS_SCORE})"
LABELLED_PREDICTIONS = f"(SELECT * FROM {SCORED_PREDICTIONS} WHERE churn IN (0, 1))"
SERVING_MODEL = "(SELECT * FROM model_versions ORDER BY stage = 'Production' DESC, model_version DESC LIMIT 1)"
IS_MEASURE = f"feature IN {NUMERIC_FEATURES}"
NULL_TOKENS = "('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null')"


def nan_to_null(expr: str) -> str:
    return f"IF(isnan({expr}), NULL, {expr})"


def clean_column(name: str) -> str:
    return nan_to_null(name) if CUSTOMERS[name] == "double" else name


def unpivot_features(
    table: str, columns: Sequence[str] = ALL_FEATURES.names, keep: str = "0 AS g"
) -> str:
    """Build SQL that unpivots columns into ``feature``, a numeric ``value`` and its string form, ``category``."""
    numeric_exprs = ", ".join(
        (
            "NULL::DOUBLE"
            if CUSTOMERS[name] == "string"
            else f"{clean_column(name)}::DOUBLE"
        )
        for name in columns
    )
    string_exprs = ", ".join(f"{clean_column(name)}::VARCHAR" for name in columns)
    return f"""(SELECT {keep}, unnest({list(columns)}) AS feature, unnest([{numeric_exprs}]) AS value,
                       unnest([{string_exprs}]) AS category FROM {table})"""


def pivot_measures(long_table: str, key: str, value_expr: str) -> str:
    """Build SQL that pivots a long-format table on ``feature``, giving one column per measure."""
    columns = ", ".join(
        f"max(CASE WHEN feature = '{name}' THEN result END) AS {name}"
        for name in NUMERIC_FEATURES
    )
    return f"SELECT {key}, {columns} FROM (SELECT {key}, feature, {value_expr} AS result FROM {long_table}) GROUP BY {key}"


def roles(table: str) -> str:
    string_cols = tuple(name for name, dtype in CUSTOMERS.items() if dtype == "string")
    return f"""(
        SELECT feature, count(DISTINCT category) AS n_unique, CASE
            WHEN feature = 'customer_id' THEN 'id' WHEN feature = 'churn' THEN 'target'
            WHEN feature IN {string_cols} THEN IF(n_unique > 50, 'high_cardinality', 'categorical')
            WHEN n_unique < 20 AND n_unique < 0.05 * count(*) THEN 'categorical' ELSE 'numerical' END AS role
        FROM {unpivot_features(table, tuple(CUSTOMERS))} GROUP BY feature)"""


def feature_modes(long_table: str) -> str:
    return f"""(
        SELECT feature, first(category ORDER BY n DESC, value, category) AS top
        FROM (SELECT feature, value, category, count(*) AS n FROM {long_table} WHERE category IS NOT NULL GROUP BY ALL)
        GROUP BY feature)"""


def statistics(long_table: str) -> str:
    """Build SQL for summary statistics per group ``g`` and feature."""
    return f"""(
        SELECT *, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
               len(list_filter(xs, lambda x: x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))) AS outliers_count
        FROM (
            SELECT g, feature, count(*) AS row_count, count(category) AS value_count,
                   count(*) - count(category) AS missing_count, 1 - count(category) / count(*) AS missing_pct,
                   count(DISTINCT category) AS n_unique, avg(value) AS mean, stddev_samp(value) AS std,
                   min(value) AS min, max(value) AS max, quantile_cont(value, 0.01) AS p1,
                   quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
                   quantile_cont(value, 0.75) AS q3, quantile_cont(value, 0.99) AS p99, list(value) AS xs
            FROM {long_table} WHERE g IS NOT NULL GROUP BY g, feature))"""


def decile_edges(long_table: str, keys: str) -> str:
    """Build SQL for the sorted distinct quantiles 0, 0.1, ..., 1 of ``value`` per key, using exact positions."""
    lower_index = "(i * (n - 1)) // 10 + 1"
    return f"""(
        SELECT {keys}, list_sort(list_distinct(list_transform(range(11), lambda i:
            xs[{lower_index}] + (xs[least({lower_index} + 1, n)] - xs[{lower_index}]) * ((i * (n - 1)) % 10 / 10)))) AS edges
        FROM (SELECT {keys}, list(value ORDER BY value) AS xs, count(*) AS n
              FROM {long_table} WHERE value IS NOT NULL GROUP BY ALL))"""


def psi_term(baseline: str, current: str, partition_cols: str) -> str:
    expected, actual = (
        f"IF({n} > 0, {n} / sum({n}) OVER (PARTITION BY {partition_cols}), 1e-6)"
        for n in (baseline, current)
    )
    return f"({actual} - {expected}) * ln({actual} / {expected})"


def psi(
    baseline: str,
    current: str,
    is_measure: str = IS_MEASURE,
    own_baseline: bool = False,
) -> str:
    """Build SQL for the PSI between two :func:`unpivot_features` tables, per group ``g`` and feature."""
    join_clause = "USING (g, feature)" if own_baseline else "USING (feature)"
    return f"""(
        WITH old AS (SELECT * FROM {baseline}), new AS (SELECT * FROM {current}),
        wanted AS (SELECT DISTINCT g, feature FROM new {"WHERE g IN (SELECT g FROM old)" if own_baseline else ""}),
        sides AS (
            SELECT wanted.g, feature, value, category, true AS is_old FROM wanted JOIN old {join_clause}
            UNION ALL SELECT g, feature, value, category, false FROM new),
        bins AS (
            SELECT g, feature,
                   IF({is_measure}, coalesce(len(list_filter(edges[2:-2], lambda e: e <= value)), 0)::VARCHAR,
                      category),
                   count(*) FILTER (is_old) AS b, count(*) FILTER (NOT is_old) AS c
            FROM sides LEFT JOIN {decile_edges("(FROM sides WHERE is_old)", "g, feature")} USING (g, feature)
            WHERE category IS NOT NULL GROUP BY 1, 2, 3)
        SELECT g, feature, coalesce(sum(b), 0)::BIGINT AS baseline_values,
               coalesce(sum(c), 0)::BIGINT AS current_values,
               IF({is_measure} AND least(baseline_values, current_values) = 0, 0, coalesce(sum(term), 0)) AS psi
        FROM wanted LEFT JOIN (SELECT *, {psi_term("b", "c", "g, feature")} AS term FROM bins) USING (g, feature)
        GROUP BY g, feature)"""


def confusion_counts(threshold: str = "0.5") -> str:
    return f"""
        count(*) FILTER (proba_churn >= {threshold} AND churn = 1) AS tp,
        count(*) FILTER (proba_churn >= {threshold} AND churn = 0) AS fp,
        count(*) FILTER (proba_churn < {threshold} AND churn = 0) AS tn,
        count(*) FILTER (proba_churn < {threshold} AND churn = 1) AS fn"""


CLASSIFICATION_METRICS = """
    (tp + tn) / count(*) AS accuracy, IF(tp > 0, tp / (tp + fp), 0) AS "precision",
    IF(tp > 0, tp / (tp + fn), 0) AS recall, IF(tp > 0, 2 / (1 / "precision" + 1 / recall), 0) AS f1_score"""

LOSS_METRICS = """
    avg((proba_churn - churn) ^ 2) AS brier,
    -avg(ln(least(greatest(IF(churn = 1, proba_churn, 1 - proba_churn), 1e-6), 1 - 1e-6)))
        FILTER (churn IS NOT NULL) AS log_loss"""

RISK_ORDER = "ORDER BY proba_churn DESC, customer_id NULLS LAST, churn"


def metrics(table: str, group_expr: str = "0", threshold: str = "0.5") -> str:
    """Build SQL for all metrics per group ``g`` of valid rows. ROC-AUC uses the Mann-Whitney statistic."""
    return f"""(
        SELECT g, count(*) AS n, sum(churn)::BIGINT AS churners, avg(proba_churn) AS mean_proba,
               avg(churn) AS actual_rate, {confusion_counts(threshold)}, {CLASSIFICATION_METRICS}, {LOSS_METRICS}, (fp + fn) / n AS error_rate,
               (sum(churn * mid_rank) - churners * (churners + 1) / 2)
                   / nullif(churners * (n - churners), 0) AS roc_auc,
               coalesce(avg(found / flagged) FILTER (churn = 1), 0) AS pr_auc,
               max(abs(found / greatest(positives, 1) - (flagged - found) / greatest(size - positives, 1))) AS ks,
               coalesce(avg(churn) FILTER (place <= size // 10) / nullif(avg(churn), 0), 0) AS lift_top_10
        FROM (
            SELECT *, count(*) OVER (PARTITION BY g) AS size, sum(churn) OVER (PARTITION BY g) AS positives,
                   count(*) OVER down AS flagged, sum(churn) OVER down AS found,
                   (rank() OVER up + count(*) OVER up) / 2 AS mid_rank,
                   row_number() OVER (PARTITION BY g {RISK_ORDER}) AS place
            FROM (SELECT {group_expr} AS g, customer_id, churn, proba_churn FROM {table}) WHERE g IS NOT NULL
            WINDOW down AS (PARTITION BY g ORDER BY proba_churn DESC), up AS (PARTITION BY g ORDER BY proba_churn))
        GROUP BY g)"""


def yeo_johnson(x: str, power: str) -> str:
    return f"""CASE WHEN {x} >= 0 AND {power} = 0 THEN ln({x} + 1)
                    WHEN {x} >= 0 THEN (pow({x} + 1, {power}) - 1) / {power}
                    WHEN {power} = 2 THEN -ln(1 - {x})
                    ELSE -(pow(1 - {x}, 2 - {power}) - 1) / (2 - {power}) END"""


def terms(model_versions: str, term_type: str) -> str:
    """Build SQL that unnests each model version's measure or code terms, with their position as ``place``."""
    offset = "len(measure_terms)" if term_type == "code" else "0"
    return f"""(SELECT model_version, {offset} + generate_subscripts({term_type}_terms, 1) AS place,
                       unnest({term_type}_terms, recursive := true) FROM {model_versions})"""


def term_values(table: str, key: str, model_versions: str = SERVING_MODEL) -> str:
    long_table = unpivot_features(table, keep=f"{key} AS row_key")
    clipped = "least(greatest(coalesce(value, fill), low), high)"
    return f"""(
        SELECT row_key, model_version, place, weight, ({yeo_johnson(clipped, "power")} - center) / spread AS x
        FROM {long_table} JOIN {terms(model_versions, "measure")} USING (feature)
        UNION ALL
        SELECT row_key, model_version, place, weight, (coalesce(cell.category, fill) = term.category)::DOUBLE
        FROM {long_table} cell JOIN {terms(model_versions, "code")} term USING (feature))"""


def linear_scores(table: str, key: str, model_versions: str = SERVING_MODEL) -> str:
    """Build SQL that scores each row once per version, adding ``model_version``, ``proba_churn`` and ``prediction``."""
    return f"""(
        SELECT t.*, model_version, 1 / (1 + exp(-intercept - margin)) AS proba_churn,
               (proba_churn > 0.5)::INT AS prediction
        FROM {table} t
        JOIN (SELECT row_key, model_version, sum(weight * x ORDER BY place) AS margin
              FROM {term_values(table, key, model_versions)} GROUP BY ALL) ON row_key = {key}
        JOIN {model_versions} USING (model_version))"""


def fields(line: str, delimiter: str = "';'") -> str:
    pattern = f"""'("(?:[^"]|"")*"|[^' || {delimiter} || ']*)[' || {delimiter} || ']'"""
    return f"""list_transform(regexp_extract_all({line} || {delimiter}, {pattern}, 1),
                              lambda f: IF(f LIKE '"%"', replace(f[2:-2], '""', '"'), f))"""


FILE_HEADERS = f"""(
    SELECT *, list_transform(written, lambda name: lower(name)) AS names
    FROM (SELECT file_name, {fields("ltrim(line_text, chr(65279))")} AS written FROM export_lines WHERE line_no = 1))"""

FILE_RECORDS = f"""(
    SELECT file_name, line_no, line_text, names, {fields("line_text")} AS parts
    FROM export_lines JOIN {FILE_HEADERS} USING (file_name) WHERE line_no > 1 AND line_text <> '')"""


def parsed_lines(file_pattern: str) -> str:
    """Build SQL that parses the data lines of matching files into typed columns and a rejection ``reason``."""
    raw_exprs, typed_exprs, error_cases = [], [], []
    for name, dtype in CUSTOMERS.items():
        field = f"parts[list_position(names, '{name}')]"
        field = field if dtype == "string" else f"trim({field}, ' ')"
        raw_exprs.append(f"IF({field} IN {NULL_TOKENS}, NULL, {field}) AS raw_{name}")
        if dtype == "string":
            typed_exprs.append(f"raw_{name} AS {name}")
            continue
        number_pattern = "-?[0-9]+(,[0-9]+)?" if dtype == "double" else "-?[0-9]+"
        cast_expr = f"try_cast(replace(raw_{name}, ',', '.') AS {dtype})"
        typed_exprs.append(
            f"IF(regexp_full_match(raw_{name}, '{number_pattern}'), {cast_expr}, NULL) AS {name}"
        )
        error_cases.append(
            f"WHEN raw_{name} IS NOT NULL AND {name} IS NULL THEN '{name} is no {dtype}'"
        )
    return f"""(
        SELECT *, CASE WHEN overlong THEN 'more fields than the header' {" ".join(error_cases)}
                       WHEN customer_id IS NULL THEN 'no customer_id' END AS reason
        FROM (SELECT *, {", ".join(typed_exprs)}
              FROM (SELECT file_name, line_no, line_text, len(parts) > len(names) AS overlong, {", ".join(raw_exprs)}
                    FROM {FILE_RECORDS} WHERE file_name ILIKE '{file_pattern}')))"""


PARSED_LINES = parsed_lines("%.csv")
