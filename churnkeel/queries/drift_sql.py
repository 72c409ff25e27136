"""DuckDB definitions of the drift queries."""

from churnkeel.queries.common_sql import (
    FILE_HEADERS,
    FILE_RECORDS,
    IS_MEASURE,
    SCORED_PREDICTIONS,
    unpivot_features,
    decile_edges,
    psi,
    psi_term,
)
from churnkeel.schema import (
    ALL_FEATURES,
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    MODEL_FEATURES,
)

PSI_TABLE = f"SELECT feature, psi, psi >= 0.2 AS drifted FROM {psi(unpivot_features('baseline'), unpivot_features('daily_batches'))}"

PSI_BY_BATCH = f"""
    SELECT g AS batch_date, feature, current_values, psi, psi >= 0.2 AS drifted
    FROM {psi(unpivot_features("baseline"), unpivot_features("daily_batches", keep="batch_date AS g"))}"""

PSI_BY_AREA = f"""
    SELECT g AS area, feature, baseline_values, current_values, psi
    FROM {psi(unpivot_features("baseline", keep="area AS g"), unpivot_features("daily_batches", keep="area AS g"), own_baseline=True)}
    WHERE feature <> 'area'"""

_WEEKLY_VALUES = [
    unpivot_features(
        "daily_batches", keep=f"date_trunc('week', batch_date)::DATE + {days} AS g"
    )
    for days in (7, 0)
]

PSI_WEEK_OVER_WEEK = f"""
    SELECT g AS week_start, feature, psi, avg(psi) OVER (PARTITION BY g) AS psi_global
    FROM {psi(*_WEEKLY_VALUES, own_baseline=True)}"""


def _union_baseline_and_current(features: tuple[str, ...]) -> str:
    baseline_sql = unpivot_features("baseline", features, "true AS is_old")
    current_sql = unpivot_features("daily_batches", features, "false AS is_old")
    return f"(FROM {baseline_sql} UNION ALL FROM {current_sql})"


_COUNTS = "count(*) FILTER (is_old) AS baseline_count, count(*) FILTER (NOT is_old) AS current_count"
_PSI_TERM = psi_term("baseline_count", "current_count", "feature")

PSI_NUMERIC_BINS = f"""
    WITH bins AS (
        SELECT feature, bin_no::INT AS bin_no, IF(bin_no > 1, edges[bin_no], NULL) AS lower_edge,
               IF(bin_no + 1 < len(edges), edges[bin_no + 1], NULL) AS upper_edge
        FROM (SELECT *, unnest(range(1, greatest(len(edges), 2))) AS bin_no
              FROM {decile_edges(unpivot_features("baseline", NUMERIC_FEATURES), "feature")}))
    SELECT *, {_PSI_TERM} AS psi_term
    FROM (SELECT bins.*, {_COUNTS} FROM bins LEFT JOIN {_union_baseline_and_current(NUMERIC_FEATURES)} cell
          ON cell.feature = bins.feature
          AND value >= coalesce(lower_edge, '-inf') AND value < coalesce(upper_edge, 'inf')
          GROUP BY ALL)
    QUALIFY sum(current_count) OVER (PARTITION BY feature) > 0"""

CATEGORY_ALIGNMENT = f"""
    SELECT *, CASE WHEN baseline_count = 0 THEN 'new' WHEN current_count = 0 THEN 'gone' ELSE 'both' END AS status,
           {_PSI_TERM} AS psi_term
    FROM (SELECT feature, category, {_COUNTS} FROM {_union_baseline_and_current(CATEGORICAL_FEATURES)} WHERE category IS NOT NULL GROUP BY ALL)"""

_FILE_VALUES = f"""(
    SELECT g, feature, IF(regexp_full_match(x, '-?[0-9]+(,[0-9]+)?'), replace(x, ',', '.'), NULL) AS category,
           category::DOUBLE AS value
    FROM (SELECT file_name AS g, feature, trim(parts[list_position(names, feature)], ' ') AS x
          FROM (SELECT file_name, unnest(list_intersect(names, {list(NUMERIC_FEATURES)})) AS feature FROM {FILE_HEADERS})
          LEFT JOIN (FROM {FILE_RECORDS} WHERE len(parts) <= len(names)) USING (file_name)))"""

CSV_FILE_DRIFT = f"""
    SELECT g AS file_name, feature, current_values, psi FROM {psi(unpivot_features("baseline", NUMERIC_FEATURES), _FILE_VALUES)}"""

_SCORES = f"(SELECT run_id AS g, 'score' AS feature, proba_churn AS value, value::VARCHAR AS category FROM {SCORED_PREDICTIONS})"
_FIRST_RUN_SCORES = f"(FROM {_SCORES} WHERE g = (SELECT run_id FROM {SCORED_PREDICTIONS} ORDER BY scored_at, run_id LIMIT 1))"

SCORE_PSI_BY_RUN = f"""
    SELECT g AS run_id, current_values AS score_count, mean_proba, psi, psi >= 0.2 AS drifted
    FROM {psi(_FIRST_RUN_SCORES, _SCORES, "true")}
    JOIN (SELECT g, avg(value) AS mean_proba FROM {_SCORES} GROUP BY g) USING (g)"""

_SLIDING_WINDOWS = (
    "(SELECT *, received_at::DATE - unnest(range(7))::INT AS g FROM daily_batches)"
)

STREAM_PSI_MONITOR = f"""
    SELECT g AS window_start, row_count, avg(psi) AS psi_global, max(psi) AS max_psi, avg(psi) >= 0.2 AS alert
    FROM {psi(unpivot_features("baseline"), unpivot_features(_SLIDING_WINDOWS, MODEL_FEATURES.names, "g"))}
    JOIN (SELECT g, count(*) AS row_count FROM {_SLIDING_WINDOWS} GROUP BY g) USING (g)
    GROUP BY g, row_count"""

DRIFT_REPORT = f"""
    WITH sides AS {_union_baseline_and_current(ALL_FEATURES.names)},
    shares AS (
        SELECT feature, value, baseline_count / nullif(sum(baseline_count) OVER (PARTITION BY feature), 0) AS p,
               current_count / nullif(sum(current_count) OVER (PARTITION BY feature), 0) AS q
        FROM (SELECT feature, value, category, {_COUNTS} FROM sides WHERE category IS NOT NULL GROUP BY ALL)),
    distances AS (
        SELECT feature, max(gap) AS ks, coalesce(sum(gap * step), 0) AS area,
               sqrt(sum(IF(p > 0, p * ln(2 * p / (p + q)), 0) + IF(q > 0, q * ln(2 * q / (p + q)), 0)) / 2) AS js
        FROM (SELECT *, abs(sum(p) OVER up - sum(q) OVER up) AS gap, lead(value) OVER up - value AS step
              FROM shares WHERE p + q IS NOT NULL WINDOW up AS (PARTITION BY feature ORDER BY value))
        GROUP BY feature),
    report AS (
        SELECT feature, baseline_missing, current_missing, IF({IS_MEASURE}, ks, NULL) AS ks,
               IF({IS_MEASURE}, area / greatest(deviation, 0.001), js) AS distance,
               coalesce(distance >= 0.1, false) AS drifted
        FROM (SELECT feature, avg((category IS NULL)::INT) FILTER (is_old) AS baseline_missing,
                     avg((category IS NULL)::INT) FILTER (NOT is_old) AS current_missing,
                     stddev_pop(value) FILTER (is_old) AS deviation FROM sides GROUP BY feature)
        LEFT JOIN distances USING (feature))
    SELECT *, avg(drifted::INT) OVER () AS drifted_share FROM report"""
