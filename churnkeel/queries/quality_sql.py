"""DuckDB definitions of the data-quality queries."""

from churnkeel.queries.common_sql import (
    IS_MEASURE,
    unpivot_features,
    feature_modes,
    psi,
    roles,
    statistics,
)
from churnkeel.schema import (
    ALL_FEATURES,
    CATEGORICAL_FEATURES,
    CUSTOMERS,
    NUMERIC_FEATURES,
)

_CATEGORICAL_VALUES = unpivot_features("subscribers", (*CATEGORICAL_FEATURES, "churn"))
_IS_NUMERICAL = "feature IN (SELECT feature FROM judged WHERE role = 'numerical')"

DATA_QUALITY_JOB = f"""
    WITH judged AS (SELECT feature, role FROM {roles("baseline")} WHERE role IN ('numerical', 'categorical'))
    SELECT feature, role, psi, missing_count, missing_pct, n_unique
    FROM judged JOIN {psi(unpivot_features("baseline"), unpivot_features("subscribers"), _IS_NUMERICAL)} USING (feature)
    JOIN {statistics(unpivot_features("subscribers"))} USING (feature)"""

COLUMN_ROLES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, feature AS column_name, n_unique, role,
               role IN ('numerical', 'categorical') AS is_feature FROM {roles(table)}"""
    for table in ("subscribers", "baseline", "daily_batches")
)

_NUMERIC_STATS = ("mean", "median", "std", "min", "max", "p1", "p99", "outliers_count")

QUALITY_SUMMARY = f"""
    SELECT feature, (MAP {dict(CUSTOMERS)})[feature] AS dtype, missing_count, missing_pct, n_unique,
           {", ".join(f"IF({IS_MEASURE}, {name}, NULL) AS {name}" for name in _NUMERIC_STATS)}, top
    FROM {statistics(unpivot_features("subscribers", (*ALL_FEATURES.names, "churn")))}
    LEFT JOIN {feature_modes(_CATEGORICAL_VALUES)} USING (feature)"""

CATEGORY_COUNTS = f"""
    SELECT feature, category, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share,
           (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value, category))::INT AS frequency_rank
    FROM {_CATEGORICAL_VALUES} WHERE category IS NOT NULL GROUP BY feature, value, category"""

OUTLIER_ROWS = f"""
    SELECT customer_id, feature, value, IF(value < low_fence, 'low', 'high') AS side,
           IF(value < low_fence, low_fence, high_fence) AS fence
    FROM {unpivot_features("subscribers", NUMERIC_FEATURES, "customer_id")}
    JOIN {statistics(unpivot_features("subscribers", NUMERIC_FEATURES))} USING (feature)
    WHERE value < low_fence OR value > high_fence"""

DICTIONARY_LOOKUP = f"""
    SELECT feature AS column_name, entry_id IS NOT NULL AS documented, trim(meaning, ' ') AS meaning, missing_pct
    FROM {statistics(unpivot_features("subscribers", tuple(CUSTOMERS)))}
    LEFT JOIN data_dictionary ON lower(trim(variable_name, ' ')) = feature
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY entry_id DESC) = 1"""

BATCH_QUALITY_TREND = f"""
    SELECT g AS batch_date, feature, row_count, missing_count, missing_pct, n_unique,
           {", ".join(f"IF({IS_MEASURE}, {name}, NULL) AS {name}" for name in ("mean", "p1", "median", "p99"))},
           missing_pct - lag(missing_pct) OVER (PARTITION BY feature ORDER BY g) AS missing_change
    FROM {statistics(unpivot_features("daily_batches", keep="batch_date AS g"))}"""

PROFILE_BY_AREA = f"""
    SELECT g AS area, feature, value_count, missing_count, mean, std, q1, median, q3, outliers_count
    FROM {statistics(unpivot_features("subscribers", NUMERIC_FEATURES, "area AS g"))}"""

PROFILE_INCREMENTAL_UPDATE = f"""
    SELECT as_of, feature, count(*) AS row_count, count(*) - count(value) AS missing_count, avg(value) AS mean,
           stddev_samp(value) AS std, min(value) AS min, max(value) AS max
    FROM (SELECT DISTINCT received_at::DATE AS as_of FROM daily_batches)
    JOIN {unpivot_features("daily_batches", NUMERIC_FEATURES, "received_at")} ON received_at::DATE <= as_of
    GROUP BY as_of, feature"""

STREAM_QUALITY_COUNTERS = f"""
    SELECT batch_date, feature, count(*) AS row_count, count(*) FILTER (received_at::DATE > batch_date) AS late_rows,
           count(*) - count(value) AS missing_count, avg(value) AS mean, min(value) AS min, max(value) AS max,
           count(*) FILTER (value < low_fence OR value > high_fence) AS outliers_count
    FROM {unpivot_features("daily_batches", NUMERIC_FEATURES, "batch_date, received_at")}
    LEFT JOIN {statistics(unpivot_features("baseline", NUMERIC_FEATURES))} USING (feature)
    GROUP BY batch_date, feature"""
