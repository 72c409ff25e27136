"""DuckDB definitions of the preprocessing queries that do not require numerical optimization."""

from churnkeel.queries.common_sql import (
    SERVING_MODEL,
    unpivot_features,
    feature_modes,
    roles,
    term_values,
    terms,
    pivot_measures,
    yeo_johnson,
)
from churnkeel.schema import (
    CATEGORICAL_FEATURES,
    CUSTOMERS,
    NUMERIC_FEATURES,
    MODEL_FEATURES,
)

_DATASET_LONG = unpivot_features("subscribers", NUMERIC_FEATURES, "customer_id")
_BATCHES_LONG = unpivot_features("daily_batches", NUMERIC_FEATURES, "row_id")
_MEDIANS = (
    f"(SELECT feature, median(value) AS middle FROM {_DATASET_LONG} GROUP BY feature)"
)

_IMPUTED_COLUMNS = [
    f"max(coalesce(value, middle)) FILTER (feature = '{name}') AS {name}"
    for name in NUMERIC_FEATURES
] + [
    f"(max(coalesce(category, top)) FILTER (feature = '{name}'))::{CUSTOMERS[name]} AS {name}"
    for name in CATEGORICAL_FEATURES
]

IMPUTE_MISSING = f"""
    SELECT row_id,
           (count(*) FILTER (category IS NULL AND (middle IS NOT NULL OR top IS NOT NULL)))::INT AS filled_count,
           {", ".join(_IMPUTED_COLUMNS)}
    FROM {unpivot_features("daily_batches", keep="row_id")}
    LEFT JOIN {_MEDIANS} USING (feature) LEFT JOIN {feature_modes(unpivot_features("subscribers", CATEGORICAL_FEATURES))} USING (feature)
    GROUP BY row_id"""

WINSORIZE_MEASURES = f"""
    WITH filled AS (SELECT customer_id, feature, coalesce(value, middle) AS x
                    FROM {_DATASET_LONG} JOIN {_MEDIANS} USING (feature)),
    bounds AS (SELECT feature, quantile_cont(x, 0.01) AS low, quantile_cont(x, 0.99) AS high
               FROM filled GROUP BY feature)
    {pivot_measures("filled JOIN bounds USING (feature)", "customer_id", "least(greatest(x, low), high)")}"""

YEO_JOHNSON_APPLY = pivot_measures(
    f"{_BATCHES_LONG} LEFT JOIN {terms(SERVING_MODEL, 'measure')} USING (feature)",
    "row_id",
    yeo_johnson("value", "coalesce(power, 1)"),
)

STANDARDIZE_MEASURES = f"""
    WITH scales AS (SELECT feature, avg(value) AS center, IF(min(value) = max(value), 1, stddev_pop(value)) AS deviation
                    FROM {_DATASET_LONG} GROUP BY feature)
    {pivot_measures(f"{_BATCHES_LONG} LEFT JOIN scales USING (feature)", "row_id", "(value - center) / deviation")}"""

ONE_HOT_ENCODE = f"""
    WITH known AS (FROM {unpivot_features("subscribers", MODEL_FEATURES.codes)} WHERE category IS NOT NULL),
    slots AS (SELECT feature, category, (row_number() OVER (ORDER BY feature, value, category) - 1)::INT AS slot
              FROM (SELECT DISTINCT * FROM known))
    SELECT row_id, coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS active,
           (count(*) - count(slot))::INT AS unseen_count, (SELECT count(*) FROM slots)::INT AS width
    FROM (SELECT row_id, feature, coalesce(category, top) AS category
          FROM {unpivot_features("daily_batches", MODEL_FEATURES.codes, "row_id")} LEFT JOIN {feature_modes("known")} USING (feature))
    LEFT JOIN slots USING (feature, category)
    GROUP BY row_id"""

ENCODED_FEATURE_NAMES = f"""
    SELECT (row_number() OVER (ORDER BY role DESC, feature, value, category) - 1)::INT AS "position",
           concat_ws('_', feature, category) AS name, feature, category
    FROM (SELECT DISTINCT role, feature, IF(role = 'categorical', cell.value, NULL) AS value,
                 IF(role = 'categorical', cell.category, NULL) AS category
          FROM {unpivot_features("subscribers")} cell JOIN {roles("subscribers")} USING (feature)
          WHERE cell.category IS NOT NULL AND role IN ('numerical', 'categorical'))"""

STORED_PREPROCESSING_APPLY = f"""
    SELECT row_key AS row_id, list(x ORDER BY place) AS features
    FROM {term_values("daily_batches", "row_id")} GROUP BY row_key"""

PREPROCESSING_COVERAGE = f"""
    SELECT batch_date, feature, count(*) AS row_count, count(*) - count(category) AS filled,
           count(*) FILTER (value < low) AS clipped_low, count(*) FILTER (value > high) AS clipped_high,
           count(*) FILTER (NOT list_contains(known, category)) AS unseen
    FROM {unpivot_features("daily_batches", keep="batch_date")}
    JOIN (SELECT feature, low, high FROM {terms(SERVING_MODEL, "measure")} UNION ALL BY NAME
          SELECT feature, list(category) AS known FROM {terms(SERVING_MODEL, "code")} GROUP BY feature) USING (feature)
    GROUP BY batch_date, feature"""
