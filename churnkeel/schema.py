"""Input table schemas and standard feature sets."""

from __future__ import annotations

from collections.abc import Container, Mapping
from dataclasses import dataclass

Schema = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

ID = "customer_id"
TARGET = "churn"
SCORE = "proba_churn"


@dataclass(frozen=True)
class Features:
    """Feature columns, split into numeric (``measures``) and categorical (``codes``)."""

    measures: tuple[str, ...] = ()
    codes: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        return self.measures + self.codes

    def within(self, columns: Container[str]) -> Features:
        """Return the features present in ``columns``."""
        return Features(
            tuple(name for name in self.measures if name in columns),
            tuple(name for name in self.codes if name in columns),
        )

    def without(self, *names: str) -> Features:
        return self.within(set(self.names) - set(names))


def _columns_of_type(sql_type: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), sql_type)


# The carrier provides 31 numeric features (usage, billing) and 18 categorical features (customer, handset).
_NUMERIC_TYPES = {
    **_columns_of_type(
        "double",
        """rev_mean mou_mean totmrc_mean da_mean ovrmou_mean datovr_mean roam_mean change_mou
        change_rev unan_vce_mean plcd_dat_mean custcare_mean ccrndmou_mean inonemin_mean
        threeway_mean mou_rvce_mean owylis_vce_mean mouowylisv_mean iwylis_vce_mean
        mouiwylisv_mean mou_peav_mean mou_pead_mean mou_opkv_mean mou_opkd_mean drop_blk_mean
        callwait_mean totrev""",
    ),
    **_columns_of_type("bigint", "tenure_months adjqty avg6rev eqpdays"),
}
_CATEGORICAL_TYPES = {
    **_columns_of_type("bigint", "uniqsubs actvsubs models lor adults income"),
    "hnd_price": "double",
    **_columns_of_type(
        "string",
        """new_cell crclscod asl_flag prizm_social_one area dualband refurb_new hnd_webcap
        marital ethnic creditcd""",
    ),
}

NUMERIC_FEATURES = tuple(_NUMERIC_TYPES)
CATEGORICAL_FEATURES = tuple(_CATEGORICAL_TYPES)
ALL_FEATURES = Features(NUMERIC_FEATURES, CATEGORICAL_FEATURES)
# Exclude credit class: its cardinality is too high for one-hot encoding.
MODEL_FEATURES = ALL_FEATURES.without("crclscod")

CUSTOMERS: Schema = {
    ID: "bigint",
    **_NUMERIC_TYPES,
    **_CATEGORICAL_TYPES,
    TARGET: "bigint",
}

BATCHES: Schema = {
    "row_id": "bigint",
    ID: "bigint",
    "batch_date": "date",
    "received_at": "timestamp_ntz",
    **CUSTOMERS,
}

PREDICTIONS: Schema = {
    ID: "bigint",
    "run_id": "string",
    "scored_at": "timestamp_ntz",
    "model_version": "bigint",
    "area": "string",
    "crclscod": "string",
    "hnd_price": "double",
    "tenure_months": "bigint",
    TARGET: "bigint",
    SCORE: "double",
    "prediction": "bigint",
}

LINES: Schema = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

MODEL_VERSIONS: Schema = {
    "model_version": "bigint",
    "stage": "string",
    "trained_at": "timestamp_ntz",
    "roc_auc": "double",
    "pr_auc": "double",
    "intercept": "double",
    "measure_terms": "array<struct<feature:string,fill:double,low:double,high:double,"
    "power:double,center:double,spread:double,weight:double>>",
    "code_terms": "array<struct<feature:string,fill:string,category:string,weight:double>>",
}

TREES: Schema = {
    "tree_id": "bigint",
    "nodes": "array<struct<node_no:int,feature:string,threshold:double,category:string,"
    "missing_left:boolean,left_no:int,right_no:int,leaf_value:double,cover:bigint>>",
}

TRIALS: Schema = {
    "trial_id": "bigint",
    "search_id": "bigint",
    "model_family": "string",
    "params": "string",
    "roc_auc": "double",
    "pr_auc": "double",
    "finished_at": "timestamp_ntz",
}

CANDIDATE_FILES: Schema = {
    "file_id": "bigint",
    "written_at": "timestamp_ntz",
    "body": "string",
}

SCORING_RUNS: Schema = {
    "log_id": "bigint",
    "run_id": "string",
    "started_at": "timestamp_ntz",
    "finished_at": "timestamp_ntz",
    "rows_processed": "bigint",
    "latency_ms": "bigint",
    "error_rate": "double",
    "notes": "string",
    "created_at": "timestamp_ntz",
}

DICTIONARY: Schema = {
    "entry_id": "bigint",
    "variable_name": "string",
    "meaning": "string",
}

FILE_DELIVERIES: Schema = {
    "delivery_id": "bigint",
    "sender": "string",
    "drop_path": "string",
    "file_name": "string",
    "delivered_at": "timestamp_ntz",
}

RUN_ENTRIES: Schema = {
    "entry_id": "bigint",
    **_columns_of_type("string", "run_id job_name kind name value"),
    "logged_at": "timestamp_ntz",
}

TABLES: Mapping[str, Schema] = {
    "subscribers": CUSTOMERS,
    "baseline": CUSTOMERS,
    "daily_batches": BATCHES,
    "predictions": PREDICTIONS,
    "export_lines": LINES,
    "prediction_lines": LINES,
    "model_versions": MODEL_VERSIONS,
    "boosted_trees": TREES,
    "tuning_trials": TRIALS,
    "candidate_files": CANDIDATE_FILES,
    "scoring_runs": SCORING_RUNS,
    "data_dictionary": DICTIONARY,
    "file_deliveries": FILE_DELIVERIES,
    "run_log": RUN_ENTRIES,
}
