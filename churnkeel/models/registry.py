"""Model registry: versioning, stage promotion and selection of the serving model."""

import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from churnkeel.functions.sql import literal, ratio
from churnkeel.models.learning import Model
from churnkeel.models.linear import LinearModel
from churnkeel.models.saved import load_model, read_model_card
from churnkeel.plans.frames import (
    aggregate,
    collect_at_most,
    with_columns,
    create_local_df,
    project,
)
from churnkeel.schema import MODEL_VERSIONS, Schema
from churnkeel.settings import DEFAULT_POLICY, Policy
from churnkeel.sources.store import SnapshotTable
from churnkeel.sources.tables import read_table

UNDECIDED = "None"
STAGING = "Staging"
PRODUCTION = "Production"
MAX_VERSIONS = 1000

# A version either stores a linear model's terms inline or references any saved model through ``model_path``.
REGISTRY_SCHEMA: Schema = {**MODEL_VERSIONS, "run_id": "string", "model_path": "string"}


class ModelVersion(NamedTuple):
    number: int
    model: Model


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """Read registry entries from a Parquet table or a table maintained by the training job."""
    return read_table(spark, path, REGISTRY_SCHEMA)


def get_serving_entry(versions_df: DataFrame) -> Row | None:
    """Return the highest Production version, falling back to the highest version overall."""
    return versions_df.orderBy(
        F.expr(f"struct(stage = '{PRODUCTION}', model_version)").desc()
    ).first()


def load_serving_version(versions_df: DataFrame) -> ModelVersion:
    """Load the serving model version.

    Raises:
        LookupError: if the registry is empty.
    """
    entry = get_serving_entry(versions_df)
    if entry is None:
        raise LookupError("the registry holds no model")
    return _load(versions_df.sparkSession, entry)


def load_all_versions(versions_df: DataFrame) -> list[ModelVersion]:
    return [
        _load(versions_df.sparkSession, entry)
        for entry in collect_at_most(versions_df, MAX_VERSIONS, "model versions")
    ]


def _load(spark: SparkSession, entry: Row) -> ModelVersion:
    fields = entry.asDict(recursive=True)
    path = fields.get("model_path")
    return ModelVersion(
        entry.model_version,
        load_model(spark, path) if path else LinearModel.from_terms(fields),
    )


def apply_promotion_gate(
    versions_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Move undecided versions to Production if they meet both AUC thresholds, otherwise to Staging."""
    meets_thresholds = f"nanvl(roc_auc, NULL) >= {literal(policy.min_roc_auc)} AND nanvl(pr_auc, NULL) >= {literal(policy.min_pr_auc)}"
    return with_columns(
        versions_df,
        stage=f"IF(stage = '{UNDECIDED}', IF({meets_thresholds}, '{PRODUCTION}', '{STAGING}'), stage)",
    )


def term_importances(versions_df: DataFrame) -> DataFrame:
    """Return each term's importance (absolute weight), share of the total and rank for every linear version."""
    terms_expr = """concat(
        transform(measure_terms, t -> struct(t.feature AS name, abs(t.weight) AS importance)),
        transform(code_terms, t -> struct(concat(t.feature, '_', t.category) AS name, abs(t.weight) AS importance)))"""
    terms_df = versions_df.selectExpr(
        "model_version", f"posexplode({terms_expr}) AS (place, term)"
    )
    # Each window partition contains only one model's terms.
    return project(
        terms_df,
        "model_version",
        position="place + 1",
        name="term.name",
        importance="term.importance",
        share=ratio(
            "term.importance", "sum(term.importance) OVER (PARTITION BY model_version)"
        ),
        importance_rank="row_number() OVER (PARTITION BY model_version ORDER BY term.importance DESC, place)",
    )


class Registry:
    """A writable model registry, seeded from ``initial``, which is never modified."""

    def __init__(self, spark: SparkSession, root: str, initial: str | None = None):
        self.spark = spark
        self._table = SnapshotTable(spark, root, REGISTRY_SCHEMA)
        self._initial = initial

    def versions(self) -> DataFrame:
        if self._initial and not self._table.latest():
            return read_versions(self.spark, self._initial)
        return self._table.read()

    def promote(self, policy: Policy = DEFAULT_POLICY) -> None:
        """Assign a stage to all undecided versions in a single commit."""
        self._table.replace(apply_promotion_gate(self.versions(), policy))

    def register(
        self, run_id: str, model_dir: str, policy: Policy = DEFAULT_POLICY
    ) -> Row:
        """Register a saved model as the next version, assign its stage from its test metrics, and return its entry.

        Other versions keep their stage. Registration is idempotent per ``run_id``.
        """
        versions_df = self.versions()
        run_filter = f"run_id = {literal(run_id)}"
        state = aggregate(
            versions_df,
            [],
            highest="coalesce(max(model_version), 0)",
            known=f"count_if({run_filter})",
        ).first()
        if not state.known:
            model_card = read_model_card(self.spark, model_dir)
            entry = {
                **model_card.get("metrics", {}),
                **model_card.get("terms", {}),
                "model_version": state.highest + 1,
                "stage": UNDECIDED,
                "trained_at": datetime.datetime.fromisoformat(model_card["trained_at"]),
                "run_id": run_id,
                "model_path": model_dir,
            }
            self._table.replace(
                versions_df.unionByName(
                    apply_promotion_gate(
                        create_local_df(self.spark, [entry], REGISTRY_SCHEMA), policy
                    )
                )
            )
        return (
            self.versions().filter(run_filter).select("model_version", "stage").first()
        )
