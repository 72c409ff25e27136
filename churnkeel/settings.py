"""Job configuration: column names, thresholds, split fractions and random seeds."""

from dataclasses import dataclass

from churnkeel.schema import ID, SCORE, TARGET


@dataclass(frozen=True)
class Policy:
    """Business rules for the model lifecycle. Each field is exposed as a CLI option."""

    # Table column names for the customer ID, the 0/1 label and the score.
    id_column: str = ID
    label_column: str = TARGET
    score_column: str = SCORE
    seed: int = 753
    baseline_share: float = 0.2
    test_share: float = 0.2
    valid_share: float = 0.1
    report_rows: int = 10_000
    stand_in_rows: int = 500
    trials: int = 5
    # Metrics treat scores at or above this threshold as predicted churn.
    decision_threshold: float = 0.5
    # Retraining is triggered when mean PSI >= psi_threshold or live PR-AUC < pr_auc_threshold.
    psi_threshold: float = 0.2
    pr_auc_threshold: float = 0.5
    # The automated retraining loop ignores triggers for this many days after a promotion.
    retrain_cooldown_days: int = 0
    # A model is promoted to Production only if it meets both thresholds on the test set.
    min_roc_auc: float = 0.7
    min_pr_auc: float = 0.35

    @property
    def column_names(self) -> dict[str, str]:
        """Mapping from the canonical column names used by operators to the configured table column names."""
        return {ID: self.id_column, TARGET: self.label_column, SCORE: self.score_column}


DEFAULT_POLICY = Policy()
