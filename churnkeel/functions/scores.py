"""SQL expressions for classification metrics.

The aggregates expect predictions grouped by score: each row represents ``n`` customers with the same
``proba_churn``, of whom ``churners`` churned. An individual prediction is a group with ``n`` = 1.
"""

from churnkeel.functions.sql import literal, ratio
from churnkeel.schema import SCORE, TARGET

DECISION_THRESHOLD = 0.5
LOG_LOSS_CLIP = 1e-6

HAS_VALID_LABEL = f"{TARGET} IN (0, 1)"
# Spark sorts NaN above every number, so the range check also rejects it.
HAS_VALID_SCORE = f"({SCORE} >= 0 AND {SCORE} <= 1)"
IS_VALID_PREDICTION = f"({HAS_VALID_LABEL} AND {HAS_VALID_SCORE})"
PREDICTION = f"int({SCORE} > {literal(DECISION_THRESHOLD)})"

_CLIPPED_SCORE = (
    f"least(greatest({SCORE}, {literal(LOG_LOSS_CLIP)}), {literal(1 - LOG_LOSS_CLIP)})"
)

MEAN_METRICS = {
    "mean_proba": ratio(f"sum(n * {SCORE})", "sum(n)"),
    "actual_rate": ratio("sum(churners)", "sum(n)"),
}

LOSS_METRICS = {
    "brier": ratio(
        f"sum(churners * (1 - {SCORE}) * (1 - {SCORE}) + (n - churners) * {SCORE} * {SCORE})",
        "sum(n)",
    ),
    "log_loss": ratio(
        f"-sum(churners * ln({_CLIPPED_SCORE}) + (n - churners) * ln(1 - {_CLIPPED_SCORE}))",
        "sum(n)",
    ),
}

# These two rates and RANKING_METRICS require cumulative counts in descending score order.
TRUE_POSITIVE_RATE = "(churners_through / greatest(churners_total, 1))"
FALSE_POSITIVE_RATE = (
    "((n_through - churners_through) / greatest(n_total - churners_total, 1))"
)

RANKING_METRICS = {
    "roc_auc": ratio(
        "sum((n - churners) * (churners_through - churners / 2))",
        "double(sum(churners)) * sum(n - churners)",
    ),
    "pr_auc": ratio(
        "sum(churners * (churners_through / n_through))", "sum(churners)", "0D"
    ),
    "ks": f"max(abs({TRUE_POSITIVE_RATE} - {FALSE_POSITIVE_RATE}))",
}

# Computed from the confusion matrix counts. Undefined metrics default to 0.
CLASSIFICATION_METRICS = {
    "accuracy": ratio("tp + tn", "tp + fp + tn + fn", "0D"),
    "precision": ratio("tp", "tp + fp", "0D"),
    "recall": ratio("tp", "tp + fn", "0D"),
    "f1_score": ratio("2 * tp", "2 * tp + fp + fn", "0D"),
}
ERROR_RATE = ratio("fp + fn", "tp + fp + tn + fn", "0D")


def confusion_count_exprs(
    predicted_positive: str = f"{SCORE} >= {literal(DECISION_THRESHOLD)}",
) -> dict[str, str]:
    """Return the confusion matrix aggregates; ``predicted_positive`` is the predicate for predicted churn."""
    return {
        "tp": f"sum(IF({predicted_positive}, churners, 0L))",
        "fp": f"sum(IF({predicted_positive}, n - churners, 0L))",
        "tn": f"sum(IF({predicted_positive}, 0L, n - churners))",
        "fn": f"sum(IF({predicted_positive}, 0L, churners))",
    }


def sigmoid(margin: str) -> str:
    return f"(1D / (1D + exp(-({margin}))))"


def selection_score(roc_auc: str, pr_auc: str) -> str:
    """Return the mean of ROC AUC and PR AUC, used to rank candidate models. A null or NaN AUC counts as 0."""
    return f"(0.5D * coalesce(nanvl({roc_auc}, 0D), 0D) + 0.5D * coalesce(nanvl({pr_auc}, 0D), 0D))"
