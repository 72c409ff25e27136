"""Exact classification metrics for any number of groups of any size.

Predictions are first aggregated into label counts per distinct score. AUCs and cutoffs are then
computed from running totals in descending score order. Every operator here keeps only valid
rows: a label of 0 or 1, a score from 0 to 1 and no null group key.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from churnkeel.functions import scores
from churnkeel.functions.bins import bin_index
from churnkeel.functions.sql import array, literal, is_in, partition_by, quote, ratio
from churnkeel.plans import lineage
from churnkeel.plans.frames import (
    aggregate,
    with_columns,
    create_local_df,
    project,
    union,
)
from churnkeel.plans.joins import Lookup
from churnkeel.plans.lineage import materialize, target_parallelism, num_tasks_for_rows
from churnkeel.plans.ordering import running_totals
from churnkeel.schema import ID, SCORE, TARGET

CONFUSION_COLUMNS = ("tp", "fp", "tn", "fn")
QUALITY_METRICS = (
    *scores.CLASSIFICATION_METRICS,
    "roc_auc",
    "pr_auc",
    "brier",
    "log_loss",
    "ks",
    "lift_top_10",
)
METRICS = (*CONFUSION_COLUMNS, *QUALITY_METRICS)

ORDER_BY_SCORE_DESC = f"-{SCORE}"
ORDER_BY_CUSTOMER = (f"{ID} IS NULL", ID)
# Score histograms have a bin for each multiple of 1/_GRID_SIZE, where rounded scores tie, and one between neighbours.
_GRID_SIZE = 5000
_SAMPLES_PER_TASK = 20
_MIN_SAMPLES_PER_SLICE = 4
_SAMPLE_SEED = 1
# Skew justifies an extra scan if one key fills this fraction of a task, or frequent keys hold this fraction of the rows.
_HOT_KEY_FRACTION = 0.25
_FREQUENT_KEY_FRACTION = 0.05


def filter_valid_predictions(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    return predictions.filter(
        " AND ".join(
            [scores.IS_VALID_PREDICTION, *(f"{quote(key)} IS NOT NULL" for key in by)]
        )
    )


def aggregate_label_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` and the positive label count ``churners`` for each key."""
    return aggregate(rows, keys, n="count(*)", churners=f"count_if({TARGET} = 1)")


def _with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return with_columns(rows, _key=f"hash({', '.join(map(quote, keys))})")


@dataclass(frozen=True)
class LevelSample:
    """The exact row count, and a small sample aggregated into counts (``draws``) per ``key`` hash and ``score``.

    Used only to decide how work is partitioned across tasks.
    """

    size: int
    levels: list[Row]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "LevelSample":
        """Count and sample in one scan by grouping all unsampled rows under a null key."""
        fraction = _SAMPLES_PER_TASK / lineage.ROWS_PER_TASK
        flagged = with_columns(
            _with_key_hash(rows, keys),
            _drawn=f"rand({_SAMPLE_SEED}) < {literal(fraction)}",
        )
        masked = project(
            flagged,
            key="IF(_drawn, _key, NULL)",
            score=f"IF(_drawn, double({SCORE}), NULL)",
        )
        groups = aggregate(masked, ["key", "score"], draws="count(*)").collect()
        return cls(
            sum(group.draws for group in groups),
            [group for group in groups if group.key is not None],
        )

    @property
    def has_frequent_keys(self) -> bool:
        counts = [row.draws for row in self.levels]
        has_hot_key = max(counts, default=0) >= _HOT_KEY_FRACTION * _SAMPLES_PER_TASK
        return has_hot_key or sum(
            count for count in counts if count > 1
        ) > _FREQUENT_KEY_FRACTION * sum(counts)


def materialize_label_counts(
    rows: DataFrame, keys: Sequence[str], sample: LevelSample | None = None
) -> DataFrame:
    """Materialize :func:`aggregate_label_counts` for keys that may be nearly unique. Scans ``rows`` two or three times.

    Map-side aggregation would hold all keys of an input split in memory, so rows are first repartitioned into
    tasks of bounded size. If the keys are skewed, an extra scan aggregates the sampled keys map-side.
    Pass ``sample`` to reuse an existing sample of the same rows and keys.
    """
    sample = sample or LevelSample.of(rows, keys)
    num_tasks = num_tasks_for_rows(sample.size)
    if num_tasks <= 1:
        return materialize(aggregate_label_counts(rows, keys))
    hashed = _with_key_hash(rows, keys)
    if sample.has_frequent_keys:
        is_sampled_key = is_in("_key", sorted({row.key for row in sample.levels}))
        parts = [
            hashed.filter(is_sampled_key),
            hashed.filter(f"{is_sampled_key} IS NOT TRUE").repartition(
                num_tasks, "_key"
            ),
        ]
    else:
        parts = [hashed.repartition(num_tasks, "_key")]
    return materialize(
        union(
            aggregate_label_counts(part, ["_key", *keys]).drop("_key") for part in parts
        )
    )


def cumulative_label_counts(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return label counts per group and score, with running totals of ``n`` and ``churners``."""
    valid_df = filter_valid_predictions(predictions, by)
    keys = [*by, SCORE]
    sample = LevelSample.of(valid_df, keys)
    label_counts = materialize_label_counts(valid_df, keys, sample)
    if len(sample.levels) < _MIN_SAMPLES_PER_SLICE * target_parallelism(
        valid_df.sparkSession
    ):
        # Too few sampled scores for balanced range buckets. This also means the counts are small and cheap to sample.
        return running_totals(
            label_counts, by, [ORDER_BY_SCORE_DESC], ["n", "churners"]
        )
    sample_df = create_local_df(
        valid_df.sparkSession,
        ({SCORE: row.score} for row in sample.levels),
        {SCORE: "double"},
    )
    return running_totals(
        label_counts,
        by,
        [ORDER_BY_SCORE_DESC],
        ["n", "churners"],
        sample_from=sample_df,
        most_rows=sample.size,
    )


def aggregate_metrics(
    predictions: DataFrame,
    by: Sequence[str] = (),
    threshold: float = scores.DECISION_THRESHOLD,
    **extra_aggs: str,
) -> DataFrame:
    """Compute ``n``, ``churners``, the mean score and label, and every metric except lift for each group.

    ``extra_aggs`` adds aggregates over the cumulative label counts. Unselected columns are not computed.
    """
    summary = aggregate(
        cumulative_label_counts(predictions, by),
        by,
        n="sum(n)",
        churners="sum(churners)",
        **scores.MEAN_METRICS,
        **scores.confusion_count_exprs(f"{SCORE} >= {literal(threshold)}"),
        **scores.LOSS_METRICS,
        **scores.RANKING_METRICS,
        **extra_aggs,
    )
    return with_columns(
        summary.filter("n > 0"),
        **scores.CLASSIFICATION_METRICS,
        error_rate=scores.ERROR_RATE,
    )


def evaluate(
    predictions: DataFrame,
    by: Sequence[str] = (),
    threshold: float = scores.DECISION_THRESHOLD,
) -> DataFrame:
    """Compute ``n`` and the fourteen :data:`METRICS` per group. Scores at or above ``threshold`` predict churn."""
    summary = aggregate_metrics(
        predictions, by, threshold, **_cutoff_aggregates("n_total DIV 10")
    )
    metrics_df = with_columns(
        _with_top_churners(summary, predictions, by),
        lift_top_10=_lift_expr("n DIV 10", "churners / n"),
    )
    return project(metrics_df, *by, "n", *METRICS)


def compute_lift_at_k(
    predictions: DataFrame, percents: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute lift per group and ``k_pct``: the churn rate of the top k percent divided by the group's rate.

    The top k percent is exactly floor(n * k / 100) rows; ties are broken by customer (nulls last), then by label.
    No result row is returned when that count is zero.
    """
    percents_expr = array(str(int(percent)) for percent in percents)
    contains_cutoff = f"exists({percents_expr}, k -> n_total * k DIV 100 BETWEEN n_before + 1 AND n_before + n_inside)"
    cutoff = "n_total * k_pct DIV 100"
    cumulative_counts = running_totals(
        materialize_label_counts(
            filter_valid_predictions(predictions, by), [*by, SCORE]
        ),
        by,
        [ORDER_BY_SCORE_DESC],
        ["n", "churners"],
        per_slice=lambda buckets: buckets.filter(contains_cutoff),
    )
    cutoff_stats = aggregate(
        with_columns(cumulative_counts, k_pct=f"explode({percents_expr})"),
        [*by, "k_pct"],
        cutoff=f"max({cutoff})",
        base_rate="max(churners_total / n_total)",
        **_cutoff_aggregates(cutoff),
    )
    return project(
        _with_top_churners(cutoff_stats.filter("cutoff > 0"), predictions, by),
        *by,
        "k_pct",
        "cutoff",
        churners="top_churners",
        lowest_proba="cut_score",
        lift=_lift_expr("cutoff", "base_rate"),
    )


def _lift_expr(cutoff: str, base_rate: str) -> str:
    return ratio(ratio("top_churners", cutoff), base_rate, "0D")


def _cutoff_aggregates(cutoff: str) -> dict[str, str]:
    """Return aggregate expressions for the score at rank ``cutoff`` and the counts at and above that score."""
    exprs = {
        "cut_score": SCORE,
        "cut_rows": "n",
        "cut_churners": "churners",
        "cut_taken": f"{cutoff} - (n_through - n)",
        "churners_above": "churners_through - churners",
    }
    contains_cutoff = f"{cutoff} BETWEEN n_through - n + 1 AND n_through"
    return {
        name: f"max(IF({contains_cutoff}, {expr}, NULL))"
        for name, expr in exprs.items()
    }


def _with_top_churners(
    summary: DataFrame, predictions: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add ``top_churners`` to a summary that has the :func:`_cutoff_aggregates` columns.

    Tie-breaking by customer matters only when the cutoff splits tied rows that contain both classes,
    so only those rows are reread and sorted.
    """
    cutoffs = Lookup.of(summary)
    score_keys = [*by, "cut_score"]
    mixed_ties = cutoffs.frame.filter(
        "cut_taken < cut_rows AND cut_churners BETWEEN 1 AND cut_rows - 1"
    )
    default_churners = "least(cut_taken, cut_churners)"
    if mixed_ties.isEmpty():
        return with_columns(
            cutoffs.frame, top_churners=f"churners_above + {default_churners}"
        )

    tie_cutoffs = cutoffs.view(project(mixed_ties, *score_keys, "cut_taken").distinct())
    valid_df = project(
        filter_valid_predictions(predictions, by), *by, ID, TARGET, cut_score=SCORE
    )
    tied_counts = materialize(
        aggregate_label_counts(
            cutoffs.view(mixed_ties).attach(valid_df, score_keys, "left_semi"),
            [*score_keys, ID, TARGET],
        )
    )
    selected_churners = aggregate(
        tie_cutoffs.attach(
            running_totals(
                tied_counts, score_keys, [*ORDER_BY_CUSTOMER, TARGET], ["n"]
            ),
            score_keys,
        ),
        [*score_keys, "cut_taken"],
        churners_taken="sum(greatest(0, least(churners, cut_taken - (n_through - n))))",
    )
    resolved = cutoffs.view(selected_churners).attach(
        cutoffs.frame, [*score_keys, "cut_taken"], "left"
    )
    return with_columns(
        resolved,
        top_churners=f"churners_above + coalesce(churners_taken, {default_churners})",
    )


def threshold_report(
    predictions: DataFrame, percents: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts and classification metrics, flagging scores at or above each ``threshold_pct``.

    Rows are counted once, binned by the highest threshold they reach, and only these counts are
    exploded across the thresholds.
    """
    percents = sorted(percents)
    bin_expr = bin_index(SCORE, [literal(percent / 100) for percent in percents])
    bin_counts = aggregate_label_counts(
        with_columns(filter_valid_predictions(predictions, by), reached=bin_expr),
        [*by, "reached"],
    )
    exploded = bin_counts.selectExpr(
        "*", f"posexplode({array(map(str, percents))}) AS (step, threshold_pct)"
    )
    return with_columns(
        aggregate(
            exploded,
            [*by, "threshold_pct"],
            **scores.confusion_count_exprs("reached > step"),
        ),
        **scores.CLASSIFICATION_METRICS,
    )


def approx_ranking_metrics(
    predictions: DataFrame, by: Sequence[str], tolerance: float = 0.004
) -> DataFrame:
    """Estimate ``roc_auc``, ``pr_auc`` and ``ks`` within ``tolerance`` from each group's score histogram.

    Order within a bin matters only if it holds several distinct scores, which bounds each group's error.
    Groups whose scores are concentrated in too few bins to meet the tolerance fall back to exact evaluation.
    """
    valid_df = filter_valid_predictions(predictions, by)
    grid_index = f"rint({SCORE} * {_GRID_SIZE})"
    histogram = aggregate(
        with_columns(
            valid_df,
            bin=f"int(2 * {grid_index} + signum({SCORE} - {grid_index} / {_GRID_SIZE}))",
        ),
        [*by, "bin"],
        n="count(*)",
        churners=f"count_if({TARGET} = 1)",
        blurred=f"min({SCORE}) < max({SCORE})",
    )
    # Each window partition has at most 2 * _GRID_SIZE + 1 rows.
    window_prefix = (
        f"{partition_by(by)} ORDER BY bin DESC ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    cumulative_counts = with_columns(
        histogram,
        **{
            f"{col}_through": f"sum({col}) OVER ({window_prefix} CURRENT ROW)"
            for col in ("n", "churners")
        },
        **{
            f"{col}_total": f"sum({col}) OVER ({window_prefix} UNBOUNDED FOLLOWING)"
            for col in ("n", "churners")
        },
    )
    positive_fraction = "(churners / greatest(churners_total, 1))"
    negative_fraction = "((n - churners) / greatest(n_total - churners_total, 1))"
    tpr_minus_fpr = f"{scores.TRUE_POSITIVE_RATE} - {scores.FALSE_POSITIVE_RATE}"
    best_precision = "churners_through / (n_through - n + churners)"
    worst_precision = "(churners_through - churners + 1) / (n_through - churners + 1)"
    estimates = aggregate(
        cumulative_counts,
        by,
        n="sum(n)",
        churners="sum(churners)",
        **scores.RANKING_METRICS,
        roc_error=f"sum(IF(blurred, {positive_fraction} * {negative_fraction} / 2, 0))",
        pr_error=f"sum(IF(blurred AND churners > 0, {positive_fraction} * ({best_precision} - {worst_precision}), 0))",
        ks_limit=f"max(IF(blurred, greatest(abs({tpr_minus_fpr} + {negative_fraction}), abs({tpr_minus_fpr} - {positive_fraction})), 0))",
    )
    groups = Lookup.of(
        with_columns(
            estimates,
            sure=f"greatest(roc_error, pr_error, ks_limit - ks) <= {literal(tolerance)}",
        )
    )
    results = [groups.frame.filter("sure")]
    fallback_groups = groups.frame.filter("NOT sure")
    if not fallback_groups.isEmpty():
        results.append(
            aggregate_metrics(
                groups.view(fallback_groups.select(*by)).attach(
                    valid_df, by, "left_semi"
                ),
                by,
            )
        )
    return union(
        project(result, *by, "n", "churners", *scores.RANKING_METRICS)
        for result in results
    )
