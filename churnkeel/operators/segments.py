"""Size, mean score, churn rate and lift by segment. Lift is a segment's churn rate divided by its group's."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from churnkeel.functions.bins import bin_index, unpack_bin_edges
from churnkeel.functions.scores import HAS_VALID_LABEL, HAS_VALID_SCORE
from churnkeel.functions.sql import literal, quote, ratio
from churnkeel.functions.values import present, format_category
from churnkeel.operators.metrics import (
    materialize_label_counts,
    aggregate_metrics,
    filter_valid_predictions,
)
from churnkeel.operators.quantiles import quantile_probabilities, quantiles
from churnkeel.operators.sketches import approx_quantiles
from churnkeel.plans.frames import aggregate, with_columns, project, union
from churnkeel.plans.joins import Lookup
from churnkeel.plans.reshape import melt
from churnkeel.schema import ID, SCORE, TARGET

SEGMENT_METRIC_COLUMNS = ("row_count", "avg_proba", "actual_rate", "lift")

# Aggregates over predictions. Missing labels and scores are ignored, but their rows count towards ``row_count``.
SEGMENT_AGGREGATES = {
    "row_count": "count(*)",
    "avg_proba": f"avg(IF({HAS_VALID_SCORE}, {SCORE}, NULL))",
    "labelled": f"count_if({HAS_VALID_LABEL})",
    "churners": f"count_if({TARGET} = 1)",
}
# The same aggregates over pre-aggregated valid rows, which have ``n``, ``churners`` and ``score_sum``.
_ROLLUP_AGGREGATES = {
    "row_count": "coalesce(sum(n), 0)",
    "avg_proba": ratio("sum(score_sum)", "sum(n)"),
    "labelled": "sum(n)",
    "churners": "sum(churners)",
}


def with_lift(segment_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``actual_rate`` and ``lift`` to segment counts. The segments must cover each ``by`` group in full."""
    churn_rate = ratio("churners", "labelled")
    with_totals = (
        Lookup.of(segment_counts)
        .with_totals(by, all_churners="churners", all_labelled="labelled")
        .frame
    )
    report = with_columns(
        with_totals,
        actual_rate=churn_rate,
        lift=ratio(churn_rate, ratio("all_churners", "all_labelled")),
    )
    return report.drop("churners", "labelled", "all_churners", "all_labelled")


def segment_report(
    predictions: DataFrame,
    column: str | None = None,
    by: Sequence[str] = (),
    segments: int = 10,
) -> DataFrame:
    """Report metrics by ``column``, falling back to score quantiles if the predictions have no such column."""
    if column in predictions.columns:
        return report_by_column(predictions, column, by)
    return report_by_score_quantile(predictions, by, segments)


def report_by_column(
    predictions: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Report one segment per value of ``column``. Rows with a missing value count only towards the base rate."""
    cleaned = with_columns(
        predictions, **{column: present(column, dict(predictions.dtypes)[column])}
    )
    report = with_lift(aggregate(cleaned, [*by, column], **SEGMENT_AGGREGATES), by)
    return project(
        report.filter(f"{quote(column)} IS NOT NULL"),
        *by,
        column,
        *SEGMENT_METRIC_COLUMNS,
    )


def report_by_score_quantile(
    predictions: DataFrame, by: Sequence[str] = (), segments: int = 10
) -> DataFrame:
    """Report right-closed segments bounded by the distinct exact quantiles of each group's valid scores.

    Tied scores share a segment, empty segments are kept, and a group with one distinct score has no segments.
    """
    label_counts = materialize_label_counts(
        with_columns(filter_valid_predictions(predictions, by), value=SCORE),
        [*by, "value"],
    )
    edges = project(
        quantiles(label_counts, by, quantile_probabilities(segments)),
        *by,
        edges="array_distinct(quantiles)",
    )
    return _aggregate_score_bins(
        label_counts, edges.filter("size(edges) > 1"), by, segments
    )


def report_by_approx_score_quantile(
    predictions: DataFrame, segments: int = 10
) -> DataFrame:
    """Report exactly ``segments`` segments with approximate quantile edges. Metrics are exact for those edges."""
    valid_df = project(
        filter_valid_predictions(predictions), value=SCORE, n="1L", churners=TARGET
    )
    sketch = approx_quantiles(
        valid_df, ["value"], quantile_probabilities(segments)[1:-1]
    )
    return _aggregate_score_bins(
        valid_df,
        project(sketch, edges="concat(array(min), quantiles, array(max))"),
        [],
        segments,
    )


def _aggregate_score_bins(
    label_counts: DataFrame, edges: DataFrame, by: Sequence[str], segments: int
) -> DataFrame:
    edges_lookup = Lookup.of(
        with_columns(edges, cuts="slice(edges, 2, size(edges) - 2)")
    )
    binned = with_columns(
        edges_lookup.attach(label_counts, by),
        segment_no=f"1 + {bin_index('value', unpack_bin_edges('cuts', segments - 1), right_closed=True)}",
        score_sum="n * value",
    )
    placeholder_bins = with_columns(
        edges_lookup.frame, segment_no="explode(sequence(1, size(edges) - 1))"
    )
    with_bounds = with_columns(
        union([binned, placeholder_bins]),
        segment_lo="edges[segment_no - 1]",
        segment_hi="edges[segment_no]",
    )
    segment_keys = [*by, "segment_no", "segment_lo", "segment_hi"]
    return project(
        with_lift(aggregate(with_bounds, segment_keys, **_ROLLUP_AGGREGATES), by),
        *segment_keys,
        *SEGMENT_METRIC_COLUMNS,
    )


def _unpivot_segments(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` to long format, with each value formatted as a string in ``segment``."""
    dtypes = dict(df.dtypes)
    segment_exprs = [
        format_category(present(name, dtypes[name]), dtypes[name]) for name in columns
    ]
    return melt(df, segment_exprs, id_cols).withColumnRenamed("value", "segment")


def report_by_customer_attribute(
    predictions: DataFrame, customers: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Report segments by attributes joined from ``customers``. Unmatched customers count only towards the base rate.

    Predictions are pre-aggregated to one row per customer, so frequently scored customers do not
    skew the join.
    """
    customer_totals = aggregate(
        filter_valid_predictions(predictions),
        [ID],
        n="count(*)",
        churners=f"count_if({TARGET} = 1)",
        score_sum=f"sum({SCORE})",
    )
    enriched = customer_totals.join(project(customers, ID, *attributes), ID, "left")
    unpivoted = _unpivot_segments(enriched, attributes, ["n", "churners", "score_sum"])
    report = with_lift(
        aggregate(
            unpivoted, ["slot", "segment"], customers="count(*)", **_ROLLUP_AGGREGATES
        ),
        ["slot"],
    )
    with_names = with_columns(
        report.filter("segment IS NOT NULL"), attribute=f"{literal(attributes)}[slot]"
    )
    return with_names.select(
        "attribute", "segment", "row_count", "customers", *SEGMENT_METRIC_COLUMNS[1:]
    )


def error_metrics(predictions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute error counts, Brier score and ranking metrics for every value of each of ``columns``."""
    summary = aggregate_metrics(
        _unpivot_segments(
            filter_valid_predictions(predictions), columns, [TARGET, SCORE]
        ),
        ["slot", "segment"],
    )
    with_names = with_columns(summary, segment_column=f"{literal(columns)}[slot]")
    return with_names.select(
        "segment_column",
        "segment",
        "n",
        "fp",
        "fn",
        "error_rate",
        "brier",
        "roc_auc",
        "pr_auc",
    )
