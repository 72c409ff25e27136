"""Exact quantiles of frequency tables, without collecting a column's values in one task."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from churnkeel.functions.sql import literal
from churnkeel.plans.frames import aggregate, with_columns, project
from churnkeel.plans.ordering import running_totals

QUARTILES = (Fraction(1, 4), Fraction(3, 4))


def quantile_probabilities(num_bins: int) -> list[Fraction]:
    """Return 0, 1/num_bins, ..., 1 as Fractions, so that integer positions have no rounding error."""
    return [Fraction(i, num_bins) for i in range(num_bins + 1)]


def order_statistics(counts: DataFrame, keys: Sequence[str], ranks: str) -> DataFrame:
    """Return the array ``found`` of the values at the given 0-based ranks among each key's non-missing values.

    ``counts`` has ``value`` and ``n`` and is read several times, so it should be materialized.
    ``ranks`` is a SQL array expression. It may use ``known_total`` and ``gaps_total``, the non-missing and
    missing counts, which are also returned. Out-of-range ranks are clamped. Only the range buckets
    that contain a requested rank are sorted. Keys with only missing values are omitted.
    """
    clamped_ranks = f"transform({ranks}, r -> greatest(0, least(r, known_total - 1)))"

    def prune_buckets(buckets: DataFrame) -> DataFrame:
        bucket_ranks = f"filter(array_distinct({clamped_ranks}), r -> r >= known_before AND r < known_before + known_inside)"
        return with_columns(buckets, ranks=bucket_ranks).filter("size(ranks) > 0")

    weighted = project(
        counts,
        *keys,
        "value",
        known="IF(value IS NULL, 0L, n)",
        gaps="IF(value IS NULL, n, 0L)",
    )
    cumulative_counts = running_totals(
        weighted, keys, ["value"], ["known", "gaps"], per_slice=prune_buckets
    )
    matches = with_columns(cumulative_counts, rank="explode(ranks)").filter(
        "rank >= known_through - known AND rank < known_through"
    )
    group_cols = [*keys, "known_total", "gaps_total"]
    by_rank = aggregate(
        matches,
        group_cols,
        value_at="map_from_entries(collect_list(struct(rank, value)))",
    )
    return project(
        by_rank, *group_cols, found=f"transform({clamped_ranks}, r -> value_at[r])"
    )


def _quantile_positions_expr(probabilities: Sequence[Fraction], count: str) -> str:
    """Build a SQL array of positions p * (count - 1), split into integer (``below``) and fractional (``rest``) parts."""
    scale = math.lcm(*(p.denominator for p in probabilities))
    position = f"struct(({count} - 1) * k DIV {scale} AS below, ({count} - 1) * k % {scale} / {scale} AS rest)"
    return f"transform({literal([int(p * scale) for p in probabilities])}, k -> {position})"


def _adjacent_ranks_expr(positions: str, offset: str = "0") -> str:
    """Build a flat SQL array of the ranks on both sides of each position, minus ``offset``."""
    return f"flatten(transform({positions}, p -> array(p.below - {offset}, p.below + 1 - {offset})))"


def _interpolation_expr(positions: str, values: str) -> str:
    """Build a SQL array of quantiles by interpolating the ``values`` at the ranks from :func:`_adjacent_ranks_expr`."""
    return f"transform({positions}, (p, i) -> {values}[2 * i] + ({values}[2 * i + 1] - {values}[2 * i]) * p.rest)"


def quantiles(
    counts: DataFrame, keys: Sequence[str], probabilities: Sequence[Fraction]
) -> DataFrame:
    """Compute the array ``quantiles`` for each key that has values, interpolating linearly at position p * (n - 1)."""
    positions = _quantile_positions_expr(probabilities, "known_total")
    order_stats = order_statistics(counts, keys, _adjacent_ranks_expr(positions))
    return project(
        order_stats, *keys, quantiles=_interpolation_expr(positions, "found")
    )


def median_imputed_bounds(
    counts: DataFrame, keys: Sequence[str], lower: Fraction, upper: Fraction
) -> DataFrame:
    """Return the median as ``fill``, and the quantiles ``low`` and ``high`` of the median-imputed column.

    No second pass is needed. With m missing values imputed, the value at rank r is the median clamped
    between the original values at ranks r - m and r.
    """
    median_position = _quantile_positions_expr([Fraction(1, 2)], "known_total")
    bound_positions = _quantile_positions_expr(
        [lower, upper], "known_total + gaps_total"
    )
    ranks = f"concat({_adjacent_ranks_expr(median_position)}, {_adjacent_ranks_expr(bound_positions, 'gaps_total')}, {_adjacent_ranks_expr(bound_positions)})"
    order_stats = with_columns(
        order_statistics(counts, keys, ranks),
        fill=f"{_interpolation_expr(median_position, 'found')}[0]",
    )
    imputed_values = "zip_with(slice(found, 3, 4), slice(found, 7, 4), (a, b) -> greatest(a, least(fill, b)))"
    bounds = _interpolation_expr(bound_positions, "filled")
    return project(
        with_columns(order_stats, filled=imputed_values),
        *keys,
        "fill",
        low=f"{bounds}[0]",
        high=f"{bounds}[1]",
    )
