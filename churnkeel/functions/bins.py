"""SQL expressions for binning, IQR outlier bounds and the Population Stability Index (PSI)."""

from collections.abc import Sequence

from churnkeel.functions.sql import literal, ratio

# Used in place of a zero proportion to avoid log(0).
EMPTY_BIN_PROPORTION = literal(1e-6)


def bin_index(value: str, edges: Sequence[str], right_closed: bool = False) -> str:
    """Return the 0-based bin index for ascending ``edges``, or null for a null value. Null edges are skipped.

    A value equal to an edge falls in the upper bin, or in the lower bin if ``right_closed`` is set.
    """
    op = ">" if right_closed else ">="
    cases = " ".join(
        f"WHEN {value} {op} {edge} THEN {i + 1}"
        for i, edge in reversed(list(enumerate(edges)))
    )
    return f"CASE WHEN {value} IS NULL THEN NULL {cases} ELSE 0 END"


def unpack_bin_edges(array_column: str, max_edges: int) -> list[str]:
    """Unpack an array of up to ``max_edges`` bin edges into one expression each, for :func:`bin_index`."""
    return [f"get({array_column}, {i})" for i in range(max_edges)]


def tukey_fences(q1: str, q3: str) -> dict[str, str]:
    """Return Tukey's outlier fences: Q1 - 1.5 * IQR and Q3 + 1.5 * IQR."""
    return {
        "low_fence": f"{q1} - 1.5D * ({q3} - {q1})",
        "high_fence": f"{q3} + 1.5D * ({q3} - {q1})",
    }


IS_OUTLIER = "(value < low_fence OR value > high_fence)"


def share(count: str, total: str) -> str:
    """Return a bin's proportion of the total, using an epsilon for empty bins. Other bins are not renormalized."""
    return f"IF({count} > 0, {ratio(count, total)}, {EMPTY_BIN_PROPORTION})"


def psi_term(baseline_proportion: str, current_proportion: str) -> str:
    """Return one bin's contribution to the PSI, which is always non-negative."""
    return f"(({current_proportion} - {baseline_proportion}) * ln({current_proportion} / {baseline_proportion}))"
