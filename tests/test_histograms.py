"""Tests for histogram aggregation on synthetic binned rows."""

from unittest.mock import Mock

import numpy as np
import pytest

from churnkeel.models.histograms import NODE_DTYPE, HistogramRequest, sum_histograms

BIN_COUNTS = [32, 32, 1, 32, 7, 3, 5000, 300, 2]
BIN_OFFSETS = np.cumsum([0, *BIN_COUNTS])


def make_stump_request() -> HistogramRequest:
    tree = np.zeros(3, NODE_DTYPE)
    tree["left"], tree["low"][0], tree["high"][0] = [1, 1, 2], 9, 20
    return HistogramRequest(0, [], tree, np.array([2, 1]), 1, 1.0)


@pytest.mark.parametrize(("rows", "additions"), [(500, len(BIN_COUNTS)), (20_000, 4)])
def test_columns_are_bundled_for_large_inputs_and_sums_are_exact(
    rows, additions, monkeypatch
):
    rng = np.random.default_rng(3)
    bins = np.array(
        [rng.integers(num_bins, size=rows) for num_bins in BIN_COUNTS], np.uint16
    )
    labels = rng.integers(2, size=rows, dtype=np.uint8)
    block = (bins, labels, np.zeros(rows, np.uint32), {})
    right_mask = (bins[0] > 9) & (bins[0] <= 20)
    with monkeypatch.context() as patch:
        patch.setattr(np, "add", add_spy := Mock(wraps=np.add))
        histograms = sum_histograms(
            BIN_OFFSETS, 8.0, [make_stump_request()], iter([block, block])
        )

    for histogram, mask in zip(histograms, (right_mask, ~right_mask), strict=True):
        bin_indices = (bins[:, mask] + BIN_OFFSETS[:-1, None]).ravel()
        residuals = np.tile(8 * (labels[mask] - 0.5), len(BIN_COUNTS))
        np.testing.assert_array_equal(
            histogram.real, 2 * np.bincount(bin_indices, residuals, BIN_OFFSETS[-1])
        )
        np.testing.assert_array_equal(
            histogram.imag, 2 * np.bincount(bin_indices, minlength=BIN_OFFSETS[-1])
        )
    assert (
        sum(len(call.args[1]) for call in add_spy.at.call_args_list)
        == 2 * rows * additions
    )


def test_empty_partition_returns_zero_histograms():
    histograms = sum_histograms(BIN_OFFSETS, 8.0, [make_stump_request()], [])
    assert histograms.shape == (2, BIN_OFFSETS[-1]) and not histograms.any()
