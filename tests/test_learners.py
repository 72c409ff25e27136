import itertools
import math
import random

import numpy as np
import pytest
from churnkeel.models.boosting import BoostingParams
from churnkeel.plans.lineage import target_parallelism
from churnkeel.queries import scoring
from churnkeel.sources.tables import load
from tests import awkward
from tests.support import assert_same_rows, read_pandas


def labelled_rows(data_dir: str):
    return (
        read_pandas(data_dir, "subscribers")
        .query("churn in (0, 1)")
        .sort_values("customer_id")
    )


def test_num_leaves_limits_tree_depth():
    assert (
        BoostingParams.from_params(
            {"num_leaves": 31, "max_depth": 12, "reg_alpha": 1.0}
        ).depth
        == 4
    )
    assert (
        BoostingParams.from_params(
            {"num_leaves": 128, "max_depth": -1, "gamma": None}
        ).depth
        == 7
    )


def brute_force_shapley_summary(rows: list[dict], trees: list[dict]) -> list[tuple]:
    """Compute each feature's mean absolute and mean Shapley value by enumerating all coalitions."""
    forest = [{node["node_no"]: node for node in tree["nodes"]} for tree in trees]
    features = sorted(
        {
            node["feature"]
            for nodes in forest
            for node in nodes.values()
            if "feature" in node
        }
    )

    def expected_value(
        nodes: dict, node: dict, row: dict, coalition: frozenset
    ) -> float:
        if "feature" not in node:
            return node["leaf_value"]
        left = nodes[node["left_no"]]
        right = nodes[node["right_no"]]
        value = row[node["feature"]]
        if node["feature"] not in coalition:
            return (
                sum(
                    child["cover"] * expected_value(nodes, child, row, coalition)
                    for child in (left, right)
                )
                / node["cover"]
            )
        if value is None or value != value:
            goes_left = node["missing_left"]
        else:
            goes_left = (
                value < node["threshold"]
                if node["category"] is None
                else str(value) == node["category"]
            )
        return expected_value(nodes, left if goes_left else right, row, coalition)

    def compute_contributions(row: dict) -> list[float]:
        n = len(features)
        coalitions = [
            frozenset(subset)
            for size in range(n + 1)
            for subset in itertools.combinations(features, size)
        ]
        payoffs = {
            s: sum(expected_value(nodes, nodes[0], row, s) for nodes in forest)
            for s in coalitions
        }
        return [
            sum(
                (payoffs[s | {feature}] - payoffs[s]) / n / math.comb(n - 1, len(s))
                for s in coalitions
                if feature not in s
            )
            for feature in features
        ]

    shap_values = np.array([compute_contributions(row) for row in rows])
    return list(
        zip(features, np.abs(shap_values).mean(axis=0), shap_values.mean(axis=0))
    )


def test_tree_shap_summary_matches_brute_force(spark, odd):
    tables = awkward.tables()
    expected = brute_force_shapley_summary(
        tables["subscribers"], tables["boosted_trees"]
    )
    assert_same_rows(scoring.tree_shap_summary(spark, odd), expected)
