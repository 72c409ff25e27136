"""Scoring of saved boosted trees on Arrow batches of raw features.

Generated SQL code does not compile well for thousands of nodes. Instead, Spark packs each row's features
into an array, and each task evaluates the trees with vectorized operations over a batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from churnkeel.functions.scores import sigmoid
from churnkeel.functions.sql import array
from churnkeel.functions.values import category_index, number
from churnkeel.plans.frames import collect_at_most, with_columns
from churnkeel.plans.tasks import pickle_module_by_value
from churnkeel.schema import SCORE

pickle_module_by_value(__name__)

MAX_TREES = 20_000


@dataclass(frozen=True)
class Split:
    """An internal tree node. Each child is either another split or a leaf value."""

    input_no: int
    is_code: bool
    operand: float
    missing_left: bool
    left_share: float
    left: Split | float
    right: Split | float

    def goes_left(self, inputs: np.ndarray) -> np.ndarray:
        column = inputs[self.input_no]
        left_mask = column == self.operand if self.is_code else column < self.operand
        return left_mask | np.isnan(column) if self.missing_left else left_mask


@dataclass(frozen=True)
class Forest:
    """A tree ensemble where input i is ``features[i]``. Categorical values are encoded by position in ``categories``."""

    trees: tuple[Split | float, ...]
    features: tuple[str, ...]
    categories: Mapping[str, Sequence[str]]

    @classmethod
    def from_table(cls, trees_df: DataFrame) -> Forest:
        """Load a model stored as one row of ``nodes`` per tree."""
        tree_nodes = [
            tree.nodes
            for tree in sorted(
                collect_at_most(trees_df, MAX_TREES, "trees"), key=lambda t: t.tree_id
            )
        ]
        split_keys = {
            (node.feature, node.category)
            for nodes in tree_nodes
            for node in nodes
            if node.feature is not None
        }
        features = tuple(sorted({feature for feature, _ in split_keys}))
        categories: dict[str, list[str]] = {}
        for feature, category in sorted(
            key for key in split_keys if key[1] is not None
        ):
            categories.setdefault(feature, []).append(category)

        def build_tree(nodes: Mapping[int, Row], node_id: int) -> Split | float:
            node = nodes[node_id]
            if node.feature is None:
                return node.leaf_value
            is_categorical = node.category is not None
            return Split(
                features.index(node.feature),
                is_categorical,
                (
                    categories[node.feature].index(node.category) + 1
                    if is_categorical
                    else node.threshold
                ),
                bool(node.missing_left),
                nodes[node.left_no].cover / node.cover,
                build_tree(nodes, node.left_no),
                build_tree(nodes, node.right_no),
            )

        return cls(
            tuple(
                build_tree({node.node_no: node for node in nodes}, 0)
                for nodes in tree_nodes
            ),
            features,
            categories,
        )

    def inputs(self, df: DataFrame) -> str:
        """Build the SQL expression for a row's feature array, with nulls for missing values."""
        dtypes = dict(df.dtypes)
        feature_exprs = (
            (
                category_index(name, dtypes[name], self.categories[name])
                if name in self.categories
                else number(name)
            )
            for name in self.features
        )
        return f"CAST({array(feature_exprs)} AS array<double>)"

    def score(self, df: DataFrame, output_col: str = SCORE) -> DataFrame:
        """Add a probability column, computed as the sigmoid of each row's summed leaf values."""
        trees = self.trees

        def compute_margins(batch: pa.Array) -> pa.Array:
            inputs = input_columns(batch)
            return pa.array(
                sum(
                    (_predict_leaf_values(tree, inputs) for tree in trees),
                    np.zeros(len(batch)),
                )
            )

        margins_df = df.withColumn(
            output_col, F.arrow_udf(compute_margins, "double")(F.expr(self.inputs(df)))
        )
        return with_columns(margins_df, **{output_col: sigmoid(output_col)})


def input_columns(batch: pa.Array) -> np.ndarray:
    """Transpose a batch of feature arrays into one contiguous vector per feature, converting nulls to NaN."""
    values = batch.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(
        values.reshape(len(batch), len(values) // max(len(batch), 1)).T
    )


def _predict_leaf_values(tree: Split | float, inputs: np.ndarray) -> np.ndarray:
    """Return each row's leaf value. Selecting 16-bit leaf indices is several times faster than selecting doubles."""
    leaf_values: list[float] = []

    def find_leaf_indices(node: Split | float) -> np.ndarray:
        if not isinstance(node, Split):
            leaf_values.append(node)
            return np.uint16(len(leaf_values) - 1)
        right = find_leaf_indices(node.right)
        left = find_leaf_indices(node.left)
        return right + node.goes_left(inputs) * (left - right)

    leaf_indices = find_leaf_indices(tree)
    return np.take(leaf_values, leaf_indices)
