"""Model persistence: save and load preprocessing, parameters and training metadata."""

import json
import math

import numpy as np
from pyspark.sql import SparkSession

from churnkeel.functions.values import utc_now
from churnkeel.models.boosting import BoostedModel, TreeEnsemble
from churnkeel.models.forest import Split
from churnkeel.models.histograms import NODE_DTYPE
from churnkeel.models.learning import Model
from churnkeel.models.linear import LinearModel
from churnkeel.models.preprocessing import Preprocessing
from churnkeel.operators.roles import CATEGORICAL, NUMERICAL
from churnkeel.sources import files

_MODEL_CARD_FILE = "model.json"
_TREES_FILE = "trees.json"
_SPARK_ML_TREES_DIR = "trees"


def save_model(
    spark: SparkSession, model_dir: str, model: Model, **metadata: object
) -> None:
    """Write the model to a new directory, with its roles, feature names, training timestamp and ``metadata``."""
    features = model.preprocessing.features
    model_card = {
        "trained_at": utc_now().isoformat(),
        "roles": dict.fromkeys(features.measures, NUMERICAL)
        | dict.fromkeys(features.codes, CATEGORICAL),
        **metadata,
        "feature_names": [output.name for output in model.preprocessing.outputs],
    }
    if isinstance(model, LinearModel):
        model_card["terms"] = model.to_terms()
    else:
        model_card["preprocessing"] = model.preprocessing.to_dict()
        trees = [
            {name: tree[name].tolist() for name in NODE_DTYPE.names}
            for tree in model.trees
        ]
        files.write_text(spark, f"{model_dir}/{_TREES_FILE}", json.dumps(trees))
    files.write_text(
        spark, f"{model_dir}/{_MODEL_CARD_FILE}", json.dumps(model_card, indent=2)
    )


def read_model_card(spark: SparkSession, model_dir: str) -> dict:
    """Read a saved model's metadata without loading its trees."""
    return json.loads(files.read_text(spark, f"{model_dir}/{_MODEL_CARD_FILE}"))


def load_model(spark: SparkSession, model_dir: str) -> Model:
    model_card = read_model_card(spark, model_dir)
    if "terms" in model_card:
        return LinearModel.from_terms(model_card["terms"])
    if files.exists(spark, f"{model_dir}/{_TREES_FILE}"):
        tree_dicts = json.loads(files.read_text(spark, f"{model_dir}/{_TREES_FILE}"))
        trees = [
            np.array(list(zip(*(tree[name] for name in NODE_DTYPE.names))), NODE_DTYPE)
            for tree in tree_dicts
        ]
    else:
        trees = _load_spark_ml_trees(spark, f"{model_dir}/{_SPARK_ML_TREES_DIR}")
    return BoostedModel(
        Preprocessing.from_dict(model_card["preprocessing"]), TreeEnsemble(trees)
    )


def _load_spark_ml_trees(spark: SparkSession, path: str) -> list[np.ndarray]:
    """Load the trees of a saved ``GBTClassificationModel``, the format used by older registry versions."""
    weights = {
        row[0]: row[2] for row in spark.read.parquet(f"{path}/treesMetadata").collect()
    }
    node_rows = (
        spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    )
    nodes = {(node.treeID, node.id): node for node in node_rows}

    def build_tree(tree_id: int) -> np.ndarray:
        queue, records = [(0, 0)], []
        for node_index, (node_id, depth) in enumerate(queue):
            node = nodes[tree_id, node_id]
            fields = {
                "left": node_index,
                "depth": depth,
                "value": 2 * weights[tree_id] * node.prediction,
                "rows": node.rawCount,
            }
            if node.leftChild >= 0:
                fields |= {
                    "left": len(queue),
                    "column": node.split.featureIndex,
                    "gain": node.gain * node.rawCount,
                }
                fields |= {
                    "low": node.split.leftCategoriesOrThreshold[0],
                    "high": np.finfo(float).max,
                }
                queue += [(node.leftChild, depth + 1), (node.rightChild, depth + 1)]
            records.append(tuple(fields.get(name, 0) for name in NODE_DTYPE.names))
        return np.array(records, NODE_DTYPE)

    return [build_tree(tree_id) for tree_id in sorted(weights)]


def load_saved_trees(
    spark: SparkSession, model_dir: str, model: BoostedModel | None = None
) -> list[Split | float]:
    """Return a boosted model's trees in the format used for explanations, loading ``model`` if not provided."""

    def build_subtree(tree: np.ndarray, node_index: int) -> Split | float:
        node = tree[node_index]
        left_index = int(tree["left"][node_index])
        if left_index == node_index:
            return float(node["value"])
        return Split(
            input_no=int(node["column"]),
            is_code=False,
            # Values equal to the threshold go left, so the exclusive bound is the next representable double.
            operand=math.nextafter(node["low"], math.inf),
            missing_left=False,
            left_share=float(tree["rows"][left_index] / node["rows"]),
            left=build_subtree(tree, left_index),
            right=build_subtree(tree, left_index + 1),
        )

    return [
        build_subtree(tree, 0) for tree in (model or load_model(spark, model_dir)).trees
    ]
