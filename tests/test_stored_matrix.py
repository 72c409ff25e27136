"""Test that the packed model matrix stores one value per feature and is equivalent to the one-hot encoded matrix."""

import pytest
from pyspark.sql import DataFrame

from churnkeel.models.boosting import BoostingParams, fit_boosted
from churnkeel.models.learning import SplitMatrix, build_model_matrix
from churnkeel.models.preprocessing import FEATURES_COL
from churnkeel.schema import ID, SCORE, TARGET, Features
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def customers(spark) -> DataFrame:
    """Synthetic customers with missing values, null and duplicate IDs, and rare plans unseen in training."""
    return spark.range(0, 1200, 1, 2).selectExpr(
        f"IF(id % 50 = 0, NULL, id DIV 2) AS {ID}",
        f"bigint((id % 40 IN (0, 7, 9) OR id % 11 > 8) <> (id % 19 = 0)) AS {TARGET}",
        "IF(id % 13 = 0, NULL, double(id % 11)) AS usage",
        "CASE WHEN id % 17 = 0 THEN NULL WHEN id < 40 THEN concat('5_', id) ELSE string(id % 40) END AS plan",
        "id % 3 AS lines",
    )


@pytest.fixture(scope="module")
def matrix(customers) -> SplitMatrix:
    return SplitMatrix.of(customers, Features(("usage",), ("lines", "plan")))


def test_stores_one_value_per_feature_regardless_of_cardinality(
    spark, customers, matrix
):
    assert {
        len(row[FEATURES_COL])
        for row in spark.read.parquet(*matrix.rows.inputFiles()).collect()
    } == {3}
    assert {sum(row[FEATURES_COL][1:]) for row in matrix.rows.collect()} == {1, 2}
    exprs = (ID, TARGET, f"string({FEATURES_COL})")
    assert_same_rows(
        matrix.rows.selectExpr(*exprs),
        build_model_matrix(matrix.preprocessing, customers).selectExpr(*exprs),
    )


def test_packed_and_full_matrices_produce_same_trees_scores_and_losses(matrix):
    matrix_dfs = (matrix.rows, matrix.rows.select(ID, TARGET, FEATURES_COL))
    params = [
        BoostingParams(
            6, num_leaves=16, subsample=0.8, colsample_bytree=0.8, min_child_samples=5
        )
    ]
    packed_model, full_model = (
        fit_boosted(matrix.preprocessing, df, params, seed=1)[0] for df in matrix_dfs
    )
    assert [tree.tolist() for tree in packed_model.trees] == [
        tree.tolist() for tree in full_model.trees
    ]
    assert packed_model.importances()[0] > 0 and packed_model.importances()[-1] > 0
    packed_scores, full_scores = (
        packed_model.score_matrix(df).select(ID, SCORE).collect() for df in matrix_dfs
    )
    assert packed_scores == full_scores
    assert packed_model.losses(matrix_dfs[0]) == pytest.approx(
        packed_model.losses(matrix_dfs[1]), rel=1e-12
    )
