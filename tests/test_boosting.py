import json
import uuid
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array

from churnkeel.models import boosting, saved
from churnkeel.models.boosting import BoostingParams, fit_boosted
from churnkeel.models.preprocessing import Preprocessing
from tests.boosting_rows import PREPROCESSING, make_feature_matrix


def test_matches_spark_ml_without_subsampling_and_loads_saved_spark_ml_model(
    spark, output
):
    df = make_feature_matrix(spark).withColumn("vector", array_to_vector("features"))
    gbt_params = {
        "maxIter": 5,
        "maxDepth": 7,
        "stepSize": 0.2,
        "minInstancesPerNode": 40,
        "minInfoGain": 8 * 0.5 / 4000,
    }
    spark_model = GBTClassifier(
        featuresCol="vector", labelCol="churn", **gbt_params
    ).fit(df)
    spark_model.save(f"{output}/trees")
    Path(output, "model.json").write_text(
        json.dumps({"preprocessing": PREPROCESSING.to_dict()})
    )
    (custom_model,) = fit_boosted(
        PREPROCESSING,
        df,
        [BoostingParams(5, 0.2, 7, min_child_samples=40, gamma=0.5)],
        seed=1,
    )

    expected = spark_model.transform(df).select(
        "features", vector_to_array("probability")[1].alias("expected")
    )
    for model in (custom_model, saved.load_model(spark, output)):
        scored = model.score_matrix(expected).toPandas()
        np.testing.assert_allclose(scored.proba_churn, scored.expected, rtol=1e-8)
        # In a node with two categories both one-hot columns give the same split, so gains are compared per feature.
        importances = np.add.reduceat(
            [model.importances(), spark_model.featureImportances.toArray()],
            range(4),
            axis=1,
        )
        np.testing.assert_allclose(*importances, rtol=1e-8)


def test_hyperparameter_search_shares_spark_jobs_across_fits(spark, monkeypatch):
    monkeypatch.setattr(boosting, "MIN_ROWS_PER_TASK", 2000)
    monkeypatch.setattr(boosting, "parallelism", lambda _: 2)
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    param_grid = [
        BoostingParams(4, learning_rate=rate / 100, max_depth=3)
        for rate in range(1, 11)
    ]
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        models = fit_boosted(
            PREPROCESSING, make_feature_matrix(spark), param_grid, seed=1
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert [len(model.trees) for model in models] == [4] * 10
    unscaled_values = [
        model.trees[1]["value"][-1] / params.learning_rate
        for model, params in zip(models, param_grid)
    ]
    assert unscaled_values == pytest.approx(unscaled_values[:1] * 10)
    assert 4 * 3 <= len(sc.statusTracker().getJobIdsForGroup(job_group)) < 10 * 4


@pytest.mark.parametrize(
    ("steps", "part"),
    [
        (Preprocessing(codes=PREPROCESSING.codes), "4, 4"),
        (Preprocessing(PREPROCESSING.measures[2:]), "3, 1"),
    ],
    ids=["only codes", "only a constant"],
)
def test_fits_with_only_categorical_or_only_constant_features(spark, steps, part):
    df = make_feature_matrix(spark).selectExpr(
        "customer_id", "churn", f"slice(features, {part}) AS features"
    )
    (model,) = fit_boosted(
        steps, df, [BoostingParams(2, max_depth=1)], seed=1, valid=df
    )
    assert sum(model.importances()) == pytest.approx(len(steps.codes))
    assert (
        model.score_matrix(df).where("proba_churn BETWEEN 0.4 AND 0.8").count() == 4000
    )


def test_bytes_per_task_are_bounded_with_few_input_splits(spark, monkeypatch):
    partition_bytes = []
    original_grow = boosting._grow

    def spy_grow(session, blocks, growths):
        partition_bytes.extend(
            blocks.glom()
            .map(
                lambda partition: sum(
                    array.nbytes for block in partition for array in block[:3]
                )
            )
            .collect()
        )
        return original_grow(session, blocks, growths)

    monkeypatch.setattr(boosting, "MIN_ROWS_PER_TASK", 1024)
    monkeypatch.setattr(boosting, "MAX_ROWS_PER_TASK", 1024)
    monkeypatch.setattr(boosting, "_grow", spy_grow)
    monkeypatch.setattr(boosting, "parallelism", lambda _: 2)
    # Rows are distributed in chunks of 1024; within a single Arrow batch, every chunk is full.
    fit_boosted(
        PREPROCESSING,
        make_feature_matrix(spark, 9 * 1024),
        [BoostingParams(1, max_depth=1)],
        seed=1,
    )
    assert partition_bytes == [1024 * (len(PREPROCESSING.features.names) + 5)] * 9


def test_fit_respects_num_leaves_and_is_independent_of_partitioning(spark):
    df = make_feature_matrix(spark)
    params = BoostingParams(6, num_leaves=16, subsample=0.8, colsample_bytree=0.8)
    model, repartitioned_model = (
        fit_boosted(PREPROCESSING, train_df, [params], seed=1, valid=df)[0]
        for train_df in (df, df.repartition(5))
    )
    assert (
        model.score_matrix(df).collect()
        == repartitioned_model.score_matrix(df).collect()
    )
    assert 8 < max((len(tree) + 1) // 2 for tree in model.trees) <= 16
