import json

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from churnkeel.models import transforms
from churnkeel.models.preprocessing import Preprocessing, fit_preprocessing
from churnkeel.models.stages import Preprocessor
from churnkeel.queries import preparation
from churnkeel.schema import ALL_FEATURES, CUSTOMERS, NUMERIC_FEATURES, Features
from churnkeel.sources.tables import load
from tests import brute_force
from tests.support import read_pandas


@pytest.fixture(scope="module")
def hard_columns() -> pd.DataFrame:
    rng, num_rows = np.random.default_rng(5), 20_000
    return pd.DataFrame(
        {
            "dense": rng.lognormal(3, 1.5, num_rows),
            "almost_all_zero": np.where(
                rng.random(num_rows) < 0.002, rng.exponential(2, num_rows), 0
            ),
            "negative": -rng.lognormal(1, 1, num_rows),
            "both_signs": rng.standard_t(2, num_rows) * 50,
            "left_skewed": 10 - np.minimum(rng.exponential(0.2, num_rows), 9),
        }
    )


def test_yeo_johnson_powers_maximise_log_likelihood(spark, data_dir):
    dataset = read_pandas(data_dir, "subscribers")
    fits = preparation.yeo_johnson_fit(spark, data_dir).collect()
    assert [row.feature for row in fits] == list(NUMERIC_FEATURES)
    for row in fits:
        values = dataset[row.feature].dropna().to_numpy(float)
        assert row.value_count == len(values)
        if len(set(values)) < 2:
            assert (row.power, row.log_likelihood) == (1.0, None)
            continue
        assert row.power == pytest.approx(brute_force.best_power(values), abs=1e-4)
        assert row.log_likelihood == pytest.approx(
            float(brute_force.log_likelihood(values, row.power)), rel=1e-8
        )


def test_fit_powers_handles_extreme_distributions(spark, hard_columns):
    fits = transforms.fit_powers(
        spark.createDataFrame(hard_columns), list(hard_columns)
    ).collect()
    assert min(row.power for row in fits) < -100
    for row in fits:
        assert row.power == pytest.approx(
            brute_force.best_power(hard_columns[row.feature].to_numpy()), abs=1e-4
        )


def test_standardises_large_values_with_low_variance(spark):
    df = spark.range(1000).selectExpr("1e9D + pow(id % 10, 3) AS x")
    scaled = np.array(
        fit_preprocessing(df, Features(("x",)))
        .transform(df)
        .select("features")
        .collect()
    )
    assert (scaled.mean(), scaled.std()) == pytest.approx((0, 1), abs=1e-6)


@pytest.mark.parametrize("sign", [1, -1])
def test_extreme_power_is_preserved_through_json_round_trip(spark, sign):
    fees = pd.DataFrame(
        {"fee": sign * (100 + np.random.default_rng(1).exponential(5, 3000))}
    )
    df = spark.createDataFrame(fees)
    clipped = brute_force.winsorize(fees.fee)
    # Dividing 1 + |x| by a constant changes neither the optimal power nor the standardised values.
    rescaled = sign * ((1 + abs(clipped)) / 100 - 1)
    power = brute_force.best_power(rescaled)
    expected = brute_force.yeo_johnson(rescaled, power).astype(float)

    fitted = Preprocessing.from_dict(
        json.loads(json.dumps(fit_preprocessing(df, Features(("fee",))).to_dict()))
    )
    assert abs(power) > 10 and fitted.measures[0].power == pytest.approx(
        power, abs=1e-3
    )
    scaled = np.ravel(fitted.transform(df).select("features").collect())
    np.testing.assert_allclose(
        scaled, (expected - expected.mean()) / expected.std(), atol=1e-4
    )


def test_fit_transform_matches_reference_implementation(spark, data_dir):
    dataset = read_pandas(data_dir, "subscribers").sort_values("customer_id")
    result = (
        preparation.preprocess_fit_transform(spark, data_dir)
        .toPandas()
        .sort_values("customer_id")
    )
    for name in NUMERIC_FEATURES:
        if dataset[name].isna().all():
            assert result[name].isna().all()
            continue
        expected = brute_force.standardize(dataset[name])
        np.testing.assert_allclose(result[name], expected, atol=1e-4)
        assert (result[name].mean(), result[name].std(ddof=0)) == pytest.approx(
            (0, expected.std()), abs=1e-7
        )


def test_fit_job_reports_fitted_params_per_feature(spark, data_dir):
    dataset = read_pandas(data_dir, "subscribers")
    params_by_feature = {
        row.feature: row
        for row in preparation.preprocessing_fit_job(spark, data_dir).collect()
    }
    assert set(params_by_feature) == {
        name
        for name in ALL_FEATURES.names
        if dataset[name].count()
        and (CUSTOMERS[name] != "string" or dataset[name].nunique() <= 50)
    }
    for name, params in params_by_feature.items():
        column = dataset[name]
        if CUSTOMERS[name] == "string" or column.nunique() < min(20, len(column) / 20):
            assert (params.role, params.n_outputs, params.fill) == (
                "categorical",
                column.nunique(),
                None,
            )
            assert params.fill_text == brute_force.format_value(
                name, column.mode().min()
            )
            continue
        clipped = brute_force.winsorize(column)
        transformed = brute_force.yeo_johnson(clipped, params.power).astype(float)
        expected = (
            column.median(),
            clipped.min(),
            clipped.max(),
            transformed.mean(),
            transformed.std() or 1,
        )
        assert (params.role, params.fill_text, params.n_outputs) == (
            "numerical",
            None,
            1,
        )
        assert (
            params.fill,
            params.low,
            params.high,
            params.center,
            params.spread,
        ) == pytest.approx(expected, rel=1e-7)
        assert params.power == pytest.approx(
            brute_force.best_power(clipped) if np.ptp(clipped) else 1, abs=1e-3
        )


def test_preprocessor_supports_pipeline_save_and_load(spark, tiny, output):
    df = load(spark, tiny, "subscribers").where("churn IN (0, 1)")
    fitted = Pipeline(
        stages=[Preprocessor(), LogisticRegression(labelCol="churn", maxIter=3)]
    ).fit(df)
    fitted.save(output)
    loaded = PipelineModel.load(output)
    assert loaded.stages[0].roles.role["area"] == "categorical"
    expected, actual = (
        model.transform(df).select("probability").collect()
        for model in (fitted, loaded)
    )
    assert actual == expected
