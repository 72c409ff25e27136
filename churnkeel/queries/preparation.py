"""Preprocessing queries, with stages fitted on the subscriber dataset or loaded from the serving model."""

from pyspark.sql import DataFrame, SparkSession

from churnkeel.jobs.training import fit_preprocessor
from churnkeel.models import transforms
from churnkeel.models.preprocessing import (
    FEATURES_COL,
    Preprocessing,
    fit_categorical_steps,
    fit_preprocessing,
    matrix_columns,
)
from churnkeel.models.registry import load_serving_version
from churnkeel.operators.frequencies import value_counts
from churnkeel.operators.roles import candidate_columns, infer_roles
from churnkeel.plans.frames import with_columns, create_local_df, project
from churnkeel.plans.lineage import materialize, spread
from churnkeel.schema import (
    ALL_FEATURES,
    ID,
    NUMERIC_FEATURES,
    MODEL_FEATURES,
    Features,
)
from churnkeel.session import new_scratch_path
from churnkeel.sources.tables import load, table_path


def _load_batches_and_dataset(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "daily_batches"), load(spark, data_dir, "subscribers")


def _load_serving_preprocessing(spark: SparkSession, data_dir: str) -> Preprocessing:
    return load_serving_version(
        load(spark, data_dir, "model_versions")
    ).model.preprocessing


def preprocessing_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the preprocessor, returning the fitted parameters for each feature."""
    return fit_preprocessor(
        spark,
        table_path(data_dir, "subscribers"),
        new_scratch_path(spark, "preprocessing"),
    )


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the daily batches with the dataset's medians and modes."""
    imputed = transforms.impute(
        *_load_batches_and_dataset(spark, data_dir), ALL_FEATURES
    )
    return project(imputed, "row_id", "filled_count", *ALL_FEATURES.names)


def winsorize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and winsorize the dataset's numeric features."""
    dataset = load(spark, data_dir, "subscribers")
    return project(
        transforms.winsorize(dataset, dataset, NUMERIC_FEATURES), ID, *NUMERIC_FEATURES
    )


def yeo_johnson_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Yeo-Johnson power parameter for each raw numeric feature in the dataset."""
    return transforms.fit_powers(load(spark, data_dir, "subscribers"), NUMERIC_FEATURES)


def yeo_johnson_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the serving model's Yeo-Johnson transform to the raw numeric features of the daily batches."""
    fitted_powers = {
        step.feature: step.power
        for step in _load_serving_preprocessing(spark, data_dir).measures
    }
    transformed = transforms.apply_powers(
        load(spark, data_dir, "daily_batches"),
        dict.fromkeys(NUMERIC_FEATURES, 1.0) | fitted_powers,
    )
    return project(transformed, "row_id", *NUMERIC_FEATURES)


def standardize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric features of the daily batches using the dataset's mean and standard deviation."""
    return project(
        transforms.standardize(
            *_load_batches_and_dataset(spark, data_dir), NUMERIC_FEATURES
        ),
        "row_id",
        *NUMERIC_FEATURES,
    )


def preprocess_fit_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and apply the full numeric preprocessing pipeline to the dataset."""
    dataset = load(spark, data_dir, "subscribers")
    scaled_exprs = {
        step.feature: step.scaled()
        for step in fit_preprocessing(dataset, Features(NUMERIC_FEATURES)).measures
    }
    return project(
        dataset, ID, **dict.fromkeys(NUMERIC_FEATURES, "double(NULL)") | scaled_exprs
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the daily batches' categorical features in sparse form, using the dataset's categories."""
    batches, dataset = _load_batches_and_dataset(spark, data_dir)
    categorical_features = sorted(MODEL_FEATURES.codes)
    encoder = Preprocessing(
        codes=fit_categorical_steps(
            value_counts(dataset, categorical_features), categorical_features
        )
    )
    return with_columns(
        project(batches, "row_id", active=encoder.active_slots(dict(batches.dtypes))),
        unseen_count=f"{len(categorical_features)} - size(active)",
        width=str(len(encoder.outputs)),
    )


def encoded_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feature matrix columns in order, based on the dataset's inferred roles and categories."""
    dataset = load(spark, data_dir, "subscribers")
    counts = materialize(value_counts(dataset, candidate_columns(dataset)))
    roles = infer_roles(dataset, counts=counts)
    numeric_features = [
        name for name in roles.features.measures if roles.n_unique[name]
    ]
    outputs = matrix_columns(
        numeric_features, fit_categorical_steps(counts, roles.features.codes)
    )
    return create_local_df(
        spark,
        (
            {"position": position, **output._asdict()}
            for position, output in enumerate(outputs)
        ),
        {
            "position": "int",
            "name": "string",
            "feature": "string",
            "category": "string",
        },
    )


def stored_preprocessing_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the daily batches into feature vectors using the serving model's preprocessing."""
    batches = spread(load(spark, data_dir, "daily_batches"))
    return (
        _load_serving_preprocessing(spark, data_dir)
        .transform(batches)
        .select("row_id", FEATURES_COL)
    )


def preprocessing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values the serving model imputes, clips or ignores as unseen, per batch and feature."""
    counts = _load_serving_preprocessing(spark, data_dir).coverage(
        load(spark, data_dir, "daily_batches"), ["batch_date"]
    )
    return counts.select(
        "batch_date",
        "feature",
        "row_count",
        "filled",
        "clipped_low",
        "clipped_high",
        "unseen",
    )
