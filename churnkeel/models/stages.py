"""Preprocessing as a Spark ML stage, for use in a ``Pipeline`` with any Spark ML estimator."""

import json

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from churnkeel.models.preprocessing import FEATURES_COL, Preprocessing, fit_with_roles
from churnkeel.operators.roles import Roles


class NotFittedError(RuntimeError):
    """Raised when a stage is used before it has been fitted."""


class _Stage(HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self) -> None:
        super().__init__()
        self._setDefault(outputCol=FEATURES_COL)


class Preprocessor(Estimator, _Stage):
    """Infers column roles and fits imputation, clipping, power transform, scaling and encoding."""

    def _fit(self, dataset: DataFrame) -> "PreprocessorModel":
        roles, preprocessing = fit_with_roles(dataset)
        fitted_state = {
            "roles": roles.to_dict(),
            "preprocessing": preprocessing.to_dict(),
            "output_names": [output.name for output in preprocessing.outputs],
        }
        return PreprocessorModel()._set(
            fitted=json.dumps(fitted_state), outputCol=self.getOutputCol()
        )


class PreprocessorModel(Model, _Stage):
    """Adds the feature vector column. Column roles and output names are persisted with the model."""

    fitted = Param(
        Params._dummy(),
        "fitted",
        "roles, steps and output names as JSON",
        TypeConverters.toString,
    )

    def _part(self, key: str) -> dict:
        if not self.isSet(self.fitted):
            raise NotFittedError("fit a Preprocessor before transforming")
        return json.loads(self.getOrDefault(self.fitted))[key]

    @property
    def roles(self) -> Roles:
        return Roles(**self._part("roles"))

    @property
    def preprocessing(self) -> Preprocessing:
        return Preprocessing.from_dict(self._part("preprocessing"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_col = self.getOutputCol()
        return self.preprocessing.transform(dataset, output_col).withColumn(
            output_col, array_to_vector(output_col)
        )
