"""Feature steps as MLlib pipeline stages, so a saved model carries its fitted state.

`LoanCleaner` applies the stateless steps, `CategoricalEncoder` learns the
one-hot levels and medians and its model applies them, and
`FeatureAssembler` packs the feature columns into one vector with a
built-in expression (column names with dots or spaces are safe).  All three
save and load with the pipeline, so a reloaded model scores raw loans the
same way the training job built its features.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.config import DEFAULT_FEATURES as CFG
from loanlake.functions.columns import exact_name
from loanlake.operators import features as feat


class LoanCleaner(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Leakage drop, optional label and cohort filter, joint and delinquency handling."""

    labelAndFilter = Param(Params._dummy(), "labelAndFilter",
                           "derive the label and keep known outcomes (training) or not (scoring)",
                           typeConverter=TypeConverters.toBoolean)
    dropColumns = Param(Params._dummy(), "dropColumns", "columns dropped first",
                        typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, labelAndFilter: bool = True, dropColumns: list[str] | None = None):
        super().__init__()
        self._setDefault(labelAndFilter=True, dropColumns=["extract_date", "loaded_at"])
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = feat.drop_columns(dataset, self.getOrDefault(self.dropColumns))
        return feat.cleaning_steps(df, CFG, self.getOrDefault(self.labelAndFilter))


class _EncoderParams(Params):
    nominalCols = Param(Params._dummy(), "nominalCols", "columns one-hot encoded",
                        typeConverter=TypeConverters.toListString)
    medianCols = Param(Params._dummy(), "medianCols", "columns filled with their median",
                       typeConverter=TypeConverters.toListString)
    maxLevels = Param(Params._dummy(), "maxLevels", "most levels a nominal column may have",
                      typeConverter=TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(nominalCols=list(CFG.nominal), medianCols=list(CFG.median),
                         maxLevels=CFG.max_levels)


class CategoricalEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns one-hot levels and exact medians in two small aggregate jobs."""

    @keyword_only
    def __init__(self, nominalCols: list[str] | None = None, medianCols: list[str] | None = None,
                 maxLevels: int | None = None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "CategoricalEncoderModel":
        levels, medians = feat.fit_levels_and_medians(
            dataset, self.getOrDefault(self.nominalCols), self.getOrDefault(self.medianCols),
            self.getOrDefault(self.maxLevels))
        model = CategoricalEncoderModel(state=feat.state_to_json(levels, medians))
        return self._copyValues(model)


class CategoricalEncoderModel(Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies grade rank, fitted one-hot levels, free-text drop, medians and zero fill."""

    state = Param(Params._dummy(), "state", "fitted levels and medians as JSON",
                  typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, state: str | None = None):
        super().__init__()
        if state is not None:
            self._set(state=state)

    @property
    def levels(self) -> dict[str, list[str]]:
        return json.loads(self.getOrDefault(self.state))["levels"]

    @property
    def medians(self) -> dict[str, float | None]:
        return json.loads(self.getOrDefault(self.state))["medians"]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return feat.encode_categoricals(dataset, self.levels, self.medians, CFG)


class FeatureAssembler(Transformer, HasInputCols, HasOutputCol,
                       DefaultParamsReadable, DefaultParamsWritable):
    """Packs numeric and boolean columns into a dense vector column.

    Unlike a name-parsing assembler, columns are referenced exactly, so
    one-hot names holding dots or spaces work.  Nulls are not allowed: run
    the no-null gate first.
    """

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, outputCol: str = "features"):
        super().__init__()
        self._setDefault(outputCol="features")
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = ", ".join(f"CAST({exact_name(c)} AS DOUBLE)" for c in self.getInputCols())
        return dataset.withColumn(self.getOutputCol(), array_to_vector(F.expr(f"array({cols})")))


def fit_feature_model(cohort: DataFrame) -> CategoricalEncoderModel:
    """Fit levels and medians on labelled, cleaned loans."""
    return CategoricalEncoder().fit(cohort)
