"""Shared helpers for fitting and applying linear and logistic regression models in the supervised jobs."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame

# Minimal L2 regularization to keep the fit well defined with constant features or perfectly separable classes.
_RIDGE_PENALTY = 1e-3


def fit(
    train_df: DataFrame, feature_cols: Sequence[str], family: str
) -> PipelineModel | None:
    """Fit a ``gaussian`` or ``binomial`` GLM to the ``label`` column, or return None if there is no training data.

    Each iteration is one distributed pass that aggregates a small matrix. There is no sampling, so the model does not
    depend on how the training data is partitioned.
    """
    if train_df.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    glm = GeneralizedLinearRegression(family=family, regParam=_RIDGE_PENALTY, tol=1e-3)
    return Pipeline(stages=[assembler, glm]).fit(train_df)


def predict(model: PipelineModel | None, df: DataFrame, fallback: Column) -> DataFrame:
    """Add a ``prediction`` column from the model, or from ``fallback`` if there was too little history to fit one."""
    return (
        df.withColumn("prediction", fallback)
        if model is None
        else model.transform(df).drop("features")
    )
