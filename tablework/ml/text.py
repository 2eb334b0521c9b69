"""Text classification with hashed term counts and logistic regression."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 262_144


def text_pipeline(text_col: str = "text", label_col: str = "label", num_features: int = NUM_FEATURES,
                  max_iter: int = 10, reg_param: float = 0.001) -> Pipeline:
    """Lower-case, split on whitespace, hash terms into counts, fit a logistic regression."""
    tokens = RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=r"\s+", gaps=True, toLowercase=True)
    tf = HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=num_features)
    lr = LogisticRegression(featuresCol="_features", labelCol=label_col, maxIter=max_iter, regParam=reg_param)
    return Pipeline(stages=[tokens, tf, lr])


def fit_and_save(train: DataFrame, model_path: str, **kwargs) -> PipelineModel:
    model = text_pipeline(**kwargs).fit(train)
    model.write().overwrite().save(model_path)
    return model


def score(model: PipelineModel, rows: DataFrame, key: str) -> DataFrame:
    """``key``, the probability of label 1 and the 0/1 prediction (probability > 0.5)."""
    scored = model.transform(rows)
    p1 = vector_to_array(F.col("probability"))[1]
    return scored.select(
        key, p1.alias("probability"), F.when(p1 > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction")
    )
