"""Impute missing or unparseable award amounts from the other form fields."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.config import AWARD
from formloom.functions.awards import END, START, amount, answer_as
from formloom.learning.features import build_feature_table, numeric_feature, train

# L2 (ridge) penalty on the summed loss. Shrinks the coefficients of rare categories.
_REG_PARAM = 1.0


def estimate_amounts(
    awards: DataFrame, sponsors: DataFrame, model_path: str, train_cutoff: datetime
) -> DataFrame:
    """Train on awards with a positive amount created before ``train_cutoff``; score the rest.

    Amounts span orders of magnitude, so the regression is fit on log amounts, in a single pass.
    Estimates are clipped to the training range, and are NULL if there is no training data.
    """
    duration_days = F.datediff(answer_as(END, "date"), answer_as(START, "date"))
    features = numeric_feature("years", F.log((duration_days + 1) / 365.25))
    features_df = build_feature_table(
        awards, sponsors, AWARD, features, amount(), train_cutoff
    )
    is_train = F.col("is_past") & F.coalesce(F.col("outcome") > 0, F.lit(False))
    train_df = features_df.filter(is_train).withColumn("label", F.log("outcome"))
    n_train, y_min, y_max = train_df.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    scored_df = features_df.filter(~is_train)
    estimate = F.lit(None).cast("double")
    if n_train:
        regression = LinearRegression(
            solver="normal", regParam=_REG_PARAM / n_train, standardization=False
        )
        scored_df = train(train_df, regression, model_path).transform(scored_df)
        # Round off floating-point noise that depends on task completion order.
        estimate = F.exp(
            F.least(F.greatest(F.round("prediction", 4), F.lit(y_min)), F.lit(y_max))
        )
    return scored_df.select(
        "award_id",
        "tenant_id",
        F.col("outcome").alias("amount"),
        estimate.alias("estimate"),
    )
