"""Predict a proposal's funding probability from the forms of funded and declined proposals."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.config import PROPOSAL
from formloom.functions.awards import REQUESTED_AMOUNT, answer_as
from formloom.learning.features import build_feature_table, numeric_feature, train

# L2 (ridge) penalty on the summed loss. Shrinks the coefficients of rare categories.
_REG_PARAM = 5.0
_TYPICAL_REQUESTED_AMOUNT = 100_000


def predict_funding(
    proposals: DataFrame, sponsors: DataFrame, model_path: str, train_cutoff: datetime
) -> DataFrame:
    """Train on funded or declined proposals created before ``train_cutoff``; score the rest.

    Features come only from the tenant, the form and its sponsors. If there is no training data,
    every proposal gets a probability of 0.5.
    """
    features = {
        **numeric_feature(
            "requested",
            F.log(
                answer_as(REQUESTED_AMOUNT, "number").cast("double")
                / _TYPICAL_REQUESTED_AMOUNT
            ),
        ),
        **numeric_feature("review_score", answer_as("review score", "number")),
        "resubmission": answer_as("resubmission", "boolean"),
    }
    label = F.expr("CASE status_key WHEN 'funded' THEN 1 WHEN 'declined' THEN 0 END")
    features_df = build_feature_table(
        proposals, sponsors, PROPOSAL, features, label, train_cutoff
    )
    is_train = F.col("is_past") & F.isnotnull("outcome")
    scored_df = features_df.filter(~is_train)
    probability = F.lit(0.5)
    if n_train := features_df.filter(is_train).count():
        regression = LogisticRegression(
            labelCol="outcome", regParam=_REG_PARAM / n_train, standardization=False
        )
        scored_df = train(
            features_df.filter(is_train), regression, model_path
        ).transform(scored_df)
        # Round off floating-point noise that depends on task completion order.
        probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return scored_df.select(
        "proposal_id",
        "tenant_id",
        F.col("outcome").alias("label"),
        probability.alias("probability"),
    )
