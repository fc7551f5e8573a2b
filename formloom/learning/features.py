"""Feature engineering shared by the award and proposal models."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formloom.config import Product
from formloom.functions.awards import (
    ACTIVITY_TYPE,
    ADMIN_UNIT,
    RESEARCH_TEAM,
    SPONSOR,
    answer_as,
    referenced_ids,
)
from formloom.functions.times import timestamp_ntz_literal
from formloom.operators.documents import current
from formloom.sources.scratch import checkpoint

# Feature hashing lets new tenants and categories be scored without a vocabulary or a refit.
HASH_BUCKETS = 1024

# Categories in the sponsor table. Other or unknown categories make up the remaining share.
SPONSOR_KINDS = ("federal", "state", "foundation", "industry", "internal")

_PREFIX = "feature_"


def numeric_feature(name: str, value: Column) -> dict[str, Column]:
    """Return a numeric feature and a missing-value indicator so the model can learn from nulls."""
    return {
        name: value.cast("double"),
        f"{name}_missing": F.isnull(value).cast("double"),
    }


def build_feature_table(
    documents: DataFrame,
    sponsors: DataFrame,
    product: Product,
    features: Mapping[str, Column],
    outcome: Column,
    train_cutoff: datetime,
) -> DataFrame:
    """Build a narrow, checkpointed table for training or scoring, one row per current document.

    Includes the given and shared features, ``outcome``, and ``is_past`` (whether the document was
    created before ``train_cutoff``). All sponsors are included, encoded as a share per category.
    """
    team_size = F.size(referenced_ids(RESEARCH_TEAM))
    document_features = {
        "tenant": F.col("tenant_id"),
        "activity": answer_as(ACTIVITY_TYPE, "varchar"),
        "units": F.log1p(F.size(referenced_ids(ADMIN_UNIT))),
        "sponsors": F.log1p(F.size(referenced_ids(SPONSOR))),
        **numeric_feature("team", F.when(team_size > 0, F.log(team_size))),
        **features,
    }
    inputs = {_PREFIX + name: value for name, value in document_features.items()}
    is_past = F.coalesce(
        F.col("create_date") < timestamp_ntz_literal(train_cutoff), F.lit(False)
    )
    cols = {
        "outcome": outcome,
        "is_past": is_past,
        "sponsor_ids": referenced_ids(SPONSOR),
        **inputs,
    }
    key_cols = [product.id_column, "tenant_id"]
    latest_df = checkpoint(current(documents, product, **cols).select(*key_cols, *cols))
    share_exprs = {
        f"{_PREFIX}{kind}_share": F.count_if(F.col("sponsor_kind") == kind)
        / F.count("*")
        for kind in SPONSOR_KINDS
    }
    sponsor_shares_df = (
        latest_df.select(*key_cols, F.explode_outer("sponsor_ids").alias("sponsor_id"))
        .join(sponsors, "sponsor_id", "left")
        .groupBy(*key_cols)
        .agg(*(share.alias(name) for name, share in share_exprs.items()))
    )
    return checkpoint(latest_df.drop("sponsor_ids").join(sponsor_shares_df, key_cols))


def train(train_df: DataFrame, estimator: Estimator, path: str) -> PipelineModel:
    """Fit a model on :func:`build_feature_table` output, save it to a new path and reload it."""
    feature_cols = [name for name in train_df.columns if name.startswith(_PREFIX)]
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=HASH_BUCKETS
    )
    Pipeline(stages=[hasher, estimator]).fit(train_df).save(path)
    return PipelineModel.load(path)
