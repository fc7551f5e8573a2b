"""Document quality scoring by positive-unlabelled learning, with trusted examples as positives.

The corpus is read once into a feature table. Weights are fitted on a bounded sample, the class
prior is estimated from all documents, and all scoring runs in the JVM.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formloom.llm.corpus import flag_documents, prepare_texts
from formloom.llm.pu_learning import estimate_prior, fit_non_negative, fit_ranker
from formloom.llm.text_features import extract_text_features
from formloom.llm.workers import MEGABYTE, Batches, map_batches, iter_text_chunks
from formloom.sources.scratch import scratch_table

_SCORE_BINS = 1000
# The ranker's two classes overlap heavily, so it needs stronger regularisation than the classifier.
_RANKER_PENALTY = 1e-3


class _Sample(NamedTuple):
    """Sampled feature rows and the fold (0 or 1) that each belongs to."""

    features: np.ndarray
    half: np.ndarray

    def outside(self, fold: int) -> np.ndarray:
        """Return the rows of the other fold, or all rows if that fold is empty."""
        return (
            self.features[self.half != fold]
            if (self.half != fold).any()
            else self.features
        )


def _featurize_partition(batches: Batches) -> Batches:
    for doc_ids, texts in iter_text_chunks(batches, 4 * MEGABYTE):
        matrix = extract_text_features(texts)
        offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
        features = pa.ListArray.from_arrays(offsets, matrix.ravel())
        yield pa.record_batch({"doc_id": doc_ids, "features": features})


def _sample_rows(df: DataFrame, n_rows: int, sample_size: int) -> _Sample:
    """Collect the ``sample_size`` rows with the lowest ``lot`` hash, filtering before the sort."""
    candidates = df.filter(F.col("lot") <= (2 * sample_size + 100) / n_rows)
    table = (
        candidates.orderBy("lot", "doc_id")
        .limit(sample_size)
        .select("features", "half")
        .toArrow()
    )
    values = table["features"].combine_chunks().flatten().to_numpy()
    return _Sample(values.reshape(len(table), -1), table["half"].to_numpy())


def _predict_probability(model: np.ndarray) -> Column:
    weights = F.expr(
        f"array({', '.join(f'{weight!r}D' for weight in model[:-1].tolist())})"
    )
    products = F.zip_with("features", weights, lambda feature, weight: feature * weight)
    return 1 / (
        1
        + F.exp(-F.aggregate(products, F.lit(float(model[-1])), lambda acc, x: acc + x))
    )


def _estimate_class_prior(
    df: DataFrame, positive: _Sample, unlabelled: _Sample
) -> float:
    """Estimate the class prior from the out-of-fold ranker scores of all documents."""
    rankers = [
        fit_ranker(positive.outside(fold), unlabelled.outside(fold), _RANKER_PENALTY)
        for fold in (0, 1)
    ]
    score = F.when(F.col("half") == 0, _predict_probability(rankers[0])).otherwise(
        _predict_probability(rankers[1])
    )
    histogram = (
        df.groupBy(F.floor(score * _SCORE_BINS).alias("bin"))
        .agg(F.count_if("trusted").alias("trusted"), F.count("*").alias("all"))
        .toArrow()
        .sort_by([("bin", "descending")])
    )
    return estimate_prior(histogram["trusted"].to_numpy(), histogram["all"].to_numpy())


def score_quality(
    documents: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    sample_size: int = 20_000,
    penalty: float = 1e-5,
) -> DataFrame:
    """Return a ``score`` from 0 to 1 for each document's similarity to the trusted documents.

    ``trusted`` lists documents by ``doc_id``. They are assumed to be a representative sample of the
    good documents, and the whole corpus is the unlabelled set. ``prior`` is the fraction of good
    documents; it is estimated unless given, and returned as a column. Weights are fitted on at most
    ``sample_size`` trusted and ``sample_size`` unlabelled documents, sampled by a hash of their id.
    Features are derived from the text only.

    Null and empty texts get the same score, as do identical texts. If no document is trusted, every
    score is 0.5 and the prior is null. Null, duplicate and unknown trusted ids have no effect. Rows
    with a null id are dropped, rows are deduplicated by id, other columns are not read, and empty
    input returns no rows.
    """
    schema = "doc_id long, features array<float>"
    features = scratch_table(
        map_batches(prepare_texts(documents), _featurize_partition, schema)
    )
    id_hash = F.xxhash64("doc_id")
    flagged_df = flag_documents(features, trusted, "trusted").withColumns(
        {
            "lot": F.shiftrightunsigned(id_hash, 1) / 2.0**63,
            "half": id_hash.bitwiseAND(1),
        }
    )
    n_trusted, n_total = flagged_df.agg(F.count_if("trusted"), F.count("*")).first()
    if n_trusted == 0:
        return flagged_df.selectExpr("doc_id", "0.5D AS score", "double(NULL) AS prior")
    positive = _sample_rows(flagged_df.filter("trusted"), n_trusted, sample_size)
    unlabelled = _sample_rows(flagged_df, n_total, sample_size)
    if prior is None:
        prior = _estimate_class_prior(flagged_df, positive, unlabelled)
    score = _predict_probability(
        fit_non_negative(positive.features, unlabelled.features, prior, penalty)
    )
    return features.select("doc_id", score.alias("score"), F.lit(prior).alias("prior"))
