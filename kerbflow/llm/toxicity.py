"""Toxicity scoring using the likelihood ratio of toxic and non-toxic language models.

The models are the class-conditional Kneser-Ney models from :mod:`kerbflow.llm.kneser_ney`. Their
log-likelihoods are normalized by text length, and a logistic function maps the difference to a
score, with 0.5 at the threshold that best separates the training documents.

Texts are never truncated, and identical texts and duplicate rows get identical scores. A text that
is null or has no words scores 0, as does every text if either class has no examples. A score of
exactly 0.5 is classified as toxic. Labels that are null or lack an id are ignored, and a document
with conflicting labels is treated as toxic. Empty input produces an empty result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.corpus import doc_id, text_or_empty
from kerbflow.llm.execution import checkpoint
from kerbflow.llm.groups import sample_per_key
from kerbflow.llm.kneser_ney import SmoothingConfig, fit_class_models
from kerbflow.llm.words import text_slices

_LIKELIHOOD_SCHEMA = "ordinary double, toxic double, words long"
_LOG_ODDS_OF_TYPICAL_ORDINARY = -5.0


@dataclass(frozen=True)
class ToxicityModel:
    """Broadcast class models and the logistic calibration of their log-likelihood ratio."""

    models: Broadcast
    threshold: float = np.inf
    slope: float = 1.0

    def likelihoods(self, text: Column) -> Column:
        """Return a struct of per-token log-likelihoods (``ordinary``, ``toxic``) and ``words``."""
        models = self.models

        @F.arrow_udf(_LIKELIHOOD_SCHEMA)
        def class_likelihoods(texts: pa.Array) -> pa.Array:
            results = [
                models.value.log_likelihoods(texts[rows]) for rows in text_slices(texts)
            ]
            means, word_counts = map(np.concatenate, zip(*results))
            return pa.StructArray.from_arrays(
                [*means.T, word_counts], ["ordinary", "toxic", "words"]
            )

        return class_likelihoods(text)

    def score(self, likelihoods: Column) -> Column:
        """Convert the result of :meth:`likelihoods` to a toxicity score between 0 and 1."""
        log_odds = (
            likelihoods["toxic"] - likelihoods["ordinary"] - self.threshold
        ) * self.slope
        return F.when(likelihoods["words"] > 0, 1 / (1 + F.exp(-log_odds))).otherwise(
            0.0
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    documents_per_class: int = 10_000,
    smoothing: SmoothingConfig = SmoothingConfig(),
) -> ToxicityModel:
    """Fit a toxicity model on documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Samples at most ``documents_per_class`` documents per class by hash, with one text per document.
    This bounds the number of broadcast ids and of scores collected for calibration.
    """
    doc_labels = labels.select(doc_id(), F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    doc_labels = doc_labels.join(
        docs.select(doc_id()).distinct(), "doc_id", "left_semi"
    )
    sampled_labels = sample_per_key(
        checkpoint(doc_labels), "label", documents_per_class
    )
    texts = docs.select(doc_id(), text_or_empty()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    examples = checkpoint(examples.select("label", "text").distinct())

    models = docs.sparkSession.sparkContext.broadcast(
        fit_class_models(examples, smoothing)
    )
    likelihoods = ToxicityModel(models).likelihoods(F.col("text"))
    log_ratios = examples.select(
        likelihoods["toxic"] - likelihoods["ordinary"], F.col("label") == 1
    )
    return ToxicityModel(
        models,
        *_fit_calibration(*(column.to_numpy() for column in log_ratios.toArrow())),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` and both per-token log-likelihoods per row."""
    likelihoods_df = docs.select(
        doc_id(), model.likelihoods(text_or_empty()).alias("likelihoods")
    )
    score = model.score(F.col("likelihoods"))
    return likelihoods_df.select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        F.col("likelihoods.toxic").alias("toxic_log_likelihood"),
        F.col("likelihoods.ordinary").alias("ordinary_log_likelihood"),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows with a toxicity score below 0.5, preserving all columns."""
    return docs.filter(model.score(model.likelihoods(text_or_empty())) < 0.5)


def _fit_calibration(
    log_ratios: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Return the minimum-error threshold, with ties broken by widest margin, and the slope."""
    values, inverse_indices = np.unique(log_ratios, return_inverse=True)
    if len(values) < 2 or is_toxic.all() or not is_toxic.any():
        return np.inf, 1.0
    extra_errors = np.cumsum(np.bincount(inverse_indices, np.where(is_toxic, 1, -1)))[
        :-1
    ]
    best_index = np.argmax(np.diff(values) * (extra_errors == extra_errors.min()))
    threshold = values[best_index : best_index + 2].mean()
    typical_ratio = min(np.median(log_ratios[~is_toxic]), values[best_index])
    return float(threshold), float(
        _LOG_ODDS_OF_TYPICAL_ORDINARY / min(typical_ratio - threshold, -1e-12)
    )
