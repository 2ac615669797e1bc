"""Score document toxicity using the log-likelihood ratio between a toxic and a non-toxic language model.

The models are fitted on a bounded, hash-based sample of the labelled documents: at most ``max_examples`` rows and
``max_bytes`` of text per class. Each document is then scored on its full text, with no other features. A logistic
calibration curve converts the per-word log-likelihood ratio to a probability. The curve is fitted on a held-out quarter
of the sample, scored by models trained on the rest.

Labels that are null or match no document are ignored, and an id with multiple labels is toxic if any of them is. A text
with no words scores like a typical non-toxic text. If either class has no labels, every score equals the fraction of
toxic labels, or 0 if there are none.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asinh,
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from outlay.llm.blocks import iter_text_blocks
from outlay.llm.kneser_ney import ClassModels, fit_class_models
from outlay.llm.rows import (
    row_key_columns,
    checkpoint_with_serial,
    text_or_empty,
    unwrap_documents,
    wrap_documents,
)
from outlay.operators.shaping import union_by_name
from outlay.sources.workspace import checkpoint_with_metrics, materialize

THRESHOLD = 0.3
MAX_EXAMPLES = 4000
MAX_BYTES = 2**23
# Pseudocount of non-toxic words added to each text, so that short texts cannot produce an extreme per-word mean.
PRIOR_WORDS = 20

_CALIBRATION_FOLDS = 4
_NEWTON_STEPS = 50
_SLOPE_PENALTY = 0.1
_MIN_SPREAD = 1e-3


class Calibration(NamedTuple):
    """Logistic calibration of the per-word log-likelihood ratio, centred on non-toxic texts and asinh-compressed."""

    centre: float
    spread: float
    slope: float
    intercept: float

    def probability(self, log_ratio: Column, n_words: Column) -> Column:
        """Return the probability that a text is toxic, given its total log-likelihood ratio and word count."""
        feature = asinh(
            (log_ratio - self.centre * n_words) / (n_words + PRIOR_WORDS) / self.spread
        )
        return 1 / (1 + exp(-self.intercept - self.slope * feature))


class ToxicityModel(NamedTuple):
    """The toxic and non-toxic language models and their calibration curve."""

    languages: ClassModels
    calibration: Calibration

    def _scored(self, df: DataFrame, text: Column) -> DataFrame:
        with_likelihoods = _with_log_likelihoods(df, text, self.languages)
        log_ratio = col("toxic_ll") - col("ordinary_ll")
        return with_likelihoods.withColumn(
            "score", self.calibration.probability(log_ratio, col("n_words"))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, n_words, toxic_ll, ordinary_ll, score) for each row, without a shuffle."""
        return self._scored(
            docs.select(col("doc_id").cast("bigint"), "text"), col("text")
        ).drop("text")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, in one scan without a shuffle."""
        return unwrap_documents(
            self._scored(wrap_documents(docs), col("document.text")).where(
                col("score") < threshold
            )
        )


def _with_log_likelihoods(
    df: DataFrame, text: Column, models: ClassModels
) -> DataFrame:
    @arrow_udf("n_words long, toxic_ll double, ordinary_ll double")
    def compute_log_likelihoods(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks([pa.record_batch({"text": texts})])
        scored_batches = [
            pa.record_batch(models.log_likelihoods(block["text"])) for block in blocks
        ]
        return pa.concat_batches(scored_batches).to_struct_array()

    # Mark the UDF as nondeterministic; otherwise Spark may evaluate it once per struct field.
    log_likelihoods = compute_log_likelihoods.asNondeterministic()(
        coalesce(text.cast("binary"), lit(b""))
    )
    return df.withColumn("measured", log_likelihoods).select(*df.columns, "measured.*")


def _limit_per_class(df: DataFrame, max_rows: int, *order: Column | str) -> DataFrame:
    return union_by_name(
        df.where(col("toxic") == label).orderBy(*order).limit(max_rows)
        for label in (0, 1)
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> tuple[DataFrame, float]:
    """Return a materialized sample (doc_id, text, toxic) and the fraction of all labelled ids that are toxic."""
    labels_by_id = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(boolean(toxic)) AS toxic")
        .dropna()
        .groupBy("doc_id")
    )
    doc_labels, metrics = checkpoint_with_metrics(
        labels_by_id.agg(F.max("toxic").alias("toxic")), share=avg("toxic")
    )
    sampled_labels = broadcast(
        _limit_per_class(doc_labels, max_examples, xxhash64("doc_id"))
    )
    candidates = checkpoint_with_serial(
        docs.select(*row_key_columns(), text_or_empty().alias("text")).join(
            sampled_labels, "doc_id"
        )
    )

    # An id can match any number of rows and text length is unbounded, so apply the limits to the joined rows too.
    sizes = candidates.select(
        "serial", "toxic", "text_hash", octet_length("text").alias("bytes")
    )
    sizes = sizes.where(col("bytes") <= max_bytes).dropDuplicates(
        ["toxic", "text_hash"]
    )
    running_bytes = F.sum("bytes").over(
        Window.partitionBy("toxic").orderBy("text_hash")
    )
    running_totals = _limit_per_class(sizes, max_examples, "text_hash").select(
        "serial", running_bytes.alias("bytes")
    )
    examples = candidates.join(
        broadcast(running_totals.where(col("bytes") <= max_bytes)),
        "serial",
        "left_semi",
    )
    return (
        materialize(examples.select("doc_id", "text", "toxic")).rows,
        metrics["share"] or 0.0,
    )


def _calibrate(scored: pd.DataFrame, toxic_prior: float) -> Calibration:
    """Fit the calibration curve on held-out examples by Newton's method, reweighting classes to the label prior."""
    is_toxic = scored["toxic"].to_numpy() == 1
    n_words = scored["n_words"].to_numpy()
    with np.errstate(divide="ignore"):
        prior_log_odds = float(np.log(toxic_prior) - np.log1p(-toxic_prior))
    if is_toxic.all() or not is_toxic.any():
        return Calibration(0.0, _MIN_SPREAD, 1.0, prior_log_odds)

    log_ratio = (scored["toxic_ll"] - scored["ordinary_ll"]).to_numpy()
    centre = float(np.median(log_ratio[~is_toxic] / n_words[~is_toxic]))
    log_ratio_per_word = (log_ratio - centre * n_words) / (n_words + PRIOR_WORDS)
    spread = max(float(np.median(log_ratio_per_word[is_toxic])), _MIN_SPREAD)
    features = np.column_stack(
        [np.arcsinh(log_ratio_per_word / spread), np.ones(len(is_toxic))]
    )
    weights = np.where(
        is_toxic,
        toxic_prior / is_toxic.mean(),
        (1 - toxic_prior) / (1 - is_toxic.mean()),
    )
    penalty = np.diag([_SLOPE_PENALTY, 1e-6])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        gradient = (
            features.T @ (weights * (predicted - is_toxic)) + penalty @ coefficients
        )
        hessian = (
            features.T * (weights * predicted * (1 - predicted)) @ features + penalty
        )
        coefficients -= np.clip(np.linalg.solve(hessian, gradient), -1, 1)
    slope, intercept = coefficients.tolist()
    return (
        Calibration(centre, spread, slope, intercept)
        if slope > 0
        else Calibration(centre, 1.0, 1.0, prior_log_odds)
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_BYTES,
) -> ToxicityModel:
    """Fit a toxicity model on the documents referenced by ``labels`` (doc_id, toxic). The limits apply per class."""
    examples, toxic_prior = _sample_examples(docs, labels, max_examples, max_bytes)
    # A word and its separator take at least two bytes, so this bounds the size of every broadcast table.
    max_words = max_bytes + max_examples
    is_held_out = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    calibration_models = fit_class_models(examples.where(~is_held_out), max_words)
    scored = _with_log_likelihoods(
        examples.where(is_held_out), col("text"), calibration_models
    ).where("n_words > 0")
    calibration = _calibrate(scored.drop("text").toArrow().to_pandas(), toxic_prior)
    return ToxicityModel(fit_class_models(examples, max_words), calibration)
