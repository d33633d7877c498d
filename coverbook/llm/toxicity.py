"""Toxicity scoring based on the likelihood ratio of a toxic and a non-toxic language model.

The two language models (see `kneser_ney`) are fitted on a bounded sample of the labelled texts. The
per-token log-likelihood ratio is converted to a probability with Platt scaling (Platt, 1999),
fitted on a held-out fifth of the sample. Scoring reads each text once, without truncation, and
requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, get, length, lit, pmod
from pyspark.sql.types import StructType

from coverbook.llm.documents import (
    IDENTITY_COLUMNS,
    doc_id,
    identity,
    text_bytes,
    hash_to_uniform,
)
from coverbook.llm.kneser_ney import (
    CLASSES,
    BackoffModel,
    fit_backoff_models,
    iter_token_chunks,
)
from coverbook.llm.tasks import Columns, batch_to_columns, map_slices
from coverbook.operators.joins import broadcast_if_small, lookup
from coverbook.runtime import materialize, scratch_scope

SAMPLE_BYTES_PER_CLASS = 24 << 20
MIN_EVIDENCE = 15.0

# Per-row overhead charged to the sample budget, so that the row count is bounded too.
_ROW_BYTES = 100
_CALIBRATION_PARTS = 5
_MIN_CALIBRATION_TEXTS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """The toxic to non-toxic likelihood ratio model and its Platt scaling coefficients."""

    ratio: BackoffModel
    slope: float
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_bytes: int = SAMPLE_BYTES_PER_CLASS,
    min_evidence: float = MIN_EVIDENCE,
) -> ToxicityModel:
    """Fit a toxicity model on the texts whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    A class with more than ``sample_bytes`` of text is downsampled to about that size, which also
    bounds the model size. Texts are deduplicated. Null ids and labels are ignored, and conflicting
    labels resolve to toxic. If either class has no texts, every score is the smoothed proportion
    of toxic texts.
    """
    with scratch_scope(docs.sparkSession):
        examples, sample_rates = _sample_training_data(docs, labels, sample_bytes)
        is_holdout = pmod(F.hash("text"), lit(_CALIBRATION_PARTS)) == 0
        holdout_counts = examples.agg(
            *[count_if(is_holdout & (col("label") == c)) for c in CLASSES]
        )
        train_df = calibration_df = examples
        # If the holdout set is too small, calibrate on the training data instead.
        if min(holdout_counts.first()) >= _MIN_CALIBRATION_TEXTS:
            train_df, calibration_df = examples.filter(~is_holdout), examples.filter(
                is_holdout
            )
        non_toxic_model, toxic_model = fit_backoff_models(train_df, min_evidence)
        ratio = toxic_model.over(non_toxic_model)
        scored = sorted(
            _with_log_ratios(calibration_df, ratio)
            .select("log_ratio", "label")
            .collect()
        )
    log_ratios, classes = np.array(scored).reshape(-1, 2).T
    return ToxicityModel(
        ratio,
        *_fit_platt_scaling(log_ratios, classes, 1 / sample_rates[classes.astype(int)])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, per-token ``log_ratio`` and toxicity probability ``score``.

    Scores depend only on the text, so ids may be null or duplicated and identical texts score the
    same. A null or empty text is scored on its end token alone, and long texts are not truncated.
    Other columns are ignored. Empty input produces empty output.
    """
    logit = model.slope * col("log_ratio") + model.intercept
    ratios = _with_log_ratios(docs.select(doc_id(), text_bytes()), model.ratio)
    return ratios.withColumn("score", 1 / (1 + exp(-logit)))


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, sample_bytes: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a sample of distinct (``text``, ``label``) rows and each class's sampling rate.

    Sampling needs only hashes and sizes, so regardless of the number of labels, only the sampled
    texts are shuffled, excluding their duplicates.
    """
    labelled = materialize(_get_labelled_sizes(docs, labels))
    class_sizes = dict(labelled.groupBy("label").agg(F.sum("size")).collect())
    sample_rates = np.array(
        [
            sample_bytes / max(class_sizes.get(label, 0), sample_bytes)
            for label in CLASSES
        ]
    )
    sampled = materialize(
        labelled.filter(
            hash_to_uniform(col("text_hash")) < get(lit(sample_rates), "label")
        )
        .groupBy("text_hash")
        .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
    )
    texts = docs.select(*identity(), text_bytes())
    examples = lookup(texts, broadcast_if_small(sampled), IDENTITY_COLUMNS, how="inner")
    return materialize(examples.select("text", "label").distinct()), sample_rates


def _get_labelled_sizes(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each labelled row's `identity`, ``label`` and ``size`` in the sample budget."""
    valid_labels = (
        labels.select(doc_id(), col("toxic").cast("int").alias("label"))
        .filter(col("label").isin(*CLASSES))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sizes = docs.select(*identity(), (length(text_bytes()) + _ROW_BYTES).alias("size"))
    return lookup(sizes, valid_labels, "doc_id", how="inner")


def _with_log_ratios(texts: DataFrame, ratio: BackoffModel) -> DataFrame:
    schema = StructType(
        [*texts.drop("text").schema, *StructType.fromDDL("log_ratio double")]
    )
    broadcast_ratio = texts.sparkSession.sparkContext.broadcast(ratio)
    return map_slices(texts, _compare, schema, ratio=broadcast_ratio)


def _compare(batch: pa.RecordBatch, ratio: Broadcast) -> Columns:
    def mean_log_ratio(text: bytes) -> float:
        chunk_stats = [
            (ratio.value.log_likelihood(chunk), len(chunk) - 1)
            for chunk in iter_token_chunks(text)
        ]
        total, num_tokens = map(sum, zip(*chunk_stats))
        return total / num_tokens

    return batch_to_columns(batch) | {
        "log_ratio": list(map(mean_log_ratio, batch["text"].to_pylist()))
    }


def _fit_platt_scaling(
    log_ratios: np.ndarray, classes: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept with Newton's method.

    Label smoothing keeps them finite when the classes are perfectly separable.
    """
    positives = classes.sum()
    negatives = (1 - classes).sum()
    targets = np.where(classes, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.stack([log_ratios, np.ones(len(log_ratios))], axis=1)

    def loss(coefs: np.ndarray) -> float:
        logits = inputs @ coefs
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    coefs = np.zeros(2)
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -inputs @ coefs))
        hessian = inputs.T * (weights * probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (weights * (targets - probs)))
        coefs = min((coefs + step / 2**halvings for halvings in range(12)), key=loss)
        if np.abs(step).max() < 1e-9:
            break
    return float(coefs[0]), float(coefs[1])
