"""A pair of class-conditional bigram language models with Kneser-Ney smoothing.

In each class, discounted bigram counts are interpolated with the class's continuation counts, which
are in turn interpolated with the pooled continuation counts of both classes (Chen and Goodman,
1998). This *shared backoff* assigns a reasonable probability to n-grams unseen in one class.

Most n-grams are equally common in both classes, so their per-class estimates would only add noise
to a comparison. The models are therefore pruned: an n-gram keeps its own probabilities only if its
relative document frequency differs significantly between classes. All other n-grams back off, with
weights that normalize each distribution to sum to one.

Tokens are lowercased words split into pieces of up to five characters, so that inflected forms of a
stem share their first token in any language.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, ln, try_divide, when, zeroifnull

from coverbook.llm.tasks import Columns, map_slices, iter_text_chunks
from coverbook.operators.joins import lookup
from coverbook.runtime import materialize, run_concurrently

CLASSES = (0, 1)
DISCOUNT = 0.75

# Marks the start and end of a text.
BOUNDARY_TOKEN = ""

_TOKEN = re.compile(r"\w{1,5}")
_COUNTS_SCHEMA = (
    "label int, previous string, token string, count bigint, introduces int"
)


@dataclass(frozen=True)
class BackoffModel:
    """A pruned bigram model, with probabilities and backoff weights stored as natural logarithms.

    Probabilities are relative to the token's shared backoff probability. That probability is the
    same in both classes, so comparing them does not require a vocabulary table.
    """

    bigrams: dict[tuple[str, str], float]
    bigram_backoffs: dict[str, float]
    unigrams: dict[str, float]
    unigram_backoff: float

    def log_likelihood(self, tokens: Sequence[str]) -> float:
        """Return the log-likelihood of ``tokens[1:]``, each conditioned on the previous token."""
        total = sum(map(self.unigrams.get, tokens[1:], repeat(self.unigram_backoff)))
        total += sum(map(self.bigram_backoffs.get, tokens[:-1], repeat(0.0)))
        for previous, token in filter(self.bigrams.__contains__, pairwise(tokens)):
            total += self.bigrams[previous, token] - self.bigram_backoffs[previous]
            total -= self.unigrams.get(token, self.unigram_backoff)
        return total

    def over(self, other: "BackoffModel") -> "BackoffModel":
        """Return a model that scores the log-likelihood ratio to the paired model in one pass."""

        def subtract(left: dict, right: dict) -> dict:
            return {key: value - right[key] for key, value in left.items()}

        return BackoffModel(
            subtract(self.bigrams, other.bigrams),
            subtract(self.bigram_backoffs, other.bigram_backoffs),
            subtract(self.unigrams, other.unigrams),
            self.unigram_backoff - other.unigram_backoff,
        )


def iter_token_chunks(text: bytes) -> Iterator[list[str]]:
    """Yield a text's tokens, padded with boundary tokens, in chunks that overlap by one token."""
    tokens = [BOUNDARY_TOKEN]
    for chunk in iter_text_chunks(text):
        tokens = [tokens[-1], *_TOKEN.findall(chunk.decode(errors="replace").lower())]
        yield tokens
    yield [tokens[-1], BOUNDARY_TOKEN]


def fit_backoff_models(examples: DataFrame, min_evidence: float) -> list[BackoffModel]:
    """Fit one model per class from rows of UTF-8 ``text`` and ``label``.

    ``min_evidence`` is the minimum G statistic for an n-gram to be considered significant.
    """
    class_sizes = examples.agg(
        *[count_if(col("label") == label) for label in CLASSES]
    ).first()
    bigrams = materialize(
        map_slices(examples, _count_bigrams, _COUNTS_SCHEMA)
        .groupBy("previous", "token")
        .agg(
            *_per_class_columns("count", "sum(if(label = {}, count, 0))"),
            *_per_class_columns("texts", "count_if(label = {})"),
            *_per_class_columns("introduces", "sum(if(label = {}, introduces, 0))"),
        )
    )
    unigrams = materialize(
        bigrams.groupBy("token").agg(
            F.count("*").alias("continues"),
            *_per_class_columns("continues", "count_if(count{} > 0)"),
            *_per_class_columns("texts", "sum(introduces{})"),
        )
    )
    contexts = bigrams.groupBy("previous").agg(
        *_per_class_columns("context_count", "sum(count{})"),
        *_per_class_columns("context_types", "count_if(count{} > 0)"),
    )
    totals = unigrams.agg(
        F.sum("continues").alias("count"),
        F.count("*").alias("types"),
        *_per_class_columns("count", "sum(continues{})"),
        *_per_class_columns("types", "count_if(continues{} > 0)"),
    )
    is_significant = _g_statistic(class_sizes) >= min_evidence
    significant_bigrams = lookup(
        bigrams.filter(is_significant), contexts, "previous", how="inner"
    )
    significant_bigrams = lookup(
        significant_bigrams, unigrams.drop("texts0", "texts1"), "token", how="inner"
    )
    # Safe to collect: the sample size is bounded and few of its n-grams are significant.
    counts = run_concurrently(
        examples.sparkSession,
        significant_bigrams.collect,
        unigrams.filter(is_significant).collect,
        totals.first,
    )
    return [_build_pruned_model(label, *counts) for label in CLASSES]


def _build_pruned_model(
    label: int, bigrams: list[Row], unigrams: list[Row], totals: Row
) -> BackoffModel:
    def shared_prob(row: Row) -> float:
        # All out-of-vocabulary tokens count as one additional type.
        return _interpolate_probability(
            row.continues, totals["count"], totals.types, 1 / (totals.types + 1)
        )

    class_totals = totals[f"count{label}"], totals[f"types{label}"]
    unigram_probs = [
        _interpolate_probability(
            row[f"continues{label}"], *class_totals, shared_prob(row)
        )
        for row in unigrams
    ]
    unigram_log_ratios = {
        row.token: math.log(p / shared_prob(row))
        for row, p in zip(unigrams, unigram_probs)
    }
    unigram_backoff = _backoff_weight(
        unigram_probs, [shared_prob(row) for row in unigrams]
    )

    bigram_log_ratios = {}
    context_probs = defaultdict(list)
    context_lower_probs = defaultdict(list)
    for row in bigrams:
        lower_prob = shared_prob(row) * math.exp(
            unigram_log_ratios.get(row.token, unigram_backoff)
        )
        context_totals = row[f"context_count{label}"], row[f"context_types{label}"]
        prob = _interpolate_probability(
            row[f"count{label}"], *context_totals, lower_prob
        )
        bigram_log_ratios[row.previous, row.token] = math.log(prob / shared_prob(row))
        context_probs[row.previous].append(prob)
        context_lower_probs[row.previous].append(lower_prob)
    bigram_backoffs = {
        key: _backoff_weight(probs, context_lower_probs[key])
        for key, probs in context_probs.items()
    }
    return BackoffModel(
        bigram_log_ratios, bigram_backoffs, unigram_log_ratios, unigram_backoff
    )


def _interpolate_probability(
    count: int, total: int, n_types: int, lower_prob: float
) -> float:
    """Interpolate a discounted relative frequency with the lower-order probability."""
    return (
        (max(count - DISCOUNT, 0) + DISCOUNT * n_types * lower_prob) / total
        if total
        else lower_prob
    )


def _backoff_weight(probs: list[float], lower_probs: list[float]) -> float:
    return math.log((1 - math.fsum(probs)) / (1 - math.fsum(lower_probs)))


def _per_class_columns(prefix: str, template: str) -> list[Column]:
    return [expr(template.format(label)).alias(f"{prefix}{label}") for label in CLASSES]


def _g_statistic(class_sizes: Sequence[int]) -> Column:
    """Compute the G statistic from per-class counts of texts with and without an n-gram."""
    present_counts = [col(f"texts{label}") for label in CLASSES]
    absent_counts = [size - count for size, count in zip(class_sizes, present_counts)]
    terms = [
        when(
            count > 0,
            count * ln(try_divide(count * sum(class_sizes), sum(counts) * size)),
        )
        for counts in (present_counts, absent_counts)
        for size, count in zip(class_sizes, counts)
    ]
    return 2 * F.abs(sum(map(zeroifnull, terms)))


def _count_bigrams(batch: pa.RecordBatch) -> Columns:
    """Count bigrams per text. ``introduces`` flags the text's first bigram ending in each token."""
    rows = []
    for label, text in zip(batch["label"].to_pylist(), batch["text"].to_pylist()):
        counts = Counter(
            pair for chunk in iter_token_chunks(text) for pair in pairwise(chunk)
        )
        seen = set()
        for (previous, token), count in counts.items():
            rows.append((label, previous, token, count, int(token not in seen)))
            seen.add(token)
    return dict(zip(("label", "previous", "token", "count", "introduces"), zip(*rows)))
