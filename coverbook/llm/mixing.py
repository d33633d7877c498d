"""Sample a corpus to target mixture weights using iterative proportional fitting (raking).

Token counts are aggregated per *cell*: a combination of source, language and topic, or of any other
columns. Each cell has a weight. Raking rescales the weights to match the target marginal of each
dimension in turn, repeating until convergence (Deming and Stephan, 1940). The weight, capped at 1,
is the sampling probability of the cell's documents. When a cell reaches the cap, the other cells in
its marginals make up the shortfall.

Raking runs only on the cell table. Texts are scanned twice, and are not shuffled if the cell table
can be broadcast.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    create_map,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    transform,
    try_divide,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from coverbook.llm.documents import (
    WORD_PATTERN,
    nest_row,
    doc_id,
    identity,
    text,
    unnest_row,
    hash_to_uniform,
)
from coverbook.operators.joins import fits_broadcast, lookup
from coverbook.runtime import materialize

_log = logging.getLogger(__name__)

_SWEEPS_PER_PASS = 6
# Cap the weights, which would otherwise grow without bound when a target is infeasible.
_MAX_WEIGHT = 1e9


@dataclass(frozen=True)
class Marginal:
    """Target token distribution over the values of a column. Null is treated as its own value.

    A value's share is proportional to ``weight * tokens ** exponent``. With exponent 0 the weights
    alone set the shares, 1 preserves the corpus distribution, and anything in between flattens it.
    Values missing from ``weights`` default to ``other_weight``.
    """

    column: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 0.0
    exponent: float = 0.0

    def __post_init__(self):
        if min([self.other_weight, *self.weights.values()]) < 0:
            raise ValueError("Weights can't be negative.")

    @classmethod
    def tempered(cls, column: Column | str, exponent: float) -> "Marginal":
        """Create a marginal that smooths the corpus distribution by ``exponent``."""
        return cls(column, other_weight=1.0, exponent=exponent)

    def value(self) -> Column:
        """Return the marginal's column cast to string."""
        return (col(self.column) if isinstance(self.column, str) else self.column).cast(
            "string"
        )

    def claim(self, value: Column, token_count: Column) -> Column:
        """Return the unnormalized target share of a value with the given token count."""
        weight = lit(float(self.other_weight))
        if self.weights:
            entries = [
                lit(item)
                for name, w in self.weights.items()
                for item in (name, float(w))
            ]
            weight = coalesce(try_element_at(create_map(*entries), value), weight)
        return weight * F.pow(token_count, self.exponent)


def vocabulary_topic(num_topics: int) -> Column:
    """Assign an unlabeled document to one of ``num_topics`` topics by MinHash of its long words.

    The more of these words two documents share, the more likely they are to get the same topic.
    Documents with no long words get topic 0.
    """
    terms = regexp_extract_all(text(), lit(r"\p{L}{6,}"), 0)
    min_hash = array_min(transform(terms, lambda term: xxhash64(term)))
    return pmod(zeroifnull(min_hash), lit(num_topics))


@dataclass(frozen=True)
class MixConfig:
    """Settings for sampling an expected ``fraction`` of all tokens to match the ``marginals``.

    Token counts default to word counts unless ``tokens`` is set. Raking stops when every target is
    met within ``tolerance``, when the probabilities converge, or after ``max_sweeps``.
    """

    marginals: Mapping[str, Marginal]
    fraction: float
    tokens: Column | None = None
    seed: int = 0
    tolerance: float = 1e-4
    max_sweeps: int = 60

    def __post_init__(self):
        if not self.marginals or not 0 < self.fraction <= 1:
            raise ValueError(
                "A mix needs a marginal, and a fraction above 0 and at most 1."
            )


def calibrate_sampling(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each row's sampling probability and flag the sampled rows.

    Returns ``doc_id``, one column per marginal, ``n_tokens``, ``probability`` and ``sampled``.
    Sampling is without replacement, so a value with fewer tokens than its target is included in
    full and the shortfall is logged as a warning. A null source, language or topic is its own value.

    Null and empty texts have zero tokens and are sampled at their cell's rate; long texts are not
    truncated. Sampling uses a hash of the seed, id and text, so it is deterministic, ids may be
    null, and duplicate rows get the same result. Other columns are ignored; empty input produces
    empty output.
    """
    marginal_cols = [
        col(f"value{i}").alias(name) for i, name in enumerate(config.marginals)
    ]
    return _draw_sample(docs, config).select(
        "doc_id", *marginal_cols, "n_tokens", "probability", "sampled"
    )


def sample(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows sampled by `calibrate_sampling`, with all input columns."""
    return unnest_row(_draw_sample(docs, config).filter("sampled"))


def _draw_sample(docs: DataFrame, config: MixConfig) -> DataFrame:
    dimensions = {
        f"value{i}": marginal for i, marginal in enumerate(config.marginals.values())
    }
    token_count = (
        regexp_count(text(), lit(WORD_PATTERN))
        if config.tokens is None
        else config.tokens
    )
    nested_df = nest_row(
        docs,
        doc_id(),
        *[marginal.value().alias(name) for name, marginal in dimensions.items()],
        greatest(token_count.cast("long"), lit(0)).alias("n_tokens"),
        hash_to_uniform(lit(config.seed), *identity()).alias("draw"),
    )
    cells = materialize(
        nested_df.groupBy(*dimensions).agg(F.sum("n_tokens").alias("tokens"))
    )
    probabilities = _Raking(cells, dimensions, config.fraction).fit(
        config.tolerance, config.max_sweeps
    )
    joined_df = lookup(nested_df, probabilities, list(dimensions), nulls_match=True)
    return joined_df.withColumn("sampled", col("draw") < col("probability"))


class _Raking:
    """Iterative proportional fitting of a cell table, with the aggregation strategy chosen by size.

    A table small enough to broadcast is fitted in a single task, several sweeps at a time. A larger
    one uses partial aggregation and joins the sums back, which is robust to skew.
    """

    def __init__(
        self, cells: DataFrame, dimensions: Mapping[str, Marginal], fraction: float
    ):
        self._dimensions = dimensions
        self._small = fits_broadcast(cells)
        cells = self._summed(self._gathered(cells), "corpus", col("tokens"))
        for name, marginal in dimensions.items():
            cells = self._summed(cells, "supply", col("tokens"), name)
            raw_share = marginal.claim(col(name), col("supply"))
            # Prorate each value's unnormalized share across its cells so it is counted only once.
            cells = self._summed(
                cells, "claims", raw_share * try_divide("tokens", "supply")
            )
            share = zeroifnull(try_divide(raw_share, "claims"))
            cells = cells.withColumn(f"target_{name}", fraction * col("corpus") * share)
        self._cells = cells.drop("corpus", "supply", "claims").withColumn(
            "weight", lit(fraction)
        )

    def fit(self, tolerance: float, max_sweeps: int) -> DataFrame:
        """Fit the weights and return the sampling ``probability`` of each cell."""
        cells, max_error = self._cells, 0.0
        for _ in range(0, max_sweeps, _SWEEPS_PER_PASS):
            cells = cells.withColumn("before", _probability())
            for _ in range(_SWEEPS_PER_PASS):
                cells = self._sweep(cells)
            cells = self._gathered(materialize(cells))
            delta = F.abs(_probability() - col("before"))
            max_error, max_delta = cells.agg(
                *[zeroifnull(F.max(c)) for c in ("error", delta)]
            ).first()
            if min(max_error, max_delta) <= tolerance:
                break
        if max_error > tolerance:
            _log.warning("The mix misses a target by %.2f%% of it.", 100 * max_error)
        probabilities = cells.select(
            *self._dimensions, _probability().alias("probability")
        )
        return broadcast(probabilities) if self._small else probabilities

    def _sweep(self, cells: DataFrame) -> DataFrame:
        """Fit each marginal in turn, recording the largest relative ``error`` before rescaling."""
        error = lit(0.0)
        for name in self._dimensions:
            cells = self._summed(
                cells, "achieved", col("tokens") * _probability(), name
            )
            target = col(f"target_{name}")
            scale_factor = coalesce(try_divide(target, "achieved"), lit(1.0))
            updates = {
                "weight": least(col("weight") * scale_factor, lit(_MAX_WEIGHT)),
                "error": greatest(error, F.abs(try_divide("achieved", target) - 1)),
            }
            cells = cells.withColumns(updates)
            error = col("error")
        return cells

    def _gathered(self, cells: DataFrame) -> DataFrame:
        return cells.coalesce(1) if self._small else cells

    def _summed(
        self, cells: DataFrame, name: str, value: Column, *keys: str
    ) -> DataFrame:
        """Add column ``name`` with the sum of ``value`` grouped by ``keys``, or the grand total."""
        if self._small:
            return cells.withColumn(name, F.sum(value).over(Window.partitionBy(*keys)))
        cells = materialize(cells.drop(name))
        if not keys:
            return cells.withColumn(name, cells.agg(F.sum(value)).scalar())
        return lookup(
            cells,
            cells.groupBy(*keys).agg(F.sum(value).alias(name)),
            keys,
            nulls_match=True,
        )


def _probability() -> Column:
    return least("weight", lit(1.0))
