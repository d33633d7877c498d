"""Tests that raking matches a reference implementation and samples meet the target marginals."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from coverbook.llm import queries
from coverbook.llm.mixing import Marginal, MixConfig, calibrate_sampling, sample
from tests.llm.corpora import (
    to_row_multiset,
    make_documents_df,
    make_edge_case_rows,
    with_clashing_columns,
)

SOURCE_SHARES = {"web": 0.4, "books": 0.35, "code": 0.25}
LANGUAGE_SHARES = {"en": 0.55, "de": 0.45}
MARGINALS = {
    "source": Marginal("source", SOURCE_SHARES),
    "lang": Marginal("lang", LANGUAGE_SHARES),
}


def make_skewed_rows(count: int) -> list[tuple]:
    rng, rows = random.Random(1), []
    for doc_id in range(count):
        source = rng.choices(list(SOURCE_SHARES), [6, 2, 2])[0]
        lang = rng.choices(list(LANGUAGE_SHARES), [3 if source == "web" else 1, 1])[0]
        rows.append((doc_id, "word " * rng.randint(1, 30), lang, source))
    return rows


def compute_token_shares(rows: list, column: str, weight_fn) -> dict:
    totals = Counter()
    for row in rows:
        totals[row[column]] += row.n_tokens * weight_fn(row)
    return {value: tokens / totals.total() for value, tokens in totals.items()}


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_probabilities_match_reference_raking(request, session):
    rows = make_skewed_rows(12_000)
    token_counts = np.zeros((len(SOURCE_SHARES), len(LANGUAGE_SHARES)))
    for _, text, lang, source in rows:
        token_counts[
            list(SOURCE_SHARES).index(source), list(LANGUAGE_SHARES).index(lang)
        ] += len(text.split())
    fitted = token_counts.copy()
    for _ in range(200):
        fitted *= (list(SOURCE_SHARES.values()) / fitted.sum(axis=1))[:, None]
        fitted *= list(LANGUAGE_SHARES.values()) / fitted.sum(axis=0)
    expected = 0.3 * token_counts.sum() * fitted / token_counts

    actual = calibrate_sampling(
        make_documents_df(request.getfixturevalue(session), rows),
        MixConfig(MARGINALS, 0.3),
    ).collect()
    for source, lang, probability in {
        (row.source, row.lang, row.probability) for row in actual
    }:
        cell = list(SOURCE_SHARES).index(source), list(LANGUAGE_SHARES).index(lang)
        assert probability == pytest.approx(expected[cell], rel=1e-3)
    for column, targets in (("source", SOURCE_SHARES), ("lang", LANGUAGE_SHARES)):
        shares = compute_token_shares(actual, column, lambda row: row.sampled)
        assert shares == pytest.approx(targets, abs=0.02)


def test_other_cells_compensate_for_saturated_cell(spark):
    actual = calibrate_sampling(
        make_documents_df(spark, make_skewed_rows(2000)), MixConfig(MARGINALS, 0.53)
    ).collect()
    assert max(row.probability for row in actual) == 1
    for column, targets in (("source", SOURCE_SHARES), ("lang", LANGUAGE_SHARES)):
        shares = compute_token_shares(actual, column, lambda row: row.probability)
        assert shares == pytest.approx(targets, abs=1e-3)


def test_fully_samples_scarce_source_and_excludes_unlisted_source(spark, caplog):
    marginals = {"source": Marginal("source", {"books": 9, "web": 1})}
    result_df = calibrate_sampling(
        make_documents_df(spark, make_skewed_rows(500)), MixConfig(marginals, 0.5)
    )
    probabilities = dict(result_df.select("source", "probability").distinct().collect())
    assert (probabilities["books"], probabilities["code"]) == (1, 0)
    assert "misses a target" in caplog.text


def test_sampling_handles_edge_cases_and_is_independent_of_partitioning(spark):
    rows = make_edge_case_rows() + make_skewed_rows(200)
    docs = with_clashing_columns(make_documents_df(spark, rows))
    result_df = calibrate_sampling(docs, queries.build_smoothed_mix())
    assert to_row_multiset(result_df, "doc_id") == Counter((row[0],) for row in rows)
    assert result_df.filter(
        "sampled IS NULL OR NOT probability BETWEEN 0 AND 1"
    ).isEmpty()

    sampled_df = sample(docs.repartition(5), queries.build_smoothed_mix())
    assert sampled_df.columns == docs.columns
    assert to_row_multiset(sampled_df, "doc_id") == to_row_multiset(
        result_df.filter("sampled"), "doc_id"
    )


def test_supports_custom_token_count_column(spark):
    docs = make_documents_df(spark, [(1, "a"), (None, "b c")])
    result_df = calibrate_sampling(
        docs, MixConfig({"lang": Marginal.tempered("lang", 1)}, 1.0, col("doc_id") * 7)
    )
    assert to_row_multiset(result_df, "n_tokens", "sampled") == Counter(
        [(7, True), (0, True)]
    )


def test_query_meets_all_three_marginals(spark, sample_data):
    actual = queries.mix_sources(spark, str(sample_data / "sf0.01")).collect()
    expected_tokens = sum(row.n_tokens * row.probability for row in actual)
    assert expected_tokens == pytest.approx(
        0.4 * sum(row.n_tokens for row in actual), rel=1e-3
    )
    for column in ("source", "lang", "topic"):
        sqrt_shares = {
            key: share**0.5
            for key, share in compute_token_shares(actual, column, lambda _: 1).items()
        }
        targets = {
            key: weight / sum(sqrt_shares.values())
            for key, weight in sqrt_shares.items()
        }
        shares = compute_token_shares(actual, column, lambda row: row.probability)
        assert shares == pytest.approx(targets, rel=1e-3)
