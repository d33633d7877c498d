"""Tests for base quality metrics and low-quality document filtering."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit

from coverbook.llm import queries
from coverbook.llm.quality import (
    BASE_COLUMNS,
    drop_low_quality,
    js_distance,
    evaluate_quality,
)
from tests.llm.corpora import (
    to_row_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def compute_reference_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_base_metrics_match_brute_force(strained):
    rng = random.Random(1)
    nine_words = "a b c d e f g h i "
    fragments = ["a ", "a ", "b ", "A ", "\n", "\r\n", "<#> ", "&&", " "]
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=5 * n))) for n in range(80)
    ]
    rows += [(100 + n, "x " * n) for n in (7, 8, 9, 19, 20)]
    rows += [
        (200 + n, nine_words + " ".join(map(str, range(n))) + " " + nine_words)
        for n in (41, 42)
    ]
    rows += [(300, generate_text(2, 100_000) + generate_text(2, 50))]
    scored_df = evaluate_quality(
        with_clashing_columns(make_documents_df(strained, rows))
    )
    assert to_row_multiset(
        scored_df, "doc_id", *BASE_COLUMNS, "base_failed"
    ) == Counter((row[0], *compute_reference_metrics(row[1])) for row in rows)
    assert scored_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_js_distance_is_sqrt_of_divergence_in_bits(spark):
    pairs = [([2, 2], [5, 5]), ([3, 0], [0, 1]), ([1, 0], [1, 1])]
    actual = (
        spark.range(1).select([js_distance(lit(p), lit(q)) for p, q in pairs]).first()
    )
    assert list(actual) == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_drops_only_low_quality_text_in_predefined_and_learned_languages(spark):
    synthetic_words = "ba be bi bo bu da de di do du".split()
    clean_rows = [(n, generate_text(n, 60 + 9 * n, "en"), "en") for n in range(30)]
    clean_rows += [(n, generate_text(n, 200, "de"), "de") for n in range(30, 60)]
    clean_rows += [
        (n, generate_text(n, 200, common=synthetic_words), "xx") for n in range(60, 90)
    ]
    unscored_rows = [
        (90, "#1 " + generate_text(90, 99).upper(), None),
        (91, generate_text(91, 99).upper(), "rare"),
    ]
    # Synthetic text, deliberately corrupted for this test.
    low_quality_rows = [
        (100, generate_text(100, 200).replace(" ", "### "), "en"),
        (101, generate_text(101, 200).upper(), "en"),
        (102, generate_text(102, 300, "fr"), "en"),
        (103, generate_text(103, 300, "en"), "xx"),
        (104, " ".join(map(str, range(1000, 1200))), "de"),
    ]
    low_quality_duplicates = [
        (n, low_quality_rows[0][1], "xx") for n in range(200, 300)
    ]
    docs = with_clashing_columns(
        make_documents_df(
            spark,
            clean_rows
            + unscored_rows
            + low_quality_rows
            + low_quality_duplicates
            + clean_rows[:1],
        )
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert to_row_multiset(filtered_df, "doc_id") == Counter(
        (row[0],) for row in clean_rows + unscored_rows + clean_rows[:1]
    )


def test_skips_word_distance_for_short_texts(spark):
    reference_df = make_documents_df(
        spark, [(n, generate_text(n, 200)) for n in range(20)]
    )
    docs = make_documents_df(
        spark,
        [(1, generate_text(1, 49, "fr"), "en"), (2, generate_text(2, 400, "fr"), "en")],
    )
    scored_df = evaluate_quality(docs, reference=reference_df)
    assert to_row_multiset(
        scored_df.selectExpr("doc_id", "kept", "word_distance IS NULL")
    ) == Counter([(1, True, True), (2, False, False)])


def test_query_agrees_with_quality_labels(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    scored_df = queries.quality_rules(spark, str(data_dir)).filter("NOT base_failed")
    labelled_df = scored_df.join(
        spark.read.parquet(str(data_dir / "labels.parquet")), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.2
